"""Operators over documents against plain statements, odd rows included."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from versionline.llm import decontamination, language_model, license_scan, mixing, quality_rules, repeated_passages, simhash_dedup

from . import plain

SCHEMA = "doc_id long, text string, source string, `Size` int, fingerprint string, copies int, spans int"


def _words(rnd, n, vocabulary=400):
    return " ".join(f"w{rnd.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, shared passages, blanks and a long one."""
    rnd = random.Random(3)
    base, shared, other = _words(rnd, 300), _words(rnd, 70), _words(rnd, 55)
    near = base.split()
    near[150] = "changed"
    found = [None, "", " \n\t", "one", "one two", base, base, " ".join(near), base + " tail", base.upper()]
    found += [f"{_words(rnd, 40)}\n{shared} {_words(rnd, 30)}" for _ in range(4)]
    found += [f"{other}\x0b{_words(rnd, 9)}\n\n{shared}", other, "a b c d e f g h " * 40, _words(rnd, 60_000), "çé ü x ß " * 9]
    found += ["same line here\nsame line here\n \n#|& x y\nsame line here"]
    return dict(enumerate(found, 1))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ["b", "a", None][i % 3], 1, "x", 2, 3) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicate_groups(docs, texts, empty):
    prints = {i: plain.simhash(t) for i, t in texts.items()}
    groups = plain.components(prints, 3)
    got = simhash_dedup.near_duplicates(docs).collect()
    assert {r["doc_id"]: (r["fingerprint"] % 2**64, r["component_id"]) for r in got} == {i: (prints[i], groups[i]) for i in texts}
    assert simhash_dedup.near_duplicates(empty).count() == 0


def test_links_find_every_near_pair(spark):
    rnd = random.Random(1)
    seeds = [rnd.getrandbits(64) for _ in range(60)]
    prints = sorted({s ^ sum(1 << b for b in rnd.sample(range(64), k)) for s in seeds for k in range(6)})
    signed = [(i, p - 2**64 if p >> 63 else p) for i, p in enumerate(prints)]
    for distance in (0, 1, 3, 7):
        got = {(r["u"], r["v"]) for r in simhash_dedup.links(spark.createDataFrame(signed, "node long, fingerprint long"), distance).collect()}
        assert got == {(i, j) for j, b in enumerate(prints) for i, a in enumerate(prints[:j]) if (a ^ b).bit_count() <= distance}


def test_quality_measurements(docs, texts, empty):
    rows = quality_rules.ledger(docs)
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert {r["doc_id"]: tuple(r[n] for n in names) for r in rows.collect()} == {i: plain.quality(t) for i, t in texts.items()}
    kept = quality_rules.keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {r["doc_id"] for r in rows.where(quality_rules.passes("v1")).collect()}
    assert quality_rules.ledger(empty).count() == 0


def test_rule_ablation_counts_bits(spark):
    masks = spark.createDataFrame([(0,), (1,), (1,), (3,), (2,), (64,)], "failures long")
    got = {r["rule"]: (r["failed"], r["rescued"]) for r in quality_rules.ablation(masks, "base").collect()}
    assert got == {"too_few_words": (3, 2), "repeated_windows": (2, 1)}


def test_repeated_passages_are_cut(docs, texts, empty):
    got = repeated_passages.remove_repeated_passages(docs)
    assert got.columns == [*docs.columns, "n_removed"]
    want = plain.without_repeats(texts)
    found = {r["doc_id"]: (len((texts[r["doc_id"]] or "").encode().split()), r["n_removed"], plain.digest(r["text"])) for r in got.collect()}
    assert found == want
    assert repeated_passages.remove_repeated_passages(empty).count() == 0


def test_rows_that_share_an_id_but_not_a_text_stay_whole(spark):
    text = _words(random.Random(2), 80)
    rows = spark.createDataFrame([(1, text), (2, text), (2, text), (3, text), (3, "other"), (None, text)], "doc_id long, text string")
    got = sorted((r["doc_id"] or 0, r["n_removed"]) for r in repeated_passages.remove_repeated_passages(rows).collect())
    assert got == [(0, 0), (1, 0), (2, 80), (2, 80), (3, 0), (3, 0)]


def test_contaminated_documents(spark, empty):
    rnd = random.Random(4)
    items = {i: _words(rnd, n, 10**6) for i, n in enumerate((15, 40, 60, 4))} | {9: None, 8: "tiny"}
    edited = items[2][:50] + "?" + items[2][51:200] + items[2][202:]
    found = {1: f"{_words(rnd, 50)} {items[0].upper()} x", 2: edited, 3: items[1][:150], 4: None, 5: f"{items[1]}\n{items[3]}", 6: "tiny"}
    frame = lambda rows, name: spark.createDataFrame(list(rows.items()), f"{name} long, text string")
    got = decontamination.contamination(frame(found, "doc_id"), frame(items, "item_id")).collect()
    assert {(r["doc_id"], r["item_id"], r["edits"]) for r in got} == {(1, 0, 0), (2, 2, 3), (5, 1, 0), (5, 3, 0), (6, 8, 0)}
    assert plain.edits_within(edited.lower(), items[2]) == 3
    assert decontamination.contamination(empty, frame(items, "item_id")).count() == 0
    assert decontamination.contamination(frame(found, "doc_id"), frame(items, "item_id").limit(0)).count() == 0


def test_contamination_equals_an_edit_distance_search(spark):
    rnd = random.Random(11)
    letters = lambda n: "".join(rnd.choice("abcd ") for _ in range(n))
    items = {n: " ".join(letters(n + 2).split())[:n].strip() for n in [*range(3, 70), 80, 99, 120, 200]}
    found = {}
    for n, item in items.items():
        for edits in {0, n // 20, n // 20 + 1}:
            text = list(item)
            for at in rnd.sample(range(len(text)), min(edits, len(text))):
                text[at] = rnd.choice(["", "e", "ee"[:1] + text[at]])
            found[10 * n + edits] = f"{letters(40)} {''.join(text)} {letters(40)}"
    frame = lambda rows, name: spark.createDataFrame(list(rows.items()), f"{name} long, text string")
    got = {(r["doc_id"], r["item_id"]): r["edits"] for r in decontamination.contamination(frame(found, "doc_id").repartition(8), frame(items, "item_id")).collect()}
    wanted = {}
    for doc, text in found.items():
        text = " ".join(text.split())
        for i, item in items.items():
            if len(item) < 16:
                edits = 0 if f" {item} " in f" {text} " else None
            else:
                edits = plain.edits_within(text, item)
            if edits is not None and edits <= len(item) // 20:
                wanted[doc, i] = edits
    assert got == wanted


#: Column names that the stages might use themselves.
CLASHING = "doc_id long, text string, _id string, _text string, _cut int, _cut_id int, _cut_spans int, n_removed int, row int, id int, hash int, source string, copies int"


def _clashing(spark, rows):
    return spark.createDataFrame([(i, t, "a", "b", 1, 2, 3, 4, 5, 6, 7, "web", 8) for i, t in rows], CLASHING)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES], ids=[name for name, _ in corpus_pipeline.STAGES])
def test_stages_keep_columns_and_rows_without_ids(spark, stage, tmp_path):
    rnd = random.Random(12)
    item, shared = _words(rnd, 30, 10**6), _words(rnd, 60, 10**6)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = [_words(rnd, 90, 10**6) for _ in range(4)]
    rows = [(None, clean[0]), (None, clean[1]), (7, clean[2]), (7, f"{clean[3]} {item}"), (8, f"{shared} {clean[3]}"), (9, f"{clean[0][:200]} {shared}"), (10, None)]
    docs = _clashing(spark, rows)
    kept = stage(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    found = kept.collect()
    assert {tuple(r)[2:] for r in found} == {("a", "b", 1, 2, 3, 4, 5, 6, 7, "web", 8)}
    texts = {(r["doc_id"], r["text"]) for r in found}
    assert {(None, clean[0]), (None, clean[1]), (7, clean[2])} <= texts
    if stage is corpus_pipeline.benchmark_items:
        assert texts == set(rows) - {rows[3]}
    if stage is corpus_pipeline.repeated_text:
        assert rows[4] in texts and rows[5] not in texts and len(found) == len(rows)
    assert stage(spark, docs.limit(0), str(tmp_path)).isEmpty()


def test_whole_pipeline(spark, tmp_path):
    """Each made-up fault goes, all clean documents stay in the mix."""
    rnd = random.Random(13)
    item, shared = _words(rnd, 30, 10**6), _words(rnd, 60, 10**6)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = {i: _words(rnd, 100, 10**6) for i in range(20)}
    rows = list(clean.items()) + [(50, clean[3]), (51, "too short"), (52, f"{_words(rnd, 50, 10**6)} {item}"), (53, f"{shared} {_words(rnd, 70, 10**6)}"), (54, f"{_words(rnd, 70, 10**6)} {shared}")]
    _clashing(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    found = {r["doc_id"]: r["text"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert found.keys() == clean.keys() | {53, 54}
    assert shared in found[53] and shared not in found[54]


def test_mix_reaches_its_targets(spark, empty):
    rnd = random.Random(5)
    rows = [(i, rnd.choice(["a", "b", "c", "d", None]), " ".join(["x"] * rnd.choice([0, 3, 20, 20, 50, 400]))) for i in range(3000)]
    rows += [(5000 + i, "small", "x y") for i in range(5)] + [(6000, "blank", " "), (6001, "blank", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = mixing.balance(docs).collect()
    sources = {i: s for i, s, _ in rows}
    taken, size, target = {}, {}, {}
    for r in got:
        s = sources[r["doc_id"]]
        taken[s] = taken.get(s, 0) + r["copies"] * r["size"]
        size[s], target[s] = r["source_size"], r["target"]
        assert 0 <= r["copies"] <= 3
    assert len(got) == len(rows)
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    assert target["small"] == 3 * size["small"] == taken["small"]
    # Sources in order, NULL last: a, b, blank, c, d, small, NULL weigh 1, 2, 3, 1, 2, 3, 1.
    assert target["b"] == pytest.approx(2 * target["a"]) and target["d"] == pytest.approx(2 * target["c"]) and target[None] == pytest.approx(target["a"])
    assert all(abs(taken[s] - target[s]) <= 3 for s in taken)
    assert sorted(map(tuple, mixing.balance(docs.repartition(7)).collect())) == sorted(map(tuple, got))
    assert mixing.mix(docs).count() == sum(r["copies"] for r in got)
    assert mixing.balance(empty).count() == 0


def test_mix_reaches_its_targets_beside_very_long_documents(spark):
    rnd = random.Random(8)
    sizes = [(i, "a" if i % 10 else "b", rnd.randrange(1, 40)) for i in range(4000)] + [(5000 + i, "a", 60_000) for i in range(5)]
    docs = spark.createDataFrame(sizes, "doc_id long, source string, n int").select("doc_id", "source", F.expr("repeat('x ', n)").alias("text"))
    for weights in ((1.0, 1.0), (0.1, 1.0), (1.0, 60.0)):
        sums = mixing.balance(docs, weights).groupBy("source_size", "target").agg(F.sum(F.col("copies") * F.col("size")).alias("taken")).collect()
        assert len(sums) == 2 and all(abs(r["taken"] - r["target"]) <= 1 for r in sums)
    # Short documents alone must give a tenth of what the long ones hold.
    cells = spark.createDataFrame([(1, 245, 20_000, 0.1 * 7_400_000), (1, 500_000, 5, 0.1 * 7_400_000)], "place int, size long, docs long, target double")
    for share in (0.1, 0.5, 2.9, 3.0):
        aimed = mixing._tilted_rates(cells.withColumn("target", F.lit(share * 7_400_000)))
        assert aimed.agg(F.sum(F.col("rate") * F.col("docs") * F.col("size"))).first()[0] == pytest.approx(share * 7_400_000, rel=1e-6)


def test_mix_takes_rows_without_an_id_or_with_a_repeated_one(spark):
    rows = [(None if i % 3 == 0 else i // 2, "ab"[i % 2], "x " * (1 + i % 7)) for i in range(600)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    targets = {r["source_size"]: r["target"] for r in mixing.balance(docs, (1.0, 2.0)).collect()}
    mixed = mixing.mix(docs, (1.0, 2.0))
    assert mixed.columns == docs.columns
    taken = {r["source"]: r["n"] for r in mixed.groupBy("source").agg(F.sum(F.length("text") / 2).alias("n")).collect()}
    assert sorted(taken.values()) == pytest.approx(sorted(targets.values()), abs=1)
    assert mixed.where("doc_id IS NULL").count() > 0


def test_one_row_of_each_near_duplicate_group_is_kept(spark):
    rnd = random.Random(9)
    a, b, c, d = (_words(rnd, 200) for _ in range(4))
    rows = [(1, a), (2, a), (2, b), (None, b), (None, c), (None, d), (3, d)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.near_duplicate_documents(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, a), (2, b), (None, c), (3, d)], key=str)


def test_scores_separate_held_out_documents(spark, empty):
    rnd = random.Random(6)
    good = [(i, " ".join(rnd.choice(["river", "stone", "garden", "window"]) for _ in range(30))) for i in range(200)]
    bad = [(1000 + i, " ".join(rnd.choice(["qxz##", "zzkq!", "xx%%q"]) for _ in range(30))) for i in range(200)]
    docs = spark.createDataFrame([*good, *bad, (5000, None), (5001, "")], "doc_id long, text string")
    target = spark.createDataFrame([(i,) for i in range(0, 200, 2)], "doc_id long")
    got = {r["doc_id"]: r["score"] for r in language_model.cross_entropy_difference(docs, target).collect()}
    assert got.pop(5000) is None and got.pop(5001) is None
    assert max(got[i] for i in range(1, 200, 2)) < min(got[i] for i, _ in bad)
    assert language_model.cross_entropy_difference(empty, target).count() == 0


def test_texts_are_not_sorted_to_mark_the_target(spark, capsys):
    """The marks join in the same way whatever the size of their table."""
    docs = spark.range(50).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    language_model.marked_documents(docs, docs.where("doc_id < 9")).explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "BroadcastHashJoin" not in plan and "SortMergeJoin" not in plan


def test_losses_equal_a_plain_model(spark):
    rnd = random.Random(14)
    rows = [(i, "".join(rnd.choice("aab é😀") for _ in range(rnd.randrange(1, 40)))) for i in range(60)]
    rows += [(60, None), (61, ""), (None, "ab"), (62, "ab" * 700_000), rows[4]]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, n_chars int, key string").repartition(3)
    for wanted, frequent in ((set(range(0, 60, 3)), 10**6), (set(range(0, 60, 3)), 20), (set(), 10**6)):
        found = language_model.cross_entropy_difference(docs, spark.createDataFrame([(i,) for i in [*wanted, None]], "doc_id long"), frequent).collect()
        small = {(r["doc_id"], r["n_chars"]): (r["target_loss"], r["background_loss"]) for r in found}
        texts = [(i, t or "") for i, t in rows]
        models = [plain.TrigramModel([t for i, t in texts if i in wanted]), plain.TrigramModel([t for _, t in texts])]
        models[0].letters = models[1].letters
        scale = models[0].total / models[1].total or 1
        assert sum(models[1].chance("ab", c, "", scale) for c in [*models[1].letters, "unknown"]) == pytest.approx(1)
        assert len(found) == len(rows)
        for i, text in texts:
            losses = (models[0].loss(text, text if i in wanted else "", 1), models[1].loss(text, text, scale)) if text else (None, None)
            assert small[i, len(text)] == pytest.approx(losses, abs=1e-9)


def test_licence_notices(spark, empty):
    mit = license_scan.TEMPLATES["MIT text"]
    paragraphs = mit.replace("conditions: ", "conditions:\n\n").replace("Software. THE", "Software.\n\nTHE")
    prose = "The river runs through the old town and under the bridge. " * 12
    rows = {
        1: "Text.\nReleased under the MIT License.\nMore text.",
        2: f"{prose}\n\n{paragraphs}\n\n{prose}",
        3: "The licence of the river is under water.",
        4: None,
        5: "licensed under the apache license version 2.0\nLicensed under the Apache License, Version 2.0!",
        6: f"{prose} This project is licensed under the MIT License. {prose}",
        7: "Released under the MIT License. Released under the MIT License.",
        8: license_scan.TEMPLATES["AGPL-3.0-or-later header"].upper(),
    }
    docs = spark.createDataFrame([*rows.items(), (1, rows[1])], "doc_id long, text string")
    got = {(r["doc_id"], r["license"]): (r["similarity"], r["passages"]) for r in license_scan.licenses(docs).collect()}
    assert got == {
        (1, "MIT notice"): (1.0, 2),
        (2, "MIT text"): (1.0, 1),
        (5, "Apache-2.0 notice"): (1.0, 1),
        (6, "MIT licensed"): (1.0, 1),
        (7, "MIT notice"): (1.0, 1),
        (8, "AGPL-3.0-or-later header"): (1.0, 1),
    }
    assert license_scan.licenses(empty).count() == 0


def test_licences_equal_a_search_of_all_passages(spark):
    rnd = random.Random(8)
    templates = {f"t{n}": " ".join(rnd.choice("abcdef") for _ in range(n)) for n in (1, 2, 4, 9, 25)}
    texts = {i: " ".join(rnd.choice("abcdefgh") for _ in range(rnd.randrange(70))) for i in range(60)}
    for i in range(0, 60, 3):
        changed = templates["t25"].split()
        changed[rnd.randrange(25)] = "x"
        texts[i] += " " + " ".join(changed) + " " + texts[i + 1]
    for similarity in (0.8, 0.6):
        found = license_scan.licenses(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), templates, similarity).collect()
        wanted = {i: {name: best for name, text in templates.items() if (best := plain.best_dice(t, text)) >= similarity} for i, t in texts.items()}
        assert {r["doc_id"] for r in found} == {i for i, names in wanted.items() if names}
        # A place counts for one template, so a few names can be missing, but none is too similar.
        assert all(r["similarity"] <= wanted[r["doc_id"]][r["license"]] + 1e-9 for r in found)
        long = {i: names["t25"] for i, names in wanted.items() if "t25" in names}
        assert {r["doc_id"]: r["similarity"] for r in found if r["license"] == "t25"} == pytest.approx(long)
