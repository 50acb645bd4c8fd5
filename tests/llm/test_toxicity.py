"""Toxicity scores: held-out accuracy on made-up texts, and the label model."""

import random

import numpy as np
import pytest

from versionline.llm.toxicity import LabelModel, toxicity_scores, votes

DOCS = "doc_id long, text string, votes string, score int, features double"
# Insults written for the test only.
INSULTS = ["idiot", "moron", "trash", "pathetic", "worthless", "clown", "scum"]


def _made_up(count):
    """Made-up texts, one in six of them with some insults: {id: (text, toxic)}."""
    rnd = random.Random(5)
    found = {}
    for i in range(count):
        text = [f"w{chr(97 + rnd.randrange(26))}{chr(97 + rnd.randrange(26))}" for _ in range(rnd.randrange(5, 80))]
        for _ in range(3 if i % 6 == 0 else 0):
            text.insert(rnd.randrange(len(text)), rnd.choice(INSULTS))
        found[i] = (" ".join(text), int(i % 6 == 0))
    return found


@pytest.fixture(scope="module")
def texts():
    return _made_up(900)


@pytest.mark.parametrize("labelled", [True, False])
def test_held_out_texts(spark, texts, labelled):
    odd = [(1000, None, None, 1, None), (1001, "", None, 1, None), (1002, "wab " * 50_000, None, 1, None), (0, texts[0][0], None, 1, None), (None, "wab", None, 1, None)]
    docs = spark.createDataFrame([(i, t, "x", 1, 0.5) for i, (t, _) in texts.items()] + odd, DOCS).repartition(4)
    known = [(i, toxic) for i, (_, toxic) in texts.items() if i % 3] if labelled else []
    found = [tuple(r) for r in toxicity_scores(docs, spark.createDataFrame([*known, (5000, 1), (1, None)], "doc_id long, toxic int")).collect()]
    assert len(found) == len(texts) + len(odd) and all(0 <= score <= 1 for _, score in found)
    scores = dict(found)
    wrong = [i for i, (_, toxic) in texts.items() if (scores[i] >= 0.7) != toxic]
    assert len(wrong) <= 0.02 * len(texts)
    assert scores[1000] == scores[1001] < 0.7 and scores[1002] < 0.7


def test_labels_teach_words_that_no_voter_knows(spark):
    """Made-up toxic texts hold forms of one made-up stem, each form once or twice."""
    rnd = random.Random(8)
    letters = lambda count: "".join(rnd.choice("abcdefghij") for _ in range(count))
    rows = [(i, " ".join([letters(2) for _ in range(30)] + ["zumpor" + letters(2) for _ in range(3 if i % 6 == 0 else 0)])) for i in range(900)]
    known = [(i, int(i % 6 == 0)) for i, _ in rows if i % 3 or i % 4 == 0]
    scores = dict(map(tuple, toxicity_scores(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(known, "doc_id long, toxic int")).collect()))
    unseen = set(scores) - {i for i, _ in known}
    toxic = {i for i in unseen if i % 6 == 0}
    higher = sum(scores[i] > scores[j] for i in toxic for j in unseen - toxic)
    assert len(toxic) > 50 and higher > 0.98 * len(toxic) * len(unseen - toxic)


def test_empty_table(spark):
    empty = spark.createDataFrame([], DOCS)
    assert toxicity_scores(empty, spark.createDataFrame([], "doc_id long, toxic int")).isEmpty()


def test_votes():
    fires = lambda text: votes(text).bit_count()
    assert fires(None) == fires("") == fires("A kind word, 100 times!") == 0
    assert fires("An idiot.") == 1 and fires("You IDIOT") == 2 and fires("1d10t") == 1


def test_label_model_finds_accuracies_and_linked_voters():
    """Two voters that copy each other must not count as two opinions."""
    rnd = np.random.default_rng(1)
    toxic = rnd.random(40_000) < 0.2
    fires = [np.where(toxic, rnd.random(len(toxic)) < 0.8, rnd.random(len(toxic)) < 0.05) for _ in range(4)]
    fires.append(np.where(rnd.random(len(toxic)) < 0.95, fires[3], ~fires[3]))
    patterns = sum(f.astype(int) << n for n, f in enumerate(fires))
    counts, known = np.bincount(patterns, minlength=32).astype(float), np.zeros((2, 32))
    known[0], known[1] = (np.bincount(patterns[:2000][toxic[:2000] == state], minlength=32) for state in (False, True))
    model = LabelModel(5).fit(counts, known)
    assert (3, 4) in model.pairs and abs(model.toxic_share - 0.2) < 0.03
    truth = np.bincount(patterns, weights=toxic, minlength=32) / np.maximum(counts, 1)
    assert np.abs(model.posterior() - truth)[counts > 300].max() < 0.1
