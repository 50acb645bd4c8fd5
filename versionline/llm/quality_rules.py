"""Quality rules as a ledger of failure bits.

Each rule is evaluated once per document.  The ledger keeps the measurements
and one bit per failed rule, so a new policy, or the effect of leaving a rule
out, is computed from the bits without reading the texts again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from versionline.llm.common import BLANK, read_table, words

WINDOW_WORDS = 8


@dataclass(frozen=True)
class Rule:
    """A document fails when `fails(measurement columns by name)` is true."""

    name: str
    fails: Callable[[Callable[[str], Column]], Column]


#: A rule's bit is its place in this list; append, never reorder.
RULES = (
    Rule("too_few_words", lambda m: m("n_words") < 20),
    Rule("repeated_windows", lambda m: 100 * m("n_repeat_words") > 30 * m("n_words")),
    Rule("symbol_heavy", lambda m: 10 * m("n_symbols") > 3 * m("n_words")),
    Rule("shouting", lambda m: 2 * m("n_exclaimed") > m("n_words")),
    Rule("duplicate_lines", lambda m: 2 * m("n_dup_lines") > m("n_lines")),
    Rule("word_length", lambda m: (m("word_chars") < 2 * m("n_words")) | (m("word_chars") > 15 * m("n_words"))),
)

#: Rules that each version of the policy applies.
POLICIES = {
    "base": ("too_few_words", "repeated_windows"),
    "v1": ("too_few_words", "repeated_windows", "symbol_heavy", "shouting", "duplicate_lines", "word_length"),
}


def rule_bits(names: tuple[str, ...]) -> int:
    places = {rule.name: place for place, rule in enumerate(RULES)}
    return sum(1 << places[name] for name in names)


def _repeated_window_words(docs: DataFrame) -> DataFrame:
    """Add n_repeat_words: words covered by windows that occur twice or more.

    Hashes of 8 words are built from hashes of 1, 2 and 4.  A document's window
    hashes are sorted together with their positions, so equal windows become
    neighbours; the covered words are then the sum of the steps between
    repeated positions, each at most one window long.
    """
    hashed = docs.withColumn("_windows", F.transform("_words", lambda word: F.xxhash64(word)))
    width = 1
    while width < WINDOW_WORDS:
        later = F.slice("_windows", width + 1, F.greatest(F.size("_windows"), F.lit(1)))
        hashed = hashed.withColumn("_windows", F.zip_with("_windows", later, lambda a, b: F.xxhash64(a, b)))
        width *= 2
    whole = F.greatest(F.size("_windows") - (WINDOW_WORDS - 1), F.lit(0))
    hashed = hashed.withColumn("_windows", F.slice("_windows", F.lit(1), whole))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    sorted_windows = F.when(repeats, F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    found = hashed.withColumn("_sorted", sorted_windows).drop("_windows")
    twin = lambda w, k: (w["h"] == F.get("_sorted", k - 1)["h"]) | (w["h"] == F.get("_sorted", k + 1)["h"])
    places = F.array_sort(F.transform(F.filter("_sorted", lambda w, k: F.coalesce(twin(w, k), F.lit(False))), lambda w: w["i"]))
    found = found.withColumn("_places", places).drop("_sorted")
    steps = F.transform("_places", lambda p, k: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get("_places", k + 1) - p, F.lit(WINDOW_WORDS))))
    total = F.aggregate(steps, F.lit(0).cast("long"), lambda sum_, step: sum_ + step)
    return found.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long"))).drop("_places")


def measure(docs: DataFrame) -> DataFrame:
    """Measurements of every document (doc_id, text), as long columns."""
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select("doc_id", text.alias("_text")).withColumn("_words", words(F.col("_text")))
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(f"[^{BLANK[1:]}"))
    counted = _repeated_window_words(split.withColumn("_lines", lines))
    sizes = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.length("_text") - F.length(F.regexp_replace("_text", r"[#*$%&|<>]", "")),
        "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_exclaimed": (F.length("_text") - F.length(F.replace("_text", F.lit("!!"), F.lit("")))) / 2,
    }
    measured = F.struct("doc_id", *[size.cast("long").alias(name) for name, size in sizes.items()], "n_repeat_words")
    # Filters on the result stay above `inline`.  Pushed below, they would take
    # every measurement again for each mention of it.
    return counted.select(F.inline(F.array(measured)))


def ledger(docs: DataFrame) -> DataFrame:
    """One row per row of `docs`: doc_id, the measurements and `failures`, a
    bitmask with bit k set when RULES[k] fails.  NULL text counts as empty."""
    bits = [F.when(rule.fails(F.col), F.lit(1 << place)).otherwise(F.lit(0)) for place, rule in enumerate(RULES)]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measure(docs).withColumn("failures", failures.cast("long"))


def passes(policy: str) -> Column:
    """Whether a ledger row breaks none of the policy's rules."""
    return F.col("failures").bitwiseAND(F.lit(rule_bits(POLICIES[policy]))) == 0


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents that fail it (`failed`) and documents
    that the policy would keep if only this rule were left out (`rescued`).

    The ledger shrinks to one row per distinct bitmask first.
    """
    mask = rule_bits(POLICIES[policy])
    masks = rows.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("failed_bits")).agg(F.count("*").alias("docs"))
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(rule_bits((name,))).cast("long").alias("bit")) for name in POLICIES[policy]])
    each = masks.withColumn("r", F.explode(rules)).select("docs", "failed_bits", "r.*")
    hit = each["failed_bits"].bitwiseAND(each["bit"]) != 0
    only = each["failed_bits"] == each["bit"]
    count = lambda condition: F.sum(F.when(condition, each["docs"]).otherwise(F.lit(0)))
    return each.groupBy("rule").agg(count(hit).alias("failed"), count(only).alias("rescued"))


def keep_good_documents(docs: DataFrame, policy: str = "v1") -> DataFrame:
    """The rows of `docs` that pass the policy, with all their columns."""
    # The whole row takes the place of the id, so no join is needed.
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc_id"), "text")
    return ledger(rows).where(passes(policy)).select("doc_id.*")


def document_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's measurements, failure bits and verdict."""
    rows = ledger(read_table(spark, tables_dir, "documents"))
    base = ~passes("base")
    return rows.select("*", base.alias("base_failed"), passes("v1").alias("kept"))
