"""Mix sources to target sizes by entropy balancing.

Every document gets a rate, the number of times the mix repeats it.  Of all
rates that give each source its target number of words, the chosen ones stay
closest to "each document once" in relative entropy, within 0 to `MAX_COPIES`.
The solution tilts the odds of a document exponentially in its size,

    rate = m / (1 + (m - 1) exp(-tilt * size)),   m = MAX_COPIES,

with one tilt per source, the dual variable of its target.  Newton's method finds
all tilts at once; each step adds up the words taken, and how they change, over
all documents.  With the tilt that gives documents of size s the rate target /
source size, all other documents err to the same side if s is the smallest size,
and to the other if it is the largest.  So the tilt sought belongs to a size
between the two.  A step that would leave this bracket halves it instead.  Rates
depend on source and size only, so the documents first shrink to one row per
(source, size).  The rates are then rounded into whole copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from versionline.llm.common import read_table, words
from versionline.sources.sinks import materialize

MAX_COPIES = 3
WEIGHTS = (1.0, 2.0, 3.0)
#: Newton's method ends when the rates miss no target by more than this share of
#: it, which is less than rounding to whole copies changes.
TOLERANCE = 1e-7
#: Halving alone narrows any bracket to what doubles can tell apart in so many steps.
MAX_STEPS = 60
#: Passes that fit whole copies to the target before the next look whether any
#: copy still fits; each leaves less than half the gap.
FITTING_STEPS = 6
_RANK_BUCKETS = 256


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """(place, source, source_size, target): the words each source should give.

    Sources in code point order, NULL last, take `weights` in turn and share
    the size of all documents by them.  No target exceeds MAX_COPIES times its
    source's size; what is over goes to the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    everything = Window.partitionBy()
    placed = totals.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.col("place") - 1, F.lit(len(weights))).cast("int") + 1)
    most = (MAX_COPIES * F.col("source_size")).cast("double")
    shares = placed.select("*", weight.alias("weight"), most.alias("most"), F.sum("source_size").over(everything).alias("all"))
    # Sources reach their limit in the order of limit per weight.  `level` is
    # what a unit of weight gets if exactly the sources before are at theirs.
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), "place")
    before = F.coalesce(F.sum("most").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = shares.withColumn("level", (F.col("all") - before) / rest)
    free = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))
    level = F.min_by(free, F.when(free.isNotNull(), F.col("most") / F.col("weight"))).over(everything)
    target = F.least(F.col("most"), F.coalesce(level * F.col("weight"), F.col("most")))
    return levels.select("place", "source", "source_size", target.alias("target"))


def _rate(tilt: Column, size: Column) -> Column:
    return MAX_COPIES / (1 + (MAX_COPIES - 1) * F.exp(-tilt * size))


def _newton_step(cells: DataFrame, tilts: DataFrame) -> DataFrame:
    """One step for every source whose rates still miss the target.

    `tilts` has, per place, the bracket `low` to `high` of the logarithm of the
    size sought, and `at` within it.
    """
    tilt = F.col("odds") / F.exp("at")
    rate = _rate(tilt, F.col("size"))
    # Sums of decimals don't depend on their order, so reruns agree.
    exact = lambda value: F.sum(value.cast("decimal(38,9)")).cast("double")
    tokens = F.col("docs") * F.col("size")
    change = -tilt * F.col("size") * tokens * rate * (1 - rate / MAX_COPIES)
    sums = cells.where("size > 0").join(tilts, "place").groupBy("place", "target", "odds", "low", "high", "at").agg(exact(tokens * rate).alias("taken"), exact(change).alias("slope"))
    gap = F.col("taken") - F.col("target")
    rising = (gap > 0) == (F.col("odds") > 0)
    bracket = sums.withColumns({"low": F.when(rising, F.col("at")).otherwise(F.col("low")), "high": F.when(rising, F.col("high")).otherwise(F.col("at")), "gap": gap})
    newton = F.col("at") - F.try_divide("gap", "slope")
    inside = (newton > F.col("low")) & (newton < F.col("high"))
    reached = F.abs("gap") <= TOLERANCE * F.col("target")
    following = F.when(reached, F.col("at")).when(inside, newton).otherwise((F.col("low") + F.col("high")) / 2)
    return bracket.select("place", "odds", "low", "high", following.alias("at"), (reached | (F.col("high") - F.col("low") < 1e-12)).alias("reached"))


def _tilted_rates(cells: DataFrame) -> DataFrame:
    """Add `rate` to (place, size, docs, target) rows."""
    tokens = F.sum(F.col("docs") * F.col("size"))
    sources = cells.where("size > 0").groupBy("place").agg((F.first("target") / tokens).alias("share"), F.log(F.min("size")).alias("low"), F.log(F.max("size")).alias("high"))
    share = F.greatest("share", F.lit(1e-18))
    odds = F.log((MAX_COPIES - 1) * share / F.greatest(MAX_COPIES - share, F.lit(1e-18)))
    tilts = materialize(sources.select("place", odds.alias("odds"), "low", "high", ((F.col("low") + F.col("high")) / 2).alias("at"), F.lit(False).alias("reached")))
    for _ in range(MAX_STEPS):
        if tilts.where("NOT reached").isEmpty():
            break
        tilts = materialize(_newton_step(cells, tilts.drop("reached")))
    tilts = tilts.select("place", (F.col("odds") / F.exp("at")).alias("tilt"))
    return cells.join(tilts, "place", "left").select(*[cells[c] for c in cells.columns], _rate(F.coalesce("tilt", F.lit(0.0)), cells["size"]).alias("rate"))


def _whole_copies(cells: DataFrame) -> DataFrame:
    """Round the rates of (place, size, docs, target, rate) rows to `copies`,
    the copies that the documents of a row get together.

    What rounding leaves of a source's target is closed from the largest size
    down, until no copy fits into the gap.
    """
    source = Window.partitionBy("place")
    falling = source.orderBy(F.desc("size"))
    rounded = cells.withColumn("sum", F.round(F.sum(F.col("docs") * F.col("rate")).over(falling)))
    copies = F.col("sum") - F.coalesce(F.lag("sum").over(falling), F.lit(0.0))
    fitted = rounded.select("place", "size", "docs", "target", F.least(copies.cast("long"), MAX_COPIES * F.col("docs")).alias("copies"))
    fitted = fitted.withColumn("gap", F.col("target") - F.sum(F.col("copies") * F.col("size")).over(source))
    room = F.when(F.col("gap") > 0, MAX_COPIES * F.col("docs") - F.col("copies")).otherwise(F.col("copies"))
    fitting = F.when((F.col("size") > 0) & (F.col("size") <= F.abs("gap")), room).otherwise(0)
    before = F.sum(F.col("room") * F.col("size")).over(falling.rowsBetween(Window.unboundedPreceding, -1))
    left = F.greatest(F.abs("gap") - F.coalesce(before, F.lit(0)), F.lit(0.0))
    change = F.least("room", F.floor(left / F.greatest("size", F.lit(1)))) * F.signum("gap").cast("long")
    while True:
        for _ in range(FITTING_STEPS):
            fitted = fitted.withColumn("room", fitting).withColumn("change", change)
            fitted = fitted.withColumns({"copies": F.col("copies") + F.col("change"), "gap": F.col("gap") - F.sum(F.col("change") * F.col("size")).over(source)})
        fitted = materialize(fitted.select("place", "size", "docs", "target", "copies", "gap"))
        if fitted.where(fitting > 0).isEmpty():
            return fitted.select("place", "size", "docs", "copies")


def _with_copies(rows: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Add source_size, target and copies to rows (row, source, size, mark).

    Each row is ranked by itself, so rows without an id, or that repeat one,
    count like others.
    """
    # Told apart from every name, NULL joins like any source.
    name = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("name")
    rows = rows.select("*", name, F.pmod("mark", F.lit(_RANK_BUCKETS)).alias("bucket"))
    # The rank of a document among those of its source and size is the number
    # in the buckets before its own, plus its rank in the bucket.
    buckets = materialize(rows.groupBy("name", "source", "size", "bucket").agg(F.count("*").alias("docs")))
    targets = materialize(source_targets(buckets.select("source", (F.col("docs") * F.col("size")).alias("size")), weights))
    named = targets.select(name, "place", "source_size", "target")
    cells = buckets.groupBy("name", "size").agg(F.sum("docs").alias("docs")).join(named, "name")
    cells = materialize(cells.select("place", "size", "docs", "target"))
    solved = _whole_copies(_tilted_rates(cells)).join(named, "place")
    earlier = Window.partitionBy("name", "size").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = buckets.select("name", "size", "bucket", F.coalesce(F.sum("docs").over(earlier), F.lit(0)).alias("offset")).join(solved, ["name", "size"])
    in_bucket = Window.partitionBy("name", "size", "bucket").orderBy("mark")
    ranked = rows.withColumn("rank", F.row_number().over(in_bucket)).join(offsets, ["name", "size", "bucket"])
    each = F.floor(F.col("copies") / F.col("docs"))
    extra = F.when(F.col("offset") + F.col("rank") <= F.col("copies") - each * F.col("docs"), 1).otherwise(0)
    copies = F.when(F.col("size") > 0, each + extra).otherwise(0)
    return ranked.select("row", "size", "source_size", "target", copies.cast("int").alias("copies"))


def _measured(docs: DataFrame, row: Column) -> DataFrame:
    size = F.size(words(F.col("text"))).cast("long")
    return docs.select(row.alias("row"), "source", size.alias("size"), F.xxhash64("doc_id", "text").alias("mark"))


def balance(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """How often the mix repeats each document.

    Returns one row per row of `docs` (doc_id, source, text): doc_id, size (in
    words), source_size, target and copies (0 to MAX_COPIES).  Documents of one
    source and size differ by one copy at most; which get more is decided by a
    hash of doc_id and text, so reruns agree.  Texts without words get no copies.
    """
    return _with_copies(materialize(_measured(docs, F.col("doc_id"))), weights).withColumnRenamed("row", "doc_id")


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """The mixed corpus: the rows of `docs`, each as often as it is taken."""
    taken = _with_copies(_measured(docs, F.struct("*")), weights).where("copies > 0")
    return taken.select("row", F.explode(F.expr("sequence(1, copies)")).alias("copy")).select("row.*")


def document_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's size and the words that the mix takes from it, with the
    size and target of its source."""
    shares = balance(read_table(spark, tables_dir, "documents"))
    return shares.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
