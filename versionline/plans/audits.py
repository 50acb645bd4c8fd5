"""Quality checks of stored histories and of the feed against its manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versionline.functions.dates import day_first_date
from versionline.functions.text import normalize_address
from versionline.operators.ordering import neighbour_values
from versionline.operators.versions import HISTORY_COLUMNS, with_dates
from versionline.sources import read_batches, read_history, read_updates

UPDATE_CONTENT = ["Id", "firstName", "lastName", "address", "movedIn"]


def history_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per client: rows, current rows, open rows (NULL end), rows with an
    invalid start, and exact copies (rows minus distinct rows)."""
    h = read_history(spark, base_dir)
    # Counting per distinct row first makes "copies" a by-product and lets the
    # second aggregation run over distinct rows only.
    per_row = h.groupBy(*HISTORY_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    n = F.col("n")
    return per_row.groupBy("Id").agg(
        F.sum(n).alias("versions"),
        F.sum(F.when(F.col("status"), n).otherwise(0)).alias("current_rows"),
        F.sum(F.when(F.col("movedOut").isNull(), n).otherwise(0)).alias("open_rows"),
        F.sum(F.when(day_first_date("movedIn").isNull(), n).otherwise(0)).alias("bad_dates"),
        (F.sum(n) - F.count(F.lit(1))).alias("copies"),
    )


def history_gaps_overlaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consecutive distinct stored versions whose stated end is not the next
    start: 'open' (no end), 'bad_end' (invalid end), 'gap' or 'overlap'."""
    rows = with_dates(read_history(spark, base_dir).dropDuplicates()).where(F.col("start_d").isNotNull())
    rows = rows.withColumn("end_missing", F.col("end_d").isNull().cast("int"))
    ties = ["end_missing", "end_d", "address", "firstName", "lastName", "movedOut", "status"]
    paired = neighbour_values(
        rows, ["Id"], "start_d", ties, ["movedIn", "start_d"], ["next_movedIn", "next_d"], "next"
    )
    broken = paired.where(F.col("next_movedIn").isNotNull() & ~F.col("movedOut").eqNullSafe(F.col("next_movedIn")))
    kind = (
        F.when(F.col("movedOut").isNull(), "open")
        .when(F.col("end_d").isNull(), "bad_end")
        .when(F.col("end_d") < F.col("next_d"), "gap")
        .otherwise("overlap")
    )
    return broken.select("Id", "movedIn", "movedOut", "next_movedIn", kind.alias("kind"))


def current_flag_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clients whose distinct stored rows hold no current row or several."""
    rows = read_history(spark, base_dir).dropDuplicates()
    counts = rows.groupBy("Id").agg(F.sum(F.col("status").cast("long")).alias("current_rows"))
    return counts.withColumn("current_rows", F.coalesce("current_rows", F.lit(0))).where(F.col("current_rows") != 1)


def invalid_history_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored rows with an invalid start or a present but invalid end, naming
    which ('movedIn', 'movedOut' or 'both')."""
    h = with_dates(read_history(spark, base_dir))
    bad_in = F.col("start_d").isNull()
    bad_out = F.col("movedOut").isNotNull() & F.col("end_d").isNull()
    field = F.when(bad_in & bad_out, "both").when(bad_in, "movedIn").when(bad_out, "movedOut")
    return h.withColumn("field", field).where(F.col("field").isNotNull()).select(*HISTORY_COLUMNS, "field")


def duplicate_history_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct stored rows occurring more than once, with their count."""
    h = read_history(spark, base_dir)
    return h.groupBy(*HISTORY_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def stale_status_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored rows whose flag contradicts their end: current with an end, or
    not current without one (the text 'Null' counts as an end)."""
    h = read_history(spark, base_dir)
    wrong = (F.col("status") & F.col("movedOut").isNotNull()) | (~F.col("status") & F.col("movedOut").isNull())
    return h.where(wrong)


def batch_manifest_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every batch in the manifest or the feed with its declared and actual row
    counts and an issue: 'missing_manifest', 'no_declared', 'count_mismatch' or
    'ok'."""
    return manifest_issues(read_updates(spark, base_dir), read_batches(spark, base_dir))


def manifest_issues(updates: DataFrame, batches: DataFrame) -> DataFrame:
    """Batches of the feed and the manifest with declared and actual row counts
    and the issue found, as in `batch_manifest_check`."""
    actual = updates.groupBy("batch_id").agg(F.count(F.lit(1)).alias("actual_rows"))
    manifest = batches.select("batch_id", "declared_rows", F.lit(True).alias("listed"))
    both = manifest.join(actual, "batch_id", "full_outer").withColumn(
        "actual_rows", F.coalesce("actual_rows", F.lit(0).cast("long"))
    )
    issue = (
        F.when(F.col("listed").isNull(), "missing_manifest")
        .when(F.col("declared_rows").isNull(), "no_declared")
        .when(F.col("declared_rows") != F.col("actual_rows"), "count_mismatch")
        .otherwise("ok")
    )
    return both.select(
        "batch_id",
        "declared_rows",
        "actual_rows",
        issue.alias("issue"),
    )


def replayed_batch_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each re-sent batch with its row count, the original's, and whether both
    carry the same multiset of rows."""
    updates, batches = read_updates(spark, base_dir), read_batches(spark, base_dir)
    content = [*UPDATE_CONTENT, "captured_at"]
    replays = batches.where(F.col("replay_of").isNotNull()).select("batch_id", "replay_of")
    per_batch = updates.groupBy("batch_id", *content).agg(F.count(F.lit(1)).alias("n"))
    # Rows of the re-send count +n, rows of the original -n; the multisets are
    # equal exactly when every content row sums to zero.  Grouping compares
    # NULLs as equal, which a join would not.
    resent = per_batch.join(replays, "batch_id").select(F.col("batch_id").alias("pair"), *content, "n")
    original = per_batch.withColumnRenamed("batch_id", "replay_of").join(replays, "replay_of").select(
        F.col("batch_id").alias("pair"), *content, (-F.col("n")).alias("n")
    )
    balance = resent.unionByName(original).groupBy("pair", *content).agg(F.sum("n").alias("d"))
    per_pair = balance.groupBy("pair").agg(
        F.sum(F.greatest("d", F.lit(0))).alias("extra"),
        F.max(F.abs("d")).alias("off"),
    )
    rows = updates.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"))
    out = (
        replays.join(per_pair, replays.batch_id == per_pair.pair, "left")
        .join(rows, "batch_id", "left")
        .join(rows.select(F.col("batch_id").alias("replay_of"), F.col("rows").alias("original_rows")), "replay_of", "left")
    )
    return out.select(
        "batch_id",
        "replay_of",
        F.coalesce("rows", F.lit(0)).alias("rows"),
        F.coalesce("original_rows", F.lit(0)).alias("original_rows"),
        (F.coalesce("off", F.lit(0)) == 0).alias("same_content"),
    )


def update_lateness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sending channel: feed rows, rows arriving over 24 hours after capture,
    and the largest delay in whole seconds."""
    updates, batches = read_updates(spark, base_dir), read_batches(spark, base_dir)
    joined = updates.select("batch_id", "captured_at").join(
        batches.select("batch_id", "source", "received_at"), "batch_id", "left"
    )
    delay_us = F.unix_micros("received_at") - F.unix_micros("captured_at")
    joined = joined.withColumn("delay_us", delay_us)
    return joined.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum((F.col("delay_us") > 24 * 3600 * 1_000_000).cast("long")).alias("late_rows"),
        F.floor(F.max("delay_us") / 1_000_000).cast("long").alias("max_delay_seconds"),
    ).withColumn("late_rows", F.coalesce("late_rows", F.lit(0)))


def address_text_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Addresses written in several ways that differ only in case or spacing:
    per normalised form, the number of raw spellings and rows carrying them."""
    addresses = (
        read_history(spark, base_dir)
        .select("address")
        .unionByName(read_updates(spark, base_dir).select("address"))
        .where(F.col("address").isNotNull())
    )
    per_raw = addresses.groupBy("address").agg(F.count(F.lit(1)).alias("n"))
    per_norm = per_raw.groupBy(normalize_address("address").alias("norm")).agg(
        F.count(F.lit(1)).alias("variants"), F.sum("n").alias("rows")
    )
    return per_norm.where(F.col("variants") > 1)


def parse_move_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct date text of the history and the feed with its parsed
    date, NULL unless it is exactly dd-MM-yyyy of a real day."""
    h = read_history(spark, base_dir)
    texts = (
        h.select(F.col("movedIn").alias("text"))
        .unionByName(h.select(F.col("movedOut").alias("text")))
        .unionByName(read_updates(spark, base_dir).select(F.col("movedIn").alias("text")))
        .where(F.col("text").isNotNull())
        .dropDuplicates()
    )
    return texts.withColumn("parsed", day_first_date("text"))


def feed_batch_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed batch: its manifest source, arrival and re-send link, and the
    rows it carries: all, distinct clients, rows the timeline merge rejects,
    exact repeats within the batch, and rows recorded over 24 hours before
    the batch arrived."""
    updates, batches = read_updates(spark, base_dir), read_batches(spark, base_dir)
    rows = updates.join(batches.select("batch_id", "received_at"), "batch_id", "left")
    bad = F.col("Id").isNull() | day_first_date("movedIn").isNull()
    late = (F.unix_micros("received_at") - F.unix_micros("captured_at")) > 24 * 3600 * 1_000_000
    # Exact repeats are counted per distinct row first, so the per-batch
    # aggregation needs no distinct over whole rows.
    per_row = rows.groupBy("batch_id", *UPDATE_CONTENT).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(bad.cast("long")).alias("bad"),
        F.sum(F.coalesce(late, F.lit(False)).cast("long")).alias("late"),
    )
    per_batch = per_row.groupBy("batch_id").agg(
        F.sum("n").alias("rows"),
        F.countDistinct("Id").alias("clients"),
        F.sum("bad").alias("rejected_rows"),
        (F.sum("n") - F.count(F.lit(1))).alias("repeated_rows"),
        F.sum("late").alias("late_rows"),
    )
    return per_batch.join(batches.select("batch_id", "source", "received_at", "replay_of"), "batch_id", "left").select(
        "batch_id", "source", "received_at", "replay_of", "rows", "clients", "rejected_rows", "repeated_rows", "late_rows"
    )


#: Findings of `address_history_audit_summary`.
FINDINGS = ("bad_date", "stale_flag", "duplicate", "no_current", "several_current", "open", "bad_end", "gap", "overlap")


def address_history_audit_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per kind of audit finding on the stored history: how many there
    are, for how many clients, and one of these clients; zeros for none."""
    flags = current_flag_violations(spark, base_dir)
    found = [
        invalid_history_dates(spark, base_dir).select("Id", F.lit("bad_date").alias("finding")),
        stale_status_flags(spark, base_dir).select("Id", F.lit("stale_flag").alias("finding")),
        duplicate_history_rows(spark, base_dir).select("Id", F.lit("duplicate").alias("finding")),
        flags.select("Id", F.when(F.col("current_rows") == 0, "no_current").otherwise("several_current").alias("finding")),
        history_gaps_overlaps(spark, base_dir).select("Id", F.col("kind").alias("finding")),
    ]
    rows = found[0]
    for more in found[1:]:
        rows = rows.unionByName(more)
    # Per client first, so that distinct clients are counted without a set.
    clients = rows.groupBy("finding", "Id").agg(F.count(F.lit(1)).alias("n"))
    counts = clients.groupBy("finding").agg(F.sum("n").alias("findings"), F.count("Id").alias("clients"), F.min("Id").alias("sample_id"))
    kinds = spark.createDataFrame([(name,) for name in FINDINGS], "finding string")
    zero = F.lit(0).cast("long")
    return kinds.join(counts, "finding", "left").select(
        "finding", F.coalesce("findings", zero).alias("findings"), F.coalesce("clients", zero).alias("clients"), "sample_id"
    )
