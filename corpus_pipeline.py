"""From raw documents to a training mix, in five stages.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps,
with the columns of `docs`.  `run` writes the result of every stage and reads it
back for the next one, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versionline.llm.common import read_table
from versionline.llm.decontamination import drop_contaminated
from versionline.llm.mixing import mix
from versionline.llm.quality_rules import keep_good_documents
from versionline.llm.repeated_passages import shorten_repeated_passages
from versionline.llm.simhash_dedup import near_duplicates
from versionline.sources.sinks import new_folder, write_snapshot


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality policy rejects."""
    return keep_good_documents(docs)


def near_duplicate_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, its first document."""
    # An id can be missing, or stand for several texts; a hash of the text names
    # rows that are equal.  Documents without an id come last.
    marked = docs.select(F.struct("*").alias("row"), F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id").alias("place"), F.xxhash64("text").alias("hash"))
    groups = near_duplicates(marked.select(F.col("hash").alias("doc_id"), "row.text", "place"), others=("place",))
    first = groups.groupBy("component_id").agg(F.min(F.struct("place", F.col("doc_id").alias("hash"))).alias("first"))
    kept = marked.join(first.select("first.hash", F.col("first.place").alias("first_place")), "hash").where(F.col("place").eqNullSafe(F.col("first_place")))
    return kept.dropDuplicates(["hash"]).select("row.*")


def repeated_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut long passages that an earlier document has."""
    cut = shorten_repeated_passages(docs)
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its share."""
    return mix(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicate documents", near_duplicate_documents),
    ("repeated text", repeated_text),
    ("benchmark items", benchmark_items),
    ("source mix", source_mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in `tables_dir`."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = write_snapshot(stage(spark, docs, tables_dir), new_folder(spark, "corpus"))
    return docs
