"""What the operators of this package share: table reading and words."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word is a longest run of characters other than these: space, tab, line
#: feed, vertical tab, form feed and carriage return.  `bytes.split()` in
#: Python cuts at exactly the same characters.
BLANK = r"[\x20\x09-\x0D]"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"{BLANK}+"), "")
