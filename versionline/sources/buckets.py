"""Tables of clients that grow step by step, where a step writes only what it changes.

A step writes all rows of the clients that it touches, as a layer over the earlier
ones; readers take each client's rows from the newest layer that has any.  Rows lie
in buckets of clients, so that a step reads only buckets with clients that it touches.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

_STEP = "_written_by_step"

#: How a job records the layers of a table.
LAYERS_DDL = "array<struct<step:bigint,folder:string,rows:bigint>>"


@dataclass(frozen=True)
class Buckets:
    """How clients are dealt to buckets.

    Choose `count` by the size of the table: a bucket should fill a few files.  It
    is part of the folders' names, so reading a table with another count fails.
    """

    count: int = 32

    @property
    def column(self) -> str:
        return f"bucket_of_{self.count}"

    def add(self, df: DataFrame) -> DataFrame:
        """Add the bucket of each row's client."""
        return df.withColumn(self.column, F.pmod(F.xxhash64("Id"), F.lit(self.count)).cast("int"))

    def of(self, df: DataFrame) -> list[int]:
        """The buckets that have rows of `df`, at most `count`."""
        return sorted(row[0] for row in self.add(df.select("Id")).select(self.column).distinct().collect())


class Layer(NamedTuple):
    """The rows that one step wrote."""

    step: int
    folder: str
    rows: int


def _outgrown(layers: tuple[Layer, ...]) -> tuple[Layer, ...]:
    """The last layers, which the next step writes anew with its own rows.

    A layer is taken in once those after it hold half as many rows or more.  So
    a table keeps few layers, and a row is written again only as often as the
    changes after it double.
    """
    first, rows = len(layers), 0
    for place in range(len(layers) - 1, 0, -1):
        rows += layers[place].rows
        if layers[place - 1].rows > 2 * rows:
            break
        first = place - 1
    return layers[first:]


@dataclass(frozen=True)
class LayeredTable:
    """A table with an `Id` column as of one step; later steps make new values."""

    schema: StructType
    buckets: Buckets = Buckets()
    layers: tuple[Layer, ...] = ()

    def with_layers(self, recorded: Iterable[tuple]) -> LayeredTable:
        """The table with the layers that a job has recorded."""
        return LayeredTable(self.schema, self.buckets, tuple(Layer(*layer) for layer in recorded))

    def read(self, spark: SparkSession, buckets: Collection[int] | None = None) -> DataFrame:
        """The current rows of all buckets, or of some."""
        return self._newest(spark, self.layers, buckets)

    def replace(self, rows: DataFrame, touched: DataFrame, folder: str) -> LayeredTable:
        """Write `rows`, all that the clients of `touched` now have, to a new folder.

        A client that had rows must keep some.  Rows without a client are added to
        those that the table has.  The first step writes the whole table.
        """
        spark, taken = rows.sparkSession, _outgrown(self.layers)
        rows = rows.select(*self.schema.fieldNames())
        if taken:
            rows = rows.unionByName(self._newest(spark, taken).join(touched.select("Id").distinct(), "Id", "left_anti"))
        step, column = 1 + max((layer.step for layer in self.layers), default=0), self.buckets.column
        self.buckets.add(rows).hint("rebalance", column).write.partitionBy(column).parquet(folder)
        written = Layer(step, folder, spark.read.schema(f"{column} int").parquet(folder).count())
        kept = self.layers[: len(self.layers) - len(taken)]
        return self.with_layers([*kept, written] if written.rows else kept)

    def _newest(self, spark: SparkSession, layers: tuple[Layer, ...], buckets: Collection[int] | None = None) -> DataFrame:
        """Each client's rows in the newest of some layers that has any."""
        if not layers:
            return spark.createDataFrame([], self.schema)
        schema = StructType([*self.schema.fields, StructField(self.buckets.column, IntegerType())])
        stored = []
        for layer in layers:
            rows = spark.read.schema(schema).parquet(layer.folder)
            rows = rows if buckets is None else rows.where(F.col(self.buckets.column).isin(list(buckets)))
            stored.append(rows.withColumn(_STEP, F.lit(layer.step)))
        rows = reduce(DataFrame.unionByName, stored)
        if len(layers) > 1:
            # Only clients of later layers are looked up; they are few beside the first.
            newest = reduce(DataFrame.unionByName, stored[1:]).groupBy("Id").agg(F.max(_STEP).alias("newest"))
            rows = rows.join(newest, "Id", "left").where(F.col("newest").isNull() | (F.col(_STEP) == F.col("newest")))
        return rows.select(*self.schema.fieldNames())
