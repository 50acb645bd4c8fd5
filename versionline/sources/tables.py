"""Declared schemas and Parquet readers of the four tables.

Reading with a declared schema (rather than inferring it from the files)
pins column types, so a writer that changes a type fails the read instead of
silently changing results.  Readers return plain lazy DataFrames: Catalyst
prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("Id", T.LongType()),
        T.StructField("firstName", T.StringType()),
        T.StructField("lastName", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("movedIn", T.StringType()),
        T.StructField("movedOut", T.StringType()),
        T.StructField("status", T.BooleanType()),
    ]
)

UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("Id", T.LongType()),
        T.StructField("firstName", T.StringType()),
        T.StructField("lastName", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("movedIn", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("captured_at", T.TimestampType()),
    ]
)

BATCHES_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("declared_rows", T.LongType()),
        T.StructField("replay_of", T.LongType()),
    ]
)

DELIVERIES_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("shipped_at", T.TimestampType()),
        T.StructField("label_address", T.StringType()),
        T.StructField("carrier", T.StringType()),
        T.StructField("weight_kg", T.DoubleType()),
        T.StructField("fee", T.DoubleType()),
    ]
)

EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("occurred_at", T.TimestampType()),
        T.StructField("kind", T.StringType()),
        T.StructField("amount", T.DoubleType()),
    ]
)


def table_path(base_dir: str, name: str) -> str:
    """Location of table `name` under a folder of Parquet tables."""
    return os.path.join(base_dir, f"{name}.parquet")


def _read(spark: SparkSession, base_dir: str, name: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(base_dir, name))


def read_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored history: one row per version."""
    return _read(spark, base_dir, "address_history", HISTORY_SCHEMA)


def read_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw change feed: one row per reported move."""
    return _read(spark, base_dir, "address_updates", UPDATES_SCHEMA)


def read_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Manifest of feed batches: one row per batch."""
    return _read(spark, base_dir, "update_batches", BATCHES_SCHEMA)


def read_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parcels sent to clients: one row per parcel."""
    return _read(spark, base_dir, "deliveries", DELIVERIES_SCHEMA)


def read_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events of clients: one row per delivered event."""
    return _read(spark, base_dir, "client_events", EVENTS_SCHEMA)
