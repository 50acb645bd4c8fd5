"""Where jobs write: fresh folders under the cluster's shared work folder.

Every write goes to a folder made for that run, never over a path that the
same plan reads (overwriting an input while reading it would destroy it).
The shared folder is `versionline.work.dir` when a job names one, else the
one the cluster names in `spark.checkpoint.dir`, else a `versionline_work`
folder in the session's warehouse (`spark.sql.warehouse.dir`), so written
tables survive the loss of any executor.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "versionline.work.dir"


def work_root(spark: SparkSession) -> str:
    """The shared folder jobs write to, read from the session."""
    root = spark.conf.get(WORK_DIR_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError(
                "no shared work folder: set spark.checkpoint.dir (or "
                f"{WORK_DIR_CONF}) to a folder every executor can reach"
            )
        root = warehouse.rstrip("/") + "/versionline_work"
    return root


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path under the work folder that no earlier run has used."""
    return os.path.join(work_root(spark), purpose, uuid.uuid4().hex)


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write `df` as Parquet to a new folder and return a DataFrame reading it.

    Reading the written files back cuts the lineage: later stages restart from
    the files instead of recomputing the plan, which is what lets a long job
    survive lost executors.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the session's checkpoint folder and return it.

    Used where one intermediate result feeds several branches of a plan:
    without it every branch would recompute (and re-shuffle) the whole
    upstream plan.  The checkpoint lives in the shared folder, so it also
    cuts the lineage a lost executor would otherwise replay, and it keeps the
    partitioning of the data it saves.
    """
    if not df.sparkSession.sparkContext.getCheckpointDir():
        df.sparkSession.sparkContext.setCheckpointDir(work_root(df.sparkSession))
    return df.checkpoint(eager=True)
