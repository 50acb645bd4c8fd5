"""Run one job from the command line and write its result as Parquet.

    python -m versionline JOB TABLES_DIR OUT_DIR [STATE_DIR]
    python -m versionline --list

TABLES_DIR holds the tables as `<name>.parquet`; OUT_DIR must not exist yet.
Jobs that keep intermediate state write it under the session's work folder
(`versionline.work.dir`, else `spark.checkpoint.dir`), or in STATE_DIR: given the
STATE_DIR of an earlier run, such a job goes on from where that run ended.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from versionline.plans.catalog import find_job, jobs


def main(argv: list[str]) -> int:
    """List the jobs, or run one and write its result; returns the exit code."""
    if argv[:1] == ["--list"]:
        for name, fn in jobs().items():
            summary = (fn.__doc__ or "").strip().split("\n")[0]
            print(f"{name:40s} {summary}")
        return 0
    if len(argv) not in (3, 4):
        print(__doc__)
        return 2
    name, tables, out, *state = argv
    spark = SparkSession.builder.appName(f"versionline {name}").getOrCreate()
    find_job(name)(spark, tables, *state).write.parquet(out)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
