"""Builders for small history and update tables used across the tests."""

from collections import Counter

from versionline.sources.tables import HISTORY_SCHEMA, UPDATES_SCHEMA

UPDATE5 = "Id bigint, firstName string, lastName string, address string, movedIn string"


def history_df(spark, rows, first="Ann", last="Lee"):
    """Rows are (Id, address, movedIn, movedOut, status) or full 7-tuples."""
    full = [r if len(r) == 7 else (r[0], first, last, r[1], r[2], r[3], r[4]) for r in rows]
    return spark.createDataFrame(full, HISTORY_SCHEMA)


def updates_df(spark, rows, first="Ann", last="Lee"):
    """Rows are (Id, address, movedIn) or 5-tuples; batch and capture time are filled in."""
    import datetime as dt

    t0 = dt.datetime(2025, 1, 1, 12, 0, 0)
    full = [
        (r[0], first, last, r[1], r[2], 1, t0) if len(r) == 3 else (*r, 1, t0)
        for r in rows
    ]
    return spark.createDataFrame(full, UPDATES_SCHEMA)


def short(df):
    """Multiset of (Id, address, movedIn, movedOut, status)."""
    return Counter(tuple(r) for r in df.select("Id", "address", "movedIn", "movedOut", "status").collect())


def bag(rows):
    return Counter(tuple(r) for r in rows)
