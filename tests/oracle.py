"""Compare a Spark result with a DuckDB statement as multisets of rows."""

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["address_history", "address_updates", "update_batches", "deliveries"]


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


def norm_value(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, (int, decimal.Decimal)) and not isinstance(v, bool):
        if isinstance(v, decimal.Decimal) and v != v.to_integral_value():
            return round(float(v), 6)
        return int(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def bag(rows):
    return Counter(tuple(norm_value(v) for v in r) for r in rows)


def diff(spark_rows, duck_rows, limit=5):
    a, b = bag(spark_rows), bag(duck_rows)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return only_a, only_b, sum(a.values()), sum(b.values())
