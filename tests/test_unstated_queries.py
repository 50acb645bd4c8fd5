"""Queries whose result has no SQL statement here, checked against a
brute-force computation, a tolerance, or a round trip."""

import datetime as dt
import os
import tempfile
from collections import defaultdict

import duckdb
import pyarrow.parquet as pq
import pytest

from versionline.plans import estimates, feed, households
from versionline.plans.feed import ingest_feed
from versionline.sources import read_batches, read_updates

from oracle import duck
from plain_timeline import parse


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def _components(history_rows):
    """Union-find over all pairs of different Ids sharing an address with
    overlapping periods (brute force within each address)."""
    by_addr = defaultdict(list)
    for r in history_rows:
        s = parse(r["movedIn"])
        if s is None or r["address"] is None:
            continue
        e = parse(r["movedOut"]) or dt.date.max
        if e > s:
            by_addr[r["address"]].append((r["Id"], s, e))
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    linked = set()
    for stays in by_addr.values():
        for i in range(len(stays)):
            for j in range(i + 1, len(stays)):
                a, b = stays[i], stays[j]
                if a[0] != b[0] and a[1] < b[2] and b[1] < a[2]:
                    linked.update((a[0], b[0]))
                    ra, rb = find(a[0]), find(b[0])
                    parent[max(ra, rb)] = min(ra, rb)
    return {i: find(i) for i in linked}


def test_household_components_brute_force(spark, odd):
    rows = pq.read_table(os.path.join(odd, "address_history.parquet")).to_pylist()
    want = _components(rows)
    got = {r["Id"]: r["household"] for r in households.household_components(spark, odd).collect()}
    assert got == want


def test_household_chain_made_up(spark):
    from versionline.plans.households import connected_labels, overlap_groups
    from helpers import history_df

    # Made-up chain: 1 and 2 overlap at A, 2 and 3 at B, 4 alone at A later.
    h = history_df(spark, [
        (1, "A", "01-01-2010", "01-01-2012", False), (2, "A", "01-06-2011", "01-01-2013", False),
        (2, "B", "01-01-2013", None, True), (3, "B", "01-01-2020", None, True),
        (4, "A", "01-01-2012", "01-01-2011", False), (5, "C", "01-01-2010", None, True),
    ])
    got = {r["Id"]: r["label"] for r in connected_labels(spark, overlap_groups(h)).collect()}
    assert got == {1: 1, 2: 1, 3: 1}


def test_approx_distinct_addresses_within_tolerance(spark, odd):
    got = {r["place"]: r["addresses"] for r in estimates.approx_distinct_addresses_by_place(spark, odd).collect()}
    con = duck(odd)
    exact = dict(con.execute("""
        SELECT CASE WHEN strpos(address, ',') > 0 THEN trim(split_part(address, ',', 2)) END,
               count(DISTINCT lower(trim(regexp_replace(address, '\\s+', ' ', 'g'))))
        FROM (SELECT address FROM address_history UNION ALL SELECT address FROM address_updates)
        WHERE address IS NOT NULL GROUP BY 1""").fetchall())
    assert set(got) == set(exact)
    for place, n in exact.items():
        if n < 100:
            assert got[place] == n, place
        else:
            assert abs(got[place] - n) <= 0.05 * n, place


def test_feed_clients_per_day_within_tolerance(spark, odd):
    got = {r["day"]: (r["rows"], r["clients"]) for r in estimates.approx_feed_clients_per_day(spark, odd).collect()}
    exact = {d: (n, c) for d, n, c in duck(odd).execute("""
        SELECT CAST(timezone('UTC', captured_at) AS DATE), count(*), count(DISTINCT Id)
        FROM address_updates GROUP BY 1""").fetchall()}
    assert set(got) == set(exact)
    for day, (n, c) in exact.items():
        assert got[day][0] == n
        assert got[day][1] == c if c < 100 else abs(got[day][1] - c) <= 0.02 * c


def test_stay_length_quantiles_rank_error(spark, odd):
    row = estimates.stay_length_quantiles(spark, odd).collect()[0]
    days = sorted(d for (d,) in duck(odd).execute("""
        SELECT e - d FROM (SELECT DISTINCT Id, address, movedIn, movedOut,
          CASE WHEN regexp_full_match(movedIn, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(movedIn, '%d-%m-%Y') AS DATE) END AS d,
          CASE WHEN regexp_full_match(movedOut, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(movedOut, '%d-%m-%Y') AS DATE) END AS e
          FROM address_history) WHERE d IS NOT NULL AND e IS NOT NULL AND e >= d""").fetchall())
    n = len(days)
    assert row["stays"] == n
    for q, v in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
        lo = sum(1 for x in days if x < v)
        hi = sum(1 for x in days if x <= v)
        target = q * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n, (q, v)


def test_ingest_restart_skips_ingested_batches(spark, odd):
    log = os.path.join(tempfile.mkdtemp(prefix="ingest-", dir="/tmp"), "log")
    u, b = read_updates(spark, odd), read_batches(spark, odd)
    first_batches = [r["batch_id"] for r in u.select("batch_id").distinct().orderBy("batch_id").limit(3).collect()]
    part = ingest_feed(spark, u.where(u.batch_id.isin(first_batches)), b, log)
    assert part.count() > 0
    full = ingest_feed(spark, u, b, log)
    again = ingest_feed(spark, u, b, log)
    fresh = feed.ingest_update_feed(spark, odd)
    cols = full.columns
    assert sorted(map(tuple, full.select(*cols).collect()), key=repr) == sorted(map(tuple, fresh.select(*cols).collect()), key=repr)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, full.collect()), key=repr)
    staged = duckdb.sql(f"SELECT count(*) FROM read_parquet('{log}/staged/*/*.parquet')").fetchall()[0][0]
    assert staged == u.join(b.where("replay_of IS NOT NULL").select("batch_id"), "batch_id", "left_anti").count()


def test_components_of_a_long_chain_and_stars(spark):
    from versionline.operators.components import connected_components

    # A 300-node chain, two stars and an isolated edge, shuffled.
    chain = [(i, i + 1) for i in range(1, 300)]
    stars = [(1000, 1000 + k) for k in range(1, 40)] + [(2000 + k, 2000) for k in range(1, 5)]
    edges = chain[::-1] + stars + [(5000, 5001)]
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(edges, "u bigint, v bigint")).collect()}
    want = {**{i: 1 for i in range(1, 301)}, **{1000 + k: 1000 for k in range(0, 40)}, **{2000 + k: 2000 for k in range(0, 5)}, 5000: 5000, 5001: 5000}
    assert got == want
