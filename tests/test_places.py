"""Towns over time against plain statements on small tables."""

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from helpers import history_df
from versionline.operators.levels import level_starts
from versionline.operators.walks import walk_shares
from versionline.plans.places import inflow_change_points, peak_occupancy, place_rank

LINKS = "source string, target string, weight double"


def test_shares_solve_the_walk(spark):
    rnd = random.Random(3)
    links = [(rnd.choice("ABCDEF"), rnd.choice("ABCDEFGH"), float(rnd.randrange(5))) for _ in range(30)]
    links += [(None, "A", 9.0), ("A", None, 9.0), ("B", "Z", None)]
    got = {r["node"]: r["share"] for r in walk_shares(spark.createDataFrame(links, LINKS)).collect()}
    known = [link for link in links if None not in link and link[2] > 0]
    names = sorted({link[0] for link in known} | {link[1] for link in known})
    chances = np.zeros((len(names), len(names)))
    for source, target, weight in known:
        chances[names.index(target), names.index(source)] += weight
    totals = chances.sum(axis=0)
    step = np.where(totals > 0, 0.85 * chances / np.where(totals > 0, totals, 1) + 0.15 / len(names), 1 / len(names))
    values, vectors = np.linalg.eig(step)
    want = np.real(vectors[:, np.argmax(np.real(values))])
    assert sorted(got) == names
    assert [got[name] for name in names] == pytest.approx(list(want / want.sum()), abs=1e-7)


def test_levels_are_the_likeliest(spark):
    def cost(counts, starts):
        parts = [counts[a:b] for a, b in itertools.pairwise([*starts, len(counts)])]
        return sum(3.0 - (sum(part) * math.log(sum(part) / len(part)) if sum(part) else 0) for part in parts)

    rnd = random.Random(5)
    for _ in range(40):
        counts = [rnd.randrange(3) if rnd.random() < 0.5 else rnd.randrange(30) for _ in range(rnd.randrange(1, 10))]
        ways = [(0, *cut) for size in range(len(counts)) for cut in itertools.combinations(range(1, len(counts)), size)]
        assert cost(counts, level_starts(np.array(counts), 3.0)) == pytest.approx(min(cost(counts, way) for way in ways))


def test_a_town_that_fills_up(spark, tmp_path):
    # Made-up arrivals: two a month in one town, ten a month from 2012 on; the other town is steady.
    rows, client = [], itertools.count()
    for year, month in itertools.product(range(2010, 2014), range(1, 13)):
        for town, arrivals in (("Grows", 10 if year >= 2012 else 2), ("Steady", 3)):
            rows += [(next(client), f"1 Road, {town}", f"05-{month:02}-{year}", None, True) for _ in range(arrivals)]
    history_df(spark, rows + rows[:5] + [(1, "no town", "05-01-2010", None, True), (2, None, "bad", None, True)]).write.parquet(f"{tmp_path}/address_history.parquet")
    found = [tuple(r) for r in inflow_change_points(spark, str(tmp_path)).collect()]
    assert found == [("Grows", dt.date(2012, 1, 1), 2.0, 10.0)]


def test_no_history(spark, tmp_path):
    history_df(spark, []).write.parquet(f"{tmp_path}/address_history.parquet")
    for job in (peak_occupancy, place_rank, inflow_change_points):
        assert job(spark, str(tmp_path)).collect() == []
