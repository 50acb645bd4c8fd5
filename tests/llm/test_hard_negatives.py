"""Mined negatives against a plain search over all rows."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from versionline.llm.hard_negatives import bit_planes, hard_negatives, scores, subset_sums

ROWS = "vec_id long, label int, embedding array<double>, is_anchor string, row int, components int"


def plain_negatives(rows, every, positives=5, negatives=10):
    whole = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows]
    found = set()
    for i, label, v in whole:
        if i % every:
            continue
        score = {j: sum(a * b for a, b in zip(v, w)) for j, _, w in whole}
        order = sorted(whole, key=lambda r: (-score[r[0]], r[0]))
        for p in [j for j, other, _ in order if other == label and j != i][:positives]:
            fits = [j for j, other, _ in order if other != label and 30 * score[p] <= 100 * score[j] <= 90 * score[p]]
            found |= {(i, p, rank, j, score[p], score[j]) for rank, j in enumerate(fits[:negatives], 1)}
    return found


@pytest.mark.parametrize("sizes", [(8192, 4096), (40, 2)])
def test_equals_plain_search(spark, sizes):
    rnd = random.Random(7)
    rows = [(i, rnd.randrange(4), [rnd.gauss(0.2, 0.4) for _ in range(rnd.choice([11, 11, 3]))]) for i in range(400)]
    rows += [(i, i % 3, [0.5] * 11) for i in range(400, 500)]  # ties
    odd = [(1000, None, [1.0]), (1100, 1, None), (1200, 1, [None, 1.0]), (1300, 1, [math.nan]), (1400, 1, [math.inf]), (None, 1, [1.0])]
    odd += [(1500, 99, [1.0]), (1501, 2, []), rows[0], rows[7]]
    table = spark.createDataFrame([(*r, "x", 1, 2) for r in rows + odd], ROWS).repartition(3)
    found = hard_negatives(table, F.col("vec_id") % 25 == 0, rows_per_tile=sizes[0], anchors_per_block=sizes[1]).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == plain_negatives(rows + odd[6:8], 25)


def test_empty_table(spark):
    assert hard_negatives(spark.createDataFrame([], ROWS), F.col("vec_id") % 25 == 0).isEmpty()


@pytest.mark.parametrize("largest", [0, 1, 127, 128, 1 << 20])
def test_lookups_are_exact_inner_products(largest):
    rnd = np.random.default_rng(largest)
    rows, anchors = (rnd.integers(-largest - 1, largest + 1, (n, 24)) for n in (50, 9))
    assert (scores(bit_planes(rows), subset_sums(anchors)) == rows @ anchors.T).all()
