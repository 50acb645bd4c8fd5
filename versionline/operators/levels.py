"""Months in which a series of counts changes its level."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def level_starts(counts: np.ndarray, penalty: float) -> list[int]:
    """Where the levels of a series start, the first one at 0.

    Of all ways to cut the series into levels, the likeliest is taken, where counts
    vary around their level as random arrivals do (Poisson) and each further level
    costs `penalty` in log-likelihood.
    """
    sums = np.concatenate([[0.0], np.cumsum(counts, dtype=float)])
    cost, start = np.zeros(len(sums)), np.zeros(len(sums), dtype=int)
    for end in range(1, len(sums)):
        total = sums[end] - sums[:end]
        costs = cost[:end] + penalty - total * np.log(np.maximum(total, 1) / np.arange(end, 0, -1))
        start[end] = np.argmin(costs)
        cost[end] = costs[start[end]]
    starts, end = [], len(counts)
    while end:
        end = int(start[end])
        starts.append(end)
    return starts[::-1]


def level_changes(monthly: DataFrame, first: dt.date, last: dt.date, key: str, penalty: float | None = None) -> DataFrame:
    """Months in which the level of a key's counts changes.

    `monthly` has `key`, `month` (its first day) and `number`, at most one row for each;
    months from `first` to `last` without a row count as 0.  Returns the key, the
    month in which the new level starts, and the mean count per month `before`
    and `after`, each up to the next change.  The default `penalty` is twice the
    logarithm of the number of months, so that chance alone seldom makes a level.

    A key has a row per month at most, however many rows were counted.
    """
    months = pd.date_range(first, last, freq="MS")
    cost = 2 * float(np.log(len(months))) if penalty is None else penalty

    def changes(rows: pd.DataFrame) -> pd.DataFrame:
        counts = rows.set_index(pd.DatetimeIndex(rows["month"]))["number"].reindex(months, fill_value=0).to_numpy()
        starts = level_starts(counts, cost)
        means = [float(part.mean()) for part in np.split(counts, starts[1:])]
        found = {key: rows[key].iloc[0], "month": months[starts[1:]].date, "before": means[:-1], "after": means[1:]}
        return pd.DataFrame(found, columns=[key, "month", "before", "after"])

    kind = monthly.schema[key].dataType.simpleString()
    return monthly.select(key, "month", F.col("number").cast("long")).groupBy(key).applyInPandas(changes, f"`{key}` {kind}, month date, before double, after double")
