"""Links between records of the same people in two tables without a common key.

How much it says that two records agree in a column is learned from the data
(Fellegi and Sunter's model): random pairs show how often strangers agree, and
expectation-maximisation over the candidate pairs how often the same person
does.  Each account has at most one client, so its candidates share one chance.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from versionline.functions.dates import day_first_date
from versionline.sources.sinks import materialize

COLUMNS = ("firstName", "lastName", "address", "movedIn")
#: How a column of two records compares.
DIFFERENT, CLOSE, EQUAL, MISSING = range(4)
CLOSE_DAYS = 3


def _agreement(name: str) -> Column:
    left, right = F.col(f"a_{name}"), F.col(f"b_{name}")
    close = F.levenshtein(left, right, 1) >= 0
    if name == "movedIn":
        close = F.abs(F.datediff(day_first_date(left), day_first_date(right))) <= CLOSE_DAYS
    known = F.when(left == right, EQUAL).when(close, CLOSE).otherwise(DIFFERENT)
    return F.when(left.isNull() | right.isNull(), MISSING).otherwise(known)


def _patterns(pairs: DataFrame) -> DataFrame:
    """`pairs` with the agreement of all columns as one number in base 4."""
    levels = [_agreement(name) * 4**at for at, name in enumerate(COLUMNS)]
    return pairs.select("account_id", "Id", reduce(Column.__add__, levels).alias("pattern"))


def _shares(counts: dict[int, float]) -> np.ndarray:
    """(column, level) shares of weighted patterns, none of them zero."""
    found = np.full((len(COLUMNS), 4), 0.1)
    for pattern, weight in counts.items():
        for at in range(len(COLUMNS)):
            found[at, pattern // 4**at % 4] += weight
    return found / found.sum(1, keepdims=True)


def candidate_pairs(accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """Distinct pairs that are equal in all columns but one, with both sides'
    values as a_* and b_*.  NULLs are equal, but two of the equal columns must
    have a value."""
    found = []
    for same in combinations(COLUMNS, len(COLUMNS) - 1):
        filled = reduce(Column.__add__, [F.col(f"a_{name}").isNotNull().cast("int") for name in same]) >= 2
        found.append(accounts.where(filled).join(clients, [F.col(f"a_{name}").eqNullSafe(F.col(f"b_{name}")) for name in same]))
    return reduce(DataFrame.unionByName, found).distinct()


def link_records(accounts: DataFrame, clients: DataFrame, rounds: int = 8) -> DataFrame:
    """(account_id, Id, probability) for each account that most likely is one of
    the clients.

    `accounts` has account_id, `clients` has Id, and both have firstName,
    lastName, address and movedIn (`dd-MM-yyyy`); ids are never compared.  An
    account can be linked if at most one column is written differently or
    missing on one side.  One whose best clients are equally likely gets no link, as
    does one more likely to be new.  Clients equal in all columns can't be told
    apart and count as one candidate with no link either.
    """
    left = accounts.select("account_id", *[F.col(name).alias(f"a_{name}") for name in COLUMNS])
    people = clients.groupBy(*[F.col(name).alias(f"b_{name}") for name in COLUMNS]).agg(F.min("Id").alias("Id"), F.count("*").alias("alike"))
    people = materialize(people)
    n_people = people.count()
    alone = people.where("alike = 1").drop("alike")

    # As many random pairs as there are people show how strangers compare.
    drawn = lambda key, salt: F.pmod(F.xxhash64(key, F.lit(salt)), F.lit(max(1, n_people)))
    strangers = left.withColumn("draw", drawn("account_id", 1)).join(alone.withColumn("draw", drawn("Id", 2)), "draw")
    by_chance = _shares({row["pattern"]: row["count"] for row in _patterns(strangers).groupBy("pattern").count().collect()})

    pairs = materialize(_patterns(candidate_pairs(left, alone)))
    same = np.tile([0.02, 0.04, 0.9, 0.04], (len(COLUMNS), 1))
    known, total = 0.5, max(1, left.count())
    rivals = Window.partitionBy("account_id")
    for step in range(rounds + 1):
        ratio = same / by_chance
        odds = [float(np.prod([ratio[at, p // 4**at % 4] for at in range(len(COLUMNS))])) * known / (1 - known) / max(1, n_people) for p in range(4 ** len(COLUMNS))]
        weighed = pairs.withColumn("odds", F.element_at(F.array(*map(F.lit, odds)), F.col("pattern") + 1))
        weighed = weighed.withColumn("probability", F.col("odds") / (1 + F.sum("odds").over(rivals)))
        if step < rounds:
            # One row per pattern, of which there are at most 256.
            counts = {row["pattern"]: row["weight"] for row in weighed.groupBy("pattern").agg(F.sum("probability").alias("weight")).collect()}
            same, known = _shares(counts), min(0.999, max(0.001, sum(counts.values()) / total))
    return weighed.where("probability > 0.5").select("account_id", "Id", "probability")
