"""What the merged history said at any past moment.

Feed rows become known one after another, and each can change the timeline of
its client.  Merging anew for every moment would repeat nearly all the work, so
the timelines are carried forward instead:

1. Reports are reduced to the winner per client, day and moment, and of those to
   the ones that beat all winners known before.  This needs no order across the
   days of a client, so a client with very many rows is spread over its days.
2. The few rows left pass, in the order in which they became known, through one
   timeline per client.  A new winner changes its own version, the next one and
   the end of the one before; only these are written.  Memory holds one
   timeline, at most a row per calendar day.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from versionline.functions.dates import day_first_date
from versionline.operators.merge import accepted_updates
from versionline.operators.skew import lookup_join
from versionline.sources.sinks import materialize
from versionline.spec import CLIENT_ADDRESS as SPEC

#: Versions with the period in which they were believed, in microseconds.
_BELIEFS = "Id long, firstName string, lastName string, address string, movedIn string, movedOut string, status boolean, known_from long, known_to long"
#: Fields of a change: its client, when it was known, its day and its values.
_CHANGE = ["Id", "known_at", "day", "firstName", "lastName", "address", "movedIn"]
_BATCH_ROWS = 10_000


class Timeline:
    """One client's versions as known at a moment that moves forward."""

    def __init__(self) -> None:
        self.winners: dict[int, tuple] = {}
        self.days: list[int] = []
        #: Days that start a version: the address differs from the day before.
        self.starts: list[int] = []
        #: Per start, the version believed now and since when.
        self.believed: dict[int, tuple[tuple, int]] = {}

    def _mark(self, day: int) -> None:
        """Settle whether `day` starts a version."""
        at = bisect_left(self.days, day)
        starts = at == 0 or self.winners[self.days[at - 1]][2] != self.winners[day][2]
        place = bisect_left(self.starts, day)
        known = place < len(self.starts) and self.starts[place] == day
        if starts and not known:
            self.starts.insert(place, day)
        elif known and not starts:
            del self.starts[place]

    def learn(self, moment: int, changes: list[tuple[int, tuple]]) -> Iterator[tuple[tuple, int, int]]:
        """Take in the new winners (day, values) of a moment; yields the versions
        no longer believed, with the period in which they were."""
        for day, values in changes:
            if day not in self.winners:
                insort(self.days, day)
            self.winners[day] = values
        near = set()
        for day, _ in changes:
            near.add(day)
            near.update(self.days[bisect_left(self.days, day) + 1 :][:1])
        for day in near:
            self._mark(day)
        for day in list(near):
            near.update(self.starts[: bisect_left(self.starts, day)][-1:])
        for day in near:
            place = bisect_left(self.starts, day)
            version = None
            if place < len(self.starts) and self.starts[place] == day:
                end = self.winners[self.starts[place + 1]][3] if place + 1 < len(self.starts) else None
                version = (*self.winners[day], end, end is None)
            before = self.believed.get(day)
            if before is not None and before[0] != version:
                yield before[0], before[1], moment
                del self.believed[day]
            if version is not None and day not in self.believed:
                self.believed[day] = (version, moment)


def _believed_versions(changes: DataFrame) -> DataFrame:
    """Versions with their periods, from the changes of all clients."""
    names = [field.split()[0] for field in _BELIEFS.split(", ")]
    kinds = [pa.int64(), *[pa.string()] * 5, pa.bool_(), pa.int64(), pa.int64()]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        ordered = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
        for client, changes_of in groupby(ordered, key=itemgetter(0)):
            timeline = Timeline()
            for moment, known in groupby(changes_of, key=itemgetter(1)):
                for version, since, until in timeline.learn(moment, [(row[2], row[3:]) for row in known]):
                    yield client, *version, since, until
            for version, since in timeline.believed.values():
                yield client, *version, since, None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = []
        for row in rows(batches):
            part.append(row)
            if len(part) == _BATCH_ROWS:
                yield _batch(part)
                part = []
        if part:
            yield _batch(part)

    def _batch(part: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*part, strict=True), kinds, strict=True)], names)

    ordered = changes.select(*_CHANGE).repartition("Id").sortWithinPartitions("Id", "known_at", "day")
    return ordered.mapInArrow(run, _BELIEFS)


def believed_history(history: DataFrame, reports: DataFrame) -> DataFrame:
    """Every version that the timeline merge of `history` and the reports known
    so far has ever held, with the period in which it did.

    `reports` are feed rows with `known_at`, a timestamp.  Returns the columns of
    a history row, `known_from` (NULL for versions stored from the start) and
    `known_to` (NULL for those still held); a version that leaves and comes back
    has a row for each period.  Copies count once.  Reports that the merge
    rejects, or without `known_at`, are ignored.
    """
    day = F.unix_date(day_first_date(F.col(SPEC.start), SPEC.date_format)).alias("day")
    stored = history.select(*SPEC.history_columns)
    known = accepted_updates(reports).where(F.col("known_at").isNotNull())
    known = known.select(*SPEC.update_columns, day, F.unix_micros("known_at").alias("known_at"), F.lit(1).alias("reported"))
    touched = known.groupBy("Id").agg(F.min("known_at").alias("touched_at"))
    stored = materialize(lookup_join(stored.select("*", day), touched, ["Id"], "left"))

    # A client's stored versions enter its timeline with its first report.
    placed = F.col("touched_at").isNotNull() & F.col("day").isNotNull()
    first = stored.where(placed).select(*SPEC.update_columns, "day", F.col("touched_at").alias("known_at"), F.lit(0).alias("reported"))
    values = F.struct("reported", *SPEC.tie_columns, SPEC.start)
    # Dealt by client and day once, for the winners and for those known before.
    reported = known.unionByName(first).repartition("Id", "day")
    best = reported.groupBy("Id", "day", "known_at").agg(F.max(values).alias("best"))
    before = Window.partitionBy("Id", "day").orderBy("known_at").rowsBetween(Window.unboundedPreceding, -1)
    beaten = best.withColumn("before", F.max("best").over(before))
    changes = beaten.where(F.col("before").isNull() | (F.col("best") > F.col("before"))).select("Id", "known_at", "day", "best.*")
    merged = _believed_versions(changes)

    # A stored version that the first merge leaves as it is was believed all along.
    as_stored = stored.select(*SPEC.history_columns, F.when(placed, F.col("touched_at")).alias("seam"), F.lit(True).alias("stored"), F.lit(None).cast("long").alias("known_to"))
    learnt = merged.select(*SPEC.history_columns, F.col("known_from").alias("seam"), F.lit(False).alias("stored"), "known_to")
    joined = as_stored.unionByName(learnt).groupBy(*SPEC.history_columns, "seam").agg(
        F.max("stored").alias("stored"), F.min("stored").alias("only_stored"), F.max("known_to").alias("known_to")
    )
    since = F.when(~F.col("stored"), F.col("seam"))
    until = F.when(F.col("only_stored"), F.col("seam")).otherwise(F.col("known_to"))
    return joined.select(*SPEC.history_columns, F.timestamp_micros(since).alias("known_from"), F.timestamp_micros(until).alias("known_to"))
