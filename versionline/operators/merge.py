"""Stages of the Type 2 merge and the two merge modes built from them.

`scd2_merge_compat` reproduces the classic merge exactly, including the way it
drops a client's other versions when a batch restates a stored address with
an earlier or equal date.  `scd2_merge_timeline` is the corrected merge: every
valid report joins the client's timeline like any other, equal neighbours
collapse, and replaying a batch changes nothing.

Neither joins versions to updates row by row: backdate pairs are counted with a
range window, so a client with many stored versions and many updates costs no
fan-out.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from versionline.functions.dates import day_first_date
from versionline.operators.ordering import neighbour_values
from versionline.operators.replay import timelines_in_order
from versionline.operators.skew import ROWS_PER_PART, key_sizes, lookup_join, one_of, product_join, together
from versionline.sources.sinks import materialize
from versionline.spec import CLIENT_ADDRESS, HistorySpec

_DATE = "__vl_date"
_ORIGIN = "__vl_origin"  # 0 stored, 1 update
_FROM_UPDATE = "__vl_from_update"
_TOUCHED = "__vl_touched"
_PAIRS = "__vl_pairs"
_N = "__vl_n"
_NEXT_START = "__vl_next_start"
_NEXT_TRACKED = "__vl_next_tracked"

#: Keys with more rows are frequent where rows are repeated once per backdate pair.
PAIRED_ROWS = ROWS_PER_PART // 10

#: What equal rows tell about where a version comes from, and how they are put together.
SOURCES = {"stored": F.max, "reports": F.sum, "first": F.min}


def _date(spec: HistorySpec, column: str | None = None) -> Column:
    col = F.col(column or spec.start)
    if spec.date_format is None:
        # Native DATE or TIMESTAMP starts: order by the value itself.
        return col
    return day_first_date(col, spec.date_format)


def require_columns(df: DataFrame, columns: list[str], what: str) -> None:
    """Fail early, with the missing names, when an input lacks a column."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks column(s) {missing}; it has {df.columns}")


def _key_present(spec: HistorySpec) -> Column:
    cond = F.lit(True)
    for k in spec.keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def _tracked_present(spec: HistorySpec) -> Column:
    cond = F.lit(True)
    for t in spec.tracked:
        cond = cond & F.col(t).isNotNull()
    return cond


# ---------------------------------------------------------------- stages


def dedupe_updates(updates: DataFrame, spec: HistorySpec = CLIENT_ADDRESS) -> DataFrame:
    """Distinct update rows over the update columns (NULLs equal, exact text).

    Conflicting reports for one key differ in some column and both survive.
    """
    return updates.select(*spec.update_columns).dropDuplicates()


def touched_keys(updates: DataFrame, spec: HistorySpec = CLIENT_ADDRESS) -> DataFrame:
    """Distinct non-NULL keys of an update batch."""
    return updates.where(_key_present(spec)).select(*spec.keys).distinct()


def untouched_history(history: DataFrame, updates: DataFrame, spec: HistorySpec = CLIENT_ADDRESS) -> DataFrame:
    """Stored rows of keys the batch does not mention, unchanged, copies kept."""
    return lookup_join(history, touched_keys(updates, spec), spec.keys, "left_anti").select(*spec.history_columns)


def touched_history(history: DataFrame, updates: DataFrame, spec: HistorySpec = CLIENT_ADDRESS) -> DataFrame:
    """Stored rows of keys the batch mentions, unchanged, copies kept."""
    return lookup_join(history, touched_keys(updates, spec), spec.keys, "left_semi").select(*spec.history_columns)


def match_updates(
    history: DataFrame,
    updates: DataFrame,
    spec: HistorySpec = CLIENT_ADDRESS,
) -> DataFrame:
    """Every pair of a distinct stored row and a distinct update of the same key.

    The output of a key is the product of its stored and update counts, so a
    placeholder key with many versions is large by definition; the join deals
    each key's pairs over as many tasks as they need.
    """
    value_cols = [c for c in spec.update_columns if c not in spec.keys]
    stored = history.select(*spec.history_columns).dropDuplicates().select(
        *spec.keys, *[F.col(c).alias(f"h_{c}") for c in spec.history_columns if c not in spec.keys]
    )
    upd = dedupe_updates(updates, spec).select(*spec.keys, *[F.col(c).alias(f"u_{c}") for c in value_cols])
    return product_join(stored, upd, spec.keys)


def _marked_rows(
    history: DataFrame, updates: DataFrame, spec: HistorySpec, most_rows: int = PAIRED_ROWS
) -> tuple[DataFrame, DataFrame | None]:
    """Stored and reported rows with their origin, and whether the batch touches
    their key.  Keys with more than `most_rows` rows come apart, or None if there
    are none; the rows of each other key lie in one partition, so that the steps
    of the merge that follow need no further shuffle of them."""
    rows = _both(history, updates, spec)
    count, frequent = key_sizes(rows, spec.keys, F.max(_ORIGIN), most_rows)

    def marked(part: DataFrame, mentioned: Column) -> DataFrame:
        return part.withColumn(_TOUCHED, (F.col(_ORIGIN) == 1) | (_key_present(spec) & mentioned))

    is_frequent = one_of(spec.keys, frequent)
    common = together(rows.where(~is_frequent), spec.keys, count)
    common = marked(common, F.max(_ORIGIN).over(Window.partitionBy(*spec.keys)) == 1)
    if not frequent:
        return common, None
    return common, marked(rows.where(is_frequent), one_of(spec.keys, [key for key in frequent if key["mark"] == 1]))


def _both(history: DataFrame, updates: DataFrame, spec: HistorySpec, arrival: str | None = None) -> DataFrame:
    """Stored and reported rows, told apart by their origin.  With the `arrival` of
    reports, each row also has its own part of `SOURCES`."""
    stored = history.select(*spec.history_columns).withColumn(_ORIGIN, F.lit(0))
    first = [F.col(arrival).alias("first")] if arrival else []
    reported = updates.select(*spec.update_columns, *first).withColumn(_ORIGIN, F.lit(1))
    if arrival:
        stored = stored.withColumns({"stored": F.lit(True), "reports": F.lit(0).cast("long")})
        reported = reported.withColumns({"stored": F.lit(False), "reports": F.lit(1).cast("long")})
    return stored.unionByName(reported, allowMissingColumns=True)


def candidate_versions(history: DataFrame, updates: DataFrame, spec: HistorySpec = CLIENT_ADDRESS) -> DataFrame:
    """Distinct union of all update rows and the update columns of touched
    keys' stored rows (end and flag stripped)."""
    parts = [part for part in _marked_rows(history, updates, spec) if part is not None]
    return reduce(DataFrame.unionByName, [part.where(_TOUCHED).select(*spec.update_columns).distinct() for part in parts])


def _candidate_groups(rows: DataFrame, spec: HistorySpec) -> DataFrame:
    """One row per distinct candidate (update columns) of touched keys' stored
    and reported `rows`, with:

    * origin: 0 when the row is among the stored rows (even if also
      reported), 1 when only reported;
    * from_update: 1 when the batch reports it;
    * n: the number of distinct stored rows (all columns) behind it;
    * the parsed start date.

    Copies of whole rows are dropped first, so the rows of one frequent client
    and address never meet in a task before they are reduced.
    """
    rows = rows.select(*spec.history_columns, _ORIGIN).distinct()
    groups = rows.groupBy(*spec.update_columns).agg(
        F.min(_ORIGIN).alias(_ORIGIN),
        F.max(_ORIGIN).alias(_FROM_UPDATE),
        F.sum(1 - F.col(_ORIGIN)).alias(_N),
    )
    return groups.withColumn(_DATE, _date(spec))


def _with_pair_counts(groups: DataFrame, spec: HistorySpec) -> DataFrame:
    """Add to reported candidates the number of distinct stored rows they form
    a backdate pair with: same key, same non-NULL tracked values, and a valid
    report date on or before the valid stored date.

    A descending range frame over (key, tracked) sums stored counts at dates
    on or after each report's date, so no pair is ever materialised.  Rows that
    cannot pair are spread over groups of their own.
    """
    group = [*spec.keys, *spec.tracked]
    usable = _key_present(spec) & _tracked_present(spec) & F.col(_DATE).isNotNull()
    alone = F.when(~usable, F.xxhash64(*spec.update_columns))
    later_or_same = Window.partitionBy(*group, alone).orderBy(F.col(_DATE).desc()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    stored_n = "__vl_stored_n"
    counted = groups.withColumn(stored_n, F.when(usable, F.col(_N)).otherwise(F.lit(0)))
    pairs = F.when(usable & (F.col(_FROM_UPDATE) == 1), F.sum(stored_n).over(later_or_same)).otherwise(F.lit(0))
    return counted.withColumn(_PAIRS, pairs).drop(stored_n)


def _counted_candidates(rows: DataFrame, spec: HistorySpec) -> DataFrame:
    return _with_pair_counts(_candidate_groups(rows.where(_TOUCHED), spec), spec)


def _once_per_pair(rows: DataFrame, pairs: str) -> DataFrame:
    """Repeat every row as often as its column `pairs` says, and drop the column.
    Two steps keep the arrays short, however many pairs a row has."""
    step = 4096
    blocks = rows.withColumn("__vl_block", F.explode(F.expr(f"sequence(0L, ({pairs} - 1) div {step})")))
    each = F.expr(f"sequence(1L, least({step}L, {pairs} - __vl_block * {step}))")
    return blocks.withColumn("__vl_nth", F.explode(each)).drop("__vl_block", "__vl_nth", pairs)


def backdate_pair_counts(history: DataFrame, updates: DataFrame, spec: HistorySpec = CLIENT_ADDRESS) -> DataFrame:
    """Distinct updates with `pairs`, their number of backdate pairs (> 0)."""
    parts = [_counted_candidates(part, spec) for part in _marked_rows(history, updates, spec) if part is not None]
    return reduce(DataFrame.unionByName, parts).where(F.col(_PAIRS) > 0).select(*spec.update_columns, F.col(_PAIRS).alias("pairs"))


def detect_backdates(history: DataFrame, updates: DataFrame, spec: HistorySpec = CLIENT_ADDRESS) -> DataFrame:
    """The update side of every backdate pair, one row per pair.

    A backdate pair is a distinct update and a distinct stored row of the same
    key with equal non-NULL tracked values, where the update's valid date is on
    or before the stored row's valid date.  Any stored version qualifies.
    """
    return _once_per_pair(backdate_pair_counts(history, updates, spec), "pairs")


def apply_backdates(history: DataFrame, updates: DataFrame, spec: HistorySpec = CLIENT_ADDRESS) -> DataFrame:
    """Candidate versions where every backdated key's candidates are replaced by
    its backdating updates, one row per pair."""
    common, frequent = _marked_rows(history, updates, spec)
    rows = _compat_rows(common, spec).select(*spec.update_columns)
    if frequent is None:
        return rows
    return rows.unionByName(_frequent_compat_rows(frequent, spec).select(*spec.update_columns))


def _compat_rows(rows: DataFrame, spec: HistorySpec) -> DataFrame:
    """The rows the compat merge orders: per touched key either its distinct
    candidates (no backdate pair) or its backdating updates, once per pair.
    Keeps the helper date and origin columns."""
    backdated = "__vl_backdated"
    cand = _counted_candidates(rows, spec).withColumn(backdated, F.max(_PAIRS).over(Window.partitionBy(*spec.keys)) > 0)
    chosen = cand.where(~F.col(backdated) | (F.col(_PAIRS) > 0)).withColumn(_PAIRS, F.greatest(_PAIRS, F.lit(1)))
    return _once_per_pair(chosen.select(*spec.update_columns, _DATE, _ORIGIN, _PAIRS), _PAIRS)


def _frequent_compat_rows(rows: DataFrame, spec: HistorySpec) -> DataFrame:
    """The same for frequent keys, whose rows stay spread over the tasks."""
    # The counted candidates feed three branches (paired rows, backdated
    # keys, kept rows); materialising them once avoids recomputing the
    # candidate shuffle and window in each.
    cand = materialize(_counted_candidates(rows, spec))
    paired = cand.where(F.col(_PAIRS) > 0)
    backdated_keys = paired.select(*spec.keys).distinct()
    kept = lookup_join(cand, backdated_keys, spec.keys, "left_anti")
    repeated = _once_per_pair(paired, _PAIRS)
    cols = [*spec.update_columns, _DATE, _ORIGIN]
    return kept.select(*cols).unionByName(repeated.select(*cols))


def derive_end_and_flag(rows: DataFrame, spec: HistorySpec, ties: list[str], most_rows: int | None = ROWS_PER_PART) -> DataFrame:
    """Rebuild end and current flag along each key's timeline (classic rule).

    Rows are ordered by the helper date (NULLs first), then `ties`.  The end is
    the next row's start text; the flag is false exactly when an end exists and
    the next row's tracked values are non-NULL and differ.  `most_rows` is that of
    `neighbour_values`.
    """
    ordered = neighbour_values(
        rows,
        spec.keys,
        _DATE,
        ties,
        [spec.start, *spec.tracked],
        [_NEXT_START, *[f"{_NEXT_TRACKED}_{i}" for i in range(len(spec.tracked))]],
        "next",
        most_rows=most_rows,
    )
    changed = F.lit(False)
    for i, t in enumerate(spec.tracked):
        nxt = F.col(f"{_NEXT_TRACKED}_{i}")
        changed = changed | (nxt.isNotNull() & F.col(t).isNotNull() & (nxt != F.col(t)))
    flag = F.when(F.col(_NEXT_START).isNotNull() & changed, F.lit(False)).otherwise(F.lit(True))
    return ordered.withColumn(spec.end, F.col(_NEXT_START)).withColumn(spec.current, flag)


def derive_end_dates(history: DataFrame, spec: HistorySpec = CLIENT_ADDRESS) -> DataFrame:
    """Every stored row with its end recomputed as the next row's start text.

    Rows of a key are ordered by valid start date (invalid first), then tracked
    and carried values, start text, end text and flag.  The flag is kept.
    """
    rows = history.select(*spec.history_columns).withColumn(_DATE, _date(spec))
    ties = [*spec.tie_columns, spec.start, spec.end, spec.current]
    ordered = neighbour_values(rows, spec.keys, _DATE, ties, [spec.start], [_NEXT_START], "next")
    return ordered.withColumn(spec.end, F.col(_NEXT_START)).select(*spec.history_columns)


def derive_current_flag(history: DataFrame, spec: HistorySpec = CLIENT_ADDRESS) -> DataFrame:
    """Every stored row with end and current flag recomputed by the classic rule:
    false only where a non-NULL, different tracked value follows."""
    rows = history.select(*spec.history_columns).withColumn(_DATE, _date(spec))
    ties = [*spec.tie_columns, spec.start, spec.end, spec.current]
    return derive_end_and_flag(rows, spec, ties).select(*spec.history_columns)


# ---------------------------------------------------------------- merges


def scd2_merge_compat(history: DataFrame, updates: DataFrame, spec: HistorySpec = CLIENT_ADDRESS) -> DataFrame:
    """The classic merge, losses on backdates included.

    Per key: no update -> stored rows unchanged; updates and no backdate pair ->
    the distinct union of stored and reported rows; any backdate pair -> only
    the update side of each pair, once per pair.  Touched keys' rows are then
    ordered by date (NULLs first), stored before reported, tracked, carried and
    start text; end and flag are rebuilt with the classic rule.  NULL-key
    updates form one timeline.
    """
    require_columns(history, spec.history_columns, "history")
    require_columns(updates, spec.update_columns, "updates")
    common, frequent = _marked_rows(history, updates, spec)
    ties = [_ORIGIN, *spec.tie_columns, spec.start]
    merged = [derive_end_and_flag(_compat_rows(common, spec), spec, ties, most_rows=None), common.where(~F.col(_TOUCHED))]
    if frequent is not None:
        merged += [derive_end_and_flag(_frequent_compat_rows(frequent, spec), spec, ties), frequent.where(~F.col(_TOUCHED))]
    return reduce(DataFrame.unionByName, [part.select(*spec.history_columns) for part in merged])


def compat_without_backdates(touched: DataFrame, updates: DataFrame, spec: HistorySpec = CLIENT_ADDRESS) -> DataFrame:
    """The classic merge for keys known to have no backdate pair (new keys, or
    keys checked beforehand): the distinct union of their stored rows and
    reports, ordered and re-dated by the classic rule.

    `touched` must hold only stored rows of keys the reports mention.  Skipping
    the pair count saves its window and the materialisation it needs.
    """
    rows = _candidate_groups(_both(touched, updates, spec), spec).select(*spec.update_columns, _DATE, _ORIGIN)
    ties = [_ORIGIN, *spec.tie_columns, spec.start]
    return derive_end_and_flag(rows, spec, ties).select(*spec.history_columns)


def accepted_updates(updates: DataFrame, spec: HistorySpec = CLIENT_ADDRESS) -> DataFrame:
    """Update rows the timeline merge can place: non-NULL key, valid start."""
    return updates.where(_key_present(spec) & _date(spec).isNotNull())


def rejected_updates(updates: DataFrame, spec: HistorySpec = CLIENT_ADDRESS) -> DataFrame:
    """Update rows the timeline merge cannot place, unchanged, with a reason:
    'null_key' for a NULL key, else 'bad_date' for a start that is not a
    valid date.  Copies are kept."""
    reason = F.when(~_key_present(spec), F.lit("null_key")).when(_date(spec).isNull(), F.lit("bad_date"))
    return updates.withColumn("reason", reason).where(F.col("reason").isNotNull())


def _day_winners(cands: DataFrame, groups: list[str], spec: HistorySpec, sources: Sequence[str] = ()) -> DataFrame:
    """The candidate that survives per group and date, with its origin and `sources`."""
    values, winner = [_ORIGIN, *spec.tie_columns, spec.start, *sources], "__vl_winner"
    best = cands.groupBy(*groups, _DATE).agg(F.max(F.struct(*values)).alias(winner))
    return best.select(*groups, _DATE, *[F.col(winner).getField(c).alias(c) for c in values])


def scd2_merge_timeline(
    history: DataFrame,
    updates: DataFrame,
    spec: HistorySpec = CLIENT_ADDRESS,
    order: str | None = None,
    most_rows: int = ROWS_PER_PART,
    arrival: str | None = None,
) -> DataFrame:
    """The corrected merge: a Type 2 timeline that loses no version.

    Accepted reports and the touched keys' stored rows with a valid start are
    candidates.  Per key and date one candidate survives: a report beats a
    stored row, then the greatest tracked and carried values (NULL lowest).
    Survivors equal in their tracked values to the previous survivor (NULLs
    equal) are dropped, so a run keeps its earliest row.  The end is the next
    survivor's start and the flag is set exactly on the open row.

    Touched keys' stored rows with an invalid start come back unchanged, as do
    keys the batch does not mention.  Applying the same batch again changes
    nothing, and the result does not depend on input order.

    `order` names a column of `updates`, never NULL, that tells batches apart: they
    are then merged one after another, as by a call for each.

    `arrival` names a column of `updates`, never NULL, that says when a report came.
    Each version then also tells of the rows equal to it in the update columns:
    whether one is `stored`, the number of accepted `reports`, and the `first` arrival
    of these.  It can't be combined with `order`.

    All rows are shuffled once, by key.  Those of a key with more than `most_rows`
    are reduced to one per calendar day before.
    """
    require_columns(history, spec.history_columns, "history")
    require_columns(updates, spec.update_columns, "updates")
    if order is not None and arrival is not None:
        raise ValueError("order and arrival can't be combined")
    if order is not None:
        return _merged_in_order(history, updates, spec, order)
    sources = list(SOURCES) if arrival else []
    rows = _both(history, accepted_updates(updates, spec), spec, arrival).withColumn(_DATE, _date(spec))
    count, frequent = key_sizes(rows, spec.keys, F.max(_ORIGIN), most_rows)
    if not frequent:
        return _timelines(together(rows, spec.keys, count), spec, sources)
    reduced = one_of(spec.keys, [key for key in frequent if key["mark"] == 1]) & F.col(_DATE).isNotNull()
    is_frequent = one_of(spec.keys, frequent)
    candidates = rows.where(reduced)
    if sources:
        combined = [SOURCES[c](c).alias(c) for c in sources]
        candidates = candidates.groupBy(*spec.update_columns, _DATE).agg(F.max(_ORIGIN).alias(_ORIGIN), *combined)
    days = _day_winners(candidates, list(spec.keys), spec, sources)
    others = rows.where(~is_frequent).unionByName(days, allowMissingColumns=True)
    # No accepted report equals the other rows, so they know their sources already.
    return _timelines(together(others, spec.keys, count), spec, sources).unionByName(
        rows.where(is_frequent & ~reduced).select(*spec.history_columns, *sources)
    )


def _timelines(rows: DataFrame, spec: HistorySpec, sources: list[str]) -> DataFrame:
    """The corrected merge of stored rows and accepted reports, told apart by their
    origin.  All windows by date share one order, so each key is sorted once for them."""
    if sources:
        equal = Window.partitionBy(*spec.update_columns)
        rows = rows.withColumns({c: SOURCES[c](c).over(equal) for c in sources})
    best_first = [F.col(c).desc_nulls_last() for c in (_ORIGIN, *spec.tie_columns, spec.start)]
    ranked = Window.partitionBy(*spec.keys).orderBy(F.col(_DATE).asc_nulls_first(), *best_first)
    whole = ranked.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    timeline = Window.partitionBy(*spec.keys).orderBy(F.col(_DATE).asc_nulls_first())
    tracked, before, repeat = F.struct(*spec.tracked), "__vl_before", "__vl_repeat"
    placed = (F.col(_TOUCHED) == 1) & F.col(_DATE).isNotNull()

    marked = rows.select("*", F.max(_ORIGIN).over(whole).alias(_TOUCHED), F.lag(_DATE).over(ranked).alias(before))
    winners = marked.where(~placed | ~F.col(before).eqNullSafe(F.col(_DATE))).drop(before)
    # Rows without a valid date come first and are nobody's predecessor.
    same = F.lag(_DATE).over(timeline).isNotNull() & tracked.eqNullSafe(F.lag(tracked).over(timeline))
    survivors = winners.withColumn(repeat, same).where(~placed | ~F.col(repeat))
    out = survivors.withColumn(_NEXT_START, F.lead(spec.start).over(timeline))
    out = out.withColumn(spec.end, F.when(placed, F.col(_NEXT_START)).otherwise(F.col(spec.end)))
    out = out.withColumn(spec.current, F.when(placed, F.col(spec.end).isNull()).otherwise(F.col(spec.current)))
    return out.select(*spec.history_columns, *sources)


def _merged_in_order(history: DataFrame, updates: DataFrame, spec: HistorySpec, order: str) -> DataFrame:
    """The corrected merge of several batches, one after another."""
    accepted = accepted_updates(updates, spec).select(*spec.update_columns, order)
    keys = touched_keys(accepted, spec)
    marked = lookup_join(history, keys.withColumn(_TOUCHED, F.lit(True)), spec.keys, "left").withColumn(_DATE, _date(spec))
    placed = F.col(_TOUCHED).isNotNull() & F.col(_DATE).isNotNull()
    stored = marked.where(placed).select(*spec.update_columns, _DATE).withColumn(_ORIGIN, F.lit(0))
    reported = accepted.withColumn(_DATE, _date(spec)).withColumn(_ORIGIN, F.lit(1))
    days = _day_winners(stored.unionByName(reported, allowMissingColumns=True), [*spec.keys, order], spec).drop(_ORIGIN)
    out = timelines_in_order(days, order, _DATE, spec).withColumn(spec.current, F.col(spec.end).isNull())
    return out.select(*spec.history_columns).unionByName(marked.where(~placed).select(*spec.history_columns))


def scd2_merge(
    history: DataFrame, updates: DataFrame, spec: HistorySpec = CLIENT_ADDRESS, mode: str = "timeline"
) -> DataFrame:
    """Merge a batch of updates into a history.

    mode="timeline" (default) keeps every version and is safe to retry;
    mode="compat" reproduces the classic merge, losses on backdates included.
    """
    if mode == "timeline":
        return scd2_merge_timeline(history, updates, spec)
    if mode == "compat":
        return scd2_merge_compat(history, updates, spec)
    raise ValueError("mode must be 'timeline' or 'compat'")
