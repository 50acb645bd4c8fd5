"""Merge cases: the classic merge's six documented cases, run in both modes,
and the edge cases where the two modes part ways."""

import pytest

from versionline.operators import merge as M

from helpers import bag, history_df, short, updates_df

N = None

GOLDEN = {
    "new_key": (
        [(1, "Kef", "15-09-2010", N, True)],
        [(2, "France", "06-07-2012")],
        [(1, "Kef", "15-09-2010", N, True), (2, "France", "06-07-2012", N, True)],
    ),
    "later_move": (
        [(1, "Kef", "15-09-2010", N, True)],
        [(1, "France", "21-06-2014")],
        [(1, "Kef", "15-09-2010", "21-06-2014", False), (1, "France", "21-06-2014", N, True)],
    ),
    "date_order_not_text_order": (
        [(1, "kef", "15-09-2010", N, True)],
        [(1, "Tunis", "06-07-2012")],
        [(1, "Tunis", "06-07-2012", N, True), (1, "kef", "15-09-2010", "06-07-2012", False)],
    ),
    "late_arrival": (
        [(1, "kef", "15-09-2010", N, True)],
        [(1, "bouarada", "06-07-1995")],
        [(1, "kef", "15-09-2010", N, True), (1, "bouarada", "06-07-1995", "15-09-2010", False)],
    ),
    "backdate": (
        [(1, "Kef", "15-09-2010", N, True), (2, "Liege", "15-09-2020", "Null", True)],
        [(1, "Kef", "15-09-2009")],
        [(1, "Kef", "15-09-2009", N, True), (2, "Liege", "15-09-2020", "Null", True)],
    ),
    "mixed_batch": (
        [(1, "Kef", "15-09-2010", N, True), (2, "Liege", "10-10-2021", N, True), (3, "France", "16-14-2023", N, True)],
        [(1, "Tunis", "15-09-2005"), (2, "Liege", "15-09-2005")],
        [
            (1, "Tunis", "15-09-2005", "15-09-2010", False),
            (1, "Kef", "15-09-2010", N, True),
            (2, "Liege", "15-09-2005", N, True),
            (3, "France", "16-14-2023", N, True),
        ],
    ),
}


@pytest.mark.parametrize("mode", ["compat", "timeline"])
@pytest.mark.parametrize("case", sorted(GOLDEN))
def test_documented_cases(spark, case, mode):
    hist, upd, expected = GOLDEN[case]
    merge = M.scd2_merge_compat if mode == "compat" else M.scd2_merge_timeline
    out = merge(history_df(spark, hist), updates_df(spark, upd))
    assert short(out) == bag(expected)


# (history, updates, compat result, timeline result); dates are years of 1 January.
def d(y):
    return f"01-01-{y}"


EDGE = {
    "backdate_with_older_versions": (
        [(1, "A", d(2010), d(2014), False), (1, "B", d(2014), N, True)],
        [(1, "B", d(2013))],
        [(1, "B", d(2013), N, True)],
        [(1, "A", d(2010), d(2013), False), (1, "B", d(2013), N, True)],
    ),
    "batch_replayed": (
        [(1, "A", d(2010), d(2014), False), (1, "B", d(2014), N, True)],
        [(1, "B", d(2014))],
        [(1, "B", d(2014), N, True)],
        [(1, "A", d(2010), d(2014), False), (1, "B", d(2014), N, True)],
    ),
    "backdate_and_move": (
        [(1, "A", d(2010), N, True)],
        [(1, "A", d(2009)), (1, "B", d(2015))],
        [(1, "A", d(2009), N, True)],
        [(1, "A", d(2009), d(2015), False), (1, "B", d(2015), N, True)],
    ),
    "same_address_later": (
        [(1, "A", d(2010), N, True)],
        [(1, "A", d(2012))],
        [(1, "A", d(2010), d(2012), True), (1, "A", d(2012), N, True)],
        [(1, "A", d(2010), N, True)],
    ),
    "backdate_matching_two_stays": (
        [(1, "A", d(2010), d(2012), False), (1, "B", d(2012), d(2014), False), (1, "A", d(2014), N, True)],
        [(1, "A", d(2009))],
        [(1, "A", d(2009), d(2009), True), (1, "A", d(2009), N, True)],
        [(1, "A", d(2009), d(2012), False), (1, "B", d(2012), d(2014), False), (1, "A", d(2014), N, True)],
    ),
    "two_addresses_one_date": (
        [(1, "A", d(2010), N, True)],
        [(1, "B", d(2010))],
        [(1, "A", d(2010), d(2010), False), (1, "B", d(2010), N, True)],
        [(1, "B", d(2010), N, True)],
    ),
    "invalid_update_date": (
        [(1, "A", d(2010), N, True)],
        [(1, "B", "16-14-2023")],
        [(1, "B", "16-14-2023", d(2010), False), (1, "A", d(2010), N, True)],
        [(1, "A", d(2010), N, True)],
    ),
    "null_address": (
        [(1, "A", d(2010), N, True)],
        [(1, N, d(2012))],
        [(1, "A", d(2010), d(2012), True), (1, N, d(2012), N, True)],
        [(1, "A", d(2010), d(2012), False), (1, N, d(2012), N, True)],
    ),
    "null_keys": (
        [],
        [(N, "A", d(2010)), (N, "B", d(2012))],
        [(N, "A", d(2010), d(2012), False), (N, "B", d(2012), N, True)],
        [],
    ),
    "gap_after_closed_version": (
        [(1, "A", d(2010), d(2011), False)],
        [(1, "B", d(2015))],
        [(1, "A", d(2010), d(2015), False), (1, "B", d(2015), N, True)],
        [(1, "A", d(2010), d(2015), False), (1, "B", d(2015), N, True)],
    ),
    "duplicate_stored_rows": (
        [(1, "A", d(2010), N, True), (1, "A", d(2010), N, True), (2, "C", d(2010), N, True), (2, "C", d(2010), N, True)],
        [(1, "B", d(2012))],
        [(1, "A", d(2010), d(2012), False), (1, "B", d(2012), N, True), (2, "C", d(2010), N, True), (2, "C", d(2010), N, True)],
        [(1, "A", d(2010), d(2012), False), (1, "B", d(2012), N, True), (2, "C", d(2010), N, True), (2, "C", d(2010), N, True)],
    ),
}


@pytest.mark.parametrize("case", sorted(EDGE))
def test_edge_cases_compat(spark, case):
    hist, upd, compat, _ = EDGE[case]
    out = M.scd2_merge_compat(history_df(spark, hist), updates_df(spark, upd))
    assert short(out) == bag(compat)


@pytest.mark.parametrize("case", sorted(EDGE))
def test_edge_cases_timeline(spark, case):
    hist, upd, _, timeline = EDGE[case]
    out = M.scd2_merge_timeline(history_df(spark, hist), updates_df(spark, upd))
    assert short(out) == bag(timeline)


def test_name_correction_keeps_reported_names(spark):
    hist = history_df(spark, [(1, "X", "Lee", "A", d(2010), N, True)])
    upd = updates_df(spark, [(1, "Y", "Lee", "A", d(2010))])
    for merge in (M.scd2_merge_compat, M.scd2_merge_timeline):
        rows = merge(hist, upd).select("firstName", "address", "movedIn", "movedOut", "status").collect()
        assert bag(rows) == bag([("Y", "A", d(2010), N, True)])


def test_empty_inputs(spark):
    hist = history_df(spark, [(1, "A", d(2010), N, True)])
    empty_u = updates_df(spark, [])
    for merge in (M.scd2_merge_compat, M.scd2_merge_timeline):
        assert short(merge(hist, empty_u)) == bag([(1, "A", d(2010), N, True)])
        out = merge(history_df(spark, []), updates_df(spark, [(2, "B", d(2011))]))
        assert short(out) == bag([(2, "B", d(2011), N, True)])
