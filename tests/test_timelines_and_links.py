"""Combined timelines, retracted batches and linked records against plain
statements on small tables."""

import datetime as dt
import random
from collections import Counter

import pytest

from helpers import bag, history_df, updates_df
from versionline.operators import merge as M
from versionline.operators.linkage import link_records
from versionline.operators.timelines import address_timeline, periods_of_all
from versionline.plans.retraction import retract_batches, with_resends, without_retracted
from versionline.sources.tables import BATCHES_SCHEMA

FIRST = dt.date(2020, 1, 1)
text = lambda day: (FIRST + dt.timedelta(day)).strftime("%d-%m-%Y")


def test_periods_equal_a_walk_over_all_days(spark):
    rnd = random.Random(4)
    rows = []
    for client in range(6):
        for _ in range(rnd.randrange(12)):
            start = rnd.randrange(60)
            end = rnd.choice([None, "Null", text(start + rnd.randrange(-3, 40))])
            rows.append((client, None if rnd.random() < 0.1 else rnd.choice("ABC"), rnd.choice([text(start)] * 9 + ["2020-01-01"]), end, True))
    rows += rows[:4]
    carriers = {(client, rnd.randrange(70)): rnd.choice(["X", "Y", None]) for client in range(7) for _ in range(8)}
    served = spark.createDataFrame([(c, FIRST + dt.timedelta(d), (v,) if v else None) for (c, d), v in carriers.items()], "Id long, day date, value struct<carrier string>")
    found = periods_of_all({"lived": address_timeline(history_df(spark, rows)), "served": served})
    found = bag(found.select("Id", "lived.address", "served.carrier", "valid_from", "valid_to").collect())

    days = {text(d): d for d in range(-5, 110)}
    expected = Counter()
    for client in range(7):
        run = None
        for day in range(111):
            held = [(days[r[2]], r[1] is not None, r[1] or "") for r in rows if r[0] == client and r[2] in days and days[r[2]] <= day and days.get(r[3], 999) > day]
            known = [d for c, d in carriers if c == client and d <= day]
            carrier = carriers[client, max(known)] if known else None
            state = (max(held)[2] or None, carrier) if held and carrier else None
            if run and state != run[1]:
                expected[client, *run[1], FIRST + dt.timedelta(run[0]), FIRST + dt.timedelta(day)] += 1
            if not run or state != run[1]:
                run = (day, state) if state else None
        if run:
            expected[client, *run[1], FIRST + dt.timedelta(run[0]), None] += 1
    assert found == expected


@pytest.fixture
def feed(spark):
    """Made-up reports in batches 1 to 4; 3 re-sends 2, and 4 re-sends 3."""
    history = history_df(spark, [(1, "A", text(0), None, True), (1, "A", text(0), None, True), (2, "A", text(0), "bad", False), (3, "C", "bad", None, True)])
    reports = [(1, "B", 5, 2), (1, "B", 5, 4), (2, "B", 9, 1), (2, "C", 9, 2), (4, "D", 1, 3), (3, "E", 2, 1), (None, "F", 2, 2), (5, "A", 3, 1)]
    rows = [(i, "Ann", "Lee", a, text(d), b, dt.datetime(2025, 1, 1)) for i, a, d, b in reports]
    updates = spark.createDataFrame(rows, updates_df(spark, []).schema)
    manifest = [(b, "web", f"f{b}", dt.datetime(2025, 1, b), None, b - 1 if b > 2 else None) for b in range(1, 5)]
    return history, updates, spark.createDataFrame(manifest, BATCHES_SCHEMA)


def test_retraction_equals_a_merge_without_the_batches(spark, feed, tmp_path):
    history, updates, batches = feed
    faulty = spark.createDataFrame([(2,)], "batch_id long")
    assert {r[0] for r in with_resends(faulty, batches).collect()} == {2, 3, 4}
    state = str(tmp_path / "state")
    once = retract_batches(spark, M.scd2_merge_timeline(history, updates), history, updates, batches, faulty, state)
    wanted = bag(M.scd2_merge_timeline(history, updates.where("batch_id = 1")).collect())
    assert bag(once.collect()) == wanted
    # Client 1 has its stored copies back, client 4 is gone.
    assert once.where("Id = 1").count() == 2 and once.where("Id = 4").isEmpty()
    assert bag(retract_batches(spark, once, history, updates, batches, faulty, state).collect()) == wanted
    assert bag(without_retracted(spark, updates, state).select("batch_id").distinct().collect()) == {(1,): 1}


def test_retractions_add_up(spark, feed, tmp_path):
    history, updates, batches = feed
    state, merged = str(tmp_path / "state"), M.scd2_merge_timeline(history, updates)
    for batch in (4, 1):
        merged = retract_batches(spark, merged, history, updates, batches, spark.createDataFrame([(batch,)], "batch_id long"), state)
    assert bag(merged.collect()) == bag(M.scd2_merge_timeline(history, updates.where("batch_id IN (2, 3)")).collect())


def test_links_by_learned_weights(spark):
    """Made-up people, families at one address included."""
    rnd = random.Random(9)
    people = [(i, f"first{rnd.randrange(40)}", f"last{i // 3 % 90}", f"{i // 3} Lane", text(i // 3 % 50)) for i in range(900)]
    people += [(5000, "Twin", "Same", "1 Road", text(1)), (5001, "Twin", "Same", "1 Road", text(1))]
    columns = "long, firstName string, lastName string, address string, movedIn string"
    faults = [lambda r: (r[0], r[1], r[2][1:], *r[3:]), lambda r: (*r[:3], None, r[4]), lambda r: (*r[:4], text(99))]
    accounts = [faults[i % 3](r) for i, r in enumerate(people)] + [(9000, "New", "Person", "9 Road", text(3)), (9001, None, None, None, None)]
    found = link_records(spark.createDataFrame(accounts, f"account_id {columns}"), spark.createDataFrame(people, f"Id {columns}")).collect()
    alike = Counter(r[1:] for r in people)
    clear = {r[0] for r in people if alike[r[1:]] == 1}
    assert all(r.account_id == r.Id and 0.5 < r.probability <= 1 for r in found)
    assert len(found) == len({r.account_id for r in found}) >= 0.97 * len(clear)
    assert not {5000, 5001, 9000, 9001} & {r.account_id for r in found}


def test_no_accounts_or_clients(spark):
    columns = "long, firstName string, lastName string, address string, movedIn string"
    none, one = [], [(1, "a", "b", "c", text(1))]
    for accounts, clients in ((none, none), (one, none), (none, one)):
        assert link_records(spark.createDataFrame(accounts, f"account_id {columns}"), spark.createDataFrame(clients, f"Id {columns}")).isEmpty()
