"""Amendment merge rules on small made-up feeds, and the late-arrival flag
against a direct Python computation."""

import datetime as dt

from conftest import sf
from shiftlens.operators.amendments import amendment_changes, apply_amendments, late_amendments, latest_amendments
from shiftlens.sources.tables import AMENDMENT_COLUMNS, RAW_RETURN_COLUMNS, ddl, read_amendments

T0 = dt.datetime(2020, 11, 10)


def day(n):
    return T0 + dt.timedelta(days=n)


def base_rows(spark):
    # Made-up returns and amendments for the test.
    rows = [
        (2020, "IOWA", "IA", "A", 1, "US PRESIDENT", "D1", "DEMOCRAT", 10, 100, "v1", "TOTAL"),
        (2020, "IOWA", "IA", "A", 1, "US PRESIDENT", "D1", "DEMOCRAT", 10, 100, "v1", "TOTAL"),  # repeated row
        (2020, "IOWA", "IA", "A", 1, "US PRESIDENT", "R1", "REPUBLICAN", 20, 100, "v1", "TOTAL"),
        (2020, "IOWA", None, "B", 2, "US PRESIDENT", "D1", "DEMOCRAT", 30, 100, "v1", "TOTAL"),
        (2020, "IOWA", "IA", "C", 3, "US PRESIDENT", "D1", "DEMOCRAT", 5, 50, "v1", "TOTAL"),
    ]
    return spark.createDataFrame(rows, ddl(RAW_RETURN_COLUMNS))


def amend(spark, rows):
    full = []
    for aid, cty, po, party, cv, action, at, recv in rows:
        full.append((aid, 2020, "IOWA", po, cty, 9, "D1" if party == "DEMOCRAT" else "R1", party, "TOTAL", cv,
                     None if action == "DELETE" else 100, action, "RECOUNT", at, recv))
    return spark.createDataFrame(full, ddl(AMENDMENT_COLUMNS))


def test_merge_rules(spark):
    feed = amend(spark, [
        (1, "A", "IA", "DEMOCRAT", 11, "UPSERT", day(1), day(1)),
        (2, "A", "IA", "DEMOCRAT", 12, "UPSERT", day(2), day(3)),
        (2, "A", "IA", "DEMOCRAT", 12, "UPSERT", day(2), day(3)),      # repeated delivery
        (3, "A", "IA", "DEMOCRAT", 99, "UPSERT", day(0), day(9)),      # late, older: loses
        (4, "A", "IA", "REPUBLICAN", None, "DELETE", day(1), day(1)),
        (5, "B", None, "DEMOCRAT", 31, "UPSERT", day(1), day(1)),      # NULL state_po matches NULL
        (6, "Z", "IA", "DEMOCRAT", 7, "UPSERT", day(1), day(1)),       # insert
        (7, "Y", "IA", "DEMOCRAT", None, "DELETE", day(1), day(1)),    # nothing to delete
        (8, "C", "IA", "DEMOCRAT", 6, "UPSERT", day(4), day(4)),
        (9, "C", "IA", "DEMOCRAT", 8, "UPSERT", day(4), day(5)),       # same time, larger id wins
    ])
    base = base_rows(spark)
    win = latest_amendments(feed)
    assert sorted(r.amendment_id for r in win.collect()) == [2, 4, 5, 6, 7, 9]
    merged = {(r.county_name, r.party): r.candidatevotes for r in apply_amendments(base, win).collect()}
    assert merged == {("A", "DEMOCRAT"): 12, ("B", "DEMOCRAT"): 31, ("Z", "DEMOCRAT"): 7, ("C", "DEMOCRAT"): 8}
    assert apply_amendments(base, win).count() == 4
    changes = {r.amendment_id: (r.change, r.base_rows, r.old_votes, r.new_votes) for r in amendment_changes(base, win).collect()}
    assert changes == {
        2: ("UPDATE", 2, 20, 12),
        4: ("DELETE", 1, 20, None),
        5: ("UPDATE", 1, 30, 31),
        6: ("INSERT", 0, None, 7),
        7: ("NOOP", 0, None, None),
        9: ("UPDATE", 1, 5, 8),
    }


def test_rerun_is_stable(spark):
    feed = amend(spark, [(1, "A", "IA", "DEMOCRAT", 11, "UPSERT", day(1), day(1))])
    base = base_rows(spark)
    once = apply_amendments(base, latest_amendments(feed))
    twice = apply_amendments(once, latest_amendments(feed.unionByName(feed)))
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def test_late_amendments_match_direct_computation(spark):
    feed = read_amendments(spark, f"{sf('0.01')}/return_amendments.parquet")
    rows = {r.amendment_id: (r.amended_at, r.received_at) for r in feed.select("amendment_id", "amended_at", "received_at").collect()}
    order = sorted(rows.items(), key=lambda kv: (kv[1][1], kv[0]))
    want, running = {}, None
    for aid, (at, _) in order:
        if running is not None and at < running - dt.timedelta(days=1):
            want[aid] = running - dt.timedelta(days=1)
        running = at if running is None else max(running, at)
    got = {r.amendment_id: r.watermark for r in late_amendments(feed, blocks=5).collect()}
    assert got == want and len(want) > 0
