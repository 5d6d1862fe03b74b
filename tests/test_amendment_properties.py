"""The amendment merge against a plain Python merge on random made-up feeds."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shiftlens.operators.amendments import ROW_KEY, amendment_changes, apply_amendments, latest_amendments
from shiftlens.sources.tables import AMENDMENT_COLUMNS, RAW_RETURN_COLUMNS, ddl

T0 = dt.datetime(2020, 11, 4)
key = st.tuples(
    st.just(2020),
    st.sampled_from(["IOWA", None]),
    st.sampled_from(["IA", None]),
    st.sampled_from(["A", "B", None]),
    st.just("C1"),
    st.sampled_from(["DEMOCRAT", None]),
    st.sampled_from(["TOTAL", "MAIL"]),
)
base_row = st.tuples(key, st.one_of(st.none(), st.integers(0, 50)))
amend_row = st.tuples(key, st.one_of(st.none(), st.integers(0, 50)), st.sampled_from(["UPSERT", "DELETE"]), st.integers(0, 3))
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def to_base(rows):
    out = []
    for k, v in rows:
        y, s, po, c, cand, party, mode = k
        out.append((y, s, po, c, 1, "US PRESIDENT", cand, party, v, 100, "v", mode))
    return out


def to_feed(rows):
    out = []
    for i, (k, v, action, t) in enumerate(rows):
        y, s, po, c, cand, party, mode = k
        out.append((i + 1, y, s, po, c, 7, cand, party, mode, None if action == "DELETE" else v,
                    None if action == "DELETE" else 100, action, "RECOUNT", T0 + dt.timedelta(days=t), T0 + dt.timedelta(days=5 - t)))
    return out


def python_merge(base, feed):
    winners = {}
    for a in feed:
        k = tuple(a[1:5]) + tuple(a[6:9])
        if k not in winners or (a[13], a[0]) > (winners[k][13], winners[k][0]):
            winners[k] = a
    kept = [b for b in base if (b[0], b[1], b[2], b[3], b[6], b[7], b[11]) not in winners]
    merged = [(b[0], b[1], b[2], b[3], b[4], b[6], b[7], b[11], b[8], b[9]) for b in kept]
    merged += [(a[1], a[2], a[3], a[4], a[5], a[6], a[7], a[8], a[9], a[10]) for a in winners.values() if a[11] == "UPSERT"]
    changes = {}
    for k, a in winners.items():
        hits = [b for b in base if (b[0], b[1], b[2], b[3], b[6], b[7], b[11]) == k]
        votes = [b[8] for b in hits if b[8] is not None]
        old = sum(votes) if votes else None
        if a[11] == "UPSERT":
            change = "UPDATE" if hits else "INSERT"
        else:
            change = "DELETE" if hits else "NOOP"
        changes[a[0]] = (change, len(hits), old, a[9])
    return merged, changes


def skey(t):
    return tuple((x is None, str(x)) for x in t)


@SETTINGS
@given(base=st.lists(base_row, max_size=12), feed=st.lists(amend_row, min_size=1, max_size=12), repeat=st.booleans())
def test_merge_matches_python(spark, base, feed, repeat):
    b = to_base(base)
    f = to_feed(feed)
    if repeat:
        f = f + f[: len(f) // 2]  # repeated deliveries
    bdf = spark.createDataFrame(b, ddl(RAW_RETURN_COLUMNS))
    fdf = spark.createDataFrame(f, ddl(AMENDMENT_COLUMNS))
    want_rows, want_changes = python_merge(b, f)
    win = latest_amendments(fdf)
    got_rows = [tuple(r) for r in apply_amendments(bdf, win).collect()]
    assert sorted(got_rows, key=skey) == sorted(want_rows, key=skey)
    got_changes = {r.amendment_id: (r.change, r.base_rows, r.old_votes, r.new_votes) for r in amendment_changes(bdf, win).collect()}
    assert got_changes == want_changes
    assert len(ROW_KEY) == 7
