"""Randomized checks: the order-dependent operators agree with plain
sequential Python on generated inputs (copies, dirty types, disorder), with
chunks small enough that many chunk boundaries are crossed."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from teleflow.operators import lateness as L
from teleflow.operators.alerts import failure_alerts
from teleflow.operators.intervals import call_intervals
from teleflow.operators.patterns import adjacent_matches
from teleflow.operators.routing import successes, type_is
from tests.compare import assert_same_rows

SCHEMA = "seq bigint, sid string, call_out string, call_in string, call_type string, call_time bigint"
TYPES = ["success", "fail", "busy", "FAIL", "", None]

event = st.tuples(st.sampled_from(["s0", "s1"]), st.sampled_from(["n0", "n1", "n2"]),
                  st.sampled_from(TYPES), st.integers(0, 40_000), st.booleans())


def rows_from(events):
    """Arrival-ordered rows; a True flag redelivers the row as a copy."""
    rows = []
    for i, (sid, num, kind, t, copy) in enumerate(events):
        row = (i * 10, sid, num, num, kind, t)
        rows.append(row)
        if copy:
            rows.append(row)
    return rows


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def brute_late(rows, delay, size, slide, lateness):
    counts, late_rows = {}, []
    top = None
    for row in rows:
        seq, sid, _, _, kind, t = row
        wm = None if top is None else top - delay
        if kind == "success":
            counted = False
            last = t - t % slide
            for s in range(last, t - size, -slide):
                e = s + size
                if wm is None or wm < e - 1:
                    status = "on_time"
                elif wm < e - 1 + lateness:
                    status = "late"
                else:
                    continue
                counted = True
                c, lc = counts.get((sid, s), (0, 0))
                counts[(sid, s)] = (c + 1, lc + (status == "late"))
            if not counted:
                late_rows.append(row)
        top = t if top is None else max(top, t)
    return [(sid, s, s + size, c, lc) for (sid, s), (c, lc) in counts.items()], late_rows


@SETTINGS
@given(st.lists(event, min_size=1, max_size=40))
def test_late_counts_match_sequential(spark, events):
    rows = rows_from(events)
    df = spark.createDataFrame(rows, SCHEMA)
    stamped = successes(L.with_arrival_watermark(df, "call_time", 2000, rows_per_chunk=5))
    counts = L.late_tolerant_counts(stamped, ["sid"], "call_time", 10000, 5000, 5000)
    late = L.too_late_rows(stamped, "call_time", 10000, 5000, 5000).select(*df.columns)
    exp_counts, exp_late = brute_late(rows, 2000, 10000, 5000, 5000)
    assert_same_rows(counts.collect(), exp_counts)
    assert_same_rows(late.collect(), exp_late)


def brute_alerts(rows, delay):
    out = []
    by_key = {}
    for row in rows:
        by_key.setdefault(row[3], []).append(row)
    for key, items in by_key.items():
        due = armed = None
        for seq, _, _, _, kind, t in sorted(items, key=lambda r: (r[5], r[0])):
            if due is not None and due <= t:
                out.append((key, due, armed))
                due = armed = None
            if kind == "fail":
                if due is None:
                    due, armed = t + delay, t
            else:
                due = armed = None
        if due is not None:
            out.append((key, due, armed))
    return out


@SETTINGS
@given(st.lists(event, min_size=1, max_size=40), st.booleans())
def test_alerts_match_sequential(spark, events, chains):
    rows = rows_from(events)
    df = spark.createDataFrame(rows, SCHEMA)
    got = failure_alerts(df, "call_in", "call_time", "call_type", delay_ms=5000, rows_per_chunk=4,
                         force_chains=chains)
    assert_same_rows(got.collect(), brute_alerts(rows, 5000))


def brute_matches(rows, within):
    out = []
    by_key = {}
    for row in rows:
        by_key.setdefault(row[3], []).append(row)
    for key, items in by_key.items():
        items = sorted(items, key=lambda r: (r[5], r[0]))
        for a, b, c in zip(items, items[1:], items[2:]):
            if a[4] == b[4] == c[4] == "fail" and c[5] - a[5] < within:
                out.append((key, a[0], b[0], c[0]))
    return out


@SETTINGS
@given(st.lists(event, min_size=1, max_size=40), st.sampled_from([None, 10000, 12000, 30000]))
def test_patterns_match_sequential(spark, events, width):
    rows = rows_from(events)
    df = spark.createDataFrame(rows, SCHEMA)
    m = adjacent_matches(df, "call_in", "call_time", "seq", [type_is("fail")] * 3, 10000, ["seq"], width=width)
    got = m.selectExpr("call_in", "step_1.seq", "step_2.seq", "step_3.seq").collect()
    assert_same_rows(got, brute_matches(rows, 10000))


@SETTINGS
@given(st.lists(event, min_size=1, max_size=40), st.sampled_from(["first", "previous"]))
def test_intervals_match_sequential(spark, events, since):
    rows = rows_from(events)
    df = spark.createDataFrame(rows, SCHEMA)
    got = call_intervals(df, key="call_out", since=since, rows_per_chunk=3)
    expected, first, last = [], {}, {}
    for seq, _, who, _, _, t in rows:
        if who in first:
            expected.append((who, seq, t, t - (first[who] if since == "first" else last[who])))
        else:
            first[who] = t
        last[who] = t
    assert_same_rows(got.select("call_out", "seq", "call_time", "interval_ms").collect(), expected)
