"""The failure anomaly model against a direct computation, and on a planted
anomaly."""

import math
import random

from teleflow.operators.anomaly import fit_failure_model, score_failure_windows, station_windows


def invented_calls(seed=3):
    # Invented calls: 4 stations over three days, 5% failures, and one
    # planted window (station s1, day 2, 19:10) where half the calls fail.
    rnd = random.Random(seed)
    rows = []
    seq = 0
    for day in range(3):
        for minute in range(18 * 60, 20 * 60, 1):
            for sid in ["s0", "s1", "s2", "s3"]:
                t0 = (day * 1440 + minute) * 60_000
                for _ in range(rnd.randint(2, 5)):
                    seq += 1
                    planted = sid == "s1" and day == 2 and 19 * 60 + 10 <= minute < 19 * 60 + 15
                    fail = rnd.random() < (0.5 if planted else 0.05)
                    rows.append((seq, sid, "fail" if fail else rnd.choice(["success", "busy", None]),
                                 t0 + rnd.randint(0, 59_999)))
    return rows


def test_model_matches_direct_computation(spark):
    rows = invented_calls()
    df = spark.createDataFrame(rows, "seq bigint, sid string, call_type string, call_time bigint")
    windows = station_windows(df)
    scored = {(r.sid, r.window_start): r for r in score_failure_windows(windows, fit_failure_model(windows)).collect()}
    win = {}
    for _, sid, kind, t in rows:
        key = (sid, t - t % 300_000)
        c, f = win.get(key, (0, 0))
        win[key] = (c + 1, f + (kind == "fail"))
    slot = lambda ws: (ws % 86_400_000) // 3_600_000
    tot = {}
    glob = {}
    for (sid, ws), (c, f) in win.items():
        a, b = tot.get((sid, slot(ws)), (0, 0))
        tot[(sid, slot(ws))] = (a + c, b + f)
        a, b = glob.get(slot(ws), (0, 0))
        glob[slot(ws)] = (a + c, b + f)
    for (sid, ws), (c, f) in win.items():
        sc, sf = tot[(sid, slot(ws))]
        gc, gf = glob[slot(ws)]
        p = ((sf - f) + 50 * gf / gc) / ((sc - c) + 50)
        z = (f - c * p) / math.sqrt(c * p * (1 - p))
        r = scored[(sid, ws)]
        assert (r.calls, r.fails) == (c, f)
        assert math.isclose(r.expected_share, p, rel_tol=1e-9)
        assert math.isclose(r.z_score, z, rel_tol=1e-9, abs_tol=1e-9)


def test_planted_window_is_flagged(spark):
    df = spark.createDataFrame(invented_calls(), "seq bigint, sid string, call_type string, call_time bigint")
    windows = station_windows(df)
    flagged = [(r.sid, r.window_start) for r in
               score_failure_windows(windows, fit_failure_model(windows)).filter("flagged").collect()]
    planted = ("s1", (2 * 1440 + 19 * 60 + 10) * 60_000)
    assert planted in flagged
    assert len(flagged) <= 2
