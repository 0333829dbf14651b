"""Approximate jobs stay within their stated error against exact answers."""

import collections
import os

import pytest

from teleflow.plans import call_reports, words
from tests.compare import duckdb_rows
from tests.test_queue_and_text import java_split, table_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    from tests.conftest import data_root
    return os.path.join(data_root(), request.param)


def test_distinct_callers_error(spark, folder):
    _, exact = duckdb_rows("""
        SELECT sid, CAST(floor(call_time / 3600000.0) AS BIGINT) * 3600000 AS hour_start,
               count(DISTINCT call_out) AS exact
        FROM call_records GROUP BY ALL""", folder)
    est = {(r.sid, r.hour_start): r.est_callers
           for r in call_reports.approx_distinct_callers_per_hour(spark, folder).collect()}
    assert set(est) == {(s, h) for s, h, _ in exact}
    errors = [abs(est[(s, h)] - e) / e for s, h, e in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_duration_quantiles_error(spark, folder):
    by_sid = collections.defaultdict(list)
    for r in table_rows(folder, "call_records"):
        if r["call_type"] == "success" and r["duration"] is not None:
            by_sid[r["sid"]].append(r["duration"])
    got = {r.sid: r for r in call_reports.approx_success_duration_quantiles(spark, folder).collect()}
    assert set(got) == set(by_sid)
    for sid, values in by_sid.items():
        n = len(values)
        row = got[sid]
        assert row.successes == n
        for q, v in ((0.5, row.p50), (0.95, row.p95)):
            assert v in values
            assert sum(x < v for x in values) <= q * n + 0.01 * n
            assert sum(x <= v for x in values) >= q * n - 0.01 * n


def test_top_words_error(spark, folder):
    counts = collections.Counter()
    for r in table_rows(folder, "text_lines"):
        counts.update(java_split(r["value"]))
    total = sum(counts.values())
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
    got = words.approx_top_words(spark, folder).orderBy("rank").collect()
    assert len(got) == min(100, len(counts))
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))
    for r in got:
        assert abs(r.est_count - counts[r.word]) <= 0.001 * total
    c100 = ranked[min(100, len(ranked)) - 1][1]
    must = {w for w, c in counts.items() if c >= c100 + 0.002 * total}
    assert must <= {r.word for r in got}
