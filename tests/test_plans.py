"""Physical-plan checks: jobs stay in the JVM unless they are designed
otherwise, and no job runs a window over raw rows in a single partition."""

import re

import pytest
# The failure-timer walk is a pandas pass over sorted failures by design, and a
# function over a whole window is Python code of the user's.
PYTHON_ALLOWED = {"callee_failure_alerts", "processing_time_failure_alerts", "processing_time_window_process"}
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "FlatMapCoGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_chunked_running_total_plan(spark, sf_small):
    from teleflow.operators.sequence import running_aggregate
    from teleflow.sources.tables import read_table
    calls = read_table(spark, sf_small, "call_records")
    out = running_aggregate(calls, ["sid"], ["seq"], "duration", "sum", "total", width=1000)
    windows = [line for line in plan_text(out).splitlines() if "Window [" in line]
    assert len(windows) == 2
    for line in windows:
        # Every window is partitioned by the key, here the station: per chunk
        # for the rows, per station over the small chunk table.
        partition = re.search(r"\], \[([^\]]*)\], \[[^\]]*\]$", line.strip())
        assert partition and "_key" in partition.group(1), line
