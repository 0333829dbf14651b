"""Per-key timer alerts: a failure arms a timer that fires unless another
kind of event for the same key arrives first.

Semantics, per key in (time, seq) order, with at most one pending timer:

* before a row is handled, a pending timer due at ``d <= time`` fires at ``d``;
* a failure with no pending timer arms one due at ``time + delay``; further
  failures do not extend it;
* any other row (whatever its type, null included) cancels a pending timer;
* timers still pending after the last row fire.

Every alert depends on the one before, but the dependency is short: any
non-failure row leaves no timer pending, and a failure arriving ``delay`` or
more after the previous failure always arms a fresh timer. So each key's
failures split into independent *bursts* (consecutive failures less than
``delay`` apart). Within a burst the armed timers form a greedy chain (the
next one is armed by the first failure at or after the previous due time),
and only the chain's last timer can be cancelled, by the row that follows the
burst. Bursts are found with the chunked neighbour and running-sum operators
of :mod:`teleflow.operators.sequence`. A burst shorter than ``delay`` arms one
timer only, so a grouped aggregate settles it. The failures of longer bursts
are hash-partitioned by (key, burst), sorted within each partition, and walked
once in arrival order by a pandas function that carries a single pending timer
from one Arrow batch to the next, so a burst is streamed through, never
gathered. A long burst with more rows than one chunk is instead resolved in
parallel by pointer doubling (:mod:`teleflow.operators.chains`).

A redelivered copy of a row (same key, time and seq) never changes a timer:
the first copy already fired, armed or cancelled it. Copies are dropped up
front, which also makes the (time, seq) order unique.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teleflow.operators.chains import chain_alerts
from teleflow.operators.sequence import DEFAULT_ROWS_PER_CHUNK, chunking, running_aggregate, with_neighbors
from teleflow.session import stored

# The pandas functions below run on executors; shipping this module's code
# with them means executors need pandas but not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


ALERT_SCHEMA = "key string, alert_time bigint, fail_time bigint"


def _fold_sorted_bursts(batches, delay: int):
    """Walk failures sorted by (key, burst, time, seq), carrying one pending
    timer across Arrow batches; no burst is ever held in memory."""
    current = None          # (key, burst) being walked
    armed = due = None      # the pending timer
    after = None            # what follows the burst's last failure so far
    out_keys: list = []
    out_alerts: list = []
    out_fails: list = []

    def close():
        has_next, next_is_fail, next_t = after
        if not has_next or next_is_fail or next_t >= due:
            out_keys.append(current[0])
            out_alerts.append(due)
            out_fails.append(armed)

    for pdf in batches:
        cols = [pdf[c].tolist() for c in ("key", "burst", "t", "has_next", "next_is_fail", "next_t")]
        for key, burst, t, has_next, next_is_fail, next_t in zip(*cols):
            if (key, burst) != current:
                if current is not None:
                    close()
                current, armed, due = (key, burst), t, t + delay
            elif t >= due:
                out_keys.append(key)
                out_alerts.append(due)
                out_fails.append(armed)
                armed, due = t, t + delay
            after = (bool(has_next), bool(next_is_fail), next_t)
        if out_keys:
            yield _alerts_frame(out_keys, out_alerts, out_fails)
            out_keys, out_alerts, out_fails = [], [], []
    if current is not None:
        close()
    yield _alerts_frame(out_keys, out_alerts, out_fails)


def _alerts_frame(keys, alerts, fails) -> pd.DataFrame:
    # Typed columns: an empty result must still carry the output dtypes.
    return pd.DataFrame({"key": pd.Series(keys, dtype=object),
                         "alert_time": pd.Series(alerts, dtype="int64"),
                         "fail_time": pd.Series(fails, dtype="int64")})


def _numbered_fails(events: DataFrame, key: str, time_col: str, type_col: str, fail_value: str,
                    gap_ms: int, order: str, rows_per_chunk: int | None, rising: bool = False) -> DataFrame:
    """Failures with their burst number per key and what follows each one
    (columns key, t, seq, burst, has_next, next_t, next_is_fail, ...)."""
    keyed = events.filter(F.col(key).isNotNull())
    # Rows are cut into chunks by the first column, so many rows of one time need the other one there.
    placed = ["seq", "t"] if rising else ["t", "seq"]
    width, tasks = chunking(keyed, order if rising else time_col, rows_per_chunk or DEFAULT_ROWS_PER_CHUNK)
    rows = (keyed
            .select(F.col(key).alias("key"), F.col(time_col).alias("t"), F.col(order).alias("seq"),
                    F.col(type_col).eqNullSafe(F.lit(fail_value)).alias("is_fail"))
            .dropDuplicates(["key", "t", "seq"]))
    n = with_neighbors(rows, ["key"], placed, ["t", "is_fail"], previous=True,
                       following=True, width=width, tasks=tasks)
    fails = n.filter(F.col("is_fail")).withColumn(
        "_start", (~F.col("has_prev") | ~F.col("prev_is_fail")
                   | (F.col("t") - F.col("prev_t") >= F.lit(gap_ms))).cast("int"))
    return running_aggregate(fails, ["key"], placed, "_start", "sum", "burst", width=width, tasks=tasks)


def failure_bursts(events: DataFrame, key: str, time_col: str, type_col: str,
                   fail_value: str = "fail", gap_ms: int = 5000, order: str = "seq",
                   rows_per_chunk: int | None = None) -> DataFrame:
    """One row per burst: ``key``, ``burst_start``, ``burst_end`` and
    ``failures`` (distinct failures; a redelivered copy counts once)."""
    fails = _numbered_fails(events, key, time_col, type_col, fail_value, gap_ms, order, rows_per_chunk)
    return fails.groupBy("key", "burst").agg(
        F.min("t").alias("burst_start"), F.max("t").alias("burst_end"),
        F.count(F.lit(1)).alias("failures")).drop("burst")


def failure_alerts(events: DataFrame, key: str, time_col: str, type_col: str,
                   fail_value: str = "fail", delay_ms: int = 5000, order: str = "seq",
                   rows_per_chunk: int | None = None, force_chains: bool = False, rising: bool = False) -> DataFrame:
    """One row per fired alert: ``key``, ``alert_time`` (due time) and
    ``fail_time`` (the failure that armed it). Rows with a null key are
    ignored. Long bursts with more rows than one chunk are resolved in parallel
    by :func:`teleflow.operators.chains.chain_alerts` (``force_chains`` sends
    every burst there, for testing). ``rising`` says that times never fall from
    one row to the next in ``order``; rows of one time are then shared out too."""
    fails = _numbered_fails(events, key, time_col, type_col, fail_value, delay_ms, order, rows_per_chunk, rising)
    fails = stored(fails.select("key", "burst", "t", "seq", "has_next",
                                F.coalesce("next_is_fail", F.lit(False)).alias("next_is_fail"), "next_t"), "failures")
    ends = ~F.col("has_next") | ~F.col("next_is_fail") | (F.col("next_t") - F.col("t") >= delay_ms)
    bursts = fails.groupBy("key", "burst").agg(
        F.min("t").alias("fail_time"), F.max("t").alias("last"), F.count(F.lit(1)).alias("rows"),
        F.max(F.when(ends & F.col("has_next") & ~F.col("next_is_fail"), F.col("next_t"))).alias("other_time"))
    due = F.col("fail_time") + delay_ms
    short = F.lit(not force_chains) & (F.col("last") < due)
    settled = (bursts.filter(short & (F.col("other_time").isNull() | (F.col("other_time") >= due)))
               .select("key", due.alias("alert_time"), "fail_time"))
    long = bursts.filter(~short).select("key", "burst", "rows")
    limit = 0 if force_chains else rows_per_chunk or DEFAULT_ROWS_PER_CHUNK
    walked = _walk(fails.join(long.filter(F.col("rows") <= limit), ["key", "burst"], "left_semi"), delay_ms)
    alerts = settled.unionByName(walked)
    largest = long.agg(F.max("rows")).first()[0] or 0
    if largest > limit:
        giant = fails.join(long.filter(F.col("rows") > limit), ["key", "burst"], "left_semi")
        alerts = alerts.unionByName(chain_alerts(giant, delay_ms, int(largest), rows_per_chunk))
    return alerts.withColumnRenamed("key", key)


def _walk(fails: DataFrame, delay_ms: int) -> DataFrame:
    """Bursts walked in one sorted pass each (see :func:`_fold_sorted_bursts`)."""
    walk = fails.repartition("key", "burst").sortWithinPartitions("key", "burst", "t", "seq")
    return walk.mapInPandas(lambda batches: _fold_sorted_bursts(batches, delay_ms), ALERT_SCHEMA)


ARRIVAL_ALERT_SCHEMA = "key string, alert_time bigint, fail_time bigint, seq bigint, copy int, now bigint, is_open boolean"


def _fold_arrivals(batches, delay: int):
    """Walk failures sorted by (key, run, seq, copy), with one pending alert:
    it fires when a row's ``now`` has reached its due time."""
    current = armed = after = None
    rows: list = []

    def close():
        _, has_next, next_is_fail, next_now = after
        if not has_next or next_is_fail or next_now >= armed[1]:
            rows.append((*armed, not has_next))

    for pdf in batches:
        columns = [pdf[c].tolist() for c in ("key", "run", "t", "seq", "copy", "now", "has_next", "next_is_fail", "next_now")]
        for key, run, t, seq, copy, now, *following in zip(*columns):
            if (key, run) != current:
                if current is not None:
                    close()
                current, armed = (key, run), (key, t + delay, t, seq, copy, now)
            elif now >= armed[1]:
                rows.append((*armed, False))
                armed = (key, t + delay, t, seq, copy, now)
            after = (key, *following)
        if rows:
            yield _arrival_frame(rows)
            rows = []
    if current is not None:
        close()
    yield _arrival_frame(rows)


def _arrival_frame(rows: list) -> pd.DataFrame:
    columns = [field.split() for field in ARRIVAL_ALERT_SCHEMA.split(", ")]
    types = {"string": object, "bigint": "int64", "int": "int32", "boolean": bool}
    values = list(zip(*rows)) if rows else [[] for _ in columns]
    return pd.DataFrame({name: pd.Series(list(found), dtype=types[kind]) for (name, kind), found in zip(columns, values)})


def arrival_alerts(rows: DataFrame, delay_ms: int, rows_per_chunk: int | None = None) -> DataFrame:
    """Failure alerts with each key's rows taken as they arrive, early or late.

    ``rows`` has ``key, seq, copy, t, now, is_fail``: arrival order is (``seq,
    copy``), ``t`` the row's own time and ``now`` the largest time of any row up
    to it. An alert falls due ``delay_ms`` after the ``t`` of the failure that
    set it and fires at the first row of its key whose ``now`` has reached that;
    a row of another kind cancels it before. An alert that no row has settled
    ``is_open``. ``seq, copy, now`` are those of the failure that set the alert.

    Failures are walked in independent runs: no alert outlasts another kind of
    row, and none is left once ``now`` has moved on by ``delay_ms`` between two rows.
    """
    order = ["seq", "copy"]
    # Each chunked step reads its rows twice, which would repeat all steps before it.
    rows = stored(rows, "arrivals")
    width, tasks = chunking(rows, "seq", rows_per_chunk or DEFAULT_ROWS_PER_CHUNK)
    placed = with_neighbors(rows, ["key"], order, ["now", "is_fail"], previous=True, following=True, width=width, tasks=tasks)
    opens = ~F.col("has_prev") | ~F.col("prev_is_fail") | (F.col("now") - F.col("prev_now") >= delay_ms)
    opened = stored(placed.where("is_fail").withColumn("_opens", opens.cast("int")), "arrived-failures")
    fails = running_aggregate(opened, ["key"], order, "_opens", "sum", "run", width=width, tasks=tasks)
    walk = (fails.select("key", "run", "t", *order, "now", "has_next", F.coalesce("next_is_fail", F.lit(False)).alias("next_is_fail"),
                         F.coalesce("next_now", F.lit(0)).alias("next_now"))
            .repartition("key", "run").sortWithinPartitions("key", "run", *order))
    return walk.mapInPandas(lambda batches: _fold_arrivals(batches, delay_ms), ARRIVAL_ALERT_SCHEMA)
