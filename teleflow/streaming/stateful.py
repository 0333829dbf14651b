"""Per-key stateful stream processors (``applyInPandasWithState``).

Each processor keeps a small, fixed-size state per key in Spark's state store
(checkpointed, so it survives restarts) and sees the key's rows of one
micro-batch at a time, sorted by arrival or event order. Rows of a
micro-batch can arrive in several pandas chunks; they are joined and sorted
before use.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# The pandas functions below run on executors; shipping this module's code
# with them means executors need pandas but not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


INTERVAL_SCHEMA = "call_out string, seq bigint, call_time bigint, interval_ms bigint"
INTERVAL_STATE = "first_time bigint, last_time bigint"


def _frame(chunks: Iterator[pd.DataFrame]) -> pd.DataFrame:
    frames = list(chunks)
    if not frames:
        return pd.DataFrame()
    return pd.concat(frames, ignore_index=True) if len(frames) > 1 else frames[0]


def _typed(rows: list[tuple], columns: dict[str, str]) -> pd.DataFrame:
    """A frame with fixed dtypes, so an empty result still converts to Arrow."""
    data = list(zip(*rows)) if rows else [[] for _ in columns]
    return pd.DataFrame({name: pd.Series(list(vals), dtype=dtype)
                         for (name, dtype), vals in zip(columns.items(), data)})


INTERVAL_TYPES = {"call_out": "object", "seq": "int64", "call_time": "int64", "interval_ms": "int64"}
ALERT_TYPES = {"call_in": "object", "alert_time": "int64", "fail_time": "int64"}
MATCH_TYPES = {"id": "int64", "user_name": "object", "first_seq": "int64", "second_seq": "int64",
               "third_seq": "int64", "first_time": "int64", "second_time": "int64", "third_time": "int64"}


def stream_call_intervals(calls: DataFrame, since: str = "first") -> DataFrame:
    """Per caller, the interval of every call after the first, since the
    caller's first call or its previous call; keeps two times per caller."""
    def step(key, chunks, state: GroupState):
        pdf = _frame(chunks).sort_values("seq", kind="stable")
        first, last = state.get if state.exists else (None, None)
        out = []
        for seq, t in zip(pdf["seq"].tolist(), pdf["call_time"].tolist()):
            if first is None:
                first = last = t
                continue
            out.append((key[0], seq, t, t - (first if since == "first" else last)))
            last = t
        state.update((first, last))
        yield _typed(out, INTERVAL_TYPES)

    return calls.select("call_out", "seq", "call_time").groupBy("call_out").applyInPandasWithState(
        step, INTERVAL_SCHEMA, INTERVAL_STATE, "append", GroupStateTimeout.NoTimeout)


ALERT_SCHEMA = "call_in string, alert_time bigint, fail_time bigint"
ALERT_STATE = "due bigint, fail_time bigint"


def stream_failure_alerts(calls: DataFrame, delay_ms: int = 5000, time_col: str = "call_time",
                          event_time: bool = True, fail_value: str = "fail") -> DataFrame:
    """Per callee failure timers on a stream.

    With ``event_time`` the input must carry a watermark on ``event_time``;
    a pending timer fires when the watermark passes its due time. Otherwise
    the timer runs on processing time: it fires ``delay_ms`` of wall-clock
    time after the failure's micro-batch, if no other call type arrived.
    """
    def step(key, chunks, state: GroupState):
        out = []
        due, fail_time = state.get if state.exists else (None, None)
        if state.hasTimedOut:
            if due is not None:
                out.append((key[0], due, fail_time))
            state.remove()
            yield _typed(out, ALERT_TYPES)
            return
        pdf = _frame(chunks).sort_values(["t", "seq"], kind="stable")
        for t, kind in zip(pdf["t"].tolist(), pdf["call_type"].tolist()):
            if due is not None and event_time and due <= t:
                out.append((key[0], due, fail_time))
                due = fail_time = None
            if kind == fail_value:
                if due is None:
                    due, fail_time = t + delay_ms, t
            else:
                due = fail_time = None
        if due is None:
            state.remove()
        elif event_time:
            wm = state.getCurrentWatermarkMs()
            if due <= wm:
                out.append((key[0], due, fail_time))
                state.remove()
            else:
                state.update((due, fail_time))
                state.setTimeoutTimestamp(due)
        else:
            state.update((due, fail_time))
            state.setTimeoutDuration(delay_ms)
        yield _typed(out, ALERT_TYPES)

    rows = calls.filter(calls["call_in"].isNotNull())
    cols = ["call_in", "seq", rows[time_col].alias("t"), "call_type"]
    if event_time:
        cols.append("event_time")
    timeout = GroupStateTimeout.EventTimeTimeout if event_time else GroupStateTimeout.ProcessingTimeTimeout
    return rows.select(*cols).groupBy("call_in").applyInPandasWithState(
        step, ALERT_SCHEMA, ALERT_STATE, "append", timeout)


MATCH_SCHEMA = ("id bigint, user_name string, first_seq bigint, second_seq bigint, third_seq bigint, "
                "first_time bigint, second_time bigint, third_time bigint")
TAIL_STATE = ("a_seq bigint, a_time bigint, a_fail boolean, a_name string, "
              "b_seq bigint, b_time bigint, b_fail boolean, b_name string")


def stream_login_bursts(logins: DataFrame, within_s: int = 10, fail_value: str = "fail") -> DataFrame:
    """Three adjacent failed logins per user within ``within_s`` seconds, on
    a stream with a watermark on ``event_time``. The state keeps the user's
    last two events (the partial match); it is dropped once the watermark
    shows no later event can complete a match with them."""
    def step(key, chunks, state: GroupState):
        tail = list(state.get) if state.exists else [None] * 8
        if state.hasTimedOut:
            state.remove()
            yield _typed([], MATCH_TYPES)
            return
        pdf = _frame(chunks).sort_values(["login_time", "seq"], kind="stable")
        out = []
        for seq, t, kind, name in zip(pdf["seq"].tolist(), pdf["login_time"].tolist(),
                                      pdf["event_type"].tolist(), pdf["user_name"].tolist()):
            fail = kind == fail_value
            a = tail[:4]
            b = tail[4:]
            if a[0] is not None and b[0] is not None and a[2] and b[2] and fail and t - a[1] < within_s:
                out.append((key[0], a[3], a[0], b[0], seq, a[1], b[1], t))
            tail = b + [seq, t, fail, name]
        state.update(tuple(tail))
        state.setTimeoutTimestamp(max(state.getCurrentWatermarkMs() + 1, (tail[5] + within_s) * 1000 + 1))
        yield _typed(out, MATCH_TYPES)

    cols = ["id", "seq", "user_name", "event_type", "login_time", "event_time"]
    return logins.select(*cols).groupBy("id").applyInPandasWithState(
        step, MATCH_SCHEMA, TAIL_STATE, "append", GroupStateTimeout.EventTimeTimeout)

OCCURRENCE_SCHEMA = "line_id bigint, position int, word string, count bigint"


def stream_running_word_counts(words: DataFrame) -> DataFrame:
    """For every word occurrence of a stream, the word's count so far; keeps
    one count per word."""
    def step(key, chunks, state: GroupState):
        pdf = _frame(chunks).sort_values(["line_id", "position"], kind="stable")
        seen = state.get[0] if state.exists else 0
        counts = list(range(seen + 1, seen + len(pdf) + 1))
        state.update((seen + len(pdf),))
        yield pd.DataFrame({"line_id": pdf["line_id"].to_numpy(dtype="int64"),
                            "position": pdf["position"].to_numpy(dtype="int32"),
                            "word": pdf["word"].to_numpy(dtype=object),
                            "count": pd.Series(counts, dtype="int64").to_numpy()})

    return words.groupBy("word").applyInPandasWithState(
        step, OCCURRENCE_SCHEMA, "count bigint", "append", GroupStateTimeout.NoTimeout)


CHANGE_SCHEMA = "sid string, version bigint, is_add boolean, number bigint"


def stream_count_changelog(calls: DataFrame, key: str = "sid", order: str = "seq") -> DataFrame:
    """Retract changelog of the running row count per key on a stream: one
    operator counts and emits, keeping one count per key. A key's first row
    adds 1; every later row retracts the old count and adds the new one."""
    def step(k, chunks, state: GroupState):
        pdf = _frame(chunks).sort_values(order, kind="stable")
        seen = state.get[0] if state.exists else 0
        rows = []
        for i in range(len(pdf)):
            version = seen + i + 1
            if version > 1:
                rows.append((k[0], version, False, version - 1))
            rows.append((k[0], version, True, version))
        state.update((seen + len(pdf),))
        yield _typed(rows, {"sid": "object", "version": "int64", "is_add": "bool", "number": "int64"})

    return calls.select(F.col(key).alias("sid"), order).groupBy("sid").applyInPandasWithState(
        step, CHANGE_SCHEMA, "count bigint", "append", GroupStateTimeout.NoTimeout)
