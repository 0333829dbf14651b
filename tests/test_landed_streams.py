"""Streaming jobs that carry state between micro-batches give the result of one
sequential pass, however their input is cut into batches and restarts."""

import os
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pytest

from teleflow import schemas
from teleflow.operators.windows import process_windows
from teleflow.sources.text_files import numbered_lines
from teleflow.streaming import tables
from teleflow.streaming.sources import landed_files, landed_text_lines
from tests.compare import assert_same_rows
from tests.test_streaming import land, run_to_end


def alerts_one_by_one(calls, delay=5000):
    """The rule for alerts, applied to one call after another."""
    now, pending, fired = None, {}, []
    for _, _, _, callee, kind, time, _ in calls:
        now = time if now is None else max(now, time)
        if callee is None:
            continue
        if callee in pending and pending[callee] + delay <= now:
            fired.append((callee, pending[callee] + delay, pending.pop(callee)))
        if kind != "fail":
            pending.pop(callee, None)
        elif callee not in pending:
            pending[callee] = time
    return fired + [(callee, time + delay, time) for callee, time in pending.items()]


def invented_arrivals(n=250, seed=11):
    """Invented calls, most to one number that keeps failing, some late, some sent twice."""
    rnd, rows, time = random.Random(seed), [], 1_000_000
    for seq in range(n):
        time += rnd.choice([0, 400, 1500, 6000])
        callee = rnd.choice(["hot", "hot", "hot", "a", None])
        row = (seq, "s", "c", callee, rnd.choice(["fail", "fail", "fail", "busy", None]), time - rnd.choice([0, 0, 0, 3000, 20_000]), 0)
        rows += [row] * rnd.choice([1, 1, 1, 2])
    return rows


def test_word_updates_count_up(spark, scratch):
    rows = [(i, "f", text) for i, text in enumerate(["a b a", "a", "", "b a a", "c"])]
    source, totals, ckpt = (os.path.join(scratch, n) for n in ("in", "totals", "ckpt"))
    land(rows, schemas.TEXT_LINES, source, 3)
    sent = []

    def publish(records, batch_id):
        sent.append([(bytes(r.key).decode(), int(bytes(r.value))) for r in records.collect()])

    stream = landed_files(spark, source, schemas.TEXT_LINES, max_files_per_trigger=1)
    run_to_end(tables.start_word_updates(stream, publish, totals, ckpt))
    assert len(sent) == 3
    every = [record for batch in sent for record in batch]
    assert {word: [n for other, n in every if other == word] for word, _ in every} == {
        "a": [1, 2, 3, 4, 5], "b": [1, 2], "": [1], "c": [1]}


def test_file_that_lands_twice_counts_once(spark, scratch):
    hour = 3_600_000
    files = {"one/a.log": f"﻿s,1,2,success,{hour},5\r\ns,1,2,fail,{hour + 1},0\nshort\n", "two/b.log": f"s,1,2,success,{hour + 2},7\n",
             "three/a.log": f"s,1,2,success,{hour},5\r\ns,1,2,fail,{hour + 1},0\nshort\n"}
    for name, text in files.items():
        path = os.path.join(scratch, "in", name)
        os.makedirs(os.path.dirname(path))
        with open(path, "w", encoding="utf-8", newline="") as file:
            file.write(text)
        run_to_end(tables.start_station_summary(landed_text_lines(spark, os.path.join(scratch, "in", "*")),
                                                os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")))
    summary = tables.last_version(spark, os.path.join(scratch, "out", "summary"))
    assert [tuple(row) for row in summary.collect()] == [("s", hour, 3, 2, 12, 2)]
    bad = spark.read.parquet(os.path.join(scratch, "out", "quarantine")).collect()
    assert [(os.path.basename(row.file_name), row.line_no, row.text) for row in bad] == [("a.log", 3, "short")]


def test_one_file_is_numbered_by_many_tasks(spark, scratch):
    values = [random.Random(i).choice(["", "\r", "line   break", "﻿mark", "x" * 300]) for i in range(2000)]
    path = os.path.join(scratch, "large.log")
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write("﻿" + "".join(value + "\r\n" for value in values))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        lines = numbered_lines(spark, path)
        assert lines.rdd.getNumPartitions() > 4
        assert [tuple(row) for row in lines.select("line_no", "value").orderBy("line_no").collect()] == list(enumerate(values, 1))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def longest_silence(window):
    """The longest time between two calls of a window, which no aggregate gives."""
    rows = sorted((row for batch in window for row in batch.to_pylist()), key=lambda row: row["call_time"])
    gap = max((b["call_time"] - a["call_time"] for a, b in zip(rows, rows[1:])), default=0)
    yield pa.RecordBatch.from_pylist([{"sid": rows[0]["sid"], "window_start": rows[0]["window_start"], "gap": gap}])


def test_function_over_a_whole_window(spark):
    calls = spark.createDataFrame([("a", t) for t in (1, 900, 4000, 5000)] + [("b", 7)], "sid string, call_time bigint")
    found = process_windows(calls, ["sid"], "call_time", 5000, longest_silence, "sid string, window_start bigint, gap bigint")
    assert_same_rows(found.collect(), [("a", 0, 3100), ("a", 5000, 0), ("b", 0, 0)])


def test_station_status_does_not_depend_on_arrival(spark, scratch):
    """Invented queue records in random order, some of them delivered twice."""
    rnd = random.Random(5)
    start = datetime(2024, 1, 1)
    calls = [(rnd.choice("ab"), rnd.choice(["fail", "fail", "busy", "success"]) if i % 40 else "success", rnd.randrange(30),
              start + timedelta(seconds=rnd.randrange(3)), i % 2, i) for i in range(60)]
    calls += [("c", "busy", 5, start, 0, 100), ("c", "fail", 4, start, 0, 101)]
    rows = [(None, f"{sid},x,y,{kind},{time},1".encode(), "t", part, offset, stamp, 0) for sid, kind, time, stamp, part, offset in calls]
    rows += [(None, b"broken", "t", 0, 200, start, 0), (None, None, "t", 0, 201, start, 0)]
    rnd.shuffle(rows)
    source, out, ckpt = (os.path.join(scratch, n) for n in ("in", "out", "ckpt"))
    for part in (rows[:20], rows[20:45], rows[45:] + rows[:30] + rows[:5]):
        spark.createDataFrame(part, schemas.QUEUE_RECORDS).coalesce(1).write.mode("append").parquet(source)
        run_to_end(tables.start_station_status(landed_files(spark, source, schemas.QUEUE_RECORDS), out, ckpt))
    expected = []
    for sid in "abc":
        own = sorted(call[2:] + call[1:2] for call in calls if call[0] == sid)
        good = [i for i, call in enumerate(own) if call[-1] == "success"]
        expected.append((sid, len(own), own[-1][0], own[-1][-1], own[good[-1]][0] if good else None, len(own) - 1 - good[-1] if good else len(own)))
    assert_same_rows(tables.station_status(spark, out).collect(), expected)
    quarantine = spark.read.parquet(os.path.join(out, "quarantine"))
    assert sorted(row.offset for row in quarantine.collect()) == [200, 201]
