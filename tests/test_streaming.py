"""Streaming forms equal their batch forms on replayed files, and the
restartable jobs resume after a stop without losing or repeating input."""

import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from teleflow import schemas
from teleflow.operators.alerts import failure_alerts
from teleflow.operators.intervals import call_intervals
from teleflow.operators.words import count_words, running_word_counts, words_of
from teleflow.plans.behaviour import failed_login_bursts
from teleflow.plans.call_windows import success_window_stats
from teleflow.sources.call_lines import parse_call_lines, parsed_calls
from teleflow.sources.tables import read_table
from teleflow.streaming import jobs, stateful
from teleflow.streaming.sources import landed_files, landed_text_lines
from tests.compare import assert_same_rows


def land(rows, schema, folder, files, start=0):
    """Write ``rows`` (already in arrival order) as ``files`` Parquet files,
    oldest first."""
    os.makedirs(folder, exist_ok=True)
    arrow_schema = pa.schema([(f.name, {"bigint": pa.int64(), "string": pa.string(), "int": pa.int32()}[
        f.dataType.simpleString()]) for f in schema.fields])
    size = max(1, -(-len(rows) // files))
    for i in range(files):
        part = rows[i * size:(i + 1) * size]
        cols = list(zip(*part)) if part else [[] for _ in schema.fields]
        table = pa.table({f.name: pa.array(list(c), type=arrow_schema.field(f.name).type)
                          for f, c in zip(schema.fields, cols)})
        path = os.path.join(folder, f"part-{start + i:05d}.parquet")
        pq.write_table(table, path)
        # The file source takes files oldest first: give each file its own
        # modification time, as files landing one after another have.
        stamp = time.time() - 10_000 + start + i
        os.utime(path, (stamp, stamp))


def run_to_end(query, timeout=120):
    query.awaitTermination(timeout)
    assert not query.isActive
    if query.exception():
        raise query.exception()


def collect_stream(spark, df, scratch, name, mode="append"):
    out = os.path.join(scratch, name)
    q = (df.writeStream.outputMode(mode).option("checkpointLocation", out + "-ckpt")
         .foreachBatch(lambda b, i: jobs.write_batch(b, out, i)).trigger(availableNow=True).start())
    run_to_end(q)
    return spark.read.parquet(out).drop("batch_id") if os.path.exists(out) else None


def sorted_rows(spark, folder, table, order):
    return [tuple(r) for r in read_table(spark, folder, table).orderBy(*order).collect()]


def test_restartable_word_count(spark, sf_small, scratch):
    rows = sorted_rows(spark, sf_small, "text_lines", ["line_id"])
    source, out, ckpt = (os.path.join(scratch, n) for n in ("in", "out", "ckpt"))
    land(rows[: len(rows) // 2], schemas.TEXT_LINES, source, 3)
    stream = landed_files(spark, source, schemas.TEXT_LINES, max_files_per_trigger=1)
    run_to_end(jobs.start_word_count(stream, out, ckpt, available_now=True))
    land(rows[len(rows) // 2:], schemas.TEXT_LINES, source, 3, start=3)
    stream = landed_files(spark, source, schemas.TEXT_LINES, max_files_per_trigger=1)
    run_to_end(jobs.start_word_count(stream, out, ckpt, available_now=True))
    expected = count_words(read_table(spark, sf_small, "text_lines")).collect()
    assert_same_rows(jobs.word_count_totals(spark, out).collect(), expected)


def test_restartable_call_ingest(spark, sf_small, scratch):
    rows = sorted_rows(spark, sf_small, "call_log_lines", ["line_id"])
    source, calls, bad, ckpt = (os.path.join(scratch, n) for n in ("in", "calls", "bad", "ckpt"))
    land(rows[:100], schemas.CALL_LOG_LINES, source, 2)
    run_to_end(jobs.start_call_ingest(landed_files(spark, source, schemas.CALL_LOG_LINES, max_files_per_trigger=1),
                                      calls, bad, ckpt, available_now=True))
    land(rows[100:], schemas.CALL_LOG_LINES, source, 3, start=2)
    run_to_end(jobs.start_call_ingest(landed_files(spark, source, schemas.CALL_LOG_LINES, max_files_per_trigger=1),
                                      calls, bad, ckpt, available_now=True))
    lines = read_table(spark, sf_small, "call_log_lines")
    expected = parsed_calls(parse_call_lines(lines)).collect()
    assert_same_rows(jobs.ingested_calls(spark, calls).collect(), expected)
    assert spark.read.parquet(bad).count() + len(expected) == len(rows)


# Invented in-order calls for stream/batch comparisons (times in ms).
def invented_calls(n=300):
    rows = []
    for i in range(n):
        t = 1_000_000 + i * 700 + (i % 3) * 50
        kind = ["success", "fail", "busy", "fail", None][i % 5]
        rows.append((i, f"s{i % 3}", f"c{i % 7}", f"n{i % 4}", kind, t, (i * 37) % 90))
    return rows


CALL_SCHEMA = schemas.CALL_RECORDS


def test_stream_window_stats_equal_batch(spark, scratch):
    rows = invented_calls()
    sentinel = (10**6, "zz", "x", "y", "busy", 10**12, 0)
    land(rows + [sentinel], CALL_SCHEMA, os.path.join(scratch, "in"), 6)
    stream = landed_files(spark, os.path.join(scratch, "in"), CALL_SCHEMA, max_files_per_trigger=1)
    got = collect_stream(spark, jobs.stream_success_window_stats(stream, delay="0 seconds"), scratch, "w")
    batch = success_window_stats(spark.createDataFrame(rows, CALL_SCHEMA), 5000)
    assert_same_rows(got.collect(), batch.select(*got.columns).collect())


def test_stream_intervals_equal_batch(spark, scratch):
    rows = invented_calls()
    land(rows, CALL_SCHEMA, os.path.join(scratch, "in"), 5)
    for since in ("first", "previous"):
        stream = landed_files(spark, os.path.join(scratch, "in"), CALL_SCHEMA, max_files_per_trigger=1)
        got = collect_stream(spark, stateful.stream_call_intervals(stream, since), scratch, f"i-{since}")
        batch = call_intervals(spark.createDataFrame(rows, CALL_SCHEMA), since=since)
        assert_same_rows(got.collect(), batch.select(*got.columns).collect())


def test_stream_alerts_equal_batch(spark, scratch):
    rows = invented_calls()
    sentinel = (10**6, "zz", "x", "zz", "busy", 10**12, 0)
    land(rows + [sentinel], CALL_SCHEMA, os.path.join(scratch, "in"), 5)
    stream = landed_files(spark, os.path.join(scratch, "in"), CALL_SCHEMA, max_files_per_trigger=1)
    stamped = stream.withColumn("event_time", F.timestamp_millis("call_time")).withWatermark("event_time", "0 seconds")
    got = collect_stream(spark, stateful.stream_failure_alerts(stamped), scratch, "a")
    batch = failure_alerts(spark.createDataFrame(rows, CALL_SCHEMA), "call_in", "call_time", "call_type")
    assert_same_rows(got.collect(), batch.collect())


def test_stream_login_bursts_equal_batch(spark, scratch):
    kinds = ["fail", "fail", "fail", "success", "fail", "fail", "fail", "fail", "logout"]
    rows = [(i, i % 2, f"user{i % 2}", kinds[i % len(kinds)], 1_700_000_000 + i * 2) for i in range(120)]
    rows.append((10**6, 99, "z", "success", 1_800_000_000))
    land(rows, schemas.LOGIN_EVENTS, os.path.join(scratch, "in"), 4)
    stream = landed_files(spark, os.path.join(scratch, "in"), schemas.LOGIN_EVENTS, max_files_per_trigger=1)
    stamped = stream.withColumn("event_time", F.timestamp_seconds("login_time")).withWatermark("event_time", "0 seconds")
    got = collect_stream(spark, stateful.stream_login_bursts(stamped), scratch, "l")
    batch = failed_login_bursts(spark.createDataFrame(rows, schemas.LOGIN_EVENTS))
    assert got.count() > 0
    assert_same_rows(got.collect(), batch.select(*got.columns).collect())


def test_stream_running_word_counts_equal_batch(spark, sf_small, scratch):
    rows = sorted_rows(spark, sf_small, "text_lines", ["line_id"])[:200]
    land(rows, schemas.TEXT_LINES, os.path.join(scratch, "in"), 4)
    stream = landed_files(spark, os.path.join(scratch, "in"), schemas.TEXT_LINES, max_files_per_trigger=1)
    got = collect_stream(spark, stateful.stream_running_word_counts(words_of(stream)), scratch, "r")
    batch = running_word_counts(words_of(spark.createDataFrame(rows, schemas.TEXT_LINES)))
    assert_same_rows(got.collect(), batch.select(*got.columns).collect())


class FileListClient:
    """A list store that appends each push to a local file (stands in for a
    key-value store in tests)."""

    def __init__(self, path):
        self.path = path

    def lpush(self, key, *values):
        with open(self.path, "a", encoding="utf-8") as f:
            for v in values:
                f.write(f"{key}\t{v}\n")


def test_stream_sql_sliding_equal_batch(spark, scratch):
    rows = invented_calls()
    sentinel = (10**6, "zz", "x", "y", "busy", 10**12, 0)
    land(rows + [sentinel], CALL_SCHEMA, os.path.join(scratch, "in"), 5)
    stream = landed_files(spark, os.path.join(scratch, "in"), CALL_SCHEMA, max_files_per_trigger=1)
    got = collect_stream(spark, jobs.stream_sql_window_durations(spark, stream, delay="0 seconds"), scratch, "s")
    from teleflow.operators.windows import window_aggregate
    from teleflow.operators.routing import successes
    batch = window_aggregate(successes(spark.createDataFrame(rows, CALL_SCHEMA)), ["sid"], "call_time", 10000,
                             [F.sum("duration").alias("total_duration")], 5000)
    assert_same_rows(got.collect(), batch.select(*got.columns).collect())


def test_stream_processing_time_counts(spark, scratch):
    rows = invented_calls(90)
    land(rows, CALL_SCHEMA, os.path.join(scratch, "in"), 3)
    stream = landed_files(spark, os.path.join(scratch, "in"), CALL_SCHEMA, max_files_per_trigger=1)
    got = collect_stream(spark, jobs.stream_processing_time_counts(stream), scratch, "p", mode="update")
    latest = got.groupBy("sid", "window_start").agg(F.max("calls").alias("calls"))
    assert latest.agg(F.sum("calls")).first()[0] == 90


def test_stream_changelog_equal_batch(spark, sf_small, scratch):
    from teleflow.operators.changelog import retract_changelog_of_counts
    rows = sorted_rows(spark, sf_small, "call_records", ["seq"])
    land(rows, CALL_SCHEMA, os.path.join(scratch, "in"), 4)
    stream = landed_files(spark, os.path.join(scratch, "in"), CALL_SCHEMA, max_files_per_trigger=1)
    got = collect_stream(spark, stateful.stream_count_changelog(stream), scratch, "c")
    batch = retract_changelog_of_counts(read_table(spark, sf_small, "call_records"), ["sid"], ["seq"])
    assert_same_rows(got.collect(), batch.collect())


def test_table_function_on_a_stream(spark, sf_small, scratch):
    from teleflow.operators.words import register_split_words
    rows = sorted_rows(spark, sf_small, "text_lines", ["line_id"])
    land(rows, schemas.TEXT_LINES, os.path.join(scratch, "in"), 3)
    landed_files(spark, os.path.join(scratch, "in"), schemas.TEXT_LINES,
                 max_files_per_trigger=1).createOrReplaceTempView("line_stream")
    fn = register_split_words(spark)
    counts = spark.sql(f"SELECT t.word, sum(t.one) AS cnt FROM line_stream, LATERAL {fn}(line_stream.value) t "
                       "GROUP BY t.word")
    got = collect_stream(spark, counts, scratch, "u", mode="update")
    final = got.groupBy("word").agg(F.max("cnt").alias("cnt"))
    expected = count_words(read_table(spark, sf_small, "text_lines"), out="cnt")
    assert_same_rows(final.collect(), expected.collect())


def test_stateful_streams_resume_after_restart(spark, scratch):
    rows = invented_calls()
    sentinel = (10**6, "zz", "x", "zz", "busy", 10**12, 0)
    source = os.path.join(scratch, "in")
    out_i, out_a = os.path.join(scratch, "intervals"), os.path.join(scratch, "alerts")

    def run():
        stream = landed_files(spark, source, CALL_SCHEMA, max_files_per_trigger=1)
        stamped = stream.withColumn("event_time", F.timestamp_millis("call_time")) \
            .withWatermark("event_time", "0 seconds")
        for df, out in ((stateful.stream_call_intervals(stream, "previous"), out_i),
                        (stateful.stream_failure_alerts(stamped), out_a)):
            q = (df.writeStream.outputMode("append").option("checkpointLocation", out + "-ckpt")
                 .foreachBatch(lambda b, i, out=out: jobs.write_batch(b, out, i))
                 .trigger(availableNow=True).start())
            run_to_end(q)

    land(rows[:150], CALL_SCHEMA, source, 2)
    run()
    land(rows[150:] + [sentinel], CALL_SCHEMA, source, 3, start=2)
    run()
    batch = spark.createDataFrame(rows, CALL_SCHEMA)
    assert_same_rows(spark.read.parquet(out_i).drop("batch_id").collect(),
                     call_intervals(batch, since="previous").select(
                         "call_out", "seq", "call_time", "interval_ms").collect())
    assert_same_rows(spark.read.parquet(out_a).drop("batch_id").collect(),
                     failure_alerts(batch, "call_in", "call_time", "call_type").collect())


def test_stream_queue_call_ingest(spark, sf_small, scratch):
    from teleflow.plans.queue_jobs import queue_call_ingest, queue_call_quarantine
    source = os.path.join(scratch, "in")
    read_table(spark, sf_small, "queue_records").filter("topic = 'station-calls'").write.parquet(source)
    calls, bad = os.path.join(scratch, "calls"), os.path.join(scratch, "bad")
    stream = landed_files(spark, source, schemas.QUEUE_RECORDS)
    run_to_end(jobs.start_queue_call_ingest(stream, calls, bad, os.path.join(scratch, "ck"), available_now=True))
    assert_same_rows(spark.read.parquet(calls).drop("batch_id").collect(),
                     queue_call_ingest(spark, sf_small).collect())
    assert spark.read.parquet(bad).count() == queue_call_quarantine(spark, sf_small).count()


def test_stream_ingest_from_raw_text_files(spark, scratch):
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    # Invented call-log files: a byte-order mark, CRLF endings, a header,
    # padded fields, a short line and an overflowing time.
    files = {
        "a.log": "\ufeffstation_1,186,189,success,1000,5\r\nsid,call_out,call_in,call_type,call_time,duration\r\n",
        "b.log": " station_2 ,186, 189 ,fail,\t2000 ,0,extra\nstation_3,1,2,busy\n"
                 "station_4,1,2,busy,99999999999999999999,0\n",
    }
    for i, (name, text) in enumerate(files.items()):
        path = os.path.join(folder, name)
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write(text)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    calls, bad = os.path.join(scratch, "calls"), os.path.join(scratch, "bad")
    lines = landed_text_lines(spark, folder, max_files_per_trigger=1)
    run_to_end(jobs.start_call_ingest(lines, calls, bad, os.path.join(scratch, "ck"), available_now=True,
                                      keep=("file_name", "line_no")))
    got = sorted((os.path.basename(r.file_name), r.line_no, r.sid, r.call_in, r.call_time)
                 for r in spark.read.parquet(calls).collect())
    assert got == [("a.log", 1, "station_1", "189", 1000), ("b.log", 1, "station_2", "189", 2000)]
    reasons = sorted((os.path.basename(r.file_name), r.line_no, r.reason) for r in spark.read.parquet(bad).collect())
    assert reasons == [("a.log", 2, "bad call_time"), ("b.log", 2, "wrong number of fields"),
                       ("b.log", 3, "bad call_time")]


def test_processing_time_alerts_fire_after_idle_time(spark, scratch):
    rows = [(1, "s", "a", "n0", "fail", 1000, 0), (2, "s", "a", "n1", "fail", 1000, 0),
            (3, "s", "a", "n1", "busy", 1000, 0), (4, "s", "a", "n2", "success", 1000, 0)]
    land(rows, CALL_SCHEMA, os.path.join(scratch, "in"), 1)
    stream = landed_files(spark, os.path.join(scratch, "in"), CALL_SCHEMA)
    alerts = stateful.stream_failure_alerts(stream, delay_ms=2000, event_time=False)
    query = (alerts.writeStream.outputMode("append").format("memory").queryName("pt_alerts")
             .option("checkpointLocation", os.path.join(scratch, "ckpt"))
             .trigger(processingTime="1 second").start())
    # Pending timers keep the query running no-data batches, so wait for the
    # alert (bounded) instead of waiting for the query to go idle.
    try:
        deadline = time.time() + 60
        while time.time() < deadline and spark.table("pt_alerts").count() == 0:
            time.sleep(1)
        time.sleep(3)
    finally:
        query.stop()
    got = [(r.call_in, r.fail_time) for r in spark.table("pt_alerts").collect()]
    assert got == [("n0", 1000)]
