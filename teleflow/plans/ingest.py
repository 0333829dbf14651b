"""Ingest jobs: landed call-log lines to typed call records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teleflow.operators.union import union_all
from teleflow.schemas import CALL_COLUMNS
from teleflow.sources.call_lines import parse_call_lines, parsed_calls, quarantined
from teleflow.sources.tables import read_table


def ingest_call_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed calls from every line that parses (see
    :mod:`teleflow.sources.call_lines`); use :func:`ingest_quarantine` for the rest."""
    parsed = parse_call_lines(read_table(spark, folder, "call_log_lines"))
    return parsed_calls(parsed)


def ingest_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that do not parse, with file name, line number, text and reason."""
    parsed = parse_call_lines(read_table(spark, folder, "call_log_lines"),
                              keep=("line_id", "file_name", "line_no"))
    return quarantined(parsed, ["line_id", "file_name", "line_no"])


def write_ingest(spark: SparkSession, folder: str, calls_path: str, quarantine_path: str) -> None:
    """Write typed calls and quarantined lines as Parquet tables."""
    parsed = parse_call_lines(read_table(spark, folder, "call_log_lines"),
                              keep=("line_id", "file_name", "line_no"))
    parsed_calls(parsed).write.mode("errorifexists").parquet(calls_path)
    quarantined(parsed, ["line_id", "file_name", "line_no"]).write.mode("errorifexists").parquet(quarantine_path)


def csv_call_table(spark: SparkSession, folder: str, view: str = "landed_calls") -> DataFrame:
    """Register the landed lines as a headerless CSV call table with declared
    columns under ``view`` and scan it with SQL; lines that are not exactly
    six well-formed fields are skipped (see :func:`csv_skipped_lines`)."""
    parsed = parse_call_lines(read_table(spark, folder, "call_log_lines"), rules="csv")
    parsed_calls(parsed).createOrReplaceTempView(view)
    return spark.sql(f"SELECT line_id, sid, call_out, call_in, call_type, call_time, duration FROM {view}")


def csv_skipped_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The number of landed lines the CSV table skips."""
    parsed = parse_call_lines(read_table(spark, folder, "call_log_lines"), rules="csv")
    return parsed.agg(F.count_if(~F.col("_ok")).alias("skipped_lines"))


def read_csv_call_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed call-log CSV files read directly as a typed table (no header, no
    quoting) by Spark's CSV reader: malformed lines are dropped and empty
    fields read as null. :func:`csv_call_table` applies the stricter rules
    (exactly six fields, empty text kept) to lines already in a table."""
    schema = "sid string, call_out string, call_in string, call_type string, call_time bigint, duration bigint"
    return (spark.read.schema(schema).option("header", "false").option("quote", "\u0000")
            .option("mode", "DROPMALFORMED").csv(path))


def union_call_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Typed call records and parsed landed lines as one feed, repeats kept."""
    records = read_table(spark, folder, "call_records").select(*CALL_COLUMNS)
    lines = parsed_calls(parse_call_lines(read_table(spark, folder, "call_log_lines")), keep=())
    return union_all(records, lines)
