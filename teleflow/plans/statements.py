"""Usage statements for subscribers, from both call feeds and the directory."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teleflow.operators.lookup import names_by_number
from teleflow.operators.routing import successes
from teleflow.plans.occupancy import distinct_calls
from teleflow.session import fresh_folder
from teleflow.sources.call_lines import parse_call_lines, parsed_calls, quarantined
from teleflow.sources.tables import read_table

USAGE_COLUMNS = ["call_out", "call_in", "call_type", "duration"]


def usage_statements(calls: DataFrame, directory: DataFrame) -> DataFrame:
    """Per caller of a successful call: name, calls, seconds and how many numbers were called.

    Calls are added up before names are joined, so a busy caller is one row by then.
    """
    usage = successes(calls).groupBy("call_out").agg(
        F.count(F.lit(1)).alias("calls"), F.coalesce(F.sum("duration"), F.lit(0)).alias("seconds"),
        F.count_distinct("call_in").alias("called_numbers"))
    names = names_by_number(directory).select(F.col("phone_number").alias("call_out"), F.col("_name").alias("name"))
    return usage.join(names, "call_out", "left").select("call_out", "name", "calls", "seconds", "called_numbers")


def write_usage_statements(spark: SparkSession, folder: str, statements_path: str, quarantine_path: str) -> None:
    """Write the statements, and the landed lines that do not parse with file and line number."""
    parsed = parse_call_lines(read_table(spark, folder, "call_log_lines"), keep=("file_name", "line_no"))
    quarantined(parsed, ["file_name", "line_no"]).write.mode("errorifexists").parquet(quarantine_path)
    calls = distinct_calls(spark, folder).select(*USAGE_COLUMNS).unionByName(parsed_calls(parsed, keep=()).select(*USAGE_COLUMNS))
    usage_statements(calls, read_table(spark, folder, "phone_directory")).write.mode("errorifexists").parquet(statements_path)


def subscriber_usage_statements(spark: SparkSession, folder: str) -> DataFrame:
    """The written statement of every subscriber with a successful call in either
    feed. Redelivered call records count once, repeated landed lines each time."""
    run = fresh_folder(spark, "usage-statements")
    statements = os.path.join(run, "statements")
    write_usage_statements(spark, folder, statements, os.path.join(run, "quarantine"))
    return spark.read.parquet(statements)
