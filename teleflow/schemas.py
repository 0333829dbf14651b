"""Declared schemas of the inputs. Schemas are fixed, never inferred."""

from pyspark.sql import types as T

# The six fields of one call, as a station feed reports it.
CALL_FIELDS = T.StructType([
    T.StructField("sid", T.StringType()),
    T.StructField("call_out", T.StringType()),
    T.StructField("call_in", T.StringType()),
    T.StructField("call_type", T.StringType()),
    T.StructField("call_time", T.LongType()),      # epoch milliseconds
    T.StructField("duration", T.LongType()),       # seconds
])

CALL_COLUMNS = [f.name for f in CALL_FIELDS.fields]

CALL_RECORDS = T.StructType([T.StructField("seq", T.LongType())] + CALL_FIELDS.fields)

CALL_LOG_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

LOGIN_EVENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("login_time", T.LongType()),     # epoch seconds
])

PHONE_DIRECTORY = T.StructType([
    T.StructField("phone_number", T.StringType()),
    T.StructField("name", T.StringType()),
])

TEXT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("value", T.StringType()),
])

QUEUE_RECORDS = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("timestamp_type", T.IntegerType()),
])

TABLES = {
    "call_records": CALL_RECORDS,
    "call_log_lines": CALL_LOG_LINES,
    "login_events": LOGIN_EVENTS,
    "phone_directory": PHONE_DIRECTORY,
    "text_lines": TEXT_LINES,
    "queue_records": QUEUE_RECORDS,
}
