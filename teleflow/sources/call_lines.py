"""Parse raw comma-separated call-log lines into typed call records.

A line is ``sid,call_out,call_in,call_type,call_time,duration``. Parsing is a
handful of JVM string functions, so it runs inside whole-stage code
generation and scales with the number of lines. Two rule sets exist:

* ``ingest`` (the default): cut at every comma, require at least six pieces
  (extra ones ignored), trim every character at or below U+0020 from both
  ends of each of the six, and require the time and duration to be an
  optional sign and digits that fit a signed 64-bit integer. Empty text
  fields stay empty.
* ``csv``: a headerless CSV with no quoting. Exactly six fields; fields are
  not trimmed; the numbers allow only an optional minus sign.

Lines that fail go to a quarantine with their location and the reason, so
parsed rows plus quarantined lines always equal the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from teleflow.functions.text import is_long_text, trim_control
from teleflow.schemas import CALL_COLUMNS

TEXT_FIELDS = ["sid", "call_out", "call_in", "call_type"]


def _pieces(text: Column) -> Column:
    return F.split(text, ",", -1)


def parsed_fields(text: Column, rules: str = "ingest") -> tuple[Column, list[Column], Column]:
    """(is_ok, [six typed columns], reason) for one line of text."""
    parts = _pieces(text)
    n = F.size(parts)
    if rules == "ingest":
        raw = [trim_control(F.get(parts, i)) for i in range(6)]
        enough = n >= 6
        time_ok = is_long_text(raw[4], allow_plus=True)
        dur_ok = is_long_text(raw[5], allow_plus=True)
    elif rules == "csv":
        raw = [F.get(parts, i) for i in range(6)]
        enough = n == 6
        time_ok = is_long_text(raw[4], allow_plus=False)
        dur_ok = is_long_text(raw[5], allow_plus=False)
    else:
        raise ValueError(f"unknown rules {rules!r}")
    enough = F.coalesce(enough, F.lit(False))
    ok = enough & time_ok & dur_ok
    reason = (F.when(text.isNull(), F.lit("no text"))
               .when(~enough, F.lit("wrong number of fields"))
               .when(~time_ok, F.lit("bad call_time"))
               .when(~dur_ok, F.lit("bad duration")))
    typed = raw[:4] + [raw[4].try_cast("bigint"), raw[5].try_cast("bigint")]
    return F.coalesce(ok, F.lit(False)), typed, reason


def parse_call_lines(lines: DataFrame, value: str = "value", keep: Sequence[str] = ("line_id",),
                     rules: str = "ingest") -> DataFrame:
    """Add the parse outcome to every line: ``_ok``, ``_reason`` and the six
    typed call columns (null when the line does not parse)."""
    ok, typed, reason = parsed_fields(F.col(value), rules)
    cols = [F.when(ok, c).alias(name) for c, name in zip(typed, CALL_COLUMNS)]
    return lines.select(*keep, value, ok.alias("_ok"), reason.alias("_reason"), *cols)


def parsed_calls(parsed: DataFrame, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """The lines that parse, as typed calls."""
    return parsed.filter(F.col("_ok")).select(*keep, *CALL_COLUMNS)


def quarantined(parsed: DataFrame, keep: Sequence[str], value: str = "value") -> DataFrame:
    """The lines that do not parse, with location, text and reason."""
    return parsed.filter(~F.col("_ok")).select(*keep, F.col(value).alias("text"),
                                               F.col("_reason").alias("reason"))
