"""Epoch-time helpers. Times are epoch milliseconds unless a name says otherwise."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_to(value, step: int) -> Column:
    """Largest multiple of ``step`` (counted from 0) not above ``value``.

    ``pmod`` keeps the result correct for negative inputs.
    """
    v = _col(value)
    return v - F.pmod(v, F.lit(step))


def epoch_ms_to_timestamp(ms) -> Column:
    """An epoch-millisecond column as a Spark timestamp (an instant)."""
    return F.timestamp_millis(_col(ms))


# Epoch milliseconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.999 UTC:
# the instants that print with a four-digit year.
FIRST_PRINTABLE_MS = -62135596800000
LAST_PRINTABLE_MS = 253402300799999


def format_epoch_ms(ms, zone: str = "UTC") -> Column:
    """Render epoch milliseconds as ``yyyy-MM-dd HH:mm:ss`` in ``zone``.

    The value becomes a timestamp without a zone, so the session time zone and
    its clock changes play no part. Fractions are dropped, not rounded. Null,
    and instants outside years 0001-9999, give null.
    """
    m = _col(ms)
    inside = F.when(m.between(F.lit(FIRST_PRINTABLE_MS), F.lit(LAST_PRINTABLE_MS)), m)
    origin = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    utc = origin + F.make_dt_interval(secs=F.floor(inside / 1000).cast("decimal(18,6)"))
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc).cast("string")
