"""Time between a key's rows in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teleflow.operators.sequence import with_neighbors


def call_intervals(calls: DataFrame, key: str = "call_out", order: str = "seq",
                   time_col: str = "call_time", since: str = "first",
                   rows_per_chunk: int | None = None) -> DataFrame:
    """For every row of a key after its first (in ``order``): ``interval_ms``,
    its time minus the time of the key's first row (``since="first"``) or of
    the row just before it (``since="previous"``). A row arriving late gives
    a negative interval; a redelivered copy gives 0 against its original."""
    if since == "first":
        n = with_neighbors(calls, [key], [order], [time_col], previous=False, first=True,
                           rows_per_chunk=rows_per_chunk)
        return (n.filter(~F.col("is_first"))
                .withColumn("interval_ms", F.col(time_col) - F.col(f"first_{time_col}")))
    if since == "previous":
        n = with_neighbors(calls, [key], [order], [time_col], previous=True,
                           rows_per_chunk=rows_per_chunk)
        return (n.filter(F.col("has_prev"))
                .withColumn("interval_ms", F.col(time_col) - F.col(f"prev_{time_col}")))
    raise ValueError("since must be 'first' or 'previous'")
