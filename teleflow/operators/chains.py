"""Greedy timer chains of very long failure bursts, in parallel.

Within a burst (see :mod:`teleflow.operators.alerts`) the armed timers form a
greedy chain: the first failure arms one, and each later timer is armed by
the first failure at or after the previous due time. The usual path walks a
burst in one sorted pass. A burst larger than one chunk of rows would make
that pass long, so such bursts are resolved exactly with pointer doubling:

1. every failure ``i`` gets ``next(i)``, the first failure of its burst at or
   after ``t_i + delay`` (a reverse running minimum over failures and probe
   rows, computed with the chunked scans);
2. starting from the burst's first failure, round ``r`` adds the chain links
   ``2^r`` further on (through the jump table ``next^(2^r)``) and squares the
   jump table, so ``ceil(log2(n))`` rounds of joins mark the whole chain.

Each round is a pair of equi-joins on (key, burst, index), so work is spread
over all tasks whatever the burst's size. Round results are checkpointed to
the session's checkpoint folder to keep lineage short.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teleflow.operators.sequence import running_aggregate

NODE = ["key", "burst", "idx"]


def _cut(df: DataFrame) -> DataFrame:
    """Materialize a round in the checkpoint folder (lineage stays short)."""
    return df.checkpoint(eager=True)


def chain_alerts(fails: DataFrame, delay_ms: int, max_rows: int,
                 rows_per_chunk: int | None = None) -> DataFrame:
    """Alerts of the bursts in ``fails`` (columns key, burst, t, seq,
    has_next, next_is_fail, next_t; unique (key, t, seq)); ``max_rows`` bounds
    the rows of any one burst and sets the number of rounds."""
    indexed = running_aggregate(fails, ["key", "burst"], ["t", "seq"], F.lit(1), "count", "idx",
                                rows_per_chunk=rows_per_chunk)
    indexed = _cut(indexed)
    probes = indexed.select("key", "burst", (F.col("t") + F.lit(delay_ms)).alias("at"),
                            F.lit(0).alias("kind"), F.col("idx").alias("src"),
                            F.lit(None).cast("bigint").alias("node"))
    points = indexed.select("key", "burst", F.col("t").alias("at"), F.lit(1).alias("kind"),
                            F.lit(None).cast("bigint").alias("src"), F.col("idx").alias("node"))
    # Reverse order: the smallest failure index at or after each probe.
    merged = probes.unionByName(points).withColumn("_neg_at", -F.col("at")).withColumn("_neg_kind", -F.col("kind"))
    found = running_aggregate(merged, ["key", "burst"], ["_neg_at", "_neg_kind"], "node", "min", "next_idx",
                              rows_per_chunk=rows_per_chunk)
    jumps = _cut(found.filter(F.col("kind") == 0)
                 .select("key", "burst", F.col("src").alias("idx"), F.col("next_idx").alias("jump")))
    marked = _cut(indexed.filter(F.col("idx") == 1).select(*NODE))
    for _ in range(max(1, math.ceil(math.log2(max(2, max_rows))))):
        reached = (marked.join(jumps, NODE).filter(F.col("jump").isNotNull())
                   .select("key", "burst", F.col("jump").alias("idx")))
        marked = _cut(marked.unionByName(reached).distinct())
        further = jumps.alias("a").join(
            jumps.alias("b"),
            (F.col("a.key") == F.col("b.key")) & (F.col("a.burst") == F.col("b.burst"))
            & (F.col("a.jump") == F.col("b.idx")), "left")
        jumps = _cut(further.select(F.col("a.key").alias("key"), F.col("a.burst").alias("burst"),
                                    F.col("a.idx").alias("idx"), F.col("b.jump").alias("jump")))
    chain = indexed.join(marked, NODE, "left_semi")
    first_jump = found.filter(F.col("kind") == 0).select("key", "burst", F.col("src").alias("idx"),
                                                          F.col("next_idx").alias("nxt"))
    chain = chain.join(first_jump, NODE)
    due = F.col("t") + F.lit(delay_ms)
    last_of_chain = F.col("nxt").isNull()
    last_row = indexed.groupBy("key", "burst").agg(F.max_by(
        F.struct("has_next", "next_is_fail", "next_t"), "idx").alias("after"))
    with_after = chain.join(last_row, ["key", "burst"])
    cancelled = (last_of_chain & F.col("after.has_next") & ~F.col("after.next_is_fail")
                 & (F.col("after.next_t") < due))
    return with_after.filter(~cancelled).select("key", due.alias("alert_time"), F.col("t").alias("fail_time"))
