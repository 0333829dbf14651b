"""Spark session settings the operators rely on.

Operators format and bucket epoch times in UTC, so the session time zone is
pinned to UTC. Adaptive execution stays on so that Spark can coalesce small
shuffle partitions, split skewed join partitions and turn a join into a
broadcast join once it has measured the smaller side at run time.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "teleflow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or fetch) a session with the defaults above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming progress write below this folder,
    which on a cluster must be on shared storage. It is read from the session;
    a job never invents a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    return root


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path below the checkpoint root for one run of a job."""
    return os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` to a fresh folder below the checkpoint root and read it
    back, so that it is computed once and outlives lost executors."""
    folder = fresh_folder(frame.sparkSession, purpose)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def recommended_conf(input_bytes: int, total_cores: int,
                     target_partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Partition settings for a run over ``input_bytes`` of Parquet on
    ``total_cores`` executor cores.

    * Scan splits of ``target_partition_bytes`` (256 MB) keep each task's
      decoded input well inside executor memory.
    * One shuffle partition per GB of (compressed) input, because the largest
      shuffles here (windows, chunked scans) move about as many bytes as they
      read; at least three waves of tasks so every core stays busy, and at
      most fifty, which keeps the map-by-reduce block count manageable
      (about 1e5 partitions for 100 TB). Sorts and aggregates spill, so a
      partition of a few GB is safe.
    * Adaptive execution merges small shuffle partitions towards 256 MB and
      splits skewed join partitions.
    """
    by_size = -(-input_bytes // (1024 ** 3))
    partitions = min(max(by_size, 3 * total_cores), 50 * total_cores)
    return {
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
    }
