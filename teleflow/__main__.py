"""Command-line runner for the named jobs.

    python -m teleflow list
    python -m teleflow run JOB FOLDER [--out PATH] [--show N] [--master URL]

``run`` reads the job's tables from FOLDER and either writes the result as
Parquet to PATH (which must not exist yet) or prints its first N rows.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from teleflow.plans.registry import JOBS
from teleflow.session import build_session, recommended_conf


def folder_bytes(spark: SparkSession, folder: str) -> int:
    """Total size of the files below a folder on any storage that Spark reads."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.getContentSummary(path).getLength()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="teleflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("folder", help="folder holding <table>.parquet files")
    run.add_argument("--out", help="write the result as Parquet here")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    run.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    run.add_argument("--checkpoint-dir", default=None, help="shared folder for spark.checkpoint.dir")
    run.add_argument("--cores", type=int, default=None,
                     help="executor cores of the cluster; sizes partitions from the input size")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session(f"teleflow-{args.job}", master=args.master, conf=conf)
    if args.checkpoint_dir:
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    if args.cores:
        for name, value in recommended_conf(folder_bytes(spark, args.folder), args.cores).items():
            spark.conf.set(name, value)
    result = JOBS[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
