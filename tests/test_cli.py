"""The command-line runner lists the jobs and writes a job's result."""

import os

from teleflow.__main__ import folder_bytes, main
from teleflow.plans.registry import JOBS


def test_list(capsys):
    assert main(["list"]) == 0
    assert capsys.readouterr().out.split() == sorted(JOBS)


def test_run_writes_parquet(spark, sf_small, scratch):
    out = os.path.join(scratch, "per_station")
    assert main(["run", "calls_per_station", sf_small, "--out", out]) == 0
    written = spark.read.parquet(out)
    expected = JOBS["calls_per_station"](spark, sf_small)
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, expected.collect()))


def test_folder_size_of_a_uri(spark, scratch):
    with open(os.path.join(scratch, "part"), "wb") as file:
        file.write(bytes(1234))
    assert folder_bytes(spark, f"file://{scratch}") == folder_bytes(spark, scratch) == 1234
