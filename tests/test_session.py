"""Partition sizing for large runs."""

from teleflow.session import recommended_conf

GB = 1024 ** 3


def test_shuffle_partitions_follow_input_size_within_waves():
    assert recommended_conf(100 * 1024 * GB, 8000)["spark.sql.shuffle.partitions"] == str(102_400)
    # Small inputs still give three waves of tasks.
    assert recommended_conf(50 * 1024 ** 2, 8)["spark.sql.shuffle.partitions"] == "24"
    # Huge inputs on few cores are capped at fifty waves.
    assert recommended_conf(1024 * 1024 * GB, 100)["spark.sql.shuffle.partitions"] == "5000"


def test_scan_splits_and_adaptive_settings():
    conf = recommended_conf(10 * GB, 64)
    assert conf["spark.sql.files.maxPartitionBytes"] == str(256 * 1024 ** 2)
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
