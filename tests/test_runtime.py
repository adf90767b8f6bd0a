"""Tests for the runtime helpers. Intermediate data must be accessible to every executor."""

from unittest.mock import Mock

import pytest

from threadtone.runtime import (
    run_concurrently,
    new_run_folder,
    shared_folder,
    ensure_parallelism,
)


def session(master, conf):
    """Return a mock SparkSession with the given master URL and configuration."""
    return Mock(
        conf=conf, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
    )


def test_run_folder_uses_configured_checkpoint_dir():
    spark = session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_run_folder(spark, "job").startswith("hdfs:///shared/threadtone/job-")
    assert new_run_folder(spark, "job") != new_run_folder(spark, "job")


@pytest.mark.parametrize("master", ["yarn", "spark://cluster.test:7077"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session(master, {}))


def test_single_small_file_is_repartitioned_to_default_parallelism(
    spark, sample_archive
):
    df = spark.read.parquet(f"{sample_archive}/forum_comments.parquet")
    assert (
        ensure_parallelism(df).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
