"""Tests that word exchange sweeps use compact shuffle payloads and a small number of tasks."""

import numpy as np
import pytest
import zstandard
from pyspark import RDD

from tests.llm.corpora import documents, generate_text
from threadtone.llm.batches import ArrayCodec
from threadtone.llm.class_lm import ClassModelSettings, train_class_model
from threadtone.llm.word_exchange import _sum_by_key


@pytest.mark.parametrize(
    "values", [[], [0], [255, 0], [256, 1], [2**16, 7], [2**63 - 1, 2**32]]
)
def test_packed_columns_round_trip(values):
    codec = ArrayCodec()
    column = np.array(values, np.int64)
    unpacked = codec.unpack_columns(codec.pack_columns(column, column % 2))
    assert [array.tolist() for array in unpacked] == [
        values,
        [value % 2 for value in values],
    ]


def test_small_counts_use_one_byte_each_before_compression():
    packed = ArrayCodec().pack_columns(np.arange(1000) % 200)
    assert len(zstandard.decompress(packed)) < 1010


@pytest.mark.parametrize("large", [5, 2**30, 2**31, 2**61])
def test_sum_by_key_is_exact_for_large_values(large):
    keys, counts = _sum_by_key(
        np.array([large, 0, large, 3]), np.array([large, 2, 1, 1])
    )
    assert (keys.tolist(), counts.tolist()) == ([0, 3, large], [2, 1, large + 1])


def test_tiles_share_shuffle_partitions(spark, monkeypatch):
    original_partition_by = RDD.partitionBy
    partition_counts = []

    def spy_partition_by(rdd, n_partitions, *args):
        partition_counts.append(n_partitions)
        return original_partition_by(rdd, n_partitions, *args)

    monkeypatch.setattr(RDD, "partitionBy", spy_partition_by)
    monkeypatch.setattr("pyspark.SparkContext.defaultParallelism", 2)
    monkeypatch.setattr("threadtone.llm.word_exchange.shuffle_partitions", lambda _: 16)
    settings = ClassModelSettings(
        n_classes=4, frequent_words=8, n_endings=4, max_sweeps=1
    )
    train_class_model(
        documents(spark, [generate_text(n, 8) for n in range(20)]), settings
    )
    assert set(partition_counts) == {4}
