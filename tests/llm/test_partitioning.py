from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import assert_same_rows
from threadtone.llm.partitioning import salted_join, with_salt, with_rank


@pytest.fixture
def skewed(spark):
    """Return 4,000 rows in one partition: 3,000 with key 0 and ten for each key from 1 to 100."""
    return spark.range(0, 4000, 1, 1).selectExpr(
        "id", "if(id < 3000, 0, 1 + id % 100) AS key"
    )


def test_salted_join_matches_plain_join_and_spreads_hot_key(spark, many_tasks, skewed):
    lookup_rows = [
        (0, "hot"),
        (1, "twice"),
        (1, "twice"),
        (None, "null"),
        (-1, "unused"),
    ]
    lookup_df = spark.createDataFrame(lookup_rows, "key long, value string")
    joined_df = salted_join(skewed, lookup_df, ["key"], "id")
    actual = joined_df.withColumn("task", spark_partition_id()).collect()
    assert_same_rows(
        [row[:-1] for row in actual], skewed.join(lookup_df, "key").collect()
    )
    assert max(Counter(row.task for row in actual).values()) <= len(actual) / 2


def test_only_large_groups_are_split_into_salt_buckets(many_tasks, skewed):
    actual = with_salt(skewed, ["key"], "id", part_rows=500).collect()
    assert sorted(row.id for row in actual) == list(range(4000))
    assert {(row.key == 0, row.n_parts) for row in actual} == {(True, 6), (False, 1)}
    assert max(Counter((row.key, row.part) for row in actual).values()) < 600


def test_ranks_are_consecutive_across_range_partitions(many_tasks, skewed):
    actual = with_rank(skewed, ["key"], ["id"]).select("id", "rank").collect()
    assert sorted(actual) == [
        (n, n + 1 if n < 3000 else (n - 2900) // 100) for n in range(4000)
    ]
