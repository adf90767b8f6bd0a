"""Salting and range-partitioning helpers that spread skewed groups across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    xxhash64,
)

from threadtone.llm.tables import write_staging_table
from threadtone.runtime import materialize


def shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session of ``df``."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_salt(
    df: DataFrame, group_cols: Sequence[str], hash_col: str, part_rows: int
) -> DataFrame:
    """Add each group's salt bucket count, ``n_parts``, and each row's zero-based salt, ``part``.

    A group of more than ``part_rows`` rows is split by a hash of ``hash_col``, which should be
    unique within the group. ``group_cols`` must not contain nulls.
    """
    n_parts = ceil(count("*") / part_rows).cast("int")
    skewed_groups = (
        df.groupBy(*group_cols).agg(n_parts.alias("n_parts")).where(col("n_parts") > 1)
    )
    # Staging gives Spark accurate size statistics, so a few skewed groups do not force a shuffle.
    joined = df.join(
        write_staging_table(skewed_groups, "crowded-groups"), list(group_cols), "left"
    )
    with_part_counts = joined.withColumn("n_parts", coalesce("n_parts", lit(1)))
    return with_part_counts.withColumn("part", pmod(F.hash(hash_col), "n_parts"))


def salted_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], hash_col: str
) -> DataFrame:
    """Inner join on ``join_keys``, tolerating any amount of key skew in ``left``.

    ``left`` is salted by a hash of ``hash_col``, and ``right`` is replicated only to the salts that
    occur for each key. This needs no sampling or broadcast, but shuffles the keys twice more.
    """
    salted = left.withColumn(
        "slice", pmod(xxhash64(hash_col), shuffle_partitions(left))
    )
    replicated = (
        salted.select(*join_keys, "slice").distinct().join(right, list(join_keys))
    )
    return salted.join(replicated, [*join_keys, "slice"]).drop("slice")


def with_range_partition_id(df: DataFrame, *order_cols: Column | str) -> DataFrame:
    """Range-partition ``df`` by ``order_cols`` and add the partition id as ``range``.

    Range bounds are sampled, so the result is checkpointed to give all consumers the same ids.
    """
    return materialize(
        df.repartitionByRange(*order_cols).withColumn("range", spark_partition_id())
    )


def repartition_by_range_id(df: DataFrame) -> DataFrame:
    """Put each ``range`` in its own partition, ready for a window partitioned by it."""
    return df.repartitionById(shuffle_partitions(df), "range")


def with_rank(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add each row's one-based ``rank`` within its group. ``group_cols`` must not contain nulls.

    Rows are numbered per range partition, then offset by their group's row count in earlier ranges.
    """
    partitioned = with_range_partition_id(df, *group_cols, *order_cols)
    partition_keys = ["range", *group_cols]
    running_count = F.sum("count").over(
        Window.partitionBy(*group_cols).orderBy("range")
    )
    offsets = (
        partitioned.groupBy(partition_keys)
        .count()
        .select(*partition_keys, (running_count - col("count")).alias("shift"))
    )
    local_rank = row_number().over(
        Window.partitionBy(partition_keys).orderBy(*order_cols)
    )
    ranked = repartition_by_range_id(
        partitioned.join(offsets, partition_keys)
    ).withColumn("rank", col("shift") + local_rank)
    return ranked.drop("range", "shift")
