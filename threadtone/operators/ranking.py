"""Top-k selection and rank statistics that avoid sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, spark_partition_id


def top(df: DataFrame, k: int, order_cols: Sequence[Column]) -> DataFrame:
    """Return the top ``k`` rows with their rank as ``place``. Each task emits at most k rows."""
    top_rows = df.orderBy(*order_cols).limit(k)
    return top_rows.withColumn("place", row_number().over(Window.orderBy(*order_cols)))


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str | Column],
    k: int,
    order_cols: Sequence[Column],
) -> DataFrame:
    """Return the top ``k`` rows of each group with their rank as ``place``.

    For small ``k``, Spark limits each group to k rows per task before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return df.withColumn("place", rank).where(col("place") <= k)


def count_concordant_pairs(
    score_counts: DataFrame, group_cols: Sequence[str], score_col: str
) -> DataFrame:
    """Count ``wins`` per group: positive-negative pairs in which the positive row ranks higher.

    ``score_counts`` has one row per group and ``score_col`` value with the counts ``n_true`` and
    ``n_false``; these and any other columns are summed. Ties count as half. Pairs are never
    materialized: range partitions are aggregated in parallel to one row per group and partition,
    and these partial results are then merged per group.
    """
    n_true = col("n_true").cast("double")
    n_false = col("n_false")
    score_counts = score_counts.withColumn("wins", n_true * n_false / 2)
    sum_exprs = [
        F.sum(name).alias(name)
        for name in score_counts.columns
        if name not in (*group_cols, score_col)
    ]

    def merge_counts(
        partial_counts: DataFrame, keys: Sequence[str], order_col: str
    ) -> DataFrame:
        n_false_below = (
            F.sum(n_false).over(Window.partitionBy(*keys).orderBy(order_col)) - n_false
        )
        n_concordant = col("wins") + n_true * n_false_below
        return (
            partial_counts.withColumn("wins", n_concordant)
            .groupBy(*keys)
            .agg(*sum_exprs)
        )

    partitioned = score_counts.repartitionByRange(*group_cols, score_col).withColumn(
        "_range", spark_partition_id()
    )
    return merge_counts(
        merge_counts(partitioned, [*group_cols, "_range"], score_col),
        group_cols,
        "_range",
    )
