"""An equi-join that salts hot keys to handle data skew on either side."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from threadtone.operators.versions import VERSION_KEY
from threadtone.runtime import is_broadcastable

# Session config: the approximate number of rows per key that a single task should join.
ROWS_PER_SALT_BUCKET_SETTING = "spark.threadtone.join.rowsPerSlice"
DEFAULT_ROWS_PER_SALT_BUCKET = 10_000

MAX_HOT_KEYS = 10_000
_SAMPLED_ROWS_PER_SALT_BUCKET = 20
_SALT_BUCKETS_PER_PARTITION = 4
_SIDES = ("_left", "_right")


def _detect_hot_keys(df: DataFrame, join_key: str, side: str) -> DataFrame:
    """Find hot keys by sampling and return their salt bucket counts (1 on the opposite side)."""
    conf = df.sparkSession.conf
    rows_per_bucket = int(
        conf.get(ROWS_PER_SALT_BUCKET_SETTING, str(DEFAULT_ROWS_PER_SALT_BUCKET))
    )
    max_buckets = _SALT_BUCKETS_PER_PARTITION * int(
        conf.get("spark.sql.shuffle.partitions")
    )
    fraction = min(1.0, _SAMPLED_ROWS_PER_SALT_BUCKET / rows_per_bucket)
    n_buckets = least("slices", lit(max_buckets)).cast("int")
    return (
        df.select(col(join_key).alias("_hot_key"))
        .sample(fraction, seed=0)
        .groupBy("_hot_key")
        .agg(ceil(count("*") / (fraction * rows_per_bucket)).alias("slices"))
        .where(col("slices") > 1)
        .orderBy(desc("slices"))
        .limit(MAX_HOT_KEYS)
        .select(
            "_hot_key", *[(n_buckets if s == side else lit(1)).alias(s) for s in _SIDES]
        )
    )


def _salt(df: DataFrame) -> Column:
    """Derive a salt from a row's values and partition ID, so it is stable across task retries.

    The partition ID distributes exact duplicates, and the value hash distributes a key confined to
    one partition. If ``VERSION_KEY`` is present, only it is hashed, so other columns can be pruned.
    Floats are excluded because a recomputed sum can differ in its last digit.
    """
    stable_cols = [
        name
        for name, dtype in df.dtypes
        if dtype in ("string", "bigint", "int", "date")
    ]
    hash_cols = VERSION_KEY if set(VERSION_KEY) <= set(stable_cols) else stable_cols
    return F.hash(lit(0), *hash_cols).cast("long") + spark_partition_id()


def _salt_and_replicate(
    df: DataFrame, join_key: str, hot_keys: DataFrame, side: str, other_side: str
) -> DataFrame:
    """Assign each row a salt bucket on ``side`` and replicate it to all ``other_side`` buckets."""
    bucket_counts = {s: coalesce(s, lit(1)) for s in _SIDES}
    return (
        df.join(broadcast(hot_keys), col(join_key).eqNullSafe(col("_hot_key")), "left")
        .withColumn(side, pmod(_salt(df), bucket_counts[side]).cast("int"))
        .withColumn(
            other_side, explode(sequence(lit(0), bucket_counts[other_side] - 1))
        )
        .drop("_hot_key")
    )


def skew_join(
    left: DataFrame,
    right: DataFrame,
    join_key: str,
    how: str = "inner",
    *,
    left_keys: DataFrame | None = None,
    right_keys: DataFrame | None = None,
    may_broadcast: bool = True,
) -> DataFrame:
    """Return the same rows as ``left.join(right, join_key, how)``, salting only the hot keys.

    For each side that may be skewed, pass a DataFrame to sample as ``left_keys`` or ``right_keys``:
    the side itself, or a cheaper one with the same key distribution. At most ``MAX_HOT_KEYS`` are
    detected per side, which bounds their broadcast size; all other keys join as usual. If Spark
    will broadcast either side, skew does not matter and a plain join is used. Set
    ``may_broadcast=False`` when a side is known to be larger than Spark estimates.
    """
    # In a left join, a left row replicated to several buckets could go unmatched in some of them.
    if how != "inner" and (how != "left" or right_keys is not None):
        raise ValueError(
            "Only an inner join, or the left side of a left join, can be salted."
        )
    key_sources = {"_left": left_keys, "_right": right_keys}
    key_sources = {side: keys for side, keys in key_sources.items() if keys is not None}
    if not may_broadcast:
        right = right.hint("merge")
    elif key_sources and (
        is_broadcastable(right) or (how == "inner" and is_broadcastable(left))
    ):
        return left.join(right, join_key, how)
    if not key_sources:
        return left.join(right, join_key, how)

    detected_keys = reduce(
        DataFrame.union,
        [_detect_hot_keys(keys, join_key, side) for side, keys in key_sources.items()],
    )
    if how == "inner":
        detected_keys = detected_keys.dropna()
    hot_keys_table = (
        detected_keys.groupBy("_hot_key")
        .agg(*[F.max(s).alias(s) for s in _SIDES])
        .toArrow()
    )
    if not hot_keys_table.num_rows:
        return left.join(right, join_key, how)

    hot_keys = left.sparkSession.createDataFrame(hot_keys_table)
    return (
        _salt_and_replicate(left, join_key, hot_keys, "_left", "_right")
        .join(
            _salt_and_replicate(right, join_key, hot_keys, "_right", "_left"),
            [join_key, *_SIDES],
            how,
        )
        .drop(*_SIDES)
    )
