"""Prefilter a large table by another table's join keys to avoid shuffling unmatched rows.

The filter allows false positives but no false negatives, so an exact join must follow.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    bool_or,
    call_function,
    col,
    get,
    isnull,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from threadtone.runtime import create_inline_table

# Cap the Bloom filter at 32 MB. The false positive rate is about 1% for up to 20 million keys and
# increases beyond that.
MAX_WORDS = 2**22
_BITS_PER_KEY = 4


def _word(key_hash: Column, n_words: int) -> Column:
    return key_hash.bitwiseAND(n_words - 1).cast("int")


def _bit_mask(key_hash: Column) -> Column:
    """Return the key's bit mask within its word. Only the low six bits of a shift amount apply."""
    mask = lit(0).cast("long")
    for i in range(_BITS_PER_KEY):
        shift = shiftrightunsigned(key_hash, 58 - 6 * i).cast("int")
        mask = mask.bitwiseOR(call_function("shiftleft", lit(1).cast("long"), shift))
    return mask


def _bloom_might_contain(
    spark: SparkSession, key_hash: Column, word_indices: np.ndarray, masks: np.ndarray
) -> Column:
    # Shrink the filter for small key sets: it can be folded to any smaller power-of-two size.
    words = np.zeros(min(MAX_WORDS, 1 << len(word_indices).bit_length()), np.int64)
    np.bitwise_or.at(words, word_indices % len(words), masks)
    # A scalar subquery sends the bitset to the tasks without inlining it as a literal in the plan.
    bitset = create_inline_table(spark, [(words,)], "words array<bigint>").scalar()
    missing_bits = _bit_mask(key_hash).bitwiseAND(
        bitwise_not(get(bitset, _word(key_hash, len(words))))
    )
    return missing_bits == 0


def build_key_prefilter(keys: DataFrame) -> Column:
    """Build a predicate that passes every row whose same-named columns match a row of ``keys``.

    Combines per-column min/max bounds, which enable data skipping, with a bounded-size Bloom
    filter. Matching is null-safe, and the column types must be the same. Runs one job on ``keys``.
    """
    key_hash = xxhash64(*keys.columns)
    # Collect the bounds as strings, since Python cannot represent every date that Spark can.
    stat_exprs = {}
    for name in keys.columns:
        stat_exprs |= {
            f"min_{name}": F.min(name).cast("string"),
            f"max_{name}": F.max(name).cast("string"),
            f"null_{name}": bool_or(isnull(name)),
        }
    stats_df = keys.agg(*[expr.alias(name) for name, expr in stat_exprs.items()])
    bloom_df = keys.groupBy(_word(key_hash, MAX_WORDS).alias("place")).agg(
        bit_or(_bit_mask(key_hash)).alias("bits")
    )
    collected = bloom_df.unionByName(stats_df, allowMissingColumns=True).toArrow()
    (stats,) = collected.filter(collected["place"].is_null()).to_pylist()
    bloom_words = collected.select(["place", "bits"]).drop_null()
    if not len(bloom_words):
        return lit(False)

    condition = lit(True)
    for name, dtype in keys.dtypes:
        lower, upper = (
            lit(stats[f"{bound}_{name}"]).cast(dtype) for bound in ("min", "max")
        )
        in_range = col(name).between(lower, upper)
        condition &= in_range | isnull(name) if stats[f"null_{name}"] else in_range
    word_indices, masks = (column.to_numpy() for column in bloom_words.columns)
    return condition & _bloom_might_contain(
        keys.sparkSession, key_hash, word_indices, masks
    )
