"""Match texts against a dictionary that is too large to broadcast."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, col, explode, sha2

from threadtone.operators.joins import skew_join


def with_dictionary_matches(
    df: DataFrame,
    text: Column,
    extract_keys: Callable[[Column], Column],
    dictionary: DataFrame,
    *aggregates: Column,
) -> DataFrame:
    """Add ``aggregates`` over the dictionary rows matching each row's text, or null if none match.

    ``extract_keys(text)`` returns an array of keys to join on the dictionary's first column. Texts
    are deduplicated first, so no group is larger than the number of keys in one text.
    """
    join_key = dictionary.columns[0]
    text_keys = (
        df.select(text.alias("text"))
        .distinct()
        .withColumn("_text_id", sha2("text", 256))
        .select(
            "_text_id",
            explode(array_distinct(extract_keys(col("text")))).alias(join_key),
        )
    )
    matches = (
        skew_join(text_keys, dictionary, join_key, left_keys=text_keys)
        .groupBy("_text_id")
        .agg(*aggregates)
    )
    keyed_df = df.withColumn("_text_id", sha2(text, 256))
    return skew_join(keyed_df, matches, "_text_id", "left", left_keys=keyed_df).drop(
        "_text_id"
    )
