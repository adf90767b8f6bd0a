"""Count and normalize n-gram terms across a corpus."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    lit,
    map_from_arrays,
    map_from_entries,
    nullif,
    posexplode_outer,
    split,
    stack,
    struct,
    transform,
    zip_with,
)

from threadtone.functions.term_batches import (
    distinct_counts,
    count_frequent_terms,
    aggregate_term_totals,
)
from threadtone.functions.text import MAX_N, slots_to_terms, word_slots, words
from threadtone.operators.lookup import with_dictionary_matches
from threadtone.runtime import materialize

MAX_INLINE_REPLACEMENTS = 500


def term_occurrences(df: DataFrame, cleaned_text: Column, *keep_cols: str) -> DataFrame:
    """Return one row per term occurrence with ``keep_cols``, the n-gram length ``n`` and ``term``.

    Uses only built-in generator functions, so the step runs with whole-stage code generation.
    """
    tokens = [
        nullif(get("_words", col("_at") + offset), lit("")) for offset in range(MAX_N)
    ]
    ngrams = [tokens[0]]
    for token in tokens[1:]:
        ngrams.append(concat(ngrams[-1], lit("_"), token))
    stack_args = [
        column for n, ngram in enumerate(ngrams, start=1) for column in (lit(n), ngram)
    ]
    return (
        df.select(*keep_cols, split(cleaned_text, " ").alias("_words"))
        .select("*", posexplode_outer("_words").alias("_at", "_word"))
        .select(*keep_cols, stack(lit(MAX_N), *stack_args).alias("n", "term"))
        .where(col("term").isNotNull())
    )


def distinct_term_count(cleaned_text: Column) -> Column:
    """Return the number of distinct terms in a cleaned text."""

    @arrow_udf("bigint")
    def count_distinct_terms(texts: pa.Array) -> pa.Array:
        return distinct_counts(texts, MAX_N)

    return count_distinct_terms(cleaned_text)


def term_counts(
    texts: DataFrame,
    max_n: int = MAX_N,
    by_length: bool = False,
    marks: Sequence[str] = (),
) -> DataFrame:
    """Count occurrences (``term_count``) and document frequency (``doc_count``) per ``term``.

    Each row of ``texts`` has a ``cleaned`` text and counts ``weight`` times. ``by_length`` also
    groups by n-gram length ``n``, and each 0/1 column in ``marks`` is summed like ``doc_count``.
    Batches are pre-aggregated map-side, so even the most frequent word emits one row per batch.
    """
    weight = col("weight")
    weighted_cols = [
        weight.alias("doc_count"),
        *[(col(name) * weight).alias(name) for name in marks],
    ]
    count_cols = ["term_count", "doc_count", *marks]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from aggregate_term_totals(batch, max_n, by_length)

    schema = ", ".join(
        ["n int", "term string", *[f"{name} bigint" for name in count_cols]]
    )
    return (
        texts.select("cleaned", *weighted_cols)
        .mapInArrow(aggregate_batches, schema)
        .groupBy(["n", "term"] if by_length else ["term"])
        .agg(*[F.sum(name).alias(name) for name in count_cols])
    )


def frequent_terms(
    df: DataFrame, cleaned_text: Column, share: float, error: float
) -> DataFrame:
    """Find all terms with at least ``share`` of the ``total`` for their n-gram length ``n``.

    Uses single-pass lossy counting (Manku and Motwani, 2002): each batch prunes the terms below
    ``error`` of its own total, so the long tail is never shuffled. ``occurrences`` undercounts by
    less than ``error`` of the overall total, and no term below ``share - error`` is returned.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from count_frequent_terms(batch.column(0), error, MAX_N)

    counts = materialize(
        df.select(cleaned_text.alias("cleaned"))
        .mapInArrow(count_batches, "n int, term string, occurrences bigint")
        .groupBy("n", "term")
        .agg(F.sum("occurrences").alias("occurrences"))
    )
    totals_by_length = counts.groupBy("n").agg(F.sum("occurrences").alias("total"))
    return (
        counts.where(col("term").isNotNull())
        .join(broadcast(totals_by_length), "n")
        .where(col("occurrences") >= col("total") * (share - error))
        .select("n", "term", "total", "occurrences")
    )


def with_normalized_terms(
    df: DataFrame, cleaned_text: Column, replacements: DataFrame
) -> DataFrame:
    """Replace each ``bare`` word with its ``spelled`` form, then add ``terms`` and ``n_replaced``.

    Up to ``MAX_INLINE_REPLACEMENTS`` entries are inlined as a map; larger tables are joined.
    """
    replacements = replacements.select("bare", "spelled")
    head_rows = replacements.limit(MAX_INLINE_REPLACEMENTS + 1).collect()
    if len(head_rows) <= MAX_INLINE_REPLACEMENTS:
        keys = [row.bare for row in head_rows]
        values = [row.spelled for row in head_rows]
        replacement_map = map_from_arrays(lit(keys), lit(values)).cast(
            "map<string,string>"
        )
    else:
        map_aggregate = map_from_entries(collect_list(struct("bare", "spelled"))).alias(
            "_forms"
        )
        df = with_dictionary_matches(
            df, cleaned_text, words, replacements, map_aggregate
        )
        replacement_map = col("_forms")
    normalized_tokens = zip_with("_new", "_slots", lambda new, old: coalesce(new, old))
    return (
        df.withColumn("_slots", word_slots(cleaned_text))
        .withColumn("_new", transform("_slots", lambda word: replacement_map[word]))
        .withColumn("terms", slots_to_terms(normalized_tokens))
        .withColumn("n_replaced", array_size(array_compact("_new")))
        .drop("_slots", "_new", "_forms")
    )
