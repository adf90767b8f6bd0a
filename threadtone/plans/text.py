"""Text cleaning, tokenization and n-gram counts for the archive's comments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from threadtone.functions import text
from threadtone.functions.dates import utc_month
from threadtone.operators.ngrams import (
    frequent_terms,
    term_counts,
    term_occurrences,
    with_normalized_terms,
)
from threadtone.operators.vocabulary import MIN_DOC_COUNT
from threadtone.sources.tables import Archive

# 2**14 registers give a standard error of 0.8%.
_SKETCH_LOG_SIZE = 14


def comment_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each comment's unigrams, bigrams and trigrams, the terms used by all models."""
    return (
        Archive(spark, data_dir)
        .texts()
        .select("id", text.terms(col("body")).alias("terms"))
    )


def strip_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each comment, remove its URLs and count how many were removed."""
    body = col("body")
    columns = [
        text.without_links(body).alias("cleaned"),
        text.link_count(body).alias("n_links"),
    ]
    return Archive(spark, data_dir).texts().select("id", *columns)


def sentence_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment's word and sentence punctuation tokens in order, and its word count."""
    words = F.filter("tokens", lambda token: ~token.isin(*text.SENTENCE_MARKS))
    return (
        Archive(spark, data_dir)
        .texts()
        .select("id", text.tokens(col("body")).alias("tokens"))
        .withColumn("n_words", array_size(words))
    )


def ngrams_with_contractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each comment's n-grams with contractions normalized (``dont`` becomes ``don't``)."""
    archive = Archive(spark, data_dir)
    spellings = archive.table("contraction_forms")
    normalized = with_normalized_terms(
        archive.texts(), text.normalize_text(col("body")), spellings
    )
    return normalized.select("id", "terms", "n_replaced")


def ngram_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact document and term frequencies for n-grams found in at least ten rows."""
    cleaned = text.normalize_text(col("body")).alias("cleaned")
    texts = Archive(spark, data_dir).texts().select(cleaned, lit(1).alias("weight"))
    return (
        term_counts(texts, by_length=True)
        .where(col("doc_count") >= MIN_DOC_COUNT)
        .selectExpr("n", "term", "doc_count AS n_comments", "term_count AS occurrences")
    )


def approx_distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct unigram, bigram and trigram counts per month, for vocabulary sizing.

    HyperLogLog sketches are built in one pass and merged for the month ``all``.
    """
    comments = (
        Archive(spark, data_dir)
        .texts()
        .withColumn("month", utc_month(col("created_utc")))
    )
    return (
        term_occurrences(comments, text.normalize_text(col("body")), "month")
        .groupBy("month", "n")
        .agg(
            count("*").alias("count"),
            hll_sketch_agg("term", _SKETCH_LOG_SIZE).alias("seen"),
        )
        .withColumn("month", explode(array("month", lit("all"))))
        .groupBy("month", "n")
        .agg(
            F.sum("count").alias("occurrences"),
            hll_sketch_estimate(hll_union_agg("seen")).alias("distinct_terms"),
        )
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: n-grams that account for at least 0.1% of all n-grams of their length.

    Counts are underestimated by at most 0.01% of ``total``.
    """
    comments = Archive(spark, data_dir).texts()
    return frequent_terms(
        comments, text.normalize_text(col("body")), share=1e-3, error=1e-4
    )
