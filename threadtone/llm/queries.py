"""Corpus operators with their production settings, each taking a session and a data directory.

The directory contains ``documents``, ``benchmark``, ``embeddings`` and ``pages`` as
``<table>.parquet``. Each query returns an audit table with one row per input row, with text
replaced by its digest.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from threadtone.llm.class_lm import score_documents, train_class_model
from threadtone.llm.columns import in_fold
from threadtone.llm.decontamination import find_contamination
from threadtone.llm.embedding_dedup import find_near_duplicate_vectors
from threadtone.llm.language_id import identify_languages, learn_dictionaries
from threadtone.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from threadtone.llm.mixing import assign_cyclic_weights, plan_mix
from threadtone.llm.simhash_dedup import find_near_duplicate_groups
from threadtone.llm.substring_dedup import remove_repeated_passages
from threadtone.llm.tables import read_documents, read_table
from threadtone.llm.token_counts import count_tokens, load_verified_tokenizer
from threadtone.llm.url_filter import classify_urls
from threadtone.runtime import create_inline_table

SOURCE_WEIGHT_CYCLE = (1, 2, 3)

# (number of folds, fold held out from training)
LANGUAGE_HOLDOUT = (4, 2)
SCORING_HOLDOUT = (7, 2)

TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096

URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document, with source weights cycling through 1, 2, 3."""
    weights = assign_cyclic_weights(
        read_table(spark, data_dir, "documents"), SOURCE_WEIGHT_CYCLE
    )
    n_sampled_words = col("copies") * col("size")
    return plan_mix(read_documents(spark, data_dir), weights).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        n_sampled_words.alias("taken"),
        "source",
        "copies",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words removed per document by keeping only the first copy of each 20-word passage."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def class_lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a class bigram model trained on six of seven folds."""
    documents = read_documents(spark, data_dir)
    held_out = in_fold(*SCORING_HOLDOUT)
    model = train_class_model(documents.where(~held_out))
    return score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines dropped from each document by line-level deduplication.

    A long line that appears in at least five documents is kept only in the last one.
    """
    documents = read_documents(spark, data_dir)
    return apply_bitmaps(documents, build_keep_bitmaps(documents)).select(
        col("row.doc_id").alias("doc_id"),
        "n_lines",
        "n_dropped",
        sha2(coalesce("kept_text", lit("")), 256).alias("kept_sha256"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three of four labeled folds."""
    held_out = in_fold(*LANGUAGE_HOLDOUT)
    model = learn_dictionaries(
        read_table(spark, data_dir, "documents").where(~held_out)
    )
    return identify_languages(read_documents(spark, data_dir), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 13-gram overlap with the benchmark and the items it matches."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings within each label at a cosine similarity of 0.98."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context length."""
    tokenizer = load_verified_tokenizer(TOKENIZER_FILE, tokenizer_dir)
    counts = count_tokens(read_documents(spark, data_dir), tokenizer)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict and matching rule in ``URL_RULES``. The default is to allow."""
    rules = create_inline_table(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return classify_urls(read_table(spark, data_dir, "pages"), rules)


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate group, using a Hamming radius of 2."""
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    groups = find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", fingerprint_hex)
