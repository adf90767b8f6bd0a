"""Build training data from manual labels: targets, examples, splits, vocabulary and vectors."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    isnotnull,
    lit,
    trunc,
    try_divide,
    when,
)

from threadtone.functions.dates import utc_day
from threadtone.functions.labels import (
    SUBJECTS,
    TARGETS,
    TEST_FOLD,
    assign_fold,
    get_split_name,
    stance,
    targets,
)
from threadtone.functions.rows import explode_rows
from threadtone.functions.text import normalize_text, slots_to_terms, word_slots
from threadtone.operators.examples import (
    explode_by_weight,
    build_labeled_examples,
    build_labeled_rows,
    prepare_training_examples,
)
from threadtone.operators.forum import Forum, filter_eligible_comments
from threadtone.operators.metrics import weighted_mean
from threadtone.operators.ngrams import term_counts
from threadtone.operators.training import DEFAULT_SEED
from threadtone.operators.vocabulary import Vocabulary, select_top_terms
from threadtone.runtime import new_run_folder
from threadtone.sources.tables import Archive, store

_STANCE_COUNTS = {"n_against": -1, "n_neutral": 0, "n_for": 1}


def load_archive_examples(
    archive: Archive, subjects: tuple[str, ...] = ()
) -> DataFrame:
    """Join the archive's manual labels to its comments."""
    labels = archive.table("comment_labels")
    comments = archive.table("forum_comments")
    return build_labeled_examples(labels, comments, subjects)


def load_archive_training_examples(
    archive: Archive, *extra_columns: str | Column, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Load the archive's examples, split by ``seed`` and checkpointed for reuse."""
    return prepare_training_examples(
        load_archive_examples(archive), seed, *extra_columns
    )


def label_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each manual label to -1, 0 or 1 (null if invalid) and derive its two binary targets."""
    labels = Archive(spark, data_dir).table("comment_labels")
    parsed = labels.select("comment_id", stance(col("label_main")).alias("label"))
    return parsed.select("*", *targets(col("label")))


def _stance_count_aggregates() -> list[Column]:
    return [
        count_if(col("label") == n).alias(name) for name, n in _STANCE_COUNTS.items()
    ]


def label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure inter-annotator agreement, which bounds achievable classifier performance.

    Computed per subject over comments with two or more valid labels. ``agreement`` is the
    probability that a label matches another label on the same comment, and ``alpha``
    (Krippendorff's, for nominal data) rescales it so that chance agreement is 0. Both are derived
    from counts, without generating label pairs.
    """
    per_subject = explode_rows(
        {"subject": s, "label": stance(col(f"label_{s}"))} for s in SUBJECTS
    )
    per_comment = (
        Archive(spark, data_dir)
        .table("comment_labels")
        .select("comment_id", per_subject)
        .dropna()
        .groupBy("subject", "comment_id")
        .agg(*_stance_count_aggregates())
    )

    def pairwise_agreement(counts: list[Column]) -> Column:
        matching_pairs = sum(count * (count - 1.0) for count in counts)
        return matching_pairs / (sum(counts) * (sum(counts) - 1.0))

    counts = [col(name) for name in _STANCE_COUNTS]
    n_labels = sum(counts)
    observed = F.sum(n_labels * pairwise_agreement(counts)) / F.sum(n_labels)
    expected = pairwise_agreement([F.sum(count) for count in counts])
    return (
        per_comment.where(n_labels > 1)
        .groupBy("subject")
        .agg(
            F.count("*").alias("n_comments"),
            F.sum(n_labels).alias("n_labels"),
            observed.alias("agreement"),
            try_divide(observed - expected, 1 - expected).alias("alpha"),
        )
    )


def weekly_label_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each week's label agreement with other weeks to detect low-quality batches.

    ``week`` is the Monday (UTC) of the arrival week. A valid main-subject label is compared only
    with such labels on the same comment from other weeks, so a batch cannot inflate its own score.
    ``agreement`` is the probability that it matches one of those, and ``kappa`` (Cohen's) rescales
    it so that chance agreement is 0. Both are null when undefined. Labels are pre-aggregated, so a
    comment has one row per week regardless of how often it was labeled.
    """
    week = trunc(utc_day(col("arrived_at")), "week").alias("week")
    label_counts = (
        Archive(spark, data_dir)
        .table("label_arrivals")
        .select("comment_id", week, stance(col("label_main")).alias("label"))
        .groupBy("comment_id", "week")
        .agg(F.count("*").alias("n_labels"), *_stance_count_aggregates())
    )
    counts = [col(name) for name in _STANCE_COUNTS]
    other_counts = [F.sum(n).over(Window.partitionBy("comment_id")) - n for n in counts]
    is_compared = isnotnull("comment_id") & (sum(other_counts) > 0)
    shares = when(
        is_compared, array([try_divide(n, sum(other_counts)) for n in other_counts])
    )

    def sum_compared(count: Column) -> Column:
        return F.sum(when(isnotnull("shares"), count).otherwise(0))

    def rate(count: Column) -> Column:
        return try_divide(sum_compared(count), sum_compared(sum(counts)))

    per_stance = [(n, col("shares")[index]) for index, n in enumerate(counts)]
    observed = rate(sum(n * share for n, share in per_stance))
    expected = sum(rate(n) * rate(sum(counts) * share) for n, share in per_stance)
    return (
        label_counts.withColumn("shares", shares)
        .groupBy("week")
        .agg(
            F.sum("n_labels").alias("n_labels"),
            F.sum(sum(counts)).alias("n_readable"),
            sum_compared(sum(counts)).alias("n_compared"),
            observed.alias("agreement"),
            try_divide(observed - expected, 1 - expected).alias("kappa"),
        )
    )


def labeled_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labeled row's terms and targets, the training input for both classifiers."""
    archive = Archive(spark, data_dir)
    df = build_labeled_rows(
        archive.table("comment_labels"), archive.table("forum_comments")
    )
    return df.select(
        "id", slots_to_terms(word_slots(col("cleaned"))).alias("terms"), *TARGETS
    )


def train_test_split(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each labeled id's split assignment: the test set or one of five training folds."""
    fold = assign_fold(col("id"), seed)
    return (
        load_archive_examples(Archive(spark, data_dir))
        .groupBy("id")
        .agg(F.sum("weight").alias("n_rows"))
        .withColumns(
            {"half": get_split_name(fold), "fold": when(fold != TEST_FOLD, fold)}
        )
    )


def labeled_vocabulary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and save the feature vocabulary: the terms found in ten or more labeled rows.

    ``Vocabulary.from_table`` turns the saved table back into a vectorizer.
    """
    terms = select_top_terms(
        term_counts(load_archive_examples(Archive(spark, data_dir)))
    )
    table = terms.select("term", "term_index", "doc_count", "term_count")
    return store(table, output or new_run_folder(spark, "vocabulary"))


def _vector_columns(examples: DataFrame, cleaned: Column) -> list[Column]:
    vocabulary = Vocabulary.from_table(select_top_terms(term_counts(examples)))
    size = lit(len(vocabulary))
    return [size.alias("vector_size"), vocabulary.indices(cleaned).alias("indices")]


def training_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table: each labeled row's binary bag-of-words vector and both targets."""
    examples = load_archive_training_examples(Archive(spark, data_dir))
    vector_columns = _vector_columns(examples, col("cleaned"))
    return explode_by_weight(examples.select("id", *vector_columns, *TARGETS, "weight"))


def candidate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each candidate's binary bag-of-words vector using the labeled comments' vocabulary."""
    archive = Archive(spark, data_dir)
    forum = Forum(archive.texts(), archive.table("forum_submissions"))
    vector_columns = _vector_columns(
        load_archive_examples(archive), normalize_text(col("body"))
    )
    vectors = filter_eligible_comments(forum.comments).select(
        "id", "submission_id", *vector_columns
    )
    return forum.pair(vectors).select(vectors.columns)


def term_label_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vocabulary term's lift over the base rates of positive and negative labels.

    A lift of 1 means no association, so the table shows which terms carry a learnable signal.
    """
    examples = load_archive_training_examples(Archive(spark, data_dir))
    base_rates = examples.agg(
        *[weighted_mean(col(t)).alias(t) for t in TARGETS]
    ).first()
    counts = [col(target).alias(f"n_{target}") for target in TARGETS]
    lifts = [
        (col(target) / col("doc_count") / (base_rates[target] or None)).alias(
            f"{target}_lift"
        )
        for target in TARGETS
    ]
    terms = select_top_terms(term_counts(examples, marks=TARGETS))
    return terms.select("term", "doc_count", *counts, *lifts)
