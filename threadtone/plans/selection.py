"""Comment filtering, submission joins and data quality checks that precede scoring."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnull, lit, when

from threadtone.functions.comments import (
    in_own_voice,
    is_quote,
    may_be_sarcasm,
    state_of,
    without_kind,
)
from threadtone.functions.labels import stance
from threadtone.functions.rows import explode_rows
from threadtone.operators.forum import Forum, with_comment_dimensions
from threadtone.sources.tables import Archive


def drop_quotes_and_sarcasm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the comments that neither start with a quote nor contain ``/s``."""
    comments = Archive(spark, data_dir).table("forum_comments")
    return comments.where(in_own_voice(col("body"))).select("id", "link_id", "body")


def state_from_flair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each comment's US state from its author flair; empty if there is no exact match."""
    flair = col("author_flair_text")
    comments = Archive(spark, data_dir).table("forum_comments")
    return comments.select("id", flair, state_of(flair).alias("state"))


def _load_forum(archive: Archive) -> Forum:
    return Forum(archive.table("forum_comments"), archive.table("forum_submissions"))


def join_comments_to_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each comment to every matching submission row, adding its title and score."""
    forum = _load_forum(Archive(spark, data_dir))
    return forum.pair(with_comment_dimensions(forum.comments)).select(
        "id",
        "submission_id",
        "created_utc",
        "title",
        "comment_score",
        "submission_score",
    )


def candidate_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count comment rows and the scoring candidates they produce, by month and filter outcome.

    A row's outcome is the first match among ``null_body``, ``quote``, ``sarcasm``,
    ``no_submission`` and ``kept``.
    """
    forum = _load_forum(Archive(spark, data_dir))
    body, copies = col("body"), col("copies")
    drop_reason = (
        when(body.isNull(), "null_body")
        .when(is_quote(body), "quote")
        .when(may_be_sarcasm(body), "sarcasm")
    )
    outcome = coalesce("dropped", when(copies.isNull(), "no_submission"), lit("kept"))
    n_candidates = when(outcome == "kept", col("count") * copies).otherwise(0)
    return (
        with_comment_dimensions(forum.comments)
        .groupBy("submission_id", "month", drop_reason.alias("dropped"))
        .count()
        .join(forum.submission_copies(), "submission_id", "left")
        .select(
            "month",
            outcome.alias("outcome"),
            "count",
            n_candidates.alias("n_candidates"),
        )
        .groupBy("month", "outcome")
        .agg(
            F.sum("count").alias("n_comments"),
            F.sum("n_candidates").alias("n_candidates"),
        )
    )


def _count_rows_per_id(
    comments: DataFrame, submissions: DataFrame, labels: DataFrame
) -> DataFrame:
    """Count the primary-key, foreign-key and invalid rows for each comment and submission id.

    A single aggregation over all occurrences of an id replaces several joins and partially
    aggregates hot keys before the shuffle.
    """

    def key_row(
        kind: str, key: Column, is_primary: bool, empty=False, invalid=False
    ) -> dict:
        return {
            "kind": kind,
            "key": key,
            "owns": is_primary,
            "empty": empty,
            "invalid": invalid,
        }

    created = col("created_utc")
    is_invalid_time = (
        created.isNull() | (created <= 0) | (created > col("retrieved_on"))
    )
    comment_keys = [
        key_row(
            "comment", col("id"), True, empty=isnull("body"), invalid=is_invalid_time
        ),
        key_row("submission", without_kind(col("link_id")), False),
    ]
    submission_keys = [key_row("submission", col("id"), True, empty=isnull("title"))]
    is_invalid_label = stance(col("label_main")).isNull()
    label_keys = [
        key_row("comment", col("comment_id"), False, invalid=is_invalid_label)
    ]
    is_primary = col("owns")
    is_invalid = col("invalid")
    return (
        comments.select(explode_rows(comment_keys))
        .union(submissions.select(explode_rows(submission_keys)))
        .union(labels.select(explode_rows(label_keys)))
        .groupBy("kind", "key")
        .agg(
            count_if(is_primary).alias("owners"),
            count_if("empty").alias("empty_owners"),
            count_if(is_primary & is_invalid).alias("invalid_owners"),
            count_if(~is_primary).alias("pointers"),
            count_if(~is_primary & is_invalid).alias("invalid_pointers"),
        )
    )


def run_integrity_checks(
    comments: DataFrame, submissions: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return one row per check with its table's row count (``n_checked``) and failure count."""

    def sum_counts(kind: str, column: str, where: Column | bool = True) -> Column:
        return coalesce(F.sum(when((col("kind") == kind) & where, col(column))), lit(0))

    def count_duplicates(kind: str, column: str) -> Column:
        return sum_counts(kind, column, (col(column) > 1) & col("key").isNotNull())

    is_orphan = col("owners") == 0
    row_counts = {
        "comment": sum_counts("comment", "owners"),
        "submission": sum_counts("submission", "owners"),
        "label": sum_counts("comment", "pointers"),
    }
    failure_counts = {
        "comment_repeated_id": count_duplicates("comment", "owners"),
        "comment_null_body": sum_counts("comment", "empty_owners"),
        "comment_bad_time": sum_counts("comment", "invalid_owners"),
        "comment_no_submission": sum_counts("submission", "pointers", is_orphan),
        "submission_repeated_id": count_duplicates("submission", "owners"),
        "submission_null_title": sum_counts("submission", "empty_owners"),
        "label_repeated_id": count_duplicates("comment", "pointers"),
        "label_no_comment": sum_counts("comment", "pointers", is_orphan),
        "label_invalid": sum_counts("comment", "invalid_pointers"),
    }
    totals = _count_rows_per_id(comments, submissions, labels).agg(
        *[count.alias(name) for name, count in (row_counts | failure_counts).items()]
    )
    return totals.select(
        explode_rows(
            {
                "check_name": name,
                "n_checked": col(name.split("_")[0]),
                "n_failed": col(name),
            }
            for name in failure_counts
        )
    )


def archive_integrity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the archive by counting the rows that a run would drop, duplicate or misread."""
    tables = ("forum_comments", "forum_submissions", "comment_labels")
    return run_integrity_checks(*map(Archive(spark, data_dir).table, tables))
