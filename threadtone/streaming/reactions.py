"""Join the comment and submission streams to aggregate each thread's first 24 hours."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, floor, isnull

from threadtone.functions.comments import in_own_voice, without_kind
from threadtone.functions.dates import SECONDS_PER_DAY, utc_day
from threadtone.functions.labels import TARGETS
from threadtone.functions.rows import explode_rows
from threadtone.operators.forum import (
    COUNT_COLUMNS,
    count_aggregates,
    flag_bodies,
    sum_aggregates,
    with_shares,
)
from threadtone.operators.models import Model
from threadtone.operators.prefilter import build_key_prefilter
from threadtone.runtime import (
    cached,
    run_concurrently,
    new_run_folder,
    ensure_parallelism,
)
from threadtone.sources.model_store import load_latest_model, pin_model
from threadtone.sources.tables import Archive
from threadtone.sources.versioned_table import VersionedTable
from threadtone.streaming.job import StreamJob, upsert_aggregates


def union_comments_and_submissions(
    comments: DataFrame, submissions: DataFrame
) -> DataFrame:
    """Union both streams so they share one checkpoint. Submission rows have a null body."""
    eligible_comments = comments.where(in_own_voice(col("body")))
    submission_id = without_kind(col("link_id")).alias("submission_id")
    submission_events = submissions.selectExpr("id", "created_utc", "NULL")
    return (
        eligible_comments.select(submission_id, "created_utc", "body")
        .union(submission_events)
        .dropna(subset="created_utc")
    )


def _build_aggregates() -> list[Column]:
    return [*sum_aggregates(), F.min("first_delay").alias("first_delay")]


def _count_first_day_comments(comments: DataFrame, submissions: DataFrame) -> DataFrame:
    """Multiply comment counts by the number of matching submission rows from the prior 24 hours.

    Matching submissions were created on the comment's calendar day or the day before. A running
    sum per thread and day counts the active ones without materializing join pairs, so even for
    a long-lived thread a window partition holds only a few rows per second of one day.
    """
    event_time = col("created_utc")
    opened_utc = col("opened_utc")
    copies = col("copies")
    first_day = utc_day(opened_utc)
    partition_cols = ["submission_id", "day"]
    boundary_events = [
        {"day": first_day, "created_utc": opened_utc, "change": copies},
        {"day": first_day + 1, "created_utc": opened_utc, "change": copies},
        {
            "day": first_day + 1,
            "created_utc": opened_utc + SECONDS_PER_DAY,
            "change": -copies,
        },
    ]
    deltas = submissions.select(
        "submission_id", opened_utc, explode_rows(boundary_events)
    )
    running_window = Window.partitionBy(partition_cols).orderBy(event_time)
    return (
        comments.withColumn("day", utc_day(event_time))
        .join(deltas, partition_cols, "left_semi")
        .unionByName(deltas, allowMissingColumns=True)
        .select(
            "submission_id",
            *[
                (col(name) * F.sum("change").over(running_window)).alias(name)
                for name in COUNT_COLUMNS
            ],
            (event_time - F.max(opened_utc).over(running_window)).alias("first_delay"),
        )
        .where(col("n_comments") > 0)
    )


def _to_epoch_day(time_col: str) -> Column:
    return floor(col(time_col) / SECONDS_PER_DAY)


def _filter_by_thread_and_day(
    table: VersionedTable, day: Column, batch_df: DataFrame, batch_days: list[Column]
) -> DataFrame:
    """Prefilter ``table`` to rows whose ``day`` is in ``batch_days`` for the same thread."""
    if not table.version:
        return table.read()
    keys_df = batch_df.select("submission_id", explode(array(batch_days)).alias("day"))
    return (
        table.read()
        .withColumn("day", day)
        .where(build_key_prefilter(keys_df))
        .drop("day")
    )


class FirstDayReactions(StreamJob):
    """Aggregates each submission's first 24 hours of comments, regardless of arrival order.

    Consumes :func:`union_comments_and_submissions`. Both sides are stored as counts per thread and
    second, without any text. Each batch adds only the matches that involve its own rows.
    """

    def __init__(self, spark: SparkSession, folder: str, model: Model):
        super().__init__(spark, folder)
        pin_model(spark, folder, model)
        self.model = model
        counts_schema = (
            "submission_id string, n_comments bigint, n_pos bigint, n_neg bigint"
        )
        self.reactions = self.table(
            "reactions", f"{counts_schema}, first_delay bigint", "submission_id"
        )
        submissions_schema = "submission_id string, opened_utc bigint, copies bigint"
        thread_key = ["submission_id"]
        self.comments = self.table(
            "comments",
            f"{counts_schema}, created_utc bigint",
            order=[*thread_key, "created_utc"],
        )
        self.submissions = self.table(
            "submissions", submissions_schema, order=[*thread_key, "opened_utc"]
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        flagged_df = flag_bodies(ensure_parallelism(batch_df), self.model)
        comments = flagged_df.groupBy("submission_id", "created_utc").agg(
            *count_aggregates()
        )
        submissions = (
            batch_df.where(isnull("body"))
            .groupBy("submission_id", col("created_utc").alias("opened_utc"))
            .agg(count("*").alias("copies"))
        )
        with cached(comments), cached(submissions):
            comment_day = _to_epoch_day("created_utc")
            submission_day = _to_epoch_day("opened_utc")
            stored_submissions = _filter_by_thread_and_day(
                self.submissions,
                submission_day,
                comments,
                [comment_day - 1, comment_day],
            )
            stored_comments = _filter_by_thread_and_day(
                self.comments,
                comment_day,
                submissions,
                [submission_day, submission_day + 1],
            )
            new_comment_counts = _count_first_day_comments(
                comments, stored_submissions.union(submissions)
            )
            stored_comment_counts = _count_first_day_comments(
                stored_comments, submissions
            )
            increments = (
                new_comment_counts.union(stored_comment_counts)
                .groupBy("submission_id")
                .agg(*_build_aggregates())
            )
            upsert_aggregates(
                self.reactions, increments, batch_id, *_build_aggregates()
            )
            # Write last, so a replay cannot double-count by joining the batch to its stored copy.
            run_concurrently(
                self.spark,
                lambda: self.comments.append(comments, batch_id),
                lambda: self.submissions.append(submissions, batch_id),
            )

    def result(self) -> DataFrame:
        shares = with_shares(self.reactions.read())
        return shares.select("submission_id", "n_comments", *TARGETS, "first_delay")


def stream_first_day_reactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each submission's sentiment in its first 24 hours and seconds to first comment."""
    archive = Archive(spark, data_dir)
    folder = output_dir or new_run_folder(spark, "reactions")
    job = FirstDayReactions(spark, folder, load_latest_model(archive))
    streams = archive.stream("forum_comments"), archive.stream("forum_submissions")
    return job.catch_up(union_comments_and_submissions(*streams))
