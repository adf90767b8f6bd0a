"""Streaming jobs that score comments, join them to static submissions and update reports."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, explode, lit, sequence

from threadtone.functions.comments import in_own_voice, without_kind
from threadtone.functions.labels import TARGETS
from threadtone.operators.forum import (
    CANDIDATE_SCHEMA,
    ScoredForum,
    sum_aggregates,
    with_shares,
)
from threadtone.operators.models import Model
from threadtone.operators.prefilter import build_key_prefilter
from threadtone.operators.versions import VERSION_KEY, latest_versions
from threadtone.plans.reports import top_titles
from threadtone.plans.trends import MIN_BUSY_COMMENTS
from threadtone.runtime import new_run_folder, ensure_parallelism
from threadtone.sources.model_store import load_latest_model, pin_model
from threadtone.sources.tables import Archive
from threadtone.streaming.job import StreamJob, upsert_aggregates

WINDOW_DAYS = 7

_COUNTS_SCHEMA = "n_comments bigint, n_pos bigint, n_neg bigint"


class CommentJob(StreamJob):
    """Base class for jobs that score a comment stream and join it to static submissions."""

    def __init__(self, folder: str, submissions: DataFrame, model: Model):
        super().__init__(submissions.sparkSession, folder)
        self.submissions = submissions
        self.model = model

    def narrow(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where(in_own_voice(col("body"))).drop("parent_id", "author")

    def submissions_for(self, batch_df: DataFrame) -> DataFrame:
        """Prefilter submissions to those referenced by the batch; may return false positives."""
        submission_ids = batch_df.select(without_kind(col("link_id")).alias("id"))
        return self.submissions.where(build_key_prefilter(submission_ids))

    def forum(self, batch_df: DataFrame) -> ScoredForum:
        """Build a :class:`ScoredForum` from a micro-batch and its submissions."""
        return ScoredForum(
            ensure_parallelism(batch_df), self.submissions_for(batch_df), self.model
        )


class ScoringJob(CommentJob):
    """A job pinned to a single model. Restarting with a different model raises an error."""

    def __init__(self, folder: str, submissions: DataFrame, model: Model):
        super().__init__(folder, submissions, model)
        pin_model(self.spark, folder, model)


class LiveFlags(ScoringJob):
    """Appends scored, deduplicated comment versions joined to their submission's latest version."""

    def __init__(self, folder: str, submissions: DataFrame, model: Model):
        super().__init__(
            folder, submissions.select("id", "title", "score", "retrieved_on"), model
        )
        schema = CANDIDATE_SCHEMA.replace(
            "id string", "id string, retrieved_on bigint", 1
        )
        self.flags = self.table("flags", schema, *VERSION_KEY)

    def submissions_for(self, batch_df: DataFrame) -> DataFrame:
        return latest_versions(super().submissions_for(batch_df))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        forum = self.forum(batch_df)
        flagged_df = forum.flagged()
        versions = flagged_df.select(
            [c for c in self.flags.schema.names if c in flagged_df.columns]
        )
        existing_df = self.flags.near(batch_df.select(VERSION_KEY))
        new_versions = versions.distinct().join(existing_df, VERSION_KEY, "left_anti")
        self.flags.append(forum.pair(new_versions), batch_id)

    def result(self) -> DataFrame:
        return self.flags.read()


class LiveDailySentiment(ScoringJob):
    """Maintains sentiment counts per UTC day; late comments update the day they were posted."""

    def __init__(self, folder: str, submissions: DataFrame, model: Model):
        super().__init__(folder, submissions, model)
        self.days = self.table("days", f"day date, {_COUNTS_SCHEMA}", "day", order=())

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        upsert_aggregates(
            self.days, self.forum(batch_df).totals("day"), batch_id, *sum_aggregates()
        )

    def result(self) -> DataFrame:
        return with_shares(self.days.read())


class LiveStateWindows(ScoringJob):
    """Maintains counts per state over seven-day sliding windows starting at each UTC midnight."""

    def __init__(self, folder: str, submissions: DataFrame, model: Model):
        super().__init__(folder, submissions, model)
        schema = f"state string, window_start date, {_COUNTS_SCHEMA}"
        self.windows = self.table("windows", schema, "state", "window_start", order=())

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate by day to avoid exploding every comment into its seven windows.
        window_counts = (
            self.forum(batch_df)
            .from_states()
            .totals("state", "day")
            .dropna(subset="day")
            .withColumn("age", explode(sequence(lit(0), lit(WINDOW_DAYS - 1))))
            .groupBy("state", date_sub("day", "age").alias("window_start"))
            .agg(*sum_aggregates())
        )
        upsert_aggregates(self.windows, window_counts, batch_id, *sum_aggregates())

    def result(self) -> DataFrame:
        return with_shares(self.windows.read())


class LiveTopTitles(ScoringJob):
    """Recomputes both rankings each batch, keeping counts for all titles so any can re-enter."""

    def __init__(self, folder: str, submissions: DataFrame, model: Model):
        super().__init__(folder, submissions, model)
        # Sorting by last_batch clusters recently active titles into a few files.
        schema = f"title string, {_COUNTS_SCHEMA}, last_batch bigint"
        self.titles = self.table(
            "titles", schema, "title", order=["last_batch", "title"]
        )
        self.lists = self.table(
            "lists",
            "ranking string, place int, title string, n_comments bigint, positive double, "
            "negative double",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        counts = self.forum(batch_df).totals("title").dropna(subset="title")
        counts = counts.withColumn("last_batch", lit(batch_id))
        max_batch_id = F.max("last_batch").alias("last_batch")
        upsert_aggregates(
            self.titles, counts, batch_id, *sum_aggregates(), max_batch_id
        )
        eligible_titles = with_shares(
            self.titles.read().where(col("n_comments") >= MIN_BUSY_COMMENTS)
        )
        rankings = [
            top_titles(eligible_titles, target).withColumn("ranking", lit(target))
            for target in TARGETS
        ]
        self.lists.supersede(reduce(DataFrame.union, rankings), batch_id)

    def result(self) -> DataFrame:
        return self.lists.read()


def _backfill_from_archive(
    job_cls: type[ScoringJob], archive: Archive, output_dir: str | None
) -> DataFrame:
    folder = output_dir or new_run_folder(archive.spark, "stream-sentiment")
    job = job_cls(
        folder, archive.table("forum_submissions"), load_latest_model(archive)
    )
    return job.catch_up(archive.stream("forum_comments"))


def stream_score_comments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score incoming comments with the saved model, writing each retrieved version once."""
    return _backfill_from_archive(LiveFlags, Archive(spark, data_dir), output_dir)


def stream_daily_sentiment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the daily sentiment report, including arbitrarily late comments."""
    return _backfill_from_archive(
        LiveDailySentiment, Archive(spark, data_dir), output_dir
    )


def stream_state_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each state's sentiment over sliding seven-day windows, for a live map."""
    return _backfill_from_archive(
        LiveStateWindows, Archive(spark, data_dir), output_dir
    )


def stream_top_titles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the ten most positive and ten most negative titles with at least 20 comments."""
    return _backfill_from_archive(LiveTopTitles, Archive(spark, data_dir), output_dir)
