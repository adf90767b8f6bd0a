"""Incrementally refresh the daily sentiment table for edited and late-arriving comments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, isnotnull, isnull, lit, struct, when

from threadtone.functions.comments import in_own_voice
from threadtone.operators.forum import (
    FLAG_SUMS,
    with_comment_dimensions,
    flag_bodies,
    sum_aggregates,
    with_shares,
)
from threadtone.operators.models import Model
from threadtone.operators.versions import latest_versions
from threadtone.runtime import cached, run_concurrently, materialize, new_run_folder
from threadtone.sources.json_dumps import parse_valid_rows
from threadtone.sources.model_store import load_latest_model, pin_model
from threadtone.sources.schemas import COMMENTS, SUBMISSIONS
from threadtone.sources.tables import Archive
from threadtone.sources.versioned_table import VersionedTable

_DAYS_SCHEMA = "day date, n_comments bigint, positive double, negative double"
_FLAGS_SCHEMA = (
    "id string, retrieved_on bigint, submission_id string, day date, pos int, neg int"
)
_THREADS_SCHEMA = "submission_id string"


def _filter_by_days(
    df: DataFrame, days: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Null-safe semi- or anti-join ``df`` to ``days``; a set of dates is cheap to broadcast."""
    broadcast_days = broadcast(days.selectExpr("day AS wanted"))
    return df.join(broadcast_days, col("day").eqNullSafe(col("wanted")), how)


def _upsert_by_id(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    return stored.join(fresh, "id", "left_anti").unionByName(
        fresh.select(stored.columns)
    )


def _to_count_deltas(flags: DataFrame, sign: int) -> DataFrame:
    """Convert each row of ``flags`` to signed count deltas for its submission and day."""
    delta_cols = [(sign * col(flag)).alias(name) for name, flag in FLAG_SUMS.items()]
    return flags.select(
        "submission_id", "day", lit(sign).alias("n_comments"), *delta_cols
    )


class DailySentiment:
    """Daily sentiment over each comment's latest version, with one model pinned per directory.

    Per-comment flags and known submission ids are stored alongside the daily table, so each batch
    only scores its own comments and the affected days are recomputed from the flags.
    """

    def __init__(self, spark: SparkSession, base_dir: str, model: Model):
        pin_model(spark, base_dir, model)
        self.spark = spark
        self.model = model
        self.days = VersionedTable(
            spark, f"{base_dir}/days", _DAYS_SCHEMA, key=["day"], order=()
        )
        self.flags = VersionedTable(
            spark, f"{base_dir}/flags", _FLAGS_SCHEMA, key=["id"]
        )
        self.threads = VersionedTable(
            spark, f"{base_dir}/threads", _THREADS_SCHEMA, key=["submission_id"]
        )

    def start_from(self, archive: Archive) -> None:
        """Load the archived comments and submissions, unless the initial load already completed."""
        if not (self.flags.version and self.threads.version):
            self.apply(archive.texts(), archive.table("forum_submissions"))

    def apply(self, comments: DataFrame, submissions: DataFrame) -> None:
        """Apply a batch of comment and submission versions and upsert the affected days.

        The daily table is written first, as absolute values. If a run fails before the other two
        tables are written, a retry detects the same changes, so reruns are idempotent.
        """
        fresh, new_threads = run_concurrently(
            self.spark,
            lambda: self._newer_flags(comments),
            lambda: self._new_threads(submissions),
        )
        affected_days = materialize(self._affected_days(fresh, new_threads))
        recomputed = self._recount(affected_days, fresh, new_threads)
        self.days.merge(
            affected_days,
            lambda stored, days: _filter_by_days(stored, days, "left_anti").union(
                recomputed
            ),
        )
        run_concurrently(
            self.spark,
            lambda: self.flags.merge(fresh, _upsert_by_id),
            lambda: self.threads.append(new_threads),
        )

    def _new_threads(self, submissions: DataFrame) -> DataFrame:
        with cached(submissions.selectExpr("id AS submission_id").distinct()) as ids:
            return materialize(
                ids.join(self.threads.near(ids), "submission_id", "left_anti")
            )

    def _newer_flags(self, comments: DataFrame) -> DataFrame:
        """Return flags for new or updated comments, with any previous stored row in ``replaces``.

        An ineligible version, such as a quote or a null body, can still replace a counted one.
        Its ``submission_id`` is set to null.
        """
        is_eligible = in_own_voice(col("body"))
        enriched = with_comment_dimensions(comments).withColumns(
            {
                "submission_id": when(is_eligible, col("submission_id")),
                "body": when(is_eligible, col("body")).otherwise(""),
            }
        )
        required_cols = [
            name
            for name in enriched.columns
            if name in (*self.flags.schema.names, "line_id")
        ]
        latest = latest_versions(
            flag_bodies(enriched, self.model).select(*required_cols, "pos", "neg")
        )
        is_newer = isnull("replaces") | (
            col("retrieved_on") > col("replaces.retrieved_on")
        )
        with cached(latest):
            stored = self.flags.near(latest.select("id"))
            stored = stored.select("id", struct("*").alias("replaces"))
            return materialize(latest.join(stored, "id", "left").where(is_newer))

    def _affected_days(self, fresh: DataFrame, new_threads: DataFrame) -> DataFrame:
        """Return days with new or replaced versions, or comments on late-arriving submissions."""
        thread_days = (
            self.flags.near(new_threads).select("submission_id", "day").distinct()
        )
        return (
            thread_days.join(new_threads, "submission_id", "left_semi")
            .union(fresh.select("submission_id", "day"))
            .union(fresh.select("replaces.submission_id", "replaces.day"))
            .dropna(subset="submission_id")
            .select("day")
            .distinct()
        )

    def _recount(
        self, days: DataFrame, fresh: DataFrame, new_threads: DataFrame
    ) -> DataFrame:
        """Recompute shares for ``days`` with the changes applied, omitting days with no candidates.

        Replaced versions are subtracted rather than anti-joined, so only counts are shuffled.
        """
        replaced = fresh.where(isnotnull("replaces")).select("replaces.*")
        deltas = _to_count_deltas(fresh, 1).union(_to_count_deltas(replaced, -1))
        combined = _to_count_deltas(self.flags.near(days), 1).union(deltas)
        counts = (
            _filter_by_days(combined, days)
            .groupBy("submission_id", "day")
            .agg(*sum_aggregates())
        )
        counts = materialize(counts.where(col("n_comments") > 0))
        threads = self.threads.near(counts.select("submission_id")).union(new_threads)
        return with_shares(
            counts.join(threads, "submission_id").groupBy("day").agg(*sum_aggregates())
        )


def refresh_daily_sentiment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the daily sentiment table from the archive, then apply the dumps' edits and inserts."""
    archive = Archive(spark, data_dir)
    daily = DailySentiment(
        spark, output or new_run_folder(spark, "daily"), load_latest_model(archive)
    )
    daily.start_from(archive)
    daily.apply(
        parse_valid_rows(archive.texts("comment_dump_lines"), COMMENTS),
        parse_valid_rows(archive.texts("submission_dump_lines"), SUBMISSIONS),
    )
    return daily.days.read()
