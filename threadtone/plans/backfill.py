"""Resumable month-by-month backfill of sentiment scores for the archive."""

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import reduce
from itertools import batched
from operator import or_
from statistics import median

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    lit,
    map_from_arrays,
    spark_partition_id,
    zeroifnull,
)

from threadtone.functions.comments import in_own_voice
from threadtone.functions.dates import SECONDS_PER_DAY, UNKNOWN_MONTH, utc_month
from threadtone.operators.forum import CANDIDATE_SCHEMA, ScoredForum, count_aggregates
from threadtone.plans.scoring import load_scored_archive
from threadtone.runtime import new_run_folder, create_inline_table
from threadtone.sources.commits import CommitLog
from threadtone.sources.files import Files
from threadtone.sources.model_store import pin_model

Step = tuple[Row, ...]

# Partitioning the comments by step itself costs two scans: the archive and the staged copy.
MAX_DIRECT_SCANS = 2
_SECONDS_PER_MONTH = 31 * SECONDS_PER_DAY


def _month_filter(months: Sequence[Row]) -> Column:
    """Build a predicate for ``months``, using timestamp ranges to enable file skipping.

    The unknown month also has a range if it contains non-null timestamps too large for a date.
    """
    created = col("created_utc")
    ranges = [
        created.between(row.first, row.last) for row in months if row.first is not None
    ]
    ranges += [created.isNull() for row in months if row.month == UNKNOWN_MONTH]
    return reduce(or_, ranges) & utc_month(created).isin([row.month for row in months])


def _estimate_scans_per_split(steps: Sequence[Step]) -> float:
    """Estimate how many ``steps`` would scan a typical input split, given its time range."""
    spans = [row.months_per_split / len(steps[0]) for step in steps for row in step]
    return min(len(steps), median(spans or [0]))


def _partition_by_step(
    forum: ScoredForum, steps: Sequence[Step], folder: str
) -> Iterator[ScoredForum]:
    """Stage comments in ``folder`` in one scan, partitioned by step, and yield a forum per step."""
    month_to_step = {
        row.month: index for index, step in enumerate(steps) for row in step
    }
    step_map = map_from_arrays(
        lit(list(month_to_step)), lit(list(month_to_step.values()))
    )
    predicate = _month_filter([row for step in steps for row in step]) & in_own_voice(
        col("body")
    )
    comments = forum.where(predicate).comments.drop("author", "parent_id")
    comments = comments.withColumn("step", step_map[utc_month(col("created_utc"))])
    comments.write.partitionBy("step").parquet(folder)
    staged = comments.sparkSession.read.schema(comments.schema).parquet(folder)
    for index in range(len(steps)):
        yield replace(forum, comments=staged.where(col("step") == index).drop("step"))


class MonthlyFlags:
    """A month-partitioned table of flagged candidates, with a commit log of completed months.

    Each step writes ``attempt=<id>/month=<month>`` partitions and commits once it has finished.
    A partially written month belongs to an uncommitted attempt, so readers never see it and the
    next run rewrites it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._log = CommitLog(spark, folder)

    def complete_months(self) -> dict[str, str]:
        """Map each completed month to the attempt that holds its rows."""
        return self._log.newest().record

    def read(self) -> DataFrame:
        """Read the rows of all completed months, including the ``month`` column."""
        schema = f"{CANDIDATE_SCHEMA}, attempt string, month string"
        paths = [
            f"{self.folder}/{attempt}"
            for attempt in set(self.complete_months().values())
        ]
        reader = self.spark.read.schema(schema).option("basePath", self.folder)
        df = (
            reader.parquet(*paths)
            if paths
            else create_inline_table(self.spark, [], schema)
        )
        return df.drop("attempt")

    def pending_months(self, forum: ScoredForum) -> list[Row]:
        """Return the incomplete months in order, with their ``first`` and ``last`` timestamps.

        ``months_per_split`` is the mean time span of the input splits that contain the month.
        """
        created = col("created_utc")
        completed = self.complete_months()
        split_ranges = forum.comments.groupBy(
            utc_month(created).alias("month"), spark_partition_id().alias("split")
        ).agg(F.min(created).alias("first"), F.max(created).alias("last"))
        split_window = Window.partitionBy("split")
        span = F.max("last").over(split_window).cast("double") - F.min("first").over(
            split_window
        )
        split_ranges = split_ranges.withColumn(
            "span", zeroifnull(span) / _SECONDS_PER_MONTH
        )
        months = split_ranges.groupBy("month").agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            avg("span").alias("months_per_split"),
        )
        return sorted(row for row in months.collect() if row.month not in completed)

    def backfill(
        self,
        forum: ScoredForum,
        months_per_step: int = 3,
        max_months: int | None = None,
        pending: Sequence[Row] | None = None,
    ) -> list[str]:
        """Score up to ``max_months`` incomplete months and return the months scored.

        An interruption loses at most one step. If the archive's files are ordered by time, each
        step reads only its own files. Otherwise one scan first partitions the comments by step into
        a temporary folder. Pass the result of :meth:`pending_months` as ``pending`` to reuse it.
        """
        pin_model(self.spark, self.folder, forum.model)
        pending, completed = (
            pending or self.pending_months(forum),
            self.complete_months(),
        )
        months = [row for row in pending if row.month not in completed][:max_months]
        steps = list(batched(months, months_per_step))
        with Files(self.spark).draft_folder(self.folder) as staging_dir:
            if _estimate_scans_per_split(steps) > MAX_DIRECT_SCANS:
                step_forums = _partition_by_step(
                    forum, steps, f"{staging_dir}/comments"
                )
            else:
                step_forums = (forum.where(_month_filter(step)) for step in steps)
            for step, step_forum in zip(steps, step_forums):
                self._write_step(step, step_forum.candidates())
        return [row.month for row in months]

    def _write_step(self, step: Step, df: DataFrame) -> None:
        base_commit = self._log.newest()
        attempt = f"attempt={uuid.uuid4().hex}"
        # Rebalance to split large months across tasks and avoid many tiny files for small ones.
        by_month = df.withColumn("month", utc_month(col("created_utc")))
        writer = by_month.hint("rebalance", "month").write.partitionBy("month")
        writer.parquet(f"{self.folder}/{attempt}")
        self._log.commit(
            base_commit, base_commit.record | {row.month: attempt for row in step}
        )


def resume_monthly_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill half of the months, stop, resume for the rest, and return counts per month."""
    forum = load_scored_archive(spark, data_dir)
    folder = output or new_run_folder(spark, "monthly-flags")
    initial_run = MonthlyFlags(spark, folder)
    pending = initial_run.pending_months(forum)
    initial_run.backfill(forum, max_months=len(pending) // 2, pending=pending)
    resumed_run = MonthlyFlags(spark, folder)
    resumed_run.backfill(forum)
    n_ids = count_distinct("id").alias("n_ids")
    counts = resumed_run.read().groupBy("month").agg(*count_aggregates(), n_ids)
    return counts.select("month", "n_comments", "n_ids", "n_pos", "n_neg")
