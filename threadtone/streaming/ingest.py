"""Streaming jobs that ingest raw dump lines and track the latest version of each comment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when
from pyspark.sql.types import LongType, StructField, StructType

from threadtone.operators.forum import sum_aggregates
from threadtone.operators.versions import VERSION_KEY, latest_versions
from threadtone.runtime import (
    cached,
    run_concurrently,
    new_run_folder,
    ensure_parallelism,
)
from threadtone.sources.json_dumps import BAD, BLANK, GOOD, parse_lines
from threadtone.sources.schemas import COMMENTS
from threadtone.sources.tables import Archive
from threadtone.streaming.job import StreamJob, upsert_aggregates


class CommentLoader(StreamJob):
    """Parses dump lines into a typed table, quarantines bad lines and records per-file counts."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.comments = self.table("comments", COMMENTS)
        quarantine_schema = "file_name string, reason string, raw_line string"
        self.quarantine = self.table("quarantine", quarantine_schema)
        self.ledger = self.table(
            "ledger",
            "file_name string, n_good bigint, n_bad bigint, n_blank bigint, "
            "last_retrieved_on bigint",
            "file_name",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        outcome = col("outcome")
        counts = {
            f"n_{status}": count_if(outcome == status) for status in (GOOD, BAD, BLANK)
        }
        valid_retrieved_on = when(outcome == GOOD, col("retrieved_on"))
        max_retrieved_on = F.max("last_retrieved_on").alias("last_retrieved_on")
        with cached(parse_lines(ensure_parallelism(batch_df), COMMENTS)) as parsed_df:
            file_stats = (
                parsed_df.withColumn("last_retrieved_on", valid_retrieved_on)
                .groupBy("file_name")
                .agg(
                    *[count.alias(name) for name, count in counts.items()],
                    max_retrieved_on,
                )
            )
            # The first write materializes the cache, so no line is parsed twice.
            self.comments.append(parsed_df.where(outcome == GOOD), batch_id)
            run_concurrently(
                self.spark,
                lambda: self.quarantine.append(
                    parsed_df.where(outcome == BAD), batch_id
                ),
                lambda: upsert_aggregates(
                    self.ledger,
                    file_stats,
                    batch_id,
                    *sum_aggregates(list(counts)),
                    max_retrieved_on,
                ),
            )

    def result(self) -> DataFrame:
        return self.ledger.read()


class LatestComments(StreamJob):
    """Maintains the most recently retrieved version and a version count for each comment ID."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        latest_schema = StructType([*COMMENTS, StructField("n_versions", LongType())])
        self.latest = self.table("latest", latest_schema, "id")
        self.seen = self.table("seen", "id string, retrieved_on bigint", *VERSION_KEY)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        def merge_versions(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
            combined_df = left_df.unionByName(right_df, allowMissingColumns=True)
            latest_df = latest_versions(combined_df, F.sum("n_versions").alias("total"))
            return latest_df.withColumn("n_versions", col("total")).drop("total")

        keys_df = batch_df.select(VERSION_KEY).distinct()
        with cached(
            keys_df.join(self.seen.near(keys_df), VERSION_KEY, "left_anti")
        ) as new_keys_df:
            # Count new versions using rows with no retrieved_on, which never rank as the latest.
            increments = new_keys_df.select("id", lit(1).alias("n_versions"))
            updates = merge_versions(batch_df, increments).where(col("n_versions") > 0)
            self.latest.merge(updates, merge_versions, batch_id)
            # Write last, so a replay after an earlier failure still treats these versions as new.
            self.seen.append(new_keys_df, batch_id)

    def result(self) -> DataFrame:
        return self.latest.read()


def stream_ingest_comment_dump(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest a stream of comment dump lines; return good, bad and blank line counts per file."""
    lines = Archive(spark, data_dir).stream("comment_dump_lines")
    return CommentLoader(
        spark, output_dir or new_run_folder(spark, "stream-ingest")
    ).catch_up(lines)


def stream_latest_comments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each comment's latest version, handling refetched, duplicate and late records."""
    comments = Archive(spark, data_dir).stream("forum_comments")
    return LatestComments(
        spark, output_dir or new_run_folder(spark, "stream-latest")
    ).catch_up(comments)
