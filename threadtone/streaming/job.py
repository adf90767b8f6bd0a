"""Base class and shared helpers for streaming jobs.

Arbitrarily late rows must be counted, so a watermark could never evict state. The jobs therefore
keep their state in stored tables instead of executor memory, and aggregate each micro-batch with
the batch operators, which pre-aggregate hot keys before any shuffle. Each table records its last
committed batch ID, so replaying a batch after a restart is idempotent.
Stored and static tables are prefiltered on the batch's keys before any shuffle.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from threadtone.sources.versioned_table import VersionedTable

# Without this setting, even a tiny cached result is written as one file per shuffle partition.
_ADAPTIVE_CACHING = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in one folder.

    To resume from the checkpoint, recreate the job with the same folder and the same stream.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(
        self,
        name: str,
        schema: StructType | str,
        *key_cols: str,
        order: Sequence[str] | None = None,
    ) -> VersionedTable:
        """Return the versioned table ``name`` under the job's folder."""
        return VersionedTable(
            self.spark, f"{self.folder}/{name}", schema, key_cols, order
        )

    def narrow(self, stream_df: DataFrame) -> DataFrame:
        """Filter rows and prune columns; pushdown to the source scan only works from here."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent for a given ``batch_id``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output for all data processed so far."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval like ``"1 minute"``, or else ``availableNow``."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_df.sparkSession.conf.set(_ADAPTIVE_CACHING, "true")
            self.process(batch_df, batch_id)

        writer = self.narrow(stream_df).writeStream.foreachBatch(process_batch)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{self.folder}/progress"
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, then return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()


def upsert_aggregates(
    table: VersionedTable, batch_df: DataFrame, batch_id: int, *aggregates: Column
) -> None:
    """Upsert a batch's per-key rows, combining them with existing rows using ``aggregates``."""

    def merge_aggregates(existing_df: DataFrame, updates: DataFrame) -> DataFrame:
        return existing_df.unionByName(updates).groupBy(table.key).agg(*aggregates)

    table.merge(batch_df, merge_aggregates, batch_id)
