"""Parquet I/O for the forum archive and job output tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from threadtone.runtime import ensure_parallelism
from threadtone.sources.files import Files
from threadtone.sources.schemas import TABLES
from threadtone.sources.versioned_table import VersionedTable

MAX_BYTES_PER_BATCH = 64 * 2**30


class NotStreamableError(ValueError):
    """Raised when a table is not append-only, so streaming it would lose or duplicate rows."""


@dataclass(frozen=True)
class Archive:
    """A directory of input tables, each a Parquet file or directory named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def table_names(self) -> list[str]:
        """List the input tables present in the archive. A job requires only those it reads."""
        entries = Files(self.spark).names(self.folder)
        return [name for name in TABLES if f"{name}.parquet" in entries]

    def _merged(self, name: str) -> VersionedTable | None:
        table = VersionedTable(self.spark, self.path(name), TABLES[name])
        return (
            table
            if Files(self.spark).is_folder(table.folder) and table.version
            else None
        )

    def table(self, name: str) -> DataFrame:
        """Read a plain Parquet table, or the latest snapshot of a versioned table."""
        if versioned_table := self._merged(name):
            return versioned_table.read()
        return self.spark.read.schema(TABLES[name]).parquet(self.path(name))

    def texts(self, name: str = "forum_comments") -> DataFrame:
        """Read a table for tokenizing or parsing, repartitioning if needed to use all cores."""
        return ensure_parallelism(self.table(name))

    def stream(self, name: str) -> DataFrame:
        """Stream the existing and newly added files of a plain Parquet table."""
        if self._merged(name):
            raise NotStreamableError(
                f"{self.path(name)} is maintained by merges, which rewrite its files, so it cannot "
                "be streamed. Stream the table that the deliveries land in instead."
            )
        # A streaming source must be a directory or glob; the braces let it match a single file too.
        return stream_table(
            self.spark, f"{self.folder}/{{{name}.parquet}}", TABLES[name]
        )


def stream_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    batch_bytes: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from ``path`` in micro-batches of about ``batch_bytes``."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


def store(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back."""
    Files(df.sparkSession).refuse_existing(folder)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
