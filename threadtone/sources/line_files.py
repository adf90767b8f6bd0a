"""Read and write raw text files as tables of ``line_id``, ``file_name`` and ``raw_line``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from threadtone.sources.tables import MAX_BYTES_PER_BATCH


def is_blank(line: Column) -> Column:
    """Return whether a line is empty or contains only spaces and tabs."""
    return btrim(line, lit(" \t")) == ""


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a file or recursively from a directory, decompressing by file extension.

    ``line_id`` sorts in input order: by file path, then by position in the file. Because bz2 is
    splittable, a large bz2 file is read by multiple tasks.
    """
    lines = spark.read.text(path, recursiveFileLookup=True)
    line_id = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("row"),
    )
    return lines.select(
        line_id.alias("line_id"),
        col("_metadata.file_path").alias("file_name"),
        col("value").alias("raw_line"),
    )


def stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ``file_name`` and ``raw_line`` from text files that land under ``folder``."""
    reader = spark.readStream.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
    lines = reader.text(folder, recursiveFileLookup=True)
    return lines.selectExpr("_metadata.file_path AS file_name", "value AS raw_line")


def write_line_files(lines: DataFrame, folder: str, compression: str = "none") -> str:
    """Write a line table as text files in ``folder`` and return that path.

    Each partition is written as one file, so output files are evenly sized even when the source
    file sizes were skewed.
    """
    # Readers strip a byte order mark at the start of a file, so prepend a newline to preserve it.
    line = col("raw_line")
    padded_line = when(line.startswith("\N{BYTE ORDER MARK}"), concat(lit("\n"), line))
    lines.select(padded_line.otherwise(line)).write.text(
        folder, compression=compression
    )
    return folder
