"""Ingest and profile raw comment dumps, submission dumps and manual label files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, col, concat, inline, lit
from pyspark.sql.types import StructType

from threadtone.runtime import materialize, new_run_folder
from threadtone.sources.json_dumps import BAD, infer_field_types, load_dump, parse_lines
from threadtone.sources.label_files import read_labels
from threadtone.sources.line_files import write_line_files
from threadtone.sources.schemas import COMMENTS, SUBMISSIONS
from threadtone.sources.tables import Archive, store


def _ingest_dump(lines: DataFrame, schema: StructType, output: str | None) -> DataFrame:
    run_dir = new_run_folder(lines.sparkSession, "ingest")
    files = write_line_files(lines, f"{run_dir}/delivery", "bzip2")
    table_path, quarantine_path = (
        f"{output or run_dir}/{name}" for name in ("table", "quarantine")
    )
    return load_dump(
        lines.sparkSession, files, schema, table_path, quarantine_path
    ).rows


def ingest_comment_dump(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the comment dump from bz2 files into a typed table, quarantining invalid lines."""
    return _ingest_dump(
        Archive(spark, data_dir).texts("comment_dump_lines"), COMMENTS, output
    )


def ingest_submission_dump(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the submission dump from bz2 files into a typed table, quarantining invalid lines."""
    lines = Archive(spark, data_dir).texts("submission_dump_lines")
    return _ingest_dump(lines, SUBMISSIONS, output)


def ingest_label_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the manual label CSV files into a table without rejecting invalid values."""
    run_dir = new_run_folder(spark, "ingest")
    files = write_line_files(
        Archive(spark, data_dir).table("label_file_lines"), f"{run_dir}/delivery"
    )
    return store(read_labels(spark, files), output or f"{run_dir}/table")


def _inspect_dumps(
    archive: Archive, inspect_fn: Callable[[DataFrame, StructType], DataFrame]
) -> DataFrame:
    """Apply ``inspect_fn`` to each dump's lines and union the results with a ``source`` column."""
    comments = inspect_fn(archive.texts("comment_dump_lines"), COMMENTS)
    submissions = inspect_fn(archive.texts("submission_dump_lines"), SUBMISSIONS)
    return comments.selectExpr("'comments' AS source", "*").union(
        submissions.selectExpr("'submissions' AS source", "*")
    )


def dump_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line that ingestion would quarantine, with the reason, so it can be refetched."""

    def get_rejected_lines(lines: DataFrame, schema: StructType) -> DataFrame:
        rejected = parse_lines(lines, schema).where(col("outcome") == BAD)
        return rejected.select("line_id", "file_name", "reason", "raw_line")

    return _inspect_dumps(Archive(spark, data_dir), get_rejected_lines)


def dump_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the top-level fields and JSON types in the dumps to detect schema drift."""
    field_types = _inspect_dumps(
        Archive(spark, data_dir), lambda lines, _: infer_field_types(lines)
    )
    # Append a null sentinel field to each line to get the total line count in the same pass.
    fields = inline(concat("fields", array(lit(None))))
    group_cols = ["source", "field_name", "json_type"]
    counts = materialize(
        field_types.select("source", fields).groupBy(group_cols).count()
    )
    has_field_name = col("field_name").isNotNull()
    source_totals = counts.where(~has_field_name).selectExpr("source", "count AS total")
    return (
        counts.where(has_field_name)
        .join(broadcast(source_totals), "source")
        .selectExpr(*group_cols, "count AS n_lines", "count / total AS share")
    )
