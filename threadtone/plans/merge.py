"""Upsert incoming dumps into tables that hold the latest retrieved version of each id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.types import StructType

from threadtone.operators.versions import latest_versions
from threadtone.runtime import new_run_folder
from threadtone.sources.json_dumps import parse_valid_rows
from threadtone.sources.schemas import TABLES
from threadtone.sources.tables import Archive
from threadtone.sources.versioned_table import VersionedTable


class LatestVersions:
    """A stored table of comments or submissions with one row per id.

    Audit columns record which merge wrote each row, so reporting a merge's changes needs no join.
    """

    def __init__(self, spark: SparkSession, table_path: str, schema: StructType):
        self._columns = schema.names
        audit_schema = StructType.fromDDL(
            "merged_in int, status string, previous_score bigint"
        )
        self.table = VersionedTable(
            spark, table_path, StructType([*schema, *audit_schema]), key=["id"]
        )

    def read(self) -> DataFrame:
        """Return the current version of each id."""
        return self.table.read().select(self._columns)

    def start_from(self, archived: DataFrame) -> None:
        """Initialize the table with the latest ``archived`` versions, unless already initialized."""
        if not self.table.version:
            self.merge(archived)

    def merge(self, updates: DataFrame) -> DataFrame:
        """Upsert ``updates`` and return all rows with their ``status`` and ``previous_score``.

        Keeps the row with the greatest ``retrieved_on``. Ties keep the stored row, so the merge
        is idempotent. The status is ``inserted``, ``updated`` or ``kept``.
        """
        merge_version = self.table.version + 1
        old, new = col("old"), col("new")
        upserted_row = struct(
            *[new[name].alias(name) for name in self._columns],
            lit(merge_version).alias("merged_in"),
            when(old.isNull(), "inserted").otherwise("updated").alias("status"),
            old["score"].alias("previous_score"),
        )
        row_if_newer = when(
            old.isNull() | (new["retrieved_on"] > old["retrieved_on"]), upserted_row
        )

        def upsert_if_newer(stored: DataFrame, incoming: DataFrame) -> DataFrame:
            joined = stored.select("id", struct("*").alias("old")).join(
                incoming.select("id", struct("*").alias("new")), "id", "full"
            )
            return joined.select(row_if_newer.otherwise(old).alias("row")).select(
                "row.*"
            )

        self.table.merge(
            latest_versions(updates), upsert_if_newer, newer_by="retrieved_on"
        )
        is_unchanged = col("merged_in") != merge_version
        return self.table.read().select(
            *self._columns,
            when(is_unchanged, "kept").otherwise(col("status")).alias("status"),
            when(is_unchanged, col("score"))
            .otherwise(col("previous_score"))
            .alias("previous_score"),
        )


def _upsert_dump(
    archive: Archive, table: str, lines_table: str, output: str | None
) -> DataFrame:
    table_path = output or new_run_folder(archive.spark, "merge")
    latest = LatestVersions(archive.spark, table_path, TABLES[table])
    latest.start_from(archive.table(table))
    return latest.merge(parse_valid_rows(archive.texts(lines_table), TABLES[table]))


def merge_comment_dump(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the archived comments by id, upsert the dump, and return rows with their status."""
    archive = Archive(spark, data_dir)
    merged = _upsert_dump(archive, "forum_comments", "comment_dump_lines", output)
    return merged.drop("previous_score")


def merge_submission_dump(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the submission dump into the archive so reports use current titles and scores.

    ``previous_score`` is the archived score before the merge.
    """
    archive = Archive(spark, data_dir)
    return _upsert_dump(archive, "forum_submissions", "submission_dump_lines", output)
