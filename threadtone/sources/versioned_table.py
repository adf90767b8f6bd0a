"""A Parquet table with atomic appends and upserts that stays readable after a failed write."""

import posixpath
from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct
from pyspark.sql.types import StructType

from threadtone.operators.prefilter import build_key_prefilter
from threadtone.runtime import cached, create_inline_table, unique_name
from threadtone.sources.commits import Commit, CommitLog
from threadtone.sources.files import Files

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

# Caps the rows rewritten per changed row. Overridden by spark.sql.files.maxRecordsPerFile.
ROWS_PER_FILE = 500_000
# Once a table has this many small writes, they are compacted into the next write.
MAX_SMALL_WRITES = 16
SMALL_WRITE_BYTES = 16 * 2**20


def _get_commit_files(commit: Commit) -> list[str]:
    return commit.record.get("files", [])


class VersionedTable:
    """A table of immutable Parquet files, with a commit log that tracks the active files.

    Every write is range-partitioned and sorted by ``order``, which defaults to the key. IDs
    increase over time, so a batch's changes fall in a few files and scans can skip the rest.
    Small tables, such as daily aggregates, need no sort order.

    A write with a streaming ``batch_id`` is skipped if that batch is already committed, which
    gives exactly-once semantics on top of the at-least-once calls of ``foreachBatch``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        key: Sequence[str] = (),
        order: Sequence[str] | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = list(key)
        self.order = list(key if order is None else order)
        self._log = CommitLog(spark, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "VersionedTable":
        """Open the existing table in ``folder``, using its committed schema and key."""
        record = CommitLog(spark, folder).newest().record
        if "schema" not in record:
            raise FileNotFoundError(f"No table has been written to {folder}.")
        return cls(spark, folder, StructType.fromJson(record["schema"]), record["key"])

    @property
    def version(self) -> int:
        """The number of committed writes."""
        return self._log.newest().version

    def files(self) -> list[str]:
        """Return the active data files, relative to the folder. Older files are safe to expire."""
        return _get_commit_files(self._log.newest())

    def has_batch(self, batch_id: int | None) -> bool:
        """Return whether a micro-batch has already been committed."""
        return batch_id is not None and batch_id <= self._log.newest().record.get(
            "batch_id", -1
        )

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        return self._scan(self.files())

    def near(self, keys_df: DataFrame) -> DataFrame:
        """Prefilter the table on the join keys in ``keys_df``; may return false positives."""
        return (
            self.read().where(build_key_prefilter(keys_df))
            if self.files()
            else self.read()
        )

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append ``df`` to the table."""
        if not self.has_batch(batch_id):
            self._commit(self._log.newest(), df, [], batch_id)

    def supersede(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the table with ``df``."""
        if not self.has_batch(batch_id):
            base = self._log.newest()
            self._commit(base, df, _get_commit_files(base), batch_id)

    def merge(
        self,
        updates: DataFrame,
        merge_fn: MergeFunction,
        batch_id: int | None = None,
        newer_by: str | None = None,
    ) -> None:
        """Upsert ``updates``, which must have one row per key.

        Only files that contain an updated key are read in full and rewritten. Their rows are
        replaced by ``merge_fn(existing, updates)``. An update is stale if its ``newer_by`` value
        is no greater than the stored one; it is dropped first and triggers no file rewrite.
        """
        if self.has_batch(batch_id):
            return
        base = self._log.newest()
        if not _get_commit_files(base):
            self._commit(base, merge_fn(self._scan([]), updates), [], batch_id)
            return
        with cached(updates), cached(
            self._locate(updates, _get_commit_files(base), newer_by)
        ) as matched_df:
            has_null_key = reduce(
                or_, [isnull(col("found_key")[name]) for name in self.key]
            )
            file_matches = matched_df.select(
                "file_name", "is_stale", has_null_key.alias("null_key")
            )
            file_matches = file_matches.dropna().distinct().collect()
            file_names = {row.file_name for row in file_matches if not row.is_stale}
            files_to_rewrite = [
                file
                for file in _get_commit_files(base)
                if posixpath.basename(file) in file_names
            ]
            fresh_updates = updates
            if stale_matches := [row for row in file_matches if row.is_stale]:
                fresh_updates = self._drop_stale(
                    updates, matched_df, any(row.null_key for row in stale_matches)
                )
            self._commit(
                base,
                merge_fn(self._scan(files_to_rewrite), fresh_updates),
                files_to_rewrite,
                batch_id,
            )

    def compact(self) -> None:
        """Rewrite the table as evenly sized files with non-overlapping sort key ranges."""
        base = self._log.newest()
        df = self._scan(_get_commit_files(base))
        self._commit(
            base,
            df if self.order else df.hint("rebalance"),
            _get_commit_files(base),
            None,
        )

    def _scan(self, files: Sequence[str]) -> DataFrame:
        if not files:
            return create_inline_table(self.spark, [], self.schema)
        paths = [f"{self.folder}/{file}" for file in files]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _is_found(self) -> Column:
        # Comparing structs makes the key equality null-safe.
        return struct(self.key) == col("found_key")

    def _drop_stale(
        self, updates: DataFrame, matched_df: DataFrame, has_null_keys: bool
    ) -> DataFrame:
        """Drop the ``updates`` that ``matched_df`` marks as stale.

        Joining directly on the key columns reuses the partitioning of updates grouped by key.
        The null-safe struct comparison reshuffles all updates, so it is only used for null keys.
        """
        join_condition = [col(name) == col("found_key")[name] for name in self.key]
        stale_df = matched_df.where("is_stale")
        return updates.join(
            stale_df, self._is_found() if has_null_keys else join_condition, "left_anti"
        )

    def _locate(
        self, updates: DataFrame, files: Sequence[str], newer_by: str | None
    ) -> DataFrame:
        """Return ``found_key``, ``file_name`` and ``is_stale`` for updates to existing keys."""
        existing_df = self._scan(files).where(
            build_key_prefilter(updates.select(self.key))
        )
        key_locations = existing_df.select(
            struct(self.key).alias("found_key"),
            struct("*").alias("stored"),
            col("_metadata.file_name").alias("stored_in"),
        )
        is_stale = col(newer_by) <= col("stored")[newer_by] if newer_by else lit(False)
        return key_locations.join(updates, self._is_found()).select(
            "found_key", col("stored_in").alias("file_name"), is_stale.alias("is_stale")
        )

    def _write(self, df: DataFrame) -> str:
        if self.order:
            df = df.repartitionByRange(*self.order).sortWithinPartitions(self.order)
        max_records = (
            int(self.spark.conf.get("spark.sql.files.maxRecordsPerFile"))
            or ROWS_PER_FILE
        )
        write_dir = unique_name("data")
        df.write.option("maxRecordsPerFile", max_records).parquet(
            f"{self.folder}/{write_dir}"
        )
        return write_dir

    def _commit(
        self,
        base: Commit,
        df: DataFrame,
        replaced_files: Sequence[str],
        batch_id: int | None,
    ) -> None:
        df = df.select(self.schema.names).to(self.schema)
        fs = Files(self.spark)
        retained_files = sorted(set(_get_commit_files(base)) - set(replaced_files))
        small_dirs = {posixpath.dirname(file) for file in retained_files} & set(
            base.record.get("small", [])
        )
        if len(small_dirs) >= MAX_SMALL_WRITES:
            files_to_compact = [
                file for file in retained_files if posixpath.dirname(file) in small_dirs
            ]
            df = df.union(self._scan(files_to_compact).hint("rebalance"))
            retained_files, small_dirs = (
                sorted(set(retained_files) - set(files_to_compact)),
                set(),
            )
        write_dir = self._write(df)
        if fs.size(f"{self.folder}/{write_dir}") < SMALL_WRITE_BYTES:
            small_dirs.add(write_dir)
        added_files = [
            f"{write_dir}/{name}" for name in fs.names(f"{self.folder}/{write_dir}")
        ]
        metadata = {"schema": self.schema.jsonValue(), "key": self.key}
        record = {
            **base.record,
            **metadata,
            "files": retained_files + added_files,
            "small": sorted(small_dirs),
        }
        if batch_id is not None:
            record["batch_id"] = batch_id
        self._log.commit(base, record)
