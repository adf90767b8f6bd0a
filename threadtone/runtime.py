"""Spark utilities for checkpointing, caching, size estimation and parallelism."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import RDD, StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

MAX_CONCURRENT_ACTIONS = 10


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a single-machine session without that setting gets a temporary folder instead.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="threadtone-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def unique_name(prefix: str) -> str:
    """Return a unique file or directory name by appending a UUID to ``prefix``."""
    return f"{prefix}-{uuid.uuid4().hex}"


def new_run_folder(spark: SparkSession, job: str) -> str:
    """Return a unique path under the shared checkpoint directory for one run of ``job``."""
    return f"{shared_folder(spark)}/threadtone/{unique_name(job)}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly write ``frame`` to a reliable checkpoint that survives executor loss."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached[Rows: (DataFrame, RDD)](frame: Rows) -> Iterator[Rows]:
    """Persist ``frame`` and unpersist it on exit, unless it was already cached.

    Lost partitions are recomputed from lineage.
    """
    if frame.is_cached:
        yield frame
        return
    try:
        yield frame.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    finally:
        frame.unpersist()


def estimated_bytes(frame: DataFrame) -> int:
    """Return the size estimate, in bytes, that the optimizer uses to plan broadcast joins."""
    return int(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_threshold(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def is_broadcastable(frame: DataFrame) -> bool:
    """Return whether the estimated size of ``frame`` is within :func:`broadcast_threshold`."""
    return estimated_bytes(frame) <= broadcast_threshold(frame.sparkSession)


def ensure_parallelism(frame: DataFrame, scan: DataFrame | None = None) -> DataFrame:
    """Repartition ``frame`` across all cores if its scan has too few input splits.

    Use before expensive per-row work. ``scan`` is the source DataFrame and defaults to ``frame``.
    Repartitioning is skipped when the scan has at least one file or full split per core, which
    avoids shuffling large inputs.
    """
    spark = frame.sparkSession
    scan = frame if scan is None else scan
    num_cores = spark.sparkContext.defaultParallelism
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    if (
        estimated_bytes(scan) >= num_cores * split_bytes
        or len(scan.inputFiles()) >= num_cores
    ):
        return frame
    return frame.repartition(num_cores)


def create_inline_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation embedded in the query plan.

    This gives Spark size statistics and avoids starting a Python worker.
    """
    schema, rows = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ), list(rows)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
