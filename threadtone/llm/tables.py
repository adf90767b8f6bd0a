"""Helpers for reading corpus tables and staging large intermediate results in shared storage."""

from pyspark.sql import DataFrame, SparkSession

from threadtone.runtime import new_run_folder, ensure_parallelism


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table with enough partitions to use every core."""
    return ensure_parallelism(read_table(spark, data_dir, "documents"))


def write_staging_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new compressed Parquet table in shared storage and read it back."""
    spark = df.sparkSession
    staging_dir = new_run_folder(spark, name)
    df.write.parquet(staging_dir, compression="zstd")
    return spark.read.schema(df.schema).parquet(staging_dir)
