"""Deduplicate comments and submissions to their latest fetched version."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, max_by, struct

# Composite key that identifies a version.
VERSION_KEY = ["id", "retrieved_on"]


def latest_versions(versions: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the latest row per ``id`` by ``retrieved_on``, with any ``aggregates`` appended.

    If there is a ``line_id`` column, it breaks ties and is then dropped: archived rows (null
    ``line_id``) take precedence over delivered rows, and later lines over earlier ones.

    Uses an aggregation instead of a window so that each task shuffles only one row per id.
    """
    sort_keys = [col("retrieved_on")]
    if "line_id" in versions.columns:
        sort_keys += [isnull("line_id"), col("line_id")]
    row = struct([name for name in versions.columns if name not in ("id", "line_id")])
    grouped = versions.groupBy("id").agg(
        max_by(row, struct(sort_keys)).alias("_row"), *aggregates
    )
    return grouped.select("id", "_row.*", *grouped.columns[2:])
