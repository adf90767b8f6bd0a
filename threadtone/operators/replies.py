"""Compute the depth of each comment in its reply chain, for chains of any length."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if, lit, when

from threadtone.functions.comments import (
    COMMENT_PREFIX,
    SUBMISSION_PREFIX,
    without_kind,
)
from threadtone.operators.joins import skew_join
from threadtone.operators.versions import latest_versions
from threadtone.runtime import new_run_folder
from threadtone.sources.tables import store


def reply_depths(comments: DataFrame) -> DataFrame:
    """Return the ``id`` and ``depth`` of each comment whose parent chain ends at a submission.

    Top-level comments have depth 1, and the parent is taken from each comment's latest version.
    Orphaned comments, comments in a cycle and their descendants are omitted.

    Uses pointer jumping: each row tracks an ``ancestor`` and the distance to it in ``steps``, and
    every pass replaces that pointer with the ancestor's own. The maximum resolved depth doubles
    each time, so depth d takes log2(d) passes. Each pass writes only the previously unresolved
    comments to a new table, which truncates the lineage. Depths are contiguous, so if no comment
    resolves at the current maximum depth, the remaining ones can never be resolved.
    """
    run_dir = new_run_folder(comments.sparkSession, "reply-depths")
    parent = col("parent_id")
    is_resolved = col("ancestor").isNull()
    edges = (
        latest_versions(comments.select("id", "parent_id", "retrieved_on"))
        .where(parent.startswith(SUBMISSION_PREFIX) | parent.startswith(COMMENT_PREFIX))
        .select(
            "id",
            when(parent.startswith(COMMENT_PREFIX), without_kind(parent)).alias(
                "ancestor"
            ),
            lit(1).cast("long").alias("steps"),
        )
    )
    paths, max_depth = [], 1
    while True:
        progress = Observation()
        n_at_max_depth = count_if(is_resolved & (col("steps") == max_depth)).alias(
            "at_reach"
        )
        paths.append(f"{run_dir}/reach-{max_depth}")
        unresolved = store(edges.observe(progress, n_at_max_depth), paths[-1]).where(
            ~is_resolved
        )
        resolved = (
            comments.sparkSession.read.schema(edges.schema)
            .parquet(*paths)
            .where(is_resolved)
        )
        if not progress.get["at_reach"]:
            return resolved.selectExpr("id", "CAST(steps AS INT) AS depth")
        ancestors = resolved.union(unresolved).toDF("ancestor", "next", "more")
        joined = skew_join(unresolved, ancestors, "ancestor", left_keys=unresolved)
        edges = joined.selectExpr("id", "next AS ancestor", "steps + more AS steps")
        max_depth *= 2
