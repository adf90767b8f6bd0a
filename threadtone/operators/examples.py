"""Labeled examples: manual labels joined to the comments they annotate.

A *labeled row* pairs a label with a comment that has the same id and a non-null body. Duplicates on
either side multiply, and conflicting labels are all kept. An *example* represents ``weight``
labeled rows: identical labels of a comment are aggregated before the join, so however often a
comment was labeled, its text is tokenized, fitted and scored only a few times.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, explode, isnotnull, least, lit, sequence

from threadtone.functions.labels import TARGETS, assign_fold, stance, targets
from threadtone.functions.text import normalize_text
from threadtone.operators.joins import skew_join
from threadtone.operators.prefilter import build_key_prefilter
from threadtone.runtime import (
    broadcast_threshold,
    is_broadcastable,
    materialize,
    ensure_parallelism,
)

ROWS_PER_BLOCK = 10_000
# Size of a label in the broadcast hash table built on the driver, versus about 7 bytes on disk.
_BROADCAST_BYTES_PER_LABEL = 200


def _select_labels(labels: DataFrame, subjects: Sequence[str] = ()) -> DataFrame:
    columns = targets(stance(col("label_main")))
    for subject in subjects:
        columns += targets(stance(col(f"label_{subject}")), prefix=f"{subject}_")
    return labels.select(col("comment_id").alias("id"), *columns)


def _can_broadcast_labels(labels: DataFrame) -> bool:
    """Return whether the labels are small enough to broadcast.

    Spark estimates size from compressed files, so a small estimate is verified with a row count.
    """
    max_rows = broadcast_threshold(labels.sparkSession) // _BROADCAST_BYTES_PER_LABEL
    return is_broadcastable(labels) and labels.count() <= max_rows


def _join_comments(
    labels: DataFrame, comments: DataFrame, may_be_hot: bool
) -> DataFrame:
    candidates = comments
    can_broadcast = _can_broadcast_labels(labels)
    # If the join will shuffle, filter out unlabeled comments during the scan.
    if not can_broadcast:
        candidates = comments.where(build_key_prefilter(labels.select("id")))
    with_body = candidates.where(isnotnull("body"))
    skewed_labels = labels if may_be_hot else None
    joined = skew_join(
        with_body,
        labels,
        "id",
        left_keys=candidates,
        right_keys=skewed_labels,
        may_broadcast=can_broadcast,
    )
    return ensure_parallelism(joined, scan=comments).withColumn(
        "cleaned", normalize_text(col("body"))
    )


def build_labeled_rows(labels: DataFrame, comments: DataFrame) -> DataFrame:
    """Return labeled rows: the comment, its ``cleaned`` body, ``positive`` and ``negative``."""
    return _join_comments(_select_labels(labels), comments, may_be_hot=True)


def build_labeled_examples(
    labels: DataFrame, comments: DataFrame, subjects: Sequence[str] = ()
) -> DataFrame:
    """Return examples with the columns of :func:`build_labeled_rows` plus ``weight``.

    Each of ``subjects`` adds the targets ``<subject>_positive`` and ``<subject>_negative``.
    """
    label_targets = _select_labels(labels, subjects)
    weighted_labels = label_targets.groupBy(label_targets.columns).agg(
        count("*").alias("weight")
    )
    return _join_comments(weighted_labels, comments, may_be_hot=False)


def prepare_training_examples(
    examples: DataFrame, seed: int, *extra_cols: str | Column
) -> DataFrame:
    """Checkpoint the columns needed for training, so the archive is joined only once.

    The columns are ``id``, ``cleaned``, ``weight``, ``fold``, both targets and ``extra_cols``.
    """
    fold = assign_fold(col("id"), seed).alias("fold")
    return materialize(
        examples.select("id", "cleaned", "weight", fold, *TARGETS, *extra_cols)
    )


def explode_by_weight(
    examples: DataFrame, rows_per_block: int = ROWS_PER_BLOCK
) -> DataFrame:
    """Repeat each example ``weight`` times, splitting large weights into blocks across tasks."""
    weight = col("weight")
    block_size = lit(rows_per_block)
    blocks = (
        examples.where(weight > block_size)
        .withColumn("_first", explode(sequence(lit(0), weight - 1, block_size)))
        .withColumn("weight", least(block_size, weight - col("_first")))
        .repartition(
            examples.sparkSession.sparkContext.defaultParallelism, "id", "_first"
        )
        .drop("_first")
    )
    return (
        examples.where(weight <= block_size)
        .union(blocks)
        .withColumn("_copy", explode(sequence(lit(1), weight)))
        .drop("_copy", "weight")
    )
