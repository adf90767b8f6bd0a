"""Manual label parsing, binary training targets and train/test fold assignment."""

from pyspark.sql import Column
from pyspark.sql.functions import least, lit, pmod, when, xxhash64

TARGETS = ("positive", "negative")
MAIN_SUBJECT = "main"
SUBJECTS = ("a", "b", MAIN_SUBJECT)

N_FOLDS = 5
TRAINING_FOLDS = tuple(range(N_FOLDS))
TEST_FOLD = N_FOLDS
ALL_FOLDS = (*TRAINING_FOLDS, TEST_FOLD)


def stance(typed: Column) -> Column:
    """Parse a raw label as 1, 0 or -1, ignoring surrounding whitespace; null if invalid."""
    return (
        when(typed.rlike(r"^\s*\+?0*1\s*\z"), 1)
        .when(typed.rlike(r"^\s*-0*1\s*\z"), -1)
        .when(typed.rlike(r"^\s*[+-]?0+\s*\z"), 0)
    )


def targets(label: Column, prefix: str = "") -> list[Column]:
    """Encode a stance as the binary columns ``positive`` and ``negative``; both are 0 for null."""
    return [
        label.eqNullSafe(1).cast("int").alias(f"{prefix}positive"),
        label.eqNullSafe(-1).cast("int").alias(f"{prefix}negative"),
    ]


def assign_fold(comment_id: Column, seed: int) -> Column:
    """Hash a comment id to a training fold (10% of ids each) or ``TEST_FOLD`` (the other 50%).

    The fold depends only on the id and seed, so it is stable across reruns and new comments.
    """
    bucket = pmod(xxhash64(lit(seed), comment_id), lit(2 * N_FOLDS))
    return least(bucket, lit(TEST_FOLD)).cast("int")


def get_split_name(fold: Column) -> Column:
    """Return the split a fold belongs to: ``train`` or ``test``."""
    return when(fold == TEST_FOLD, "test").otherwise("train")
