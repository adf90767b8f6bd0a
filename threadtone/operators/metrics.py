"""Exact classifier metrics for many models and groups at once.

All metrics take *predictions*: rows with group keys, the log-odds ``z``, the 0/1 label ``truth``
and the example's ``weight``, which is the number of labeled rows that the prediction represents.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, try_divide, when

from threadtone.functions.labels import TARGETS
from threadtone.functions.logistic import log_loss, log_odds, sigmoid
from threadtone.functions.rows import explode_rows
from threadtone.operators.ranking import count_concordant_pairs
from threadtone.runtime import create_inline_table


def weighted_sum(value: Column) -> Column:
    """Return the sum of ``value``, weighted by the ``weight`` column."""
    return F.sum(value * col("weight"))


def weighted_mean(value: Column) -> Column:
    """Return the mean of ``value``, weighted by the ``weight`` column."""
    return weighted_sum(value) / F.sum("weight")


def unpivot_predictions(scored_df: DataFrame, *keep_cols: str | Column) -> DataFrame:
    """Unpivot each scored example into two prediction rows, one per ``target``."""
    target_rows = [{"target": t, "z": log_odds(t), "truth": col(t)} for t in TARGETS]
    return scored_df.select(*keep_cols, "weight", explode_rows(target_rows))


def compute_ranking_metrics(
    predictions: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute ``n_rows``, ``n_true``, the ROC ``auc`` and the mean ``log_loss`` per group.

    The AUC is exact (no binning), counts ties as half, and is null if either class is absent.
    """
    label = col("truth")
    n_true = col("n_true")
    n_false = col("n_false")
    score_counts = predictions.groupBy(*group_cols, "z").agg(
        weighted_sum(label).alias("n_true"),
        weighted_sum(1 - label).alias("n_false"),
        weighted_sum(log_loss(col("z"), label)).alias("loss"),
    )
    return count_concordant_pairs(score_counts, group_cols, "z").select(
        *group_cols,
        (n_true + n_false).alias("n_rows"),
        n_true,
        try_divide("wins", n_true.cast("double") * n_false).alias("auc"),
        (col("loss") / (n_true + n_false)).alias("log_loss"),
    )


def compute_auc_by_group(
    predictions: DataFrame, group_cols: Sequence[str]
) -> dict[tuple, float | None]:
    """Collect the ROC AUC for each of a small number of groups, such as models and folds."""
    auc_df = compute_ranking_metrics(predictions, group_cols).select(*group_cols, "auc")
    return {tuple(group): auc for *group, auc in auc_df.collect()}


def confusion_by_threshold(
    predictions: DataFrame, threshold_pcts: Iterable[int]
) -> DataFrame:
    """Compute the confusion matrix, precision, recall and F1 per ``target`` and ``threshold_pct``.

    A row is flagged if its probability is strictly above the threshold. Rows are first binned by
    the highest integer percentage that flags them, leaving about 400 rows for the threshold sweep.
    """
    probability = sigmoid(col("z"))
    nearest_pct = F.round(probability * 100).cast("int")
    max_flagged_pct = when(probability > nearest_pct / 100, nearest_pct).otherwise(
        nearest_pct - 1
    )
    grouped = predictions.groupBy("target", "truth", max_flagged_pct.alias("highest"))
    histogram = grouped.agg(F.sum("weight").alias("count"))
    zero_rows = [(target, 0, 0, 0) for target in TARGETS]
    histogram = histogram.union(
        create_inline_table(predictions.sparkSession, zero_rows, histogram.schema)
    )

    predicted = col("highest") >= col("threshold_pct")
    actual = col("truth") == 1
    outcomes = {
        "tp": predicted & actual,
        "fp": predicted & ~actual,
        "fn": ~predicted & actual,
        "tn": ~predicted & ~actual,
    }
    counts = [
        F.sum(col("count") * condition.cast("int")).alias(name)
        for name, condition in outcomes.items()
    ]
    tp, fp, fn = col("tp"), col("fp"), col("fn")
    return (
        histogram.withColumn("threshold_pct", explode(lit(list(threshold_pcts))))
        .groupBy("target", "threshold_pct")
        .agg(*counts)
        .withColumns(
            {
                "precision": try_divide(tp, tp + fp),
                "recall": try_divide(tp, tp + fn),
                "f1": try_divide(2 * tp, 2 * tp + fp + fn),
            }
        )
    )
