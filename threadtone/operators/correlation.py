"""Exact correlation between a numeric score and a binary flag, computed from aggregated counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, sqrt, try_divide, when

from threadtone.operators.ranking import count_concordant_pairs
from threadtone.runtime import materialize


def flag_correlations(score_counts: DataFrame, group_cols: list[str]) -> DataFrame:
    """Compute Pearson and Spearman correlations of a score and a 0/1 flag, for a few groups.

    ``score_counts`` counts the flagged (``n_true``) and unflagged (``n_false``) rows per group and
    ``score``. That is sufficient: with a 0/1 flag, both measures are the difference in mean score
    (or mean rank) between flagged and unflagged rows, scaled by the standard deviations of flag and
    score.
    """
    n_true = col("n_true")
    n_false = col("n_false")
    n = n_true + n_false
    exact_score = col("score").cast("decimal(19, 0)")
    terms = {
        "n_levels": lit(1),
        "cubed_ties": n**3,
        "true_sum": n_true * exact_score,
        "false_sum": n_false * exact_score,
    }
    score_counts = materialize(score_counts.withColumns(terms))
    mean = F.sum(n * exact_score).cast("double") / F.sum(n)
    group_means = score_counts.groupBy(group_cols).agg(mean.alias("mean"))
    squared_deviations = n * (col("score") - col("mean")) ** 2
    centered = score_counts.join(broadcast(group_means), group_cols).withColumn(
        "squares", squared_deviations
    )

    mean_flagged = try_divide(col("true_sum").cast("double"), n_true)
    mean_unflagged = try_divide(col("false_sum").cast("double"), n_false)
    n_pairs = n_true.cast("double") * n_false
    mean_rank_diff = n * (try_divide("wins", n_pairs) - 0.5)

    def correlation(mean_diff: Column, sum_of_squares: Column) -> Column:
        stddev_ratio = sqrt(try_divide(n_pairs / n, sum_of_squares))
        return when(col("n_levels") > 1, mean_diff * stddev_ratio)

    return count_concordant_pairs(centered.drop("mean"), group_cols, "score").select(
        *group_cols,
        n.alias("n_comments"),
        correlation(mean_flagged - mean_unflagged, col("squares")).alias("pearson"),
        correlation(mean_rank_diff, (n**3 - col("cubed_ties")) / 12).alias("spearman"),
        mean_flagged.alias("mean_flagged"),
        mean_unflagged.alias("mean_unflagged"),
    )
