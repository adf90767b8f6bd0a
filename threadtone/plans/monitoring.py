"""Monitor saved models for quality against manual labels, drift and vocabulary coverage."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    expr,
    floor,
    greatest,
    least,
    lit,
    percentile_approx,
    try_divide,
    when,
)

from threadtone.functions.dates import utc_month
from threadtone.functions.labels import TARGETS
from threadtone.functions.logistic import flag, log_odds, probability, sigmoid
from threadtone.functions.rows import explode_rows
from threadtone.functions.text import normalize_text
from threadtone.operators.forum import Forum, filter_eligible_comments, score_bodies
from threadtone.operators.metrics import (
    confusion_by_threshold,
    compute_ranking_metrics,
    unpivot_predictions,
    weighted_mean,
)
from threadtone.operators.models import Model
from threadtone.operators.ngrams import distinct_term_count
from threadtone.plans.features import load_archive_examples
from threadtone.plans.scoring import load_scored_archive
from threadtone.runtime import create_inline_table
from threadtone.sources.model_store import load_all_models, load_latest_model
from threadtone.sources.tables import Archive

PERCENTILES = (5, 25, 50, 75, 95)
N_CALIBRATION_BINS = 10


def _score_labeled_examples(archive: Archive, model: Model) -> DataFrame:
    return model.score(load_archive_examples(archive), col("cleaned"))


def saved_model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's exact ROC AUC and log loss against the manual labels."""
    archive = Archive(spark, data_dir)
    model, prefixes = load_all_models(archive)
    model_targets = list(product(prefixes, TARGETS))
    group_cols = ["model_id", "target"]
    prediction_rows = explode_rows(
        {
            "model_id": lit(model_id).cast("long"),
            "target": target,
            "z": log_odds(prefixes[model_id] + target),
            "truth": col(target),
        }
        for model_id, target in model_targets
    )
    predictions = _score_labeled_examples(archive, model).select(
        "weight", prediction_rows
    )
    return (
        create_inline_table(spark, model_targets, "model_id bigint, target string")
        .join(compute_ranking_metrics(predictions, group_cols), group_cols, "left")
        .fillna({"n_rows": 0, "n_true": 0})
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest model's confusion counts, precision and recall at thresholds of 5-95%."""
    archive = Archive(spark, data_dir)
    predictions = unpivot_predictions(
        _score_labeled_examples(archive, load_latest_model(archive))
    )
    return confusion_by_threshold(predictions, range(5, 100, 5))


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean predicted probability with the observed label rate in ten equal-width bins."""
    archive = Archive(spark, data_dir)
    predictions = unpivot_predictions(
        _score_labeled_examples(archive, load_latest_model(archive))
    )
    p = sigmoid(col("z"))
    bin_index = least(floor(p * N_CALIBRATION_BINS), lit(N_CALIBRATION_BINS - 1)).cast(
        "int"
    )
    return predictions.groupBy("target", bin_index.alias("band")).agg(
        F.sum("weight").alias("n_rows"),
        weighted_mean(p).alias("mean_probability"),
        weighted_mean(col("truth")).alias("true_share"),
        weighted_mean((p - col("truth")) ** 2).alias("brier"),
    )


def corrected_monthly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct monthly sentiment shares for the latest model's error rates on the manual labels.

    The flagged share includes both true and false positives. The adjusted count method (Forman,
    2005) estimates the true share from ``recall`` and ``false_alarm_rate`` (false positive rate).
    The estimate is clipped to [0, 1], and is null unless recall exceeds the false positive rate.

    Both rates are measured on labeled candidates only, since the model has different error rates
    on the quotes and sarcasm excluded from the shares.
    """
    forum = load_scored_archive(spark, data_dir)
    flag_rows = explode_rows(
        {"target": t, "truth": col(t), "flagged": flag(t, forum.model.thresholds[t])}
        for t in TARGETS
    )
    labeled = filter_eligible_comments(load_archive_examples(Archive(spark, data_dir)))
    rates_by_target = (
        forum.with_copies(forum.model.score(labeled, col("cleaned")))
        .select((col("weight") * col("copies")).alias("weight"), flag_rows)
        .groupBy("target")
        .pivot("truth", [1, 0])
        .agg(weighted_mean(col("flagged")))
        .toDF("target", "recall", "false_alarm_rate")
    )
    false_positive_rate = col("false_alarm_rate")
    youden_j = col("recall") - false_positive_rate
    adjusted_share = try_divide(col("flagged_share") - false_positive_rate, youden_j)
    clipped_share = when(
        youden_j > 0, least(greatest(adjusted_share, lit(0.0)), lit(1.0))
    )
    share_rows = explode_rows(
        {"target": target, "flagged_share": col(target)} for target in TARGETS
    )
    return (
        forum.shares("month")
        .select("month", "n_comments", share_rows)
        .join(broadcast(rates_by_target), "target", "left")
        .withColumn("corrected_share", clipped_share)
    )


def compare_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flags that differ between each older saved model and the latest, by month."""
    archive = Archive(spark, data_dir)
    model, prefixes = load_all_models(archive)
    latest_id = max(prefixes)
    sum_exprs, comparisons = {}, []
    for (model_id, prefix), target in product(prefixes.items(), TARGETS):
        old_col = prefix + target
        new_col = prefixes[latest_id] + target
        threshold = model.thresholds[target]
        sum_exprs[old_col] = flag(old_col, threshold)
        sum_exprs[f"{old_col}_kept"] = flag(old_col, threshold) * flag(
            new_col, threshold
        )
        n_both = col(f"{old_col}_kept")
        comparisons.append(
            {
                "model_id": lit(model_id).cast("long"),
                "month": col("month"),
                "target": target,
                "n_comments": col("n_comments"),
                "n_gained": col(new_col) - n_both,
                "n_lost": col(old_col) - n_both,
                "n_both": n_both,
            }
        )
    forum = Forum(archive.texts(), archive.table("forum_submissions"))
    return (
        forum.tally(
            score_bodies(filter_eligible_comments(forum.comments), model),
            ["month"],
            sum_exprs,
        )
        .select(explode_rows(comparisons))
        .where(col("model_id") != latest_id)
        .withColumn("agreement", expr("(n_comments - n_gained - n_lost) / n_comments"))
    )


def vocabulary_coverage_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest saved model's monthly vocabulary coverage to show when to retrain.

    Terms are counted once per comment row; ``n_blind`` counts rows with no in-vocabulary terms.
    """
    archive = Archive(spark, data_dir)
    cleaned = col("cleaned")
    body = col("body")
    comments = (
        archive.texts()
        .where(body.isNotNull())
        .withColumn("cleaned", normalize_text(body))
    )
    n_terms = distinct_term_count(cleaned)
    return (
        load_latest_model(archive)
        .score(comments, cleaned)
        .select(
            utc_month(col("created_utc")).alias("month"),
            n_terms.alias("n_terms"),
            "n_known",
        )
        .groupBy("month")
        .agg(
            count("*").alias("n_comments"),
            F.sum("n_terms").alias("n_terms"),
            F.sum("n_known").alias("n_known"),
            try_divide(F.sum("n_known"), F.sum("n_terms")).alias("coverage"),
            count_if(col("n_known") == 0).alias("n_blind"),
        )
    )


def approx_probability_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly percentiles of predicted probabilities to detect drift the flags miss.

    Uses mergeable quantile sketches, with a rank error of at most 1/10,000 of the month's rows.
    """
    archive = Archive(spark, data_dir)
    fractions = [pct / 100 for pct in PERCENTILES]
    quantiles = [
        percentile_approx(probability(t), fractions, 10_000).alias(t) for t in TARGETS
    ]
    percentile_rows = explode_rows(
        {"target": target, "pct": pct, "probability": col(target)[position]}
        for target, (position, pct) in product(TARGETS, enumerate(PERCENTILES))
    )
    return (
        score_bodies(archive.texts(), load_latest_model(archive))
        .groupBy(utc_month(col("created_utc")).alias("month"))
        .agg(count("*").alias("n_comments"), *quantiles)
        .select("month", "n_comments", percentile_rows)
        .select("month", "target", "pct", "n_comments", "probability")
    )
