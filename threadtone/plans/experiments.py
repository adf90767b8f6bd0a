"""Classifier experiments: regularization, features, thresholds and out-of-time validation.

All variants share the same split, and the test set is used only for evaluation.
"""

import math
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log1p, signum

from threadtone.functions.comments import without_kind
from threadtone.functions.dates import utc_month
from threadtone.functions.labels import ALL_FOLDS, TARGETS, TEST_FOLD
from threadtone.functions.logistic import probabilities
from threadtone.functions.text import MAX_N
from threadtone.operators.examples import explode_by_weight, prepare_training_examples
from threadtone.operators.joins import skew_join
from threadtone.operators.metrics import (
    compute_auc_by_group,
    confusion_by_threshold,
    compute_ranking_metrics,
    unpivot_predictions,
    weighted_sum,
)
from threadtone.operators.models import TermModel
from threadtone.operators.training import Trainer, TrainingSettings, train
from threadtone.operators.versions import latest_versions
from threadtone.plans.features import (
    load_archive_examples,
    load_archive_training_examples,
)
from threadtone.runtime import (
    cached,
    run_concurrently,
    materialize,
    new_run_folder,
    create_inline_table,
)
from threadtone.sources.files import Files
from threadtone.sources.model_store import ModelFolder
from threadtone.sources.tables import Archive, store

PENALTY_GRID = (0.01, 0.1, 1.0, 10.0)
VALIDATION_START = datetime(2017, 7, 1, tzinfo=UTC)
FEATURE_SETS = {
    "terms": (),
    "with_comment_score": ("comment_score",),
    "with_submission_score": ("submission_score",),
    "with_both": ("comment_score", "submission_score"),
}


def _score_test_set(examples: DataFrame, model: TermModel) -> DataFrame:
    return model.score(examples.where(col("fold") == TEST_FOLD), col("cleaned"))


def _evaluate_variant(
    examples: DataFrame,
    trainer: Trainer,
    folds_path: str,
    extra_features: tuple[str, ...] = (),
) -> dict[str, float | None]:
    """Train one variant, write its per-fold metrics, and return the test AUC for each target."""
    model, validation = train(trainer, extra_features)
    store(validation.table(), folds_path)
    aucs = compute_auc_by_group(
        unpivot_predictions(_score_test_set(examples, model)), ["target"]
    )
    return {target: aucs.get((target,)) for target in TARGETS}


def penalty_grid_search(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Select each classifier's penalty by cross-validation, then refit and save the best models."""
    examples = load_archive_training_examples(Archive(spark, data_dir))
    model, validation = train(
        Trainer(examples, TrainingSettings(penalties=PENALTY_GRID))
    )
    ModelFolder(spark, output or new_run_folder(spark, "model")).save(model)
    return validation.table()


def ngram_order_comparison(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Compare test AUC and vocabulary size as bigrams and trigrams are added.

    Each variant is cross-validated; its per-fold AUCs are written to ``<output>/folds``.
    """
    folder = output or new_run_folder(spark, "ngram-orders")
    Files(spark).refuse_existing(folder)
    examples = load_archive_training_examples(
        Archive(spark, data_dir), seed=settings.seed
    )

    def evaluate(max_n: int) -> list[tuple]:
        trainer = Trainer(examples, replace(settings, max_n=max_n))
        aucs = _evaluate_variant(examples, trainer, f"{folder}/folds/max_n={max_n}")
        sizes = len(trainer.vocabulary), trainer.count([TEST_FOLD])
        return [(target, max_n, *sizes, aucs[target]) for target in TARGETS]

    results = run_concurrently(
        spark, *[partial(evaluate, n) for n in range(1, MAX_N + 1)]
    )
    return create_inline_table(
        spark,
        [row for rows in results for row in rows],
        "target string, max_n int, vocabulary_size int, n_test bigint, auc double",
    )


def _score_features(score: Column, name: str) -> list[Column]:
    """Return the signed log of a heavy-tailed score (0 if null) and a 0/1 missing indicator."""
    signed_log = signum(score) * log1p(F.abs(score.cast("double")))
    is_missing = score.isNull().cast("int")
    return [coalesce(signed_log, lit(0.0)).alias(name), is_missing.alias(f"no_{name}")]


def _examples_with_scores(archive: Archive, seed: int) -> DataFrame:
    submissions = archive.table("forum_submissions").select(
        "id", "score", "retrieved_on"
    )
    latest_scores = latest_versions(submissions).selectExpr(
        "id AS thread", "score AS thread_score"
    )
    join_key = without_kind(col("link_id")).alias("thread")
    examples = load_archive_examples(archive).select("*", join_key)
    thread_keys = archive.table("forum_comments").select(join_key)
    return prepare_training_examples(
        skew_join(examples, latest_scores, "thread", "left", left_keys=thread_keys),
        seed,
        *_score_features(col("score"), "comment_score"),
        *_score_features(col("thread_score"), "submission_score"),
    )


def _count_complete_rows(examples: DataFrame) -> dict[str, int]:
    """Count the labeled rows with no missing scores for each feature set."""
    counts = [
        weighted_sum(math.prod(1 - col(f"no_{score}") for score in scores)).alias(
            feature_set
        )
        for feature_set, scores in FEATURE_SETS.items()
    ]
    return examples.agg(*counts).fillna(0).first().asDict()


def score_feature_gain(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Measure the test AUC gain from adding comment and submission vote scores as features.

    Rows with missing scores are included; ``n_complete`` counts those with none missing. Each
    variant is cross-validated; its per-fold AUCs are written to ``<output>/folds``.
    """
    folder = output or new_run_folder(spark, "score-features")
    Files(spark).refuse_existing(folder)
    examples = _examples_with_scores(Archive(spark, data_dir), settings.seed)
    trainer = Trainer(examples, settings)

    def evaluate(feature_set: str) -> dict[str, float | None]:
        scores = FEATURE_SETS[feature_set]
        path = f"{folder}/folds/feature_set={feature_set}"
        return _evaluate_variant(
            examples, trainer, path, (*scores, *[f"no_{s}" for s in scores])
        )

    with cached(trainer.chunks):
        results = run_concurrently(
            spark, *[partial(evaluate, name) for name in FEATURE_SETS]
        )
    aucs = dict(zip(FEATURE_SETS, results))
    n_complete = _count_complete_rows(examples)
    rows = []
    for target, feature_set in product(TARGETS, FEATURE_SETS):
        auc = aucs[feature_set][target]
        gain = None if auc is None else auc - aucs["terms"][target]
        sizes = trainer.count(ALL_FOLDS), n_complete[feature_set]
        rows.append((target, feature_set, *sizes, auc, gain))
    return create_inline_table(
        spark,
        rows,
        "target string, feature_set string, n_rows bigint, n_complete bigint, auc double, "
        "gain double",
    )


def _f1_by_threshold(predictions: DataFrame) -> dict[str, dict[int, float]]:
    """Return each target's F1 by ascending threshold percentage; 0 without true positives."""
    curves = {target: {} for target in TARGETS}
    for row in sorted(confusion_by_threshold(predictions, range(1, 100)).collect()):
        curves[row.target][row.threshold_pct] = row.f1 or 0.0
    return curves


def tune_flag_thresholds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tune flag thresholds on out-of-fold F1, save them with the model, and compare to defaults.

    Thresholds are whole percentages, and ties go to the lower threshold.
    """
    examples = load_archive_training_examples(Archive(spark, data_dir))
    model, validation = train(Trainer(examples))
    held_out = unpivot_predictions(_score_test_set(examples, model))
    cv_f1, test_f1 = run_concurrently(
        spark,
        partial(_f1_by_threshold, validation.predictions),
        partial(_f1_by_threshold, held_out),
    )
    rows, thresholds = [], {}
    for target in TARGETS:
        default_pct = round(model.thresholds[target] * 100)
        tuned_pct = max(cv_f1[target], key=cv_f1[target].get)
        thresholds[target] = tuned_pct / 100
        f1_scores = [
            f1[target][pct]
            for f1 in (cv_f1, test_f1)
            for pct in (default_pct, tuned_pct)
        ]
        rows.append((target, default_pct, tuned_pct, *f1_scores))
    tuned_model = replace(model, thresholds=thresholds)
    ModelFolder(spark, output or new_run_folder(spark, "model")).save(tuned_model)
    return create_inline_table(
        spark,
        rows,
        "target string, default_pct int, tuned_pct int, cv_f1_default double, "
        "cv_f1_tuned double, test_f1_default double, test_f1_tuned double",
    )


def forward_in_time_validation(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start: datetime = VALIDATION_START,
) -> DataFrame:
    """Score labeled rows from ``start`` onward with models and a vocabulary fit on earlier rows.

    The time series assumes that old labels generalize to new comments. To check this, the AUC per
    model and validation month is written as a table.
    """
    examples = load_archive_training_examples(Archive(spark, data_dir), "created_utc")
    is_held_out = col("created_utc") >= int(start.timestamp())
    model = Trainer(examples.where(~is_held_out), folds=ALL_FOLDS).fit_targets()
    held_out = examples.where(is_held_out).withColumn(
        "month", utc_month(col("created_utc"))
    )
    scored = materialize(model.score(held_out, col("cleaned")).drop("cleaned"))
    metrics = compute_ranking_metrics(
        unpivot_predictions(scored, "month"), ["target", "month"]
    )
    store(metrics, output or new_run_folder(spark, "metrics"))
    return explode_by_weight(scored).select("id", "month", *TARGETS, *probabilities())
