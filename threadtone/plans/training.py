"""Train, save, evaluate and apply the positive and negative sentiment classifiers."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exp, when

from threadtone.functions.labels import ALL_FOLDS, SUBJECTS, TARGETS, get_split_name
from threadtone.functions.logistic import probabilities, probability
from threadtone.functions.rows import explode_rows
from threadtone.operators.examples import (
    explode_by_weight,
    build_labeled_examples,
    prepare_training_examples,
)
from threadtone.operators.forum import score_bodies
from threadtone.operators.metrics import compute_ranking_metrics, unpivot_predictions
from threadtone.operators.models import TermModel
from threadtone.operators.training import DEFAULT_SEED, Trainer, TrainingSettings, train
from threadtone.plans.features import (
    load_archive_examples,
    load_archive_training_examples,
)
from threadtone.plans.scoring import load_scored_archive
from threadtone.runtime import materialize, new_run_folder, create_inline_table
from threadtone.sources.files import Files
from threadtone.sources.model_store import ModelFolder
from threadtone.sources.tables import Archive, store

INTERCEPT_TERM = "(intercept)"
UNTIL_CONVERGENCE = TrainingSettings(max_iterations=1000, tolerance=1e-12)


def train_and_save(
    labels: DataFrame,
    comments: DataFrame,
    folder: str,
    settings: TrainingSettings = TrainingSettings(),
    overwrite: bool = False,
) -> TermModel:
    """Cross-validate and fit both classifiers on half of the labels, and save them to ``folder``.

    ``settings`` provides the split seed and the regularization grid. Fails fast if the folder
    already exists, unless ``overwrite`` is set.
    """
    spark = comments.sparkSession
    Files(spark).refuse_existing(folder, overwrite)
    examples = prepare_training_examples(
        build_labeled_examples(labels, comments), settings.seed
    )
    model, _ = train(Trainer(examples, settings))
    ModelFolder(spark, folder).save(model, overwrite)
    return model


def score_from_folder(
    comments: DataFrame, folder: str, prefix: str = "p_"
) -> DataFrame:
    """Add both probabilities to the comments that have a body, using only the saved model."""
    scored = score_bodies(comments, ModelFolder(comments.sparkSession, folder).load())
    return scored.select(*comments.columns, *probabilities(prefix))


def evaluate_by_split(scored_examples: DataFrame) -> DataFrame:
    """Compute row counts, ROC AUC and log loss per ``target`` and split (``half``)."""
    predictions = unpivot_predictions(
        scored_examples, get_split_name(col("fold")).alias("half")
    )
    return compute_ranking_metrics(predictions, ["target", "half"])


def _load_training_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    archive = Archive(spark, data_dir)
    return archive.table("comment_labels"), archive.table("forum_comments")


def _coefficients(spark: SparkSession, model: TermModel) -> DataFrame:
    """Return ``target``, ``term`` and ``weight`` rows, with each intercept as a separate term."""
    classifiers = model.classifiers
    term_weights = model.weight_table(spark).select(
        explode_rows(
            {"target": t, "term": col("term"), "weight": col(t)} for t in classifiers
        )
    )
    intercepts = [(t, INTERCEPT_TERM, classifiers[t].intercept) for t in classifiers]
    return term_weights.union(
        create_inline_table(spark, intercepts, term_weights.schema)
    )


def train_sentiment_models(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: TrainingSettings = TrainingSettings(),
    overwrite: bool = False,
) -> DataFrame:
    """Train, cross-validate and save both classifiers; return their weights per term."""
    folder = output or new_run_folder(spark, "model")
    model = train_and_save(
        *_load_training_inputs(spark, data_dir), folder, settings, overwrite
    )
    return _coefficients(spark, model)


def train_and_score_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save both classifiers, then score every candidate and write the predictions."""
    folder = output or new_run_folder(spark, "train-and-score")
    model = train_and_save(*_load_training_inputs(spark, data_dir), f"{folder}/model")
    forum = load_scored_archive(spark, data_dir, model)
    columns = ["id", "submission_id", *probabilities(), "pos", "neg"]
    return store(forum.pair(forum.flagged()).select(columns), f"{folder}/flags")


def reload_models_and_score(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each comment body with both the newly trained model and its reloaded copy."""
    folder = output or new_run_folder(spark, "model")
    model = train_and_save(*_load_training_inputs(spark, data_dir), folder)
    scored = score_bodies(Archive(spark, data_dir).texts(), model)
    fresh_scores = scored.select("id", "retrieved_on", "body", *probabilities("fresh_"))
    return score_from_folder(fresh_scores, folder, "loaded_").drop("body")


def heldout_evaluation(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Return each labeled row's probabilities along with the ROC AUC of its split.

    The classifiers are cross-validated and fitted on the training split only. Per-split AUCs are
    written to the table ``<output>/metrics``, and per-fold AUCs to ``<output>/folds``.
    """
    folder = output or new_run_folder(spark, "evaluation")
    Files(spark).refuse_existing(folder)
    examples = load_archive_training_examples(
        Archive(spark, data_dir), seed=settings.seed
    )
    model, validation = train(Trainer(examples, settings))
    store(validation.table(), f"{folder}/folds")
    scored = materialize(model.score(examples, col("cleaned")).drop("cleaned"))
    metrics = store(evaluate_by_split(scored), f"{folder}/metrics")
    aucs = [
        F.max(when(col("target") == t, col("auc"))).alias(f"auc_{t}") for t in TARGETS
    ]
    auc_by_split = metrics.groupBy("half").agg(*aucs)
    return (
        explode_by_weight(scored)
        .withColumn("half", get_split_name(col("fold")))
        .join(broadcast(auc_by_split), "half")
        .select(
            "id", *TARGETS, "half", *probabilities(), "auc_positive", "auc_negative"
        )
    )


def all_subject_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save both classifiers for all three subjects; score the labeled rows with them."""
    target_columns = [
        f"{subject}_{target}" for subject in SUBJECTS for target in TARGETS
    ]
    labeled = load_archive_examples(Archive(spark, data_dir), SUBJECTS)
    examples = prepare_training_examples(labeled, DEFAULT_SEED, *target_columns)
    model, _ = train(Trainer(examples, targets=target_columns))
    ModelFolder(spark, output or new_run_folder(spark, "model")).save(model)
    subject_rows = explode_rows(
        {
            "subject": subject,
            **{target: col(f"{subject}_{target}") for target in TARGETS},
            "half": get_split_name(col("fold")),
            **{f"p_{target}": probability(f"{subject}_{target}") for target in TARGETS},
        }
        for subject in SUBJECTS
    )
    scored = model.score(examples, col("cleaned")).drop("cleaned")
    return explode_by_weight(scored).select("id", subject_rows)


def logistic_fit_to_convergence(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit both classifiers to convergence on all labels, save them and return odds ratios.

    A single-class target has no optimum and produces no rows; otherwise the optimum is unique.
    """
    examples = load_archive_training_examples(Archive(spark, data_dir))
    model = Trainer(examples, UNTIL_CONVERGENCE, folds=ALL_FOLDS).fit_targets()
    ModelFolder(spark, output or new_run_folder(spark, "model")).save(model)
    fitted_targets = [
        name for name, c in model.classifiers.items() if math.isfinite(c.intercept)
    ]
    return (
        _coefficients(spark, model)
        .where(col("target").isin(fitted_targets))
        .select("target", "term", exp("weight").alias("odds_ratio"))
    )


def training_loss_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-iteration training objective on all labels, for tuning ``max_iterations``.

    The last value is forward-filled after an early stop. A single-class target produces no rows.
    """
    trainer = Trainer(
        load_archive_training_examples(Archive(spark, data_dir)), folds=ALL_FOLDS
    )
    rows = [
        (target, iteration, history[0], history[min(iteration, len(history) - 1)])
        for target, classifier in trainer.fit_targets().classifiers.items()
        if (history := classifier.objective_history)
        for iteration in range(trainer.settings.max_iterations + 1)
    ]
    schema = "target string, iteration int, start_objective double, objective double"
    return create_inline_table(spark, rows, schema)
