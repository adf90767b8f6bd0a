"""Train and cross-validate the logistic regression classifiers."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, astuple, dataclass, replace
from functools import partial
from itertools import product
from statistics import fmean

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from threadtone.functions.labels import TARGETS, TRAINING_FOLDS
from threadtone.functions.rows import explode_rows
from threadtone.functions.text import MAX_N
from threadtone.operators.metrics import compute_auc_by_group, weighted_sum
from threadtone.operators.models import Classifier, TermModel
from threadtone.operators.ngrams import term_counts
from threadtone.operators.regression import (
    RegressionSpec,
    build_example_chunks,
    fit_regressions,
    predict_held_out_folds,
)
from threadtone.operators.vocabulary import (
    MAX_TERMS,
    MIN_DOC_COUNT,
    Vocabulary,
    select_top_terms,
)
from threadtone.runtime import (
    cached,
    run_concurrently,
    materialize,
    create_inline_table,
)

DEFAULT_SEED = 42


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters that, together with the training examples, fully determine a model.

    ``penalties`` are the candidate L2 regularization strengths for the standardized features.
    """

    seed: int = DEFAULT_SEED
    penalties: tuple[float, ...] = (1.0,)
    max_iterations: int = 10
    tolerance: float = 1e-6
    max_n: int = MAX_N
    min_doc_count: int = MIN_DOC_COUNT
    max_terms: int = MAX_TERMS

    def __post_init__(self):
        if not self.penalties or min(self.penalties) < 0:
            raise ValueError("Give at least one penalty, and no negative ones.")
        if not 1 <= self.max_terms <= MAX_TERMS:
            raise ValueError(f"max_terms must be between 1 and {MAX_TERMS}.")
        object.__setattr__(
            self, "penalties", tuple(sorted(set(map(float, self.penalties))))
        )


@dataclass(frozen=True)
class FitSpec:
    """Target, penalty, optional held-out fold and extra numeric features for one classifier."""

    target: str
    penalty: float
    spared_fold: int | None = None
    columns: tuple[str, ...] = ()


class Trainer:
    """Builds the vocabulary and feature vectors once, then fits any number of classifiers on them.

    ``examples`` come from :func:`threadtone.operators.examples.prepare_training_examples`. The
    vocabulary is built from the text of all examples, but only those in ``folds`` are vectorized,
    so labels from other folds cannot leak into a classifier.
    """

    def __init__(
        self,
        examples: DataFrame,
        settings: TrainingSettings = TrainingSettings(),
        targets: Sequence[str] = TARGETS,
        folds: Sequence[int] = TRAINING_FOLDS,
    ):
        self.spark = examples.sparkSession
        self.settings = settings
        self.targets = tuple(targets)
        self.folds = tuple(folds)

        counts = term_counts(examples, settings.max_n)
        terms = select_top_terms(counts, settings.min_doc_count, settings.max_terms)
        totals = examples.groupBy("fold").agg(
            F.count("*").alias("n_examples"),
            F.sum("weight").alias("n_rows"),
            weighted_sum(col("weight").cast("double")).alias("squared_weights"),
            *[weighted_sum(col(target)).alias(target) for target in targets],
        )
        self.vocabulary, self._fold_totals = run_concurrently(
            self.spark,
            partial(Vocabulary.from_table, terms, settings.max_n),
            totals.collect,
        )
        term_vector = self.vocabulary.vectors(col("cleaned")).alias("terms")
        train_examples = examples.where(col("fold").isin(*folds))
        self.vectors = materialize(
            train_examples.select("*", term_vector).drop("cleaned")
        )
        self.chunks = build_example_chunks(
            self.vectors, self.count(self.folds, "n_examples")
        )

    def count(self, folds: Sequence[int], column: str = "n_rows") -> int:
        """Sum a per-fold total over ``folds``: labeled rows by default, or a target's positives."""
        return sum(row[column] for row in self._fold_totals if row.fold in folds)

    def fit(self, specs: Mapping[str, FitSpec]) -> TermModel:
        """Fit one classifier per entry of ``specs`` concurrently and return them as a model."""
        plans = {name: self._plan(spec) for name, spec in specs.items()}
        regressions = {
            name: plan
            for name, plan in plans.items()
            if isinstance(plan, RegressionSpec)
        }
        n_examples = self.count(self.folds, "n_examples")
        fitted = fit_regressions(self.chunks, n_examples, list(regressions.values()))
        metadata = {
            "settings": asdict(self.settings),
            "folds": self.folds,
            "penalties": {name: spec.penalty for name, spec in specs.items()},
        }
        return TermModel(
            self.vocabulary, plans | dict(zip(regressions, fitted)), notes=metadata
        )

    def fit_targets(self, columns: tuple[str, ...] = ()) -> TermModel:
        """Fit one classifier per target. The settings must contain exactly one penalty."""
        (penalty,) = self.settings.penalties
        return self.fit(
            {target: FitSpec(target, penalty, None, columns) for target in self.targets}
        )

    def predict_spared(self, specs: Sequence[FitSpec]) -> DataFrame:
        """Return predictions on each spec's held-out ``fold``, with its ``target`` and ``penalty``.

        The classifier weights are never collected to the driver.
        """
        plans = dict(enumerate(map(self._plan, specs)))
        regressions = {
            n: plan for n, plan in plans.items() if isinstance(plan, RegressionSpec)
        }
        n_examples = self.count(self.folds, "n_examples")
        predictions = predict_held_out_folds(
            self.spark, self.chunks, n_examples, regressions
        )
        # Classifiers derived directly from the label counts are intercept-only.
        constant_rows = [
            {"number": n, "z": plan.intercept, "truth": col(specs[n].target)}
            for n, plan in plans.items()
            if n not in regressions
        ]
        if constant_rows:
            constant_predictions = self.vectors.select(
                "fold", "weight", explode_rows(constant_rows)
            )
            predictions = predictions.unionByName(constant_predictions)
        trials = create_inline_table(
            self.spark,
            [
                (n, spec.spared_fold, spec.target, spec.penalty)
                for n, spec in enumerate(specs)
            ],
            "number int, fold int, target string, penalty double",
        )
        joined = predictions.join(broadcast(trials), ["number", "fold"])
        return joined.select("fold", "weight", "target", "penalty", "z", "truth")

    def _plan(self, spec: FitSpec) -> Classifier | RegressionSpec:
        """Return the regression to fit, or a classifier if the label counts fully determine it."""
        folds = tuple(fold for fold in self.folds if fold != spec.spared_fold)
        n_rows = self.count(folds)
        n_positive = self.count(folds, spec.target)
        n_terms = len(self.vocabulary)
        if n_positive in (0, n_rows):
            return Classifier(math.inf if n_positive else -math.inf, np.zeros(n_terms))
        if not n_terms and not spec.columns:
            return _intercept_only_classifier(n_positive / n_rows)

        # Spark ML uses this variance denominator for weighted rows, versus n - 1 for repeated rows.
        # Scaling the penalty by their ratio makes the two objectives equivalent.
        divisor = n_rows - self.count(folds, "squared_weights") / n_rows
        return RegressionSpec(
            target=spec.target,
            folds=folds,
            columns=spec.columns,
            n_terms=n_terms,
            share=n_positive / n_rows,
            divisor=divisor,
            penalty=spec.penalty * divisor / (n_rows - 1),
            max_iterations=self.settings.max_iterations,
            tolerance=self.settings.tolerance,
        )


def _intercept_only_classifier(prior: float) -> Classifier:
    """Return the optimal intercept-only classifier, which always predicts probability ``prior``."""
    entropy = -prior * math.log(prior) - (1 - prior) * math.log1p(-prior)
    return Classifier(
        math.log(prior / (1 - prior)), np.zeros(0), objective_history=(entropy,)
    )


@dataclass(frozen=True)
class FoldScore:
    """A penalty's AUC on one fold, its mean AUC across folds, and whether it was selected."""

    target: str
    penalty: float
    fold: int
    n_rows: int
    auc: float | None
    mean_auc: float | None
    chosen: bool


@dataclass(frozen=True)
class CrossValidation:
    """Fold scores and out-of-fold predictions by ``target``, ``penalty`` and ``fold``."""

    scores: list[FoldScore]
    predictions: DataFrame

    @property
    def chosen_penalties(self) -> dict[str, float]:
        """The penalty with the highest mean ROC AUC per target. Ties go to the smaller penalty."""
        return {score.target: score.penalty for score in self.scores if score.chosen}

    def table(self) -> DataFrame:
        """Return a DataFrame with one row per fold score."""
        return create_inline_table(
            self.predictions.sparkSession,
            map(astuple, self.scores),
            "target string, penalty double, fold int, n_rows bigint, auc double, mean_auc double, "
            "chosen boolean",
        )


def _out_of_fold_predictions(trainer: Trainer, columns: tuple[str, ...]) -> DataFrame:
    """Predict each training example's log-odds using the classifiers that held out its fold."""
    trials = product(trainer.targets, trainer.settings.penalties, TRAINING_FOLDS)
    return trainer.predict_spared([FitSpec(*trial, columns) for trial in trials])


def cross_validate(trainer: Trainer, columns: tuple[str, ...] = ()) -> CrossValidation:
    """Run five-fold cross-validation on the training split for every target and penalty.

    All fold classifiers are fitted concurrently, then evaluated in a single pass.
    """
    predictions = _out_of_fold_predictions(trainer, columns)
    aucs = compute_auc_by_group(predictions, ["target", "penalty", "fold"])
    scores = []
    for target in trainer.targets:
        mean_aucs = {}
        for penalty in trainer.settings.penalties:
            fold_aucs = [aucs.get((target, penalty, fold)) for fold in TRAINING_FOLDS]
            valid_aucs = [auc for auc in fold_aucs if auc is not None]
            mean_aucs[penalty] = fmean(valid_aucs) if valid_aucs else None
        # Penalties are sorted ascending and max returns the first tie, so the smallest is selected.
        best_penalty, _ = max(
            mean_aucs.items(), key=lambda item: -1 if item[1] is None else item[1]
        )
        for (penalty, mean_auc), fold in product(mean_aucs.items(), TRAINING_FOLDS):
            auc, n_rows = aucs.get((target, penalty, fold)), trainer.count([fold])
            scores.append(
                FoldScore(
                    target,
                    penalty,
                    fold,
                    n_rows,
                    auc,
                    mean_auc,
                    penalty == best_penalty,
                )
            )
    return CrossValidation(scores, predictions)


def train(
    trainer: Trainer, columns: tuple[str, ...] = ()
) -> tuple[TermModel, CrossValidation]:
    """Cross-validate, then refit each target on the full training split with its best penalty.

    ``columns`` are numeric columns of the examples to use as features in addition to the terms.
    """
    validate = partial(cross_validate, trainer, columns)
    with cached(trainer.chunks):
        if len(trainer.settings.penalties) == 1:
            refit = partial(trainer.fit_targets, columns)
            validation, model = run_concurrently(trainer.spark, validate, refit)
        else:
            validation = validate()
            best_penalties = validation.chosen_penalties.items()
            model = trainer.fit(
                {t: FitSpec(t, penalty, None, columns) for t, penalty in best_penalties}
            )
    metadata = {
        **model.notes,
        "cross_validation": [asdict(score) for score in validation.scores],
    }
    return replace(model, notes=metadata), validation
