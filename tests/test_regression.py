"""Tests that batched logistic regression fits match individual Spark ML fits."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import col

from threadtone.operators import regression
from threadtone.operators.regression import (
    RegressionSpec,
    build_example_chunks,
    fit_regressions,
)

N_TERMS = 40


def make_synthetic_examples():
    """Generate weighted examples with some empty vectors, an unused term and a constant column."""
    rng, rows = np.random.default_rng(7), []
    for n in range(300):
        term_ids = np.flatnonzero(
            rng.random(N_TERMS - 1) < [0, 0.1, 0.9][n % 3]
        ).tolist()
        score = float(rng.normal(100, 3))
        label = int((0 in term_ids) + (score - 100) / 3 + rng.normal() > 1)
        vector = Vectors.sparse(N_TERMS, term_ids, [1.0] * len(term_ids))
        rows.append((vector, n % 4, 1 + n % 5, label, score, 0.1))
    return rows


def test_distributed_fit_matches_spark_ml_coefficients(spark, monkeypatch):
    monkeypatch.setattr(regression, "MIN_EXAMPLES_PER_TASK", 100)
    monkeypatch.setattr(regression, "CHUNK_BYTES", 3000)
    monkeypatch.setattr(regression, "WEIGHTS_PER_TASK", 2 * N_TERMS)
    monkeypatch.setattr(regression, "WEIGHTS_AT_ONCE", 3 * N_TERMS)
    monkeypatch.setattr(regression, "PASSES_PER_CHECKPOINT", 4)
    rows = make_synthetic_examples()
    column_names = ["terms", "fold", "weight", "truth", "score", "constant"]
    examples_df = spark.createDataFrame(rows, column_names)
    specs = []
    for folds, columns, penalty in [
        ((0, 1, 2, 3), (), 1.0),
        ((0, 1, 3), ("score", "constant"), 0.01),
        ((1, 2), ("score",), 10.0),
        ((0, 2, 3), (), 0.0),
    ]:
        weights, labels = np.array([row[2:4] for row in rows if row[1] in folds]).T
        positive_rate = weights @ labels / weights.sum()
        variance_denom = weights.sum() - weights @ weights / weights.sum()
        specs += [
            RegressionSpec(
                "truth",
                folds,
                columns,
                N_TERMS,
                positive_rate,
                variance_denom,
                penalty,
                10,
                1e-6,
            )
        ]

    models = fit_regressions(
        build_example_chunks(examples_df, len(rows)), len(rows), specs
    )
    for spec, model in zip(specs, models, strict=True):
        assembler = VectorAssembler(
            inputCols=["terms", *spec.columns], outputCol="features"
        )
        reference = LogisticRegression(
            labelCol="truth", weightCol="weight", regParam=spec.penalty, maxIter=10
        ).fit(assembler.transform(examples_df.where(col("fold").isin(*spec.folds))))
        weights = [*model.weights, *model.column_weights.values(), model.intercept]
        assert model.objective_history == pytest.approx(
            reference.summary.objectiveHistory, abs=1e-10
        )
        assert weights == pytest.approx(
            [*reference.coefficients.toArray(), reference.intercept], abs=1e-8
        )
