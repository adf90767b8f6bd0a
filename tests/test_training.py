"""Test training against brute-force results and held-out accuracy; it has no exact SQL reference."""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise, product

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql.functions import col

from tests.archives import comment, label, write_archive
from tests.support import (
    CLUSTER_SCALE_CONF,
    assert_same_rows,
    brute_force_auc,
    run_sql,
    settings,
)
from threadtone.functions.labels import SUBJECTS, TARGETS, TEST_FOLD, assign_fold
from threadtone.functions.logistic import DEFAULT_THRESHOLDS, FLAG_COLUMNS
from threadtone.operators.training import (
    DEFAULT_SEED,
    FitSpec,
    Trainer,
    TrainingSettings,
    cross_validate,
)
from threadtone.plans import experiments, features, features_sql, scoring_sql, training
from threadtone.sources.model_store import ModelFolder
from threadtone.sources.tables import Archive


@dataclass
class LabeledMatrix:
    """Dense binary feature matrix of an archive's labeled rows, built from the reference SQL."""

    archive: str

    @cached_property
    def rows(self):
        return run_sql(self.archive, features_sql.TRAINING_VECTORS).to_pandas()

    @cached_property
    def terms(self):
        vocabulary = run_sql(self.archive, features_sql.LABELED_VOCABULARY)
        return vocabulary.sort_by("term_index")["term"].to_pylist() + [
            training.INTERCEPT_TERM
        ]

    @cached_property
    def matrix(self):
        matrix = np.zeros((len(self.rows), len(self.terms)))
        for row, indices in zip(matrix, self.rows["indices"]):
            row[[*indices, -1]] = 1
        return matrix

    def log_odds(self, classifier):
        return self.matrix @ np.append(classifier.weights, classifier.intercept)

    def optimum(self, target):
        """Minimize the training objective with Newton's method; return the weights and minimum."""
        x, y = self.matrix, self.rows[target].to_numpy()
        variances = x.var(axis=0, ddof=1)
        weights = np.zeros(len(self.terms))
        for _ in range(12):
            p = 1 / (1 + np.exp(-x @ weights))
            hessian = (x.T * p * (1 - p)) @ x / len(x) + np.diag(variances)
            weights -= np.linalg.solve(
                hessian, x.T @ (p - y) / len(x) + variances * weights
            )
        loss = np.logaddexp(0, x @ weights * (1 - 2 * y)).mean()
        return weights, loss + variances @ weights**2 / 2


@pytest.fixture(scope="module")
def sample(sample_archive):
    return LabeledMatrix(sample_archive)


@pytest.fixture(scope="module")
def awkward(awkward_archive):
    return LabeledMatrix(awkward_archive)


@pytest.fixture(params=["sample", "awkward"])
def labeled(request):
    return request.getfixturevalue(request.param)


def table(df):
    return df.toArrow().to_pandas()


def assert_five_fold_aucs(output_path, n_models, *group_cols):
    folds = pd.read_parquet(f"{output_path}/folds").groupby(
        ["target", *group_cols], observed=True
    )
    assert folds.auc.count().tolist() == [5] * n_models


def assert_same_values(actual, expected, columns):
    assert_same_rows(actual[columns].values.tolist(), expected[columns].values.tolist())


def f1(y_pred, y_true):
    return 2 * (y_pred & y_true).sum() / (y_pred.sum() + y_true.sum())


def test_training_matches_spark_ml_pipeline_on_repeated_rows(spark, sample, tmp_path):
    result = table(
        training.train_sentiment_models(spark, sample.archive, f"{tmp_path}/model")
    )
    assert len(result) == len(TARGETS) * len(sample.terms)

    labeled_df = features.labeled_comments(spark, sample.archive)
    vectorizer = CountVectorizer(
        inputCol="terms", outputCol="features", minDF=10, binary=True
    )
    vectorizer = vectorizer.fit(labeled_df)
    train_df = vectorizer.transform(labeled_df).where(
        assign_fold(col("id"), DEFAULT_SEED) != TEST_FOLD
    )
    for target in TARGETS:
        reference = LogisticRegression(labelCol=target, regParam=1.0, maxIter=10).fit(
            train_df
        )
        expected = dict(zip(vectorizer.vocabulary, reference.coefficients))
        expected[training.INTERCEPT_TERM] = reference.intercept
        weights = result[result.target == target].set_index("term").weight
        assert weights.to_dict() == pytest.approx(expected, abs=1e-5)
        assert (
            brute_force_auc(sample.matrix @ weights[sample.terms], sample.rows[target])
            >= 0.75
        )

    folds = ModelFolder(spark, f"{tmp_path}/model").load().notes["cross_validation"]
    assert [(fold["target"], fold["fold"]) for fold in folds] == list(
        product(TARGETS, range(5))
    )
    with pytest.raises(FileExistsError):
        training.train_sentiment_models(spark, sample.archive, f"{tmp_path}/model")


def test_fit_converges_to_optimum(spark, labeled):
    result = table(training.logistic_fit_to_convergence(spark, labeled.archive))
    for target in TARGETS:
        expected = dict(zip(labeled.terms, np.exp(labeled.optimum(target)[0])))
        odds_ratios = result[result.target == target].set_index("term").odds_ratio
        assert odds_ratios.to_dict() == pytest.approx(expected, rel=1e-6)


def test_loss_decreases_from_label_entropy_to_minimum(spark, labeled):
    result = table(training.training_loss_history(spark, labeled.archive)).sort_values(
        "iteration"
    )
    for target in TARGETS:
        history, base_rate = (
            result[result.target == target],
            labeled.rows[target].mean(),
        )
        entropy = -base_rate * math.log(base_rate) - (1 - base_rate) * math.log(
            1 - base_rate
        )
        _, minimum = labeled.optimum(target)
        assert history.iteration.tolist() == list(range(11))
        assert history.start_objective.to_numpy() == pytest.approx(entropy)
        assert history.objective.iloc[0] == pytest.approx(entropy)
        assert all(
            current <= previous for previous, current in pairwise(history.objective)
        )
        assert minimum - 1e-12 <= history.objective.iloc[-1] <= 1.05 * minimum


def test_heldout_labels_do_not_leak_into_training(spark, awkward):
    examples_df = features.load_archive_training_examples(
        Archive(spark, awkward.archive)
    )
    in_test = (col("fold") == TEST_FOLD).cast("int")
    flipped_df = examples_df.withColumns(
        {t: col(t).bitwiseXOR(in_test) for t in TARGETS}
    )
    expected, actual = (
        Trainer(df).fit_targets().classifiers for df in (examples_df, flipped_df)
    )
    for target in TARGETS:
        assert actual[target].weights == pytest.approx(
            expected[target].weights, abs=1e-12
        )


def test_cross_validation_excludes_validation_fold_from_training(spark, sample):
    examples_df = features.load_archive_training_examples(
        Archive(spark, sample.archive)
    )
    scores = cross_validate(Trainer(examples_df, targets=["negative"])).scores
    split = table(features.train_test_split(spark, sample.archive))
    in_fold = sample.rows.id.isin(split[split.fold == 3].id)
    fold_model = Trainer(examples_df, folds=[0, 1, 2, 4]).fit(
        {"negative": FitSpec("negative", 1.0)}
    )
    z = sample.log_odds(fold_model.classifiers["negative"]).round(12)
    auc = brute_force_auc(z[in_fold], sample.rows.negative[in_fold])
    assert (scores[3].n_rows, scores[3].auc) == (in_fold.sum(), pytest.approx(auc))


def test_fold_predictions_match_scores_of_collected_classifiers(spark, monkeypatch):
    monkeypatch.setattr("threadtone.operators.regression.WEIGHTS_AT_ONCE", 15)
    # Only fold 0 contains positive rows, so holding it out leaves a single class to train on.
    texts = ["good", "bad", "good bad", ""]
    rows = [
        (texts[n % 4], 1 + n % 3, n % 5, int(n % 10 == 0), int(n % 7 < 3), n % 7 / 2)
        for n in range(60)
    ]
    schema = "cleaned string, weight bigint, fold int, positive int, negative int, votes double"
    trainer = Trainer(
        spark.createDataFrame(rows, schema), TrainingSettings(max_iterations=2)
    )
    fit_specs = {
        f"{t}{k}": FitSpec(t, 1.0, k, ("votes",)) for t, k in product(TARGETS, range(5))
    }
    scored = (
        trainer.fit(fit_specs).score_vectors(trainer.vectors, col("terms")).collect()
    )
    expected = [
        (row.fold, row.weight, target, 1.0, row[f"z_{target}{row.fold}"], row[target])
        for row, target in product(scored, TARGETS)
    ]
    predictions = cross_validate(trainer, ("votes",)).predictions.collect()
    assert sorted(map(tuple, predictions)) == sorted(expected)
    assert sum(row.z == -math.inf for row in predictions) == 12


def test_split_covers_every_labeled_id(spark, labeled):
    split = table(features.train_test_split(spark, labeled.archive)).set_index("id")
    assert split.n_rows.to_dict() == labeled.rows.id.value_counts().to_dict()
    assert split.fold.isna().equals(split.half == "test")
    assert (split.half == "train").mean() == pytest.approx(
        0.5, abs=2 / math.sqrt(len(split))
    )


def test_heldout_auc_matches_returned_predictions(spark, sample, tmp_path):
    result = table(
        training.heldout_evaluation(spark, sample.archive, f"{tmp_path}/run")
    )
    assert_same_values(result, sample.rows, ["id", *TARGETS])
    assert_five_fold_aucs(f"{tmp_path}/run", 2)
    metrics = pd.read_parquet(f"{tmp_path}/run/metrics").set_index(["half", "target"])
    for (split, rows), target in product(result.groupby("half"), TARGETS):
        auc = brute_force_auc(rows[f"p_{target}"], rows[target])
        assert auc >= 0.65
        assert rows[f"auc_{target}"].to_numpy() == pytest.approx(auc)
        assert metrics.auc[split, target] == pytest.approx(auc)
        assert metrics.n_rows[split, target] == len(rows)


def test_newly_trained_models_score_every_candidate(spark, awkward, tmp_path):
    with settings(spark, CLUSTER_SCALE_CONF):
        result = table(
            training.train_and_score_archive(spark, awkward.archive, str(tmp_path))
        )
    model = ModelFolder(spark, f"{tmp_path}/model").load()
    expected = run_sql(awkward.archive, features_sql.CANDIDATE_VECTORS).to_pandas()
    for target, classifier in model.classifiers.items():
        sums = np.array(
            [classifier.weights[indices].sum() for indices in expected["indices"]]
        )
        expected[f"p_{target}"] = p = 1 / (1 + np.exp(-classifier.intercept - sums))
        expected[FLAG_COLUMNS[target]] = (p > DEFAULT_THRESHOLDS[target]).astype(int)
    assert_same_values(result, expected, list(result.columns))


def test_reloaded_models_reproduce_original_scores(spark, awkward):
    result = table(training.reload_models_and_score(spark, awkward.archive))
    expected = run_sql(awkward.archive, scoring_sql.COMMENT_PROBABILITIES).to_pandas()
    assert_same_values(result, expected, ["id", "retrieved_on"])
    for target in TARGETS:
        assert result[f"fresh_{target}"].nunique() > 1
        assert result[f"loaded_{target}"].equals(result[f"fresh_{target}"])


def test_all_six_subject_models_meet_minimum_test_auc(spark, data_root, tmp_path):
    result = table(
        training.all_subject_models(spark, f"{data_root}/sf0.1", f"{tmp_path}/model")
    )
    saved_model = ModelFolder(spark, f"{tmp_path}/model").load()
    for subject, target in product(SUBJECTS, TARGETS):
        rows = result[(result.subject == subject) & (result.half == "test")]
        assert brute_force_auc(rows[f"p_{target}"], rows[target]) >= 0.7
        assert f"{subject}_{target}" in saved_model.classifiers


def test_grid_search_saves_best_penalty(spark, sample, tmp_path):
    result = table(
        experiments.penalty_grid_search(spark, sample.archive, f"{tmp_path}/model")
    )
    saved_model = ModelFolder(spark, f"{tmp_path}/model").load()
    assert (
        len(result.drop_duplicates(["target", "penalty", "fold"])) == len(result) == 40
    )
    for target, rows in result.groupby("target"):
        mean_aucs = rows.groupby("penalty").auc.mean()
        assert rows.mean_auc.tolist() == pytest.approx(mean_aucs[rows.penalty].tolist())
        assert rows.chosen.equals(rows.penalty == mean_aucs.idxmax())
        assert saved_model.notes["penalties"][target] == mean_aucs.idxmax()
        assert mean_aucs.max() >= 0.6


def test_longer_ngrams_increase_vocabulary_size(spark, sample, tmp_path):
    result = table(
        experiments.ngram_order_comparison(spark, sample.archive, f"{tmp_path}/run")
    )
    assert_five_fold_aucs(f"{tmp_path}/run", 6, "max_n")
    unigram_vocab_size, bigram_vocab_size, trigram_vocab_size = result.groupby(
        "max_n"
    ).vocabulary_size.max()
    assert (
        unigram_vocab_size
        < bigram_vocab_size
        < trigram_vocab_size
        == len(sample.terms) - 1
    )
    assert (len(result), result.n_test.nunique()) == (6, 1)
    assert result.auc.min() >= 0.65


def test_predictive_vote_score_improves_auc(spark, tmp_path):
    comments = [comment(f"c{n}", score=[50, -5, None][n % 3]) for n in range(90)]
    labels = [label(f"c{n}", ["1", "-1", "0"][n % 3]) for n in range(90)] * 2
    archive = write_archive(tmp_path, forum_comments=comments, comment_labels=labels)
    expected = {
        "terms": (180, 180, 0.5, 0.0),
        "with_comment_score": (180, 120, 1.0, 0.5),
        "with_submission_score": (180, 0, 0.5, 0.0),
        "with_both": (180, 0, 1.0, 0.5),
    }
    assert_same_rows(
        experiments.score_feature_gain(spark, archive, f"{tmp_path}/run").collect(),
        [
            (target, name, *expected[name])
            for target, name in product(TARGETS, expected)
        ],
    )
    assert_five_fold_aucs(f"{tmp_path}/run", 8, "feature_set")


def test_tuned_thresholds_are_saved_and_evaluated_on_test_set(spark, sample, tmp_path):
    rows = experiments.tune_flag_thresholds(
        spark, sample.archive, f"{tmp_path}/model"
    ).collect()
    saved_model = ModelFolder(spark, f"{tmp_path}/model").load()
    assert saved_model.thresholds == {row.target: row.tuned_pct / 100 for row in rows}
    split = table(features.train_test_split(spark, sample.archive))
    in_test = sample.rows.id.isin(split[split.half == "test"].id)
    for row in rows:
        p = 1 / (
            1 + np.exp(-sample.log_odds(saved_model.classifiers[row.target])[in_test])
        )
        y_true = sample.rows[row.target][in_test] == 1
        assert row.cv_f1_tuned >= row.cv_f1_default
        assert row.test_f1_default == pytest.approx(
            f1(p > row.default_pct / 100, y_true)
        )
        assert row.test_f1_tuned == pytest.approx(f1(p > row.tuned_pct / 100, y_true))


def test_temporal_validation_does_not_leak_future_rows(spark, tmp_path):
    cutoff = int(experiments.VALIDATION_START.timestamp())
    # Each word's sentiment flips at the validation cutoff, and later rows are the majority.
    periods = [
        ("early", cutoff - 1, 24, ["1", "-1"]),
        ("late", cutoff, 90, ["-1", "1"]),
    ]
    comments = [comment("timeless", created_utc=None)]
    labels = [label("timeless", "1")]
    for period, timestamp, size, stances in periods:
        for n in range(size):
            comments.append(
                comment(f"{period}{n}", ["sick", "fine"][n % 2], created_utc=timestamp)
            )
            labels.append(label(f"{period}{n}", stances[n % 2]))
    archive = write_archive(
        tmp_path, forum_comments=comments, comment_labels=labels * 2
    )
    result = table(
        experiments.forward_in_time_validation(spark, archive, f"{tmp_path}/metrics")
    )
    assert result.month.tolist() == ["2017-07"] * 180
    assert [
        brute_force_auc(result[f"p_{target}"], result[target]) for target in TARGETS
    ] == [0, 0]
    assert pd.read_parquet(f"{tmp_path}/metrics").auc.tolist() == [0, 0]


def test_single_class_target_predicts_that_class_and_constant_terms_have_zero_weight(
    spark, tmp_path
):
    comments = [comment(f"c{n}", ["always. bad", "always"][n % 2]) for n in range(60)]
    labels = [label(f"c{n}", ["-1", "0"][n % 2]) for n in range(60)]
    archive = write_archive(tmp_path, forum_comments=comments, comment_labels=labels)
    result = table(training.train_sentiment_models(spark, archive))
    weights = result.set_index(["target", "term"]).weight
    assert weights["positive"].to_dict() == {
        "always": 0,
        "bad": 0,
        "(intercept)": -math.inf,
    }
    assert weights["negative", "always"] == 0 < weights["negative", "bad"]
    assert set(table(training.logistic_fit_to_convergence(spark, archive)).target) == {
        "negative"
    }


def test_intercept_matches_base_rate_when_vocabulary_is_empty(spark, tmp_path):
    comments = [comment(f"c{n}", f"word{n}") for n in range(4)]
    labels = [label(f"c{n}", stance) for n, stance in enumerate(["1", "-1", "-1", "0"])]
    archive = write_archive(tmp_path, forum_comments=comments, comment_labels=labels)
    expected = [("positive", "(intercept)", 1 / 3), ("negative", "(intercept)", 1.0)]
    assert_same_rows(
        training.logistic_fit_to_convergence(spark, archive).collect(), expected
    )


@pytest.mark.parametrize(
    ("query", "n_rows"),
    [
        (training.train_sentiment_models, 2),
        (training.train_and_score_archive, 0),
        (training.reload_models_and_score, 0),
        (training.heldout_evaluation, 0),
        (training.all_subject_models, 0),
        (training.logistic_fit_to_convergence, 0),
        (training.training_loss_history, 0),
        (experiments.penalty_grid_search, 40),
        (experiments.ngram_order_comparison, 6),
        (experiments.score_feature_gain, 8),
        (experiments.tune_flag_thresholds, 2),
        (experiments.forward_in_time_validation, 0),
    ],
)
def test_queries_handle_archive_without_labels(spark, empty_archive, query, n_rows):
    assert len(query(spark, empty_archive).collect()) == n_rows


@pytest.mark.parametrize(
    "options", [{"penalties": ()}, {"penalties": (-1,)}, {"max_terms": 0}]
)
def test_invalid_settings_are_rejected(options):
    with pytest.raises(ValueError):
        TrainingSettings(**options)
