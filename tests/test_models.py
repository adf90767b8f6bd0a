"""Tests for model scoring and persistence."""

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, explode

from tests.archives import comment, make_dataframe, write_archive
from tests.support import (
    CLUSTER_SCALE_CONF,
    assert_matches_sql,
    assert_same_rows,
    get_queries_with_reference_sql,
    settings,
)
from threadtone.functions.text import normalize_text
from threadtone.operators.forum import flag_bodies, score_bodies
from threadtone.operators.models import Classifier, TableModel, TermModel
from threadtone.operators.vocabulary import MAX_TERMS, Vocabulary
from threadtone.sources.model_store import (
    MissingModelError,
    ModelFolder,
    build_model_from_tables,
    load_latest_model,
)
from threadtone.sources.tables import Archive


@pytest.fixture
def model():
    classifiers = {
        "positive": Classifier(-1.0, np.array([2.0, -3.0])),
        "negative": Classifier(-math.inf, np.zeros(2)),
    }
    thresholds = {"positive": 0.7, "negative": 0.1}
    return TermModel(
        Vocabulary(pa.array(["great", "not_great"])), classifiers, thresholds
    )


def test_each_known_term_adds_its_weight_once(spark, model):
    expected = {
        "Great, great!": (1, 1.0, 1, 0),
        "not great": (2, -2.0, 0, 0),
        "not. great": (1, 1.0, 1, 0),
        "unknown": (0, -1.0, 0, 0),
        "": (0, -1.0, 0, 0),
    }
    comments_df = make_dataframe(
        spark, "forum_comments", [comment("c", body) for body in [*expected, None]]
    )
    rows = flag_bodies(comments_df, model).collect()
    assert {
        row.body: (row.n_known, row.z_positive, row.pos, row.neg) for row in rows
    } == expected


def test_table_model_scores_match_broadcast_model(spark, awkward_archive):
    archive = Archive(spark, awkward_archive)
    latest_row = max(archive.table("saved_models").collect())
    comments_df = archive.table("forum_comments")
    table_model = build_model_from_tables(
        {"": latest_row}, archive.table("saved_model_terms"), max_terms=3
    )
    assert isinstance(table_model, TableModel)

    def collect_scores_and_terms(model):
        scores_df = score_bodies(comments_df, model).select(
            "id", "n_known", "z_positive", "z_negative"
        )
        matched_df = model.with_term_ids(comments_df, normalize_text(col("body")))
        term_ids_df = matched_df.select("id", explode("term_ids").alias("term_id"))
        terms_df = term_ids_df.join(model.weight_table(spark), "term_id").select(
            "id", "term", "positive"
        )
        return scores_df.collect() + terms_df.collect()

    with settings(spark, CLUSTER_SCALE_CONF):
        assert_same_rows(
            collect_scores_and_terms(table_model),
            collect_scores_and_terms(load_latest_model(archive)),
        )


@pytest.mark.parametrize(
    "name",
    [
        "score_comments",
        "compare_saved_models",
        "monthly_driving_terms",
        "stream_top_titles",
    ],
)
def test_jobs_match_reference_sql_with_joined_weights(
    spark, awkward_archive, monkeypatch, name
):
    monkeypatch.setattr("threadtone.sources.model_store.MAX_BROADCAST_WEIGHTS", 6)
    query, sql = get_queries_with_reference_sql()[name]
    assert_matches_sql(query(spark, awkward_archive), awkward_archive, sql)


def test_vocabulary_rejects_more_than_max_terms():
    with pytest.raises(ValueError, match="at most"):
        Vocabulary(pa.array(map(str, range(MAX_TERMS + 1))))


def test_model_round_trips_through_save_and_load(spark, tmp_path, model):
    ModelFolder(spark, f"{tmp_path}/model").save(replace(model, notes={"by": "test"}))
    loaded = ModelFolder(spark, f"{tmp_path}/model").load()
    assert loaded.vocabulary.terms == model.vocabulary.terms
    assert (loaded.thresholds, loaded.notes) == (
        model.thresholds,
        {"by": "test", "version": 1},
    )
    for name, classifier in model.classifiers.items():
        assert loaded.classifiers[name].intercept == classifier.intercept
        assert loaded.classifiers[name].weights.tolist() == classifier.weights.tolist()


def test_replacing_saved_model_requires_overwrite(spark, tmp_path, model):
    folder = ModelFolder(spark, f"{tmp_path}/model")
    folder.save(model)
    stricter_model = replace(model, thresholds={"positive": 0.9, "negative": 0.9})
    with pytest.raises(FileExistsError):
        folder.save(stricter_model)
    assert folder.load().thresholds == model.thresholds
    assert folder.save(stricter_model, overwrite=True) == 2
    assert folder.load().thresholds == stricter_model.thresholds


def test_loading_missing_or_incomplete_model_raises(spark, tmp_path, model):
    folder = ModelFolder(spark, f"{tmp_path}/model")
    with pytest.raises(MissingModelError, match="No complete model"):
        folder.load()
    folder.save(model)
    for file in tmp_path.glob("model/terms-*/*.parquet"):
        file.unlink()
    with pytest.raises(MissingModelError, match="incomplete"):
        folder.load()
    with pytest.raises(MissingModelError, match="no saved model"):
        load_latest_model(
            Archive(spark, write_archive(tmp_path / "archive", saved_models=[]))
        )
