"""Tests for ad hoc SQL functions and views, and for model exports usable without this package."""

from dataclasses import replace

import pytest
from pyspark.ml import PipelineModel

from tests.support import assert_same_rows
from threadtone import cli
from threadtone.functions.sql_rules import register_functions
from threadtone.plans.adhoc import register_views
from threadtone.plans.export import export_portable_models
from threadtone.runtime import create_inline_table
from threadtone.sources.model_store import ModelFolder, load_latest_model
from threadtone.sources.tables import Archive


def test_registered_sql_functions(spark):
    register_functions(spark)
    result_df = spark.sql(
        """
        SELECT state_of(text), without_kind(text), positive_flag(p), negative_flag(p), terms(text)
        FROM VALUES ('Utah', 0.2D), ('utah', 0.25D), ('t3', 0.26D), (NULL, NULL) AS t(text, p)"""
    )
    assert result_df.collect() == [
        ("Utah", "h", 0, 0, ["utah"]),
        ("", "h", 1, 0, ["utah"]),
        ("", "", 1, 1, ["t3"]),
        ("", None, None, None, None),
    ]


def test_only_referenced_derived_views_are_registered(spark, awkward_archive):
    derived_views = {
        "comment_ngrams",
        "labeled_comments",
        "scored_comments",
        "flagged_comments",
    }
    assert derived_views < set(register_views(spark, awkward_archive))
    names = register_views(
        spark, awkward_archive, statement="SELECT * FROM Scored_Comments"
    )
    assert (
        derived_views & set(names) == {"scored_comments"}
        and "forum_submissions" in names
    )


def score_with_exported_model(spark, export_dir):
    pipeline = PipelineModel.load(export_dir)
    assert all(
        type(stage).__module__.startswith("pyspark.ml") for stage in pipeline.stages
    )
    df = create_inline_table(
        spark, [(["great", "great", "unknown"],), ([],)], "terms array<string>"
    )
    predictions = pipeline.transform(df).collect()
    return [
        (row.raw_positive[1], row.raw_negative[1], row.pos, row.neg)
        for row in predictions
    ]


def test_replacing_export_requires_overwrite(spark, empty_archive, tmp_path):
    export_dir = f"{tmp_path}/export"
    model_dir = f"{tmp_path}/trained"
    cli.main(["export", empty_archive, export_dir])
    assert_same_rows(
        score_with_exported_model(spark, export_dir),
        [(0.5, -2.25, 1.0, 0.0), (-1.5, -1.25, 0.0, 0.0)],
    )

    model = load_latest_model(Archive(spark, empty_archive))
    ModelFolder(spark, model_dir).save(
        replace(model, thresholds={"positive": 0.9, "negative": 0.1})
    )
    with pytest.raises(SystemExit, match="already exists"):
        cli.main(["export", empty_archive, export_dir, "--model", model_dir])
    with pytest.raises(FileExistsError):
        export_portable_models(spark, empty_archive, export_dir)
    cli.main(["export", empty_archive, export_dir, "--model", model_dir, "--overwrite"])
    assert_same_rows(
        score_with_exported_model(spark, export_dir),
        [(0.5, -2.25, 0.0, 0.0), (-1.5, -1.25, 0.0, 1.0)],
    )
