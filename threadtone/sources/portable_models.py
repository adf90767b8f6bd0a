"""Export models in native Spark ML format for use in any Spark session without this package.

An export is a ``PipelineModel`` of built-in stages. It reads the string array ``terms`` and adds
the predictions ``pos`` and ``neg`` as 0.0 or 1.0. The vectors ``raw_positive``, ``raw_negative``,
``probability_positive`` and ``probability_negative`` hold log-odds and probabilities at index 1.
"""

import posixpath

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.common import _py2java
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import SparkSession

from threadtone.functions.logistic import FLAG_COLUMNS
from threadtone.operators.models import Model, TermModel
from threadtone.runtime import unique_name
from threadtone.sources.files import Files
from threadtone.sources.model_store import MAX_BROADCAST_WEIGHTS

# Spark ML loads the entire model into memory in each process.
MAX_EXPORTED_TERMS = MAX_BROADCAST_WEIGHTS // len(FLAG_COLUMNS)


def _build_classifier(
    spark: SparkSession, model: Model, target: str, weights: np.ndarray
) -> LogisticRegressionModel:
    # PySpark cannot construct a model from existing weights, so call the JVM constructor.
    sc = spark.sparkContext
    java_model = sc._jvm.org.apache.spark.ml.classification.LogisticRegressionModel(
        unique_name(target),
        _py2java(sc, Vectors.dense(weights)),
        float(model.intercepts[target]),
    )
    return (
        LogisticRegressionModel(java_model)
        .setRawPredictionCol(f"raw_{target}")
        .setProbabilityCol(f"probability_{target}")
        .setPredictionCol(FLAG_COLUMNS[target])
        .setThreshold(model.thresholds[target])
    )


def to_pipeline_model(spark: SparkSession, model: Model) -> PipelineModel:
    """Convert the vocabulary, classifiers and thresholds of ``model`` to Spark ML stages."""
    if isinstance(model, TermModel) and any(
        c.column_weights for c in model.classifiers.values()
    ):
        raise ValueError("Only a model that reads nothing but terms can be exported.")
    weight_table = (
        model.weight_table(spark)
        .limit(MAX_EXPORTED_TERMS + 1)
        .toArrow()
        .sort_by("term")
    )
    if len(weight_table) > MAX_EXPORTED_TERMS:
        raise ValueError(f"An exported model holds at most {MAX_EXPORTED_TERMS} terms.")
    # Spark ML rejects an empty vocabulary; a zero-weight placeholder term gives the same scores.
    terms = weight_table["term"].to_pylist() or [""]
    stages = [
        CountVectorizerModel.from_vocabulary(terms, "terms", "features", binary=True)
    ]
    for target in FLAG_COLUMNS:
        weights = weight_table[target].to_numpy() if len(weight_table) else np.zeros(1)
        stages.append(_build_classifier(spark, model, target, weights))
    return PipelineModel(stages)


def export_model(
    spark: SparkSession, model: Model, folder: str, overwrite: bool = False
) -> None:
    """Export ``model`` for ``PipelineModel.load(folder)``. Requires ``overwrite`` if it exists.

    Overwriting adds the new stages and then replaces the metadata file that lists them, so readers
    see either the old model or the new one. The old stages remain on disk, unreferenced.
    """
    files, folder = Files(spark), folder.rstrip("/")
    files.refuse_existing(folder, overwrite)
    with files.draft_folder(posixpath.dirname(folder) or ".") as staging_dir:
        to_pipeline_model(spark, model).save(staging_dir)
        if not files.exists(folder):
            files.publish_folder(staging_dir, folder)
            return
        for stage in files.names(f"{staging_dir}/stages"):
            files.publish_folder(
                f"{staging_dir}/stages/{stage}", f"{folder}/stages/{stage}"
            )
        if not files.exists(f"{folder}/metadata"):
            files.publish_folder(f"{staging_dir}/metadata", f"{folder}/metadata")
            return
        (new_file,) = files.names(f"{staging_dir}/metadata")
        target_file, *_ = files.names(f"{folder}/metadata") or [new_file]
        files.publish_file(
            f"{staging_dir}/metadata/{new_file}", f"{folder}/metadata/{target_file}"
        )
