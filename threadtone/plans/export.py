"""Export saved models as Spark ML pipelines for use with plain Spark."""

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array, col, inline_outer, lit, struct

from threadtone.functions.logistic import FLAG_COLUMNS
from threadtone.functions.text import terms
from threadtone.runtime import run_concurrently, new_run_folder
from threadtone.sources.files import Files
from threadtone.sources.model_store import build_model_from_tables, collect_saved_models
from threadtone.sources.portable_models import export_model
from threadtone.sources.tables import Archive


def export_portable_models(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Export every saved model in Spark ML format, then reload it and score each comment body.

    Each model is written to ``<output>/model-<model_id>``. Returns the log-odds and flags per model
    and comment row with a non-null body, to verify that the round trip preserves predictions.
    """
    archive = Archive(spark, data_dir)
    folder = output or new_run_folder(spark, "portable-models")
    Files(spark).refuse_existing(folder, overwrite)

    def export_and_load(model_row: Row) -> PipelineModel:
        path = f"{folder}/model-{model_row.model_id}"
        model = build_model_from_tables(
            {"": model_row}, archive.table("saved_model_terms")
        )
        export_model(spark, model, path, overwrite)
        return PipelineModel.load(path)

    model_rows = collect_saved_models(archive.table("saved_models"))
    pipelines = run_concurrently(
        spark, *[partial(export_and_load, row) for row in model_rows]
    )

    bodies = archive.texts().where(col("body").isNotNull())
    scored = bodies.select("id", "retrieved_on", terms(col("body")).alias("terms"))
    result_columns = [f"result_{index}" for index in range(len(pipelines))]
    for row, pipeline, name in zip(model_rows, pipelines, result_columns):
        result = struct(
            lit(row.model_id).cast("long").alias("model_id"),
            "id",
            "retrieved_on",
            *[
                vector_to_array(col(f"raw_{t}"))[1].alias(f"z_{t}")
                for t in FLAG_COLUMNS
            ],
            *[col(flag).cast("int").alias(flag) for flag in FLAG_COLUMNS.values()],
        )
        scored = pipeline.transform(scored).select(*scored.columns, result.alias(name))
    return scored.select(inline_outer(array(result_columns)))
