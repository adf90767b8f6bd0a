"""End-to-end study pipeline: load raw files, train, score and publish."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from threadtone.operators.examples import (
    build_labeled_examples,
    prepare_training_examples,
)
from threadtone.operators.forum import ScoredForum
from threadtone.operators.summaries import FULL_REPORTS
from threadtone.operators.training import Trainer, TrainingSettings, train
from threadtone.plans.reports import publish_reports
from threadtone.plans.training import evaluate_by_split
from threadtone.runtime import (
    run_concurrently,
    new_run_folder,
    ensure_parallelism,
    unique_name,
)
from threadtone.sources.files import Files
from threadtone.sources.json_dumps import load_dump
from threadtone.sources.label_files import read_labels
from threadtone.sources.line_files import write_line_files
from threadtone.sources.model_store import ModelFolder
from threadtone.sources.schemas import COMMENTS, SUBMISSIONS
from threadtone.sources.tables import Archive, store


def run_study(
    spark: SparkSession,
    comment_files: str,
    submission_files: str,
    label_files: str,
    output: str,
    settings: TrainingSettings = TrainingSettings(),
    overwrite: bool = False,
) -> DataFrame:
    """Train on the manual labels, score all candidates in the raw files and publish the reports.

    Writes ``model`` (with cross-validation and holdout metrics in its notes), ``reports`` and each
    run's parsed inputs and malformed lines under ``output``. The raw files are parsed once and the
    comments are scored once. Returns the published rows.
    """
    Files(spark).refuse_existing(output, overwrite)
    staging = f"{output}/{unique_name('inputs')}"

    def load(path: str, schema: StructType, name: str) -> DataFrame:
        return load_dump(
            spark, path, schema, f"{staging}/{name}", f"{staging}/bad_{name}"
        ).rows

    comments, submissions, labels = run_concurrently(
        spark,
        lambda: load(comment_files, COMMENTS, "comments"),
        lambda: load(submission_files, SUBMISSIONS, "submissions"),
        lambda: store(read_labels(spark, label_files), f"{staging}/labels"),
    )
    examples = prepare_training_examples(
        build_labeled_examples(labels, comments), settings.seed
    )
    model, _ = train(Trainer(examples, settings))

    def evaluate_and_save() -> None:
        split_metrics = evaluate_by_split(
            model.score(examples, col("cleaned"))
        ).collect()
        notes = {
            **model.notes,
            "evaluation": [row.asDict() for row in sorted(split_metrics)],
        }
        ModelFolder(spark, f"{output}/model").save(
            replace(model, notes=notes), overwrite
        )

    forum = ScoredForum(ensure_parallelism(comments), submissions, model)
    published, _ = run_concurrently(
        spark,
        lambda: publish_reports(spark, forum, f"{output}/reports", overwrite),
        evaluate_and_save,
    )
    return published


def sentiment_study_from_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the study end to end on the raw files and return the rows of the five full reports."""
    archive = Archive(spark, data_dir)
    folder = new_run_folder(spark, "study")
    input_paths = run_concurrently(
        spark,
        lambda: write_line_files(
            archive.texts("comment_dump_lines"), f"{folder}/comments", "bzip2"
        ),
        lambda: write_line_files(
            archive.texts("submission_dump_lines"), f"{folder}/threads", "bzip2"
        ),
        lambda: write_line_files(archive.table("label_file_lines"), f"{folder}/labels"),
    )
    published = run_study(spark, *input_paths, output or f"{folder}/output")
    return published.where(col("report").isin(*FULL_REPORTS))
