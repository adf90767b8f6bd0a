"""Score comments with a saved model (inference only)."""

from pyspark.sql import DataFrame, SparkSession

from threadtone.functions.logistic import probabilities
from threadtone.operators.forum import ScoredForum, score_bodies
from threadtone.operators.models import Model
from threadtone.operators.versions import latest_versions
from threadtone.runtime import run_concurrently, new_run_folder, ensure_parallelism
from threadtone.sources.json_dumps import parse_valid_rows, load_dump
from threadtone.sources.line_files import read_lines, write_line_files
from threadtone.sources.model_store import load_latest_model
from threadtone.sources.schemas import COMMENTS, SUBMISSIONS
from threadtone.sources.tables import Archive, store


def load_scored_archive(
    spark: SparkSession, data_dir: str, model: Model | None = None
) -> ScoredForum:
    """Load the archive as a ``ScoredForum`` using ``model`` (default: the latest saved model)."""
    archive = Archive(spark, data_dir)
    submissions = archive.table("forum_submissions")
    return ScoredForum(
        archive.texts(), submissions, model or load_latest_model(archive)
    )


def comment_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each comment body's positive and negative probabilities with the latest saved model.

    The two classifiers are independent, so the probabilities need not sum to 1.
    """
    archive = Archive(spark, data_dir)
    scored = score_bodies(archive.texts(), load_latest_model(archive))
    return scored.select("id", "retrieved_on", "n_known", *probabilities())


def score_comments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each candidate with the latest saved model and store its positive/negative flags."""
    return store(
        load_scored_archive(spark, data_dir).candidates(),
        output or new_run_folder(spark, "flags"),
    )


def score_delivery(
    spark: SparkSession,
    delivery: str,
    output: str,
    model: Model,
    archived_submissions: DataFrame,
    submission_lines: DataFrame | None = None,
) -> DataFrame:
    """Score the raw comment files in ``delivery/comments`` and write flags to ``output/flags``.

    Each comment is joined to the latest version of its submission, archived or incoming. Incoming
    submissions come from ``submission_lines``, by default the files in ``delivery/submissions``.
    Parsed comments are written to ``output/comments`` and invalid lines to ``output/quarantine``.
    """
    if submission_lines is None:
        submission_lines = read_lines(spark, f"{delivery}/submissions")
    incoming = parse_valid_rows(submission_lines, SUBMISSIONS)
    versions = incoming.unionByName(archived_submissions, allowMissingColumns=True)
    latest = latest_versions(
        versions.select("id", "title", "score", "retrieved_on", "line_id")
    )
    output_paths = f"{output}/comments", f"{output}/quarantine"
    comments, submissions = run_concurrently(
        spark,
        lambda: load_dump(spark, f"{delivery}/comments", COMMENTS, *output_paths).rows,
        lambda: store(latest, f"{output}/submissions"),
    )
    return store(
        ScoredForum(ensure_parallelism(comments), submissions, model).candidates(),
        f"{output}/flags",
    )


def score_dump_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the raw comment dump, including comments on previously archived submissions."""
    archive = Archive(spark, data_dir)
    run_dir = new_run_folder(spark, "score-delivery")
    write_line_files(
        archive.texts("comment_dump_lines"), f"{run_dir}/delivery/comments", "bzip2"
    )
    return score_delivery(
        spark,
        delivery=f"{run_dir}/delivery",
        output=output or f"{run_dir}/output",
        model=load_latest_model(archive),
        archived_submissions=archive.table("forum_submissions"),
        submission_lines=archive.texts("submission_dump_lines"),
    )
