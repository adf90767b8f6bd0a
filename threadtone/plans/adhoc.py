"""Run ad hoc SQL over an archive, with the library's rules registered as SQL functions."""

from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from threadtone.functions.logistic import probabilities
from threadtone.functions.sql_rules import register_functions
from threadtone.operators.forum import score_bodies
from threadtone.operators.models import Model
from threadtone.plans.features import labeled_comments
from threadtone.plans.scoring import load_scored_archive
from threadtone.plans.text import comment_ngrams
from threadtone.sources.model_store import load_latest_model
from threadtone.sources.schemas import COMMENTS
from threadtone.sources.tables import Archive

# A session's threads share its temp views, so hold this lock until a statement has resolved them.
_VIEW_REGISTRATION_LOCK = Lock()

HEADLINE_OVERLAP = """
    WITH comments AS (
        SELECT id, without_kind(link_id) AS submission_id, state_of(author_flair_text) AS state,
               positive_flag(p_positive) AS pos, negative_flag(p_negative) AS neg, body
        FROM scored_comments
        WHERE body NOT LIKE '&gt%' AND body NOT LIKE '%/s%'),
    headlines AS (
        SELECT id AS submission_id, array_distinct(terms(title)) AS title_terms
        FROM forum_submissions)
    SELECT id, submission_id, state, pos, neg, array_size(title_terms) AS n_title_terms,
           sort_array(array_intersect(terms(body), title_terms)) AS shared_terms
    FROM comments JOIN headlines USING (submission_id)"""


def register_views(
    spark: SparkSession,
    data_dir: str,
    model: Model | None = None,
    statement: str | None = None,
) -> list[str]:
    """Register an archive's tables as temporary views for ``spark.sql`` and return their names.

    Also registers the derived views ``comment_ngrams``, ``labeled_comments``, ``scored_comments``
    (comments that have a body, with ``p_positive`` and ``p_negative``) and ``flagged_comments``
    (the candidates). Scores come from ``model``, which defaults to the latest saved model.

    A derived view is skipped if a table it depends on is missing. Building one can trigger a scan,
    so it is also skipped if ``statement`` is given and does not reference it.
    """
    archive = Archive(spark, data_dir)
    views = {name: archive.table(name) for name in archive.table_names()}

    def build_scored_comments() -> DataFrame:
        scored = score_bodies(archive.texts(), model or load_latest_model(archive))
        return scored.select(*COMMENTS.names, *probabilities())

    builders = {"comment_ngrams": lambda: comment_ngrams(spark, data_dir)}
    if "comment_labels" in views:
        builders["labeled_comments"] = lambda: labeled_comments(spark, data_dir)
    if model or "saved_models" in views:
        builders["scored_comments"] = build_scored_comments
    if "scored_comments" in builders and "forum_submissions" in views:
        builders["flagged_comments"] = lambda: load_scored_archive(
            spark, data_dir, model
        ).candidates()
    for name, build_view in builders.items():
        if statement is None or name in statement.lower():
            views[name] = build_view()
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return list(views)


def run_statement(
    spark: SparkSession, statement: str, data_dir: str, model: Model | None = None
) -> DataFrame:
    """Run Spark SQL with the views from :func:`register_views` and the library's SQL functions."""
    with _VIEW_REGISTRATION_LOCK:
        register_functions(spark)
        register_views(spark, data_dir, model, statement)
        return spark.sql(statement)


def sql_headline_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the terms each flagged candidate shares with its submission title, using plain SQL.

    ``n_title_terms`` counts the title's distinct terms, and ``shared_terms`` is the sorted list of
    those that also appear in the body. Both are null if the title is null.
    """
    return run_statement(spark, HEADLINE_OVERLAP, data_dir)
