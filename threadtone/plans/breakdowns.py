"""Sentiment breakdowns by title word, author, vote score, sarcasm marker and reply depth."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    lit,
    sqrt,
    try_divide,
    when,
)

from threadtone.functions.comments import is_marked_sarcasm, is_quote, may_be_sarcasm
from threadtone.functions.labels import TARGETS
from threadtone.functions.logistic import FLAG_COLUMNS
from threadtone.functions.rows import explode_rows
from threadtone.functions.text import normalize_text, words
from threadtone.operators.correlation import flag_correlations
from threadtone.operators.forum import (
    with_comment_dimensions,
    flag_bodies,
    sum_aggregates,
    with_shares,
)
from threadtone.operators.joins import skew_join
from threadtone.operators.replies import reply_depths
from threadtone.operators.summaries import score_totals
from threadtone.plans.scoring import load_scored_archive
from threadtone.runtime import create_inline_table
from threadtone.sources.tables import Archive

MIN_WORD_SUBMISSIONS = 10
SCORE_KINDS = ("comment", "submission")
# Half-width of a 95% confidence interval, in standard errors.
MARGIN_Z_SCORE = 1.96


def title_word_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sentiment for each title word used by ten or more submissions with comments."""
    forum = load_scored_archive(spark, data_dir)
    title_words = array_distinct(words(normalize_text(col("title"))))
    totals = (
        forum.thread_counts(forum.flagged(), ["submission_id", "title"])
        .withColumn("word", explode(title_words))
        .groupBy("word")
        .agg(count_distinct("submission_id").alias("n_submissions"), *sum_aggregates())
    )
    return with_shares(totals.where(col("n_submissions") >= MIN_WORD_SUBMISSIONS))


def author_weighted_state_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute state sentiment with known authors weighted equally, so none can dominate.

    ``top_author_share`` is the fraction of the state's comments written by its most active author.
    """
    return (
        load_scored_archive(spark, data_dir)
        .from_states()
        .by_known_authors()
        .shares("state", "author")
        .groupBy("state")
        .agg(
            count("*").alias("n_authors"),
            F.sum("n_comments").alias("n_comments"),
            *[avg(target).alias(target) for target in TARGETS],
            (F.max("n_comments") / F.sum("n_comments")).alias("top_author_share"),
        )
    )


def state_sentiment_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's sentiment shares with 95% margins of error.

    Standard errors are clustered by author, because an author's comments are not independent.
    Comments by unknown authors are excluded, as in the author-weighted report. A state with a
    single author has null margins.
    """
    size = col("n_comments").cast("double")
    n_clusters = count("*")
    aggregates = [n_clusters.alias("n_authors"), *sum_aggregates(["n_comments"])]
    for target, flag in FLAG_COLUMNS.items():
        flagged = col(f"n_{flag}").cast("double")
        share = F.sum(flagged) / F.sum(size)
        # Sum of squared residuals (flagged - share * size), expanded to compute it in one pass.
        sum_sq = (
            F.sum(flagged**2)
            - 2 * share * F.sum(flagged * size)
            + share**2 * F.sum(size**2)
        )
        variance = try_divide(n_clusters, n_clusters - 1) * greatest(sum_sq, lit(0.0))
        margin = MARGIN_Z_SCORE * sqrt(variance) / F.sum(size)
        aggregates += [share.alias(target), margin.alias(f"{target}_margin")]
    forum = load_scored_archive(spark, data_dir).from_states().by_known_authors()
    return forum.totals("state", "author").groupBy("state").agg(*aggregates)


def sarcasm_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the broad sarcasm filter's true (``marked``) and false (``incidental``) positives.

    Quotes are excluded. The ``unmarked`` row covers exactly the candidates of the standard reports.
    """
    forum = load_scored_archive(spark, data_dir)
    body = col("body")
    kind = (
        when(~may_be_sarcasm(body), "unmarked")
        .when(is_marked_sarcasm(body), "marked")
        .otherwise("incidental")
    )
    comments = with_comment_dimensions(
        forum.comments.where(~is_quote(body))
    ).withColumn("kind", kind)
    return with_shares(forum.tally(flag_bodies(comments, forum.model), ["kind"]))


def sentiment_by_reply_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sentiment by reply depth. Comments with a broken parent chain have a null depth."""
    forum = load_scored_archive(spark, data_dir)
    depths = reply_depths(Archive(spark, data_dir).table("forum_comments"))
    with_depth = skew_join(
        forum.flagged(), depths, "id", "left", left_keys=forum.comments
    )
    return with_shares(forum.tally(with_depth, ["depth"]))


def score_sentiment_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate vote scores with each sentiment flag to assess their value as features."""
    groups = list(product(SCORE_KINDS, TARGETS))
    keys = ["score_kind", "target"]
    flags = explode_rows(
        {"target": t, "n_true": col(f"n_{c}")} for t, c in FLAG_COLUMNS.items()
    )
    counts_by_score = (
        score_totals(load_scored_archive(spark, data_dir))
        .select("*", flags)
        .selectExpr(*keys, "score", "n_true", "n_comments - n_true AS n_false")
    )
    return (
        create_inline_table(spark, groups, "score_kind string, target string")
        .join(flag_correlations(counts_by_score, keys), keys, "left")
        .fillna({"n_comments": 0})
    )
