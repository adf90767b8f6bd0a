"""Sentiment trends. Rolling windows run over daily aggregates, never over individual comments."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    desc,
    explode_outer,
    isnull,
    lit,
    rank,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
)

from threadtone.functions.dates import UNKNOWN_MONTH, next_month
from threadtone.functions.labels import TARGETS
from threadtone.functions.logistic import FLAG_COLUMNS, flag
from threadtone.functions.rows import explode_rows
from threadtone.functions.text import normalize_text
from threadtone.operators.forum import (
    Forum,
    ScoredForum,
    filter_eligible_comments,
    score_bodies,
    sum_aggregates,
    with_shares,
)
from threadtone.operators.ranking import top_per_group
from threadtone.operators.sampling import sampled_shares
from threadtone.plans.reports import TOP_LIST_LENGTH
from threadtone.plans.scoring import load_scored_archive
from threadtone.sources.model_store import load_latest_model, load_latest_subject_models
from threadtone.sources.tables import Archive

MIN_BUSY_COMMENTS = 20
N_DRIVING_TERMS = 20


def _sum_over_days(column: str, start: int, end: int) -> Column:
    """Sum ``column`` over calendar-day offsets ``start`` to ``end`` from each row's day."""
    return F.sum(column).over(Window.orderBy(unix_date("day")).rangeBetween(start, end))


def rolling_weekly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's trailing seven-day sentiment, weighted by daily comment count."""
    daily_totals = (
        load_scored_archive(spark, data_dir).totals("day").dropna(subset="day")
    )
    n_window = _sum_over_days("n_comments", -6, 0)
    shares = [
        (_sum_over_days(f"n_{suffix}", -6, 0) / n_window).alias(target)
        for target, suffix in FLAG_COLUMNS.items()
    ]
    return daily_totals.select("day", "n_comments", n_window.alias("n_window"), *shares)


def sentiment_shift_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's most-commented title and sentiment z-scores against the prior 28 days."""
    n_comments = col("n_comments")
    title_sort_key = when(col("title").isNotNull(), struct(-n_comments, "title"))
    daily_totals = (
        load_scored_archive(spark, data_dir)
        .totals("day", "title")
        .dropna(subset="day")
        .groupBy("day")
        .agg(*sum_aggregates(), F.min(title_sort_key)["title"].alias("busiest_title"))
    )

    def z_score(column: str) -> Column:
        baseline = _sum_over_days(column, -28, -1) / _sum_over_days(
            "n_comments", -28, -1
        )
        standard_error = sqrt(baseline * (1 - baseline) / n_comments)
        return try_divide(col(column) / n_comments - baseline, standard_error)

    shifts = [
        z_score(f"n_{suffix}").alias(f"{t}_shift") for t, suffix in FLAG_COLUMNS.items()
    ]
    return daily_totals.select("day", "n_comments", *shifts, "busiest_title")


def state_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment by state and month, with comment-weighted totals labeled ``all``."""
    counts = load_scored_archive(spark, data_dir).from_states().totals("state", "month")
    totals = counts.cube("state", "month").agg(*sum_aggregates()).fillna("all")
    return with_shares(totals).withColumn(
        "difference", col("positive") - col("negative")
    )


def top_busy_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each month's ten most positive and most negative titles with at least 20 comments."""
    eligible_titles = (
        load_scored_archive(spark, data_dir)
        .shares("month", "title")
        .where(col("title").isNotNull() & (col("month") != UNKNOWN_MONTH))
        .where(col("n_comments") >= MIN_BUSY_COMMENTS)
        .select(
            "*",
            explode_rows(
                {"ranking": target, "share": col(target)} for target in TARGETS
            ),
        )
    )
    order_by = [desc("share"), asc("title")]
    ranked = top_per_group(
        eligible_titles, ["month", "ranking"], TOP_LIST_LENGTH, order_by
    )
    return ranked.select("month", "ranking", "place", "title", "n_comments", *TARGETS)


def monthly_driving_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 terms by log-odds contribution for each month and classifier.

    A term's contribution (``push``) is its weight times the month's candidates containing it.
    """
    forum = load_scored_archive(spark, data_dir)
    matched = forum.model.with_term_ids(
        filter_eligible_comments(forum.comments), normalize_text(col("body"))
    )
    target_rows = explode_rows(
        {"target": t, "push": col("n_comments") * col(t)} for t in TARGETS
    )
    contributions = (
        forum.with_copies(matched)
        .select("month", "copies", explode_outer("term_ids").alias("term_id"))
        .groupBy("month", "term_id")
        .agg(F.sum("copies").alias("n_comments"))
        .join(forum.model.weight_table(spark), "term_id")
        .select("*", target_rows)
        .where(col("push") > 0)
    )
    order_by = [desc("push"), asc("term")]
    ranked = top_per_group(
        contributions, ["month", "target"], N_DRIVING_TERMS, order_by
    )
    return ranked.select("month", "target", "place", "term", "n_comments", "push")


def sampled_monthly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly sentiment by scoring a reproducible 10% random sample of the candidates."""
    archive = Archive(spark, data_dir)
    tables = archive.table("forum_comments"), archive.table("forum_submissions")
    return sampled_shares(
        ScoredForum(*tables, load_latest_model(archive)), "month", fraction=0.1
    )


def author_turnover_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sentiment month over month by author cohort, to separate tone changes from churn.

    Consecutive months are compared if both have candidates by known authors. The cohorts are
    ``stayed``, ``joined`` and ``left``. Each gets the mean of its authors' shares for the current
    and the previous (``*_before``) month, or null for a month in which they were inactive.
    """
    month = col("month")
    null_share = lit(None).cast("double")
    forum = load_scored_archive(spark, data_dir).by_known_authors()
    author_shares = forum.shares("author", "month").where(month != UNKNOWN_MONTH)
    share_columns = [f"{target}_before" for target in TARGETS] + list(TARGETS)
    shares = [col(target) for target in TARGETS]
    nulls = [null_share] * len(TARGETS)
    # Emit each author-month twice: as the current period and as the next month's baseline.
    comparison_rows = explode_rows(
        [
            {"month": month, **dict(zip(share_columns, nulls + shares))},
            {"month": next_month(month), **dict(zip(share_columns, shares + nulls))},
        ]
    )
    cohort = (
        when(isnull("positive"), "left")
        .when(isnull("positive_before"), "joined")
        .otherwise("stayed")
    )
    n_current, n_previous = (
        count(name).over(Window.partitionBy(month))
        for name in ("positive", "positive_before")
    )
    return (
        author_shares.select("author", comparison_rows)
        .groupBy("author", month)
        .agg(*[F.max(name).alias(name) for name in share_columns])
        .groupBy(month, cohort.alias("cohort"))
        .agg(
            count("*").alias("n_authors"),
            *[avg(name).alias(name) for name in share_columns],
        )
        .withColumn("is_compared", (n_current > 0) & (n_previous > 0))
        .where("is_compared")
        .drop("is_compared")
    )


def subject_sentiment_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly sentiment for every subject that has a saved model, in a single pass.

    ``place`` ranks the month's subjects by positive minus negative flags; ties get the same rank.
    """
    archive = Archive(spark, data_dir)
    model, subjects = load_latest_subject_models(archive)
    flags = {
        f"{subject}_{suffix}": flag(f"{subject}_{target}", model.thresholds[target])
        for subject in subjects
        for target, suffix in FLAG_COLUMNS.items()
    }
    subject_rows = explode_rows(
        {"subject": s, "n_pos": col(f"{s}_pos"), "n_neg": col(f"{s}_neg")}
        for s in subjects
    )
    shares = [
        (col(f"n_{s}") / col("n_comments")).alias(t) for t, s in FLAG_COLUMNS.items()
    ]
    rank_window = Window.partitionBy("month").orderBy(col("n_neg") - col("n_pos"))
    forum = Forum(archive.texts(), archive.table("forum_submissions"))
    return (
        forum.tally(
            score_bodies(filter_eligible_comments(forum.comments), model),
            ["month"],
            flags,
        )
        .select("month", "n_comments", subject_rows)
        .select("month", "subject", "n_comments", "n_pos", "n_neg", *shares)
        .withColumn("place", rank().over(rank_window))
    )
