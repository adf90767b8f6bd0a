"""Publish the five sentiment reports and the two top-ten lists.

Each report groups candidate comments and gives the count and the shares flagged positive and
negative. A comment can have both flags, so the two shares may sum to more than 1.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, desc, lit

from threadtone.functions.dates import format_report_date
from threadtone.functions.labels import TARGETS
from threadtone.operators.forum import ScoredForum, with_shares
from threadtone.operators.ranking import top
from threadtone.operators.summaries import FULL_REPORTS, summarize
from threadtone.plans.scoring import load_scored_archive
from threadtone.runtime import run_concurrently, materialize, new_run_folder
from threadtone.sources.files import Files
from threadtone.sources.report_files import REPORT_KEYS, write_report

TOP_LIST_LENGTH = 10


def top_titles(
    title_shares: DataFrame, target: str, limit: int = TOP_LIST_LENGTH
) -> DataFrame:
    """Return the titles with the highest ``target`` share, breaking ties by title ascending."""
    return top(title_shares, limit, [desc(target), asc_nulls_last("title")])


def publish_reports(
    spark: SparkSession,
    source: ScoredForum | DataFrame,
    output: str,
    overwrite: bool = False,
    reports: tuple[str, ...] = FULL_REPORTS,
) -> DataFrame:
    """Write ``reports`` for a forum or its stored flags as CSV directories and return their rows.

    The title report also produces the ``top_positive`` and ``top_negative`` lists. Fails before
    doing any work if ``output`` already exists, unless ``overwrite`` is set.
    """
    Files(spark).refuse_existing(output, overwrite)
    summary = materialize(with_shares(summarize(source, reports)))
    report_dfs = {
        name: summary.where(col("report") == name).withColumn(key_col, col("group_key"))
        for name, (key_col, _) in REPORT_KEYS.items()
        if name in reports
    }
    top_list_dfs = {
        f"top_{t}": top_titles(report_dfs["title"], t).withColumn(
            "report", lit(f"top_{t}")
        )
        for t in TARGETS
        if "title" in report_dfs
    }
    write_tasks = [
        partial(write_report, df, output, name, overwrite)
        for name, df in (report_dfs | top_list_dfs).items()
    ]
    run_concurrently(spark, *write_tasks)
    aligned_dfs = [df.select(summary.columns) for df in top_list_dfs.values()]
    return reduce(DataFrame.union, aligned_dfs, summary)


def publish_sentiment_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Score the archive once with the latest saved model and publish all seven CSV reports."""
    forum = load_scored_archive(spark, data_dir)
    return publish_reports(
        spark, forum, output or new_run_folder(spark, "reports"), overwrite
    )


def _publish_report(df: DataFrame, report_name: str, output: str | None) -> DataFrame:
    df = materialize(df)
    write_report(df, output or new_run_folder(df.sparkSession, "reports"), report_name)
    return df


def state_shares(forum: ScoredForum) -> DataFrame:
    """Compute sentiment per US state, excluding comments without a state flair."""
    return forum.from_states().shares("state")


def sentiment_by_title(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish sentiment per title. Submissions with identical titles are aggregated together."""
    return _publish_report(
        load_scored_archive(spark, data_dir).shares("title"), "title", output
    )


def sentiment_by_day(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish sentiment per UTC posting date. Null timestamps are grouped under a null date."""
    daily_shares = load_scored_archive(spark, data_dir).shares("day")
    report_df = daily_shares.select(
        format_report_date(col("day")).alias("date"), "n_comments", *TARGETS
    )
    return _publish_report(report_df, "day", output)


def sentiment_by_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish sentiment per US state named in the authors' flairs."""
    return _publish_report(
        state_shares(load_scored_archive(spark, data_dir)), "state", output
    )


def sentiment_by_comment_score(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish sentiment per comment vote score, without binning."""
    shares_by_score = load_scored_archive(spark, data_dir).shares("comment_score")
    return _publish_report(shares_by_score, "comment_score", output)


def sentiment_by_submission_score(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish sentiment per parent submission vote score, without binning."""
    shares_by_score = load_scored_archive(spark, data_dir).shares("submission_score")
    return _publish_report(shares_by_score, "submission_score", output)


def _publish_top_titles(
    forum: ScoredForum, target: str, output: str | None
) -> DataFrame:
    title_shares = forum.shares("title")
    ranked = top_titles(title_shares, target).select("place", *title_shares.columns)
    return _publish_report(ranked, f"top_{target}", output)


def top_positive_titles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the ten titles with the highest positive share, with no minimum comment count."""
    return _publish_top_titles(load_scored_archive(spark, data_dir), "positive", output)


def top_negative_titles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the ten titles with the highest negative share, with no minimum comment count."""
    return _publish_top_titles(load_scored_archive(spark, data_dir), "negative", output)
