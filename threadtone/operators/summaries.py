"""Aggregate counts for multiple reports in a single pass over the sentiment flags."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, substring_index

from threadtone.functions.dates import format_report_date, utc_day
from threadtone.functions.rows import explode_rows
from threadtone.operators.forum import COUNT_COLUMNS, FLAG_SUMS, ScoredForum
from threadtone.operators.joins import skew_join
from threadtone.runtime import materialize

SCORE_REPORTS = ("comment_score", "submission_score")
FULL_REPORTS = ("title", "day", "state", *SCORE_REPORTS)

_SUBMISSION_REPORTS = ("title", "submission_score")


def _report_group(report: str, weight: Column | int) -> dict:
    """Build the fields that assign a row to its ``report`` group with the given ``weight``."""
    key = (
        format_report_date(utc_day(col("created_utc")))
        if report == "day"
        else col(report)
    )
    return {"report": report, "group_key": key.cast("string"), "times": weight}


def _aggregate_by_report(counts: DataFrame, groups: Sequence[dict]) -> DataFrame:
    sums = [F.sum(col(name) * col("times")).alias(name) for name in COUNT_COLUMNS]
    return (
        counts.select(explode_rows(groups), *COUNT_COLUMNS)
        .where((col("report") != "state") | (col("group_key") != ""))
        .groupBy("report", "group_key")
        .agg(*sums)
    )


def _flags_to_counts(flags: DataFrame) -> DataFrame:
    count_cols = {name: col(flag) for name, flag in FLAG_SUMS.items()}
    return flags.withColumns({"n_comments": lit(1), **count_cols})


def _forum_totals(forum: ScoredForum, reports: Sequence[str]) -> DataFrame:
    """Aggregate by comment keys and by thread, then roll up thread totals by submission keys.

    Comment and submission keys are never combined. For a large thread whose submission was fetched
    with many titles and scores, the cost is the sum of the two cardinalities, not their product.
    """
    copies = col("copies")
    submission_reports = [report for report in reports if report in _SUBMISSION_REPORTS]
    groups = [
        _report_group(report, copies)
        for report in reports
        if report not in submission_reports
    ]
    counts = _flags_to_counts(forum.with_copies(forum.flagged()))
    if not submission_reports:
        return _aggregate_by_report(counts, groups)

    totals = materialize(
        _aggregate_by_report(counts, [*groups, _report_group("submission_id", 1)])
    )
    is_thread = col("report") == "submission_id"
    thread_totals = totals.where(is_thread).selectExpr(
        "group_key AS submission_id", *COUNT_COLUMNS
    )
    versions = forum.submission_copies(*submission_reports)
    joined = skew_join(thread_totals, versions, "submission_id", right_keys=versions)
    submission_totals = _aggregate_by_report(
        joined, [_report_group(report, copies) for report in submission_reports]
    )
    return totals.where(~is_thread).union(submission_totals)


def summarize(
    source: ScoredForum | DataFrame, reports: Sequence[str] = FULL_REPORTS
) -> DataFrame:
    """Return ``n_comments``, ``n_pos`` and ``n_neg`` per ``report`` and string ``group_key``.

    ``source`` is either a forum, which is scored once, or a stored table of its flagged candidates.
    """
    if isinstance(source, ScoredForum):
        return _forum_totals(source, reports)
    return _aggregate_by_report(
        _flags_to_counts(source), [_report_group(report, 1) for report in reports]
    )


def score_totals(forum: ScoredForum) -> DataFrame:
    """Return counts per ``score_kind`` (``comment`` or ``submission``) and non-null ``score``."""
    score_kind = substring_index("report", "_", 1).alias("score_kind")
    totals = summarize(forum, SCORE_REPORTS).dropna(subset="group_key")
    return totals.select(
        score_kind, col("group_key").cast("long").alias("score"), *COUNT_COLUMNS
    )
