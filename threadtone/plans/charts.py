"""Datasets for the time series chart, the three state maps and the two score plots."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, datediff, isnull, lag, lit, row_number

from threadtone.functions.rows import explode_rows
from threadtone.operators.forum import with_shares
from threadtone.operators.summaries import SCORE_REPORTS, score_totals
from threadtone.plans.reports import publish_reports, state_shares
from threadtone.plans.scoring import load_scored_archive
from threadtone.runtime import run_concurrently, new_run_folder
from threadtone.sources.report_files import read_report
from threadtone.sources.tables import Archive, store

# Days whose comments are known to be misdated, and regions excluded from the maps.
ERRONEOUS_DAYS = (date(2018, 12, 31),)
UNMAPPED_REGIONS = ("District of Columbia", "Puerto Rico")


def _is_plottable_day(day: Column, excluded: Sequence[date]) -> Column:
    return day.isNotNull() & ~day.isin(*excluded)


def _unpivot_shares() -> Column:
    return explode_rows(
        [
            {"series": "Positive", "share": col("positive")},
            {"series": "Negative", "share": col("negative")},
        ]
    )


def time_series(
    days: DataFrame, excluded: Sequence[date] = ERRONEOUS_DAYS
) -> DataFrame:
    """Return daily shares numbered in date order, with the gap in days since the previous row."""
    # An unpartitioned window is safe: there is one row per day, regardless of archive size.
    day_window = Window.orderBy("day")
    return days.where(_is_plottable_day(col("day"), excluded)).select(
        "day",
        row_number().over(day_window).alias("place"),
        datediff("day", lag("day").over(day_window)).alias("gap_days"),
        "positive",
        "negative",
    )


def state_map(states: DataFrame, shapes: DataFrame) -> DataFrame:
    """Return each mapped state's shares, their difference, and that difference scaled to [0, 1].

    A state without a row in ``states`` is marked ``missing`` and has null values.
    """
    difference = col("positive") - col("negative")
    return (
        shapes.where(~col("region_name").isin(*UNMAPPED_REGIONS))
        .groupBy(col("region_name").alias("state"))
        .agg(count("*").alias("n_shapes"))
        .join(states.select("state", "positive", "negative"), "state", "left")
        .withColumns(
            {
                "difference": difference,
                "difference_shade": (difference + 1) / 2,
                "missing": isnull("positive"),
            }
        )
    )


def build_charts(
    spark: SparkSession, reports_dir: str, shapes: DataFrame, output: str
) -> DataFrame:
    """Build all chart points from the published CSV reports in ``reports_dir``, without rescoring.

    Writes and returns ``output/points`` (``chart``, ``x``, ``series``, ``share`` and, for the maps,
    ``shade``), and lists the mapped states that lack data in ``output/states_without_data``.
    """

    def select_points(
        chart: str, df: DataFrame, x: Column, series: Column
    ) -> DataFrame:
        return df.select(lit(chart).alias("chart"), x.cast("string").alias("x"), series)

    states = state_map(read_report(spark, reports_dir, "state"), shapes)
    map_series = explode_rows(
        {"series": series, "share": col(share), "shade": col(shade)}
        for series, share, shade in [
            ("Positive", "positive", "positive"),
            ("Negative", "negative", "negative"),
            ("Difference", "difference", "difference_shade"),
        ]
    )
    day = col("date").try_cast("date")
    days = read_report(spark, reports_dir, "day").where(
        _is_plottable_day(day, ERRONEOUS_DAYS)
    )
    charts = [
        select_points("state", states, col("state"), map_series),
        select_points("day", days, day, _unpivot_shares()),
    ]
    for report in SCORE_REPORTS:
        scores = read_report(spark, reports_dir, report).dropna(subset=report)
        charts.append(select_points(report, scores, col(report), _unpivot_shares()))
    all_points = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), charts)
    stored_points, _ = run_concurrently(
        spark,
        lambda: store(all_points, f"{output}/points"),
        lambda: store(
            states.where("missing").select("state"), f"{output}/states_without_data"
        ),
    )
    return stored_points


def daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily sentiment time series with date gaps, excluding null and misdated days."""
    return time_series(load_scored_archive(spark, data_dir).shares("day"))


def state_map_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values for the three state maps, including states that have no data."""
    shapes = Archive(spark, data_dir).table("map_shapes")
    return state_map(state_shares(load_scored_archive(spark, data_dir)), shapes)


def score_scatter_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one scatter point per comment or submission score and series, with comment counts."""
    shares = with_shares(score_totals(load_scored_archive(spark, data_dir)))
    return shares.select("score_kind", "score", _unpivot_shares(), "n_comments")


def chart_tables_from_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the day, state and score reports, then build the charts from those files alone."""
    folder = output or new_run_folder(spark, "charts")
    report_names = ("day", "state", *SCORE_REPORTS)
    publish_reports(
        spark,
        load_scored_archive(spark, data_dir),
        f"{folder}/reports",
        reports=report_names,
    )
    shapes = Archive(spark, data_dir).table("map_shapes")
    return build_charts(spark, f"{folder}/reports", shapes, f"{folder}/charts")
