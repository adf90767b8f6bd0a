"""End-to-end tests that chain CLI commands into typical user workflows."""

import pyarrow.parquet as pq
import pytest

from tests.archives import write_lines
from tests.support import assert_matches_sql, assert_same_rows
from threadtone import catalog, cli
from threadtone.operators.forum import with_shares
from threadtone.operators.summaries import summarize
from threadtone.plans import (
    charts_sql,
    ingest_sql,
    merge_sql,
    refresh_sql,
    reports_sql,
    scoring_sql,
)
from threadtone.plans.adhoc import register_views
from threadtone.plans.backfill import MonthlyFlags
from threadtone.plans.scoring import load_scored_archive
from threadtone.plans.study import sentiment_study_from_files
from threadtone.sources.model_store import ModelFolder, load_latest_model
from threadtone.sources.report_files import REPORT_KEYS, read_report
from threadtone.sources.tables import Archive
from threadtone.sources.versioned_table import VersionedTable

pytestmark = pytest.mark.usefixtures("spark")


def run(*args):
    cli.main(list(map(str, args)))


def write_raw_files(archive_dir, output_dir):
    paths_by_table = {
        "comment_dump_lines": "comments/dump.json.bz2",
        "submission_dump_lines": "submissions/dump.json.bz2",
        "label_file_lines": "labels/labels.csv",
    }
    for table, relative_path in paths_by_table.items():
        lines = pq.read_table(f"{archive_dir}/{table}.parquet").sort_by("line_id")
        write_lines(output_dir / relative_path, lines["raw_line"].to_pylist())
    return output_dir


def load_archive(raw_dir, archive_dir):
    run("load", "comments", raw_dir / "comments", archive_dir)
    run("load", "submissions", raw_dir / "submissions", archive_dir)
    run("load", "labels", raw_dir / "labels", archive_dir)
    return archive_dir


@pytest.fixture(scope="module")
def delivery(awkward_archive, tmp_path_factory):
    return write_raw_files(awkward_archive, tmp_path_factory.mktemp("delivery"))


def test_list_describes_every_query(capsys):
    run("list")
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        {"sentiment_by_day", "stream_top_titles"}
        < descriptions.keys()
        == catalog.discover_queries().keys()
    )
    assert all(description.endswith(".") for description in descriptions.values())


def test_study_matches_load_train_score_report_sequence(spark, delivery, tmp_path):
    input_dirs = [
        delivery / dataset for dataset in ("comments", "submissions", "labels")
    ]
    options = ["--seed", 7, "--penalties", 0.5]
    run("study", *input_dirs, tmp_path / "study")
    with pytest.raises(SystemExit, match="already exists"):
        run("study", *input_dirs, tmp_path / "study", *options)
    run("study", *input_dirs, tmp_path / "study", *options, "--overwrite")

    archive_dir = load_archive(delivery, tmp_path / "archive")
    run("train", archive_dir, tmp_path / "model", *options)
    run("score", archive_dir, tmp_path / "flags", "--model", tmp_path / "model")
    run("report", tmp_path / "flags", tmp_path / "reports")
    for report in REPORT_KEYS:
        report_dirs = [f"{tmp_path}/study/reports", f"{tmp_path}/reports"]
        assert_same_rows(
            *[read_report(spark, path, report).collect() for path in report_dirs]
        )


def test_study_trains_predictive_model_on_sample_data(spark, data_root, tmp_path):
    source_dir = f"{data_root}/sf0.1"
    report_rows = sentiment_study_from_files(
        spark, source_dir, f"{tmp_path}/study"
    ).collect()
    split_metrics = (
        ModelFolder(spark, f"{tmp_path}/study/model").load().notes["evaluation"]
    )
    assert [
        split["auc"] >= 0.75 for split in split_metrics if split["half"] == "test"
    ] == [True, True]
    title_shares = [
        (row.positive, row.negative) for row in report_rows if row.report == "title"
    ]
    assert all(len(set(shares)) > 1 for shares in zip(*title_shares))

    archive_dir = load_archive(
        write_raw_files(source_dir, tmp_path / "delivery"), tmp_path / "archive"
    )
    run("score", archive_dir, tmp_path / "flags", "--model", tmp_path / "study/model")
    flags_df = spark.read.parquet(f"{tmp_path}/flags")
    assert_same_rows(report_rows, with_shares(summarize(flags_df)).collect())


def test_load_builds_archive_from_raw_files(spark, awkward_archive, delivery, tmp_path):
    archive = Archive(spark, str(load_archive(delivery, tmp_path)))
    sql_by_table = {
        "forum_comments": ingest_sql.INGEST_COMMENT_DUMP,
        "forum_submissions": ingest_sql.INGEST_SUBMISSION_DUMP,
    }
    for table, sql in sql_by_table.items():
        assert_matches_sql(archive.table(table), awkward_archive, sql)
    assert "flagged_comments" not in register_views(spark, archive.folder)


def test_score_report_charts_sequence_matches_reference_sql(
    spark, awkward_archive, tmp_path
):
    run("score", awkward_archive, tmp_path / "flags")
    run("report", tmp_path / "flags", tmp_path / "reports")
    run("charts", awkward_archive, tmp_path / "reports", tmp_path / "charts")
    points_df = spark.read.parquet(f"{tmp_path}/charts/points")
    assert_matches_sql(points_df, awkward_archive, charts_sql.CHART_TABLES_FROM_REPORTS)


def test_user_errors_exit_with_clear_message(awkward_archive, tmp_path):
    missing_path = tmp_path / "unused"
    error_cases = {
        "No complete model": [
            "score",
            awkward_archive,
            missing_path,
            "--model",
            missing_path,
        ],
        "with --model": ["score", tmp_path, missing_path],
        "already exists": ["score", awkward_archive, tmp_path],
        "no negative": ["train", awkward_archive, missing_path, "--penalties", -1],
        "does not exist": ["query", "strip_urls", tmp_path],
        "writes nothing": [
            "query",
            "strip_urls",
            awkward_archive,
            "--output",
            missing_path,
        ],
    }
    for message, args in error_cases.items():
        with pytest.raises(SystemExit, match=message):
            run(*args)


def test_score_delivery(spark, awkward_archive, delivery, tmp_path):
    run("score-delivery", awkward_archive, delivery, tmp_path)
    flags_df = spark.read.parquet(f"{tmp_path}/flags")
    assert_matches_sql(flags_df, awkward_archive, scoring_sql.SCORE_DUMP_FILES)


def test_backfill(spark, awkward_archive, tmp_path):
    run("backfill", awkward_archive, tmp_path)
    flags_df = MonthlyFlags(spark, str(tmp_path)).read().drop("month")
    assert_matches_sql(flags_df, awkward_archive, scoring_sql.SCORE_COMMENTS)


def test_refresh(spark, awkward_archive, delivery, tmp_path):
    run("refresh", awkward_archive, delivery, tmp_path)
    daily_df = VersionedTable.open(spark, f"{tmp_path}/days").read()
    assert_matches_sql(daily_df, awkward_archive, refresh_sql.REFRESH_DAILY_SENTIMENT)


def test_merge_builds_archive_of_latest_records(
    spark, awkward_archive, delivery, tmp_path
):
    run("merge", awkward_archive, delivery, tmp_path)
    run("compact", tmp_path / "forum_comments.parquet")
    reference_sql = f"SELECT * EXCLUDE (status) FROM ({merge_sql.MERGE_COMMENT_DUMP})"
    comments_df = Archive(spark, str(tmp_path)).table("forum_comments")
    assert_matches_sql(comments_df, awkward_archive, reference_sql)

    model = load_latest_model(Archive(spark, awkward_archive))
    daily_df = load_scored_archive(spark, str(tmp_path), model).shares("day")
    assert_matches_sql(daily_df, awkward_archive, refresh_sql.REFRESH_DAILY_SENTIMENT)


def test_named_query_matches_adhoc_sql_over_views(spark, awkward_archive, tmp_path):
    statement = """
        SELECT state, count(*) AS n_comments, avg(pos) AS positive, avg(neg) AS negative
        FROM flagged_comments WHERE state <> '' GROUP BY state"""
    run("sql", awkward_archive, statement, "--result", tmp_path / "by_sql")
    options = ["--output", tmp_path / "reports", "--result", tmp_path / "by_name"]
    run("query", "sentiment_by_state", awkward_archive, *options)
    assert (tmp_path / "reports/state/state.csv").exists()
    for result_dir in ("by_sql", "by_name"):
        result_df = spark.read.parquet(f"{tmp_path}/{result_dir}")
        assert_matches_sql(result_df, awkward_archive, reports_sql.SENTIMENT_BY_STATE)
