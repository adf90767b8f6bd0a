"""Tests that jobs maintaining tables recover correctly from a failure before each commit."""

from dataclasses import replace

import pytest

from tests.archives import (
    DAY,
    MAY_2017,
    MISDATED_TIMESTAMP,
    comment,
    make_dataframe,
    submission,
    write_archive,
)
from tests.support import (
    SimulatedJobFailure,
    assert_matches_sql,
    assert_same_rows,
    settings,
    stopping_before_commits,
)
from threadtone.operators.forum import ScoredForum
from threadtone.plans import backfill_sql, merge_sql, refresh_sql, scoring_sql
from threadtone.plans.backfill import MonthlyFlags, resume_monthly_scoring
from threadtone.plans.merge import LatestVersions
from threadtone.plans.refresh import DailySentiment, refresh_daily_sentiment
from threadtone.plans.scoring import load_scored_archive
from threadtone.sources.json_dumps import parse_valid_rows
from threadtone.sources.model_store import build_model_from_tables, load_latest_model
from threadtone.sources.schemas import SUBMISSIONS
from threadtone.sources.tables import Archive, store


def test_backfill_rewrites_partial_months_and_skips_completed_months(
    spark, awkward_archive, tmp_path
):
    forum = load_scored_archive(spark, awkward_archive)
    table = MonthlyFlags(spark, str(tmp_path))
    initial_months = table.backfill(forum, max_months=3)
    completed_months = table.complete_months()
    committed_rows = table.read().collect()
    with stopping_before_commits(), pytest.raises(SimulatedJobFailure):
        table.backfill(forum)
    assert_same_rows(table.read().collect(), committed_rows)

    remaining_months = MonthlyFlags(spark, str(tmp_path)).backfill(
        forum, months_per_step=2
    )
    assert remaining_months and not set(remaining_months) & set(initial_months)
    assert completed_months.items() < table.complete_months().items()
    assert table.backfill(forum) == []
    assert_matches_sql(
        table.read().drop("month"), awkward_archive, scoring_sql.SCORE_COMMENTS
    )
    counts_df = resume_monthly_scoring(spark, awkward_archive, str(tmp_path))
    assert_matches_sql(counts_df, awkward_archive, backfill_sql.RESUME_MONTHLY_SCORING)


def test_merge_is_atomic_and_idempotent(spark, awkward_archive, tmp_path):
    archive = Archive(spark, awkward_archive)
    table = LatestVersions(spark, str(tmp_path), SUBMISSIONS)
    updates_df = parse_valid_rows(archive.table("submission_dump_lines"), SUBMISSIONS)
    table.merge(archive.table("forum_submissions"))
    initial_rows = table.read().collect()
    with stopping_before_commits(), pytest.raises(SimulatedJobFailure):
        table.merge(updates_df)
    assert_same_rows(table.read().collect(), initial_rows)

    assert_matches_sql(
        table.merge(updates_df), awkward_archive, merge_sql.MERGE_SUBMISSION_DUMP
    )
    merged_rows = table.read().collect()
    assert {row.status for row in table.merge(updates_df).collect()} == {"kept"}
    assert_same_rows(table.read().collect(), merged_rows)


def test_refresh_recovers_from_failure_before_each_commit(
    spark, awkward_archive, tmp_path
):
    def refresh():
        return refresh_daily_sentiment(spark, awkward_archive, str(tmp_path))

    with stopping_before_commits() as retry_until_success:
        daily_df = retry_until_success(refresh)
    assert_matches_sql(daily_df, awkward_archive, refresh_sql.REFRESH_DAILY_SENTIMENT)
    assert_same_rows(refresh().collect(), daily_df.collect())


def test_refresh_updates_inserts_and_deletes_daily_rows(spark, empty_archive, tmp_path):
    daily = DailySentiment(
        spark, str(tmp_path), load_latest_model(Archive(spark, empty_archive))
    )

    def make_comment(day, body, submission_id="s1", **fields):
        return comment(
            f"c{day}",
            body,
            submission_id,
            created_utc=MAY_2017 + (day - 1) * DAY,
            **fields,
        )

    def apply_batch(comments, submission_id):
        submissions_df = make_dataframe(
            spark, "forum_submissions", [submission(submission_id)]
        )
        daily.apply(make_dataframe(spark, "forum_comments", comments), submissions_df)
        return {row.day.day: row.positive for row in daily.days.read().collect()}

    initial_comments = [make_comment(day, "great") for day in (1, 2, 3)] + [
        make_comment(4, "great", "late")
    ]
    assert apply_batch(initial_comments, "s1") == {1: 1, 2: 1, 3: 1}
    edited = make_comment(1, "awful", retrieved_on=MISDATED_TIMESTAMP + 1)
    edited_to_quote = make_comment(2, "&gt; great", retrieved_on=MISDATED_TIMESTAMP + 1)
    stale = make_comment(3, "awful", retrieved_on=MISDATED_TIMESTAMP - 1)
    assert apply_batch([edited, edited_to_quote, stale], "late") == {1: 0, 3: 1, 4: 1}


@pytest.mark.parametrize("difference", ["thresholds", "weights"])
def test_resuming_with_different_model_raises(
    spark, empty_archive, tmp_path, difference
):
    forum = load_scored_archive(spark, empty_archive)
    archive = Archive(spark, empty_archive)
    other_model = replace(forum.model, thresholds={"positive": 0.9, "negative": 0.9})
    if difference == "weights":
        older_row = archive.table("saved_models").where("model_id = 2").first()
        other_model = build_model_from_tables(
            {"": older_row}, archive.table("saved_model_terms")
        )
        assert other_model.intercepts == forum.model.intercepts
    MonthlyFlags(spark, f"{tmp_path}/months").backfill(forum)
    with pytest.raises(FileExistsError, match="another model"):
        MonthlyFlags(spark, f"{tmp_path}/months").backfill(
            replace(forum, model=other_model)
        )
    DailySentiment(spark, f"{tmp_path}/days", forum.model)
    with pytest.raises(FileExistsError, match="another model"):
        DailySentiment(spark, f"{tmp_path}/days", other_model)


def test_backfill_preserves_rows_with_invalid_timestamps(spark, tmp_path):
    timestamps = [MAY_2017 + 31 * DAY * month for month in range(4)]
    timestamps += [MAY_2017 * 1000, MAY_2017 * 10**9, -(2**63), None]
    comments = [comment(f"c{n}", created_utc=ts) for n, ts in enumerate(timestamps)]
    archive = write_archive(
        tmp_path, forum_comments=comments, forum_submissions=[submission("s1")]
    )
    forum = load_scored_archive(spark, archive)
    table = MonthlyFlags(spark, f"{tmp_path}/months")
    table.backfill(forum)
    assert table.read().count() == len(timestamps)
    assert_same_rows(table.read().drop("month").collect(), forum.candidates().collect())


def make_monthly_comments():
    return [
        comment(f"c{n}", "great", created_utc=MAY_2017 + 31 * DAY * n)
        for n in range(12)
    ]


@pytest.fixture
def step_inputs(monkeypatch):
    """Return a list that records the comment input files of each backfill step."""
    input_files = []
    original_candidates = ScoredForum.candidates

    def record_input_files(forum):
        input_files.append(set(forum.comments.inputFiles()))
        return original_candidates(forum)

    monkeypatch.setattr(ScoredForum, "candidates", record_input_files)
    return input_files


def test_backfill_steps_do_not_rescan_unsorted_archive(spark, tmp_path, step_inputs):
    # Synthetic edge cases. The earliest months have only null bodies, so nothing to score.
    edge_cases = [comment(f"n{n}", None, created_utc=31 * DAY * n) for n in range(3)]
    edge_cases += [
        comment("empty", ""),
        comment("orphan", link_id=None),
        comment(None, "great"),
    ]
    edge_cases += [
        comment(f"t{ts}", created_utc=ts) for ts in (None, -(2**63), 2**63 - 1)
    ]
    comments = (make_monthly_comments() + edge_cases) * 2
    submissions = [submission("s1")] * 2
    archive = write_archive(
        tmp_path, forum_comments=comments, forum_submissions=submissions
    )
    resume_monthly_scoring(spark, archive, f"{tmp_path}/months")
    assert len(step_inputs) == 6
    assert not any("forum_comments" in file for files in step_inputs for file in files)
    assert not list(tmp_path.glob("months/_draft*"))
    output_df = MonthlyFlags(spark, f"{tmp_path}/months").read().drop("month")
    assert_same_rows(
        output_df.collect(), load_scored_archive(spark, archive).candidates().collect()
    )


def test_backfill_reads_time_ordered_archive_without_staging(
    spark, tmp_path, step_inputs
):
    archive = write_archive(tmp_path, forum_submissions=[submission("s1")])
    comments_df = make_dataframe(spark, "forum_comments", make_monthly_comments())
    partitioned_df = store(
        comments_df.repartitionByRange(12, "created_utc"), f"{tmp_path}/by_time"
    )
    forum = replace(load_scored_archive(spark, archive), comments=partitioned_df)
    table = MonthlyFlags(spark, f"{tmp_path}/months")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        pending = table.pending_months(forum)
        assert len(table.backfill(forum, pending=pending)) == 12
        assert table.backfill(forum, pending=pending) == []
    assert (
        step_inputs == [set(partitioned_df.inputFiles())] * 4
        and table.read().count() == 12
    )


def test_table_model_digest_is_deterministic_and_distinguishes_models(
    spark, empty_archive
):
    archive = Archive(spark, empty_archive)
    terms_df = archive.table("saved_model_terms")
    model_rows = sorted(archive.table("saved_models").collect())
    older, latest, recomputed = (
        build_model_from_tables({"": model_rows[n]}, terms_df, 1).digest()
        for n in (0, 2, 2)
    )
    assert older != latest == recomputed
