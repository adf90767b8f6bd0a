"""Tests that streaming results do not depend on arrival order, batch boundaries or restarts."""

import random

import pytest

from tests.archives import (
    make_edge_case_tables,
    comment,
    append_table_file,
    make_dataframe,
    label,
    make_auxiliary_tables,
    submission,
    write_archive,
    write_lines,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_queries_with_reference_sql,
    run_sql,
    stopping_before_commits,
)
from threadtone import cli
from threadtone.plans import ingest_sql
from threadtone.plans.merge import LatestVersions
from threadtone.sources.line_files import stream_lines
from threadtone.sources.schemas import COMMENTS
from threadtone.sources.tables import Archive, NotStreamableError
from threadtone.streaming.ingest import CommentLoader, stream_latest_comments
from threadtone.streaming.retraining import (
    RetrainingPipeline,
    Retrainer,
    HotSwapScorer,
    get_model_history,
)

STREAMED_TABLES = {
    "stream_ingest_comment_dump": ["comment_dump_lines"],
    "stream_latest_comments": ["forum_comments"],
    "stream_score_comments": ["forum_comments"],
    "stream_daily_sentiment": ["forum_comments"],
    "stream_state_windows": ["forum_comments"],
    "stream_top_titles": ["forum_comments"],
    "stream_first_day_reactions": ["forum_comments", "forum_submissions"],
}


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_out_of_order_stream_with_restarts_matches_batch(
    spark, awkward_archive, tmp_path, name
):
    query, sql = get_queries_with_reference_sql()[name]
    tables = make_auxiliary_tables() | make_edge_case_tables()
    archive = tmp_path / "archive"
    for table in tables.keys() - STREAMED_TABLES[name]:
        append_table_file(archive, table, tables[table])

    def append_batch(batch_index):
        for table in STREAMED_TABLES[name]:
            shuffled = random.Random(0).sample(tables[table], len(tables[table]))
            append_table_file(archive, table, shuffled[batch_index::2])

    def run_query():
        return query(spark, str(archive), f"{tmp_path}/job")

    append_batch(0)
    run_query()
    append_batch(1)
    with stopping_before_commits() as run_with_restarts:
        result = run_with_restarts(run_query)
    assert_matches_sql(result, awkward_archive, sql)


def test_raw_files_are_ingested_incrementally(spark, awkward_archive, tmp_path):
    raw_lines = [
        row["raw_line"] for row in make_edge_case_tables()["comment_dump_lines"]
    ]
    loader = CommentLoader(spark, f"{tmp_path}/job")
    for batch_index in range(2):
        write_lines(
            tmp_path / f"landing/{batch_index}.json.bz2", raw_lines[batch_index::2]
        )
        batch_stats = loader.catch_up(
            stream_lines(spark, f"{tmp_path}/landing")
        ).collect()
    assert [row.n_good + row.n_bad + row.n_blank for row in batch_stats] == [
        len(raw_lines) / 2
    ] * 2
    assert_matches_sql(
        loader.comments.read(), awkward_archive, ingest_sql.INGEST_COMMENT_DUMP
    )
    rejected = run_sql(awkward_archive, ingest_sql.DUMP_REJECTED_LINES).to_pylist()
    assert_same_rows(
        loader.quarantine.read().select("reason", "raw_line").collect(),
        [
            (row["reason"], row["raw_line"])
            for row in rejected
            if row["source"] == "comments"
        ],
    )


def test_running_scorer_hot_swaps_only_to_better_models(spark, tmp_path):
    bodies = ["great", "awful", "plain"]
    stances = ["1", "-1", "0"]
    comments = [comment(f"c{n}", bodies[n % 3]) for n in range(120)]
    label_batches = [
        [label(f"c{n}", "0") for n in range(2, 60, 3)],
        [label(f"c{n}", stances[n % 3]) for n in range(120)],
        [label("unknown", "1")],
    ]
    archive = Archive(spark, str(tmp_path))
    model_path = f"{tmp_path}/model"
    retrainer = Retrainer(
        f"{tmp_path}/retrainer",
        make_dataframe(spark, "forum_comments", comments),
        model_path,
    )

    def retrain():
        return retrainer.catch_up(archive.stream("comment_labels"))

    append_table_file(tmp_path, "comment_labels", label_batches[0])
    retrain()
    submissions_df = make_dataframe(spark, "forum_submissions", [submission("s1")])
    scorer = HotSwapScorer(f"{tmp_path}/scorer", submissions_df, model_path)
    append_table_file(tmp_path, "forum_comments", comments[:30])
    scoring_query = scorer.start(
        archive.stream("forum_comments"), every="100 milliseconds"
    )
    try:
        scoring_query.processAllAvailable()
        for batch in label_batches[1:]:
            append_table_file(tmp_path, "comment_labels", batch)
            with stopping_before_commits() as run_with_restarts:
                run_with_restarts(retrain)
        new_comments_df = make_dataframe(
            spark, "forum_comments", comments[30:]
        ).coalesce(1)
        new_comments_df.write.mode("append").parquet(
            f"{tmp_path}/forum_comments.parquet"
        )
        # Call twice: the first call may return after a poll that began before the file was written.
        scoring_query.processAllAvailable()
        scoring_query.processAllAvailable()
    finally:
        scoring_query.stop()
    history_df = get_model_history(retrainer, scorer).drop("positive", "negative")
    assert sorted(history_df.collect()) == [
        (0, 20, 0.5, None, True, 1, 30),
        (1, 140, 1.0, 0.5, True, 2, 90),
        (2, 140, 1.0, 1.0, False, None, 0),
    ]


def test_retraining_pipeline_starts_stops_and_resumes_both_queries(spark, tmp_path):
    comments = [comment(f"c{n}", ["great", "awful"][n % 2]) for n in range(60)]
    append_table_file(tmp_path, "forum_comments", comments)
    append_table_file(tmp_path, "forum_submissions", [submission("s1")])
    append_table_file(tmp_path, "comment_labels", [label("c0", "0")])
    cli.main(["retrain", str(tmp_path), f"{tmp_path}/job"])

    append_table_file(
        tmp_path,
        "comment_labels",
        [label(f"c{n}", ["1", "-1"][n % 2]) for n in range(1, 60)],
    )
    append_table_file(tmp_path, "forum_comments", [comment("later", "great")])
    archive = Archive(spark, str(tmp_path))
    tables = archive.table("forum_comments"), archive.table("forum_submissions")
    streams = archive.stream("comment_labels"), archive.stream("forum_comments")
    pipeline = RetrainingPipeline(f"{tmp_path}/job", *tables)
    with pipeline.running(*streams, every="100 milliseconds") as (
        retraining_query,
        scoring_query,
    ):
        scoring_query.processAllAvailable()
        assert retraining_query.isActive
    assert not retraining_query.isActive and not scoring_query.isActive
    history_df = pipeline.history().select(
        "n_examples", "model_version", "n_comments", "positive"
    )
    assert sorted(history_df.collect()) == [(1, 1, 60, 0.0), (60, 2, 1, 1.0)]


def test_merged_table_is_rejected_as_streaming_source(spark, tmp_path):
    merged = LatestVersions(spark, f"{tmp_path}/forum_comments.parquet", COMMENTS)
    merged.merge(make_dataframe(spark, "forum_comments", [comment("c1")]))
    with pytest.raises(NotStreamableError, match="maintained by merges"):
        stream_latest_comments(spark, str(tmp_path))


@pytest.mark.parametrize("name", list(STREAMED_TABLES)[2:])
def test_stream_cannot_resume_with_different_model_weights(
    spark, empty_archive, tmp_path, name
):
    query, _ = get_queries_with_reference_sql()[name]
    query(spark, empty_archive, f"{tmp_path}/job")
    terms = [
        row | {"neg_weight": 0.0}
        for row in make_auxiliary_tables()["saved_model_terms"]
    ]
    with pytest.raises(FileExistsError, match="another model"):
        query(
            spark,
            write_archive(tmp_path / "later", saved_model_terms=terms),
            f"{tmp_path}/job",
        )
