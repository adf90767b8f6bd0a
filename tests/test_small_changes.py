"""Tests that the cost of an incremental load or micro-batch scales with its size, not history."""

import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col, isnull, lit, nullif

from tests.archives import (
    MISDATED_TIMESTAMP,
    comment,
    append_table_file,
    make_dataframe,
    make_auxiliary_tables,
    submission,
)
from tests.support import assert_same_rows, get_queries_with_reference_sql, settings
from threadtone.operators.prefilter import build_key_prefilter
from threadtone.plans.merge import LatestVersions
from threadtone.plans.refresh import DailySentiment
from threadtone.sources.model_store import load_latest_model
from threadtone.sources.schemas import COMMENTS
from threadtone.sources.tables import Archive

N = 20_000
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
TWENTY_FILES_CONF = {"spark.sql.files.maxRecordsPerFile": str(N // 20)}


def comments(ids, **fields):
    """Build one comment per numeric ID, assigned to submission ``id % N``."""
    return [comment(f"c{n:06d}", "great", f"s{n % N:06d}", **fields) for n in ids]


def submissions():
    return [submission(f"s{n:06d}", f"title {n}") for n in range(N)]


def get_shuffle_sizes(spark):
    """Return the on-disk size in bytes of each of the session's shuffles, keyed by shuffle ID."""
    manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    sizes = Counter()
    for local_dir in manager.localDirs():
        for file in Path(local_dir.getPath()).glob("*/shuffle_*.data"):
            try:
                sizes[re.match(r"shuffle_(\d+)", file.name)[1]] += file.stat().st_size
            except FileNotFoundError:
                continue
    return sizes


def measure_max_shuffle_bytes(spark, action):
    before = get_shuffle_sizes(spark)
    action()
    return max(
        (size for id, size in get_shuffle_sizes(spark).items() if id not in before),
        default=0,
    )


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000).select(nullif("id", lit(5)).alias("id"))
    keys_df = df.where(isnull("id") | (col("id") % 50 == 0))
    matched_ids = {row.id for row in df.where(build_key_prefilter(keys_df)).collect()}
    assert {None, *range(0, 100_000, 50)} <= matched_ids and len(matched_ids) < 2500
    assert df.where(build_key_prefilter(keys_df.where("id IS NULL"))).collect() == [
        (None,)
    ]
    assert df.where(build_key_prefilter(keys_df.limit(0))).isEmpty()


def test_saturated_prefilter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr("threadtone.operators.prefilter.MAX_WORDS", 4)
    keys_df = spark.range(500).selectExpr(
        "string(id)", "date_from_unix_date(id * 40000) AS day"
    )
    assert keys_df.where(build_key_prefilter(keys_df)).count() == 500


def test_merge_rewrites_only_affected_files(spark, tmp_path):
    latest = LatestVersions(spark, str(tmp_path), COMMENTS)

    def merge_and_count_rewrites(ids, **fields):
        files_before = set(latest.table.files())
        latest.merge(make_dataframe(spark, "forum_comments", comments(ids, **fields)))
        return len(files_before - set(latest.table.files()))

    with settings(spark, TWENTY_FILES_CONF):
        merge_and_count_rewrites(range(N))
        assert len(latest.table.files()) >= 20
        assert (
            merge_and_count_rewrites(
                range(0, N, 400), retrieved_on=MISDATED_TIMESTAMP - 1, score=-1
            )
            == 0
        )
        for step in (1, 2, 3):
            recent_ids = range(N - 50, N + 10 * step)
            assert (
                1
                <= merge_and_count_rewrites(
                    recent_ids, retrieved_on=MISDATED_TIMESTAMP + step, score=2
                )
                <= 2
            )
    assert_same_rows(
        latest.read().groupBy("score").count().collect(), [(1, N - 50), (2, 80)]
    )


def test_incremental_refresh_shuffles_and_rewrites_only_affected_data(
    spark, empty_archive, tmp_path
):
    daily = DailySentiment(
        spark, str(tmp_path), load_latest_model(Archive(spark, empty_archive))
    )

    def measure_refresh(new_comments, new_submissions):
        comments_df = make_dataframe(spark, "forum_comments", new_comments)
        submissions_df = make_dataframe(spark, "forum_submissions", new_submissions)
        return measure_max_shuffle_bytes(
            spark, lambda: daily.apply(comments_df, submissions_df)
        )

    with settings(spark, NO_BROADCAST_CONF | TWENTY_FILES_CONF):
        initial_bytes = measure_refresh(
            comments(range(N)) + comments(range(N, N + 5), created_utc=0), submissions()
        )
        files_before = set(daily.flags.files())
        upserts = comments(
            range(N, N + 10), created_utc=0, retrieved_on=MISDATED_TIMESTAMP + 1
        )
        incremental_bytes = measure_refresh(upserts, [submission("new")])
    assert incremental_bytes < initial_bytes / 20
    assert len(files_before - set(daily.flags.files())) == 1
    assert sorted(row.n_comments for row in daily.days.read().collect()) == [10, N]


@pytest.mark.parametrize(
    "name",
    [
        "stream_latest_comments",
        "stream_score_comments",
        "stream_daily_sentiment",
        "stream_top_titles",
        "stream_first_day_reactions",
    ],
)
def test_small_micro_batch_does_not_shuffle_all_submissions_or_history(
    spark, tmp_path, name
):
    query, _ = get_queries_with_reference_sql()[name]
    for table, rows in (
        make_auxiliary_tables() | {"forum_submissions": submissions()}
    ).items():
        append_table_file(tmp_path, table, rows)

    def measure_batch(ids):
        append_table_file(tmp_path, "forum_comments", comments(ids))
        return measure_max_shuffle_bytes(
            spark, lambda: query(spark, str(tmp_path), f"{tmp_path}/job")
        )

    with settings(spark, NO_BROADCAST_CONF | TWENTY_FILES_CONF):
        initial_bytes = measure_batch(range(N))
        incremental_bytes = measure_batch(range(2 * N - 10, 2 * N))
    assert incremental_bytes < initial_bytes / 10
