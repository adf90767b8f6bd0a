"""Tests for a join key skewed on both sides, whose billions of pairs must not be materialized."""

import pytest

from tests.archives import MAY_2017, comment, submission, write_archive
from threadtone.plans.reports import publish_sentiment_reports
from threadtone.streaming.reactions import stream_first_day_reactions

N = 60_000


@pytest.fixture(scope="module")
def hot_archive(tmp_path_factory):
    """Write ``N`` comments and ``N`` versions of their submission, varying score and timestamp."""
    comments = [
        comment(f"c{n}", "great", score=n, created_utc=MAY_2017 + n) for n in range(N)
    ]
    submission_versions = [
        submission(
            "s1", f"title {n}", score=n, created_utc=MAY_2017 + n, retrieved_on=n
        )
        for n in range(N)
    ]
    folder = tmp_path_factory.mktemp("hot")
    return write_archive(
        folder, forum_comments=comments, forum_submissions=submission_versions
    )


def test_reports_handle_skewed_thread(spark, hot_archive):
    counts_df = (
        publish_sentiment_reports(spark, hot_archive)
        .groupBy("report", "n_comments")
        .count()
    )
    assert sorted(counts_df.collect()) == [
        ("comment_score", N, N),
        ("day", N * N, 1),
        ("state", N * N, 1),
        ("submission_score", N, N),
        ("title", N, N),
        ("top_negative", N, 10),
        ("top_positive", N, 10),
    ]


def test_first_day_reactions_handle_skewed_thread(spark, hot_archive):
    reactions_df = stream_first_day_reactions(spark, hot_archive)
    assert reactions_df.collect() == [("s1", N * (N + 1) // 2, 1.0, 0.0, 0)]
