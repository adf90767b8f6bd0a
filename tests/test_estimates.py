"""Tests that approximate and sampled jobs match exact results within their stated error bounds."""

import math
from dataclasses import replace

import pytest

from tests.archives import DAY, MAY_2017, comment, submission, write_archive
from tests.support import assert_same_rows, run_sql, settings
from threadtone.operators.sampling import sampled_shares
from threadtone.plans import monitoring, text, trends
from threadtone.plans.scoring import load_scored_archive
from threadtone.plans.shared_sql import MONTH, SCORED, SHARES, TERMS


@pytest.fixture(params=["sample_archive", "awkward_archive", "empty_archive"])
def archive(request):
    return request.getfixturevalue(request.param)


def get_exact_results(archive_dir, sql, n_keys):
    rows = [tuple(row.values()) for row in run_sql(archive_dir, sql).to_pylist()]
    return {row[:n_keys]: row[n_keys:] for row in rows}


def test_distinct_terms(spark, archive):
    sql = f"""
        WITH {TERMS}
        SELECT month, n, count(*), count(DISTINCT term)
        FROM (SELECT body, unnest([{MONTH}, 'all']) AS month FROM forum_comments)
        JOIN grams ON body = text GROUP BY month, n"""
    exact_counts = get_exact_results(archive, sql, 2)
    rows = text.approx_distinct_terms(spark, archive).collect()
    assert sorted((row.month, row.n) for row in rows) == sorted(exact_counts)
    for row in rows:
        occurrences, n_distinct = exact_counts[row.month, row.n]
        assert row.occurrences == occurrences
        assert row.distinct_terms == pytest.approx(n_distinct, rel=0.05, abs=2)


def test_frequent_terms(spark, archive):
    sql = f"""
        WITH {TERMS}
        SELECT n, term, count(*), (sum(count(*)) OVER (PARTITION BY n))::BIGINT
        FROM forum_comments JOIN grams ON body = text GROUP BY n, term"""
    exact_counts = get_exact_results(archive, sql, 2)
    rows = text.approx_frequent_terms(spark, archive).collect()
    heavy_hitters = {
        key for key, (count, total) in exact_counts.items() if count >= total / 1000
    }
    assert heavy_hitters <= {(row.n, row.term) for row in rows}
    for row in rows:
        count, total = exact_counts[row.n, row.term]
        assert row.total == total and count >= total / 2000
        assert count - total / 10_000 <= row.occurrences <= count


def test_probability_quantiles(spark, archive):
    sql = f"""
        WITH {SCORED}
        SELECT month, unnest(['positive', 'negative']),
               unnest([list_sort(list(p_positive)), list_sort(list(p_negative))])
        FROM dated JOIN newest_odds USING (body) GROUP BY month"""
    sorted_probabilities = get_exact_results(archive, sql, 2)
    rows = monitoring.approx_probability_quantiles(spark, archive).collect()
    assert len(rows) == len(sorted_probabilities) * len(monitoring.PERCENTILES)
    for row in rows:
        (values,) = sorted_probabilities[row.month, row.target]
        lower_bound = values[max(len(values) * (row.pct - 1) // 100, 1) - 1]
        upper_bound = values[math.ceil(len(values) * (row.pct + 1) / 100) - 1]
        assert row.n_comments == len(values)
        assert lower_bound - 1e-12 <= row.probability <= upper_bound + 1e-12


def assert_sample_is_representative(spark, archive_dir):
    exact_by_month = get_exact_results(
        archive_dir,
        f"WITH {SCORED} SELECT month, {SHARES} FROM candidates GROUP BY 1",
        1,
    )
    rows = trends.sampled_monthly_sentiment(spark, archive_dir).collect()
    assert len(rows) == len(exact_by_month)
    for month, n_comments, n_sampled, *shares in rows:
        population_size, *exact_shares = exact_by_month[(month,)]
        assert n_comments == population_size
        assert n_sampled == pytest.approx(
            population_size / 10, abs=2 * math.sqrt(population_size)
        )
        if n_sampled:
            assert shares == pytest.approx(exact_shares, abs=2.5 / math.sqrt(n_sampled))
        else:
            assert shares == [None, None]
    return rows


def test_sampled_sentiment(spark, archive):
    assert_sample_is_representative(spark, archive)


def test_sample_is_robust_to_duplicates_and_row_order(spark, tmp_path):
    comments = [comment(f"c{n}", ["great", "awful"][n % 2]) for n in range(3000)]
    comments += [comment("copied", "great")] * 3000 + [
        comment("multiplied", "awful", "s2")
    ]
    submissions = [submission("s1")] + [submission("s2")] * 3000
    samples = []
    for step in (1, -1):
        archive_dir = tmp_path / str(step)
        write_archive(
            archive_dir, forum_comments=comments[::step], forum_submissions=submissions
        )
        with settings(spark, {"spark.sql.shuffle.partitions": str(4 + step)}):
            samples.append(assert_sample_is_representative(spark, str(archive_dir)))
    assert_same_rows(*samples)


def test_sample_is_unbiased_with_many_heavily_duplicated_threads(spark, tmp_path):
    n_threads, n_copies, n_months = 16_000, 300, 8
    comments = [
        comment(f"c{n}", body, f"s{n}", created_utc=MAY_2017 + n % n_months * 31 * DAY)
        for n, body in enumerate(
            ["great"] * (n_threads // 4) + ["awful"] * (3 * n_threads // 4)
        )
    ]
    forum = load_scored_archive(spark, write_archive(tmp_path, forum_comments=comments))
    submissions_df = spark.range(n_threads * n_copies).selectExpr(
        f"concat('s', id % {n_threads}) AS id", "'A title' AS title", "1L AS score"
    )
    rows = sampled_shares(
        replace(forum, submissions=submissions_df), "month", 0.1
    ).collect()
    assert [row[1:] for row in rows] == [(600_000, 60_000, 0.25, 0.75)] * n_months
