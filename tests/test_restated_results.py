"""Tests that jobs with reference SQL match it on sample, edge-case and empty archives."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import (
    CLUSTER_SCALE_CONF,
    assert_matches_sql,
    get_queries_with_reference_sql,
)

QUERIES = get_queries_with_reference_sql()


@pytest.fixture(scope="module")
def cases(spark, sample_archive, awkward_archive, empty_archive):
    """Pair each archive with a session. The edge-case archive uses large-input query plans."""
    cluster_scale_session = spark.newSession()
    for setting in CLUSTER_SCALE_CONF.items():
        cluster_scale_session.conf.set(*setting)
    return {
        "sample": (spark, sample_archive),
        "awkward": (cluster_scale_session, awkward_archive),
        "empty": (spark, empty_archive),
    }


@pytest.fixture(scope="module", params=QUERIES)
def comparisons(request, cases):
    """Return a future per case for one query's SQL comparison, run concurrently to save time."""
    query, sql = QUERIES[request.param]

    def compare(session, archive):
        assert_matches_sql(query(session, archive), archive, sql)

    with ThreadPoolExecutor() as pool:
        return {name: pool.submit(compare, *case) for name, case in cases.items()}


@pytest.mark.parametrize("archive", ["sample", "awkward", "empty"])
def test_result_matches_reference_sql(comparisons, archive):
    comparisons[archive].result()
