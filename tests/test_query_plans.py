"""Tests for physical plan properties that determine whether a job scales to large archives."""

import re

import pytest

from tests.support import CLUSTER_SCALE_CONF, settings
from threadtone.operators.summaries import summarize
from threadtone.plans import (
    breakdowns,
    charts,
    features,
    monitoring,
    selection,
    text,
    trends,
)
from threadtone.plans.scoring import load_scored_archive

# With splits this small, the test archive is treated as a large input and is not repartitioned.
LARGE_INPUT_CONF = {**CLUSTER_SCALE_CONF, "spark.sql.files.maxPartitionBytes": "64"}


def several_reports(spark, archive):
    return summarize(
        load_scored_archive(spark, archive), ["day", "state", "comment_score"]
    )


def flagged_candidates(spark, archive):
    return load_scored_archive(spark, archive).candidates()


@pytest.fixture
def plan_steps(spark, awkward_archive, capsys):
    """Return a function listing a query's plan nodes for a large input as ``(name, details)``."""

    def get_plan_nodes(query):
        with settings(spark, LARGE_INPUT_CONF):
            query(spark, awkward_archive).explain("formatted")
        return re.findall(
            r"^\(\d+\) (\w+)(.*?)\n\n", capsys.readouterr().out, re.M | re.S
        )

    return get_plan_nodes


@pytest.mark.parametrize(
    "query",
    [
        several_reports,
        flagged_candidates,
        charts.daily_series,
        trends.monthly_driving_terms,
        trends.sampled_monthly_sentiment,
        trends.sentiment_shift_days,
        breakdowns.title_word_sentiment,
        monitoring.compare_saved_models,
        monitoring.vocabulary_coverage_by_month,
    ],
)
def test_bodies_are_scored_once_and_never_shuffled(plan_steps, query):
    nodes = plan_steps(query)
    names = [name for name, _ in nodes]
    assert names.count("ArrowEvalPython") == 1
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"} & set(
        names
    )
    assert not [
        details for name, details in nodes if "Exchange" in name and "body#" in details
    ]


def test_scans_use_predicate_pushdown_and_column_pruning(plan_steps):
    scans = [
        details
        for name, details in plan_steps(trends.state_month_rollup)
        if name == "Scan"
    ]
    (comments_scan,) = [scan for scan in scans if "body" in scan]
    assert (
        "Not(StringContains(body,/s))" in comments_scan
        and "In(author_flair_text" in comments_scan
    )
    assert "parent_id" not in comments_scan and not any(
        "title" in scan for scan in scans
    )


@pytest.mark.parametrize(
    "query",
    [text.comment_ngrams, text.ngrams_with_contractions, selection.state_from_flair],
)
def test_row_level_jobs_avoid_python_udfs_and_shuffles(plan_steps, query):
    assert {name for name, _ in plan_steps(query)} <= {
        "Scan",
        "ColumnarToRow",
        "Project",
    }


def test_top_n_applies_partial_limit_before_shuffle(plan_steps):
    limits = [
        details
        for name, details in plan_steps(trends.top_busy_titles)
        if "GroupLimit" in name
    ]
    assert "Partial" in limits[0]


def test_unlabeled_comments_are_filtered_before_shuffle(plan_steps):
    nodes = plan_steps(features.labeled_comments)
    names, details = zip(*[node for node in nodes if "body#" in node[1]])
    scan = details[names.index("Scan")]
    first_filter = details[names.index("Filter")]
    assert (
        names.index("Filter") < names.index("Exchange")
        and "xxhash64(id#" in first_filter
    )
    assert "IsNotNull(body)" in scan and "GreaterThanOrEqual(id," in scan
