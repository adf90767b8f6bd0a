"""Edge-case tests for column expressions."""

import math

import pytest
from pyspark.sql.functions import col, conv, lit

from threadtone.functions import comments, dates, labels, logistic
from threadtone.runtime import create_inline_table


@pytest.fixture
def assert_maps(spark):
    """Return a function asserting that an expression maps each input to its expected output."""

    def assert_mapping(expression, dtype, expected):
        df = create_inline_table(spark, zip(expected), f"value {dtype}")
        assert dict(df.select("value", expression(col("value"))).collect()) == expected

    return assert_mapping


def test_stance_parses_valid_labels_and_returns_null_otherwise(assert_maps):
    valid = {"1": 1, " +01\t": 1, "-1": -1, "0": 0, "-0": 0}
    invalid = [
        None,
        "",
        "2",
        "11",
        "-99",
        "1.0",
        "n/a",
        "--1",
        "١",
        "\u00a01",
        "9" * 30,
    ]
    assert_maps(labels.stance, "string", valid | dict.fromkeys(invalid))


def test_comment_filter_excludes_quotes_and_sarcasm(assert_maps):
    included = dict.fromkeys(
        ["", "[deleted]", " &gt; a", "> a", "a /S", "a\n&gt; b"], True
    )
    excluded = dict.fromkeys(["&gt", "&gt; a", "a /s", "http://a.test/story"], False)
    assert_maps(comments.in_own_voice, "string", included | excluded | {None: None})


def test_sarcasm_marker_detection(assert_maps):
    marked = dict.fromkeys(["/s", "a /s", "a\r/s.", "/sé", "/sx /s"], True)
    unmarked = dict.fromkeys(["a/s", "/s_", "/s1", "/S", "a\u00a0/s"], False)
    assert_maps(comments.is_marked_sarcasm, "string", marked | unmarked)


def test_state_requires_exact_name_match(assert_maps):
    assert len(set(comments.US_STATES)) == 51
    unmatched = dict.fromkeys(
        [None, "texas", "Ohio ", "District Of Columbia", "Puerto Rico"], ""
    )
    assert_maps(
        comments.state_of,
        "string",
        {name: name for name in comments.US_STATES} | unmatched,
    )


def test_kind_prefix_removal_strips_first_three_characters(assert_maps):
    expected = {"t3_abc": "abc", "abcdef": "def", "🙂🙂🙂x": "x", "t3": "", None: None}
    assert_maps(comments.without_kind, "string", expected)


def test_report_dates_use_utc_calendar_year(assert_maps):
    expected = {
        1_514_736_000: "2017-12-31",
        86_399: "1970-1-1",
        -1: "1969-12-31",
        None: None,
    }
    assert_maps(
        lambda ts: dates.format_report_date(dates.utc_day(ts)), "bigint", expected
    )


def test_utc_month_handles_month_boundary_and_null(assert_maps):
    expected = {1_488_326_399: "2017-02", 1_488_326_400: "2017-03", None: "unknown"}
    assert_maps(dates.utc_month, "bigint", expected)


def test_log_loss_stays_finite(assert_maps):
    expected = {-5000.0: 5000.0, 0.0: pytest.approx(math.log(2)), 5000.0: 0.0}
    assert_maps(lambda z: logistic.log_loss(z, lit(1)), "double", expected)


def test_flag_requires_probability_strictly_above_threshold(spark):
    expected = {-math.inf: 0, 0.0: 0, 1e-9: 1, math.inf: 1}
    scored_df = create_inline_table(spark, zip(expected), "z_positive double")
    assert (
        dict(scored_df.select("*", logistic.flag("positive", 0.5)).collect())
        == expected
    )


def test_fold_assignment_has_expected_proportions_and_depends_on_seed(spark):
    n_ids, comment_id = 40_000, conv("id", 10, 36)
    folds_df = spark.range(n_ids).select(
        labels.assign_fold(comment_id, 1).alias("fold"),
        labels.assign_fold(comment_id, 2).alias("other"),
    )
    proportions = {
        fold: count / n_ids
        for fold, count in folds_df.groupBy("fold").count().collect()
    }
    expected = dict.fromkeys(labels.TRAINING_FOLDS, 0.1) | {labels.TEST_FOLD: 0.5}
    assert proportions == pytest.approx(expected, abs=2 / math.sqrt(n_ids))
    assert abs(folds_df.corr("fold", "other")) < 0.02
