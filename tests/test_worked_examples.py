"""Check reports on small synthetic archives against hand-calculated results.

The latest test model flags "great" as positive and "awful" as negative, and does not flag "plain".
"""

from datetime import date
from math import exp, sqrt

import pytest

from tests.archives import (
    DAY,
    MAY_2017,
    MISDATED_TIMESTAMP,
    make_arrival_rows,
    comment,
    label,
    submission,
    write_archive,
)
from tests.support import assert_same_rows
from threadtone.plans import (
    adhoc,
    breakdowns,
    charts,
    features,
    monitoring,
    selection,
    trends,
)

MAY, JUNE = "2017-05", "2017-06"
MAY_1 = date(2017, 5, 1)
MAY_3 = date(2017, 5, 3)
MAY_8 = date(2017, 5, 8)
JUNE_1 = date(2017, 6, 1)

# Body, thread, author, flair, score, days after 1 May, and the manual label.
FORUM_ROWS = [
    ("great", "s1", "ann", "Utah", 4, 0, "1"),
    ("great", "s1", "ann", "Utah", 2, 0, "0"),
    ("awful", "s2", "bob", "Utah", 1, 0, "-1"),
    ("plain", "s1", "[deleted]", "Utah", 1, 0, "1"),
    ("awful", "s2", "bob", "Utah", 0, 2, "-1"),
    ("great", "s2", "cy", "Texas", 10, 7, "1"),
    ("awful", "s1", "ann", "Utah", None, 31, "0"),
    ("plain", "s1", "dee", None, None, 31, "-1"),
]


def make_forum_tables():
    comments, labels = [], []
    for index, (body, thread, author, flair, score, day_offset, stance) in enumerate(
        FORUM_ROWS
    ):
        fields = {"author": author, "author_flair_text": flair, "score": score}
        fields["created_utc"] = MAY_2017 + day_offset * DAY
        comments.append(comment(f"c{index}", body, thread, **fields))
        labels.append(label(f"c{index}", stance))
    submissions = [
        submission("s1", "Tax plan", score=10),
        submission("s2", "Road plan", score=20),
    ]
    return {
        "forum_comments": comments,
        "forum_submissions": submissions,
        "comment_labels": labels,
    }


def make_calibration_row(target, bin_index, n_rows, log_odds, true_rate):
    p = 1 / (1 + exp(-log_odds))
    return (
        target,
        bin_index,
        n_rows,
        p,
        true_rate,
        true_rate * (1 - p) ** 2 + (1 - true_rate) * p**2,
    )


# For both targets, the true positive rate is 2/3 and the false positive rate is 1/5.
CORRECTED_SHARES = [
    ("positive", MAY, 6, 1 / 2, 2 / 3, 1 / 5, 9 / 14),
    ("negative", MAY, 6, 1 / 3, 2 / 3, 1 / 5, 2 / 7),
    ("positive", JUNE, 2, 0.0, 2 / 3, 1 / 5, 0.0),
    ("negative", JUNE, 2, 1 / 2, 2 / 3, 1 / 5, 9 / 14),
]

EXPECTED = {
    monitoring.corrected_monthly_sentiment: CORRECTED_SHARES,
    # The two Utah authors have flag count residuals of +0.8 and -0.8: sqrt(2 * 1.28) = 1.6.
    breakdowns.state_sentiment_margins: [
        ("Utah", 2, 5, 0.4, 1.96 * 1.6 / 5, 0.6, 1.96 * 1.6 / 5),
        ("Texas", 1, 1, 1.0, None, 0.0, None),
    ],
    breakdowns.author_weighted_state_sentiment: [
        ("Utah", 2, 5, 1 / 3, 2 / 3, 0.6),
        ("Texas", 1, 1, 1.0, 0.0, 1.0),
    ],
    # The sum of squared deviations from the mean is 68 for comment scores and 17 for their ranks.
    breakdowns.score_sentiment_correlation: [
        (
            "comment",
            "positive",
            6,
            7 / sqrt(68 * 1.5),
            4.5 / sqrt(17 * 1.5),
            16 / 3,
            2 / 3,
        ),
        (
            "comment",
            "negative",
            6,
            -5 / sqrt(68 * 4 / 3),
            -3.5 / sqrt(17 * 4 / 3),
            0.5,
            4.25,
        ),
        ("submission", "positive", 8, -1 / 15, -1 / 15, 40 / 3, 14.0),
        ("submission", "negative", 8, 7 / 15, 7 / 15, 50 / 3, 12.0),
    ],
    charts.daily_series: [
        (MAY_1, 1, None, 0.5, 0.25),
        (MAY_3, 2, 2, 0.0, 1.0),
        (MAY_8, 3, 5, 1.0, 0.0),
        (JUNE_1, 4, 24, 0.0, 0.5),
    ],
    trends.rolling_weekly_sentiment: [
        (MAY_1, 4, 4, 0.5, 0.25),
        (MAY_3, 1, 5, 0.4, 0.4),
        (MAY_8, 1, 2, 0.5, 0.5),
        (JUNE_1, 2, 2, 0.0, 0.5),
    ],
    # The 28-day window before 1 June starts on 4 May, so it contains only one comment.
    trends.sentiment_shift_days: [
        (MAY_1, 4, None, None, "Tax plan"),
        (MAY_3, 1, -1.0, sqrt(3), "Road plan"),
        (MAY_8, 1, sqrt(3 / 2), -sqrt(2 / 3), "Road plan"),
        (JUNE_1, 2, None, None, "Tax plan"),
    ],
    trends.state_month_rollup: [
        ("Utah", MAY, 5, 0.4, 0.4, 0.0),
        ("Utah", JUNE, 1, 0.0, 1.0, -1.0),
        ("Utah", "all", 6, 1 / 3, 1 / 2, -1 / 6),
        ("Texas", MAY, 1, 1.0, 0.0, 1.0),
        ("Texas", "all", 1, 1.0, 0.0, 1.0),
        ("all", MAY, 6, 1 / 2, 1 / 3, 1 / 6),
        ("all", JUNE, 1, 0.0, 1.0, -1.0),
        ("all", "all", 7, 3 / 7, 3 / 7, 0.0),
    ],
    trends.monthly_driving_terms: [
        (MAY, "positive", 1, "great", 3, 6.0),
        (MAY, "negative", 1, "awful", 2, 4.0),
        (JUNE, "negative", 1, "awful", 1, 2.0),
    ],
    trends.author_turnover_sentiment: [
        (JUNE, "stayed", 1, 1.0, 0.0, 0.0, 1.0),
        (JUNE, "joined", 1, None, None, 0.0, 0.0),
        (JUNE, "left", 2, 0.5, 0.5, None, None),
    ],
    # The latest model for subject a reverses the polarity of both words; subject b has no model.
    trends.subject_sentiment_by_month: [
        (MAY, "main", 6, 3, 2, 1 / 2, 1 / 3, 1),
        (MAY, "a", 6, 2, 3, 1 / 3, 1 / 2, 2),
        (JUNE, "main", 2, 0, 1, 0.0, 0.5, 2),
        (JUNE, "a", 2, 1, 0, 0.5, 0.0, 1),
    ],
    # Model 2 sets both flags for "awful", and model 5 flags nothing.
    monitoring.compare_saved_models: [
        (2, MAY, "positive", 6, 3, 2, 0, 1 / 6),
        (2, MAY, "negative", 6, 0, 0, 2, 1.0),
        (2, JUNE, "positive", 2, 0, 1, 0, 0.5),
        (2, JUNE, "negative", 2, 0, 0, 1, 1.0),
        (5, MAY, "positive", 6, 3, 0, 0, 0.5),
        (5, MAY, "negative", 6, 2, 0, 0, 2 / 3),
        (5, JUNE, "positive", 2, 0, 0, 0, 1.0),
        (5, JUNE, "negative", 2, 1, 0, 0, 0.5),
    ],
    monitoring.probability_calibration: [
        make_calibration_row("positive", 0, 3, -2.5, 0.0),
        make_calibration_row("positive", 1, 2, -1.5, 1 / 2),
        make_calibration_row("positive", 6, 3, 0.5, 2 / 3),
        make_calibration_row("negative", 0, 3, -2.25, 0.0),
        make_calibration_row("negative", 2, 2, -1.25, 1 / 2),
        make_calibration_row("negative", 6, 3, 0.75, 2 / 3),
    ],
}


@pytest.fixture(scope="module")
def forum_archive(tmp_path_factory):
    return write_archive(tmp_path_factory.mktemp("worked"), **make_forum_tables())


@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_hand_calculated_results(spark, forum_archive, query):
    assert_same_rows(query(spark, forum_archive).collect(), EXPECTED[query])


def test_correction_ignores_labels_on_unscored_comments(spark, tmp_path):
    tables = make_forum_tables()
    unscored = [
        comment("x", "great /s"),
        comment("y", "&gt; great"),
        comment("z", "great", "s9"),
    ]
    tables["forum_comments"] += unscored
    tables["comment_labels"] += [label(row["id"], "-1") for row in unscored]
    result_df = monitoring.corrected_monthly_sentiment(
        spark, write_archive(tmp_path, **tables)
    )
    assert_same_rows(result_df.collect(), CORRECTED_SHARES)


def test_label_agreement(spark, tmp_path):
    annotations = {
        "c1": ["1", "1"],
        "c2": ["1", "-1"],
        "c3": ["0", "0", "0"],
        "c4": ["1", "n/a"],
    }
    labels = [
        label(id, stance) for id, stances in annotations.items() for stance in stances
    ]
    # Observed agreement is 5 of 7 labels; chance agreement is 12 of 42 ordered pairs.
    assert_same_rows(
        features.label_agreement(
            spark, write_archive(tmp_path, comment_labels=labels)
        ).collect(),
        [("main", 3, 7, 5 / 7, 0.6), ("a", 4, 9, 1.0, None), ("b", 4, 9, 1.0, None)],
    )


def test_top_busy_titles(spark, tmp_path):
    bodies = {
        "s1": ["great"] * 15 + ["awful"] * 5,
        "s2": ["great"] * 5 + ["awful"] * 5,
        "s3": ["great"] * 19,
    }
    comments = [
        comment(f"{id}{n}", body, id)
        for id in bodies
        for n, body in enumerate(bodies[id])
    ]
    submissions = [submission("s1", "Busy"), submission("s3", "Quiet")]
    submissions += [submission("s2", "Twice")] * 2
    archive = write_archive(
        tmp_path, forum_comments=comments, forum_submissions=submissions
    )
    assert_same_rows(
        trends.top_busy_titles(spark, archive).collect(),
        [
            (MAY, "positive", 1, "Busy", 20, 0.75, 0.25),
            (MAY, "positive", 2, "Twice", 20, 0.5, 0.5),
            (MAY, "negative", 1, "Twice", 20, 0.5, 0.5),
            (MAY, "negative", 2, "Busy", 20, 0.75, 0.25),
        ],
    )


def test_title_word_sentiment(spark, tmp_path):
    titles = ["Tax plan, tax!"] * 9 + ["TAX", "A plan that nobody discusses"]
    submissions = [submission(f"s{n}", title) for n, title in enumerate(titles)]
    comments = [comment(f"c{n}", "great", f"s{n}") for n in range(10)]
    comments += [comment("d1", "awful", "s0"), comment("d2", "plain", "s9")]
    archive = write_archive(
        tmp_path, forum_comments=comments, forum_submissions=submissions
    )
    result_df = breakdowns.title_word_sentiment(spark, archive)
    assert_same_rows(result_df.collect(), [("tax", 10, 12, 10 / 12, 1 / 12)])


def test_term_label_association(spark, tmp_path):
    comments = [
        comment("c1", "so. great. great"),
        comment("c2", "so. awful"),
        comment("c3", "hm"),
    ]
    labels = [label("c1", "1")] * 8 + [label("c1", "0")] * 2 + [label("c3", "0")] * 5
    labels += [label("c2", "-1")] * 5 + [label("c2", "1")] * 2 + [label("c2", "0")] * 3
    archive = write_archive(tmp_path, forum_comments=comments, comment_labels=labels)
    # Across all 25 rows, the base rates are 2/5 positive and 1/5 negative.
    assert_same_rows(
        features.term_label_association(spark, archive).collect(),
        [
            ("so", 20, 10, 5, 1.25, 1.25),
            ("great", 10, 8, 0, 2.0, 0.0),
            ("awful", 10, 2, 5, 0.5, 2.5),
        ],
    )


@pytest.fixture(scope="module")
def faulty_archive(tmp_path_factory):
    return write_archive(
        tmp_path_factory.mktemp("faulty"),
        forum_comments=[
            comment("c1"),
            comment("c1"),
            comment("c2", thread="s2"),
            comment("c3", None, "gone"),
            comment("c4", "&gt; quoted /s"),
            comment("c5", "sure /s", created_utc=None),
            comment("c6", link_id=None, created_utc=MISDATED_TIMESTAMP + 1),
        ],
        forum_submissions=[
            submission("s1"),
            submission("s2", None),
            submission("s2", None),
        ],
        comment_labels=[
            label("c1", "1"),
            label("c1", "2"),
            label("c9", "0"),
            label(None, None),
        ],
    )


def test_candidate_funnel(spark, faulty_archive):
    assert_same_rows(
        selection.candidate_funnel(spark, faulty_archive).collect(),
        [
            (MAY, "kept", 3, 4),
            (MAY, "null_body", 1, 0),
            (MAY, "quote", 1, 0),
            ("unknown", "sarcasm", 1, 0),
            ("2018-12", "no_submission", 1, 0),
        ],
    )


def test_archive_integrity_checks(spark, faulty_archive):
    assert_same_rows(
        selection.archive_integrity_checks(spark, faulty_archive).collect(),
        [
            ("comment_repeated_id", 7, 2),
            ("comment_null_body", 7, 1),
            ("comment_bad_time", 7, 2),
            ("comment_no_submission", 7, 2),
            ("submission_repeated_id", 3, 2),
            ("submission_null_title", 3, 2),
            ("label_repeated_id", 4, 2),
            ("label_no_comment", 4, 2),
            ("label_invalid", 4, 2),
        ],
    )


def test_headline_overlap(spark, tmp_path):
    archive = write_archive(
        tmp_path,
        forum_comments=[
            comment(f"c{n}", "A GREAT tax. Cut it", f"s{n}") for n in (1, 2, 3)
        ],
        forum_submissions=[
            submission("s1", "Great tax cut"),
            submission("s2", "Roads, roads"),
            submission("s3", None),
        ],
    )
    assert_same_rows(
        adhoc.sql_headline_overlap(spark, archive).collect(),
        [
            ("c1", "s1", "Utah", 1, 0, 6, ["cut", "great", "great_tax", "tax"]),
            ("c2", "s2", "Utah", 1, 0, 1, []),
            ("c3", "s3", "Utah", 1, 0, None, None),
        ],
    )


def test_weekly_label_quality_reports_chance_agreement_for_guessed_labels(
    spark, tmp_path
):
    accurate = [label("c1", "1"), label("c2", "-1")]
    guessed = [label("c1", "1"), label("c2", "1")]
    uncompared = [
        label("c3", "0"),
        label("c3", "0"),
        label(None, "1"),
        label("c1", "n/a"),
    ]
    batches = {
        0: accurate,
        7 * DAY - 1: uncompared,
        7 * DAY: accurate,
        14 * DAY: guessed,
    }
    batches[21 * DAY] = [label(None, "1")]
    rows = make_arrival_rows(
        (MAY_2017 + offset, row) for offset, batch in batches.items() for row in batch
    )
    result_df = features.weekly_label_quality(
        spark, write_archive(tmp_path, label_arrivals=rows)
    )
    # An accurate week matches both other labels for c1 and one of the two for c2; chance is 0.5.
    expected = [
        (MAY_1, 6, 5, 2, 0.75, 0.5),
        (MAY_8, 2, 2, 2, 0.75, 0.5),
        (date(2017, 5, 15), 2, 2, 2, 0.5, 0.0),
        (date(2017, 5, 22), 1, 1, 0, None, None),
    ]
    assert_same_rows(result_df.collect(), expected)
