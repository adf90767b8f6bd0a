"""Correctness and data skew tests for join, ranking, metric and reply chain operators."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, explode, lit, spark_partition_id

from tests.archives import comment, make_dataframe, label, submission, write_archive
from tests.support import (
    CLUSTER_SCALE_CONF,
    assert_same_rows,
    brute_force_auc,
    settings,
)
from threadtone.functions.labels import SUBJECTS
from threadtone.operators.examples import explode_by_weight, build_labeled_examples
from threadtone.operators.forum import Forum, with_comment_dimensions
from threadtone.operators.joins import skew_join
from threadtone.operators.metrics import confusion_by_threshold, compute_ranking_metrics
from threadtone.operators.ranking import count_concordant_pairs
from threadtone.operators.replies import reply_depths
from threadtone.operators.versions import latest_versions
from threadtone.operators.vocabulary import select_top_terms
from threadtone.runtime import is_broadcastable, create_inline_table
from threadtone.sources.tables import Archive

NO_COALESCE_CONF = {
    **CLUSTER_SCALE_CONF,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_max_partition_share(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def make_keyed_df(spark, keys, index_col):
    return create_inline_table(
        spark, enumerate(keys), f"{index_col} int, key string"
    ).repartition(8)


def copies(spark, table_name, row, count):
    return make_dataframe(spark, table_name, [row]).withColumn(
        "_", explode(array_repeat(lit(0), count))
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_matches_unsalted_join(spark, how):
    left = make_keyed_df(
        spark, ["left", "both", "alone", None] * 50 + ["right", "a", "b"], "l"
    )
    right = make_keyed_df(
        spark, ["right", "both", None] * 40 + ["left", "a", "a", "c"], "r"
    )
    right_keys = right if how == "inner" else None
    with settings(spark, CLUSTER_SCALE_CONF):
        actual = skew_join(
            left, right, "key", how, left_keys=left, right_keys=right_keys
        ).collect()
    assert_same_rows(actual, left.join(right, "key", how).collect())


@pytest.mark.parametrize(("n_left", "n_right"), [(4000, 1), (1, 4000)])
def test_skew_join_distributes_hot_key_across_partitions(spark, n_left, n_right):
    left = make_keyed_df(spark, ["hot"] * n_left, "l")
    right = make_keyed_df(spark, ["hot"] * n_right, "r")
    with settings(spark, NO_COALESCE_CONF):
        assert get_max_partition_share(left.join(right, "key")) == 1
        salted_df = skew_join(left, right, "key", left_keys=left, right_keys=right)
        assert get_max_partition_share(salted_df) <= 0.5


def test_skew_join_distributes_hot_key_from_single_input_partition(spark):
    left = make_keyed_df(spark, ["hot"] * 4000, "l").repartition("key")
    right = make_keyed_df(spark, ["hot"], "r")
    with settings(spark, NO_COALESCE_CONF):
        assert (
            get_max_partition_share(skew_join(left, right, "key", left_keys=left))
            <= 0.5
        )


def test_skew_join_distributes_null_keys_in_left_join(spark):
    left = make_keyed_df(spark, [None] * 4000, "l")
    right = make_keyed_df(spark, ["a"], "r")
    with settings(spark, NO_COALESCE_CONF):
        assert (
            get_max_partition_share(
                skew_join(left, right, "key", "left", left_keys=left)
            )
            <= 0.5
        )


@pytest.mark.parametrize("how", ["left", "full"])
def test_skew_join_rejects_salting_that_would_change_the_result(spark, how):
    df = make_keyed_df(spark, ["a"], "n")
    with pytest.raises(ValueError, match="can be salted"):
        skew_join(df, df, "key", how, right_keys=df)


def test_duplicate_comments_and_submissions_are_counted_without_join_explosion(spark):
    n = 300_000
    comments_df = copies(spark, "forum_comments", comment("c1"), n)
    forum = Forum(comments_df, copies(spark, "forum_submissions", submission("s1"), n))
    with settings(spark, CLUSTER_SCALE_CONF):
        assert forum.tally(
            with_comment_dimensions(comments_df), ["title"], {}
        ).collect() == [("A title", n * n)]


def test_duplicate_labels_are_aggregated_into_weights(spark):
    n = 200_000
    labels_df = copies(spark, "comment_labels", label("c1", "1"), n)
    examples_df = build_labeled_examples(
        labels_df, copies(spark, "forum_comments", comment("c1"), n)
    )
    assert examples_df.agg(F.count("*"), F.sum("weight")).first() == (n, n * n)


def test_explode_by_weight_distributes_rows_across_partitions(spark):
    weights = {"single": 1, "block": 10, "more": 11, "heavy": 5003}
    exploded_df = explode_by_weight(
        create_inline_table(spark, weights.items(), "id string, weight bigint"), 10
    )
    assert Counter(row.id for row in exploded_df.collect()) == weights
    assert (
        get_max_partition_share(exploded_df) < 2 / spark.sparkContext.defaultParallelism
    )


def test_latest_version_prefers_time_then_archive_then_line(spark):
    versions = [
        ("newer", 1, None, "lost"),
        ("newer", 2, 5, None),
        ("tie", 1, None, "archived"),
        ("tie", 1, 9, "lost"),
        ("lines", 1, 3, "lost"),
        ("lines", 1, 4, "later"),
    ]
    df = create_inline_table(
        spark, versions, "id string, retrieved_on long, line_id long, body string"
    )
    expected = [("newer", 2, None), ("tie", 1, "archived"), ("lines", 1, "later")]
    assert_same_rows(latest_versions(df).collect(), expected)


def test_vocabulary_selects_top_terms_meeting_min_document_frequency(spark):
    counts = [
        ("rare", 99, 9),
        ("b", 30, 10),
        ("a", 30, 10),
        ("top", 31, 10),
        ("c", 30, 30),
    ]
    df = create_inline_table(
        spark, counts, "term string, term_count long, doc_count long"
    )
    top_terms_df = select_top_terms(df, max_terms=3).select("term_index", "term")
    assert sorted(top_terms_df.collect()) == [(0, "top"), (1, "a"), (2, "b")]


def test_concordant_pairs_are_counted_across_partitions(spark):
    rng = random.Random(0)
    counts = [
        (group, z, rng.randrange(4), rng.randrange(4))
        for group in "ab"
        for z in range(200)
    ]
    expected = Counter()
    for (group, z, n_true, _), (other_group, other_z, _, n_false) in product(
        counts, counts
    ):
        if group == other_group:
            expected[group] += n_true * n_false * ((z > other_z) + (z == other_z) / 2)
    df = create_inline_table(
        spark, counts, "group string, z int, n_true long, n_false long"
    )
    with settings(spark, NO_COALESCE_CONF):
        assert (
            dict(
                count_concordant_pairs(df, ["group"], "z")
                .select("group", "wins")
                .collect()
            )
            == expected
        )


@pytest.fixture(scope="module")
def predictions(spark):
    """Return weighted predictions with many ties, and logit and label arrays repeated by weight."""
    rng = np.random.default_rng(0)
    y_true = rng.integers(0, 2, 400)
    weight = rng.integers(1, 4, 400)
    z = rng.integers(-12, 9, 400) / 4 + y_true
    rows = zip(["positive"] * 400, z.tolist(), y_true.tolist(), weight.tolist())
    df = create_inline_table(
        spark, rows, "target string, z double, truth int, weight long"
    )
    return df, z.repeat(weight), y_true.repeat(weight)


def test_ranking_metrics_match_brute_force(spark, predictions):
    df, z, y_true = predictions
    with settings(spark, NO_COALESCE_CONF):
        metrics = compute_ranking_metrics(df, ["target"]).collect()
    loss = float(np.logaddexp(0, np.where(y_true, -z, z)).mean())
    assert_same_rows(
        metrics, [("positive", len(z), y_true.sum(), brute_force_auc(z, y_true), loss)]
    )


def test_confusion_by_threshold_matches_brute_force(predictions):
    df, z, y_true = predictions
    sweep = (
        confusion_by_threshold(df, range(1, 100)).where("target = 'positive'").collect()
    )
    assert len(sweep) == 99
    for row in sweep:
        confusion = Counter(zip(1 / (1 + np.exp(-z)) > row.threshold_pct / 100, y_true))
        assert (row.tp, row.fp) == (confusion[True, 1], confusion[True, 0])
        assert (row.fn, row.tn) == (confusion[False, 1], confusion[False, 0])


def test_reply_depths_resolve_long_chains_and_skip_cycles_and_orphans(spark):
    length = 513
    parents = {"c1": "t3_s1"} | {f"c{n + 1}": f"t1_c{n}" for n in range(1, length)}
    parents |= {
        "x": "t1_y",
        "y": "t1_z",
        "z": "t1_x",
        "below": "t1_x",
        "self": "t1_self",
    }
    parents |= {"orphan": "t1_gone", "child": "t1_orphan", "odd": "t2_c1", "none": None}
    rows = [comment(id, parent_id=parent) for id, parent in parents.items()]
    stale_comment = comment("c7", parent_id="t3_s1", retrieved_on=1)
    depths_df = reply_depths(
        make_dataframe(spark, "forum_comments", [*rows, stale_comment])
    )
    assert_same_rows(depths_df.collect(), [(f"c{n}", n) for n in range(1, length + 1)])


@pytest.mark.parametrize("length", [1, 2])
def test_reply_depths_terminate_when_all_chains_are_resolved(spark, length):
    chain = [comment("c1"), comment("c2", parent_id="t1_c1")][:length]
    depths_df = reply_depths(make_dataframe(spark, "forum_comments", chain))
    assert_same_rows(depths_df.collect(), [("c1", 1), ("c2", 2)][:length])


def test_many_labels_in_a_small_file_are_not_broadcast(spark, tmp_path):
    ids = [f"c{n}" for n in range(2000)]
    tables = {
        "comment_labels": [label(id, "1") for id in ids],
        "forum_comments": [comment(id) for id in ids],
    }
    labels_df, comments_df = map(
        Archive(spark, write_archive(tmp_path, **tables)).table, tables
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "200k"}):
        assert is_broadcastable(labels_df)
        examples_df = build_labeled_examples(labels_df, comments_df, SUBJECTS)
        assert sorted(row.id for row in examples_df.collect()) == sorted(ids)
        assert (
            "BroadcastHashJoin"
            not in examples_df._jdf.queryExecution().executedPlan().toString()
        )
