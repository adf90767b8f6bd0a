import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.llm.corpora import MANY_TASKS_CONF, EDGE_CASE_TEXTS, documents, words
from tests.support import assert_same_rows, settings
from threadtone.llm.mixing import (
    MixSettings,
    assign_cyclic_weights,
    mix_sources,
    plan_mix,
)
from threadtone.runtime import create_inline_table


def weights(spark, *rows):
    return create_inline_table(spark, rows, "source string, weight double")


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    sources = ["b", None, "a9", "a10", "Z", "🙂", "～", "b"]
    corpus = documents(spark, [(0, "", None, source) for source in sources])
    expected = {"Z": 1, "a10": 2, "a9": 3, "b": 1, "～": 2, "🙂": 3, None: 1}
    assert dict(assign_cyclic_weights(corpus, [1, 2, 3]).collect()) == expected


def test_redistributes_excess_from_capped_sources(spark):
    sizes = {
        "tiny": 10,
        "small": 100,
        "large": 600,
        None: 200,
        "unlisted": 90,
        "blank": 0,
    }
    rows = [
        (n, "w " * (size // 10), None, name)
        for name, size in sizes.items()
        for n in range(10)
    ]
    weights_df = weights(
        spark, ("tiny", 9), ("small", 2), ("large", 1), (None, 3), ("blank", 5)
    )
    plan = plan_mix(documents(spark, rows), weights_df).collect()
    # "tiny" hits its cap first. A third of the remaining 970 words then exceeds the cap of "small".
    targets = {
        "tiny": 30,
        "small": 300,
        "large": 167.5,
        None: 502.5,
        "unlisted": 0,
        "blank": 0,
    }
    assert {row.source: (row.source_size, row.target) for row in plan} == {
        name: (sizes[name], targets[name]) for name in sizes
    }
    assert Counter((row.source, row.copies) for row in plan) == {
        ("tiny", 3): 10,
        ("small", 3): 10,
        ("large", 1): 3,
        ("large", 0): 7,
        (None, 3): 5,
        (None, 2): 5,
        ("unlisted", 0): 10,
        ("blank", 0): 10,
    }


def test_computes_targets_for_thousands_of_sources(spark, many_tasks):
    sizes = np.random.default_rng(0).lognormal(2, 2, 3000).astype(int)
    corpus = documents(
        spark, [(n, "w " * size, None, f"{n:04}") for n, size in enumerate(sizes)]
    )
    weight_cycle = [1e-21, 7e-21, 3e-19]
    plan = sorted(
        plan_mix(corpus, assign_cyclic_weights(corpus, weight_cycle)).collect()
    )
    targets = np.array([row.target for row in plan])
    source_weights = np.resize(weight_cycle, len(sizes))
    assert targets.sum() == pytest.approx(sizes.sum(), rel=1e-12)
    assert targets == pytest.approx(
        np.minimum((targets / source_weights).max() * source_weights, 3 * sizes)
    )


def test_sampled_word_counts_approximate_targets_regardless_of_partitioning(spark):
    rng = random.Random(0)
    texts = [
        "w " * int(rng.lognormvariate(4, 1.2)) for _ in range(3000)
    ] + EDGE_CASE_TEXTS
    rows = [(n, text, None, rng.choice("aaaabcde")) for n, text in enumerate(texts)]
    corpus = documents(spark, rows)
    plan = (
        plan_mix(corpus, assign_cyclic_weights(corpus, [1, 2, 3]))
        .toPandas()
        .sort_values("doc_id")
    )
    assert plan["size"].tolist() == [len(words(text)) for text in texts]
    for group_key, group in plan.groupby(["source", "target"]):
        assert (group.copies * group["size"]).sum() == pytest.approx(
            group_key[1], rel=0.01
        )
    assert (plan.copies - plan.target // plan.source_size).isin([0, 1]).all()
    with settings(spark, MANY_TASKS_CONF):
        rerun_plan = plan_mix(
            documents(spark, rows[::-1]), assign_cyclic_weights(corpus, [1, 2, 3])
        ).collect()
    assert sorted(rerun_plan) == list(plan.itertuples(index=False, name=None))


def test_documents_are_sampled_in_proportion_to_priority(spark):
    corpus = documents(spark, [(n, "two words", None, "a") for n in range(8000)])
    priority = expr("array(NULL, 1, 4, 64)[int(doc_id % 4)]")
    mix_settings = MixSettings(share=0.5, priority=priority)
    plan = plan_mix(corpus, weights(spark, ("a", 1)), mix_settings).toPandas()
    by_priority = plan.groupby(plan.doc_id % 4)
    assert plan.copies.sum() == 4000
    assert np.allclose(by_priority.chance.mean(), [0, 0.2, 0.8, 1])
    assert np.allclose(by_priority.copies.mean(), [0, 0.2, 0.8, 1], atol=0.03)


def test_upsampling_repeats_rows_unchanged(spark):
    rows = [(1, "a", None, "x")] * 2 + [
        (None, "b", None, None),
        (2, "c " * 6, None, "y"),
    ]
    corpus = documents(spark, rows)
    mixed_df = mix_sources(corpus, weights(spark, ("x", 2), (None, 1), ("y", 0)))
    assert mixed_df.dtypes == corpus.dtypes
    assert_same_rows(mixed_df.collect(), corpus.where("n_chars = 1").collect() * 3)


def test_empty_input(spark):
    assert plan_mix(documents(spark, []), weights(spark, ("a", 1))).collect() == []
