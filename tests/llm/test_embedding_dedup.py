from math import inf, nan

import numpy as np
import pytest

from tests.llm.corpora import brute_force_components, with_conflicting_columns
from tests.support import assert_same_rows
from threadtone.llm.binary_codes import (
    BinaryQuantizer,
    estimate_cosines,
    may_reach_threshold,
    normalize_rows,
)
from threadtone.llm.embedding_dedup import CosineSettings, find_near_duplicate_vectors
from threadtone.runtime import create_inline_table


def embeddings(spark, rows, element_type="float"):
    df = create_inline_table(
        spark, rows, f"vec_id long, embedding array<{element_type}>, label int"
    )
    return with_conflicting_columns(df).repartition(3)


def test_cosine_estimates_are_unbiased_and_within_bounds():
    pair = normalize_rows(np.array([[1.0, 0, 0], [0.98, (1 - 0.98**2) ** 0.5, 0]]))
    code_pairs = [np.split(BinaryQuantizer(3, seed)(pair), 2) for seed in range(2000)]
    assert np.mean([estimate_cosines(*codes) for codes in code_pairs]) == pytest.approx(
        0.98, abs=0.002
    )
    assert all(may_reach_threshold(*codes, 0.98).item() for codes in code_pairs)


def test_prefilter_has_low_false_positive_rate():
    codes = BinaryQuantizer(64, 1)(
        normalize_rows(np.random.default_rng(0).normal(size=(2000, 64)))
    )
    assert may_reach_threshold(codes[:1000], codes[1000:], 0.98).mean() < 1e-4


# Covers one tile per label, all pairs of four partitions, and hyperplane cells (some split again).
@pytest.mark.parametrize("part_rows", [2048, 300, 60])
def test_matches_brute_force_comparison(spark, part_rows):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(150, 24))[
        np.append(rng.integers(150, size=800), [0] * 400)
    ]
    vectors = (centroids + 0.14 * rng.normal(size=centroids.shape)).astype(np.float32)
    vectors = np.concatenate([vectors, vectors[[7] * 200], 4 * vectors[:20]])
    labels = (rng.random(len(vectors)) < 0.1).astype(int)

    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    components = brute_force_components(
        range(len(vectors)), lambda a, b: adjacency[a, b]
    )
    expected = [
        (n, int(adjacency[n].sum()) - 1, root, n == root)
        for n, root in components.items()
    ]
    df = embeddings(spark, zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    result = find_near_duplicate_vectors(df, CosineSettings(part_rows=part_rows))
    assert_same_rows(result.collect(), expected)


def test_invalid_and_edge_case_rows(spark, many_tasks):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, nan],
        [1.0, inf],
        [-inf, 1.0],
    ] * 2
    rows = [(n, vector, 0) for n, vector in enumerate(invalid_vectors)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0, 0.0], 0)]
    singletons = [(id, 0, id, True) for id, *_ in rows]
    rows += [(30, [1e300, 1e300], 0), (31, [1e-300, 1e-300], 0), (None, [2.0, 2.0], 0)]
    rows += [(40, [-1.0, -1.0], 0)] * 2
    duplicates = [
        (30, 2, 30, True),
        (31, 2, 30, False),
        (None, 2, 30, False),
        *[(40, 1, 40, True)] * 2,
    ]
    result = find_near_duplicate_vectors(embeddings(spark, rows, "double"))
    assert_same_rows(result.collect(), singletons + duplicates)


def test_empty_input(spark):
    assert find_near_duplicate_vectors(embeddings(spark, [])).collect() == []
