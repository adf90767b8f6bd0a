import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    lower,
    generate_text,
    brute_force_components,
    words,
)
from tests.support import assert_same_rows
from threadtone.llm.bk_tree import BKTree
from threadtone.llm.components import with_clusters
from threadtone.llm.simhash_dedup import (
    SimHashSettings,
    drop_near_duplicates,
    find_fingerprint_links,
    find_near_duplicate_groups,
    assign_buckets,
)
from threadtone.runtime import create_inline_table


def to_signed_int64(bits):
    return bits - 2**64 * (bits >> 63)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def fingerprint(text):
    tokens = words(lower(text))
    shingles = [
        " ".join(tokens[n : n + 3]) for n in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return to_signed_int64(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


def generate_clustered_fingerprints(n):
    """Return random fingerprints plus clustered ones, each a few bit flips from an earlier one."""
    rng = random.Random(0)
    clustered = [0, 2**64 - 1]
    while len(clustered) < n:
        bits_to_flip = rng.sample(range(64), rng.randint(1, 4))
        clustered.append(rng.choice(clustered) ^ sum(1 << bit for bit in bits_to_flip))
    return list(
        {
            to_signed_int64(bits)
            for bits in clustered + [rng.getrandbits(64) for _ in range(n)]
        }
    )


@pytest.mark.parametrize("radius", [0, 2, 30, 64])
def test_bk_tree_radius_search_matches_brute_force(radius):
    values = generate_clustered_fingerprints(150)
    matches = BKTree.build(np.array(values[50:])).within(np.array(values), radius)
    expected = [
        (a, b) for a in values for b in values[50:] if hamming_distance(a, b) <= radius
    ]
    assert sorted(zip(*matches)) == sorted(expected)


@pytest.mark.parametrize("radius", [0, 2, 3])
def test_oversized_shards_preserve_connected_components(spark, many_tasks, radius):
    values = generate_clustered_fingerprints(400)
    nodes_df = create_inline_table(spark, zip(values), "node long")
    links_df = find_fingerprint_links(
        nodes_df, SimHashSettings(radius=radius, tree_size=6)
    )
    expected = brute_force_components(
        values, lambda a, b: hamming_distance(a, b) <= radius
    )
    assert dict(with_clusters(nodes_df, links_df).collect()) == expected


def test_dense_cluster_splits_into_small_buckets_without_losing_pairs(spark):
    rng = random.Random(0)
    varying_bits = [63, *rng.sample(range(63), 13)]
    values = {
        to_signed_int64(sum(rng.getrandbits(1) << bit for bit in varying_bits))
        for _ in range(1500)
    }
    nodes_df = create_inline_table(spark, zip(values), "node long")
    assignments = (
        assign_buckets(nodes_df, SimHashSettings(tree_size=4)).distinct().collect()
    )
    assert max(Counter(bucket for _, bucket in assignments).values()) <= 48
    buckets_by_node = defaultdict(set)
    for node, bucket in assignments:
        buckets_by_node[node].add(bucket)
    linked_pairs = [
        (a, b) for a, b in combinations(values, 2) if hamming_distance(a, b) <= 2
    ]
    assert linked_pairs and all(
        buckets_by_node[a] & buckets_by_node[b] for a, b in linked_pairs
    )


def test_matches_reference_implementation(spark):
    texts = [
        f"{generate_text(n % 5, 400)} {generate_text(n, n % 7)}" for n in range(100)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "ha " * 70_000,
        *[generate_text(0, 400).upper()] * 50,
    ]
    simhashes = [fingerprint(text) for text in texts]
    groups = brute_force_components(
        range(len(texts)),
        lambda a, b: hamming_distance(simhashes[a], simhashes[b]) <= 2,
    )
    assert len(set(groups.values())) < len(set(simhashes))
    expected = [(n, simhashes[n], groups[n]) for n in range(len(texts))]
    assert_same_rows(
        find_near_duplicate_groups(documents(spark, texts)).collect(), expected
    )


def test_keeps_one_unmodified_row_per_duplicate_group(spark):
    rows = [
        (5, "a b"),
        (5, "a b"),
        (None, "A  b"),
        (9, "a\nb"),
        (9, "c"),
        (None, "d"),
        (None, "D"),
    ]
    corpus_df = documents(spark, [*rows, (2, None), (3, "")])
    deduplicated_df = drop_near_duplicates(corpus_df)
    assert deduplicated_df.dtypes == corpus_df.dtypes
    actual = [(row.doc_id, lower(row.text)) for row in deduplicated_df.collect()]
    assert_same_rows(actual, [(5, "a b"), (9, "c"), (None, "d"), (2, "")])


def test_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
