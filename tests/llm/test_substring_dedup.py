import random
from collections import Counter

import numpy as np

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    generate_text,
    words,
)
from tests.support import assert_same_rows
from threadtone.llm.substring_dedup import count_min_estimates, remove_repeated_passages


def reference_substring_dedup(rows, window_size):
    seen = set()
    for doc_id, text in sorted(rows):
        tokens, removed_positions = words(text), set()
        for start in range(len(tokens) - window_size + 1):
            passage = tuple(tokens[start : start + window_size])
            if passage in seen:
                removed_positions.update(range(start, start + window_size))
            seen.add(passage)
        kept_tokens = [
            token for i, token in enumerate(tokens) if i not in removed_positions
        ]
        yield doc_id, len(tokens), len(removed_positions), " ".join(kept_tokens)


def test_count_min_never_underestimates_and_rarely_overestimates():
    keys = np.random.default_rng(0).integers(0, 2**32, 50_000, dtype=np.uint32)
    keys = np.concatenate([keys, keys[:500], keys[:20]])
    counts = Counter(keys.tolist())
    errors = count_min_estimates(keys) - [counts[key] for key in keys.tolist()]
    assert errors.min() == 0 and np.mean(errors > 0) < 0.02


def test_matches_reference_implementation(spark, many_tasks):
    rng = random.Random(0)
    passage = generate_text("shared", 60)
    texts = [
        f"{generate_text(n, n % 30)}\n{passage}\t{generate_text(-n, 25)}"
        for n in range(60)
    ]
    texts += [generate_text("copied", 45)] * 40 + [
        generate_text(n, 200) for n in range(100, 130)
    ]
    texts += [
        generate_text("copied", 19),
        generate_text("copied", 20),
        passage.upper(),
        "ha " * 500,
        *EDGE_CASE_TEXTS,
    ]
    texts += [f"{generate_text('long', 60_000)} {generate_text('long', 300)}"]
    rows = list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
    result_df = remove_repeated_passages(documents(spark, rows), block_bytes=20_000)
    assert_same_rows(
        result_df.drop("removed_spans").collect(), reference_substring_dedup(rows, 20)
    )


def test_windows_are_matched_against_original_text(spark):
    result_df = remove_repeated_passages(
        documents(spark, ["a b c", "x a b y", "b y z a b"]), 2
    )
    assert sorted(result_df.collect()) == [
        (0, 3, 0, [], "a b c"),
        (1, 4, 2, [(1, 3)], "x y"),
        (2, 5, 4, [(0, 2), (3, 5)], "z"),
    ]
    assert get_executed_plan(result_df).count("ReusedExchange") >= 2


def test_handles_duplicate_rows_duplicate_ids_and_null_ids(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "d c d"),
        (2, "c d"),
        (None, "c d e"),
        (None, None),
    ]
    result_df = remove_repeated_passages(documents(spark, rows), 2).select(
        "doc_id", "kept_text"
    )
    expected = [(1, "a b"), (1, ""), (2, "c d"), (2, "d"), (None, "e"), (None, "")]
    assert_same_rows(result_df.collect(), expected)


def test_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
