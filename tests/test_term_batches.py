"""Test the Arrow batch helpers against pure-Python references. No Spark session is required."""

from collections import Counter
from unittest.mock import patch

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from threadtone.functions import term_batches

# A text is a list of phrases, and a phrase is a list of words.
_PHRASES = st.lists(st.sampled_from(["a", "b", "a_b", "é"]), min_size=1, max_size=5)
given_any_batch = given(
    st.lists(st.none() | st.lists(_PHRASES, max_size=3), max_size=6)
)
no_deadline = settings(deadline=None, database=None)


def cleaned(texts):
    return pa.array(
        [
            None if text is None else f" {'  '.join(map(' '.join, text))} "
            for text in texts
        ],
        pa.string(),
    )


def terms(text, lengths=(1, 2, 3)):
    return [
        "_".join(phrase[start : start + n])
        for phrase in text or []
        for n in lengths
        for start in range(len(phrase) - n + 1)
    ]


def rows(batches):
    return [row for batch in batches for row in batch.to_pylist()]


@no_deadline
@given_any_batch
def test_vocabulary_indices_and_weight_sums(texts):
    vocabulary = ["a_b", "é", "absent", "b_a_a", "a"]
    weights = np.array([[1.0, 2.0, 4.0, 8.0, 16.0], [-1.0] * 5])
    expected = [
        [i for i, term in enumerate(vocabulary) if term in terms(text)]
        for text in texts
    ]
    indices = term_batches.get_vocabulary_indices(
        cleaned(texts), pa.array(vocabulary), 3
    )
    assert indices.to_pylist() == expected
    assert term_batches.sum_weights(indices, weights).to_pylist() == [
        {"n_known": len(term_ids), "sums": weights[:, term_ids].sum(axis=1).tolist()}
        for term_ids in expected
    ]


@no_deadline
@given_any_batch
def test_distinct_counts(texts):
    counts = term_batches.distinct_counts(cleaned(texts), 3)
    assert counts.to_pylist() == [len(set(terms(text))) for text in texts]


@no_deadline
@given_any_batch
def test_weighted_totals_match_totals_of_repeated_rows(texts):
    weights = np.arange(1, len(texts) + 1)
    batch = pa.record_batch({"cleaned": cleaned(texts), "doc_count": weights})
    repeated = [text for text, weight in zip(texts, weights) for _ in range(weight)]

    def get_expected_totals(lengths):
        term_counts = Counter(
            term for text in repeated for term in terms(text, lengths)
        )
        doc_counts = Counter(
            term for text in repeated for term in set(terms(text, lengths))
        )
        return {term: (term_counts[term], doc_counts[term]) for term in doc_counts}

    def get_actual_totals(by_length):
        return [
            {
                row["term"]: (row["term_count"], row["doc_count"])
                for row in totals.to_pylist()
            }
            for totals in term_batches.aggregate_term_totals(batch, 3, by_length)
        ]

    assert get_actual_totals(by_length=False) == [get_expected_totals([1, 2, 3])]
    assert get_actual_totals(by_length=True) == [
        get_expected_totals([1]),
        get_expected_totals([2]),
        get_expected_totals([3]),
    ]


@no_deadline
@given_any_batch
def test_count_frequent_terms_keeps_frequent_terms_and_preserves_total(texts):
    actual = rows(term_batches.count_frequent_terms(cleaned(texts), 0.25, 3))
    for n in (1, 2, 3):
        counts = Counter(term for text in texts for term in terms(text, [n]))
        frequent = {
            term: count for term, count in counts.items() if count >= counts.total() / 4
        }
        remainder = {None: counts.total() - sum(frequent.values())}
        assert {
            row["term"]: row["occurrences"] for row in actual if row["n"] == n
        } == frequent | remainder


@no_deadline
@given_any_batch
def test_results_are_independent_of_slice_size(texts):
    batch = pa.record_batch(
        {"cleaned": cleaned(texts), "doc_count": np.arange(len(texts))}
    )

    def compute_results():
        totals = pa.Table.from_batches(
            term_batches.aggregate_term_totals(batch, 3, by_length=False)
        )
        sums = totals.group_by("term").aggregate(
            [("term_count", "sum"), ("doc_count", "sum")]
        )
        indices = term_batches.get_vocabulary_indices(
            batch["cleaned"], pa.array(["a_b", "é"]), 3
        )
        return (
            sums.sort_by("term"),
            indices,
            term_batches.distinct_counts(batch["cleaned"], 3),
        )

    expected = compute_results()
    with patch.object(term_batches, "BYTES_PER_SLICE", 30):
        assert compute_results() == expected
