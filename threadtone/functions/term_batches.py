"""Vectorized n-gram lookups and counts over a single Arrow batch of normalized texts.

Spark SQL has no constant-time dictionary lookup within a row: maps are searched linearly, and
exploding terms for a join requires a shuffle to regroup the rows. These helpers avoid both costs.
Their input is always the output of :func:`threadtone.functions.text.normalize_text`.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Parallel arrays of row indices and nullable terms.
TermOccurrences = tuple[np.ndarray, pa.Array]

# N-grams use about 30x the memory of their text, so large batches are processed in slices.
BYTES_PER_SLICE = 4 * 2**20


def _split_by_size(rows: pa.Array | pa.RecordBatch) -> list:
    """Split ``rows`` in order, halving until each slice is one row or fits ``BYTES_PER_SLICE``."""
    midpoint = len(rows) // 2
    if not midpoint or rows.nbytes <= BYTES_PER_SLICE:
        return [rows]
    return _split_by_size(rows[:midpoint]) + _split_by_size(rows[midpoint:])


def _ngrams_by_length(cleaned: pa.Array, max_n: int) -> list[TermOccurrences]:
    """Return the n-gram starting at each word, for n from 1 to ``max_n``.

    N-grams that cross a phrase boundary are null. Every normalized text starts with a space, so
    no n-gram spans two rows.
    """
    token_lists = pc.split_pattern(cleaned, " ")
    rows = pc.list_parent_indices(token_lists).to_numpy()
    slots = token_lists.flatten()
    slots = pc.if_else(pc.equal(slots, ""), None, slots)
    separator = pa.scalar("_", slots.type)
    ngrams = [slots]
    for shift in range(1, max_n):
        ngrams.append(
            pc.binary_join_element_wise(ngrams[-1][:-1], slots[shift:], separator)
        )
    return [(rows[: len(terms)], terms) for terms in ngrams]


def _extract_ngrams(cleaned: pa.Array, max_n: int) -> TermOccurrences:
    rows, terms = zip(*_ngrams_by_length(cleaned, max_n))
    return np.concatenate(rows), pa.concat_arrays(terms)


def _drop_null_codes(
    rows: np.ndarray, codes: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (row, code) pairs whose code is not null."""
    filled_codes = codes.fill_null(-1).to_numpy()
    valid_indices = np.flatnonzero(filled_codes >= 0)
    return rows[valid_indices], filled_codes[valid_indices]


def _deduplicate_pairs(
    rows: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row, code) pairs in ascending order."""
    pairs = np.sort(rows << 32 | codes)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> 32, (pairs & 0xFFFFFFFF).astype(np.int32)


def get_vocabulary_indices(
    cleaned: pa.Array, vocabulary: pa.Array, max_n: int
) -> pa.ListArray:
    """Return the sorted ``vocabulary`` indices of the distinct terms in each text."""
    index_lists = []
    for texts in _split_by_size(cleaned):
        rows, terms = _extract_ngrams(texts, max_n)
        rows, indices = _deduplicate_pairs(
            *_drop_null_codes(rows, pc.index_in(terms, vocabulary))
        )
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1)).astype(np.int32)
        index_lists.append(pa.ListArray.from_arrays(offsets, indices))
    return pa.concat_arrays(index_lists)


def sum_weights(indices: pa.ListArray, weights: np.ndarray) -> pa.StructArray:
    """Return each index list's length and, per row of ``weights``, the sum at those indices."""
    rows = pc.list_parent_indices(indices).to_numpy()
    flat_indices = indices.flatten().to_numpy()
    sums = np.zeros((len(indices), len(weights)))
    for position, weight_row in enumerate(weights):
        sums[:, position] = np.bincount(rows, weight_row[flat_indices], len(indices))
    offsets = np.arange(len(indices) + 1, dtype=np.int32) * len(weights)
    fields = [indices.value_lengths(), pa.ListArray.from_arrays(offsets, sums.ravel())]
    return pa.StructArray.from_arrays(fields, ["n_known", "sums"])


def to_binary_vectors(indices: pa.ListArray, size: int) -> pa.StructArray:
    """Convert index lists to sparse binary vectors in Spark ML's ``VectorUDT`` storage layout."""
    vector_types = np.zeros(len(indices), np.int8)
    sizes = np.full(len(indices), size, np.int32)
    ones = pa.ListArray.from_arrays(indices.offsets, np.ones(len(indices.values)))
    fields = [vector_types, sizes, indices, ones]
    return pa.StructArray.from_arrays(fields, ["type", "size", "indices", "values"])


def distinct_counts(cleaned: pa.Array, max_n: int) -> pa.Array:
    """Count the distinct terms in each text."""
    counts = []
    for texts in _split_by_size(cleaned):
        rows, terms = _extract_ngrams(texts, max_n)
        row_indices, _ = _deduplicate_pairs(
            *_drop_null_codes(rows, terms.dictionary_encode().indices)
        )
        counts.append(np.bincount(row_indices, minlength=len(texts)))
    return pa.array(np.concatenate(counts))


def _build_totals_batch(
    metrics: pa.RecordBatch, n: int, rows: np.ndarray, terms: pa.Array
) -> pa.RecordBatch:
    def sum_by_term(name: str, rows: np.ndarray, codes: np.ndarray) -> np.ndarray:
        return np.bincount(codes, metrics[name].to_numpy()[rows]).astype(np.int64)

    encoded = terms.dictionary_encode()
    occurrences = _drop_null_codes(rows, encoded.indices)
    distinct_pairs = _deduplicate_pairs(*occurrences)
    return pa.record_batch(
        {
            "n": np.full(len(encoded.dictionary), n, np.int32),
            "term": encoded.dictionary,
            "term_count": sum_by_term("doc_count", *occurrences),
            **{
                name: sum_by_term(name, *distinct_pairs)
                for name in metrics.column_names
            },
        }
    )


def aggregate_term_totals(
    batch: pa.RecordBatch, max_n: int, by_length: bool
) -> Iterator[pa.RecordBatch]:
    """For each term in the ``cleaned`` column, sum the other columns over the rows containing it.

    ``term_count`` sums ``doc_count`` over all occurrences instead. With ``by_length``, each length
    ``n`` is aggregated separately; otherwise terms are grouped by text and ``n`` is meaningless.
    """
    for chunk in _split_by_size(batch):
        texts = chunk["cleaned"]
        metrics = chunk.drop_columns("cleaned")
        groups = (
            _ngrams_by_length(texts, max_n)
            if by_length
            else [_extract_ngrams(texts, max_n)]
        )
        for n, occurrences in enumerate(groups, start=1):
            yield _build_totals_batch(metrics, n, *occurrences)


def count_frequent_terms(
    cleaned: pa.Array, min_share: float, max_n: int
) -> Iterator[pa.RecordBatch]:
    """Count terms that reach ``min_share``, per slice and n; sum the rest under a null term."""
    for texts in _split_by_size(cleaned):
        for n, (_, ngrams) in enumerate(_ngrams_by_length(texts, max_n), start=1):
            terms, counts = pc.value_counts(ngrams.drop_null()).flatten()
            counts = counts.to_numpy()
            is_frequent = counts >= min_share * counts.sum()
            yield pa.record_batch(
                {
                    "n": np.full(is_frequent.sum() + 1, n, np.int32),
                    "term": pa.concat_arrays(
                        [terms.filter(is_frequent), pa.nulls(1, terms.type)]
                    ),
                    "occurrences": np.append(
                        counts[is_frequent], counts[~is_frequent].sum()
                    ),
                }
            )
