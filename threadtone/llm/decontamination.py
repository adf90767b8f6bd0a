"""Detect benchmark questions and answers in training text with an Aho-Corasick automaton.

Both sides use the same normalisation: A-Z is lower-cased, and words are runs of digits, a-z and
non-ASCII characters. Each sliding window (n-gram) of benchmark words is a pattern in the automaton,
which scans each document in a single map-side pass. Matches are mapped back to character offsets
in the original text.
"""

import math
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from threadtone.llm.batches import merge_intervals, map_values
from threadtone.llm.columns import document_key, text_bytes

# Lower-case A-Z and replace non-word bytes with spaces, byte for byte to preserve offsets.
_BYTE_NORMALIZATION_TABLE = re.sub(
    rb"[^0-9a-z\x80-\xff]", b" ", bytes(range(256)).lower()
)
_SPACE = ord(" ")
_WORD_PATTERN = r"[0-9A-Za-z\P{ASCII}]+"
_WINDOWS_PER_CHUNK = 500

_OVERLAP_SCHEMA = """n_words long, n_hit long, item_ids array<string>,
    spans array<struct<first_word: long, end_word: long, start: long, end: long>>"""


@dataclass(frozen=True)
class OverlapRule:
    """Criteria for flagging a document as contaminated.

    Each of a benchmark item's ``text_columns``, such as its question and its answer, is split into
    sliding windows of ``window_words`` words; a shorter field is a single window. A document is
    contaminated if matches cover at least one word, and at least one in ``words_per_hit`` overall.

    An automaton needs several hundred times the memory of its benchmark text. A benchmark larger
    than ``automaton_bytes`` is hash-partitioned, at the cost of one scan per partition and a join.
    """

    text_columns: Sequence[str] = ("text",)
    window_words: int = 13
    words_per_hit: int = 20
    automaton_bytes: int = 2**19


def _join_and_pad_words(words: list[bytes]) -> str:
    """Join ``words`` with spaces and pad both ends, so that patterns match only whole words."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _get_word_offsets(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets, in code points, of each word in a UTF-8 text."""
    in_word = (
        np.frombuffer(text.translate(_BYTE_NORMALIZATION_TABLE), np.uint8) != _SPACE
    )
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    continuation_bytes = np.flatnonzero(np.frombuffer(text, np.uint8) >> 6 == 0b10)
    boundaries -= np.searchsorted(continuation_bytes, boundaries)
    return boundaries[::2], boundaries[1::2]


class _OverlapScanner:
    """Aho-Corasick scanner built from the word windows of ``(item_id, text)`` pairs."""

    def __init__(self, fields: Iterable[tuple[str | None, bytes]], window_words: int):
        ids_by_pattern: dict[str, set[str | None]] = {}
        for item_id, text in fields:
            words = text.translate(_BYTE_NORMALIZATION_TABLE).split()
            length = min(window_words, len(words))
            for start in range(len(words) - length + 1 if words else 0):
                ids_by_pattern.setdefault(
                    _join_and_pad_words(words[start : start + length]), set()
                ).add(item_id)
        self._item_ids = [item_ids - {None} for item_ids in ids_by_pattern.values()]
        self._lengths = np.array(
            [pattern.count(" ") - 1 for pattern in ids_by_pattern], np.int64
        )
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for pattern_id, pattern in enumerate(ids_by_pattern):
            self._automaton.add_word(pattern, pattern_id)
        self._automaton.make_automaton()

    def __call__(self, document: dict) -> tuple:
        """Return the overlap of ``text``, merged with ``earlier`` benchmark partitions' results."""
        text = document["text"]
        prior_overlaps = document.get("earlier") or []
        words = text.translate(_BYTE_NORMALIZATION_TABLE).split()
        normalized = _join_and_pad_words(words)
        matches = np.fromiter(
            self._automaton.iter(normalized) if self._item_ids else (), (np.int64, 2)
        )
        if not len(matches) and not prior_overlaps:
            return len(words), 0, [], []

        match_ends, pattern_ids = matches.T
        space_offsets = np.flatnonzero(
            np.frombuffer(normalized.encode("latin-1"), np.uint8) == _SPACE
        )
        ends = np.searchsorted(space_offsets, match_ends)
        starts = ends - self._lengths[pattern_ids]
        item_ids = set().union(
            *(self._item_ids[pattern_id] for pattern_id in np.unique(pattern_ids))
        )
        for overlap in prior_overlaps:
            starts = np.append(
                starts, [span["first_word"] for span in overlap["spans"]]
            )
            ends = np.append(ends, [span["end_word"] for span in overlap["spans"]])
            item_ids.update(overlap["item_ids"])

        starts, ends = merge_intervals(starts, ends)
        word_starts, word_ends = _get_word_offsets(text)
        spans = list(zip(starts, ends, word_starts[starts], word_ends[ends - 1]))
        return len(words), (ends - starts).sum(), sorted(item_ids), spans


def _compute_overlap(fields: DataFrame, window_words: int, *input_cols: str) -> Column:
    """Compute each document's overlap with a benchmark partition small enough to broadcast."""
    broadcast_fields = fields.sparkSession.sparkContext.broadcast(
        [tuple(row) for row in fields.collect()]
    )
    overlap = map_values(
        struct(*input_cols),
        lambda: _OverlapScanner(broadcast_fields.value, window_words),
        _OVERLAP_SCHEMA,
    )
    return overlap.alias("overlap")


def _partition_benchmark(benchmark: DataFrame, rule: OverlapRule) -> list[DataFrame]:
    """Return one DataFrame of ``item_id`` and ``text`` per automaton.

    Long texts are split into overlapping chunks.
    """
    texts = array(*(col(name).cast("string") for name in rule.text_columns))
    fields = benchmark.select(
        col("item_id").cast("string"), explode(texts).alias("text")
    )
    tokenized = fields.select(
        "item_id", regexp_extract_all("text", lit(_WORD_PATTERN), 0).alias("words")
    )

    def extract_chunk(start: Column) -> Column:
        words = F.slice("words", start, _WINDOWS_PER_CHUNK + rule.window_words - 1)
        return array_join(words, " ").cast("binary")

    n_windows = greatest(size("words") - rule.window_words + 1, lit(1))
    chunks = transform(
        sequence(lit(1), n_windows, lit(_WINDOWS_PER_CHUNK)), extract_chunk
    )
    fields = tokenized.select("item_id", explode(chunks).alias("text"))
    fields = fields.where(F.length("text") > 0).distinct()
    n_bytes = fields.agg(F.sum(F.length("text"))).first()[0] or 1
    n_partitions = math.ceil(n_bytes / rule.automaton_bytes)
    partition_id = pmod(xxhash64("item_id", "text"), n_partitions)
    return [fields.where(partition_id == index) for index in range(n_partitions)]


def _scan_documents(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return each input ``row`` as a struct, with its ``overlap`` against the full benchmark."""
    rows = documents.select(
        document_key(), text_bytes().alias("text"), struct("*").alias("row")
    )
    *prior_partitions, last_partition = _partition_benchmark(benchmark, rule)
    if not prior_partitions:
        return rows.select(
            "row", _compute_overlap(last_partition, rule.window_words, "text")
        )

    def find_overlaps(partition: DataFrame) -> DataFrame:
        overlaps = array(_compute_overlap(partition, rule.window_words, "text"))
        nonempty_overlap = explode(
            F.filter(overlaps, lambda overlap: overlap["n_hit"] > 0)
        )
        return rows.select("document", nonempty_overlap.alias("overlap"))

    prior_overlaps = reduce(DataFrame.union, map(find_overlaps, prior_partitions))
    prior_overlaps = prior_overlaps.groupBy("document").agg(
        collect_set("overlap").alias("earlier")
    )
    rows = rows.join(prior_overlaps, "document", "left")
    return rows.select(
        "row", _compute_overlap(last_partition, rule.window_words, "text", "earlier")
    )


def _is_contaminated(rule: OverlapRule) -> Column:
    n_hit = col("overlap.n_hit")
    n_words = col("overlap.n_words")
    return (n_hit > 0) & (rule.words_per_hit * n_hit >= n_words)


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Report the benchmark overlap of each input row.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``item_ids``, ``spans`` and ``contaminated``.
    ``item_ids`` holds the distinct ids of the benchmark rows with a matching window, sorted as
    strings. ``spans`` holds the runs of matched words, each as a zero-based, half-open range of
    word indices and of code points in the original text.

    A null text has no words, on either side. An item with a null id still matches but is omitted
    from ``item_ids``. Documents with null ids and duplicate rows are processed normally. An empty
    benchmark matches nothing, and an empty corpus returns no rows.
    """
    return _scan_documents(documents, benchmark, rule).select(
        col("row.doc_id").cast("long").alias("doc_id"),
        "overlap.*",
        _is_contaminated(rule).alias("contaminated"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination` and return the rest unchanged."""
    return (
        _scan_documents(documents, benchmark, rule)
        .where(~_is_contaminated(rule))
        .select("row.*")
    )
