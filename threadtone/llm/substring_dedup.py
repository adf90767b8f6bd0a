"""Substring deduplication with a count-min sketch prefilter.

Documents are hash-partitioned into *blocks*, and their word-window fingerprints into *shards*.

1. Each block builds a sparse count-min sketch of its windows, split by shard. Each shard merges the
   sketches from all blocks and returns the windows with an estimated count of at least two.
   The sketch never underestimates, so there are no false negatives.
2. Each block emits full fingerprints for only those candidates, once per distinct window. The
   shards group them by exact fingerprint and return every occurrence after the first.
3. Each block removes the words covered by those occurrences.

The merged sketch scales with the corpus and stays on the executors, so its false positive rate is
independent of corpus size. Texts are shuffled once, and all three steps reuse that shuffle. Even a
very common passage costs its shard only two entries per block, however many documents contain it.
"""

import math
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from threadtone.llm.batches import ArrayCodec, merge_intervals, runs
from threadtone.llm.columns import document_id_as_long, text_bytes
from threadtone.llm.partitioning import shuffle_partitions

WINDOW_WORDS = 20
BLOCK_BYTES = 8 * 2**20
# Every block writes to every shard. Above about 270 GB of text, block size grows with the square
# root of corpus size (to 160 MB at 100 TB), so each message still covers this many bytes of text.
MESSAGE_BYTES = 256

# One odd multiplier per sketch row. Three rows with four counters per window give a false positive
# rate of about 1%.
_ROW_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_COUNTERS_PER_WINDOW = 4

# A window's 128-bit hash: its shard, the key that selects its counters, and the remaining bits.
_FINGERPRINT_DTYPE = np.dtype([("shard", "<u4"), ("key", "<u4"), ("rest", "<u8")])
# ``ordinal`` is the window's index within its block, counted across documents in sorted order.
_CANDIDATE_DTYPE = np.dtype(
    [("key", "<u4"), ("rest", "<u8"), ("doc_id", "<i8"), ("ordinal", "<u4")]
)
_NULL_ID = np.iinfo(np.int64).max

_KEYS_SCHEMA = pa.schema(
    {"shard": pa.int32(), "block": pa.int32(), "key_gaps": pa.binary()}
)
_CANDIDATES_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "block": pa.int32(),
        "suspects": pa.binary(),
        "repeats": pa.binary(),
    }
)
_REPEATS_SCHEMA = pa.schema({"block": pa.int32(), "repeats": pa.binary()})
_SPAN_TYPE = pa.struct({"first_word": pa.int64(), "end_word": pa.int64()})
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed_spans": pa.list_(_SPAN_TYPE),
        "kept_text": pa.binary(),
    }
)


def count_min_estimates(keys: np.ndarray) -> np.ndarray:
    """Build a count-min sketch sized for the 32-bit ``keys`` and estimate each key's count."""
    keys, width = keys.astype(np.uint64), _COUNTERS_PER_WINDOW * len(keys)
    estimates = np.full(len(keys), len(keys))
    for multiplier in _ROW_MULTIPLIERS:
        cells = (((keys * np.uint64(multiplier)) >> 32) * width >> 32).view(np.int64)
        np.minimum(estimates, np.bincount(cells)[cells], out=estimates)
    return estimates


def _hash_windows(text: bytes, window_words: int) -> bytes:
    """Return the concatenated 128-bit hashes of all word windows in ``text``."""
    normalized = b" ".join(text.split())
    if not normalized:
        return b""
    spaces = np.flatnonzero(np.frombuffer(normalized, np.uint8) == ord(" "))
    starts = np.append(0, spaces + 1)
    ends = np.append(spaces, len(normalized))
    bounds = zip(starts.data, ends[window_words - 1 :].data)
    return b"".join(
        [xxhash.xxh3_128_digest(normalized[start:end]) for start, end in bounds]
    )


def _sort_block(block: pa.Table) -> pa.Table:
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _to_arrow_table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_struct_array(pa.array(rows, pa.struct(schema)))


def _split_like(values: np.ndarray, parts: list[np.ndarray]) -> list[np.ndarray]:
    return np.split(values, np.cumsum([len(part) for part in parts])[:-1])


def _equals_previous(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows in sorted ``columns`` that equal the previous row."""
    is_equal = np.zeros(len(columns[0]), bool)
    is_equal[1:] = np.logical_and.reduce(
        [column[1:] == column[:-1] for column in columns]
    )
    return is_equal


def _pack_keys(codec: ArrayCodec, keys: np.ndarray) -> bytes:
    return codec.pack(np.diff(keys.astype(np.uint32), prepend=np.uint32(0)), np.uint32)


def _unpack_keys(codec: ArrayCodec, key_gaps: pa.Scalar) -> np.ndarray:
    return np.cumsum(codec.unpack(key_gaps, np.uint32), dtype=np.uint32)


@dataclass(frozen=True)
class _BlockProcessor:
    """Processes one block of documents in each of the three deduplication steps."""

    window_words: int
    n_shards: int

    def _windows(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray, list[int]]:
        """Hash every window in the block.

        Returns each window's shard and key packed into one integer, each window's remaining hash
        bits, and the number of windows per document.
        """
        hashes = [
            _hash_windows(text.as_py(), self.window_words) for text in block["text"]
        ]
        fingerprints = np.frombuffer(b"".join(hashes), _FINGERPRINT_DTYPE)
        sharded_keys = (fingerprints["shard"] % self.n_shards).astype(
            np.int64
        ) << 32 | fingerprints["key"]
        return (
            sharded_keys,
            fingerprints["rest"],
            [len(part) // fingerprints.itemsize for part in hashes],
        )

    def sketch(self, block: pa.Table) -> pa.Table:
        """Build the block's sparse sketch: sorted keys per shard, each appearing at most twice."""
        codec = ArrayCodec()
        block_id = block["block"][0].as_py()
        sharded_keys = np.sort(self._windows(block)[0])
        sharded_keys = np.delete(
            sharded_keys, np.flatnonzero(sharded_keys[2:] == sharded_keys[:-2])
        )
        shard_runs = runs(sharded_keys >> 32)
        rows = [
            (shard, block_id, _pack_keys(codec, sharded_keys[run]))
            for shard, run in shard_runs
        ]
        return _to_arrow_table(rows, _KEYS_SCHEMA)

    def list_suspects(self, block: pa.Table, candidate_keys: pa.Table) -> pa.Table:
        """Return the block's first occurrence of each candidate duplicate window."""
        if not len(candidate_keys):
            return _CANDIDATES_SCHEMA.empty_table()
        codec = ArrayCodec()
        block_id = block["block"][0].as_py()
        block = _sort_block(block)
        candidate_keys = candidate_keys.sort_by("shard")
        flagged_keys = np.concatenate(
            [
                np.int64(shard << 32) | _unpack_keys(codec, key_gaps)
                for shard, key_gaps in zip(
                    candidate_keys["shard"].to_pylist(), candidate_keys["key_gaps"]
                )
            ]
        )
        sharded_keys, suffixes, n_windows = self._windows(block)
        nearest_keys = flagged_keys.take(
            np.searchsorted(flagged_keys, sharded_keys), mode="clip"
        )
        ordinals = np.flatnonzero(nearest_keys == sharded_keys)
        ordinals = ordinals[np.lexsort((suffixes[ordinals], sharded_keys[ordinals]))]
        is_duplicate = _equals_previous(sharded_keys[ordinals], suffixes[ordinals])
        first_seen = ordinals[~is_duplicate]
        duplicates = np.sort(ordinals[is_duplicate])

        doc_indices = np.searchsorted(np.cumsum(n_windows), first_seen, side="right")
        doc_ids = block["doc_id"].fill_null(_NULL_ID).to_numpy()[doc_indices]
        candidates = np.rec.fromarrays(
            [sharded_keys[first_seen], suffixes[first_seen], doc_ids, first_seen],
            _CANDIDATE_DTYPE,
        )
        rows = [
            (shard, block_id, codec.pack(candidates[run], _CANDIDATE_DTYPE), None)
            for shard, run in runs(sharded_keys[first_seen] >> 32)
        ]
        # Duplicates within the block are already confirmed. Route them through the shard with the
        # block's id to avoid skew: all copies of a common passage would otherwise go to one task.
        return _to_arrow_table(
            [*rows, (block_id, block_id, None, codec.pack(duplicates, np.uint32))],
            _CANDIDATES_SCHEMA,
        )

    def cut(self, block: pa.Table, duplicate_windows: pa.Table) -> pa.Table:
        """Remove the words covered by duplicate windows from each document in the block."""
        codec, block = ArrayCodec(), _sort_block(block)
        parts = [
            codec.unpack(packed, np.uint32) for packed in duplicate_windows["repeats"]
        ]
        duplicates = np.sort(np.concatenate([np.empty(0, np.int64), *parts]))
        rows, first_ordinal = [], 0
        for doc_id, text in zip(block["doc_id"].to_pylist(), block["text"]):
            words = text.as_py().split()
            end_ordinal = first_ordinal + max(len(words) - self.window_words + 1, 0)
            low, high = duplicates.searchsorted((first_ordinal, end_ordinal))
            kept_words, spans = words, []
            if low < high:
                window_starts = duplicates[low:high] - first_ordinal
                span_starts, span_ends = merge_intervals(
                    window_starts, window_starts + self.window_words
                )
                gaps = map(slice, [0, *span_ends], [*span_starts, len(words)])
                kept_words = list(chain.from_iterable(words[gap] for gap in gaps))
                spans = list(zip(span_starts, span_ends))
            rows.append(
                (
                    doc_id,
                    len(words),
                    len(words) - len(kept_words),
                    spans,
                    b" ".join(kept_words),
                )
            )
            first_ordinal = end_ordinal
        return _to_arrow_table(rows, _RESULT_SCHEMA)


def _merge_sketches(shard: pa.Table) -> pa.Table:
    """Merge a shard's sketches and return each block's keys with an estimated count above one."""
    codec = ArrayCodec()
    shard_id = shard["shard"][0].as_py()
    sketches = [_unpack_keys(codec, key_gaps) for key_gaps in shard["key_gaps"]]
    candidate_masks = _split_like(
        count_min_estimates(np.concatenate(sketches)) > 1, sketches
    )
    rows = [
        (shard_id, block_id, _pack_keys(codec, keys[mask]))
        for block_id, keys, mask in zip(
            shard["block"].to_pylist(), sketches, candidate_masks
        )
        if mask.any()
    ]
    return _to_arrow_table(rows, _KEYS_SCHEMA)


def _confirm_duplicate_windows(shard: pa.Table) -> pa.Table:
    """Return, per block, the ordinals of the shard's windows that have an earlier occurrence."""
    codec = ArrayCodec()
    confirmed = shard.filter(shard["repeats"].is_valid())
    rows = list(zip(confirmed["block"].to_pylist(), confirmed["repeats"].to_pylist()))
    unconfirmed = shard.filter(shard["suspects"].is_valid())
    if parts := [
        codec.unpack(packed, _CANDIDATE_DTYPE) for packed in unconfirmed["suspects"]
    ]:
        candidates = np.concatenate(parts)
        order = np.lexsort(
            (candidates["doc_id"], candidates["rest"], candidates["key"])
        )
        is_duplicate = np.empty(len(order), bool)
        is_duplicate[order] = _equals_previous(
            candidates["key"][order], candidates["rest"][order]
        )
        block_results = zip(
            unconfirmed["block"].to_pylist(), parts, _split_like(is_duplicate, parts)
        )
        rows += [
            (block_id, codec.pack(np.sort(part["ordinal"][mask]), np.uint32))
            for block_id, part, mask in block_results
            if mask.any()
        ]
    return _to_arrow_table(rows, _REPEATS_SCHEMA)


def remove_repeated_passages(
    documents: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove duplicate passages from documents, keeping the first occurrence.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``removed_spans`` and ``kept_text`` per row.
    ``removed_spans`` holds half-open ranges of zero-based word indices, and ``kept_text`` is the
    remaining words joined by single spaces.

    Words are split on ASCII whitespace and compared exactly. A word is removed if it falls in a
    window of ``window_words`` words that also starts earlier in the input, either in a document
    with a smaller id or earlier in the same document.

    Null texts have no words, and nothing is removed from texts shorter than a window. Null ids sort
    last. Rows with the same id share a block, where they are ordered by text; among identical rows,
    one is treated as the first. Empty input returns no rows. A task's memory use can reach 40 times
    the size of its block's text.
    """
    texts = documents.select(document_id_as_long(), text_bytes().alias("text"))
    n_bytes = texts.agg(F.sum(length("text"))).first()[0] or 0
    n_blocks = min(
        math.ceil(n_bytes / block_bytes), math.isqrt(n_bytes // MESSAGE_BYTES)
    )
    n_blocks = max(n_blocks, shuffle_partitions(documents))
    texts = texts.withColumn("block", pmod(xxhash64("doc_id"), n_blocks).cast("int"))

    def group_by_id(df: DataFrame, id_col: str) -> GroupedData:
        """Group with one partition per block or shard; hashing ids would put several in a task."""
        return df.repartitionById(n_blocks, id_col).groupBy(id_col)

    processor = _BlockProcessor(window_words, n_shards=n_blocks)
    keys_schema = from_arrow_schema(_KEYS_SCHEMA)
    sketches = group_by_id(texts, "block").applyInArrow(
        lambda block: processor.sketch(block), keys_schema
    )
    candidate_keys = group_by_id(sketches, "shard").applyInArrow(
        _merge_sketches, keys_schema
    )
    with_candidate_keys = group_by_id(texts, "block").cogroup(
        group_by_id(candidate_keys, "block")
    )
    candidates = with_candidate_keys.applyInArrow(
        lambda block, keys: processor.list_suspects(block, keys),
        from_arrow_schema(_CANDIDATES_SCHEMA),
    )
    duplicates = group_by_id(candidates, "shard").applyInArrow(
        _confirm_duplicate_windows, from_arrow_schema(_REPEATS_SCHEMA)
    )
    with_duplicates = group_by_id(texts, "block").cogroup(
        group_by_id(duplicates, "block")
    )
    result = with_duplicates.applyInArrow(
        lambda block, windows: processor.cut(block, windows),
        from_arrow_schema(_RESULT_SCHEMA),
    )
    return result.withColumn("kept_text", col("kept_text").cast("string"))
