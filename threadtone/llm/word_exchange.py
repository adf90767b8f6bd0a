"""Distributed exchange clustering of a full vocabulary.

Words are hashed into b x b *shards*, and b shards make a *band*. Every bigram is counted in the
*tile* of its two bands, so a frequent word's neighbors are spread over many tasks.

1. Each shard sends the classes of its words to the tiles of its band.
2. Each tile sends back how often the words *due* for an update precede and follow each class.
3. Each shard moves those words to their best classes, given the class bigram counts.

Only per-class counts leave the executors. The tiles are shuffled once and checkpointed; as an RDD
they keep their partitioning across jobs. The classes are checkpointed after every batch of moves,
so the shuffle files of earlier batches can be released.
"""

import math
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, crc32, explode

from threadtone.llm.batches import ArrayCodec, runs
from threadtone.llm.partitioning import shuffle_partitions
from threadtone.llm.tables import write_staging_table
from threadtone.llm.word_classes import best_classes, likelihood_gain

TILE_TOKENS = 2**21
# A counting task pre-aggregates the bigrams of about this many tokens before emitting them.
_TOKENS_PER_RUN = 2**21
# Task startup costs about as much as processing one tile in a sweep.
_TILES_PER_TASK = 6
_WORDS_PER_CHUNK = 4096
_ALL_HASHES = range(2**32)

_STATE_DTYPE = np.dtype([("class", "<u2"), ("due", "?")])
_WORD_METADATA_DTYPE = np.dtype([("hash", "<u4"), ("pool", "<i4")])

Tokenize = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.DictionaryArray]]
# (destination shard or tile id, (message kind, payload))
_Message = tuple[int, tuple[str, Any]]


class Clustering(NamedTuple):
    """Each ``word`` with its ``count`` and ``class``, and the class bigram counts (``between``).

    ``pools`` holds the summed contexts of each pool's words, in the ``move_gains`` layout.
    """

    vocabulary: DataFrame
    between: np.ndarray
    pools: np.ndarray


def _hash_words(words: pa.Array) -> np.ndarray:
    """Hash each binary word, matching Spark's ``crc32``."""
    return np.fromiter(
        map(zlib.crc32, words.to_numpy(zero_copy_only=False)), np.int64, len(words)
    )


def _pack_words(codec: ArrayCodec, words: pa.Array) -> bytes:
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), b" ")
    return codec.pack(np.frombuffer(joined[0].as_py(), np.uint8), np.uint8)


def _unpack_words(codec: ArrayCodec, parts: Iterable[pa.Scalar]) -> pa.Array:
    joined = [codec.unpack(packed, np.uint8).tobytes() for packed in parts]
    return pc.split_pattern(pa.array(joined, pa.large_binary()), b" ").flatten()


def _pack_sorted(
    codec: ArrayCodec, sorted_values: np.ndarray, *other_columns: np.ndarray
) -> bytes:
    """Pack columns, delta-encoding the sorted first column."""
    deltas = sorted_values.copy()
    deltas[1:] -= sorted_values[:-1]
    return codec.pack_columns(deltas, *other_columns)


def _unpack_sorted(codec: ArrayCodec, packed: bytes) -> tuple[np.ndarray, ...]:
    deltas, *other_columns = codec.unpack_columns(packed)
    return np.cumsum(deltas, out=deltas), *other_columns


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ``keys`` and the sum of ``counts`` for each."""
    n_bits = int(counts.max(initial=0)).bit_length()
    if int(keys.max(initial=0)).bit_length() + n_bits < 64:
        # Sorting bit-packed values is several times faster than argsort.
        keys = keys << n_bits
        keys |= counts
        keys.sort()
        counts = keys & (1 << n_bits) - 1
        keys >>= n_bits
    else:
        order = keys.argsort()
        keys, counts = keys[order], counts[order]
    is_last = np.ones(len(keys), bool)
    is_last[:-1] = keys[1:] != keys[:-1]
    group_ends = np.flatnonzero(is_last)
    return keys[group_ends], np.diff(
        np.cumsum(counts, out=counts)[group_ends], prepend=0
    )


def _reindex_codes(codes: np.ndarray, n_codes: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ``codes`` and the index of each input code among them."""
    is_used = np.zeros(n_codes, bool)
    indices = np.empty(n_codes, np.int32)
    is_used[codes] = True
    used = np.flatnonzero(is_used)
    indices[used] = np.arange(len(used))
    return used, indices[codes]


def _lookup_word_states(
    words: np.ndarray, band: dict[int, np.ndarray]
) -> list[np.ndarray]:
    """Return the ``class`` and ``due`` flag of each of a band's ``words``."""
    return [
        np.concatenate([states[name] for states in band.values()])[words]
        for name in _STATE_DTYPE.names
    ]


def _group_messages(
    messages: Iterable[_Message],
) -> Iterable[tuple[int, dict[str, list]]]:
    """Group message payloads by destination, then by kind."""
    grouped = defaultdict(lambda: defaultdict(list))
    for destination, (kind, payload) in messages:
        grouped[destination][kind].append(payload)
    return grouped.items()


def _filter_by_kind(messages: RDD, kind: str) -> RDD:
    coalesced = messages.coalesce(messages.context.defaultParallelism)
    return coalesced.values().filter(lambda message: message[0] == kind).values()


@dataclass(frozen=True)
class _Grid:
    """The grid dimensions and the operations that tasks run on each shard or tile."""

    n_bands: int
    n_classes: int
    n_pools: int

    @property
    def size(self) -> int:
        """The number of shards, which equals the number of tiles."""
        return self.n_bands**2

    @property
    def width(self) -> int:
        """The length of a word's context vector."""
        return 2 * self.n_classes + 1

    def tiles_of(self, shard: int) -> list[int]:
        """Return the tiles with words of ``shard`` on either side of a bigram."""
        band, n = shard // self.n_bands, self.n_bands
        return sorted({*range(band * n, (band + 1) * n), *range(band, self.size, n)})

    def pack_shard(self, shard: pa.Table) -> pa.Table:
        """Pack a shard's words into one row. Later steps identify words by their index in it."""
        codec = ArrayCodec()
        shard_id = shard["shard"][0].as_py()
        shard = shard.sort_by("word")
        words = shard["word"].combine_chunks().cast(pa.binary())
        metadata = np.rec.fromarrays(
            [_hash_words(words), shard["pool"].fill_null(-1).to_numpy()],
            _WORD_METADATA_DTYPE,
        )
        states = np.rec.fromarrays(
            [shard["class"].to_numpy(), np.ones(len(shard))], _STATE_DTYPE
        )
        return pa.table(
            {
                "shard": shard["shard"][:1],
                "tiles": pa.array([self.tiles_of(shard_id)], pa.list_(pa.int32())),
                "words": [_pack_words(codec, words)],
                "marks": [codec.pack(metadata, _WORD_METADATA_DTYPE)],
                "counts": [codec.pack(shard["count"].to_numpy(), np.int64)],
                "states": [codec.pack(states, _STATE_DTYPE)],
            }
        )

    def _count_run(self, chunks: list[pa.DictionaryArray]) -> pa.RecordBatch:
        codec = ArrayCodec()
        tokens = pa.chunked_array(chunks).unify_dictionaries().combine_chunks()
        words = tokens.dictionary.cast(pa.binary())
        codes = tokens.indices.to_numpy()
        keys = np.roll(codes, 1).astype(np.int64) << 32 | codes
        keys, counts = np.unique(keys, return_counts=True)
        bands = (_hash_words(words) % self.size // self.n_bands).astype(
            np.min_scalar_type(self.size)
        )
        tiles = bands[keys >> 32] * self.n_bands + bands[keys.astype(np.uint32)]
        order, rows = np.argsort(tiles, kind="stable"), []
        for tile, part in runs(tiles[order]):
            tile_keys = keys[order[part]]
            left_words, left = _reindex_codes(tile_keys >> 32, len(words))
            right_words, right = _reindex_codes(tile_keys & 2**32 - 1, len(words))
            packed_words = [
                _pack_words(codec, words.take(side))
                for side in (left_words, right_words)
            ]
            rows.append(
                (
                    tile,
                    *packed_words,
                    _pack_sorted(codec, left, right, counts[order[part]]),
                )
            )
        tile_ids, *packed = zip(*rows)
        columns = [pa.array(tile_ids, pa.int32()), *map(pa.array, packed)]
        return pa.record_batch(columns, ["tile", "left", "right", "pairs"])

    def count_pairs(
        self, tokens: Iterator[pa.DictionaryArray]
    ) -> Iterator[pa.RecordBatch]:
        """Yield partial bigram counts per tile, along with the words they reference."""
        chunks = []
        for chunk in tokens:
            chunks.append(chunk)
            if sum(map(len, chunks)) >= _TOKENS_PER_RUN:
                yield self._count_run(chunks)
                chunks = []
        if chunks:
            yield self._count_run(chunks)

    def merge_tile(self, partials: pa.Table, shards: pa.Table) -> pa.Table:
        """Merge a tile's partial bigram counts, indexing words by their position in the band."""
        if not len(partials):
            return partials.select(["tile", "pairs"])
        codec, tile, shards = (
            ArrayCodec(),
            partials["tile"][0].as_py(),
            shards.sort_by("shard"),
        )
        left_codes, right_codes, counts = zip(
            *(_unpack_sorted(codec, p.as_py()) for p in partials["pairs"])
        )

        def to_band_indices(
            side: str, band: int, codes: tuple[np.ndarray, ...]
        ) -> np.ndarray:
            band_words = shards["words"].filter(
                shards["shard"].to_numpy() // self.n_bands == band
            )
            indices = pc.index_in(
                _unpack_words(codec, partials[side]), _unpack_words(codec, band_words)
            )
            offsets = np.cumsum([0, *(part.max() + 1 for part in codes)])
            merged_codes = np.concatenate(
                [offset + part for offset, part in zip(offsets, codes)]
            )
            return indices.to_numpy().astype(np.int64)[merged_codes]

        keys = to_band_indices("right", tile % self.n_bands, right_codes)
        n_bits = int(keys.max()).bit_length()
        keys |= to_band_indices("left", tile // self.n_bands, left_codes) << n_bits
        keys, counts = _sum_by_key(keys, np.concatenate(counts))
        pairs = _pack_sorted(codec, keys >> n_bits, keys & (1 << n_bits) - 1, counts)
        pa.default_memory_pool().release_unused()
        return pa.table({"tile": partials["tile"][:1], "pairs": [pairs]})

    def announce(
        self, shard: int, states: bytes, n_moved: int = 0
    ) -> Iterator[_Message]:
        """Send a shard's word states to its tiles, and its move count to the one sharing its id."""
        yield from (
            (tile, ("states", (shard, states))) for tile in self.tiles_of(shard)
        )
        yield shard, ("moved", n_moved)

    def _to_shards(
        self,
        codec: ArrayCodec,
        band: dict[int, np.ndarray],
        cells: np.ndarray,
        counts: np.ndarray,
    ) -> Iterator[_Message]:
        cells, counts = _sum_by_key(cells, counts)
        offsets = np.cumsum([0, *map(len, band.values())]) * self.width
        bounds = cells.searchsorted(offsets)
        for shard, offset, low, high in zip(band, offsets, bounds, bounds[1:]):
            packed = _pack_sorted(codec, cells[low:high] - offset, counts[low:high])
            yield shard, ("contexts", packed)

    def count_contexts(self, messages: Iterable[_Message]) -> Iterator[_Message]:
        """Yield each tile's partial context counts for due words, and its class bigram counts."""
        codec, n = ArrayCodec(), self.n_classes
        for tile, payloads in _group_messages(messages):
            packed_states = dict(sorted(payloads["states"]))
            class_bigrams = 0
            if payloads["pairs"]:
                bands = defaultdict(dict)
                for shard, states in packed_states.items():
                    bands[shard // self.n_bands][shard] = codec.unpack(
                        pa.scalar(states), _STATE_DTYPE
                    )
                left_band, right_band = (
                    bands[band] for band in divmod(tile, self.n_bands)
                )
                left, right, counts = _unpack_sorted(codec, payloads["pairs"][0])
                left_classes, left_due = _lookup_word_states(left, left_band)
                right_classes, right_due = _lookup_word_states(right, right_band)
                class_bigrams = np.bincount(
                    left_classes * np.int64(n) + right_classes, counts, n * n
                ).reshape(n, n)

                if left_band is right_band:
                    self_pairs = np.flatnonzero(left == right)
                    right_classes[self_pairs], right_due[self_pairs] = 2 * n, False
                due = np.flatnonzero(left_due)
                after_cells = left[due] * self.width + right_classes[due]
                yield from self._to_shards(codec, left_band, after_cells, counts[due])
                due = np.flatnonzero(right_due)
                before_cells = right[due] * self.width + n + left_classes[due]
                yield from self._to_shards(codec, right_band, before_cells, counts[due])
            yield tile, ("totals", (class_bigrams, sum(payloads["moved"])))
            if tile in packed_states:
                yield tile, ("states", (tile, packed_states[tile]))

    def _contexts(
        self, word_mask: np.ndarray, partials: list[tuple]
    ) -> Iterator[tuple]:
        """Yield chunks of the selected words' indices and their contexts summed over all tiles."""
        cells, counts = map(np.concatenate, zip(*partials))
        selected = np.flatnonzero(word_mask[cells // self.width])
        cells, counts = _sum_by_key(cells[selected], counts[selected])
        words = cells // self.width
        indices = np.flatnonzero(word_mask)
        rows = (np.cumsum(word_mask) - 1)[words]
        columns = cells - words * self.width
        for start in range(0, len(indices), _WORDS_PER_CHUNK):
            chunk_indices = indices[start : start + _WORDS_PER_CHUNK]
            part = slice(*rows.searchsorted((start, start + len(chunk_indices))))
            contexts = np.zeros((len(chunk_indices), self.width))
            contexts[rows[part] - start, columns[part]] = counts[part]
            yield chunk_indices, contexts

    def move(
        self,
        class_bigrams: np.ndarray,
        batch: range,
        next_batch: range,
        messages: Iterable[_Message],
    ) -> Iterator[tuple[int, bytes, int]]:
        """Reassign the words whose hash is in ``batch``, and mark those in ``next_batch`` as due.

        Yields each shard's id, its new states and the number of words moved.
        """
        codec = ArrayCodec()
        for shard, states, metadata, partials in _iter_shards(codec, messages):
            hashes = metadata["hash"].astype(np.int64)
            classes = states["class"].copy()
            in_batch = (batch.start <= hashes) & (hashes < batch.stop)
            for indices, contexts in self._contexts(in_batch, partials):
                classes[indices] = best_classes(
                    class_bigrams, classes[indices], contexts
                )
            due = (next_batch.start <= hashes) & (hashes < next_batch.stop)
            packed = codec.pack(
                np.rec.fromarrays([classes, due], _STATE_DTYPE), _STATE_DTYPE
            )
            yield shard, packed, int((classes != states["class"]).sum())

    def add_pools(self, messages: Iterable[_Message]) -> Iterator[np.ndarray]:
        """Yield this partition's context counts summed by pool. All words must be marked as due."""
        total = np.zeros((self.n_pools, self.width))
        for _, _, metadata, partials in _iter_shards(ArrayCodec(), messages):
            for cells, counts in partials:
                pools = metadata["pool"][cells // self.width]
                has_pool = pools >= 0
                np.add.at(
                    total,
                    (pools[has_pool], cells[has_pool] % self.width),
                    counts[has_pool],
                )
        yield total


def _iter_shards(codec: ArrayCodec, messages: Iterable[_Message]) -> Iterator[tuple]:
    """Yield the id, word states, word metadata and partial contexts of each non-empty shard."""
    for shard, payloads in _group_messages(messages):
        if payloads["states"]:
            states = codec.unpack(pa.scalar(payloads["states"][0][1]), _STATE_DTYPE)
            metadata = codec.unpack(
                pa.scalar(payloads["marks"][0]), _WORD_METADATA_DTYPE
            )
            yield shard, states, metadata, [
                _unpack_sorted(codec, part) for part in payloads["contexts"]
            ]


def _unpack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codec = ArrayCodec()
    for batch in batches:
        for words, counts, states in zip(
            batch["words"], batch["counts"], batch["states"]
        ):
            yield pa.record_batch(
                {
                    "word": _unpack_words(codec, [words]).cast(pa.binary()),
                    "count": codec.unpack(counts, np.int64),
                    "class": codec.unpack(states, _STATE_DTYPE)["class"].astype(
                        np.int32
                    ),
                }
            )


def _split_in_half(batch: range) -> list[range]:
    return [batch[: len(batch) // 2], batch[len(batch) // 2 :]]


def _run_sweeps(
    grid: _Grid, shards: DataFrame, tiles: DataFrame, max_sweeps: int
) -> tuple[RDD, np.ndarray, np.ndarray]:
    """Run the sweeps; return the final states by shard id, class bigram counts and pool contexts."""
    cores = shards.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(grid.size, cores * math.ceil(grid.size / (cores * _TILES_PER_TASK)))

    def partition_by_id(messages: RDD) -> RDD:
        """Partition by destination id. A union of two results keeps this without a shuffle."""
        return messages.partitionBy(n_tasks, int)

    def to_messages(df: DataFrame, id_col: str, kind: str) -> RDD:
        return df.select(id_col, kind).rdd.map(lambda row: (row[0], (kind, row[1])))

    pair_messages = to_messages(tiles, "tile", "pairs")
    pairs = partition_by_id(pair_messages)
    metadata = partition_by_id(to_messages(shards, "shard", "marks"))
    pairs.checkpoint()

    def recount(states: RDD) -> tuple[RDD, np.ndarray, int]:
        state_messages = states.flatMap(lambda shard: grid.announce(*shard))
        contexts = partition_by_id(
            pairs.union(partition_by_id(state_messages)).mapPartitions(
                grid.count_contexts
            )
        )
        zero_value = np.zeros((grid.n_classes, grid.n_classes)), 0
        totals = _filter_by_kind(contexts, "totals").fold(
            zero_value, lambda a, b: (a[0] + b[0], a[1] + b[1])
        )
        return contexts, *totals

    def release(states: RDD, contexts: RDD) -> None:
        # Cleanup stops only at cached RDDs, which protects the shuffles that are still in use.
        contexts.cleanShuffleDependencies(blocking=True)
        states.unpersist()

    states = shards.select("shard", "states").rdd
    contexts, class_bigrams, _ = recount(states)
    pair_messages.cleanShuffleDependencies(blocking=True)
    for _ in range(max_sweeps):
        batches = _split_in_half(_ALL_HASHES)
        total_moved = 0
        while batches:
            batch = batches.pop(0)
            move = partial(
                grid.move, class_bigrams, batch, batches[0] if batches else _ALL_HASHES
            )
            new_states = metadata.union(contexts).mapPartitions(move).cache()
            new_states.checkpoint()
            new_contexts, new_class_bigrams, n_moved = recount(new_states)
            if (
                likelihood_gain(class_bigrams, new_class_bigrams) <= 0
                and n_moved > 1
                and len(batch) > 1
            ):
                release(new_states, new_contexts)
                batches[:0] = _split_in_half(batch)
            else:
                release(states, contexts)
                states, contexts, class_bigrams = (
                    new_states,
                    new_contexts,
                    new_class_bigrams,
                )
                total_moved += n_moved
        if not total_moved:
            break
    pools = (
        metadata.union(contexts)
        .mapPartitions(grid.add_pools)
        .treeReduce(np.add, depth=3)
    )
    return _filter_by_kind(contexts, "states"), class_bigrams, pools


def exchange_words(
    texts: DataFrame,
    tokenize: Tokenize,
    vocabulary: DataFrame,
    n_tokens: int,
    n_classes: int,
    n_pools: int,
    max_sweeps: int,
) -> Clustering:
    """Refine the ``class`` of every ``word`` in ``vocabulary`` by exchange clustering.

    ``vocabulary`` holds each word's ``count`` and nullable ``pool`` id, and covers all ``n_tokens``
    tokens that ``tokenize`` finds in batches of ``texts``. Each text ends with the only word in
    class 0.

    A sweep proposes for every word the class that raises the likelihood most. The words move in two
    batches. If a batch's combined moves do not raise the likelihood, they are rolled back and each
    half of the batch is retried in turn.
    """
    n_bands = math.ceil(math.sqrt(n_tokens / TILE_TOKENS))
    grid = _Grid(
        max(n_bands, math.isqrt(shuffle_partitions(texts))), n_classes, n_pools
    )

    def group_by_id(df: DataFrame, id_col: str) -> GroupedData:
        return df.repartitionById(grid.size, id_col).groupBy(id_col)

    words = vocabulary.withColumn("word", col("word").cast("binary"))
    words = words.withColumn("shard", (crc32("word") % grid.size).cast("int"))
    packed = group_by_id(words, "shard").applyInArrow(
        lambda shard: grid.pack_shard(shard),
        "shard int, tiles array<int>, words binary, marks binary, counts binary, states binary",
    )
    shards = write_staging_table(packed, "word-shards")
    partial_counts = texts.mapInArrow(
        lambda batches: grid.count_pairs(tokenize(batches)),
        "tile int, left binary, right binary, pairs binary",
    )
    replicated_shards = shards.select(explode("tiles").alias("tile"), "shard", "words")
    cogrouped = group_by_id(partial_counts, "tile").cogroup(
        group_by_id(replicated_shards, "tile")
    )
    tiles = cogrouped.applyInArrow(
        lambda partials, tile_shards: grid.merge_tile(partials, tile_shards),
        "tile int, pairs binary",
    )

    states, class_bigrams, pools = _run_sweeps(grid, shards, tiles, max_sweeps)
    final_shards = shards.select("shard", "words", "counts")
    final_shards = final_shards.join(states.toDF("shard int, states binary"), "shard")
    assignments = final_shards.mapInArrow(
        _unpack_shards, "word binary, count long, class int"
    )
    assignments = assignments.withColumn("word", col("word").cast("string"))
    return Clustering(
        write_staging_table(assignments, "word-classes"), class_bigrams, pools
    )
