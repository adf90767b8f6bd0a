"""Find near-duplicate embeddings with a binary-code prefilter and exact cosine similarity.

Identical vectors are deduplicated first. The remaining codes are compared in *tiles* of bounded
size, where the estimates and confidence bounds of :mod:`threadtone.llm.binary_codes` select the
candidate pairs to verify. Only the candidates' full vectors are then joined to the tile. Each tile
returns link counts and a spanning forest rather than individual pairs.

A label with many vectors is first bucketed into *cells* by random-hyperplane locality-sensitive
hashing (LSH), with enough independent *bands* that a pair at the threshold almost certainly shares
a cell. A label too small to benefit uses a single cell. A cell too large for one tile, such as a
large cluster of near duplicates, is salted into parts, and each pair of parts forms a tile.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    log1p,
    log2,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from threadtone.llm.batches import split_batches_by_size
from threadtone.llm.binary_codes import (
    BinaryQuantizer,
    get_code_dtype,
    may_reach_threshold,
    normalize_rows,
)
from threadtone.llm.components import (
    LINKS_SCHEMA,
    union_sets,
    with_clusters,
    with_component_ids,
)
from threadtone.llm.partitioning import with_salt
from threadtone.llm.tables import write_staging_table
from threadtone.operators.joins import skew_join
from threadtone.runtime import materialize

_BATCH_BYTES = 4 * 2**20
_ROWS_PER_BATCH = 256
# Vectors are compared only if they match on these columns.
_VECTOR_SPACE_KEYS = ["label", "dimension"]


@dataclass(frozen=True)
class CosineSettings:
    """Settings for linking vectors whose cosine similarity is at least ``threshold``.

    ``miss_chance`` is the LSH false negative rate for a pair exactly at the threshold in a large
    label; it is lower for closer pairs. A tile holds two parts of about ``part_rows`` vectors each.
    """

    threshold: float = 0.98
    miss_chance: float = 1e-6
    part_rows: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.miss_chance < 1):
            raise ValueError(
                "The threshold and the miss chance must lie between 0 and 1."
            )


def _get_first_value(tile: pa.Table, col_name: str) -> int:
    return tile[col_name][0].as_py()


def _extract_unit_vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return normalize_rows(
        np.asarray(pc.list_flatten(rows["vector"])).reshape(len(rows), -1)
    )


@dataclass(frozen=True)
class _VectorMatcher:
    """Executor-side encoding and matching. The seed determines the rotations and hyperplanes."""

    settings: CosineSettings

    def _cells(
        self, unit_vectors: np.ndarray, n_planes: int, n_bands: int
    ) -> np.ndarray:
        """Return the LSH cell of each vector (rows) in the first ``n_bands`` bands (columns)."""
        rng = np.random.default_rng([self.settings.seed, n_planes])
        planes = rng.standard_normal((n_bands * n_planes, unit_vectors.shape[1]))
        sign_bits = (unit_vectors @ planes.T > 0).reshape(
            len(unit_vectors), n_bands, n_planes
        )
        return sign_bits @ (1 << np.arange(n_planes))

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add the binary ``code`` and LSH ``cells`` to each row."""
        get_quantizer = lru_cache(maxsize=1)(BinaryQuantizer)
        for batch in split_batches_by_size(batches, _BATCH_BYTES):
            layouts = np.column_stack(
                batch.select(["dimension", "n_planes", "n_bands"]).columns
            )
            for dimension, *lsh_params in np.unique(layouts, axis=0).tolist():
                rows = batch.filter((layouts == [dimension, *lsh_params]).all(axis=1))
                unit_vectors = _extract_unit_vectors(rows)
                codes = [
                    code.tobytes()
                    for code in get_quantizer(dimension, self.settings.seed)(
                        unit_vectors
                    )
                ]
                rows = rows.append_column("code", pa.array(codes))
                yield rows.append_column(
                    "cells", pa.array(list(self._cells(unit_vectors, *lsh_params)))
                )

    def _possible(
        self, tile: pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of left row indices, right row indices and their candidate pair mask."""
        codes = b"".join(tile["code"].to_pylist())
        codes = np.frombuffer(
            codes, get_code_dtype(_get_first_value(tile, "dimension"))
        )
        parts = tile["part"]
        low = _get_first_value(tile, "low")
        high = _get_first_value(tile, "high")
        low_indices, high_indices = (
            np.flatnonzero(parts.to_numpy() == part) for part in (low, high)
        )
        for start in range(0, len(low_indices), _ROWS_PER_BATCH):
            batch_indices = low_indices[start : start + _ROWS_PER_BATCH]
            is_candidate = may_reach_threshold(
                codes[batch_indices], codes[high_indices], self.settings.threshold
            )
            if low == high:
                is_candidate &= batch_indices[:, None] < high_indices
            row_mask = is_candidate.any(axis=1)
            column_mask = is_candidate.any(axis=0)
            yield batch_indices[row_mask], high_indices[column_mask], is_candidate[
                row_mask
            ][:, column_mask]

    def shortlist(self, tile: pa.Table) -> pa.Table:
        """Filter a tile to the rows that belong to at least one candidate pair."""
        is_candidate = np.zeros(len(tile), bool)
        for rows, columns, _ in self._possible(tile):
            is_candidate[rows] = is_candidate[columns] = True
        return tile.filter(is_candidate)

    def confirm(self, tile: pa.Table) -> pa.Table:
        """Verify candidates and return each linked ``node``, its ``root`` and ``n_links`` per tile.

        A pair that shares a cell in several bands is counted only in the first of them.
        """
        unit_vectors = _extract_unit_vectors(tile)
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        earlier_cells = self._cells(
            unit_vectors,
            _get_first_value(tile, "n_planes"),
            _get_first_value(tile, "band"),
        )
        roots = np.arange(len(tile))
        n_links = np.zeros(len(tile), np.int64)
        for rows, columns, is_candidate in self._possible(tile):
            is_similar = (
                unit_vectors[rows] @ unit_vectors[columns].T >= self.settings.threshold
            )
            left, right = np.nonzero(is_candidate & is_similar)
            left, right = rows[left], columns[right]
            for cells in earlier_cells.T:
                is_new = cells[left] != cells[right]
                left, right = left[is_new], right[is_new]
            np.add.at(n_links, left, copies[right])
            np.add.at(n_links, right, copies[left])
            roots = union_sets(roots, left, right)
        result = pa.table({"node": nodes, "root": nodes[roots], "n_links": n_links})
        return result.filter(n_links > 0)


def _is_comparable() -> Column:
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("vector", lambda value: value != 0)
    return coalesce(col("label").isNotNull() & is_finite & is_nonzero, lit(False))


def _hash_label_and_vector() -> Column:
    """Return a 128-bit digest of the label and vector."""
    halves = (
        xxhash64(lit(half), "label", "vector").alias(half) for half in ("high", "low")
    )
    return struct(*halves).alias("digest")


def _choose_lsh_layouts(
    distinct_vectors: DataFrame, settings: CosineSettings
) -> DataFrame:
    """Choose ``n_bands`` and ``n_planes`` per vector space to minimise vector replication."""
    n_parts = ceil(col("count") / settings.part_rows)
    n_planes = ceil(log2(2 * n_parts))
    same_side_prob = 1 - math.acos(settings.threshold) / math.pi
    n_bands = ceil(
        math.log(settings.miss_chance) / log1p(-F.pow(same_side_prob, n_planes))
    )
    sizes = distinct_vectors.groupBy(_VECTOR_SPACE_KEYS).count()
    return sizes.select(
        *_VECTOR_SPACE_KEYS,
        when(n_bands < n_parts, n_planes).otherwise(0).cast("int").alias("n_planes"),
        when(n_bands < n_parts, n_bands).otherwise(1).cast("int").alias("n_bands"),
    )


def _encode_distinct_vectors(
    comparable: DataFrame, settings: CosineSettings
) -> DataFrame:
    """Write the distinct vectors to a staging table, each with a ``node`` id and binary code."""
    distinct_vectors = comparable.groupBy("label", "vector").agg(
        count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    distinct_vectors = materialize(
        distinct_vectors.withColumn("dimension", size("vector"))
    )
    with_layouts = distinct_vectors.join(
        write_staging_table(
            _choose_lsh_layouts(distinct_vectors, settings), "cell-layouts"
        ),
        _VECTOR_SPACE_KEYS,
    )
    added_fields = StructType.fromDDL("code binary, cells array<long>")
    encoded = with_layouts.mapInArrow(
        _VectorMatcher(settings).encode,
        StructType([*with_layouts.schema, *added_fields]),
    )
    with_node_ids = encoded.select(
        "*", _hash_label_and_vector(), monotonically_increasing_id().alias("node")
    )
    return write_staging_table(with_node_ids, "coded-vectors")


def _match_vectors_by_tile(encoded: DataFrame, settings: CosineSettings) -> DataFrame:
    cell_keys = [*_VECTOR_SPACE_KEYS, "band", "cell"]
    matcher = _VectorMatcher(settings)
    cells = posexplode("cells").alias("band", "cell")
    members = encoded.select(*_VECTOR_SPACE_KEYS, "node", "code", "n_planes", cells)
    members = with_salt(members, cell_keys, "node", settings.part_rows)
    tiled = members.withColumn("other", explode(sequence(lit(0), col("n_parts") - 1)))
    tiled = tiled.withColumns(
        {"low": least("part", "other"), "high": greatest("part", "other")}
    )
    tiled = tiled.drop("other", "n_parts")
    tile_keys = [*cell_keys, "low", "high"]
    candidates = tiled.groupBy(tile_keys).applyInArrow(
        lambda tile: matcher.shortlist(tile), tiled.schema
    )
    with_vectors = candidates.join(
        encoded.select("node", "copies", "vector"), "node"
    ).groupBy(tile_keys)
    return with_vectors.applyInArrow(
        lambda tile: matcher.confirm(tile), f"{LINKS_SCHEMA}, n_links long"
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame, settings: CosineSettings = CosineSettings()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Rows are linked if they share a ``label`` and the cosine similarity of their ``embedding``, in
    double precision, reaches the threshold. ``n_links`` counts the other directly linked rows,
    ``component_id`` is the smallest id in the connected component, and ``kept`` marks that row.

    A row has no links if its label or vector is null, or the vector is empty, zero, or contains a
    null or non-finite value. Vectors of different dimensions are never linked. Duplicate rows link
    to each other. A row with a null id links normally, but is kept only if every id in its
    component is null. Other columns are ignored, and an empty input returns no rows.
    """
    is_float32 = dict(embeddings.dtypes)["embedding"] == "array<float>"
    vectors = embeddings.select(
        col("vec_id").cast("long"),
        col("label").cast("string"),
        col("embedding")
        .cast("array<float>" if is_float32 else "array<double>")
        .alias("vector"),
    )
    comparable = vectors.where(_is_comparable())
    encoded = _encode_distinct_vectors(comparable, settings)
    matches = materialize(_match_vectors_by_tile(encoded, settings))

    degrees = matches.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    n_links = coalesce("n_links", lit(0)) + col("copies") - 1
    nodes = with_clusters(encoded, matches.select("node", "root")).join(
        degrees, "node", "left"
    )
    nodes = nodes.select("cluster", "digest", "first_id", n_links.alias("n_links"))
    digests = materialize(comparable.select("vec_id", _hash_label_and_vector()))
    linked = skew_join(
        digests, with_component_ids(nodes, "first_id"), "digest", left_keys=digests
    )
    non_comparable = vectors.where(~_is_comparable()).select("vec_id", lit(0), "vec_id")
    result = linked.select("vec_id", "n_links", "component_id").union(non_comparable)
    return result.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))
