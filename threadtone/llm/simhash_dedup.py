"""Near-duplicate document detection using SimHash and BK-trees.

Exact duplicates share a fingerprint and are searched once. The 64 bits are split into
``radius + 1`` bands, so any two fingerprints within the radius match on at least one band and share
its *bucket*. Oversized buckets of near duplicates are split the same way on their remaining bits,
so the work grows linearly rather than quadratically with their size. Buckets are hash-partitioned
into shards. Each shard builds one or more BK-trees and probes all of them with its fingerprints.

The search is exact, and only a spanning forest of the resulting links is shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from threadtone.llm.batches import map_values
from threadtone.llm.bk_tree import BKTree
from threadtone.llm.columns import document_key, with_document_key, text_bytes
from threadtone.llm.components import (
    LINKS_SCHEMA,
    build_star_links,
    with_clusters,
    with_component_ids,
)
from threadtone.llm.partitioning import shuffle_partitions, with_salt
from threadtone.llm.tables import write_staging_table
from threadtone.operators.joins import skew_join
from threadtone.runtime import is_broadcastable, materialize, create_inline_table

HASH_SEED = 42
_HASHES_PER_BATCH = 2**16
# A probe may visit the whole tree, so search memory is bounded by this value times the tree size.
_PROBES_PER_BATCH = 256
# Up to this many trees per band, probing them all is cheaper than splitting the bucket again.
_TREES_PER_BAND = 4
# Maximum buckets per fingerprint; splitting stops before this could be exceeded. At radius 2 this
# allows five splits, leaving up to 10 unmasked bits and so at most 1,024 fingerprints per bucket.
_MAX_BUCKETS = 256


@dataclass(frozen=True)
class SimHashSettings:
    """Shingle length (``shingle_words``) and maximum Hamming distance for a match (``radius``).

    ``tree_size`` is the approximate maximum number of fingerprints per tree. It does not affect
    the result.
    """

    shingle_words: int = 3
    radius: int = 2
    tree_size: int = 2048

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.radius < 64:
            raise ValueError(
                "Shingles need a word, and the radius must be from 0 to 63."
            )


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash: the bits set in over half of the shingle XXH64 hashes."""
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    digests = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(HASH_SEED))
    votes = np.zeros(64, np.int64)
    while digest_batch := b"".join(islice(digests, _HASHES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(digest_batch, np.uint8)).reshape(-1, 64)
        votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(bits)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), "big", signed=True)


def _build_bk_tree(members: pa.Table) -> pa.Table:
    tree = BKTree.build(members["node"].to_numpy())
    shard_info = members.select(["shard", "part", "n_parts"]).slice(0, 1)
    return shard_info.append_column("values", [[tree.values]]).append_column(
        "edges", [[tree.edges]]
    )


def _build_band_masks(mask: int, n_bands: int) -> list[int]:
    """Split the unset bits of the signed ``mask`` into ``n_bands`` bands and OR each with it."""
    unset_bits = [
        -(2**63) if bit == 63 else 2**bit for bit in range(64) if not mask >> bit & 1
    ]
    return [mask | sum(unset_bits[band::n_bands]) for band in range(n_bands)]


def assign_buckets(nodes: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Assign each distinct ``node`` to buckets so any two within the radius share a ``bucket``.

    A bucket id is the hash of a mask and the masked bits. Hash collisions only cause buckets to be
    searched together. A bucket that is still oversized after the last split is searched in full.
    """
    n_bands = settings.radius + 1
    capacity = _TREES_PER_BAND * n_bands * settings.tree_size
    bucket = xxhash64("mask", col("node").bitwiseAND(col("mask"))).alias("bucket")
    masks, finalized_dfs = _build_band_masks(0, n_bands), []
    members = nodes.select(
        "node", explode(lit(masks).cast("array<long>")).alias("mask")
    )
    members = members.select("*", bucket)
    while len(masks) * n_bands <= _MAX_BUCKETS:
        bucket_sizes = members.groupBy("bucket").count()
        oversized = write_staging_table(
            bucket_sizes.where(col("count") > capacity), "crowded-buckets"
        )
        if oversized.isEmpty():
            break
        with_counts = materialize(
            skew_join(members, oversized, "bucket", "left", left_keys=members)
        )
        finalized_dfs.append(with_counts.where(isnull("count")))
        splits = [
            (mask, child)
            for mask in set(masks)
            for child in _build_band_masks(mask, n_bands)
        ]
        child_masks = create_inline_table(
            nodes.sparkSession, splits, "mask long, finer long"
        )
        members = with_counts.where(isnotnull("count")).join(
            broadcast(child_masks), "mask"
        )
        members = members.select("node", col("finer").alias("mask")).select("*", bucket)
        masks = [child for mask in masks for child in _build_band_masks(mask, n_bands)]
    return reduce(
        DataFrame.union,
        (df.select("node", "bucket") for df in [*finalized_dfs, members]),
    )


def _build_shard_trees(nodes: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Build one row per BK-tree: ``shard``, ``part``, the shard's ``n_parts`` and tree arrays."""
    buckets = assign_buckets(nodes, settings)
    # Size shards to be half full on average, so only those with a large bucket need multiple trees.
    n_shards = max(
        shuffle_partitions(nodes), math.ceil(2 * buckets.count() / settings.tree_size)
    )
    members = buckets.select("node", pmod("bucket", n_shards).alias("shard"))
    salted_groups = with_salt(members, ["shard"], "node", settings.tree_size).groupBy(
        "shard", "part"
    )
    schema = "shard long, part int, n_parts int, values array<long>, edges array<long>"
    return write_staging_table(
        salted_groups.applyInArrow(_build_bk_tree, schema), "shard-trees"
    )


def find_fingerprint_links(
    fingerprints: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Return links between the near-duplicate fingerprints in ``node``.

    The links give the same connected components as linking every pair within the radius.
    """
    trees = _build_shard_trees(
        materialize(fingerprints.select("node").distinct()), settings
    )
    target_parts = explode(sequence("part", col("n_parts") - 1))
    probes = trees.select(
        "shard", col("values").alias("probes"), target_parts.alias("part")
    )
    # Broadcast the trees if they fit within the session's threshold. Otherwise use a sort-merge
    # join, which sends each tree only to the tasks that hold its probes.
    hinted_trees = broadcast(trees) if is_broadcastable(trees) else trees.hint("merge")

    def search_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for row in zip(batch["probes"], batch["values"], batch["edges"]):
                probe_values, *tree_arrays = (cell.values.to_numpy() for cell in row)
                for chunk in np.array_split(
                    probe_values, math.ceil(len(probe_values) / _PROBES_PER_BATCH)
                ):
                    links.append(
                        build_star_links(
                            *BKTree(*tree_arrays).within(chunk, settings.radius)
                        )
                    )
            yield from pa.concat_tables(links).combine_chunks().to_batches()

    probes_with_trees = probes.join(hinted_trees, ["shard", "part"]).select(
        "probes", "values", "edges"
    )
    return probes_with_trees.mapInArrow(search_trees, LINKS_SCHEMA)


def _cluster_documents(documents: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return each row's ``document`` key, fingerprint (as ``node``) and ``cluster``."""
    hash_fn = partial(simhash, shingle_words=settings.shingle_words)
    node = map_values(text_bytes(), lambda: hash_fn, "long")
    fingerprints = materialize(documents.select(document_key(), node.alias("node")))
    return with_clusters(fingerprints, find_fingerprint_links(fingerprints, settings))


def find_near_duplicate_groups(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, signed ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id in the row's connected component. Words are split on ASCII
    whitespace, with A-Z lowercased. A text shorter than a shingle is treated as a single shingle.
    Null and blank texts have fingerprint 0, which is matched like any other. A bit that is set in
    exactly half of the hashes resolves to 0.

    Rows are matched on text alone, so duplicate rows and null ids are grouped normally; a group
    with only null ids has a null ``component_id``. Empty input returns no rows.
    """
    components = with_component_ids(
        _cluster_documents(documents, settings), "document.doc_id"
    )
    return components.select(
        "document.doc_id", col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`find_near_duplicate_groups`.

    Rows are returned unchanged. Null ids sort last, and only one copy of a duplicate row is kept.
    """
    sort_key = struct(isnull("document.doc_id"), "document")
    clusters = _cluster_documents(documents, settings).groupBy("cluster")
    representatives = clusters.agg(min_by("document", sort_key).alias("document"))
    retained_docs = with_document_key(documents).join(
        representatives, "document", "left_semi"
    )
    return retained_docs.dropDuplicates(["document"]).select("row.*")
