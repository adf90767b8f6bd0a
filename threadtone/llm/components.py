"""Connected components of the near-duplicate graph.

Node IDs are longs. In each iteration, tasks replace their group of links with star graphs, then
each link is redirected to the smallest neighbour of its smaller endpoint. These are the small-star
and large-star steps of Kiveris et al. (2014), which converge in about log n iterations on a chain
of n links.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, pmod, xxhash64

from threadtone.operators.joins import skew_join
from threadtone.runtime import materialize

LINKS_SCHEMA = "node long, root long"
LINKS_PER_GROUP = 2**20


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the given pairs and return updated ``roots``: the smallest index in each one's set."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, compressed_roots := roots[roots]):
            roots = compressed_roots
    return roots


def build_star_links(left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Link each non-root node to the smallest node in its component, as ``LINKS_SCHEMA`` rows."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = nodes[
        union_sets(
            np.arange(len(nodes)), node_indices[: len(left)], node_indices[len(left) :]
        )
    ]
    return pa.table({"node": nodes[nodes != roots], "root": roots[nodes != roots]})


def _build_group_star_links(links: pa.Table) -> pa.Table:
    return build_star_links(links["node"].to_numpy(), links["root"].to_numpy())


def connected_components(
    links: DataFrame, links_per_group: int = LINKS_PER_GROUP
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``links`` must match ``LINKS_SCHEMA``. Links are undirected and may include duplicates and
    self-loops.
    """
    links = materialize(links)
    min_groups = math.ceil(links.count() / links_per_group)
    if not min_groups:
        return links
    n_groups = max(min_groups, links.sparkSession.sparkContext.defaultParallelism)

    def contract_to_stars(pairs: DataFrame, *keys: Column | str) -> DataFrame:
        bucketed = pairs.withColumn(
            "group", pmod(xxhash64(*keys), n_groups).cast("int")
        )
        groups = bucketed.repartitionById(n_groups, "group").groupBy("group")
        return materialize(groups.applyInArrow(_build_group_star_links, LINKS_SCHEMA))

    # Co-locate links with the same root as far as the group size allows. After this first step,
    # even the highest-degree node has at most one link per group.
    links = contract_to_stars(links, "root", pmod(xxhash64("node"), min_groups))
    while True:
        links = contract_to_stars(links, "node")
        has_multiple_roots = F.min("root") != F.max("root")
        parents = links.groupBy("node").agg(
            F.min("root").alias("root"), has_multiple_roots.alias("forks")
        )
        # Checkpoint so adaptive query execution can split join partitions skewed by a single root.
        parents = materialize(parents)
        grandparents = parents.select(
            col("node").alias("root"), col("root").alias("above")
        )
        with_grandparents = materialize(links.join(grandparents, "root", "left"))
        unconverged_nodes = with_grandparents.where(col("above").isNotNull()).select(
            "node"
        )
        if not unconverged_nodes.union(parents.where("forks").select("node")).count():
            return parents.drop("forks")
        links = with_grandparents.select(
            "node", coalesce("above", "root").alias("root")
        )


def with_clusters(members: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``cluster``: the smallest node connected to each ``node``, or itself if unlinked.

    Nodes with many members are salted. Skew detection samples ``members``, so it should be
    materialized.
    """
    joined = skew_join(
        members, connected_components(links), "node", "left", left_keys=members
    )
    return joined.withColumn("cluster", coalesce("root", "node")).drop("root")


def with_component_ids(clustered: DataFrame, id_column: str) -> DataFrame:
    """Add ``component_id``: the minimum ``id_column`` value in each ``cluster``."""
    clustered = materialize(clustered)
    component_ids = clustered.groupBy("cluster").agg(
        F.min(id_column).alias("component_id")
    )
    return skew_join(
        clustered, materialize(component_ids), "cluster", left_keys=clustered
    )
