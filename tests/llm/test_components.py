import random
from itertools import pairwise

from pyspark.sql.functions import spark_partition_id

from threadtone.llm.components import (
    LINKS_SCHEMA,
    connected_components,
    with_clusters,
    with_component_ids,
)
from threadtone.llm.partitioning import with_salt, with_rank
from threadtone.runtime import create_inline_table


def test_long_chains_and_high_degree_nodes(spark):
    nodes = random.Random(0).sample(range(-(2**61), 2**61), 6000)
    chain = nodes[:3000]
    star = sorted(nodes[3000:5000])
    pairs = nodes[5000:]
    components = [chain, star, *zip(pairs[::2], pairs[1::2])]
    edges = [
        *pairwise(chain),
        *[(star[-1], node) for node in star],
        *components[2:] * 2,
        (0, 0),
    ]
    actual = connected_components(
        create_inline_table(spark, edges, LINKS_SCHEMA), links_per_group=500
    ).collect()
    expected = [
        (node, min(component))
        for component in components
        for node in sorted(component)[1:]
    ]
    assert sorted(actual) == sorted(expected)


def test_empty_edge_list(spark):
    assert (
        connected_components(create_inline_table(spark, [], LINKS_SCHEMA)).collect()
        == []
    )


def test_component_labeling_spreads_hot_node_across_tasks(spark, many_tasks):
    members_df = spark.range(1, 3001).selectExpr("id", "if(id > 1000, 0, id) AS node")
    clustered_df = with_clusters(
        members_df, create_inline_table(spark, [(7, 0)], LINKS_SCHEMA)
    )
    components_df = with_component_ids(clustered_df, "id")
    for df in (clustered_df, components_df):
        rows = df.withColumn("task", spark_partition_id()).collect()
        assert len({row.task for row in rows if row.node == 0}) >= 5
    expected = [(n, 7 if n > 1000 else n) for n in range(1, 3001)]
    assert sorted((row.id, row.component_id) for row in rows) == expected


def test_ranking_spreads_large_group_across_tasks(spark, many_tasks):
    df = spark.range(4000).selectExpr(
        "id", "if(id < 3000, 0, id % 10 + 1) AS team", "-id AS key"
    )
    ranked = (
        with_rank(df, ["team"], ["key"])
        .withColumn("task", spark_partition_id())
        .collect()
    )
    for row in ranked:
        assert row.rank == (3000 - row.id if row.team == 0 else (4009 - row.id) // 10)
    assert len({row.task for row in ranked if row.team == 0}) >= 5


def test_only_large_groups_are_salted(spark):
    df = spark.range(1100).selectExpr("id", "id < 1000 AS is_crowd")
    bucket_sizes = (
        with_salt(df, ["is_crowd"], "id", 100)
        .groupBy("is_crowd", "part")
        .count()
        .collect()
    )
    assert len(bucket_sizes) == 11 and max(size for *_, size in bucket_sizes) < 150
