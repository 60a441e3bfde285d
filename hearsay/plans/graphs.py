"""Iterative graph algorithms on DataFrames with integer node ids.

Every iteration is materialized to shared storage, so losing an executor costs at most one iteration. Edges are
joined with a ``LookupJoin``, so a high-degree node does not cause task skew.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from hearsay.plans.joins import FIELD_BYTES, LookupJoin
from hearsay.plans.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)


def find_tree_roots(edges_df: DataFrame) -> DataFrame:
    """Return ``(node, root, depth)`` for each ``(node, parent)`` edge of a forest.

    Uses pointer jumping: in each iteration a node advances to its ancestor's current ancestor, so a chain of
    n edges takes log2(n) iterations. Nodes whose root is resolved are not written again.
    """
    pointers_df, node_count = materialize_with_count(
        edges_df.select(
            "node",
            col("parent").alias("root"),
            lit(1).alias("depth"),
            lit(False).alias("done"),
        )
    )
    resolved_dfs = [pointers_df.limit(0)]
    unresolved_df = pointers_df
    unresolved_count = node_count
    while unresolved_count:
        ancestors_df = reduce(DataFrame.unionByName, resolved_dfs, unresolved_df).toDF(
            "root", "next", "steps", "next_done"
        )
        joined_df = LookupJoin(
            unresolved_df, ["root"], node_count * 4 * FIELD_BYTES
        ).join(ancestors_df, "left")
        pointers_df, metrics = materialize_with_metrics(
            joined_df.select(
                "node",
                coalesce("next", "root").alias("root"),
                (col("depth") + coalesce("steps", lit(0))).alias("depth"),
                coalesce("next_done", lit(True)).alias("done"),
            ),
            remaining=count(when(~col("done"), 1)),
        )
        resolved_dfs.append(pointers_df.filter("done"))
        unresolved_df = pointers_df.filter("not done")
        unresolved_count = metrics["remaining"]
    return reduce(DataFrame.unionByName, resolved_dfs).drop("done")


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for the undirected edges ``(a, b)``. A component's id is one of its nodes.

    Every node merges into the node with the lowest hash among itself and its neighbours. This repeats on the
    contracted graph with a new hash until no edges remain. Each iteration removes a roughly constant fraction of
    the nodes, even on a long chain (randomised contraction; Bögeholz, Brand and Todor, 2020).
    """
    mappings = []
    edges_df, edge_count = materialize_with_count(edges_df.select("a", "b"))
    while edge_count:
        endpoints_df = edges_df.select(explode(array("a", "b")).alias("node"), "a", "b")
        candidates_df = endpoints_df.select(
            "node", explode(array("a", "b")).alias("choice")
        )
        min_hash_node = min_by("choice", xxhash64("choice", lit(len(mappings))))
        mapping_df, node_count = materialize_with_count(
            candidates_df.groupBy("node").agg(min_hash_node.alias("component"))
        )
        mapping_bytes = node_count * 2 * FIELD_BYTES
        mappings.append((mapping_df, mapping_bytes))
        for endpoint in ("a", "b"):
            remapped_df = LookupJoin(edges_df, [endpoint], mapping_bytes).join(
                mapping_df.toDF(endpoint, "merged")
            )
            edges_df = remapped_df.withColumn(endpoint, col("merged")).drop("merged")
        cross_edges_df = edges_df.filter("a != b").select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        edges_df, edge_count = materialize_with_count(cross_edges_df.distinct())

    components_df, components_bytes = (
        mappings.pop() if mappings else (edges_df.toDF("node", "component"), 0)
    )
    for mapping_df, mapping_bytes in reversed(mappings):
        joined_df = LookupJoin(mapping_df, ["component"], components_bytes).join(
            components_df.toDF("component", "final"), "left"
        )
        components_df = joined_df.select(
            "node", coalesce("final", "component").alias("component")
        )
        components_bytes = mapping_bytes
    return materialize(components_df)


def page_rank(
    nodes_df: DataFrame, edges_df: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Add PageRank as ``rank`` to ``nodes_df`` (one row per ``node``), using edges ``(source, target, share)``.

    The shares of each source must sum to 1; a dangling node distributes its rank evenly to all nodes. A rank is a
    base common to all nodes plus the contributions from incoming edges. Only the contributions are stored in a
    table, so an iteration costs nothing for the many nodes without incoming edges.
    """
    nodes_df, node_count = materialize_with_count(nodes_df)
    edges_df, edge_count = materialize_with_count(edges_df)
    uniform_share = 1 / max(node_count, 1)
    base_rank = uniform_share
    contribs_df = nodes_df.select("node", lit(0.0).alias("received")).limit(0)
    received_rank = coalesce("received", lit(0.0))
    with LookupJoin(
        edges_df, ["source"], min(node_count, edge_count) * 2 * FIELD_BYTES
    ).repeatedly() as source_join:
        for _ in range(iterations):
            joined_df = source_join.join(
                contribs_df.withColumnRenamed("node", "source"), "left"
            )
            contrib_sum = (
                F.sum(col("share") * (received_rank + base_rank)) * damping
            ).alias("received")
            contribs_df, metrics = materialize_with_metrics(
                joined_df.groupBy(col("target").alias("node")).agg(contrib_sum),
                total=F.sum("received"),
            )
            base_rank = (1 - (metrics["total"] or 0.0)) * uniform_share
    return (
        nodes_df.join(contribs_df, "node", "left")
        .withColumn("rank", received_rank + base_rank)
        .drop("received")
    )
