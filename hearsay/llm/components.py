"""Connected components of the many small, dense graphs formed by duplicates."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, pmod, xxhash64

from hearsay.llm.arrays import row_hashes
from hearsay.llm.parcels import map_shards
from hearsay.plans.joins import FIELD_BYTES, LookupJoin
from hearsay.plans.limits import Limit
from hearsay.plans.scratch import materialize_with_count

# Maximum number of edges that one task merges in memory.
EDGES_PER_TASK = Limit("spark.hearsay.linksPerTask", 1_000_000)


class ConnectedComponents:
    """Connected components of the undirected edges ``(a, b)``. Each component is identified by one of its nodes.

    Each task merges its own shard of edges. When tasks assign different roots to a node, those roots are connected
    and the algorithm recurses on that much smaller graph. Each iteration picks roots with a new hash, so even a long
    chain shrinks by a steady fraction per iteration. Every iteration is materialized to shared storage.
    """

    def __init__(self, edges: DataFrame, iteration: int = 0):
        edges, num_edges = materialize_with_count(edges.select("a", "b"))
        num_shards = num_edges // EDGES_PER_TASK.of(edges.sparkSession) + 1
        sharded_edges = edges.withColumn(
            "shard", pmod(xxhash64("a", "b"), lit(num_shards)).cast("int")
        )
        roots = map_shards(
            sharded_edges,
            num_shards,
            lambda shard: _roots(shard, iteration),
            "node long, component long",
        )
        self._roots, self._rows = materialize_with_count(roots)
        if num_shards > 1:
            candidate_roots = self._roots.toDF("node", "a")
            selected_root = min_by("a", xxhash64("a", lit(iteration))).alias(
                "component"
            )
            self._roots, self._rows = materialize_with_count(
                candidate_roots.groupBy("node").agg(selected_root)
            )
            conflict_edges = (
                self.label(candidate_roots)
                .filter("a != component")
                .select("a", col("component").alias("b"))
            )
            resolved_roots = ConnectedComponents(
                conflict_edges.distinct(), iteration + 1
            ).label(self._roots.toDF("member", "node"))
            self._roots, self._rows = materialize_with_count(
                resolved_roots.select(col("member").alias("node"), "component")
            )

    @property
    def links(self) -> DataFrame:
        """A reduced edge list with the same components and at most one edge per node."""
        return self._roots.toDF("a", "b")

    def label(self, df: DataFrame) -> DataFrame:
        """Add the ``component`` of each row's ``node``. An isolated node is its own component."""
        joined = LookupJoin(df, ["node"], self._rows * 2 * FIELD_BYTES).join(
            self._roots, "left"
        )
        return joined.withColumn("component", coalesce("component", "node"))


def _roots(edges: pa.Table, iteration: int) -> dict[str, np.ndarray]:
    """Run union-find: hook each root to its smallest adjacent root and compress paths until no edge spans two roots."""
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    _, first_indices, inverse = np.unique(
        row_hashes([np.array([iteration]), endpoints]),
        return_index=True,
        return_inverse=True,
    )
    nodes, (a, b), parent = (
        endpoints[first_indices],
        inverse.reshape(2, -1),
        np.arange(len(first_indices)),
    )
    while (is_unmerged := a != b).any():
        a, b = a[is_unmerged], b[is_unmerged]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        a, b = parent[a], parent[b]
    return {"node": nodes, "component": nodes[parent]}
