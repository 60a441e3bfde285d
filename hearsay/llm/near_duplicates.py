"""Near-duplicate detection using LSH on banded min-max hash signatures, verified against the full shingle sets.

Documents with identical shingle sets are collapsed into one node. Nodes whose signatures match on a band share a
bucket, and small buckets are compared pairwise. Oversized buckets, caused by large near-duplicate clusters and
boilerplate, are neither expanded into all pairs nor dropped: ``_PrefixFilterSearch`` runs an exact search on them.
"""

import math
import operator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from hearsay.llm.arrays import lists
from hearsay.llm.components import ConnectedComponents
from hearsay.llm.documents import KEY, DocumentKey, text_or_empty
from hearsay.llm.signatures import PARITY_WORDS, ShingleSets, bands_for
from hearsay.llm.tasks import MEGABYTE, Columns, eager_shuffle_cleanup, map_runs
from hearsay.plans.joins import FIELD_BYTES, LookupJoin
from hearsay.plans.limits import Limit
from hearsay.plans.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Maximum number of nodes in a bucket for direct pairwise comparison.
SMALL_BUCKET = Limit("spark.hearsay.smallBucketNodes", 8)

# Small batches keep the shingles in the CPU cache across all permutations.
_RUN_BYTES = MEGABYTE // 2

# Hub comparisons repeat while there are more than this many candidate pairs per (node, shingle) entry.
_PAIRS_PER_ENTRY = 1_000
_NODES_PER_SALT = 256


def near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, miss_rate: float = 1e-6
) -> DataFrame:
    """Cluster near duplicates and return ``(doc_id, n_shingles, component_id, kept)`` for every row.

    Two documents match if the Jaccard similarity of their ``width``-word shingles is at least ``percent`` percent.
    The false negative rate is about ``miss_rate`` at the threshold and far lower above it, with no false positives.
    A text shorter than ``width`` words is a single shingle, and a text without words matches nothing.

    ``component_id`` is the smallest ID in the connected component, and ``kept`` is true if that is the row's own ID.
    Duplicate rows get the same result. A null ID is used only if the component has no other. Texts are not truncated,
    and null text is treated as empty. Other columns are ignored, and empty input returns no rows.
    """
    return _assign_components(
        docs, DocumentKey(docs), width, percent, miss_rate
    ).select(
        "doc_id",
        "n_shingles",
        "component_id",
        expr("doc_id <=> component_id").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, miss_rate: float = 1e-6
) -> DataFrame:
    """Keep only the row with the smallest ID in each ``near_duplicates`` component, preserving all columns."""
    doc_key = DocumentKey(docs)
    assignments = _assign_components(docs, doc_key, width, percent, miss_rate)
    return doc_key.without(
        assignments.filter(struct(*KEY) != col("first")).select(*KEY).distinct()
    )


def _assign_components(
    docs: DataFrame, doc_key: DocumentKey, width: int, percent: int, miss_rate: float
) -> DataFrame:
    """Return ``KEY``, ``doc_id``, ``n_shingles`` and ``component_id`` for every row.

    For components with more than one row, ``first`` holds the component's smallest key.
    """
    if width < 1 or not 0 < percent <= 100 or not 0 < miss_rate < 1:
        raise ValueError(
            f"no near duplicates of width {width}, {percent} percent and a miss rate of {miss_rate}"
        )
    texts = docs.select(*doc_key.columns, "doc_id", text_or_empty())
    with eager_shuffle_cleanup(docs.sparkSession):
        sketches = materialize(
            _compute_sketches(texts, width, bands_for(percent / 100, miss_rate))
        )
        nodes = materialize(
            sketches.filter("n_shingles > 0")
            .groupBy("set_low", "set_high")
            .agg(
                *_representative_aggregates(struct(*KEY)),
                first("buckets").alias("buckets"),
                count("*").alias("rows"),
            )
            .withColumn("node", monotonically_increasing_id())
        )
        components = _find_connected_components(
            nodes, doc_key.each_once(texts), width, percent
        )
        members = components.label(nodes.drop("buckets"))
        duplicate_components = (
            members.groupBy("component")
            .agg(*_representative_aggregates("first"), F.sum("rows").alias("rows"))
            .filter("rows > 1")
        )
        duplicate_members = _join_by_size(
            members.select("set_low", "set_high", "component"),
            duplicate_components,
            "component",
        )
        component_ids = duplicate_members.select(
            "set_low", "set_high", "first", col("doc_id").alias("component_id")
        )
        assignments = _join_by_size(
            sketches.drop("buckets"), component_ids, "set_low", "set_high", how="left"
        )
    return assignments.withColumn("component_id", coalesce("component_id", "doc_id"))


def _representative_aggregates(key: Column | str) -> list[Column]:
    return [F.min(key).alias("first"), F.min("doc_id").alias("doc_id")]


def _compute_sketches(texts: DataFrame, width: int, num_bands: int) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        shingle_sets = ShingleSets(batch["text"], width)
        low, high = shingle_sets.fingerprints().view(np.int64)
        sketch_columns = {
            "n_shingles": shingle_sets.sizes,
            "set_low": low,
            "set_high": high,
            "buckets": _rows(shingle_sets.buckets(num_bands)),
        }
        return {name: batch[name] for name in (*KEY, "doc_id")} | sketch_columns

    schema = "id long, variant long, doc_id long, n_shingles long, set_low long, set_high long, buckets array<long>"
    return map_runs(texts, sketch_batch, schema, _RUN_BYTES)


def _find_connected_components(
    nodes: DataFrame, texts: DataFrame, width: int, percent: int
) -> ConnectedComponents:
    entries = nodes.select("node", explode("buckets").alias("bucket"))
    collisions = materialize(
        _join_by_size(
            entries, entries.groupBy("bucket").count().filter("count > 1"), "bucket"
        )
    )
    is_small = col("count") <= SMALL_BUCKET.of(nodes.sparkSession)
    candidates = collisions.groupBy("node").agg(bool_or(~is_small).alias("is_crowded"))
    candidate_keys = _join_by_size(nodes.select("node", "first.*"), candidates, "node")
    shingle_sets = materialize(
        _compute_shingle_sets(_join_by_size(texts, candidate_keys, *KEY), width)
    )

    small_buckets = (
        collisions.filter(is_small)
        .groupBy("bucket")
        .agg(sort_array(collect_list("node")).alias("nodes"))
    )
    left_nodes = small_buckets.select("nodes", explode("nodes").alias("a"))
    bucket_pairs = left_nodes.select(
        "a", explode(F.filter("nodes", lambda node: node > col("a"))).alias("b")
    )
    hub_components, cross_component_pairs = _PrefixFilterSearch(
        shingle_sets.filter("is_crowded"), percent
    ).search()
    return ConnectedComponents(
        hub_components.links.union(
            _verify_candidate_pairs(
                bucket_pairs.union(cross_component_pairs).distinct(),
                shingle_sets,
                percent,
            )
        )
    )


def _compute_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Compute each node's ``shingles``, shingle count ``n`` and ``parity`` bitmap."""

    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        shingle_sets = ShingleSets(batch["text"], width)
        shingles = lists(shingle_sets.values.view(np.int64), shingle_sets.offsets)
        shingle_columns = {
            "n": shingle_sets.sizes,
            "parity": _rows(shingle_sets.parities()),
            "shingles": shingles,
        }
        return {
            "node": batch["node"],
            "is_crowded": batch["is_crowded"],
        } | shingle_columns

    schema = "node long, is_crowded boolean, n long, parity array<long>, shingles array<long>"
    return map_runs(
        texts.select("node", "is_crowded", "text"), shingle_batch, schema, _RUN_BYTES
    )


def _verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Return the pairs ``(a, b)`` that meet the Jaccard similarity threshold.

    Shingle sets are as large as the texts, so they are never broadcast.
    """
    shingles = shingle_sets.select("node", "shingles").hint("merge")
    with_b_shingles = materialize(pairs).join(shingles.toDF("b", "of_b"), "b")
    # Salt the join on ``a``, which can be heavily skewed because a hub appears in many pairs.
    with_both_shingles = LookupJoin(with_b_shingles, ["a"], lookup_bytes=math.inf).join(
        shingles.toDF("a", "of_a")
    )
    intersection_size = size(array_intersect("of_a", "of_b")).cast("long")
    total_size = size("of_a").cast("long") + size("of_b")
    return with_both_shingles.filter(
        (100 + percent) * intersection_size >= percent * total_size
    ).select("a", "b")


class _PrefixFilterSearch:
    """Exact similarity search over the nodes of oversized buckets, by prefix filtering (Xiao, Wang, Lin and Yu, 2008).

    With shingles sorted by ascending frequency, two matching sets must share a shingle in their prefixes. Each node is
    compared with one hub, which connects a large near-duplicate cluster with one comparison per node. Candidate pairs
    are then generated only across the resulting components, and only where the overlap bounds still allow a match.
    """

    def __init__(self, shingle_sets: DataFrame, percent: int):
        self._sets, self._percent = shingle_sets, percent

    def search(self) -> tuple[ConnectedComponents, DataFrame]:
        """Return the components formed by hub matches, and all candidate pairs ``(a, b)`` that could merge them."""
        entries = self._open(
            materialize(self._prefixes()).withColumn("component", col("node"))
        )
        edges, previous_num_pairs = [], math.inf
        while True:
            best_hub = max_by("hub", struct("members", "shingle")).alias("a")
            hub_pairs = (
                entries.filter("component != hub_component")
                .groupBy(col("node").alias("b"))
                .agg(best_hub)
            )
            components = ConnectedComponents(
                reduce(
                    DataFrame.union,
                    edges,
                    _verify_candidate_pairs(hub_pairs, self._sets, self._percent),
                )
            )
            entries, metrics = materialize_with_metrics(
                self._open(
                    components.label(entries.select("shingle", "node", "n", "place"))
                ),
                entries=count("*"),
                pairs=F.sum(
                    when(
                        col("component") != col("hub_component"),
                        col("members").cast("double"),
                    )
                ),
            )
            num_pairs = metrics["pairs"] or 0
            if (
                num_pairs <= _PAIRS_PER_ENTRY * metrics["entries"]
                or 2 * num_pairs > previous_num_pairs
            ):
                return components, self._pairs_across(entries)
            edges = [components.links]
            previous_num_pairs = num_pairs

    def _prefixes(self) -> DataFrame:
        """Return ``(node, n, shingle, place)`` for each set's rarest shingles, excluding those unique to one set."""
        occurrences = self._sets.select(
            "node", "n", explode("shingles").alias("shingle")
        )
        shared_shingles = _join_by_size(
            occurrences,
            occurrences.groupBy("shingle").count().filter("count > 1"),
            "shingle",
        )
        sorted_shingles = sort_array(collect_list(struct("count", "shingle")))[
            "shingle"
        ]
        by_node = shared_shingles.groupBy("node", "n").agg(
            sorted_shingles.alias("ordered"), (col("n") - count("*")).alias("own")
        )
        prefix_length = expr(
            f"int(greatest(n * {100 - self._percent} div 100 + 1 - own, 0))"
        )
        prefixes = by_node.select(
            "node",
            "n",
            "own",
            posexplode(F.slice("ordered", 1, prefix_length)).alias("at", "shingle"),
        )
        return prefixes.select(
            "node", "n", "shingle", (col("own") + col("at")).alias("place")
        )

    def _open(self, entries: DataFrame) -> DataFrame:
        """Keep entries whose shingle could still yield a new match, adding its ``hub`` and node count (``members``).

        The hub is the node with the fewest rarer shingles, which makes it the most similar to the others.
        """
        shingle_stats = entries.groupBy("shingle").agg(
            count("*").alias("members"),
            F.min(struct("place", "node", "component")).alias("best"),
            F.min("n").alias("least_n"),
            (F.min("component") != F.max("component")).alias("is_open"),
        )
        joined = _join_by_size(
            entries, shingle_stats.filter("is_open").drop("is_open"), "shingle"
        )
        can_meet_threshold = f"100 * (n - place) >= {self._percent} * greatest(n + best.place, least_n + place)"
        hub_columns = {"hub": col("best.node"), "hub_component": col("best.component")}
        return (
            joined.filter(can_meet_threshold)
            .withColumns(hub_columns)
            .drop("best", "least_n")
        )

    def _pairs_across(self, entries: DataFrame) -> DataFrame:
        """Pair nodes outside the hub's component with the shingle's other nodes, salting to spread the work."""
        entries = entries.join(self._sets.select("node", "parity"), "node")
        num_salts = ceil(col("members") / _NODES_PER_SALT)
        entry = struct("node", "n", "place", "component", "parity")
        members = entries.select(
            "shingle", pmod(xxhash64("node"), num_salts).alias("salt"), entry.alias("x")
        )
        unmatched_entries = entries.filter("component != hub_component").select(
            "shingle",
            explode(sequence(lit(0), num_salts - 1)).alias("salt"),
            entry.alias("y"),
            "hub_component",
        )
        hamming_distance = " + ".join(
            f"bit_count(x.parity[{word}] ^ y.parity[{word}])"
            for word in range(PARITY_WORDS)
        )
        conditions = [
            "x.component = hub_component or x.component < y.component",
            f"100 * least(x.n - x.place, y.n - y.place) >= {self._percent} * greatest(x.n + y.place, y.n + x.place)",
            f"{100 + self._percent} * ({hamming_distance}) <= {100 - self._percent} * (x.n + y.n)",
        ]
        pairs = members.join(unmatched_entries, ["shingle", "salt"]).filter(
            reduce(operator.and_, map(expr, conditions))
        )
        return pairs.select(
            least("x.node", "y.node").alias("a"),
            greatest("x.node", "y.node").alias("b"),
        )


def _rows(matrix: np.ndarray) -> pa.ListArray:
    return lists(
        matrix.ravel().view(np.int64), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def _join_by_size(
    df: DataFrame, lookup_df: DataFrame, *join_keys: str, how: str = "inner"
) -> DataFrame:
    """Materialize and count a narrow numeric lookup table, then join it with a strategy suited to its size."""
    lookup_df, num_rows = materialize_with_count(lookup_df)
    return LookupJoin(
        df, join_keys, num_rows * (len(lookup_df.columns) + 2) * FIELD_BYTES
    ).join(lookup_df, how)
