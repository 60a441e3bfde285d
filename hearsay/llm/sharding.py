"""Hilbert curve sharding using only built-in Spark functions.

Each metadata dimension is split into quantile buckets, rows are sorted by Hilbert index, and the sorted rows are split
into contiguous ranges. Each range covers a compact region, so a filter on any one dimension can prune most shards.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    call_function,
    col,
    count,
    expr,
    floor,
    getbit,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftright,
    struct,
    when,
    xxhash64,
)

from hearsay.llm.documents import KEY, DocumentKey, text_or_empty
from hearsay.plans.groups import with_running_totals
from hearsay.plans.scratch import materialize, materialize_with_metrics
from hearsay.plans.shaping import run_concurrently

BalanceStrategy = Literal["bytes", "rows"]

_ID_BYTES = 8
_MAX_DIMENSIONS = 5
_MAX_BITS = 12


def stored_size() -> Column:
    """Return a document's size in bytes: its UTF-8 text (0 if null) plus its id."""
    return octet_length(text_or_empty()).cast("long") + _ID_BYTES


def plan_shards(
    docs: DataFrame,
    n_shards: int,
    dimensions: Sequence[Column | str],
    *extra_cols: Column,
    law: BalanceStrategy = "bytes",
    bits: int = 6,
) -> DataFrame:
    """Assign every row to a shard and return ``(doc_id, size, curve, shard, slot)`` plus any ``extra_cols``.

    ``law`` selects the balancing strategy. With ``bytes``, a shard's size differs from the mean by at most the size
    of the largest document; with ``rows``, row counts differ by at most one. ``slot`` is the zero-based position
    within a shard. Each dimension has ``2 ** bits`` buckets, with nulls in the first. Rows with the same Hilbert
    index are sorted by dimension values, then text hash (to keep identical texts adjacent), then id; duplicate rows
    get consecutive slots. Some shards are empty if there are fewer rows than shards, and a shard next to a document
    larger than the target shard size may also be empty. Other columns are ignored, and empty input returns no rows.
    """
    if n_shards < 1 or law not in ("bytes", "rows"):
        raise ValueError(
            f"expected at least one shard and the law 'bytes' or 'rows', not {n_shards} and {law!r}"
        )
    if not (1 <= len(dimensions) <= _MAX_DIMENSIONS and 1 <= bits <= _MAX_BITS):
        raise ValueError(
            f"expected 1 to {_MAX_DIMENSIONS} dimensions of 1 to {_MAX_BITS} bits"
        )
    axes = [f"axis_{i}" for i in range(len(dimensions))]
    weight = col("size") if law == "bytes" else lit(1)
    projected = docs.select(
        *dimensions,
        stored_size(),
        xxhash64(text_or_empty()),
        "doc_id",
        monotonically_increasing_id(),
        *extra_cols,
    )
    extra_names = docs.select(*extra_cols).columns
    df, totals = materialize_with_metrics(
        projected.toDF(*axes, "size", "text_hash", "doc_id", "row", *extra_names),
        rows=count("*"),
        weight=F.sum(weight),
    )
    buckets = run_concurrently(
        docs.sparkSession,
        *(
            lambda axis=a: _quantile_bucket(df, axis, totals["rows"], bits)
            for a in axes
        ),
    )
    indexed = df.withColumn("cells", array(*buckets)).withColumn(
        "curve", hilbert_index("cells", len(axes), bits)
    )
    sort_cols = ["curve", *axes, "text_hash", "doc_id", "row"]
    ranked = with_running_totals(
        indexed.drop("cells"), [], sort_cols, place=lit(1), end=weight
    )

    # Assign each row to the shard containing its midpoint. Decimals keep the product exact beyond 64 bits.
    doubled_midpoint = (2 * col("end") - weight).cast("decimal(20, 0)")
    shard = call_function(
        "div", doubled_midpoint * n_shards, lit(2 * (totals["weight"] or 1))
    ).cast("int")
    assigned = materialize(
        ranked.select(
            "doc_id", "size", "curve", shard.alias("shard"), "place", *extra_names
        )
    )
    shard_offsets = assigned.groupBy("shard").agg(F.min("place").alias("first_place"))
    with_slots = assigned.join(broadcast(shard_offsets), "shard").withColumn(
        "slot", col("place") - col("first_place")
    )
    return with_slots.select("doc_id", "size", "curve", "shard", "slot", *extra_names)


def write_shards(
    docs: DataFrame,
    output_dir: str,
    n_shards: int,
    dimensions: Sequence[Column | str],
    law: BalanceStrategy = "bytes",
    bits: int = 6,
) -> None:
    """Write the documents to a new directory as Parquet, partitioned by ``shard`` and sorted by ``slot``.

    Large shards are written by multiple tasks. Parquet statistics enable data skipping on any dimension that is
    stored as a column. Existing ``shard`` and ``slot`` columns are replaced.
    """
    doc_key = DocumentKey(docs, *dimensions)
    plan = plan_shards(docs, n_shards, dimensions, *doc_key.columns, law=law, bits=bits)
    assigned = plan.select(*KEY, "shard", "slot").join(doc_key.rows(), KEY)
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    fields = [
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in ("shard", "slot")
    ]
    ordered.select(*fields, "shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def hilbert_index(coords_col: str, n_dims: int, bits: int) -> Column:
    """Compute the Hilbert index of a point stored as an array of integer coordinates below ``2 ** bits``."""
    n_corners = 1 << n_dims
    transitions = expr(
        f"array({', '.join(map(str, _build_hilbert_transitions(n_dims)))})"
    )

    def get_corner(level: int) -> Column:
        return sum(
            getbit(col(coords_col)[axis], lit(level)).cast("int") * (1 << axis)
            for axis in range(n_dims)
        )

    def apply_transition(acc: Column, corner: Column) -> Column:
        transition = transitions[acc["state"] * n_corners + corner]
        index = acc["index"] * n_corners + transition % n_corners
        return struct(
            shiftright(transition, n_dims).alias("state"), index.alias("index")
        )

    initial = struct(lit(0).alias("state"), lit(0).cast("long").alias("index"))
    return aggregate(
        array(*map(get_corner, reversed(range(bits)))), initial, apply_transition
    )["index"]


def _build_hilbert_transitions(n_dims: int) -> list[int]:
    """Build the Hilbert curve state transition table, indexed by hypercube orientation and corner.

    Each entry packs the next orientation (high bits) and the corner's rank in traversal order (low bits).
    An orientation consists of the curve's entry corner and exit axis (Hamilton, 2006).
    """
    n_corners = 1 << n_dims

    def gray_encode(value: int) -> int:
        return value ^ value >> 1

    def rotate_left(corner: int, shift: int) -> int:
        return (corner << shift | corner >> n_dims - shift) % n_corners

    transitions = [0] * (n_dims * n_corners * n_corners)
    for state in range(n_dims * n_corners):
        axis, entry = divmod(state, n_corners)
        for rank in range(n_corners):
            odd_rank = max(rank - 1, 0) | 1
            subcube_entry = gray_encode(odd_rank - 1)
            subcube_axis = (
                (gray_encode(odd_rank) ^ gray_encode(odd_rank + 1)).bit_length() - 1
                if rank
                else 0
            )
            next_state = (axis + subcube_axis + 1) % n_dims * n_corners + (
                entry ^ rotate_left(subcube_entry, axis + 1)
            )
            transitions[
                state * n_corners + (entry ^ rotate_left(gray_encode(rank), axis + 1))
            ] = (next_state * n_corners + rank)
    return transitions


def _quantile_bucket(df: DataFrame, axis: str, n_rows: int, bits: int) -> Column:
    """Return each row's quantile bucket in ``[0, 2 ** bits)``. Collects one boundary per bucket to the driver."""
    value, n_buckets = col(axis), 1 << bits
    ranked = with_running_totals(
        df.groupBy(axis).count(), [], [axis], end=col("count")
    ).filter(value.isNotNull())
    quantile = floor((col("end") - col("count") / 2) * n_buckets / max(n_rows, 1))
    min_by_bucket = dict(ranked.groupBy(quantile).agg(F.min(axis)).collect())
    # An empty bucket uses the next bucket's lower bound.
    bounds = [None]
    for bucket in reversed(range(n_buckets)):
        bounds.append(min_by_bucket.get(bucket, bounds[-1]))
    lower_bounds = array(
        *(lit(bound).cast(df.schema[axis].dataType) for bound in reversed(bounds))
    )
    steps = lit([1 << level for level in reversed(range(bits))])
    return aggregate(
        steps,
        lit(0),
        lambda acc, step: when(lower_bounds[acc + step] <= value, acc + step).otherwise(
            acc
        ),
    )
