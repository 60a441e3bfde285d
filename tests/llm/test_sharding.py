"""Tests for the Hilbert curve, shard balancing by bytes or rows, and shard pruning."""

from collections import defaultdict
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import col, count_distinct, expr, format_string, lit

from hearsay.llm.sharding import hilbert_index, plan_shards, stored_size, write_shards
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_docs_df,
    sort_rows,
    make_doc_rows,
    random_text,
)

ROWS = (
    EDGE_CASE_ROWS[:-2]
    + make_doc_rows([random_text(n, n % 50) for n in range(300)])
    + [(0, "flood", "en", "s0")] * 150
)


def plan(spark, rows, balance_by, num_partitions=3):
    return plan_shards(
        create_docs_df(spark, rows, num_partitions),
        7,
        ["source", "lang", stored_size()],
        law=balance_by,
    ).collect()


def group_by_shard(assignments):
    shards = defaultdict(list)
    for row in assignments:
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in rows) == list(range(len(rows)))
        for rows in shards.values()
    )
    return shards


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (4, 2), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, dimensions, bits):
    grid_df = spark.createDataFrame(
        [(cell,) for cell in product(range(2**bits), repeat=dimensions)],
        "cells array<int>",
    )
    path = sorted(
        grid_df.select(hilbert_index("cells", dimensions, bits), "cells").collect()
    )
    assert [index for index, _ in path] == list(range(2 ** (bits * dimensions)))
    assert {
        sum(abs(x - y) for x, y in zip(a.cells, b.cells)) for a, b in pairwise(path)
    } == {1}


def test_shard_bytes_are_balanced_regardless_of_partitioning(spark, as_if_huge):
    assignments = plan(spark, ROWS, "bytes")
    sizes = [(doc_id, len((text or "").encode()) + 8) for doc_id, text, *_ in ROWS]
    assert sort_rows((row.doc_id, row.size) for row in assignments) == sort_rows(sizes)
    mean_shard_size = sum(s for _, s in sizes) / 7
    max_row_size = max(s for _, s in sizes)
    shards = group_by_shard(assignments)
    assert all(
        abs(sum(row.size for row in shards[shard]) - mean_shard_size) <= max_row_size
        for shard in range(7)
    )
    assert sort_rows(plan(spark, ROWS[::-1], "bytes", 1)) == sort_rows(assignments)


def test_shard_row_counts_differ_by_at_most_one(spark):
    shards = group_by_shard(plan(spark, EDGE_CASE_ROWS, "rows"))
    assert sorted(len(shards[shard]) for shard in range(7)) == [2] * 5 + [3] * 2


def test_shards_can_be_pruned_on_every_dimension(spark):
    grid_df = spark.range(256).select(col("id").alias("doc_id"), lit("t").alias("text"))
    x = col("doc_id") % 16
    y = format_string("%02d", expr("doc_id div 16"))
    assignments_df = plan_shards(grid_df, 16, [x, y], x.alias("x"), y.alias("y"))
    assert set(
        assignments_df.groupBy("shard")
        .agg(*map(count_distinct, "xy"))
        .drop("shard")
        .collect()
    ) == {(4, 4)}


def test_write_shards_preserves_all_rows(spark, tmp_path):
    write_shards(
        create_docs_df(spark, EDGE_CASE_ROWS),
        str(tmp_path / "out"),
        40,
        ["source", "lang"],
    )
    written = spark.read.parquet(str(tmp_path / "out")).collect()
    assert sort_rows(row[:4] for row in written) == sort_rows(EDGE_CASE_ROWS)
    assert set(group_by_shard(written)) <= set(range(40)) and {
        row.size for row in written
    } == {"mine"}
