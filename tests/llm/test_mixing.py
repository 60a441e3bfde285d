"""Tests for source mixing: hand-computed targets, sampling rates and rounding to copy counts."""

import math
from collections import Counter, defaultdict

import pytest

from hearsay.llm.mixing import mix_sources, plan_mix
from tests.llm.corpus import EDGE_CASE_ROWS, create_docs_df, sort_rows, split_words

SIZES = {
    "B": [10] * 100,
    "a": [5, 15],
    "z": list(range(1, 41)),
    "é": [1] * 50 + [150],
    None: [0, 30, 330],
}
ROWS = [
    (doc_id, "w " * size, "en", source)
    for doc_id, (source, size) in enumerate(
        (source, size) for source, sizes in SIZES.items() for size in sizes
    )
]


def group_by_source(plan_df):
    rows_by_source = defaultdict(list)
    for row in plan_df.collect():
        rows_by_source[ROWS[row.doc_id][3]].append(row)
    return rows_by_source


def test_exponential_tilting_meets_source_targets(spark, either_plan):
    # Source "a" is capped at 60 of the 2,400 words. The remaining 2,340 are allocated by the weights 1, 3, 1 and 2.
    targets = {
        "B": 2340 / 7,
        "a": 60,
        "z": 3 * 2340 / 7,
        "é": 2340 / 7,
        None: 2 * 2340 / 7,
    }
    rows_by_source = group_by_source(plan_mix(create_docs_df(spark, ROWS), (1, 2, 3)))
    for source, target in targets.items():
        rows = rows_by_source[source]
        assert sorted(row.size for row in rows) == SIZES[source]
        assert all(
            row.source_size == sum(SIZES[source])
            and row.target == pytest.approx(target)
            for row in rows
        )
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            target, rel=1e-4
        )
        assert abs(sum(row.taken for row in rows) - target) <= max(SIZES[source]) / 2
        assert all(
            row.taken == row.copies * row.size and abs(row.copies - row.rate) < 1
            for row in rows
        )
        assert max(row.copies for row in rows) <= 3
        assert (
            len(
                {
                    round(math.log(row.rate) / row.size, 9)
                    for row in rows
                    if 0 < row.rate < 3
                }
            )
            <= 1
        )


def test_named_weights_with_infeasible_budget(spark):
    rows_by_source = group_by_source(
        plan_mix(
            create_docs_df(spark, ROWS),
            {"a": 1, None: 5, "absent": 9},
            budget=2,
            max_copies=2,
        )
    )
    sampled_sizes = {
        source: sum(row.taken for row in rows)
        for source, rows in rows_by_source.items()
    }
    assert sampled_sizes == {"B": 0, "a": 40, "z": 0, "é": 0, None: 720}


def test_mix_matches_plan_regardless_of_partitioning(spark):
    rows = EDGE_CASE_ROWS + [(50, "the same row", "en", "s1")] * 30
    plan = plan_mix(create_docs_df(spark, rows, 1), (1, 2, 3)).collect()
    assert sort_rows((row.doc_id, row.size) for row in plan) == sort_rows(
        (i, len(split_words(t))) for i, t, *_ in rows
    )
    docs_df = create_docs_df(spark, rows[::-1], 5)
    mixed_df = mix_sources(docs_df, (1, 2, 3))
    assert mixed_df.dtypes == docs_df.dtypes
    expected = Counter(
        (row.doc_id, row.size, "mine") for row in plan for _ in range(row.copies)
    )
    assert (
        Counter(
            (row.doc_id, len(split_words(row.text)), row.rate)
            for row in mixed_df.collect()
        )
        == expected
    )


@pytest.mark.parametrize(
    "settings",
    [{"weights": ()}, {"weights": (1, -1)}, {"weights": (1,), "max_copies": 0}],
)
def test_rejects_invalid_settings(spark, settings):
    with pytest.raises(ValueError):
        plan_mix(create_docs_df(spark, ROWS), **settings)
