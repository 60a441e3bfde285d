"""Test near-duplicate detection against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from hearsay.llm import near_duplicates as module
from hearsay.llm.components import ConnectedComponents
from hearsay.llm.near_duplicates import drop_near_duplicates, near_duplicates
from hearsay.llm.signatures import ShingleSets
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    VOCABULARY,
    create_docs_df,
    replace_words,
    sort_rows,
    make_doc_rows,
    random_text,
    split_words,
)
from tests.rows import create_df

NEAR_DUPLICATE_TEXTS = [
    replace_words(random_text(10, 150), seed, seed % 8) for seed in range(150)
]
SLIDING_WINDOW_TEXTS = [
    " ".join(random_text(11, 300).split()[start : start + 100])
    for start in range(0, 200, 6)
]
BOILERPLATE = [
    random_text(12, 100) + " " + random_text(seed, seed % 30)
    for seed in range(100, 160)
]
THRESHOLD_TEXTS = [
    " ".join(VOCABULARY[start:end])
    for start, end in [(0, 102), (0, 87), (200, 302), (200, 286)]
]
TEXTS = [
    *NEAR_DUPLICATE_TEXTS,
    *SLIDING_WINDOW_TEXTS,
    *BOILERPLATE,
    *THRESHOLD_TEXTS,
    "a b",
    "A  B",
    "b a",
    "a b a b a b a",
    "b a b a b a b",
    "é",
    "É",
]
ROWS = EDGE_CASE_ROWS + make_doc_rows(random.Random(0).sample(TEXTS, len(TEXTS)))


def reference_components(rows, shingle_size, threshold_pct):
    """Return each row's shingle set and connected component (as row indices), using pairwise Jaccard similarity."""
    word_lists = [split_words(text, lower=True) for _, text, *_ in rows]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in word_lists
    ]
    components = [{index} for index in range(len(rows))]
    for (a, shingles_a), (b, shingles_b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(shingles_a & shingles_b)
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles_a) + len(shingles_b) - overlap
        ):
            merged = components[a] | components[b]
            for index in merged:
                components[index] = merged
    return shingle_sets, components


def smallest_id(component):
    return min(
        (ROWS[index][0] for index in component if ROWS[index][0] is not None),
        default=None,
    )


def test_components_match_brute_force_reference(spark, either_plan):
    expected = [
        (
            doc_id,
            len(shingles),
            smallest_id(component),
            doc_id == smallest_id(component),
        )
        for (doc_id, *_), shingles, component in zip(
            ROWS, *reference_components(ROWS, 3, 85)
        )
    ]
    assert sort_rows(
        near_duplicates(create_docs_df(spark, ROWS), 3, 85).collect()
    ) == sort_rows(expected)


def test_keeps_one_row_per_component_with_zero_pair_budget(spark, monkeypatch):
    monkeypatch.setattr(module, "_PAIRS_PER_ENTRY", 0)
    docs_df = create_docs_df(spark, ROWS)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    components = set(map(frozenset, reference_components(ROWS, 5, 80)[1]))
    assert sort_rows(deduplicated_df.select("doc_id", "node").collect()) == sort_rows(
        (smallest_id(c), "mine") for c in components
    )


def test_signatures_are_unbiased_with_lower_variance_than_minhash():
    pairs = [
        " ".join(f"w{pair}_{word}" for word in words)
        for pair in range(4_000)
        for words in ((0, 1, 2), (1, 2, 3))
    ]
    signatures = ShingleSets(pa.array(pairs), 1).signatures(32)
    matches = signatures[:, :, 0::2] == signatures[:, :, 1::2]
    min_max_estimates = matches[:16].mean(axis=(0, 1))
    minhash_estimates = matches[:, 0].mean(axis=0)
    assert min_max_estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert np.var(min_max_estimates) < 0.8 * np.var(minhash_estimates)


def test_components_of_long_chains_across_tasks(spark, as_if_huge):
    edges_df = create_df(spark, "a long, b long", [(n, n + 2) for n in range(150)])
    labelled = (
        ConnectedComponents(edges_df).label(spark.range(154).toDF("node")).collect()
    )
    components = {
        frozenset(row.node for row in labelled if row.component == other.component)
        for other in labelled
    }
    assert components == set(
        map(frozenset, [range(0, 152, 2), range(1, 152, 2), [152], [153]])
    )
