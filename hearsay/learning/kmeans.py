"""Spherical k-means over the complaints of all campaigns. Iterations shuffle term counts rather than complaints.

Each campaign's complaints are packed once into cached blocks of bounded size. In each iteration, every block
counts its terms by theme (cluster), the counts are summed per campaign and language, and each block receives the
totals for its own terms. A ``term`` is a word's id within its campaign and language, and a theme is identified by
its index in the sorted ``seeds``. Counts are stored as flattened term-by-theme matrices.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, col, when, xxhash64

from hearsay.plans.scratch import materialize_with_metrics
from hearsay.plans.shipping import ship_library

GROUP_KEY = ["campaign_id", "lang"]

_BLOCK_KEY = [*GROUP_KEY, "block"]
_NO_THEME = -1
_REDUNDANT_THEME_THRESHOLD = 1 / 3

_GROUP_KEY_SCHEMA = "campaign_id string, lang string"
_TERMS_SCHEMA = f"{_GROUP_KEY_SCHEMA}, block long, vocabulary long, seeds array<int>, terms array<int>, weights array<double>"
_PACKED_SCHEMA = f"{_TERMS_SCHEMA}, uses array<int>, sizes array<int>, post_id array<long>, is_original array<boolean>, start array<int>"
_TERM_COUNTS_SCHEMA = f"{_TERMS_SCHEMA}, counts array<int>, digest binary"
_CENTROIDS_SCHEMA = f"{_GROUP_KEY_SCHEMA}, block long, totals array<long>, lengths array<double>, digest binary, is_settled boolean"


def pack_blocks(vectors: DataFrame) -> DataFrame:
    """Pack complaints into one row per ``block``, partitioned so that iterations do not shuffle the cached blocks.

    Each input row has ``post_id``, ``is_original``, non-empty ``terms`` with their ``weights``, and ``start`` (the
    initial theme, or -1). ``seeds`` and the ``vocabulary`` size are per campaign and language.
    """
    ship_library(vectors.sparkSession)
    return (
        vectors.groupBy(*_BLOCK_KEY)
        .applyInArrow(_pack_block, _PACKED_SCHEMA)
        .repartition(*_BLOCK_KEY)
    )


def fit(blocks: DataFrame) -> DataFrame:
    """Run k-means and join the blocks to their final centroids. Converged campaigns skip later iterations."""
    term_counts = _map_blocks(
        blocks.drop("post_id"), _count_initial_terms, _TERM_COUNTS_SCHEMA
    )
    fingerprint = xxhash64(*_BLOCK_KEY, "digest")
    is_converged = col("is_settled")
    converged_centroids = []
    converged_hash = 0
    seen_hashes = set()
    while True:
        centroids, metrics = materialize_with_metrics(
            term_counts.groupBy(*GROUP_KEY).applyInArrow(
                _compute_centroids, _CENTROIDS_SCHEMA
            ),
            settled=bit_xor(when(is_converged, fingerprint)),
            moving=bit_xor(when(~is_converged, fingerprint)),
        )
        converged_hash ^= metrics["settled"] or 0
        state_hash = converged_hash ^ (metrics["moving"] or 0)
        if state_hash in seen_hashes:
            return blocks.join(
                reduce(DataFrame.unionByName, converged_centroids, centroids).hint(
                    "shuffle_hash"
                ),
                _BLOCK_KEY,
            )
        seen_hashes.add(state_hash)
        if metrics["settled"] is not None:
            converged_centroids.append(centroids.filter(is_converged))
        active_blocks = blocks.drop("post_id", "start").join(
            centroids.filter(~is_converged).hint("shuffle_hash"), _BLOCK_KEY
        )
        term_counts = _map_blocks(
            active_blocks, _reassign_and_count_terms, _TERM_COUNTS_SCHEMA
        )


def members(fitted: DataFrame) -> DataFrame:
    """Return the nearest centroid's ``seed`` for each complaint sharing a term with any centroid, including reposts."""
    return _map_blocks(
        fitted, _get_block_assignments, f"{_GROUP_KEY_SCHEMA}, post_id long, seed int"
    )


def compute_weighted_term_counts(fitted: DataFrame) -> DataFrame:
    """Return the ``mass`` of each ``term`` per theme: its weight times the number of original posts containing it."""
    term_totals = fitted.select(*GROUP_KEY, "seeds", "terms", "weights", "totals")
    return _map_blocks(
        term_totals,
        _compute_block_weighted_counts,
        f"{_GROUP_KEY_SCHEMA}, seed int, term int, mass double",
    ).distinct()


def _pack_block(complaints: pa.Table) -> pa.Table:
    """Pack complaints into one row. ``uses`` concatenates their indices into ``terms``; ``sizes`` has their lengths."""
    flat_terms, weights = (
        pc.list_flatten(complaints[name]).to_numpy() for name in ("terms", "weights")
    )
    terms, first_indices, term_indices = np.unique(
        flat_terms, return_index=True, return_inverse=True
    )
    block = _build_single_row_batch(
        next(_rows(complaints.to_batches())),
        [*_BLOCK_KEY, "vocabulary", "seeds"],
        terms=terms,
        weights=weights[first_indices],
        uses=term_indices.astype(np.int32),
        sizes=pc.list_value_length(complaints["terms"]).to_numpy(),
        **{
            name: complaints[name].to_numpy()
            for name in ("post_id", "is_original", "start")
        },
    )
    return pa.Table.from_batches([block])


def _count_initial_terms(block: dict) -> pa.RecordBatch:
    return _count_terms_by_theme(block, block["start"], b"")


def _reassign_and_count_terms(block: dict) -> pa.RecordBatch:
    return _count_terms_by_theme(block, _find_nearest_centroids(block), block["digest"])


def _count_terms_by_theme(
    block: dict, assignments: np.ndarray, digest: bytes
) -> pa.RecordBatch:
    """Count the original posts in a block that contain each term, by theme."""
    num_themes = len(block["seeds"])
    theme_indices = np.repeat(
        np.where(block["is_original"], assignments, _NO_THEME), block["sizes"]
    )
    flat_indices = (block["uses"].astype(np.int64) * num_themes + theme_indices)[
        theme_indices != _NO_THEME
    ]
    counts = np.bincount(
        flat_indices, minlength=len(block["terms"]) * num_themes
    ).astype(np.int32)
    return _build_single_row_batch(
        block,
        [*_BLOCK_KEY, "vocabulary", "seeds", "terms", "weights"],
        counts=counts,
        digest=digest,
    )


def _compute_centroids(tallies: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the term counts for one campaign and language, and yield one row per block with the totals for its terms."""
    terms_by_block = {}
    for row in _rows(tallies):
        if not terms_by_block:
            totals = np.zeros((row["vocabulary"], len(row["seeds"])), np.int64)
            weights = np.zeros(row["vocabulary"])
        terms = terms_by_block[row["block"]] = row["terms"].copy()
        totals[terms] += row["counts"].reshape(len(terms), -1)
        weights[terms] = row["weights"]

    norms = np.sqrt(((totals * weights[:, None]) ** 2).sum(axis=0))
    norms[_find_redundant_themes(totals, row["seeds"])] = 0
    digest = hashlib.sha256(totals).digest()
    group_fields = {
        "lengths": norms,
        "digest": digest,
        "is_settled": digest == row["digest"],
    }
    for block_id, terms in terms_by_block.items():
        yield _build_single_row_batch(
            row, GROUP_KEY, block=block_id, totals=totals[terms].ravel(), **group_fields
        )


def _find_redundant_themes(totals: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return the themes whose seed term is common in larger themes. The caller drops them by zeroing their norms."""
    largest_first = np.argsort(-totals.max(axis=0), kind="stable")
    seed_counts = totals[np.ix_(seeds[largest_first], largest_first)]
    own_theme_counts = seed_counts.diagonal()
    larger_theme_counts = np.tril(seed_counts, -1).sum(axis=1)
    return largest_first[
        (own_theme_counts > 0)
        & (larger_theme_counts >= _REDUNDANT_THEME_THRESHOLD * own_theme_counts)
    ]


def _find_nearest_centroids(block: dict) -> np.ndarray:
    """Return each complaint's nearest theme among those it shares a term with. Ties go to the highest index."""
    weights = block["weights"]
    term_indices = block["uses"]
    sizes = block["sizes"]
    totals = block["totals"].reshape(len(weights), -1)
    offsets = np.cumsum(sizes) - sizes
    assignments = np.full(len(sizes), _NO_THEME)
    best_similarity = np.zeros(len(sizes), np.int64)
    for theme in np.flatnonzero(block["lengths"]):
        centroid = totals[:, theme] * weights / block["lengths"][theme]
        # Sum in fixed point (integer millionths) so that ties do not depend on term order.
        similarity = np.add.reduceat(
            (weights * centroid * 1e6).astype(np.int64)[term_indices], offsets
        )
        is_best = np.logical_or.reduceat(
            (totals[:, theme] > 0)[term_indices], offsets
        ) & (similarity >= best_similarity)
        assignments[is_best], best_similarity[is_best] = theme, similarity[is_best]
    return assignments


def _get_block_assignments(block: dict) -> pa.RecordBatch:
    assignments = _find_nearest_centroids(block)
    is_assigned = assignments != _NO_THEME
    return _build_batch_with_group_key(
        block,
        post_id=block["post_id"][is_assigned],
        seed=block["seeds"][assignments[is_assigned]],
    )


def _compute_block_weighted_counts(block: dict) -> pa.RecordBatch:
    totals = block["totals"].reshape(len(block["terms"]), -1)
    term_indices, theme_indices = totals.nonzero()
    weighted_counts = (
        totals[term_indices, theme_indices] * block["weights"][term_indices]
    )
    return _build_batch_with_group_key(
        block,
        seed=block["seeds"][theme_indices],
        term=block["terms"][term_indices],
        mass=weighted_counts,
    )


def _map_blocks(
    blocks: DataFrame, func: Callable[[dict], pa.RecordBatch], schema: str
) -> DataFrame:
    return blocks.mapInArrow(lambda batches: map(func, _rows(batches)), schema)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each row as a dict, converting list values to NumPy arrays."""

    def convert_scalar(scalar: pa.Scalar) -> object:
        return (
            scalar.values.to_numpy(zero_copy_only=False)
            if isinstance(scalar, pa.ListScalar)
            else scalar.as_py()
        )

    for batch in batches:
        for scalars in zip(*batch.columns):
            yield dict(zip(batch.column_names, map(convert_scalar, scalars)))


def _build_single_row_batch(
    source: dict, kept: list[str], **added: object
) -> pa.RecordBatch:
    def to_arrow_array(value: object) -> pa.Array:
        return (
            pa.ListArray.from_arrays([0, len(value)], value)
            if isinstance(value, np.ndarray)
            else pa.array([value])
        )

    values = {name: source[name] for name in kept} | added
    return pa.record_batch(
        {name: to_arrow_array(value) for name, value in values.items()}
    )


def _build_batch_with_group_key(block: dict, **columns: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {name: pa.repeat(block[name], len(columns["seed"])) for name in GROUP_KEY}
        | columns
    )
