"""Resample sources to target weights by entropy balancing (Hainmueller, 2012), using only built-in Spark functions.

Each document gets a sampling rate, which is its expected number of copies. Among all rates up to ``max_copies`` that
meet every source's target word count, those closest to 1 in relative entropy are ``exp(tilt * size)``, capped at
``max_copies``, with one exponential tilt parameter per source. Long documents are therefore dropped first when
downsampling and repeated first when upsampling. The tilts are found by solving the convex dual with Newton's method,
using one aggregation per iteration.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    exp,
    floor,
    least,
    lit,
    log,
    log1p,
    map_from_arrays,
    monotonically_increasing_id,
    shiftrightunsigned,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from hearsay.llm.documents import KEY, DocumentKey, text_or_empty, split_on_whitespace
from hearsay.plans.groups import with_running_totals
from hearsay.plans.joins import LookupJoin, size_in_bytes
from hearsay.plans.scratch import materialize, materialize_with_metrics

Weights = Mapping[str | None, float] | Sequence[float]

# Newton's method stops once every source is within this relative tolerance. Rounding then uses the exact target.
_TOLERANCE = 1e-4

# Low enough that even a one-word document gets a sampling rate of 0.
_MIN_TILT = -1000.0


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the sampling plan ``(doc_id, size, source_size, target, taken, rate, copies)`` for every input row.

    The input needs a ``source`` column. Sizes are word counts. ``budget`` times the total word count is allocated to
    sources by weight. Each source is capped at ``max_copies`` times its size, and the excess is redistributed.
    ``weights`` is either a mapping from source to weight (0 if omitted), or a sequence assigned round-robin to the
    sources in code-point order. Null is treated as a separate source and sorts last.

    Each source's total ``taken`` words are within half a document of its ``target``. Documents without words get no
    copies, and duplicate rows are counted separately. The plan is deterministic for the same rows and seed regardless
    of partitioning, because ties are broken by a null-safe hash of ID and text. Other columns are ignored, and empty
    input returns no rows.
    """
    return _build_plan(docs, [], weights, budget, max_copies, seed)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Resample documents according to the copy counts from ``plan_mix``, preserving all columns."""
    doc_key = DocumentKey(docs, _source_key())
    plan = _build_plan(docs, doc_key.columns, weights, budget, max_copies, seed)
    return doc_key.take(plan.groupBy(*KEY).agg(F.sum("copies").alias("copies")))


def _build_plan(
    docs: DataFrame,
    extra_columns: list[Column],
    weights: Weights,
    budget: float,
    max_copies: int,
    seed: int,
) -> DataFrame:
    if budget < 0 or max_copies < 1:
        raise ValueError(
            f"the budget must not be negative, nor max_copies below 1: {budget}, {max_copies}"
        )
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(weight_values) < 0:
        raise ValueError(f"weights must be given and not be negative: {weights}")
    doc_sizes = materialize(
        docs.select(
            "doc_id",
            _source_key().alias("source"),
            F.size(split_on_whitespace(text_or_empty())).cast("long").alias("size"),
            xxhash64(lit(seed), "doc_id", text_or_empty()).alias("draw"),
            monotonically_increasing_id().alias("row"),
            *extra_columns,
        )
    )
    histogram = materialize(
        doc_sizes.groupBy("source", "size").agg(F.sum("size").alias("words"))
    )
    sources = histogram.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = _allocate_targets(
        materialize(_with_source_weights(sources, weights)), budget, max_copies
    )
    lookup_bytes = 2 * size_in_bytes(targets)
    tilts = _solve_tilts(
        LookupJoin(histogram, ["source"], lookup_bytes), targets, max_copies
    )
    doc_rates = (
        LookupJoin(doc_sizes, ["source"], lookup_bytes)
        .join(tilts)
        .withColumn("rate", _sampling_rate(max_copies))
    )
    plan = _round_rates_to_copies(doc_rates).withColumn(
        "taken", col("copies") * col("size")
    )
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "rate",
        "copies",
        *docs.select(*extra_columns).columns,
    )


def _source_key() -> Column:
    """Encode the source as a non-null string join key that sorts null sources last."""
    return coalesce(concat(lit("+"), col("source").cast("string")), lit("null"))


def _with_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        keys = ["null" if name is None else f"+{name}" for name in weights]
        weight_map = map_from_arrays(
            lit(keys), lit([float(value) for value in weights.values()])
        )
        return sources.withColumn(
            "weight", coalesce(try_element_at(weight_map, "source"), lit(0.0))
        )
    round_robin_weight = lit([float(value) for value in weights])[
        ((col("place") - 1) % len(weights)).cast("int")
    ]
    return (
        with_running_totals(sources, [], ["source"], place=lit(1))
        .withColumn("weight", round_robin_weight)
        .drop("place")
    )


def _allocate_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Allocate target word counts by weight, redistributing the excess from capped sources (water-filling)."""
    size = col("source_size")
    weight = col("weight")
    words_per_weight, previous = 0.0, -1.0
    while words_per_weight > previous:
        is_capped = weight * words_per_weight >= max_copies * size
        remaining_budget = F.sum(
            budget * size - when(is_capped, max_copies * size).otherwise(0)
        )
        updated = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        words_per_weight, previous = (
            max(words_per_weight, updated or 0.0),
            words_per_weight,
        )
    return sources.select(
        "source",
        "source_size",
        least(weight * words_per_weight, max_copies * size).alias("target"),
    )


def _sampling_rate(max_copies: int) -> Column:
    exponent = col("tilt") * col("size")
    return (
        when(col("size") == 0, 0.0)
        .when(exponent >= math.log(max_copies), float(max_copies))
        .otherwise(exp(exponent))
    )


def _solve_tilts(
    histogram: LookupJoin, targets: DataFrame, max_copies: int
) -> DataFrame:
    """Return ``targets`` with each source's ``tilt`` and its word shortfall (``left``) after rounding rates down.

    Each document appears in only one constraint, so the Hessian is diagonal. Newton steps use the log of the expected
    word count, and fall back to bisection when a step would leave the interval that brackets the solution.
    """
    target = col("target")
    tilt = col("tilt")
    expected = col("expected")
    words = col("words")
    rate = _sampling_rate(max_copies)
    max_tilt = math.log(max_copies)
    initial_tilt = (
        when(target >= max_copies * col("source_size"), max_tilt)
        .when(target == 0, _MIN_TILT)
        .otherwise(0.0)
    )
    state = targets.withColumns(
        {"tilt": initial_tilt, "low": lit(_MIN_TILT), "high": lit(max_tilt)}
    )

    has_converged = F.abs(expected - target) <= _TOLERANCE * target
    low = when(expected < target, tilt).otherwise(col("low"))
    high = when(expected > target, tilt).otherwise(col("high"))
    newton_tilt = tilt + try_divide(expected * (log(target) - log(expected)), "slope")
    bracketed_tilt = when(
        (low < newton_tilt) & (newton_tilt < high), newton_tilt
    ).otherwise((low + high) / 2)
    # Round to single precision to mask floating-point differences caused by summation order.
    next_tilt = when(has_converged, tilt).otherwise(
        bracketed_tilt.cast("float").cast("double")
    )
    while True:
        evaluated = (
            histogram.join(state)
            .groupBy(*state.columns)
            .agg(
                F.sum(words * rate).alias("expected"),
                F.sum(
                    when(tilt * col("size") <= max_tilt, words * rate * col("size"))
                ).alias("slope"),
                (target - F.sum(words * floor(rate))).alias("left"),
            )
        )
        evaluated, metrics = materialize_with_metrics(
            evaluated, unsettled=count(when(~has_converged, 1))
        )
        if not metrics["unsettled"]:
            return evaluated.select(*targets.columns, "tilt", "left")
        state = evaluated.select(
            *targets.columns,
            next_tilt.alias("tilt"),
            low.alias("low"),
            high.alias("high"),
        )


def _round_rates_to_copies(doc_rates: DataFrame) -> DataFrame:
    """Add ``copies`` by rounding rates down, then rounding up enough documents to get closest to each source's target.

    Documents are ranked by Pareto sampling (Rosén, 1997), which weights them by the fractional part of their rate.
    """
    base_copies = floor("rate")
    fraction = col("rate") - base_copies
    uniform = (shiftrightunsigned("draw", 12) + 0.5) / 2**52
    sort_key = log(uniform) - log1p(-uniform) + log1p(-fraction) - log(fraction)
    extra_words = when(fraction > 0, col("size")).otherwise(0)
    ranked = with_running_totals(
        doc_rates.withColumn("turn", sort_key),
        ["source"],
        ["turn", "draw", "row"],
        so_far=extra_words,
    )
    is_rounded_up = (fraction > 0) & (col("so_far") - col("size") / 2 <= col("left"))
    return ranked.withColumn("copies", base_copies + is_rounded_up.cast("long"))
