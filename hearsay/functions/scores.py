"""Sentiment scoring and exact score averages.

Scores have two decimal places, so they are summed as integer hundredths ("cents"). Unlike floating-point
summation, this gives the same mean regardless of partitioning.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    greatest,
    lit,
    rint,
    signum,
    try_divide,
    when,
)

BALANCED_SCORE = 50.0
UNDILUTED_SCORE = 100.0


def score(positives: Column, negatives: Column, neutrals: Column) -> Column:
    """Compute the number of dominant-polarity words per 100 neutral words, signed by that polarity.

    The score is uncapped, and is 0 when the positive and negative counts are tied. Otherwise, its magnitude is 50
    when the dominant count equals the neutral count, and 100 when there are no neutral words.
    """
    dominant_count = greatest(positives, negatives)
    percentage = coalesce(
        try_divide(dominant_count, neutrals) * 100, lit(UNDILUTED_SCORE)
    )
    magnitude = when(dominant_count == neutrals, BALANCED_SCORE).otherwise(percentage)
    return F.round(signum(positives - negatives) * magnitude, 2)


def tone(value: Column) -> Column:
    """Label a score 'positive', 'negative' or 'neutral' based on its sign."""
    return when(value > 0, "positive").when(value < 0, "negative").otherwise("neutral")


def cents(column: str = "score") -> Column:
    """Convert a column of two-decimal scores to integer hundredths."""
    return rint(col(column) * 100).cast("long")


def mean_cents(total: Column, count: Column) -> Column:
    """Return ``total / count`` as an integer, rounding half away from zero, or null if the count is 0."""
    rounding_offset = when(total < 0, -count).otherwise(count)
    return call_function(
        "div", total * 2 + rounding_offset, when(count != 0, count * 2)
    )


def mean_from_cents(total_cents: Column, count: Column) -> Column:
    """Return the exact two-decimal mean of ``count`` scores that sum to ``total_cents``."""
    return mean_cents(total_cents, count) / 100


def mean_score(column: str = "score", where: Column | None = None) -> Column:
    """Aggregate non-null scores into an exact two-decimal mean, optionally filtered by ``where``."""
    score_cents = cents(column) if where is None else when(where, cents(column))
    return mean_from_cents(F.sum(score_cents), F.count(score_cents))
