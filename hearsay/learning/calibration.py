"""Calibrate uncapped word-list scores to the probability of a positive or negative human rating."""

from functools import partial, reduce

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    first,
    last,
    when,
)

from hearsay.operators.reports import SIDES
from hearsay.plans.joins import lookup_join
from hearsay.plans.scratch import materialize, materialize_with_metrics
from hearsay.plans.shaping import run_concurrently, create_empty_df

CALIBRATION_SCHEMA = (
    "lang string, score double, posts long, p_positive double, p_negative double"
)


def fit_calibration(labelled: DataFrame) -> DataFrame:
    """Fit isotonic ``p_positive`` (increasing) and ``p_negative`` (decreasing) per language at each observed score.

    Posts are first aggregated to one weighted point per distinct score, which gives the same fit.
    """
    label_rates = (
        avg((col("label") == polarity).cast("double")).alias(polarity)
        for polarity in SIDES
    )
    points = labelled.groupBy("lang", "score").agg(
        count("*").alias("posts"), *label_rates
    )
    points, metrics = materialize_with_metrics(points, languages=collect_set("lang"))
    spark = labelled.sparkSession
    fitted_dfs = run_concurrently(
        spark,
        *(
            partial(_fit_isotonic, points.filter(col("lang") == lang))
            for lang in metrics["languages"]
        ),
    )
    return (
        reduce(DataFrame.unionByName, fitted_dfs)
        if fitted_dfs
        else create_empty_df(spark, CALIBRATION_SCHEMA)
    )


def apply_calibration(scored: DataFrame, calibration: DataFrame) -> DataFrame:
    """Add both probabilities from the nearest fitted score at or below each post's, falling back to the lowest."""
    probability_cols = [f"p_{polarity}" for polarity in SIDES]
    score_grid = (
        scored.select("lang", "score")
        .distinct()
        .join(calibration.drop("posts"), ["lang", "score"], "full")
    )
    running_window = Window.partitionBy("lang").orderBy("score")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    filled_cols = {
        name: coalesce(
            last(name, True).over(running_window), first(name, True).over(full_window)
        )
        for name in probability_cols
    }
    return lookup_join(
        scored,
        materialize(score_grid.withColumns(filled_cols)),
        ["lang", "score"],
        "left",
    )


def expected_ratings(scores: DataFrame, calibration: DataFrame) -> DataFrame:
    """Return the expected shares of positive and negative human ratings among each campaign's scored posts."""
    histogram = materialize(
        scores.groupBy("campaign_id", "lang", "score").agg(count("*").alias("n"))
    )

    def expected_share(polarity: str) -> Column:
        probability = col(f"p_{polarity}")
        return (
            F.sum(col("n") * probability)
            / F.sum(when(probability.isNotNull(), col("n")))
        ).alias(f"{polarity}_share")

    by_campaign = apply_calibration(histogram, calibration).groupBy("campaign_id")
    return by_campaign.agg(F.sum("n").alias("posts"), *map(expected_share, SIDES))


def _fit_isotonic(points: DataFrame) -> DataFrame:
    fitted = points
    for polarity in SIDES:
        regression = IsotonicRegression(
            featuresCol="score", labelCol=polarity, weightCol="posts"
        )
        model = (
            regression.setIsotonic(polarity == "positive")
            .setPredictionCol(f"p_{polarity}")
            .fit(points)
        )
        fitted = model.transform(fitted)
    return fitted.drop(*SIDES)
