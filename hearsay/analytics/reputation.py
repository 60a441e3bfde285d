"""Reputation over time and across campaigns. ``scores`` holds one scored row per campaign and post.

Rows are always aggregated first, so window functions run over days, hours or distinct scores, never over posts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    greatest,
    grouping,
    lag,
    lead,
    least,
    lit,
    rank,
    sequence,
    timestamp_micros,
    when,
)

from hearsay.functions import times
from hearsay.functions.scores import cents, mean_cents, mean_from_cents, tone
from hearsay.operators import reports
from hearsay.operators.campaigns import Campaigns, explode_campaigns
from hearsay.operators.lexicon import Lexicon
from hearsay.operators.scoring import distinct_posts, score_tracked_with_duplicates
from hearsay.plans.groups import top_n_per_group

GRAINS = [
    ("campaign_id", "lang", "day"),
    ("campaign_id", "lang"),
    ("campaign_id",),
    ("lang",),
    (),
]
PERCENTILES = {"p10": 10, "median": 50, "p90": 90}
SCORE_CLIP_LIMIT = 100


def daily(scores: DataFrame) -> DataFrame:
    """Compute each campaign's daily and rolling 7-day reputation and day-over-day change, filling date gaps."""
    day_window = Window.partitionBy("campaign_id").orderBy("day")
    week_window = day_window.rowsBetween(-6, 0)
    daily_totals = scores.groupBy("campaign_id", times.utc_day().alias("day")).agg(
        count("*").alias("posts"), F.sum(cents()).alias("cents")
    )
    days_to_next = coalesce(datediff(lead("day").over(day_window), "day"), lit(1))
    is_active = (col("offset") == 0).cast("long")
    gap_filled = (
        daily_totals.withColumn("days_to_next", days_to_next)
        .withColumn("offset", explode(sequence(lit(0), col("days_to_next") - 1)))
        .withColumn("day", date_add("day", "offset"))
        .withColumns(
            {"posts": col("posts") * is_active, "cents": col("cents") * is_active}
        )
    )
    mean = mean_cents(col("cents"), col("posts"))
    return gap_filled.select(
        "campaign_id",
        "day",
        "posts",
        (mean / 100).alias("reputation"),
        F.sum("posts").over(week_window).alias("week_posts"),
        mean_from_cents(
            F.sum("cents").over(week_window), F.sum("posts").over(week_window)
        ).alias("week_reputation"),
        ((mean - lag(mean).over(day_window)) / 100).alias("change"),
    )


def rollup(scores: DataFrame) -> DataFrame:
    """Aggregate counts and reputation at each of the ``GRAINS``. ``scored`` counts rows, ``posts`` distinct posts."""
    keys = GRAINS[0]
    post_count = when(grouping("campaign_id") == 0, F.sum("scored")).otherwise(
        F.sum("firsts")
    )
    grouped = _aggregate_by_campaign_lang_day(scores).groupingSets(GRAINS, *keys)
    totals = grouped.agg(
        F.sum("scored").alias("scored"),
        post_count.alias("posts"),
        *(F.sum(name).alias(name) for name in ("positive", "negative", "zero")),
        mean_from_cents(F.sum("cents"), F.sum("scored")).alias("reputation"),
    )
    grain_label = concat_ws(
        "_", *(when(col(key).isNotNull(), key.removesuffix("_id")) for key in keys)
    )
    return totals.select(
        when(grain_label != "", grain_label).otherwise("all").alias("grain"), "*"
    )


def share_of_voice(scores: DataFrame) -> DataFrame:
    """Compute each campaign's share of tracked posts, net sentiment and rank by volume, per language and day."""
    lang_day_window = Window.partitionBy("lang", "day")
    return _aggregate_by_campaign_lang_day(scores).select(
        "lang",
        "day",
        "campaign_id",
        col("scored").alias("posts"),
        (col("scored") / F.sum("firsts").over(lang_day_window)).alias("share"),
        ((col("positive") - col("negative")) / col("scored")).alias("net_sentiment"),
        rank().over(lang_day_window.orderBy(desc("scored"))).alias("place"),
    )


def distribution(scores: DataFrame) -> DataFrame:
    """Compute each campaign's exact percentiles, and its mean with and without clipping scores to [-100, 100]."""
    campaign_window = Window.partitionBy("campaign_id")
    histogram = scores.groupBy("campaign_id", "score").agg(count("*").alias("n"))
    score, n = col("score"), col("n")
    histogram = histogram.withColumns(
        {
            "at_or_below": F.sum(n).over(campaign_window.orderBy("score")),
            "total": F.sum(n).over(campaign_window),
            "capped": greatest(
                least(score, lit(SCORE_CLIP_LIMIT)), lit(-SCORE_CLIP_LIMIT)
            ),
        }
    )
    return histogram.groupBy("campaign_id").agg(
        F.sum(n).alias("posts"),
        F.min(score).alias("lowest"),
        *(
            F.min(
                when(col("at_or_below") * 100 >= col("total") * percent, score)
            ).alias(name)
            for name, percent in PERCENTILES.items()
        ),
        F.max(score).alias("highest"),
        F.sum(when(F.abs(score) > SCORE_CLIP_LIMIT, n).otherwise(0)).alias(
            "beyond_100"
        ),
        mean_from_cents(F.sum(cents() * n), F.sum(n)).alias("reputation"),
        mean_from_cents(F.sum(cents("capped") * n), F.sum(n)).alias(
            "capped_reputation"
        ),
    )


def extreme_posts(
    posts: DataFrame, campaigns: Campaigns, lexicon: Lexicon, top: int = 5
) -> DataFrame:
    """Return the most positive and negative posts per campaign and day, excluding reposts. Earlier posts win ties."""
    originals = score_tracked_with_duplicates(
        posts.filter(col("repost_of_id").isNull()), campaigns, lexicon
    )
    nonzero_scores = explode_campaigns(
        distinct_posts(originals.filter(col("score") != 0))
    )
    labelled = nonzero_scores.withColumns(
        {"day": times.utc_day(), "side": tone(col("score"))}
    )
    ranked = top_n_per_group(
        labelled,
        ["campaign_id", "day", "side"],
        [F.abs("score").desc(), "ts", "post_id"],
        top,
    )
    return ranked.select(
        "campaign_id", "day", "side", "place", "post_id", "author_id", "score", "text"
    )


def drop_alerts(
    scores: DataFrame,
    min_drop: float = 10,
    min_posts: int = 5,
    baseline_hours: int = 24,
) -> DataFrame:
    """Find hours with reputation at least ``min_drop`` below the trailing baseline, and their top negative word."""
    keys = ["campaign_id", "hour"]
    counts = reports.tally(
        scores.withColumn("hour", times.period_number("ts", times.HOUR)),
        keys,
        ["negative"],
    )
    hourly = (
        reports.get_top_counts(counts, keys, top=1)
        .groupBy(*keys)
        .agg(
            reports.row_totals_value("n").alias("posts"),
            reports.row_totals_value("cents").alias("cents"),
            F.max(when(col("polarity") == "negative", col("word"))).alias(
                "top_negative_word"
            ),
        )
    )
    baseline_window = (
        Window.partitionBy("campaign_id")
        .orderBy("hour")
        .rangeBetween(-baseline_hours, -1)
    )
    with_baseline = hourly.withColumns(
        {
            "mean": mean_cents(col("cents"), col("posts")),
            "baseline_posts": F.sum("posts").over(baseline_window),
            "baseline_mean": mean_cents(
                F.sum("cents").over(baseline_window),
                F.sum("posts").over(baseline_window),
            ),
        }
    )
    has_dropped = col("baseline_mean") - col("mean") >= round(min_drop * 100)
    return with_baseline.filter(
        has_dropped & (least("posts", "baseline_posts") >= min_posts)
    ).select(
        "campaign_id",
        timestamp_micros(col("hour") * times.HOUR).alias("hour_start"),
        "posts",
        (col("mean") / 100).alias("reputation"),
        "baseline_posts",
        (col("baseline_mean") / 100).alias("baseline"),
        "top_negative_word",
    )


def document_reports(
    documents: DataFrame, lexicon: Lexicon, languages: Sequence[str]
) -> DataFrame:
    """Score whole documents ``(doc_id, lang, text)`` as if they were posts, and report per language."""
    filtered = documents.filter(col("text").isNotNull() & col("lang").isin(*languages))
    scored = (
        lexicon.require(languages)
        .score(filtered, "doc_id")
        .withColumn("ts", lit(None).cast("timestamp"))
    )
    return (
        reports.report(scored, ["lang"])
        .withColumnRenamed("posts", "documents")
        .drop("start_date", "stop_date")
    )


def _aggregate_by_campaign_lang_day(scores: DataFrame) -> DataFrame:
    """Compute additive measures for rollups. Summing ``firsts`` over all campaigns gives the distinct post count."""
    return scores.groupBy("campaign_id", "lang", times.utc_day().alias("day")).agg(
        count("*").alias("scored"),
        count_if("is_first").alias("firsts"),
        count_if(col("score") > 0).alias("positive"),
        count_if(col("score") < 0).alias("negative"),
        count_if(col("score") == 0).alias("zero"),
        F.sum(cents()).alias("cents"),
    )
