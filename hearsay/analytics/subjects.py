"""Topic analytics: neutral words, trending words, hashtags and opinion targets."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    get,
    lag,
    posexplode,
    when,
)

from hearsay.functions import text, times
from hearsay.functions.scores import cents, mean_from_cents, mean_score
from hearsay.operators.campaigns import Campaigns, explode_campaigns
from hearsay.operators.lexicon import (
    NEUTRAL,
    OPINION_CLASSES,
    POLARITIES,
    STOP,
    Lexicon,
)
from hearsay.operators.reports import ROW_TOTALS, SIDES, entries
from hearsay.operators.scoring import distinct_posts, score_tracked_with_duplicates
from hearsay.plans.groups import top_n_per_group
from hearsay.plans.joins import lookup_join
from hearsay.plans.scratch import materialize
from hearsay.plans.shaping import with_column_evaluated_once


def subject_words(scores: DataFrame, min_posts: int = 5) -> DataFrame:
    """Compute the reputation of posts with and without each neutral word, per campaign."""
    with_distinct_words = scores.withColumn(
        "neutral_words", array_distinct("neutral_words")
    )
    occurrences = entries(with_distinct_words, ["campaign_id", "score"], ["neutral"])
    counts = occurrences.groupBy("campaign_id", "polarity", "word").agg(
        count("*").alias("posts"),
        count_if(col("score") > 0).alias("positive_posts"),
        count_if(col("score") < 0).alias("negative_posts"),
        F.sum(cents()).alias("cents"),
    )
    counts = materialize(counts.filter(col("posts") >= min_posts))
    is_total = col("polarity") == ROW_TOTALS
    totals = counts.filter(is_total).selectExpr(
        "campaign_id", "posts as all_posts", "cents as all_cents"
    )
    return lookup_join(counts.filter(~is_total), totals, ["campaign_id"]).select(
        "campaign_id",
        "word",
        "posts",
        "positive_posts",
        "negative_posts",
        mean_from_cents(col("cents"), col("posts")).alias("reputation"),
        mean_from_cents(
            col("all_cents") - col("cents"), col("all_posts") - col("posts")
        ).alias("reputation_without"),
    )


def trending_words(scores: DataFrame, top: int = 5) -> DataFrame:
    """Return the top words of each polarity by day-over-day count increase, excluding each campaign's first day."""
    occurrences = entries(
        scores, ["campaign_id", times.utc_day().alias("day")], list(POLARITIES)
    )
    counts = occurrences.groupBy("campaign_id", "polarity", "word", "day").agg(
        count("*").alias("n")
    )
    day_window = Window.partitionBy("campaign_id", "polarity", "word").orderBy("day")
    prev_count = when(
        datediff("day", lag("day").over(day_window)) == 1, lag("n").over(day_window)
    ).otherwise(0)
    increase = col("n") - col("n_before")
    is_total = col("polarity") == ROW_TOTALS
    trending = counts.withColumn("n_before", prev_count).filter(
        (increase > 0) | is_total
    )
    return (
        top_n_per_group(
            trending,
            ["campaign_id", "day", "polarity"],
            [increase.desc(), "n_before", "word"],
            top,
        )
        .withColumn("first_day", F.min("day").over(Window.partitionBy("campaign_id")))
        .filter(~is_total & (col("day") > col("first_day")))
        .select("campaign_id", "day", "polarity", "place", "word", "n", "n_before")
    )


def hashtag_reputation(
    posts: DataFrame, campaigns: Campaigns, lexicon: Lexicon
) -> DataFrame:
    """Compute the post count, distinct authors, first-seen timestamp and reputation per campaign and hashtag."""
    scored = score_tracked_with_duplicates(
        posts.filter(col("text").contains("#")), campaigns, lexicon
    )
    tagged = distinct_posts(
        scored.withColumn("hashtags", text.hashtags(text.clean(col("text"))))
    )
    return (
        explode_campaigns(tagged)
        .withColumn("hashtag", explode("hashtags"))
        .groupBy("campaign_id", "hashtag")
        .agg(
            count("*").alias("posts"),
            count_distinct("author_id").alias("authors"),
            F.min("ts").alias("first_ts"),
            mean_score().alias("reputation"),
        )
    )


def opinion_pairs(
    posts: DataFrame,
    campaigns: Campaigns,
    lexicon: Lexicon,
    max_distance: int = 3,
    min_posts: int = 2,
) -> DataFrame:
    """Pair each opinion word with the nearest neutral word within ``max_distance`` tokens. The later word wins ties.

    Stop words and empty tokens do not count towards the distance.
    """
    content_tokens = F.filter(
        arrays_zip("tokens", "classes"),
        lambda word: (word.tokens != "") & (word.classes != STOP),
    )
    classified = with_column_evaluated_once(
        lexicon.classify(campaigns.follow(posts)), "kept", content_tokens
    )

    def get_neutral_token(offset: int) -> Column:
        neighbour = get("kept", col("position") + offset)
        return when(neighbour.classes == NEUTRAL, neighbour.tokens)

    subject = coalesce(
        *(
            get_neutral_token(sign * distance)
            for distance in range(1, max_distance + 1)
            for sign in (1, -1)
        )
    )
    polarities = array(
        *(
            when(col("word.classes").isin(*POLARITIES[polarity]), polarity)
            for polarity in SIDES
        )
    )
    pair_cols = ["polarity", "opinion", "subject"]
    per_post = (
        classified.select(
            "post_id",
            "campaign_ids",
            "kept",
            posexplode("kept").alias("position", "word"),
        )
        .filter(col("word.classes").isin(*OPINION_CLASSES))
        .withColumns({"opinion": col("word.tokens"), "subject": subject})
        .withColumn("polarity", explode(polarities))
        .dropna(subset=pair_cols)
        .groupBy("post_id", "campaign_ids", *pair_cols)
        .agg(count_distinct("position").alias("n"))
    )
    totals = (
        explode_campaigns(per_post)
        .groupBy("campaign_id", *pair_cols)
        .agg(F.sum("n").alias("n"), count("*").alias("posts"))
    )
    return totals.filter(col("posts") >= min_posts)
