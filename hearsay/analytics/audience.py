"""Audience metrics per campaign. Rows are pre-aggregated by author to avoid skew from high-volume accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    max_by,
    posexplode,
    signum,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from hearsay.functions.scores import cents, mean_cents, mean_from_cents, mean_score
from hearsay.plans.groups import sum_by_key, top_n_per_group
from hearsay.plans.scratch import materialize


def weighted_reputation(scores: DataFrame) -> DataFrame:
    """Compute each campaign's mean score: unweighted, excluding reposts, averaged by author, and follower-weighted."""
    is_original = col("repost_of_id").isNull()
    follower_weight = when(col("followers") > 0, col("followers").cast("decimal(19,0)"))
    author_stats = scores.groupBy("campaign_id", "author_id").agg(
        count("*").alias("n"),
        F.sum(cents()).alias("cents"),
        count_if(is_original).alias("originals"),
        F.sum(when(is_original, cents())).alias("original_cents"),
        F.sum(follower_weight).alias("reach"),
        F.sum(follower_weight * cents()).alias("reach_cents"),
    )
    has_author = col("author_id").isNotNull()
    author_mean = when(has_author, mean_cents(col("cents"), col("n")))
    return author_stats.groupBy("campaign_id").agg(
        F.sum("n").alias("posts"),
        count("author_id").alias("authors"),
        mean_from_cents(F.sum("cents"), F.sum("n")).alias("plain"),
        mean_from_cents(F.sum("original_cents"), F.sum("originals")).alias(
            "originals_only"
        ),
        mean_from_cents(F.sum(author_mean), count(author_mean)).alias("per_author"),
        mean_from_cents(F.sum("reach_cents"), F.sum("reach")).alias("by_followers"),
        (F.max(when(has_author, col("n")).otherwise(0)) / F.sum("n")).alias(
            "top_author_share"
        ),
    )


def critics_and_advocates(scores: DataFrame, top: int = 10) -> DataFrame:
    """Return each campaign's top advocates and critics, ranked by net positive or net negative post count."""
    recency_key = when(col("followers").isNotNull(), struct("ts", "post_id"))
    author_stats = (
        scores.filter(col("author_id").isNotNull())
        .groupBy("campaign_id", "author_id")
        .agg(
            count("*").alias("posts"),
            F.sum(signum("score").cast("long")).alias("balance"),
            mean_score().alias("reputation"),
            max_by("followers", recency_key).alias("followers"),
        )
    )
    balance = col("balance")
    labelled = author_stats.filter(balance != 0).withColumn(
        "side", when(balance > 0, "advocate").otherwise("critic")
    )
    ranked = top_n_per_group(
        labelled, ["campaign_id", "side"], [F.abs(balance).desc(), "author_id"], top
    )
    return ranked.select(
        "campaign_id",
        "side",
        "place",
        "author_id",
        "posts",
        "balance",
        "reputation",
        "followers",
    )


def campaign_overlap(tracked_posts: DataFrame) -> DataFrame:
    """Count shared posts and authors per campaign pair. Expects one row per tracked post with its ``campaign_ids``.

    Posts and authors are first counted per distinct set of campaigns. Only those sets are exploded into
    campaign pairs, which avoids a self-join on posts or authors.
    """
    activity = materialize(
        tracked_posts.groupBy("author_id", "campaign_ids").agg(
            count("*").alias("posts")
        )
    )
    author_sets = (
        activity.filter(col("author_id").isNotNull())
        .select("author_id", explode("campaign_ids").alias("campaign_id"))
        .groupBy("author_id")
        .agg(sort_array(collect_set("campaign_id")).alias("campaign_ids"))
        .select("campaign_ids", lit(0).alias("posts"), lit(1).alias("authors"))
    )
    post_sets = activity.select("campaign_ids", "posts", lit(0).alias("authors"))
    set_counts = materialize(
        sum_by_key(post_sets.unionByName(author_sets), ["campaign_ids"])
    )

    exploded = set_counts.select(
        "*", posexplode("campaign_ids").alias("position", "campaign_a")
    )
    author_counts = exploded.groupBy("campaign_a").agg(
        F.sum("authors").alias("authors_a")
    )
    remaining_ids = F.slice("campaign_ids", col("position") + 2, size("campaign_ids"))
    pair_counts = (
        exploded.withColumn("campaign_b", explode(remaining_ids))
        .groupBy("campaign_a", "campaign_b")
        .agg(
            F.sum("posts").alias("shared_posts"),
            F.sum("authors").alias("shared_authors"),
        )
    )
    union_size = col("authors_a") + col("authors_b") - col("shared_authors")
    jaccard = coalesce(try_divide("shared_authors", union_size), lit(0.0)).alias(
        "author_overlap"
    )
    return (
        pair_counts.join(author_counts, "campaign_a")
        .join(author_counts.toDF("campaign_b", "authors_b"), "campaign_b")
        .select("campaign_a", "campaign_b", "shared_posts", "shared_authors", jaccard)
    )
