"""Keyword performance metrics and keyword suggestions for each campaign."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    expr,
    inline_outer,
    lit,
    size,
)

from hearsay.functions.scores import mean_score
from hearsay.operators import reports
from hearsay.operators.campaigns import ALL_POSTS, Campaigns
from hearsay.operators.languages import filter_scorable
from hearsay.operators.lexicon import Lexicon
from hearsay.operators.scoring import distinct_posts, score_tracked_with_duplicates
from hearsay.plans.groups import top_n_per_group
from hearsay.plans.joins import lookup_join
from hearsay.plans.scratch import materialize

UNDETERMINED_LANGUAGE = "und"


def language_mix(posts: DataFrame, campaigns: Campaigns) -> DataFrame:
    """Count keyword-matched posts per campaign and language tag, and how many pass the campaign's language filter."""
    lang_tag = coalesce("lang", lit(UNDETERMINED_LANGUAGE)).alias("lang")
    matches = (
        campaigns.match(posts, any_language=True)
        .withColumn("term", explode_outer("matches"))
        .filter(col("term").isNotNull())
        .groupBy("term.campaign_id", "post_id", lang_tag)
        .agg(bool_or(col("term.lang") == col("lang")).alias("is_kept"))
    )
    counts = matches.groupBy("campaign_id", "lang").agg(
        count("*").alias("matched"), count_if("is_kept").alias("kept")
    )
    return counts.withColumn(
        "share",
        col("matched") / F.sum("matched").over(Window.partitionBy("campaign_id")),
    )


def term_reputation(
    posts: DataFrame, campaigns: Campaigns, lexicon: Lexicon
) -> DataFrame:
    """Compute the matched post count, exclusively matched post count and reputation per campaign and term."""
    term = array_join("words", " ").alias("term")
    is_term = col("term") != ALL_POSTS
    matches = score_tracked_with_duplicates(posts, campaigns, lexicon).select(
        "post_id", "score", inline_outer("matches")
    )
    matched_terms = (
        matches.select("campaign_id", "post_id", "score", term)
        .filter(is_term)
        .groupBy("campaign_id", "post_id", "score")
        .agg(collect_set("term").alias("terms"))
        .withColumn("term", explode("terms"))
    )
    all_terms = campaigns.terms.select("campaign_id", term).filter(is_term)
    return (
        matched_terms.unionByName(all_terms, allowMissingColumns=True)
        .groupBy("campaign_id", "term")
        .agg(
            count("post_id").alias("posts"),
            count_if(size("terms") == 1).alias("sole_posts"),
            mean_score().alias("reputation"),
        )
    )


def suggest_keywords(
    posts: DataFrame,
    campaigns: Campaigns,
    lexicon: Lexicon,
    top: int = 10,
    min_inside: int = 3,
) -> DataFrame:
    """Return the highest-lift words from ``compute_word_lift`` that also occur in posts outside the campaign."""
    tagged = lexicon.classify(campaigns.tag(filter_scorable(posts)))
    tagged = distinct_posts(
        tagged.withColumn("neutral_words", array_distinct("neutral_words"))
    )
    candidates = compute_word_lift(tagged, campaigns, min_inside).filter(
        col("outside") > 0
    )
    # Within a campaign, lift increases with this ratio. A scale of 25 distinguishes any two ratios of 12-digit counts.
    inside_ratio = col("inside").cast("decimal(13,0)") / (
        col("inside") + col("outside")
    ).cast("decimal(24,0)")
    ranked = top_n_per_group(
        candidates,
        ["campaign_id", "lang"],
        [inside_ratio.desc(), desc("inside"), "word"],
        top,
    )
    return ranked.select(
        "campaign_id", "lang", "place", "word", "inside", "outside", "lift"
    )


def compute_word_lift(
    tagged: DataFrame, campaigns: Campaigns, min_inside: int
) -> DataFrame:
    """Compute each non-keyword's ``lift``: its frequency in a campaign's posts relative to all posts in the language.

    ``tagged`` has one row per post, with its ``campaign_ids`` and distinct ``neutral_words``. ``inside`` and
    ``outside`` count the posts containing the word in and out of the campaign. Only lifts above 1 are returned.
    """
    campaign_or_background = explode(
        array_append("campaign_ids", lit(None).cast("string"))
    )
    occurrences = reports.entries(
        tagged.withColumn("campaign_id", campaign_or_background),
        ["campaign_id", "lang"],
        ["neutral"],
    )
    counts = occurrences.groupBy("campaign_id", "lang", "word").agg(
        count("*").alias("inside")
    )
    counts = materialize(counts.filter(col("inside") >= min_inside))

    is_background = col("campaign_id").isNull()
    is_total = col("word") == ""
    background = counts.filter(is_background).select(
        "lang", "word", col("inside").alias("anywhere")
    )
    post_totals = (
        counts.filter(~is_background & is_total)
        .join(background.filter(is_total), ["lang", "word"])
        .select(
            "campaign_id",
            "lang",
            col("inside").alias("own_posts"),
            col("anywhere").alias("all_posts"),
        )
    )
    keywords = campaigns.terms.select("campaign_id", explode("words").alias("word"))
    lift = (col("inside") / col("own_posts")) / (col("anywhere") / col("all_posts"))
    return (
        lookup_join(
            counts.filter(~is_background & ~is_total),
            post_totals,
            ["campaign_id", "lang"],
        )
        .join(keywords, ["campaign_id", "word"], "left_anti")
        .join(background, ["lang", "word"])
        .filter(
            _decimal_product("inside", "all_posts")
            > _decimal_product("anywhere", "own_posts")
        )
        .select(
            "campaign_id",
            "lang",
            "word",
            "inside",
            expr("anywhere - inside as outside"),
            lift.alias("lift"),
        )
    )


def _decimal_product(left: str, right: str) -> Column:
    return col(left).cast("decimal(18,0)") * col(right).cast("decimal(18,0)")
