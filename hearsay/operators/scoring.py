"""Transform raw posts into scored rows.

Posts are matched and scored map-side, then deduplicated. The single shuffle therefore carries only tracked
posts, and only the columns that are used downstream.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from hearsay.operators.campaigns import Campaigns, explode_campaigns
from hearsay.operators.languages import is_scorable, filter_scorable
from hearsay.operators.lexicon import Lexicon
from hearsay.plans.joins import lookup_join
from hearsay.plans.shaping import run_concurrently


def validate_word_lists(campaigns: Campaigns, lexicon: Lexicon) -> None:
    """Load the campaigns and lexicon, and raise ``MissingWordList`` if a campaign's language lacks a word list."""
    steps = (
        lambda: lexicon.require(campaigns.languages),
        lambda: campaigns.index,
        lambda: lexicon.index,
    )
    run_concurrently(lexicon.entries.sparkSession, *steps)


def distinct_posts(posts_df: DataFrame) -> DataFrame:
    """Deduplicate posts, assuming that rows with the same ``post_id`` are duplicates."""
    # Adding the short string columns to the keys lets Spark use a hash aggregate instead of a sort aggregate,
    # unless another string or array column is retained.
    short_columns = [
        name for name in ("lang", "campaign_ids") if name in posts_df.columns
    ]
    return posts_df.dropDuplicates(["post_id", *short_columns])


def score_posts(posts_df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return deduplicated posts in supported languages, with their word lists, list sizes and score."""
    return distinct_posts(lexicon.score(filter_scorable(posts_df)))


def score_selected_posts(
    posts_df: DataFrame, selected_df: DataFrame, lexicon: Lexicon
) -> DataFrame:
    """Apply ``score_posts`` to the posts in ``selected_df`` (unique on ``post_id``) and include its columns."""
    return score_posts(
        lookup_join(filter_scorable(posts_df), selected_df, ["post_id"]), lexicon
    )


def score_posts_or_null(posts_df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return deduplicated posts with a ``score``, which is null for missing text or an unsupported language."""
    scored_df = lexicon.score(posts_df).select(
        *posts_df.columns, when(is_scorable(), col("score")).alias("score")
    )
    return distinct_posts(scored_df)


def campaign_posts(posts_df: DataFrame, campaigns: Campaigns) -> DataFrame:
    """Return one row per campaign and tracked post."""
    return explode_campaigns(distinct_posts(campaigns.follow(posts_df)))


def score_tracked_with_duplicates(
    posts_df: DataFrame, campaigns: Campaigns, lexicon: Lexicon
) -> DataFrame:
    """Score tracked posts and add their matching ``campaign_ids``, without deduplicating."""
    run_concurrently(
        posts_df.sparkSession, lambda: campaigns.index, lambda: lexicon.index
    )
    return lexicon.score(campaigns.follow(posts_df))


def score_tracked_posts(
    posts_df: DataFrame, campaigns: Campaigns, lexicon: Lexicon
) -> DataFrame:
    """Score and deduplicate tracked posts, adding their matching ``campaign_ids``."""
    return distinct_posts(score_tracked_with_duplicates(posts_df, campaigns, lexicon))


def campaign_scores(
    posts_df: DataFrame, campaigns: Campaigns, lexicon: Lexicon
) -> DataFrame:
    """Return one scored row per campaign and tracked post. Each post is scored once for all its campaigns."""
    return explode_campaigns(score_tracked_posts(posts_df, campaigns, lexicon))
