"""Query entry points that run each analysis on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from hearsay.analytics import (
    audience,
    conversations,
    estimates,
    keywords,
    quality,
    reputation,
    subjects,
)
from hearsay.dataset import Dataset
from hearsay.operators.scoring import distinct_posts, score_posts_or_null
from hearsay.plans.scratch import create_scratch_folder
from hearsay.plans.shaping import repartition_small_scan


def daily_reputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and rolling 7-day reputation per campaign from stored history and new posts."""
    return reputation.daily(Dataset(spark, data_dir).all_scores)


def reputation_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reputation by campaign, language and day, with subtotals."""
    return reputation.rollup(Dataset(spark, data_dir).campaign_scores)


def share_of_voice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare campaigns by share of voice and net sentiment per language and day."""
    return reputation.share_of_voice(Dataset(spark, data_dir).campaign_scores)


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each campaign's score distribution and the effect of scores outside [-100, 100] on its mean."""
    return reputation.distribution(Dataset(spark, data_dir).campaign_scores)


def extreme_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most positive and five most negative posts per campaign and day."""
    data = Dataset(spark, data_dir)
    return reputation.extreme_posts(data.posts, data.campaigns, data.lexicon)


def reputation_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours in which a campaign's reputation was at least ten points below its trailing 24-hour baseline."""
    return reputation.drop_alerts(Dataset(spark, data_dir).campaign_scores)


def language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each campaign's keyword matches by language."""
    data = Dataset(spark, data_dir)
    return keywords.language_mix(data.posts, data.campaigns)


def keyword_reputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute post counts and reputation per campaign and keyword."""
    data = Dataset(spark, data_dir)
    return keywords.term_reputation(data.posts, data.campaigns, data.lexicon)


def keyword_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to ten additional keywords per campaign and language."""
    data = Dataset(spark, data_dir)
    return keywords.suggest_keywords(data.posts, data.campaigns, data.lexicon)


def weighted_reputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how reposts, high-volume accounts and follower counts affect each campaign's reputation."""
    return audience.weighted_reputation(Dataset(spark, data_dir).campaign_scores)


def critics_and_advocates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's top ten critics and top ten advocates."""
    return audience.critics_and_advocates(Dataset(spark, data_dir).campaign_scores)


def campaign_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find campaign pairs that share posts or authors."""
    data = Dataset(spark, data_dir)
    return audience.campaign_overlap(distinct_posts(data.campaigns.follow(data.posts)))


def subject_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sentiment associated with each subject word in each campaign's stored history."""
    return subjects.subject_words(Dataset(spark, data_dir).history)


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words with the largest day-over-day count increase in each campaign's stored history."""
    return subjects.trending_words(Dataset(spark, data_dir).history)


def hashtag_reputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute post counts, author counts and reputation per campaign and hashtag."""
    data = Dataset(spark, data_dir)
    return subjects.hashtag_reputation(data.posts, data.campaigns, data.lexicon)


def opinion_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pairs of opinion words and their subjects per campaign."""
    data = Dataset(spark, data_dir)
    return subjects.opinion_pairs(data.posts, data.campaigns, data.lexicon)


def repost_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repost reach and timing for each post with a non-zero score."""
    data = Dataset(spark, data_dir)
    return conversations.repost_spread(data.posts, data.lexicon)


def thread_reputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each thread's root post score and mean reply score."""
    return conversations.thread_reputation(_load_scored_posts(spark, data_dir))


def author_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's PageRank in the reply and repost graph."""
    return conversations.author_influence(_load_scored_posts(spark, data_dir))


def author_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of authors connected by mutual replies."""
    return conversations.author_circles(_load_scored_posts(spark, data_dir))


def approx_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct authors per campaign."""
    sketches = estimates.AudienceSketches(
        spark, create_scratch_folder(spark, "audience")
    )
    sketches.write(Dataset(spark, data_dir).campaign_posts)
    return sketches.daily()


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent neutral words in each campaign's stored history, for a word cloud."""
    return estimates.find_frequent_words(Dataset(spark, data_dir).history)


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of non-zero scores across the whole feed, per language and day."""
    return estimates.score_quantiles(Dataset(spark, data_dir).scored_posts)


def sampled_reputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each campaign's reputation and margin of error from a sample of up to 1,000 posts."""
    data = Dataset(spark, data_dir)
    return estimates.sampled_reputation(
        data.posts, data.campaigns, data.lexicon, create_scratch_folder(spark, "sample")
    )


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw feed lines by hour and kind."""
    return quality.feed_health(
        repartition_small_scan(Dataset(spark, data_dir).table("feed_lines"), "line_id")
    )


def key_collision_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scored posts overwritten by millisecond row key collisions, per campaign."""
    return quality.key_collision_loss(Dataset(spark, data_dir).store_writes)


def _load_scored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    data = Dataset(spark, data_dir)
    return score_posts_or_null(data.posts, data.lexicon)
