"""Queries over a data directory for each pipeline step, from raw posts to reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, count, explode

from hearsay.dataset import Dataset
from hearsay.functions import text, times
from hearsay.functions.scores import mean_score
from hearsay.operators import history, reports, windows
from hearsay.operators.languages import resolve_language
from hearsay.operators.lexicon import NEUTRAL, OPINION_CLASSES, tokens_of
from hearsay.operators.scoring import distinct_posts
from hearsay.sources.schemas import WORD_COLUMNS


def post_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all posts, deduplicating those replayed by the feed."""
    return distinct_posts(Dataset(spark, data_dir).posts).select(
        "post_id", "ts", "lang", "text"
    )


def lexicon_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lexicon entries for each requested language code. Unsupported codes fall back to English."""
    dataset = Dataset(spark, data_dir)
    requested = col("lang").alias("requested")
    languages = (
        dataset.table("campaigns")
        .select(requested, resolve_language(col("lang")).alias("lang"))
        .distinct()
    )
    return languages.join(dataset.table("lexicon").distinct(), "lang").select(
        "requested", "lang", "kind", "word"
    )


def language_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct posts with non-null text in a language used by at least one campaign."""
    dataset = Dataset(spark, data_dir)
    filtered_posts = dataset.posts.filter(
        col("lang").isin(dataset.campaigns.languages) & col("text").isNotNull()
    )
    return distinct_posts(filtered_posts).select("post_id", "ts", "lang", "text")


def keyword_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct ``(campaign_id, post_id)`` keyword matches, regardless of language."""
    dataset = Dataset(spark, data_dir)
    matched = dataset.campaigns.match(dataset.posts, any_language=True)
    pairs = matched.select(
        explode(array_distinct("matches.campaign_id")).alias("campaign_id"), "post_id"
    )
    return pairs.distinct()


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each text and remove line feeds, URLs and emoji with high code points."""
    posts = Dataset(spark, data_dir).posts.filter(col("text").isNotNull())
    return (
        posts.select("post_id", "text")
        .distinct()
        .select("post_id", text.clean(col("text")).alias("cleaned"))
    )


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each cleaned text into tokens."""
    return clean_text(spark, data_dir).select(
        "post_id", text.tokens(col("cleaned")).alias("tokens")
    )


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's tokens, excluding the stop words for its language."""
    filtered_tokens = tokens_of(NEUTRAL, *OPINION_CLASSES).alias("tokens")
    return Dataset(spark, data_dir).scored_posts.select(
        "post_id", "lang", filtered_tokens
    )


def positive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words in each post that are on the positive list."""
    return classify_words(spark, data_dir).select("post_id", "lang", "positive_words")


def negative_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words in each post that are on the negative list."""
    return classify_words(spark, data_dir).select("post_id", "lang", "negative_words")


def neutral_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words in each post that are not on any list."""
    return classify_words(spark, data_dir).select("post_id", "lang", "neutral_words")


def classify_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's positive, negative and neutral words, preserving order and duplicates."""
    return Dataset(spark, data_dir).scored_posts.select(
        "post_id", "lang", *WORD_COLUMNS
    )


def post_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's score with its positive, negative and neutral word counts."""
    scored = Dataset(spark, data_dir).scored_posts
    return scored.select(
        "post_id", "lang", "positives", "negatives", "neutrals", "score"
    )


def time_stamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's timestamp in the three formats used by row keys, reports and previews."""
    posts = Dataset(spark, data_dir).posts.select("post_id", "ts").distinct()
    return posts.select(
        "post_id",
        times.millisecond_stamp("ts").alias("millisecond_stamp"),
        times.minute_stamp("ts").alias("minute_stamp"),
        times.second_stamp("ts").alias("second_stamp"),
    )


def flat_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize every campaign's scored posts as writes of string cells, without deduplicating by key."""
    return history.to_store_writes(Dataset(spark, data_dir).campaign_scores)


def latest_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest write for each key in the keyed store."""
    return history.current_writes(Dataset(spark, data_dir).store_writes)


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank every positive and negative word in the keyed store."""
    return reports.rank_words(_read_stored_cells(spark, data_dir))


def top_positive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent positive words in the keyed store."""
    return reports.get_top_words(_read_stored_cells(spark, data_dir), "positive")


def top_negative_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent negative words in the keyed store."""
    return reports.get_top_words(_read_stored_cells(spark, data_dir), "negative")


def reputation_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean of the valid scores in the keyed store."""
    return _read_stored_cells(spark, data_dir).agg(
        count("score").alias("posts"), mean_score().alias("evaluation")
    )


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest score timestamps in the keyed store, at minute precision."""
    return _read_stored_cells(spark, data_dir).agg(
        times.minute_stamp(F.min("ts")).alias("start_date"),
        times.minute_stamp(F.max("ts")).alias("stop_date"),
    )


def reputation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a single report across all campaigns, scoring posts from their text."""
    return reports.report(Dataset(spark, data_dir).campaign_scores)


def campaign_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one report per campaign from its stored history and newly scored posts."""
    dataset = Dataset(spark, data_dir)
    return reports.build_campaign_reports(
        dataset.all_scores, dataset.campaigns.launches
    )


def window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return post counts and arrival lag per campaign and 30-second arrival window."""
    return windows.count_arrivals(Dataset(spark, data_dir).campaign_posts)


def window_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five texts per campaign and 30-second window."""
    return windows.previews(Dataset(spark, data_dir).campaign_posts)


def preview_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the preview for each campaign and window as a display line."""
    return windows.build_preview_lines(window_preview(spark, data_dir))


def quiet_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of at least five minutes in each campaign's posts, with the feed's activity during each gap."""
    dataset = Dataset(spark, data_dir)
    return windows.find_inactivity_gaps(
        distinct_posts(dataset.campaigns.tag(dataset.posts))
    )


def _read_stored_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.parse_latest_cells(Dataset(spark, data_dir).store_writes)
