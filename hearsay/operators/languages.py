"""Languages supported for scoring."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

LANGUAGES = ("en", "fr", "es", "pt")
DEFAULT_LANGUAGE = "en"


def resolve_language(requested: Column) -> Column:
    """Return a campaign's requested language if it exactly matches a supported code, otherwise English."""
    return when(requested.isin(*LANGUAGES), requested).otherwise(DEFAULT_LANGUAGE)


def is_scorable() -> Column:
    """Check that a post has non-null text and an exact supported language code. Posts never fall back to English."""
    return col("text").isNotNull() & col("lang").isin(*LANGUAGES)


def filter_scorable(posts: DataFrame) -> DataFrame:
    """Return the posts that can be scored."""
    return posts.filter(is_scorable())
