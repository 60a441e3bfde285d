"""Serialization and parsing of the keyed store's row keys and text cells."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    left,
    length,
    lit,
    lower,
    md5,
    regexp_extract,
    regexp_replace,
    split,
    substring,
    when,
)

from hearsay.functions import times


def row_key(campaign_id: Column, ts: Column) -> Column:
    """Build a row key from the campaign ID and millisecond timestamp, with no separator."""
    return concat(campaign_id, times.millisecond_stamp(ts))


def key_campaign(key: Column) -> Column:
    """Extract the campaign ID prefix from a row key. Only valid when ``key_time`` is not null."""
    return left(key, length(key) - length(_extract_key_timestamp(key)))


def key_time(key: Column) -> Column:
    """Parse a row key's timestamp suffix. Return null unless the key is a campaign ID plus a valid timestamp."""
    return times.parse_millisecond_stamp(_extract_key_timestamp(key))


def serialize_words(words: Column) -> Column:
    """Join words into a comma-separated string. Commas are token delimiters, so no escaping is needed."""
    return array_join(words, ",")


def parse_words(cell: Column) -> Column:
    """Split a comma-separated cell into words, preserving empty strings. An empty cell yields an empty array."""
    return when(cell == "", array()).otherwise(split(cell, ","))


def score_cell(score: Column) -> Column:
    """Format a score in fixed-point notation with one decimal place, or two if needed: 0.0, 12.5, -33.33."""
    return regexp_replace(score.cast("decimal(18,2)").cast("string"), "0$", "")


def parse_score(cell: Column) -> Column:
    """Parse a score cell. Return null unless it has 1-6 integer digits and 1-2 decimal places."""
    return when(
        cell.rlike(r"\A-?\d{1,6}\.\d{1,2}\z"),
        cell.try_cast("decimal(8,2)").cast("double"),
    )


def folder_name(campaign_id: Column) -> Column:
    """Build a filesystem-safe campaign directory name. A hash suffix distinguishes IDs such as 'c1' and 'C1'."""
    slug = regexp_replace(lower(substring(campaign_id, 1, 40)), r"\W", "_")
    return concat(slug, lit("-"), substring(md5(campaign_id), 1, 16))


def _extract_key_timestamp(key: Column) -> Column:
    return regexp_extract(key, r"(?s).(20\d{14,15})\z", 1)
