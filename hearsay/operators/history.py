"""Conversions between typed score rows and the string cells of the keyed store."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, isnull, when

from hearsay.functions import cells, times
from hearsay.plans.groups import latest_by_key
from hearsay.plans.shaping import with_column_evaluated_once
from hearsay.sources.schemas import WORD_COLUMNS


def to_store_writes(scores: DataFrame) -> DataFrame:
    """Serialize scored rows as writes of string cells. The post id serves as the write id to resolve key conflicts."""
    return scores.select(
        cells.row_key(col("campaign_id"), col("ts")).alias("row_key"),
        col("post_id").alias("write_id"),
        times.minute_stamp("ts").alias("date_stamp"),
        *(cells.serialize_words(col(name)).alias(name) for name in WORD_COLUMNS),
        cells.score_cell(col("score")).alias("score"),
    )


def current_writes(writes: DataFrame) -> DataFrame:
    """Return the write with the highest ``write_id`` per ``row_key``. It replaces the whole row, including nulls."""
    return latest_by_key(writes, ["row_key"], "write_id")


def validate_writes(writes: DataFrame) -> DataFrame:
    """Parse ``campaign_id`` and ``ts`` from each key and add a rejection ``reason``, which is null for valid writes."""
    key = col("row_key")
    reason = (
        when(col("ts").isNull(), "invalid key")
        .when(cells.parse_score(col("score")).isNull(), "invalid score")
        .when(greatest(*map(isnull, WORD_COLUMNS)), "missing word cell")
    )
    writes_with_ts = with_column_evaluated_once(writes, "ts", cells.key_time(key))
    return writes_with_ts.withColumns(
        {"campaign_id": cells.key_campaign(key), "reason": reason}
    )


def select_valid_rows(validated_writes: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the writes that passed validation as typed rows, including any ``extra_columns``."""
    return validated_writes.filter(col("reason").isNull()).select(
        "row_key",
        "campaign_id",
        "ts",
        *(cells.parse_words(col(name)).alias(name) for name in WORD_COLUMNS),
        cells.parse_score(col("score")).alias("score"),
        *extra_columns,
    )


def get_latest_typed_rows(writes: DataFrame) -> DataFrame:
    """Return the latest write per key as a typed row, dropping keys whose latest write is invalid."""
    return select_valid_rows(validate_writes(current_writes(writes)))


def parse_latest_cells(writes: DataFrame) -> DataFrame:
    """Parse the latest write per key. Malformed cells become null without affecting the rest of the row."""
    return current_writes(writes).select(
        times.parse_minute_stamp(col("date_stamp")).alias("ts"),
        *(cells.parse_words(col(name)).alias(name) for name in WORD_COLUMNS),
        cells.parse_score(col("score")).alias("score"),
    )
