"""Parse the raw feed: one JSON message per line, which may be a post, a notice or a malformed record."""

from collections import defaultdict
from functools import cache, reduce
from operator import getitem

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bitwise_not,
    col,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    shiftright,
    struct,
    timestamp_millis,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructField, StructType, VariantType

from hearsay.plans.groups import latest_by_key
from hearsay.plans.shaping import with_column_evaluated_once
from hearsay.sources import schemas
from hearsay.sources.table import Table

BLANK = "blank"
POST = "post"
DELETE = "delete"
LIMIT = "limit"
BROKEN = "broken"

# Message schema: maps each output column to its JSON path and required type.
MESSAGE_FIELDS = {
    "post_id": ("id", "bigint"),
    "text": ("text", "string"),
    "timestamp_ms": ("timestamp_ms", "string"),
    "lang": ("lang", "string"),
    "author_id": ("user.id", "bigint"),
    "followers": ("user.followers_count", "bigint"),
    "reply_to_id": ("in_reply_to_status_id", "bigint"),
    "repost_of_id": ("reposted_status.id", "bigint"),
    "withdrawn_id": ("delete.status.id", "bigint"),
    "withheld": ("limit.track", "bigint"),
}

# Feed IDs encode a millisecond timestamp above their lowest 22 bits, so each range covers about 19 hours of posts.
_ID_RANGE_BITS = 48

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add each line's ``kind``, the error ``reason`` if it is malformed, and the parsed post or notice columns.

    Missing or mistyped fields are null. Types are never coerced, so "12" is not read as 12, nor 12 as "12".
    """
    parsed = with_column_evaluated_once(
        lines,
        "wrapped",
        _parse_wrapped_message(*(path for path, _ in MESSAGE_FIELDS.values())),
    )
    parsed = with_column_evaluated_once(
        parsed, "is_read", _is_complete_json(col("wrapped"))
    )
    parsed = with_column_evaluated_once(
        parsed, "is_json", col("is_read") | _is_complete_json(_parse_wrapped_message())
    )
    parsed = with_column_evaluated_once(parsed, "fields", _extract_fields()).select(
        *lines.columns, "is_json", "fields.*"
    )
    parsed = parsed.withColumns({"ts": _post_time(), "arrived_at": col("received_at")})
    return (
        parsed.withColumn("kind", _classify_line())
        .withColumn("reason", _error_reason())
        .drop("is_json", "timestamp_ms")
    )


def filter_lines_by_kind(parsed: DataFrame, kind: str) -> DataFrame:
    """Return the parsed lines of the given kind."""
    return parsed.filter(col("kind") == kind)


def first_lines(posts: DataFrame) -> DataFrame:
    """Deduplicate posts by ``post_id``, keeping the lowest ``line_id``. Redelivered lines may differ in content."""
    return latest_by_key(posts, ["post_id"], bitwise_not("line_id"))


def ingested_posts_table(spark: SparkSession, path: str) -> Table:
    """Return the table of ingested posts, which keeps each post's lowest ``line_id`` regardless of arrival order."""
    return Table(
        spark,
        path,
        f"{schemas.POSTS}, line_id long, id_range long",
        ["id_range"],
        first_lines,
    )


def with_id_range(df: DataFrame) -> DataFrame:
    """Add ``id_range``, the partition column of the feed tables. Lines with the same ID may have different dates."""
    return df.withColumn("id_range", shiftright("post_id", _ID_RANGE_BITS))


def _parse_wrapped_message(*paths: str) -> Column:
    """Parse a JSON array made of the payload followed by a sentinel object containing its hash.

    The parser ignores anything after the first complete value, so finding the hash in the second element proves
    that the payload was exactly one value. Fields are read as variants to preserve their JSON types.
    """
    schema = ArrayType(_build_nested_schema([*paths, "payload_hash"]))
    wrapped = concat(
        lit("["), "payload", lit(',{"payload_hash":'), xxhash64("payload"), lit("}]")
    )
    return from_json(wrapped, schema, _STRICT_JSON)


def _build_nested_schema(paths: list[str]) -> StructType:
    """Build a struct with a variant at each dotted path. Other fields are skipped, so they cannot break parsing."""
    child_paths = defaultdict(list)
    for name, _, subpath in (path.partition(".") for path in paths):
        child_paths[name] += [subpath] if subpath else []
    return StructType(
        [
            StructField(
                name, _build_nested_schema(subpaths) if subpaths else VariantType()
            )
            for name, subpaths in child_paths.items()
        ]
    )


def _is_complete_json(wrapped: Column) -> Column:
    return (
        get(wrapped, 1)["payload_hash"].try_cast("long").eqNullSafe(xxhash64("payload"))
    )


@cache
def _extract_fields() -> Column:
    """Extract the typed fields, parsing each separately if a value that cannot fit in a variant fails the parse."""

    def extract_field(path: str, data_type: str) -> Column:
        primary, fallback = (
            reduce(getitem, path.split("."), get(w, 0))
            for w in ("wrapped", _parse_wrapped_message(path))
        )
        value = when(col("is_read"), primary).when(col("is_json"), fallback)
        return when(
            schema_of_variant(value) == data_type.upper(), value.try_cast(data_type)
        )

    return struct(
        *(extract_field(*field).alias(name) for name, field in MESSAGE_FIELDS.items())
    )


def _post_time() -> Column:
    millis = col("timestamp_ms")
    return timestamp_millis(
        when(millis.rlike(r"\A\d{1,13}\z"), millis.try_cast("long"))
    )


def _classify_line() -> Column:
    is_post = (
        col("post_id").isNotNull() & col("text").isNotNull() & col("ts").isNotNull()
    )
    return (
        when(col("payload").isNull() | col("payload").rlike(r"\A[ \t\r\n]*+\z"), BLANK)
        .when(~col("is_json"), BROKEN)
        .when(is_post, POST)
        .when(col("withdrawn_id").isNotNull(), DELETE)
        .when(col("withheld").try_cast("int").isNotNull(), LIMIT)
        .otherwise(BROKEN)
    )


def _error_reason() -> Column:
    return (
        when(col("kind") != BROKEN, None)
        .when(~col("is_json"), "not one complete JSON object")
        .when(col("post_id").isNull() & col("text").isNull(), "unknown message")
        .when(col("post_id").isNull(), "id is not a 64-bit integer")
        .when(col("text").isNull(), "text is not a string")
        .otherwise("timestamp_ms is not a string of 1 to 13 digits")
    )
