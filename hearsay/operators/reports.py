"""Reputation reports: the most frequent words per polarity, the mean score and the period covered.

A report needs a single pass over its input. Each row is exploded into one entry per opinion word plus one entry
for the row itself. Entries are aggregated into counts, which streams can update incrementally, and reports are
built from those counts alone.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    create_map,
    desc,
    explode,
    explode_outer,
    get,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from hearsay.functions import scores, times
from hearsay.plans.groups import with_running_totals, top_n_per_group

TOP_WORDS = 5
SIDES = ("positive", "negative")

# Sentinel polarity for entries that represent a whole row instead of a word.
ROW_TOTALS = "row"

COUNTS_SCHEMA = "polarity string, word string, n long, scored long, cents long, first_ts timestamp, last_ts timestamp"

_TOP_LIST_TYPE = "array<struct<word: string, n: long>>"
REPORT_SCHEMA = (
    f"posts long, top_positive {_TOP_LIST_TYPE}, top_negative {_TOP_LIST_TYPE}, "
    "evaluation double, start_date string, stop_date string"
)


def entries(
    df: DataFrame, columns: Sequence[Column | str], polarities: Sequence[str] = SIDES
) -> DataFrame:
    """Explode each row to ``columns``, ``polarity`` and ``word``: once per non-empty word, once as ``ROW_TOTALS``."""
    word_lists = {
        ROW_TOTALS: array(lit("")),
        **{polarity: col(f"{polarity}_words") for polarity in polarities},
    }
    exploded_df = (
        _unpivot_word_lists(df, columns, word_lists)
        .withColumn("word", explode("words"))
        .drop("words")
    )
    return exploded_df.filter((col("word") != "") | (col("polarity") == ROW_TOTALS))


def tally(
    df: DataFrame,
    keys: Sequence[str],
    polarities: Sequence[str] = SIDES,
    sums: Sequence[str] = (),
    row_keys: Sequence[str] = (),
) -> DataFrame:
    """Aggregate the ``entries`` of scored rows by key, polarity and word, ignoring null scores and timestamps.

    ``row_keys`` are extra grouping keys for the ``ROW_TOTALS`` rows only, and are null in the word counts.
    """
    row_key_cols = (
        when(col("polarity") == ROW_TOTALS, col(name)).alias(name) for name in row_keys
    )
    return (
        entries(
            df,
            [*keys, *row_keys, *sums, "ts", scores.cents().alias("cents")],
            polarities,
        )
        .groupBy(*keys, "polarity", "word", *row_key_cols)
        .agg(
            count("*").alias("n"),
            count("cents").alias("scored"),
            F.sum("cents").alias("cents"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            *(F.sum(name).alias(name) for name in sums),
        )
    )


def merge_counts(
    counts_df: DataFrame,
    keys: Sequence[str],
    sums: Sequence[str] = (),
    distinct: Sequence[str] = (),
) -> DataFrame:
    """Merge partial counts by key, polarity and word. Columns in ``distinct`` become distinct counts."""
    totals = (F.sum(name).alias(name) for name in ("n", "scored", "cents", *sums))
    time_bounds = F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")
    distinct_counts = (count_distinct(name).alias(name) for name in distinct)
    return counts_df.groupBy(*keys, "polarity", "word").agg(
        *totals, *time_bounds, *distinct_counts
    )


def get_top_counts(
    counts_df: DataFrame, keys: Sequence[str], top: int = TOP_WORDS
) -> DataFrame:
    """Return the ``top`` counts per key and polarity. Ties are broken by word, in code point order."""
    return top_n_per_group(counts_df, [*keys, "polarity"], [desc("n"), "word"], top)


def row_totals_value(column: str) -> Column:
    """Return an aggregate expression that takes ``column`` from a group's ``ROW_TOTALS`` row."""
    return F.max(when(col("polarity") == ROW_TOTALS, col(column)))


def assemble_reports(
    top_counts_df: DataFrame, keys: Sequence[str], sums: Sequence[str] = ()
) -> DataFrame:
    """Build one report per key from ``get_top_counts``. Without keys there is exactly one, even for empty input."""
    return top_counts_df.groupBy(*keys).agg(
        coalesce(row_totals_value("n"), lit(0)).alias("posts"),
        *(_collect_top_list(polarity).alias(f"top_{polarity}") for polarity in SIDES),
        scores.mean_from_cents(
            row_totals_value("cents"), row_totals_value("scored")
        ).alias("evaluation"),
        times.minute_stamp(row_totals_value("first_ts")).alias("start_date"),
        times.minute_stamp(row_totals_value("last_ts")).alias("stop_date"),
        *(coalesce(row_totals_value(name), lit(0)).alias(name) for name in sums),
    )


def report(
    df: DataFrame,
    keys: Sequence[str] = (),
    top: int = TOP_WORDS,
    sums: Sequence[str] = (),
) -> DataFrame:
    """Build a report, overall or per key, from ``ts``, ``score`` and word lists. Also total the ``sums`` columns."""
    return assemble_reports(
        get_top_counts(tally(df, keys, sums=sums), keys, top), keys, sums
    )


def build_report_with_counts(
    df: DataFrame,
    prior_counts_df: DataFrame,
    keys: Sequence[str] = (),
    top: int = TOP_WORDS,
    sums: Sequence[str] = (),
    distinct: Sequence[str] = (),
) -> DataFrame:
    """Build a ``report`` from the rows of ``df`` combined with the pre-aggregated ``prior_counts_df``.

    Each column in ``distinct`` is returned as its count of distinct non-null values across both inputs.
    """
    counts_df = tally(df, keys, sums=sums, row_keys=distinct).unionByName(
        prior_counts_df, allowMissingColumns=True
    )
    return assemble_reports(
        get_top_counts(merge_counts(counts_df, keys, sums, distinct), keys, top),
        keys,
        [*sums, *distinct],
    )


def build_campaign_reports(
    df: DataFrame, launches_df: DataFrame, top: int = TOP_WORDS
) -> DataFrame:
    """Build one report per campaign that has rows or was launched. Campaigns without rows get an empty report."""
    return build_campaign_reports_from_counts(
        tally(df, ["campaign_id"]), launches_df, top
    )


def build_campaign_reports_from_counts(
    counts_df: DataFrame, launches_df: DataFrame, top: int = TOP_WORDS
) -> DataFrame:
    """Build the same reports as ``build_campaign_reports`` from pre-aggregated campaign counts."""
    keys = ["campaign_id"]
    return assemble_reports(
        get_top_counts(counts_df, keys, top).unionByName(
            launches_df.select(*keys), allowMissingColumns=True
        ),
        keys,
    )


def report_json() -> Column:
    """Serialize a report row as compact JSON, with each top word as a ``{word: count}`` object."""

    def to_word_count_maps(name: str) -> Column:
        return transform(name, lambda item: create_map(item["word"], item["n"]))

    fields = struct(
        to_word_count_maps("top_positive").alias("top5Pos"),
        to_word_count_maps("top_negative").alias("top5Neg"),
        col("evaluation"),
        col("start_date").alias("startDate"),
        col("stop_date").alias("stopDate"),
    )
    return to_json(fields, {"ignoreNullFields": "false"})


def get_top_words(df: DataFrame, polarity: str, top: int = TOP_WORDS) -> DataFrame:
    """Return ``(word, n)`` for the most frequent words of one polarity."""
    words_df = df.select(explode_outer(f"{polarity}_words").alias("word")).filter(
        col("word") != ""
    )
    return (
        words_df.groupBy("word")
        .agg(count("*").alias("n"))
        .orderBy(desc("n"), "word")
        .limit(top)
    )


def count_words(word_lists_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count occurrences (``n``) and containing ``posts`` per key and word. The ``words`` arrays must be sorted."""
    is_first = ~get("words", col("position") - 1).eqNullSafe(col("word"))
    occurrences_df = word_lists_df.select(
        "*", posexplode("words").alias("position", "word")
    )
    return occurrences_df.groupBy(*keys, "word").agg(
        count("*").alias("n"), count_if(is_first).alias("posts")
    )


def rank_words(df: DataFrame) -> DataFrame:
    """Return ``count_words`` for every opinion word, with its rank within its polarity as ``place``."""
    word_lists_df = _unpivot_word_lists(
        df, [], {polarity: sort_array(f"{polarity}_words") for polarity in SIDES}
    )
    counts_df = count_words(word_lists_df, ["polarity"]).filter(col("word") != "")
    return with_running_totals(
        counts_df, ["polarity"], [desc("n"), "word"], place=lit(1)
    )


def _unpivot_word_lists(
    df: DataFrame, columns: Sequence[Column | str], word_lists: dict[str, Column]
) -> DataFrame:
    structs = (
        struct(lit(polarity).alias("polarity"), words.alias("words"))
        for polarity, words in word_lists.items()
    )
    return df.select(*columns, inline(array(*structs)))


def _collect_top_list(polarity: str) -> Column:
    ranked_item = when(
        col("polarity") == polarity, struct("place", struct("word", "n").alias("item"))
    )
    return sort_array(collect_list(ranked_item))["item"]
