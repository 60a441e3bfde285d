"""Maintenance jobs for stored history: import, rescoring and compaction."""

import logging
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    input_file_name,
    size,
    struct,
    when,
)

from hearsay.operators import history
from hearsay.operators.campaigns import Campaigns
from hearsay.operators.lexicon import Lexicon, with_score
from hearsay.plans.joins import lookup_join
from hearsay.plans.scratch import materialize, materialize_with_metrics
from hearsay.plans.shaping import with_column_evaluated_once
from hearsay.sources import schemas
from hearsay.sources.stores import KeyedStore, ScoredStore
from hearsay.sources.table import RETENTION, Table

_LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class ImportOutcome:
    """The typed store and a quarantine table of rejected rows, each with a ``reason``."""

    store: ScoredStore
    quarantine: Table


@dataclass(frozen=True)
class RescoreOutcome:
    """The rescored copy, the rows whose score changed, and the number of rows that could not be rescored."""

    store: ScoredStore
    changes: DataFrame
    untouched: int


def import_keyed_store(
    writes: DataFrame, store_path: str, quarantine_path: str
) -> ImportOutcome:
    """Import the current rows of a keyed store into a typed store. Rerunning overwrites the previous output."""
    spark = writes.sparkSession
    validated = materialize(history.validate_writes(history.current_writes(writes)))
    store = ScoredStore(spark, store_path, schemas.HISTORY)
    store.replace(history.select_valid_rows(validated))
    quarantine = Table(spark, quarantine_path, f"{schemas.STORE_WRITES}, reason string")
    quarantine.replace(validated.filter(col("reason").isNotNull()))
    return ImportOutcome(store, quarantine)


def rescore_history(
    history_df: DataFrame, output_path: str, campaigns: Campaigns, lexicon: Lexicon
) -> RescoreOutcome:
    """Write a rescored copy of typed history, reclassifying the stored words with the current word lists.

    Stored rows have no language column, so rows of campaigns with multiple languages or no launch are unchanged.
    """
    campaign_langs = campaigns.launches.groupBy("campaign_id").agg(
        collect_set("lang").alias("langs")
    )
    single_lang_campaigns = campaign_langs.filter(size("langs") == 1).select(
        "campaign_id", col("langs")[0].alias("lang")
    )
    # A word on both lists is stored in both columns for each occurrence in the text, so avoid double-counting it.
    shared_words = array_intersect("positive_words", "negative_words")
    negative_only_words = F.filter(
        "negative_words", lambda word: ~array_contains("shared", word)
    )
    recomputed_cols = [*schemas.WORD_COLUMNS, "score"]
    tokens = concat("positive_words", negative_only_words, "neutral_words")
    prepared = with_column_evaluated_once(
        lookup_join(history_df, single_lang_campaigns, ["campaign_id"], "left"),
        "shared",
        shared_words,
    )
    prepared = prepared.withColumns({"tokens": tokens, "old": struct(*recomputed_cols)})

    is_lang_unknown = col("lang").isNull()
    fallback_cols = {
        name: when(is_lang_unknown, col(f"old.{name}")).otherwise(col(name))
        for name in recomputed_cols
    }
    rescored = with_score(lexicon.classify_tokens(prepared, "row_key")).withColumns(
        fallback_cols
    )
    rescored = rescored.withColumn("old_score", col("old.score")).drop(
        "old", "shared", "tokens", "classes"
    )
    rescored, metrics = materialize_with_metrics(
        rescored, untouched=count(when(is_lang_unknown, 1))
    )

    store = ScoredStore(history_df.sparkSession, output_path, schemas.HISTORY)
    store.replace(rescored, divided=False)
    log_level = logging.WARNING if metrics["untouched"] else logging.INFO
    _LOG.log(
        log_level,
        "%d rows of unknown or multilingual campaigns were left untouched",
        metrics["untouched"],
    )
    changes = rescored.filter(col("score") != col("old_score")).select(
        "row_key",
        "campaign_id",
        "positives",
        "negatives",
        "neutrals",
        "old_score",
        col("score").alias("new_score"),
    )
    return RescoreOutcome(store, changes, metrics["untouched"])


def compact_keyed_store(
    store: KeyedStore, retention: timedelta = RETENTION
) -> DataFrame:
    """Compact each day partition, dropping overwritten rows, and return row and file counts before and after.

    The file swap is atomic, so an interruption cannot lose data. Old files written by ``store`` itself are
    deleted once they have been superseded for ``retention``; ``leftovers`` lists the others.
    """
    counts_before = materialize(
        _count_rows_and_files_by_day(store, "before").drop("last_write_id")
    )
    store.table.compact()
    store.table.clean_up(retention)
    counts = counts_before.join(_count_rows_and_files_by_day(store, "after"), "day")
    return counts.select(
        "day",
        "rows_before",
        "rows_after",
        "last_write_id",
        "files_before",
        "files_after",
    )


def _count_rows_and_files_by_day(store: KeyedStore, suffix: str) -> DataFrame:
    df = store.table.read_unmerged().withColumn("file", input_file_name())
    return df.groupBy("day").agg(
        count("*").alias(f"rows_{suffix}"),
        count_distinct("file").alias(f"files_{suffix}"),
        F.max("write_id").alias("last_write_id"),
    )
