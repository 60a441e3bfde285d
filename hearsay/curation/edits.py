"""Lexicon edits. Each edit adds or removes an entry; the latest by timestamp, then edit ID, takes precedence."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    get,
    last,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from hearsay.functions.scores import mean_score
from hearsay.operators.campaigns import Campaigns, explode_campaigns
from hearsay.operators.lexicon import (
    KINDS,
    NEUTRAL,
    Lexicon,
    class_from_bits,
    with_score,
)
from hearsay.operators.scoring import distinct_posts, score_tracked_with_duplicates
from hearsay.plans import groups
from hearsay.plans.lookup import WordIndex
from hearsay.plans.shaping import with_column_evaluated_once

_ENTRY_KEY = ["lang", "kind", "word"]


def apply_edits(entries: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply all edits and return the active entries, each with its latest edit timestamp (null if unedited)."""
    latest = groups.latest_by_key(
        _build_change_log(entries, edits), _ENTRY_KEY, struct("edited_at", "edit_id")
    )
    return latest.filter("listed").select(*_ENTRY_KEY, "edited_at")


class VersionedLexicon(Lexicon):
    """Point-in-time lexicon that classifies each row using the entries in effect at its ``ts``."""

    def __init__(self, entries: DataFrame, edits: DataFrame):
        super().__init__(entries)
        self.edits = edits

    @cached_property
    def digest(self) -> str:
        """A short, deterministic hash of the entries and their edits."""
        return groups.digest(_build_change_log(self.entries, self.edits))

    @cached_property
    def index(self) -> WordIndex:
        """Lookup index of each word's class after every change, newest first."""
        window = Window.partitionBy("lang", "word").orderBy("edited_at", "edit_id")
        kind_bitmask = sum(
            when(
                last(when(col("kind") == kind, col("listed")), True).over(window), bit
            ).otherwise(0)
            for kind, bit in KINDS.items()
        )
        changes = _build_change_log(self.entries, self.edits).withColumn(
            "word_class", class_from_bits(kind_bitmask)
        )
        history = sort_array(
            collect_set(struct("edited_at", "edit_id", "word_class")), asc=False
        )
        return WordIndex(
            changes.groupBy(col("lang").alias("scope"), "word").agg(
                history.alias("value")
            ),
            array(),
        )

    def _with_classes(self, df: DataFrame, key: str) -> DataFrame:
        def get_class_as_of_ts(history: Column) -> Column:
            prior = F.filter(
                history,
                lambda change: change.edited_at.isNull()
                | (change.edited_at <= col("ts")),
            )
            return coalesce(get(prior, 0).word_class, lit(NEUTRAL))

        with_history = self.index.look_up(df, key, col("lang"), "tokens", "classes")
        return with_column_evaluated_once(
            with_history, "classes", transform("classes", get_class_as_of_ts)
        )


def edit_impact(
    posts: DataFrame, campaigns: Campaigns, old_lexicon: Lexicon, new_lexicon: Lexicon
) -> DataFrame:
    """Compare scores under two lexicons, per campaign and language. Each text is tokenized only once."""
    scored = score_tracked_with_duplicates(
        posts, campaigns, old_lexicon
    ).withColumnRenamed("score", "old_score")
    scored = with_score(new_lexicon.classify_tokens(scored, "post_id"))
    old_score = col("old_score")
    new_score = col("score")
    return (
        explode_campaigns(distinct_posts(scored))
        .groupBy("campaign_id", "lang")
        .agg(
            count("*").alias("posts"),
            count_if(new_score > old_score).alias("raised"),
            count_if(new_score < old_score).alias("lowered"),
            count_if(new_score * old_score < 0).alias("reversed"),
            mean_score("old_score").alias("reputation_before"),
            mean_score().alias("reputation_after"),
        )
    )


def _build_change_log(entries: DataFrame, edits: DataFrame) -> DataFrame:
    """Union the edits with the original entries, represented as inserts whose null timestamps sort first."""
    originals = entries.select(*_ENTRY_KEY, lit(True).alias("listed"))
    return edits.select(*_ENTRY_KEY, "listed", "edited_at", "edit_id").unionByName(
        originals, allowMissingColumns=True
    )
