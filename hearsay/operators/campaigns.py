"""Campaign definitions and keyword matching against posts."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    first,
    flatten,
    forall,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from hearsay.functions import text
from hearsay.operators.languages import resolve_language, filter_scorable
from hearsay.plans import groups, joins
from hearsay.plans.lookup import WordIndex
from hearsay.plans.shaping import with_column_evaluated_once

# Sentinel word added to every text. A launch without keywords uses it as its term, and so matches every post.
ALL_POSTS = ""
_ANY_LANGUAGE = ""

# Maximum number of distinct keywords to extract with a single regex. Above this, every word in a text is looked up.
_MAX_PATTERN_WORDS = 10_000


class Campaigns:
    """Campaign launches, built from ``(campaign_id, lang, keywords)`` rows.

    ``keywords`` is a comma-separated list of terms. A term matches a text that contains all its words as whole
    words, ignoring order and case. A campaign may be launched multiple times, in one or more languages.
    """

    def __init__(self, launches: DataFrame):
        lang = resolve_language(col("lang")).alias("lang")
        self.launches = launches.select("campaign_id", lang, "keywords")

    @classmethod
    def single(
        cls, spark: SparkSession, campaign_id: str, lang: str, keywords: str
    ) -> "Campaigns":
        """Create an instance with a single launch. Empty ``keywords`` matches every post in the language."""
        if not campaign_id or lang is None or keywords is None:
            raise ValueError("a campaign needs an id, a language and keywords")
        values = {"campaign_id": campaign_id, "lang": lang, "keywords": keywords}
        return cls(
            spark.range(1, numPartitions=1).withColumns(
                {name: lit(v) for name, v in values.items()}
            )
        )

    @cached_property
    def languages(self) -> list[str]:
        """The distinct campaign languages (at most four)."""
        return sorted(
            row.lang for row in self.launches.select("lang").distinct().collect()
        )

    @cached_property
    def digest(self) -> str:
        """A short, deterministic content hash of the launches."""
        return groups.digest(self.launches)

    @cached_property
    def size_in_bytes(self) -> int:
        """The size of the launches table, an upper bound for any table with an id and two numbers per campaign."""
        return joins.size_in_bytes(self.launches)

    @cached_property
    def terms(self) -> DataFrame:
        """Distinct ``(campaign_id, lang, words)`` rows. ``words`` is sorted to deduplicate equivalent terms."""
        tokenized_terms = transform(
            split("keywords", ","), lambda term: array_distinct(text.words(term))
        )
        terms = explode_outer(F.filter(tokenized_terms, lambda words: size(words) > 0))
        return (
            self.launches.select("campaign_id", "lang", terms.alias("words"))
            .withColumn("words", coalesce(sort_array("words"), array(lit(ALL_POSTS))))
            .distinct()
        )

    @cached_property
    def index(self) -> WordIndex:
        """Inverted index from word to terms, scoped by language."""
        return self._index_by(col("lang"))

    def in_own_languages(self, posts: DataFrame) -> DataFrame:
        """Filter posts to the campaigns' ``languages``. Other posts are never tagged, so they can skip matching."""
        return posts.filter(col("lang").isin(self.languages))

    def match(self, posts: DataFrame, any_language: bool = False) -> DataFrame:
        """Add ``matches``: the ``terms`` rows matching each post, limited to its language unless ``any_language``.

        Each term is indexed by one of its words, so a post is only checked against terms whose index word it
        contains, regardless of the number of campaigns.
        """
        index = self._any_language_index if any_language else self.index
        scope = lit(_ANY_LANGUAGE) if any_language else col("lang")
        use_regex = index.is_inline and len(index.words) <= _MAX_PATTERN_WORDS
        words = (
            text.extract_vocabulary_words(col("text"), index.words)
            if use_regex
            else text.words(col("text"))
        )
        text_words = array_union(words, array(lit(ALL_POSTS)))
        posts = posts.withColumn("text_words", coalesce(text_words, array()))
        posts = index.look_up(posts, "post_id", scope, "text_words", "candidates")
        matches = F.filter(
            flatten("candidates"),
            lambda term: forall(
                term["words"], lambda word: array_contains("text_words", word)
            ),
        )
        return posts.withColumn("matches", matches).drop("text_words", "candidates")

    def tag(self, posts: DataFrame) -> DataFrame:
        """Add ``campaign_ids``, a sorted and possibly empty array of the campaigns that match each post."""
        campaign_ids = sort_array(array_distinct("matches.campaign_id"))
        return with_column_evaluated_once(
            self.match(posts), "campaign_ids", campaign_ids
        )

    def follow(self, posts: DataFrame) -> DataFrame:
        """Return the posts that match at least one campaign, with their ``matches`` and ``campaign_ids``."""
        return self.tag(filter_scorable(posts)).filter(size("campaign_ids") > 0)

    @cached_property
    def _any_language_index(self) -> WordIndex:
        return self._index_by(lit(_ANY_LANGUAGE))

    def _index_by(self, scope: Column) -> WordIndex:
        """Index each term by its rarest word, the one that appears in the fewest terms within ``scope``."""
        term = struct("campaign_id", "lang", "words").alias("term")
        rarest_word = first("word").over(
            Window.partitionBy("scope", "term").orderBy("sharers", "word")
        )
        index_entries = (
            self.terms.select(
                scope.alias("scope"), term, explode("words").alias("word")
            )
            .withColumn("sharers", count("*").over(Window.partitionBy("scope", "word")))
            .withColumn("term", when(col("word") == rarest_word, col("term")))
        )
        return WordIndex(
            index_entries.groupBy("scope", "word").agg(
                collect_list("term").alias("value")
            ),
            array(),
        )


def explode_campaigns(tagged_posts: DataFrame) -> DataFrame:
    """Explode to one row per campaign and post. ``is_first`` flags one row per post, so summing it counts posts."""
    exploded = tagged_posts.select(
        "*", posexplode("campaign_ids").alias("_position", "campaign_id")
    )
    return exploded.withColumn("is_first", col("_position") == 0).drop(
        "campaign_ids", "_position"
    )
