"""Word lists, and sorting the words of a text by them."""

from collections.abc import Sequence
from functools import cache, cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, bit_or, col, create_map, lit, size, when

from hearsay.functions import scores, text
from hearsay.plans import groups
from hearsay.plans.lookup import WordIndex
from hearsay.plans.shaping import with_column_evaluated_once

# The class of a word. A word on both opinion lists counts on both sides; the stop list overrules the others.
NEUTRAL = 0
POSITIVE = 1
NEGATIVE = 2
BOTH = 3
STOP = 4
KINDS = {"positive": POSITIVE, "negative": NEGATIVE, "stop": STOP}
POLARITIES = {
    "positive": (POSITIVE, BOTH),
    "negative": (NEGATIVE, BOTH),
    "neutral": (NEUTRAL,),
}
OPINION_CLASSES = (POSITIVE, NEGATIVE, BOTH)


class MissingWordList(ValueError):
    """A language lacks one of its three lists. Scoring without it would be silently one-sided."""


def list_bit(kind: Column) -> Column:
    """The class that the list named by ``kind`` stands for."""
    return create_map(*(lit(item) for pair in KINDS.items() for item in pair))[kind]


def class_from_bits(list_bits: Column) -> Column:
    """The class of a word, given the sum of ``list_bit`` over the lists that hold it."""
    return when(list_bits >= STOP, STOP).otherwise(list_bits).cast("int")


@cache
def tokens_of(*classes: int) -> Column:
    """The ``tokens`` of a classified row that have one of these classes, in order and with repeats."""

    def is_wanted(_: Column, position: Column) -> Column:
        return reduce(
            or_, (col("classes")[position] == word_class for word_class in classes)
        )

    return F.filter("tokens", is_wanted)


@cache
def count_of(*classes: int) -> Column:
    """The number of ``tokens_of(*classes)``. It has no lambda, so it runs as generated code."""
    return size("classes") - size(reduce(array_remove, classes, col("classes")))


class Lexicon:
    """The stop, positive and negative lists of each language, from rows of ``(lang, kind, word)``.

    Entries are compared with tokens exactly as written, and repeated entries count once.
    """

    def __init__(self, entries: DataFrame):
        self.entries = entries.select("lang", "kind", "word")

    @cached_property
    def digest(self) -> str:
        """A short name that stays the same as long as the lists do."""
        return groups.digest(self.entries)

    @cached_property
    def word_classes(self) -> DataFrame:
        """``(lang, word, word_class)`` for every listed word."""
        listed = self.entries.filter(col("kind").isin(*KINDS))
        return listed.groupBy("lang", "word").agg(
            class_from_bits(bit_or(list_bit(col("kind")))).alias("word_class")
        )

    def require(self, languages: Sequence[str]) -> "Lexicon":
        """Raise ``MissingWordList`` unless each of these languages has all three lists."""
        missing = [
            f"{lang}/{kind}"
            for lang in languages
            for kind in KINDS
            if (lang, kind) not in self._lists
        ]
        if missing:
            raise MissingWordList(f"missing or empty word lists: {', '.join(missing)}")
        return self

    def classify_tokens(self, rows: DataFrame, key: str) -> DataFrame:
        """Sort the ``tokens`` of each row by the lists of its ``lang``. ``key`` identifies a row.

        Adds ``classes`` (one per token), the lists ``positive_words``, ``negative_words`` and ``neutral_words``
        and their sizes ``positives``, ``negatives`` and ``neutrals``. Those left unused are never computed.
        """
        lists = {
            f"{polarity}_words": tokens_of(*classes)
            for polarity, classes in POLARITIES.items()
        }
        sizes = {
            f"{polarity}s": count_of(*classes)
            for polarity, classes in POLARITIES.items()
        }
        return self._with_classes(rows, key).withColumns(lists | sizes)

    def classify(self, rows: DataFrame, key: str = "post_id") -> DataFrame:
        """Clean and split each row's ``text`` into ``tokens``, then apply ``classify_tokens``."""
        return self.classify_tokens(
            rows.withColumn("tokens", text.tokens(text.clean(col("text")))), key
        )

    def score(self, rows: DataFrame, key: str = "post_id") -> DataFrame:
        """``classify`` each row and add its ``score``."""
        return with_score(self.classify(rows, key))

    @cached_property
    def index(self) -> WordIndex:
        """The class of each word, by language."""
        return WordIndex(
            self.word_classes.toDF("scope", "word", "value"), default=lit(NEUTRAL)
        )

    @cached_property
    def _lists(self) -> set[tuple[str, str]]:
        """The language and kind of each list that has entries."""
        listed = self.entries.filter(col("kind").isin(*KINDS))
        return {
            tuple(row) for row in listed.select("lang", "kind").distinct().collect()
        }

    def _with_classes(self, rows: DataFrame, key: str) -> DataFrame:
        looked_up = self.index.look_up(rows, key, col("lang"), "tokens", "classes")
        return with_column_evaluated_once(looked_up, "classes", col("classes"))


def with_score(classified: DataFrame) -> DataFrame:
    """Add the ``score`` that follows from ``positives``, ``negatives`` and ``neutrals``."""
    score = scores.score(col("positives"), col("negatives"), col("neutrals"))
    return with_column_evaluated_once(classified, "score", score)
