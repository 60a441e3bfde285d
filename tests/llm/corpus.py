"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from hearsay.llm.documents import WORD_PATTERN
from tests.rows import create_df

SCHEMA = "doc_id long, text string, lang string, source string"
VOCABULARY = [
    "".join(parts)
    for parts in product(["ba", "ké", "mi", "no", "su", "ta", "ré", "lo"], repeat=4)
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "id variant row score kept size copies count words node shard slot marks head word rate extra".split()


def random_text(seed: int, num_words: int, vocabulary: list[str] = VOCABULARY) -> str:
    """Generate a text of `num_words` words sampled from the vocabulary."""
    return " ".join(random.Random(seed).choices(vocabulary, k=num_words))


def replace_words(text: str, seed: int, num_replacements: int) -> str:
    """Replace `num_replacements` randomly chosen words with random vocabulary words."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = rng.choice(VOCABULARY)
    return " ".join(words)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split a text into words, optionally lowercasing ASCII letters only."""
    return re.findall(
        WORD_PATTERN, (text or "").encode().lower().decode() if lower else text or ""
    )


def make_doc_rows(texts: Iterable[str | None], first_id: int = 100) -> list[tuple]:
    """Build one document row per text, with sequential IDs starting at `first_id`."""
    return [
        (doc_id, text, "en", f"s{doc_id % 3}")
        for doc_id, text in enumerate(texts, first_id)
    ]


def create_docs_df(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame with extra columns whose names collide with internal ones or need quoting."""
    extra_columns = {name: lit("mine") for name in CONFLICTING_COLUMNS} | {
        "with.dot": create_map(lit(1), lit(2))
    }
    return (
        create_df(spark, SCHEMA, rows)
        .repartition(num_partitions)
        .withColumns(extra_columns)
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)


EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "s0"),
    (3, " \t\r\n\x0b\x0c", "", ""),
    (4, "One", "en", "s1"),
    (5, "one\n", "fr", "S1"),
    (6, "É é \x00 İ ß 😀 \x1c#", "de", "null"),
    (7, random_text(1, 60), "en", "s2"),
    (7, random_text(1, 60), "en", "s2"),
    (8, random_text(2, 60), "en", None),
    (8, random_text(3, 60), "en", "s0"),
    (None, random_text(1, 60), "es", "s1"),
    (None, random_text(4, 30), None, "😀"),
    (-(2**63), random_text(5, 25), "en", "￿"),
    (2**63 - 1, random_text(5, 25), "en", "s1"),
    (9, "la " * 3_000, "fr", "s2"),
    (10, "x" * 70_000 + " " + random_text(6, 70_000), "en", "s0"),
]
