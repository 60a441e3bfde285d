"""Text cleaning and tokenization for posts."""

import re
from collections.abc import Collection
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    translate,
)

# Token delimiters: whitespace, punctuation, three emoji and the emoji variation selector.
DELIMITERS = " \t\n\v\f\r[]:,;'.<>=+!?-/*@#|&()\"“‘’»–❤⛽✅️"

# Java regex matches a Latin-1 character class with one table lookup, but checks other classes member by member,
# which is much slower. Non-Latin-1 delimiters are therefore replaced with spaces before tokenization.
_LATIN1_DELIMITERS = "".join(f"\\x{ord(c):02x}" for c in DELIMITERS if ord(c) <= 0xFF)
_NON_LATIN1_DELIMITERS = sorted(c for c in DELIMITERS if ord(c) > 0xFF)
_NON_LATIN1_DELIMITER_PATTERN = f"[{_NON_LATIN1_DELIMITERS[0]}-{_NON_LATIN1_DELIMITERS[-1]}](?<={'|'.join(_NON_LATIN1_DELIMITERS)})"
_WORD_PATTERN = f"[^{_LATIN1_DELIMITERS}]+"
_START_UNLESS_ALL_DELIMITERS = f"\\A(?![{_LATIN1_DELIMITERS}]++\\z)"


def drop_line_feeds(text: Column) -> Column:
    """Remove line feeds without inserting a space, so adjacent words are concatenated."""
    return replace(text, lit("\n"))


def drop_links(text: Column) -> Column:
    """Remove URLs, matched from 'http' to the next whitespace, even in the middle of a word."""
    return regexp_replace(text, r"http\S+", "")


def drop_non_bmp_chars(text: Column) -> Column:
    """Remove all code points above U+FFFF."""
    return regexp_replace(text, r"[\x{10000}-\x{10FFFF}]", "")


def clean(text: Column) -> Column:
    """Normalize text for scoring.

    Line feeds are removed first, so stripping a URL at the end of a line also strips the next line's first word.
    """
    return drop_non_bmp_chars(drop_links(drop_line_feeds(lower(text))))


def tokens(cleaned: Column) -> Column:
    """Tokenize cleaned text for scoring, preserving order and duplicates.

    Text that is empty or starts with a delimiter yields a leading empty token, which counts as a neutral
    word. Text containing only delimiters yields no tokens.
    """
    return _extract(cleaned, f"{_WORD_PATTERN}|{_START_UNLESS_ALL_DELIMITERS}")


def words(text: Column) -> Column:
    """Extract non-empty, lowercase words from raw text for keyword matching."""
    return _extract(lower(text), _WORD_PATTERN)


def extract_vocabulary_words(text: Column, vocabulary: Collection[str]) -> Column:
    """Extract only the ``words`` that are in the vocabulary. Other words are skipped without being copied."""
    pattern = _build_trie_pattern(sorted(set(vocabulary) - {""})) or "(?!)"
    return _extract(
        concat(lit(" "), lower(text)),
        f"[{_LATIN1_DELIMITERS}]({pattern})(?![^{_LATIN1_DELIMITERS}])",
        group=1,
    )


def hashtags(cleaned: Column) -> Column:
    """Extract the distinct tokens that directly follow a '#'."""
    return array_distinct(_extract(cleaned, f"#({_WORD_PATTERN})", group=1))


def has_delimiter(text: Column) -> Column:
    """Check whether the text contains a delimiter and therefore can never match a token."""
    return translate(text, DELIMITERS, "") != text


def _build_trie_pattern(sorted_words: list[str], depth: int = 5) -> str:
    """Build a trie regex matching any of the sorted words, so few branches are tried even for large vocabularies."""
    if depth == 0 or len(sorted_words) == 1:
        return "|".join(map(re.escape, sorted_words))
    return "|".join(
        f"{re.escape(prefix)}(?:{_build_trie_pattern([word[1:] for word in group], depth - 1)})"
        for prefix, group in groupby(sorted_words, key=lambda word: word[:1])
    )


def _extract(text: Column, pattern: str, group: int = 0) -> Column:
    return regexp_extract_all(
        regexp_replace(text, _NON_LATIN1_DELIMITER_PATTERN, " "), lit(pattern), group
    )
