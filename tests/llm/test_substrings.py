"""Tests for substring deduplication against a single-pass sliding-window reference implementation."""

import random

import pytest

from hearsay.llm.substrings import remove_duplicate_substrings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_docs_df,
    sort_rows,
    make_doc_rows,
    random_text,
    split_words,
)

PASSAGE = random_text(20, 60).split()
QUOTES = [
    " ".join(
        [
            random_text(n, n % 13),
            *PASSAGE[n % 11 : n % 11 + 17 + n % 7],
            random_text(n, 5),
        ]
    )
    for n in range(21, 200)
]
SMALL_VOCABULARY_TEXTS = [
    random_text(n, n % 90, ["a", "a", "a", "a", "b"]) for n in range(200)
]
ONCE_REPEATED = [
    f"{random_text(n + 500, n // 2 % (10 + n % 2))} {random_text(n // 2 + 900, 20)}"
    for n in range(220)
]
TEXTS = QUOTES + SMALL_VOCABULARY_TEXTS + ONCE_REPEATED
ROWS = EDGE_CASE_ROWS + make_doc_rows(random.Random(0).sample(TEXTS, len(TEXTS)))


def expected(rows, width):
    seen, results = set(), {}
    for doc_id, text in sorted(
        {row[:2] for row in rows}, key=lambda row: (row[0] is None, row[0])
    ):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            removed_positions.update(
                range(start, start + width) if window in seen else ()
            )
            seen.add(window)
        retained_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        results[doc_id, text] = (
            doc_id,
            len(words),
            len(removed_positions),
            retained_words,
            sorted(removed_positions),
        )
    return sort_rows(results[row[:2]] for row in rows)


def run_substring_dedup(spark, rows, width, **options):
    deduped = remove_duplicate_substrings(
        create_docs_df(spark, rows), width, **options
    ).collect()
    return sort_rows(
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            split_words(row.text),
            [n for span in row.spans for n in range(*span)],
        )
        for row in deduped
    )


def test_twenty_word_windows_match_reference(spark, either_plan):
    assert run_substring_dedup(spark, ROWS, 20, run_bytes=9_000) == expected(ROWS, 20)


@pytest.mark.parametrize("width", [1, 7])
def test_smaller_windows_match_reference(spark, width):
    rows = ROWS[len(EDGE_CASE_ROWS) :]
    assert run_substring_dedup(spark, rows, width) == expected(rows, width)


def test_merges_overlapping_spans_and_preserves_remaining_whitespace(spark):
    rows = make_doc_rows(
        ["a b c. d e f", " x\ty\na b  c. d e f\n\nz \n", "d e f x a b c."], 0
    )
    deduped = sorted(
        remove_duplicate_substrings(create_docs_df(spark, rows), 3).collect()
    )
    assert [row.text for row in deduped] == ["a b c. d e f", " x\ty\nz \n", "x "]
    assert [list(map(tuple, row.spans)) for row in deduped] == [
        [],
        [(2, 8)],
        [(0, 3), (4, 7)],
    ]
