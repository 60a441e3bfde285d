"""Test quality metrics against a pure-Python reference, and policies and ablations against hand-computed results."""

import random
from collections import Counter

import pytest

from hearsay.llm.quality_rules import (
    BASE_POLICY,
    CURRENT_POLICY,
    LAYOUT_POLICY,
    RULES,
    ablations,
    apply_policy,
    evaluate_rules,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_docs_df,
    sort_rows,
    make_doc_rows,
    random_text,
    split_words,
)

# Each text is constructed to fail exactly one rule.
LOW_QUALITY_TEXTS = {
    "too_few_words": random_text(1, 49),
    "repeated_words": random_text(2, 30) + " " + random_text(2, 30),
    "many_symbols": random_text(3, 93) + " #" * 11,
    "repeated_lines": "".join(
        f"{random_text(n, 2)}\nreadmoreaboutthishere\n" for n in range(30)
    ),
    "odd_word_length": " ".join(random_text(n, 3).replace(" ", "") for n in range(60)),
    "shouting": random_text(4, 60).upper(),
    "few_letters": " ".join(str(n * 7919) for n in range(60)),
}


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def ledger(spark):
    texts = [
        *LOW_QUALITY_TEXTS.values(),
        random_text(5, 50),
        random_text(6, 10).upper(),
        None,
    ]
    return evaluate_rules(create_docs_df(spark, make_doc_rows(texts, 0)))


def test_metrics_match_reference(spark):
    parts = ["a ", "a ", "b ", "\n", "a\n", "\r\n", " ", "<é>"]
    rows = EDGE_CASE_ROWS + make_doc_rows(
        "".join(random.Random(n).choices(parts, k=n % 40)) for n in range(300)
    )
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    actual = evaluate_rules(create_docs_df(spark, rows)).select(*columns).collect()
    assert sort_rows(actual) == sort_rows(
        (doc_id, *reference_metrics(text)) for doc_id, text, *_ in rows
    )


def test_each_rule_sets_a_distinct_failure_bit(ledger):
    assert list(LOW_QUALITY_TEXTS) == list(RULES)
    assert [row.failure_bits for row in ledger.orderBy("doc_id").collect()] == [
        1,
        2,
        4,
        8,
        16,
        32,
        64,
        0,
        33,
        1,
    ]


@pytest.mark.parametrize(
    "policy, kept",
    [
        (BASE_POLICY, {2, 3, 4, 5, 6, 7}),
        (LAYOUT_POLICY, {4, 5, 6, 7}),
        (CURRENT_POLICY, {7}),
    ],
)
def test_apply_policy_requires_only_failure_bits(ledger, policy, kept):
    passing_rows = (
        apply_policy(ledger.select("doc_id", "failure_bits"), policy)
        .filter("kept")
        .collect()
    )
    assert {(row.doc_id, row.policy_version) for row in passing_rows} == {
        (doc_id, policy.version) for doc_id in kept
    }


def test_ablations(ledger):
    stats_by_rule = {
        rule: tuple(stats) for rule, *stats in ablations(ledger, BASE_POLICY).collect()
    }
    assert stats_by_rule["too_few_words"] == (True, 3, 3, 59) and stats_by_rule[
        "shouting"
    ] == (False, 2, 1, 60)
    assert tuple(ablations(ledger, CURRENT_POLICY).first()) == (
        "too_few_words",
        True,
        3,
        2,
        49,
    )
    assert {row.docs_failed for row in ablations(ledger.limit(0)).collect()} == {0}
