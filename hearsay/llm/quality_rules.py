"""Heuristic quality rules, with failures recorded in a per-document bitmask.

Metrics are computed once per text, and each failed rule sets one bit of ``failure_bits``. A policy is a mask over
those bits, so stored results can be re-evaluated under a new policy or used for rule ablations without rereading
the text. Rule evaluation uses only built-in Spark functions and requires no shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    flatten,
    get,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from hearsay.llm.documents import WORD_PATTERN, text_or_empty, split_on_whitespace
from hearsay.plans.shaping import with_column_evaluated_once

# Failure condition for each rule. A rule's position is its bit in stored results, so append new rules at the end.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines and 100 * dup_line_chars > 30 * word_chars",
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "shouting": "100 * n_capitals > 40 * word_chars",
    "few_letters": "100 * n_non_letters > 40 * word_chars",
}

_RULE_BITS = {name: 1 << index for index, name in enumerate(RULES)}
_SYMBOL_PATTERN = "[#*$%&|<>]"
_WINDOW_WORDS = 3


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules that a text must pass to be kept. Published versions must not change."""

    version: int
    rules: tuple[str, ...]

    @property
    def failures(self) -> Column:
        """The ``failure_bits`` column masked to this policy's rules."""
        return col("failure_bits").bitwiseAND(
            sum(_RULE_BITS[name] for name in set(self.rules))
        )


BASE_POLICY = Policy(1, ("too_few_words", "repeated_words"))
LAYOUT_POLICY = Policy(2, (*BASE_POLICY.rules, "many_symbols", "repeated_lines"))
CURRENT_POLICY = Policy(
    3, (*LAYOUT_POLICY.rules, "odd_word_length", "shouting", "few_letters")
)


def evaluate_rules(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the quality metrics and ``failure_bits`` for every input row.

    A null or empty text has all-zero metrics and fails only ``too_few_words``. Long texts are not truncated, and a
    value exactly at a rule's threshold passes. Duplicate rows and null ids get no special handling. Other columns
    are ignored, and empty input returns no rows.
    """
    text = col("text")
    df = with_column_evaluated_once(
        docs.select("doc_id", text_or_empty()), "words", split_on_whitespace(text)
    )
    df = with_column_evaluated_once(
        df, "lines", F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    )
    df = with_column_evaluated_once(df, "first_lines", array_distinct("lines"))
    metrics = {
        "n_words": size("words"),
        "word_chars": _total_length("words"),
        "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
        "n_dup_lines": size("lines") - size("first_lines"),
        "n_repeat_words": _words_in_repeated_windows(col("words")),
        "n_lines": size("lines"),
        "dup_line_chars": _total_length("lines") - _total_length("first_lines"),
        "n_capitals": _total_length(regexp_extract_all(text, lit(r"\p{Lu}+"), 0)),
        "n_non_letters": length(
            regexp_replace(text, r"[\p{L}\p{M}\x20\x09-\x0D]+", "")
        ),
    }
    metrics_struct = struct(
        *(value.cast("long").alias(name) for name, value in metrics.items())
    )
    failure_bits = sum(
        when(expr(condition), _RULE_BITS[name]).otherwise(0)
        for name, condition in RULES.items()
    )
    metrics_df = with_column_evaluated_once(df, "measures", metrics_struct).select(
        "doc_id", "measures.*"
    )
    return metrics_df.withColumn("failure_bits", failure_bits.cast("long"))


def apply_policy(rule_results: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add ``kept`` and ``policy_version`` columns to the output of ``evaluate_rules``."""
    return rule_results.withColumns(
        {"kept": policy.failures == 0, "policy_version": lit(policy.version)}
    )


def ablations(rule_results: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Return each rule's marginal impact as ``(rule, in_policy, docs_failed, docs_decided, words_decided)``.

    The ``*_decided`` columns cover texts that fail this rule and no other rule in the policy. These texts would be
    kept if the rule were removed from the policy, or dropped if it were added.
    """
    bitmask_counts = rule_results.groupBy("failure_bits").agg(
        count("*").alias("docs"), F.sum("n_words").alias("words")
    )

    def sum_if(column: str, condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col(column))), lit(0))

    def summarize_rule(name: str) -> Column:
        failed = col("failure_bits").bitwiseAND(_RULE_BITS[name]) != 0
        is_only_failure = failed & (policy.failures.bitwiseAND(~_RULE_BITS[name]) == 0)
        return struct(
            lit(name).alias("rule"),
            lit(name in policy.rules).alias("in_policy"),
            sum_if("docs", failed).alias("docs_failed"),
            sum_if("docs", is_only_failure).alias("docs_decided"),
            sum_if("words", is_only_failure).alias("words_decided"),
        )

    return bitmask_counts.agg(array(*map(summarize_rule, RULES)).alias("rules")).select(
        inline("rules")
    )


def _total_length(strings: Column | str) -> Column:
    return length(array_join(strings, ""))


def _words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once in the text.

    Candidates are found by sorting integers that pack a hash and a position. Only those few are compared as strings.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_WINDOW_WORDS)]

    def pack_hash_and_start(start: Column) -> Column:
        return shiftleft(xxhash64(*get_ngram(start)), 32) + start

    def unpack_candidate(candidate: Column) -> Column:
        start = candidate.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("window"), start.alias("start")
        )

    starts = sequence(lit(0), size(words) - _WINDOW_WORDS)
    candidates = _filter_duplicates_by_key(
        transform(starts, pack_hash_and_start), lambda value: shiftright(value, 32)
    )
    repeated = _filter_duplicates_by_key(
        transform(candidates, unpack_candidate), lambda value: value["window"]
    )
    covered = transform(
        repeated["start"],
        lambda start: array(*(start + offset for offset in range(_WINDOW_WORDS))),
    )
    return when(
        size(words) > _WINDOW_WORDS, size(array_distinct(flatten(covered)))
    ).otherwise(0)


def _filter_duplicates_by_key(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the array elements whose key occurs more than once. Sorting the values must make equal keys adjacent."""

    def keep_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda value, i: (key(value) == key(get(sorted_values, i - 1)))
            | (key(value) == key(get(sorted_values, i + 1))),
        )

    # Bind the sorted array to a lambda variable so that Spark does not re-sort it for every element.
    return transform(array(sort_array(values)), keep_adjacent_duplicates)[0]
