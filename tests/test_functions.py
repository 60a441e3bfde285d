"""Tests for the text, score, time and cell column expressions."""

import re
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, size

from hearsay.functions import cells, scores, text, times
from tests.rows import at, create_df


def evaluate(spark, expression, values, data_type="string") -> list:
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    results = df.select(expression(col("value")).alias("result")).toArrow()
    return results["result"].to_pylist()


def assert_maps(spark, expression, expected: dict, data_type="string"):
    assert (
        dict(zip(expected, evaluate(spark, expression, expected, data_type)))
        == expected
    )


def test_text_cleaning(spark):
    expected = {
        "Good ÉTÉ": "good été",
        "one\ntwo\r\nthree": "onetwo\rthree",
        "see http://x.test/a\nswallowed kept": "see  kept",
        "midHTTPword http alone": "mid http alone",
        "ht\ntp://fused": "",
        "ht\U0001f600tp://kept": "http://kept",
        "a\U0001f600b ❤": "ab ❤",
        None: None,
    }
    assert_maps(spark, text.clean, expected)


def test_tokenization(spark):
    expected = {
        "a,b,": ["a", "b"],
        "#a b!": ["", "a", "b"],
        "?!": [],
        "": [""],
        "“a”": ["", "a”"],
        "a❤️b–c»d": ["a", "b", "c", "d"],
        "a\u00a0b_1…": ["a\u00a0b_1…"],
    }
    assert_maps(spark, text.tokens, expected)


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.text(text.DELIMITERS + "ab é”«…\\^~я\u00a0", max_size=8),
        min_size=50,
        max_size=100,
    )
)
def test_tokenization_matches_python_regex_split(spark, texts):
    def split(value: str) -> list[str]:
        stripped = value.rstrip(text.DELIMITERS)
        return (
            re.split(f"[{re.escape(text.DELIMITERS)}]+", stripped)
            if stripped or not value
            else []
        )

    assert evaluate(spark, text.tokens, texts) == [split(value) for value in texts]


def test_long_texts_are_tokenized_without_truncation(spark):
    long_texts = ["я" * 500_000, "! " * 250_000, "a " * 250_000]
    assert evaluate(
        spark, lambda value: size(text.tokens(text.clean(value))), long_texts
    ) == [1, 0, 250_000]


def test_keyword_tokenization_keeps_urls_and_splits_on_newlines(spark):
    assert_maps(
        spark, text.words, {"#A\nb http://c.d": ["a", "b", "http", "c", "d"], "?": []}
    )


def test_hashtags(spark):
    assert_maps(spark, text.hashtags, {"#a x#b ##c # d #a #e❤f": ["a", "b", "c", "e"]})


def test_score_matches_reference_across_word_counts(spark):
    def compute_expected_score(positives: int, negatives: int, neutrals: int) -> float:
        max_count = max(positives, negatives)
        magnitude = (
            50
            if max_count == neutrals
            else 100 if neutrals == 0 else max_count / neutrals * 100
        )
        sign = (positives > negatives) - (positives < negatives)
        return (
            float(
                Decimal(repr(sign * magnitude)).quantize(Decimal("0.01"), ROUND_HALF_UP)
            )
            + 0.0
        )

    grid = [
        (p, n, u)
        for p in range(25)
        for n in (0, 1, 23)
        for u in (*range(35), 160, 4000, 30_000)
    ]
    df = create_df(spark, "p long, n long, u long", grid).select(
        scores.score(*map(col, "pnu"))
    )
    assert [repr(row[0]) for row in df.collect()] == [
        repr(compute_expected_score(*counts)) for counts in grid
    ]


@pytest.mark.parametrize(
    ("values", "mean"),
    [
        ([0.01, 0.0], 0.01),
        ([-0.01, 0.0], -0.01),
        ([-0.01, 0.0, 0.0], 0.0),
        ([0.01] * 10_000 + [0.0] * 10_001, 0.0),
        ([14.37, None], 14.37),
        ([], None),
    ],
)
def test_mean_score_is_exact_and_avoids_negative_zero(spark, values, mean):
    df = create_df(spark, "score double", [(value,) for value in values])
    assert repr(df.agg(scores.mean_score()).first()[0]) == repr(mean)


def test_timestamp_formatting(spark):
    assert_maps(
        spark, times.minute_stamp, {at(3725.9): "2024-01-01-01-02"}, "timestamp"
    )
    assert_maps(
        spark, times.second_stamp, {at(3725.9): "2024-01-01-01:02:05"}, "timestamp"
    )
    expected = {
        at(0): "2024010100000000",
        at(0.0079): "2024010100000007",
        at(0.123): "20240101000000123",
    }
    assert_maps(spark, times.millisecond_stamp, expected, "timestamp")


def test_period_start_is_inclusive_and_handles_pre_epoch_timestamps(spark):
    epoch = -at(0).timestamp()
    expected = {at(29.999999): at(0), at(30): at(30), at(epoch - 1): at(epoch - 30)}
    assert_maps(
        spark,
        lambda ts: times.period_start(ts, 30 * times.SECOND),
        expected,
        "timestamp",
    )


def test_row_key_parsing(spark):
    valid = {
        "c12024010100000007": "c1",
        "2020240101000000007": "20",
        "a\n2024010100000007": "a\n",
    }
    assert_maps(spark, cells.key_campaign, valid)
    assert_maps(spark, cells.key_time, dict.fromkeys(valid, at(0.007)))
    invalid = [
        "2024010100000007",
        "c2024023000000007",
        "c2024010100006007",
        "c1924010100000007",
        "c202401010000007",
    ]
    assert_maps(spark, cells.key_time, dict.fromkeys(["", *invalid]))


def test_score_cell_formatting_and_parsing(spark):
    expected = {
        0.0: "0.0",
        12.5: "12.5",
        -33.33: "-33.33",
        100.0: "100.0",
        2e7: "20000000.0",
    }
    assert_maps(spark, cells.score_cell, expected, "double")
    malformed = ["12,5", "NaN", "", "5", "1.234", "1.0\n"]
    assert_maps(spark, cells.parse_score, {"-33.33": -33.33} | dict.fromkeys(malformed))


def test_folder_names_are_path_safe_and_unique(spark):
    names = evaluate(
        spark,
        cells.folder_name,
        ["c1", "C1", "7", "007", "", "é/=:", "../x", "x" * 500, "x" * 501],
    )
    assert len(set(names)) == len(names)
    assert all(re.fullmatch(r"[a-z0-9_-]{1,60}", name) for name in names)
