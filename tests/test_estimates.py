"""Tests that estimates stay within their error bounds on inputs too large for the sketches to be exact."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date
from functools import reduce
from statistics import fmean, pstdev, stdev

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit

from hearsay import catalog, score_posts
from hearsay.analytics import estimates
from hearsay.sources.readers import read_any_table
from tests.compare import assert_results_equal, collect_sorted_rows, run_sql
from tests.rows import at, create_df, post, create_posts_df

DAY = 86_400


def test_audience(spark, tmp_path):
    large_dfs = [spark.range(60_000), spark.range(30_000, 100_000)]
    small_dfs = [
        create_df(spark, "id long", zip(authors))
        for authors in ([None], [5, 5, None, 200_000])
    ]
    daily_dfs = [
        df.toDF("author_id").withColumn("ts", lit(at(n * DAY)))
        for n, df in enumerate(large_dfs + small_dfs)
    ]
    sketches = estimates.AudienceSketches(spark, str(tmp_path))
    sketches.write(
        reduce(DataFrame.union, daily_dfs).withColumn("campaign_id", lit("c"))
    )

    days = sketches.daily().orderBy("day").collect()
    assert [day.posts for day in days] == [60_000, 70_000, 1, 4]
    assert [day.authors for day in days] == pytest.approx(
        [60_000, 70_000, 0, 2], rel=0.03
    )
    assert [day.authors_so_far for day in days] == pytest.approx(
        [60_000, 100_000, 100_000, 100_001], rel=0.03
    )
    assert sketches.between(
        date(2024, 1, 2), date(2024, 1, 3)
    ).first().authors == pytest.approx(70_000, rel=0.03)
    assert sketches.table.read().agg(F.max(length("sketch"))).first()[0] < 33_000


def test_frequent_words(spark):
    rng = random.Random(1)
    vocabulary = [f"w{rank}" for rank in range(100_000)]
    words = rng.choices(
        vocabulary, [1 / (rank + 1) for rank in range(len(vocabulary))], k=200_000
    )
    rows = [
        ("c", ["", *words[start : start + 20]]) for start in range(0, len(words), 20)
    ] + [("silent", [""])]
    result = estimates.find_frequent_words(
        create_df(spark, "campaign_id string, neutral_words array<string>", rows)
    ).collect()

    counts, total = Counter(words), len(words)
    assert {(row.campaign_id, row.total) for row in result} == {("c", total)}
    assert {row.word for row in result} >= {
        word for word, n in counts.items() if n >= total / 200
    }
    assert all(
        counts[row.word] >= total / 400
        and abs(row.n - counts[row.word]) <= total / 1000
        for row in result
    )


@pytest.mark.parametrize("size", [1, 2, 3, 7, 20, 21, 100_000])
def test_score_quantiles(spark, size):
    scores = [
        value / 100 for value in random.Random(size).sample(range(1, 200_000), size)
    ]
    df = create_df(
        spark,
        "lang string, ts timestamp, score double",
        [("en", at(0), score) for score in [*scores, 0.0]],
    )
    result = estimates.score_quantiles(df).first()
    assert result.posts == size
    for name, q in estimates.QUANTILES.items():
        rank = sorted(scores).index(result[name])
        assert rank / size <= q + 0.01 and (rank + 1) / size >= q - 0.01


def test_sampled_reputation(spark, tmp_path, phone_campaign, lexicon):
    posts = [
        post(n, "phone " + "good " * (n // 1000) + "bad " * (n % 3))
        for n in range(5000)
    ]

    def estimate_reputation(name: str, rows: list[dict]):
        path = str(tmp_path / name)
        result = estimates.sampled_reputation(
            create_posts_df(spark, rows), phone_campaign, lexicon, path
        ).first()
        return result, read_any_table(spark, path, estimates.SAMPLE_SCHEMA)

    result, sample_df = estimate_reputation("once", posts)
    all_scores = [
        row.score
        for row in score_posts(create_posts_df(spark, posts), lexicon)
        .select("score")
        .collect()
    ]
    sample_scores = [score for _, _, score in collect_sorted_rows(sample_df.distinct())]
    assert (result.posts, result.sampled, len(sample_scores)) == (5000, 1000, 1000)
    assert (result.estimate, result.margin) == pytest.approx(
        (fmean(sample_scores), 1.96 * stdev(sample_scores) / math.sqrt(1000))
    )
    assert abs(result.estimate - fmean(all_scores)) < 5 * pstdev(
        all_scores
    ) / math.sqrt(1000)
    assert_results_equal(
        estimate_reputation("reordered", posts[::-1] + posts[:99])[1], sample_df
    )
    assert tuple(estimate_reputation("small", posts[:3])[0]) == (
        "c1",
        3,
        3,
        pytest.approx(-250 / 3),
        0.0,
    )


@pytest.fixture
def against_exact(spark, sample_dir):
    """Return a function that runs an approximate query and exact SQL, keying each result by its leading columns."""

    def run_queries(name: str, num_key_columns: int, statement: str) -> list[dict]:
        results = catalog.queries()[name](spark, sample_dir), run_sql(
            sample_dir, catalog.resolve_sql_dependencies(statement)
        )
        return [
            {
                row[:num_key_columns]: row[num_key_columns:]
                for row in collect_sorted_rows(result)
            }
            for result in results
        ]

    return run_queries


def test_audience_on_sample_data(against_exact):
    statement = """-- uses: campaign_posts
        SELECT campaign_id, ts::DATE, count(*), count(DISTINCT author_id) FROM campaign_posts GROUP BY ALL
    """
    estimated, exact = against_exact("approx_audience", 2, statement)
    assert estimated.keys() == exact.keys() != set()
    for key, (post_count, author_count) in exact.items():
        assert estimated[key][:2] == (
            post_count,
            pytest.approx(author_count, rel=0.05, abs=2),
        )


def test_frequent_words_on_sample_data(against_exact):
    statement = """-- uses: history
        SELECT campaign_id, word, count(*), (sum(count(*)) OVER (PARTITION BY campaign_id))::BIGINT
        FROM (SELECT campaign_id, unnest(neutral_words) AS word FROM history)
        WHERE word != '' GROUP BY campaign_id, word
    """
    estimated, exact = against_exact("approx_top_words", 2, statement)
    assert (
        estimated.keys()
        >= {key for key, (n, total) in exact.items() if n >= total / 200}
        != set()
    )
    for key, (n, total) in estimated.items():
        assert (
            exact[key] == (pytest.approx(n, abs=total / 1000), total)
            and exact[key][0] >= total / 400
        )


def test_score_quantiles_on_sample_data(against_exact):
    statement = """-- uses: scored_posts
        SELECT lang, ts::DATE, list(score ORDER BY score) FROM scored_posts WHERE score != 0 GROUP BY ALL
    """
    estimated, exact = against_exact("approx_score_quantiles", 2, statement)
    assert estimated.keys() == exact.keys() != set()
    for key, (post_count, *quantiles) in estimated.items():
        [scores] = exact[key]
        assert post_count == len(scores)
        for value, q in zip(quantiles, estimates.QUANTILES.values(), strict=True):
            assert (
                bisect_left(scores, value) / post_count - 0.01
                <= q
                <= bisect_right(scores, value) / post_count + 0.01
            )


def test_sampled_reputation_on_sample_data(against_exact):
    statement = """-- uses: campaign_scores
        SELECT campaign_id, count(*), avg(score), stddev_pop(score) FROM campaign_scores GROUP BY ALL
    """
    estimated, exact = against_exact("sampled_reputation", 1, statement)
    assert estimated.keys() == exact.keys() != set()
    for key, (post_count, mean, stddev) in exact.items():
        tolerance = 5 * stddev / math.sqrt(1000) if post_count > 1000 else 1e-9
        assert estimated[key][:3] == (
            post_count,
            min(post_count, 1000),
            pytest.approx(mean, abs=tolerance),
        )
