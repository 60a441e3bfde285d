"""Tests that similar_words keeps intermediate tables small and is unaffected by size limits, using synthetic posts."""

import random
from itertools import permutations

from hearsay.learning.similarity import similar_words
from hearsay.plans import limits
from hearsay.session import temporary_settings
from tests.compare import assert_results_equal
from tests.rows import post, create_posts_df


def test_each_bigram_is_materialized_once(spark, lexicon, written):
    texts = [f"w{first} w{second}" for first, second in permutations(range(40), 2)]
    similar_words(
        create_posts_df(spark, [post(n, text) for n, text in enumerate(texts)]), lexicon
    ).collect()
    assert max(table.count() for table in written) < 1.1 * len(texts)


def test_duplicate_posts_and_broadcast_limit_do_not_change_results(spark, lexicon):
    rng = random.Random(2)
    texts = [
        "so good indeed",
        "so spiffy indeed",
        "?spiffy",
        "too bad alas",
        "too naff alas",
        "",
        "?!",
    ] * 20
    texts += [
        f"w{rng.randrange(50)} w{rng.randrange(50)} w{rng.randrange(50)}"
        for _ in range(200)
    ]
    posts = [post(n, text) for n, text in enumerate(texts)]
    expected = similar_words(create_posts_df(spark, posts), lexicon).toArrow()
    assert {"spiffy", "naff"} <= set(expected["word"].to_pylist())
    with temporary_settings(spark, {limits.BROADCAST_BYTES.key: "3000"}):
        assert_results_equal(
            similar_words(create_posts_df(spark, posts * 2), lexicon), expected
        )
