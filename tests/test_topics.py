"""Test that topic modeling avoids unnecessary work and size limits do not affect results. All posts are synthetic."""

import random

from hearsay import Campaigns
from hearsay.learning.topics import complaint_topics
from hearsay.plans import limits
from hearsay.session import temporary_settings
from hearsay.sources import schemas
from tests.compare import assert_results_equal
from tests.rows import create_df, post, create_posts_df


def mixed_complaints(spark):
    """Build phone complaints (overlapping topics, several iterations to converge) and bank complaints (one topic)."""
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(80)]
    texts = [f"bad phone {' '.join(rng.sample(vocabulary, 6))}" for _ in range(150)]
    texts += ["bad bank fee"] * 5 + ["weather"] * 100
    posts = [post(post_id, text) for post_id, text in enumerate(texts)]
    return create_posts_df(
        spark, posts + [post(-n, texts[n], repost_of_id=n) for n in range(1, 10)]
    )


def test_converged_campaign_is_skipped_in_later_iterations(spark, lexicon, written):
    campaigns = Campaigns(
        create_df(
            spark, schemas.CAMPAIGNS, [("slow", "en", "phone"), ("quick", "en", "bank")]
        )
    )
    topics_df = complaint_topics(mixed_complaints(spark), campaigns, lexicon)
    assert [
        (row.posts, row.leading_words)
        for row in topics_df.filter("campaign_id = 'quick'").collect()
    ] == [(5, ["fee"])]

    campaign_ids_per_write = [
        {row.campaign_id for row in df.collect()}
        for df in written
        if "campaign_id" in df.columns
    ]
    assert campaign_ids_per_write.count({"slow"}) >= 2


def test_topics_are_unchanged_when_campaign_is_split_into_blocks(
    spark, phone_campaign, lexicon, written
):
    expected_df = complaint_topics(mixed_complaints(spark), phone_campaign, lexicon)
    with temporary_settings(
        spark, {limits.BLOCK_WORDS.key: "60", limits.BROADCAST_BYTES.key: "500"}
    ):
        assert_results_equal(
            complaint_topics(mixed_complaints(spark), phone_campaign, lexicon),
            expected_df,
        )
    assert max(df.count() for df in written if "block" in df.columns) >= 10
