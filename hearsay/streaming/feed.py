"""Streaming jobs that consume raw feed lines."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import bitwise_not, col, lit, struct

from hearsay.operators.campaigns import Campaigns, explode_campaigns
from hearsay.operators.lexicon import Lexicon
from hearsay.operators.scoring import validate_word_lists
from hearsay.plans.groups import latest_by_key
from hearsay.plans.shaping import cached, repartition_small_scan
from hearsay.sources import feed, schemas
from hearsay.sources.files import Folder
from hearsay.sources.table import Batch, Table
from hearsay.streaming.job import StreamJob


@dataclass
class FeedIngest(StreamJob):
    """Parse feed lines into a typed, deduplicated posts table, and quarantine malformed lines with a reason."""

    @cached_property
    def posts(self) -> Table:
        """Ingested posts, each with its source ``line_id``."""
        return feed.ingested_posts_table(self.spark, f"{self.folder}/posts")

    @cached_property
    def quarantine(self) -> Table:
        """Non-blank lines that could not be parsed as a post or a notice."""
        return self._table("quarantine", f"{schemas.FEED_LINES}, reason string")

    def apply(self, rows: DataFrame, batch: Batch) -> None:
        with cached(feed.parse_lines(repartition_small_scan(rows, "line_id"))) as lines:
            self.quarantine.append(feed.filter_lines_by_kind(lines, feed.BROKEN), batch)
            self._store(
                feed.with_id_range(feed.filter_lines_by_kind(lines, feed.POST)), batch
            )

    def read(self) -> DataFrame:
        return self.posts.read().drop("line_id", "id_range")

    def _store(self, posts: DataFrame, batch: Batch) -> None:
        self.posts.upsert(posts, batch)


@dataclass
class WithdrawableScores(StreamJob):
    """Score the posts in the feed and apply delete notices, whether they arrive before or after the post.

    A notice overwrites the post's row with a tombstone that takes precedence over every line for that post, so a
    later duplicate cannot restore it. Compacting ``scores`` then removes the post's words from the active files.
    Each row holds all campaigns for its post, so a different set of campaigns needs a separate folder.
    """

    campaigns: Campaigns
    lexicon: Lexicon

    def __post_init__(self):
        validate_word_lists(self.campaigns, self.lexicon)
        if set(Folder(self.spark, self.folder).names("checkpoints")) - {
            self.launch,
            FeedIngest.__name__,
        }:
            raise FileExistsError(
                f"{self.folder} belongs to another job or to other campaigns"
            )

    @property
    def launch(self) -> str:
        return f"{super().launch}-{self.campaigns.digest}"

    @cached_property
    def scores(self) -> Table:
        """One row per post with all its campaigns, so a single tombstone deletes it from every campaign."""
        schema = f"{schemas.SCORED_POSTS}, campaign_ids array<string>, line_id long, withdrawn boolean, id_range long"
        return self._table("scores", schema, ["id_range"], _notice_or_first_line)

    @cached_property
    def withdrawn(self) -> Table:
        """Deleted post ids, each with its first delete notice."""
        schema = "post_id long, line_id long, received_at timestamp, id_range long"
        return self._table("withdrawn", schema, ["id_range"], feed.first_lines)

    def apply(self, rows: DataFrame, batch: Batch) -> None:
        with cached(
            feed.parse_lines(repartition_small_scan(rows, "line_id")).drop("payload")
        ) as lines:
            deleted_id = col("withdrawn_id").alias("post_id")
            deletes = feed.filter_lines_by_kind(lines, feed.DELETE).select(
                deleted_id, "line_id", "received_at"
            )
            # Store posts that match no campaign too: they must take precedence over later lines with the same id.
            posts = self.campaigns.tag(
                feed.first_lines(feed.filter_lines_by_kind(lines, feed.POST))
            )
            scored = self.lexicon.score(posts).withColumn("withdrawn", lit(False))
            tombstones = deletes.withColumn("withdrawn", lit(True))
            self.withdrawn.upsert(feed.with_id_range(deletes), batch)
            self.scores.upsert(
                feed.with_id_range(
                    scored.unionByName(tombstones, allowMissingColumns=True)
                ),
                batch,
            )

    def read(self) -> DataFrame:
        active_scores = explode_campaigns(self.scores.read().filter(~col("withdrawn")))
        return active_scores.select(
            "campaign_id", "post_id", "ts", "lang", *schemas.WORD_COLUMNS, "score"
        )


def _notice_or_first_line(rows: DataFrame) -> DataFrame:
    return latest_by_key(rows, ["post_id"], struct("withdrawn", bitwise_not("line_id")))
