"""Access to the input tables in a data directory and the derived tables shared by most queries."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hearsay.operators import history, scoring
from hearsay.operators.campaigns import Campaigns, explode_campaigns
from hearsay.operators.lexicon import Lexicon
from hearsay.plans.shaping import coalesce_single_split, repartition_small_scan
from hearsay.sources import schemas
from hearsay.sources.readers import read_stream, read_table

TABLES = {
    "posts": schemas.POSTS,
    "feed_lines": schemas.FEED_LINES,
    "documents": schemas.DOCUMENTS,
    "campaigns": schemas.CAMPAIGNS,
    "lexicon": schemas.LEXICON,
    "lexicon_edits": schemas.LEXICON_EDITS,
    "post_ratings": schemas.POST_RATINGS,
    "store_writes": schemas.STORE_WRITES,
}


class Dataset:
    """Tables stored as files or directories at ``<data_dir>/<name>.parquet``. Only accessed tables must exist."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.data_dir}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table without transformations."""
        return read_table(self.spark, self.path(name), TABLES[name])

    def stream(self, name: str) -> DataFrame:
        """Read a table as a streaming file source."""
        return read_stream(self.spark, self.path(name), TABLES[name])

    @cached_property
    def posts(self) -> DataFrame:
        """All posts, including replayed duplicates."""
        return repartition_small_scan(self.table("posts"), "post_id")

    @cached_property
    def documents(self) -> DataFrame:
        """All long-form documents."""
        return repartition_small_scan(self.table("documents"), "doc_id")

    @cached_property
    def store_writes(self) -> DataFrame:
        """All writes to the keyed store, including superseded versions."""
        return repartition_small_scan(self.table("store_writes"), "row_key")

    @cached_property
    def campaigns(self) -> Campaigns:
        """All campaign launches."""
        return Campaigns(coalesce_single_split(self.table("campaigns")))

    @cached_property
    def lexicon(self) -> Lexicon:
        """The base lexicon, with no edits applied."""
        return Lexicon(coalesce_single_split(self.table("lexicon")))

    @cached_property
    def scored_posts(self) -> DataFrame:
        """Deduplicated, scored posts in supported languages."""
        return scoring.score_posts(self.posts, self.lexicon)

    @cached_property
    def campaign_posts(self) -> DataFrame:
        """One row per campaign and tracked post."""
        return scoring.campaign_posts(self.posts, self.campaigns)

    @cached_property
    def followed_scores(self) -> DataFrame:
        """Deduplicated tracked posts with their scores and ``campaign_ids``."""
        return scoring.score_tracked_posts(self.posts, self.campaigns, self.lexicon)

    @cached_property
    def campaign_scores(self) -> DataFrame:
        """One scored row per campaign and tracked post."""
        return explode_campaigns(self.followed_scores)

    @cached_property
    def history(self) -> DataFrame:
        """The latest rows of the keyed store, parsed into typed columns, with invalid rows excluded."""
        return history.get_latest_typed_rows(self.store_writes)

    @cached_property
    def all_scores(self) -> DataFrame:
        """The union of stored history and newly scored posts on their common columns."""
        common_columns = ["campaign_id", "ts", *schemas.WORD_COLUMNS, "score"]
        return self.history.select(*common_columns).unionByName(
            self.campaign_scores.select(*common_columns)
        )
