"""Pipeline from raw feed lines to one JSON report per campaign."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from hearsay.functions import times
from hearsay.functions.cells import folder_name
from hearsay.operators import reports
from hearsay.operators.campaigns import Campaigns, explode_campaigns
from hearsay.operators.lexicon import Lexicon
from hearsay.operators.scoring import validate_word_lists
from hearsay.plans.shaping import repartition_small_scan
from hearsay.sources import feed
from hearsay.sources.stores import ScoredStore
from hearsay.sources.table import Batch, Table, merge_by_latest_batch
from hearsay.streaming.feed import FeedIngest


def feed_to_reports(
    lines: DataFrame, folder: str, campaigns: Campaigns, lexicon: Lexicon
) -> DataFrame:
    """Ingest the available feed lines, rescore the affected days, and build a report per campaign.

    Writes ``feed`` (posts and quarantine), ``scores``, ``tallies`` (daily counts), ``reports`` and ``json`` (one
    file per campaign) under ``folder``. If the campaigns or word lists changed since the last run, all days are
    rescored. The job is safe to interrupt at any point and rerun. Returns ``(campaign_id, posts, report)``.
    """
    spark = lines.sparkSession
    validate_word_lists(campaigns, lexicon)
    ingest = _TrackedIngest(spark, f"{folder}/feed").drain(lines)
    daily_counts = Table(
        spark,
        f"{folder}/tallies",
        f"campaign_id string, {reports.COUNTS_SCHEMA}, day date",
        ["day"],
    )

    progress = Table(spark, f"{folder}/progress", "inputs string, batch long")
    inputs_digest = f"{campaigns.digest} {lexicon.digest}"
    changes = ingest.changes.read()
    last_batch_by_digest = dict(progress.read().collect())
    if days := _collect_distinct_values(
        changes.filter(col("batch") > last_batch_by_digest.get(inputs_digest, -1)),
        "day",
    ):
        if last_batch_by_digest.keys() - {inputs_digest}:
            progress.replace(progress.read().limit(0))
        id_ranges = _collect_distinct_values(
            changes.filter(col("day").isin(days)), "id_range"
        )
        posts = feed.first_lines(
            repartition_small_scan(ingest.posts.read_unmerged(id_ranges), "post_id")
        )
        store = ScoredStore(spark, f"{folder}/scores")
        store.replace(
            explode_campaigns(
                lexicon.score(
                    campaigns.follow(posts.filter(times.utc_day().isin(days)))
                )
            ),
            days,
        )
        daily_counts.replace(
            reports.tally(store.table.read(days), ["campaign_id", "day"]), days
        )
        progress.replace(
            changes.agg(
                lit(inputs_digest).alias("inputs"), F.max("batch").alias("batch")
            )
        )

    reports_table = Table(
        spark, f"{folder}/reports", "campaign_id string, posts long, report string"
    )
    campaign_reports = reports.build_campaign_reports_from_counts(
        reports.merge_counts(daily_counts.read(), ["campaign_id"]), campaigns.launches
    )
    reports_table.replace(campaign_reports.withColumn("report", reports.report_json()))

    json_df = reports_table.read().select(
        "report", folder_name(col("campaign_id")).alias("campaign")
    )
    writer = json_df.write.partitionBy("campaign").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.mode("overwrite").text(f"{folder}/json")
    return reports_table.read()


@dataclass
class _TrackedIngest(FeedIngest):
    """A ``FeedIngest`` that also records which days each batch may have changed."""

    @cached_property
    def changes(self) -> Table:
        """Table of the latest batch that affected each day and post id range."""
        return self._table(
            "changes",
            "day date, id_range long, batch long",
            merge=merge_by_latest_batch(["day", "id_range"]),
        )

    def _store(self, posts: DataFrame, batch: Batch) -> None:
        # A new line may supersede a stored one with a different timestamp, moving the post out of its previous day.
        existing = self.posts.read_unmerged(
            _collect_distinct_values(posts, "id_range")
        ).join(posts, "post_id", "left_semi")
        affected = posts.select("ts", "id_range").union(
            existing.select("ts", "id_range")
        )
        self.changes.upsert(
            affected.withColumns({"day": times.utc_day(), "batch": lit(batch.number)}),
            batch,
        )
        super()._store(posts, batch)


def _collect_distinct_values(df: DataFrame, column: str) -> list[str]:
    return [str(value) for value, in df.select(column).distinct().collect()]
