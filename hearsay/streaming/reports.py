"""Incrementally updated streaming reports. Each batch re-ranks words only for the campaigns it affects."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_set,
    inline,
    lit,
    octet_length,
    struct,
    when,
)

from hearsay.functions import scores, times
from hearsay.operators import history, reports
from hearsay.plans.joins import FIELD_BYTES, LookupJoin
from hearsay.plans.scratch import materialize, materialize_with_metrics
from hearsay.sources.periods import periods_to_days, read_periods
from hearsay.sources.stores import KeyedStore, with_key_period
from hearsay.sources.table import Batch, Table, merge_by_sum, merge_by_latest_batch
from hearsay.streaming.job import CountingJob, ScoringJob, StreamJob

_CAMPAIGN_KEYS = ["campaign_id"]
_CAMPAIGN_LANG_KEYS = ["campaign_id", "lang"]


@dataclass
class RunningReport(CountingJob, ScoringJob):
    """Maintain a cumulative report per campaign and language over all posts since the stream started."""

    top: int = reports.TOP_WORDS

    @cached_property
    def tallies(self) -> Table:
        """Counts per campaign and language; each batch appends its partial aggregates."""
        schema = f"campaign_id string, lang string, {reports.COUNTS_SCHEMA}"
        return self._table(
            "tallies",
            schema,
            merge=lambda rows: reports.merge_counts(rows, _CAMPAIGN_LANG_KEYS),
        )

    @cached_property
    def published(self) -> Table:
        """The current reports."""
        return self._table(
            "reports", f"campaign_id string, lang string, {reports.REPORT_SCHEMA}"
        )

    def rows_to_add(self, posts: DataFrame) -> DataFrame:
        report_columns = ["lang", "ts", "score", "positive_words", "negative_words"]
        return self._scores(posts).select(
            "campaign_id", "post_id", "replay_ts", *report_columns
        )

    def add(self, rows: DataFrame, batch: Batch) -> None:
        self.tallies.append(
            reports.tally(rows, _CAMPAIGN_LANG_KEYS), batch, merged=True
        )
        _AffectedCampaigns(rows).publish(
            self.published, self.tallies.read(), _CAMPAIGN_LANG_KEYS, self.top, batch
        )

    def read(self) -> DataFrame:
        return self.published.read()


@dataclass
class IncrementalReport(StreamJob):
    """Incrementally maintain a report per campaign from the writes to a keyed store.

    Overwriting a row retracts its earlier contribution. Rows are counted per minute so that the reported time
    range can also shrink, and the minute counts are rolled up into daily totals for the days a batch affects.
    """

    top: int = reports.TOP_WORDS

    @cached_property
    def store(self) -> KeyedStore:
        """The latest write for each key."""
        return KeyedStore(self.spark, f"{self.folder}/cells")

    @cached_property
    def words(self) -> Table:
        """Occurrence counts per campaign and word."""
        schema = "campaign_id string, polarity string, word string, n long"
        return self._table(
            "words", schema, merge=merge_by_sum(["campaign_id", "polarity", "word"])
        )

    @cached_property
    def minutes(self) -> Table:
        """Row counts and score totals per campaign and minute."""
        schema = "campaign_id string, minute timestamp, n long, cents long, day date"
        return self._table(
            "minutes", schema, ["day"], merge_by_sum(["campaign_id", "minute", "day"])
        )

    @cached_property
    def days(self) -> Table:
        """Daily rollup of ``minutes`` per campaign, with the first and last non-empty minute."""
        schema = "campaign_id string, day date, n long, cents long, first_ts timestamp, last_ts timestamp, batch long"
        return self._table(
            "days", schema, merge=merge_by_latest_batch(["campaign_id", "day"])
        )

    @cached_property
    def published(self) -> Table:
        """The current reports."""
        return self._table("reports", f"campaign_id string, {reports.REPORT_SCHEMA}")

    def apply(self, rows: DataFrame, batch: Batch) -> None:
        latest_writes = with_key_period(history.current_writes(rows))
        writes, metrics = materialize_with_metrics(
            latest_writes, periods=collect_set("period")
        )
        # Write words and minutes first: they depend on the pre-batch state of the store, even on a retry.
        deltas = materialize(
            _compute_deltas(writes, read_periods(self.store.table, metrics["periods"]))
        )
        is_row_total = col("polarity") == reports.ROW_TOTALS
        self.words.append(deltas.filter(~is_row_total), batch, merged=True)
        self.minutes.append(
            deltas.filter(is_row_total).withColumn("day", times.utc_day("minute")),
            batch,
            merged=True,
        )
        self.store.table.append(writes, batch, merged=True)

        affected_campaigns = _AffectedCampaigns(
            history.validate_writes(writes).filter(col("ts").isNotNull())
        )
        minute_totals = affected_campaigns.among(
            self.minutes.read(periods_to_days(metrics["periods"]))
        )
        self.days.append(
            _aggregate_by_day(minute_totals).withColumn("batch", lit(batch.number)),
            batch,
            merged=True,
        )
        count_columns = {
            "polarity": lit(reports.ROW_TOTALS),
            "word": lit(""),
            "scored": col("n"),
        }
        totals = reports.merge_counts(
            self.days.read().withColumns(count_columns), _CAMPAIGN_KEYS
        )
        counts = totals.unionByName(self.words.read(), allowMissingColumns=True).filter(
            col("n") > 0
        )
        affected_campaigns.publish(
            self.published, counts, _CAMPAIGN_KEYS, self.top, batch
        )

    def read(self) -> DataFrame:
        return self.published.read()


class _AffectedCampaigns:
    """The campaigns that have rows in a batch."""

    def __init__(self, rows: DataFrame):
        size_bytes = F.sum(octet_length("campaign_id") + FIELD_BYTES)
        self._campaigns, metrics = materialize_with_metrics(
            rows.select("campaign_id").distinct(), size=size_bytes
        )
        self._bytes = metrics["size"] or 0

    def among(self, rows: DataFrame, how: str = "left_semi") -> DataFrame:
        """Filter ``rows`` to the affected campaigns, or exclude those campaigns if ``how`` is 'left_anti'."""
        return LookupJoin(rows, _CAMPAIGN_KEYS, self._bytes).join(self._campaigns, how)

    def publish(
        self,
        report_table: Table,
        counts: DataFrame,
        keys: list[str],
        top_n: int,
        batch: Batch,
    ) -> None:
        """Replace the affected campaigns' reports with ones rebuilt from their cumulative counts."""
        updated = reports.assemble_reports(
            reports.get_top_counts(self.among(counts), keys, top_n), keys
        )
        report_table.rewrite(
            lambda existing: self.among(existing, "left_anti").unionByName(updated),
            batch=batch,
        )


def _compute_deltas(writes: DataFrame, stored: DataFrame) -> DataFrame:
    """Compute net changes per word and per minute by adding the writes and retracting the stored rows they replace."""
    new_rows = writes.select(
        "row_key", struct(*writes.columns, lit(1).alias("n")).alias("new")
    )
    old_rows = stored.select(
        "row_key", struct(*writes.columns, lit(-1).alias("n")).alias("old")
    )
    # The semi join can broadcast a small batch, which filters the stored rows without shuffling them.
    old_rows = old_rows.join(writes.select("row_key"), "row_key", "left_semi")
    upserts = new_rows.join(old_rows, "row_key", "left").filter(
        "old is null or new.write_id > old.write_id"
    )
    changes = upserts.select(inline(array_compact(array("new", "old"))))
    entries = reports.entries(
        history.select_valid_rows(history.validate_writes(changes), "n"),
        ["campaign_id", "ts", "score", "n"],
    )
    minute = when(
        col("polarity") == reports.ROW_TOTALS, times.period_start("ts", times.MINUTE)
    ).alias("minute")
    sums = F.sum("n").alias("n"), F.sum(col("n") * scores.cents()).alias("cents")
    return entries.groupBy("campaign_id", "polarity", "word", minute).agg(*sums)


def _aggregate_by_day(minute_totals: DataFrame) -> DataFrame:
    non_empty_minute = when(col("n") > 0, col("minute"))
    bounds = F.min(non_empty_minute).alias("first_ts"), F.max(non_empty_minute).alias(
        "last_ts"
    )
    return minute_totals.groupBy("campaign_id", "day").agg(
        F.sum("n").alias("n"), F.sum("cents").alias("cents"), *bounds
    )
