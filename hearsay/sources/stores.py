"""Two stores for scored posts: typed rows partitioned by day and campaign, and string cells keyed by row key."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from hearsay.functions import cells, times
from hearsay.operators.history import current_writes
from hearsay.plans.joins import lookup_join
from hearsay.plans.shaping import with_column_evaluated_once
from hearsay.sources import schemas
from hearsay.sources.periods import period_of
from hearsay.sources.table import Batch, Table, get_published_columns

# Partition value for rows that are not partitioned by campaign. It never collides with a campaign's partition.
_SHARED_FOLDER = "shared"

# Day partition for writes whose row key contains no timestamp.
_UNKNOWN_DAY = "unknown"


class ScoredStore:
    """Typed scored rows, partitioned by the UTC day of ``ts`` and then by campaign.

    Posts are deduplicated per day and campaign, so appends are idempotent and any number of job runs can share a
    store without tracking what they wrote. A file per campaign and micro-batch would create too many small files, so
    appends go to one shared partition per day. ``divide`` repartitions them by campaign once the day is over.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str = schemas.CAMPAIGN_SCORES
    ):
        self.table = Table(
            spark,
            path,
            f"{schema}, day date, campaign string",
            ["day", "campaign"],
            _deduplicate,
        )

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "ScoredStore":
        """Open an existing store, detecting whether it holds scored posts or imported history."""
        columns = get_published_columns(spark, path)
        if not {"campaign", "ts", "score"} <= set(columns):
            raise FileNotFoundError(
                f"no store of typed scored rows has been published at {path}"
            )
        return cls(
            spark,
            path,
            schemas.HISTORY if "row_key" in columns else schemas.CAMPAIGN_SCORES,
        )

    def append(
        self, rows: DataFrame, batch: Batch | None = None, rebalance: bool = True
    ) -> None:
        """Append rows that are unique per campaign and post. Rows that are already stored have no effect.

        Disable ``rebalance`` to skip the shuffle when the rows are evenly distributed and belong to a single day.
        """
        self.table.append(
            _with_partition_columns(rows, divided=False),
            batch,
            merged=True,
            rebalance=rebalance,
        )

    def replace(
        self, rows: DataFrame, days: Collection[str] | None = None, divided: bool = True
    ) -> None:
        """Overwrite the whole store, or the given days across all campaigns."""
        self.table.replace(_with_partition_columns(rows, divided), days)

    def replace_campaigns(
        self, rows: DataFrame, campaigns: DataFrame, days: Collection[str]
    ) -> None:
        """Overwrite the given days for each ``campaign_id`` in ``campaigns``."""

        def replace_campaign_rows(stored: DataFrame) -> DataFrame:
            retained = lookup_join(
                stored,
                campaigns.select("campaign_id").distinct(),
                ["campaign_id"],
                "left_anti",
            )
            return _with_partition_columns(retained, divided=True).unionByName(
                _with_partition_columns(rows, divided=True).select(*stored.columns)
            )

        self.table.rewrite(replace_campaign_rows, days)

    def divide(self, days: Collection[str]) -> None:
        """Compact the given days and repartition them by campaign."""
        self.table.rewrite(lambda df: _with_partition_columns(df, divided=True), days)

    def read(
        self, days: Collection[str] | None = None, campaign_id: str | None = None
    ) -> DataFrame:
        """Read the stored rows, pruning partitions by ``days`` and ``campaign_id`` if given."""
        predicate = None
        if campaign_id is not None:
            partition_filter = col("campaign").isin(
                cells.folder_name(lit(campaign_id)), lit(_SHARED_FOLDER)
            )
            predicate = partition_filter & (col("campaign_id") == campaign_id)
        return self.table.read(days, predicate).drop("day", "campaign")


class KeyedStore:
    """Rows of string cells. For each ``row_key``, the highest ``write_id`` wins regardless of arrival order.

    Rows are partitioned by the day encoded in their key, so new writes do not touch old partitions.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(
            spark,
            path,
            f"{schemas.STORE_WRITES}, period long, day string",
            ["day"],
            current_writes,
        )

    def upsert(self, writes: DataFrame, batch: Batch | None = None) -> None:
        """Upsert writes without validating or modifying their keys and cells."""
        self.table.append(with_key_period(current_writes(writes)), batch, merged=True)

    def append(self, writes: DataFrame, batch: Batch | None = None) -> None:
        """Like ``upsert``, but superseded writes stay in the files until the store is compacted."""
        self.table.append(with_key_period(writes), batch)

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Return the latest write for each key."""
        return self.table.read(days).drop("period", "day")


def with_key_period(writes: DataFrame) -> DataFrame:
    """Add the ``period`` and ``day`` columns used by ``KeyedStore``, derived from the row key's timestamp."""
    timestamped = with_column_evaluated_once(
        writes, "key_time", cells.key_time(col("row_key"))
    )
    day = coalesce(times.utc_day("key_time").cast("string"), lit(_UNKNOWN_DAY))
    return timestamped.withColumns({"period": period_of("key_time"), "day": day}).drop(
        "key_time"
    )


def _with_partition_columns(rows: DataFrame, divided: bool) -> DataFrame:
    campaign_partition = (
        cells.folder_name(col("campaign_id")) if divided else lit(_SHARED_FOLDER)
    )
    return rows.withColumns({"day": times.utc_day(), "campaign": campaign_partition})


def _deduplicate(rows: DataFrame) -> DataFrame:
    return rows.dropDuplicates(
        ["day", "campaign_id", "post_id" if "post_id" in rows.columns else "row_key"]
    )
