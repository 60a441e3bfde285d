"""Versioned Parquet tables with atomic commits.

Spark's file writers cannot overwrite or upsert rows atomically, so every change is written to a new directory and
then committed by adding a small version file that lists the active directories. Readers never see a partial
change, and a job that fails midway leaves the table unchanged.
"""

import json
import time
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from hearsay.plans.groups import latest_by_key, sum_by_key
from hearsay.plans.shaping import create_empty_df
from hearsay.session import temporary_settings
from hearsay.sources.files import Folder

Transform = Callable[[DataFrame], DataFrame]

# How long replaced files are retained for active readers, and an uncommitted write is assumed to be in progress.
RETENTION = timedelta(days=1)

_WRITE = "write="
_VERSIONS = "versions"

# Old version files expire sooner because they are needed only briefly and every read lists them.
_VERSION_RETENTION = timedelta(minutes=10)

# With nested partitions, run time depends on file count rather than size, so write from all tasks and list in parallel.
_MULTI_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1",
}

# Single-partition writes need no sort by partition. Spark falls back to sorting once this many files are open.
_SINGLE_PARTITION_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "2"}


class Batch(NamedTuple):
    """A micro-batch identifier. Tables record the last committed batch of each stream and ignore replays."""

    stream: str
    number: int


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has already replaced the same rows."""


class _PartitionWrite(NamedTuple):
    """One write's output in one partition: ``merged`` if it has one row per key, ``added`` if it was appended."""

    path: str
    merged: bool
    added: bool
    is_summary: bool = False

    @property
    def folder(self) -> str:
        return self.path.partition("/")[0]

    @property
    def division(self) -> str:
        return self.path.partition("/")[2].partition("=")[2]


class _Version(NamedTuple):
    number: int
    columns: list[str]
    parts: list[_PartitionWrite]
    batches: dict[str, int]

    @property
    def path(self) -> str:
        return f"{_VERSIONS}/{self.number:012}.json"


class Table:
    """A persistent table. Partitions are identified by the value of the first partition column, such as the day.

    Passing a ``merge`` function makes it a keyed, merge-on-read table. The function must reduce rows to one per key
    and be commutative and associative, and a key must stay in one partition. Each change writes only its own rows,
    which are merged with existing rows at read time until ``compact`` persists the result.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
        merge: Transform | None = None,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = StructType.fromDDL(schema)
        self._partition_by = list(partition_by)
        self._merge_rule = merge
        self._settings = _MULTI_PARTITION_CONF if len(partition_by) > 1 else {}
        self._replaced_at: dict[str, float] = {}

    @property
    def is_merged_whole(self) -> bool:
        """Whether reads must merge the entire table because it is keyed but unpartitioned."""
        return bool(self._merge_rule) and not self._partition_by

    def divisions(self) -> list[str]:
        """Return the sorted values of the partitions that contain rows."""
        return sorted({part.division for part in self._parts()})

    def summarised_divisions(self) -> list[str]:
        """Return the sorted values of the partitions that contain summaries."""
        return sorted({part.division for part in self._all_parts() if part.is_summary})

    def read(
        self, partitions: Collection[str] | None = None, where: Column | None = None
    ) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later commits do not affect the result.

        ``where`` is applied before merging, so it must match either all rows of a key or none. Only the partitions
        that need merging are shuffled.
        """
        return self._scan_merged(self._parts(partitions), where)

    def read_unmerged(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the rows as stored, including superseded ones."""
        return self._scan(self._parts(partitions))

    def read_with_summaries(self, schema: str) -> tuple[DataFrame, DataFrame]:
        """Read the current rows and the summaries written by ``summarise`` from the same snapshot."""
        parts = _read_latest_version(self._folder).parts
        df = self._scan_merged([part for part in parts if not part.is_summary])
        return df, self._scan(
            [part for part in parts if part.is_summary],
            schema=StructType.fromDDL(schema),
        )

    def append(
        self,
        df: DataFrame,
        batch: Batch | None = None,
        merged: bool = False,
        rebalance: bool = True,
    ) -> None:
        """Append rows without merging them. Set ``merged`` only if ``df`` already has one row per key.

        Without ``rebalance``, each task writes its own rows, which suits evenly distributed data for one partition.
        """
        if not self._holds(batch):
            self._publish(
                self._write(df, merged, added=True, rebalance=rebalance), [], batch
            )

    def upsert(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Merge the incoming rows by key, then append them."""
        self.append(self._merge_rule(self._conform(df)), batch, merged=True)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        batch: Batch | None = None,
    ) -> None:
        """Overwrite the table or the given partitions with ``df``, which must have one row per key."""
        if not self._holds(batch):
            self._swap(self._all_parts(partitions), df, batch)

    def rewrite(
        self,
        transform: Transform,
        partitions: Collection[str] | None = None,
        batch: Batch | None = None,
    ) -> None:
        """Overwrite the stored rows with the result of ``transform``. Concurrent appends are preserved."""
        if not self._holds(batch):
            parts = self._parts(partitions)
            self._swap(parts, transform(self._scan_merged(parts)), batch)

    def summarise(self, aggregate: Transform, partitions: Collection[str]) -> None:
        """Replace the given partitions' rows with the summary from ``aggregate``. Concurrent appends are preserved."""
        if parts := self._parts(partitions):
            paths = self._write_files(
                aggregate(self._scan_merged(parts)), self._partition_by[:1]
            )
            self._publish(
                [
                    _PartitionWrite(path, merged=True, added=False, is_summary=True)
                    for path in paths
                ],
                parts,
                None,
            )

    def compact(self, only_added: bool = False) -> None:
        """Compact partitions that have multiple or unmerged writes, dropping superseded rows.

        ``only_added`` skips the output of earlier compactions, making this cheap enough to run often.
        """
        if parts := _unmerged_parts(
            [part for part in self._parts() if part.added or not only_added]
        ):
            self._swap(parts, self._scan_merged(parts))

    def clean_up(self, retention: timedelta = RETENTION) -> None:
        """Delete files this instance wrote, then replaced at least ``retention`` ago. For others, see ``leftovers``."""
        for name, replaced_at in list(self._replaced_at.items()):
            ttl = (
                min(retention, _VERSION_RETENTION)
                if name.startswith(_VERSIONS)
                else retention
            )
            if replaced_at <= time.monotonic() - ttl.total_seconds():
                self._folder.discard(name)
                del self._replaced_at[name]

    def _holds(self, batch: Batch | None) -> bool:
        return batch is not None and batch.number <= _read_latest_version(
            self._folder
        ).batches.get(batch.stream, -1)

    def _parts(
        self, partitions: Collection[str] | None = None
    ) -> list[_PartitionWrite]:
        return [part for part in self._all_parts(partitions) if not part.is_summary]

    def _all_parts(
        self, partitions: Collection[str] | None = None
    ) -> list[_PartitionWrite]:
        return [
            part
            for part in _read_latest_version(self._folder).parts
            if partitions is None or part.division in partitions
        ]

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *(f"cast(`{f.name}` as {f.dataType.simpleString()})" for f in self._schema)
        )

    def _scan(
        self,
        parts: list[_PartitionWrite],
        where: Column | None = None,
        schema: StructType | None = None,
    ) -> DataFrame:
        schema = schema or self._schema
        if not parts:
            return create_empty_df(self._spark, schema)
        reader = self._spark.read.schema(schema).option("basePath", self._folder.path)
        with temporary_settings(self._spark, self._settings):
            df = reader.parquet(*(f"{self._folder.path}/{part.path}" for part in parts))
        return (df if where is None else df.filter(where)).selectExpr(*schema.names)

    def _scan_merged(
        self, parts: list[_PartitionWrite], where: Column | None = None
    ) -> DataFrame:
        parts_to_merge = _unmerged_parts(parts) if self._merge_rule else []
        merged_df = self._scan(sorted(set(parts) - set(parts_to_merge)), where)
        return (
            merged_df.unionByName(self._merge_rule(self._scan(parts_to_merge, where)))
            if parts_to_merge
            else merged_df
        )

    def _swap(
        self, parts: list[_PartitionWrite], df: DataFrame, batch: Batch | None = None
    ) -> None:
        self._publish(self._write(df, merged=True, added=False), parts, batch)

    def _write(
        self, df: DataFrame, merged: bool, added: bool, rebalance: bool = True
    ) -> list[_PartitionWrite]:
        paths = self._write_files(self._conform(df), self._partition_by, rebalance)
        return [
            _PartitionWrite(path, merged or not self._merge_rule, added)
            for path in paths
        ]

    def _write_files(
        self, df: DataFrame, partition_by: list[str], rebalance: bool = True
    ) -> list[str]:
        write_dir = self._folder.new_subfolder(_WRITE)
        # Rebalancing avoids small files within each partition and splits partitions that are too large for one task.
        writer = (
            df.hint("rebalance", *partition_by) if rebalance else df
        ).write.partitionBy(partition_by)
        with temporary_settings(
            df.sparkSession, self._settings if rebalance else _SINGLE_PARTITION_CONF
        ):
            writer.mode("append").parquet(f"{self._folder.path}/{write_dir}")
        paths = (
            [f"{write_dir}/{name}" for name in self._folder.names(write_dir)]
            if partition_by
            else [write_dir]
        )
        if not paths:
            self._folder.discard(write_dir)
        return paths

    def _publish(
        self,
        added: list[_PartitionWrite],
        removed: list[_PartitionWrite],
        batch: Batch | None,
    ) -> None:
        """Commit the next version, retrying if another writer commits that version number first."""
        while True:
            base_version = _read_latest_version(self._folder)
            if base_version.number and base_version.columns != self._schema.names:
                raise ValueError(
                    f"{self._folder.path} holds another kind of table, with the columns {base_version.columns}"
                )
            if not set(removed) <= set(base_version.parts):
                raise ConcurrentWriteError(self._folder.path)
            parts = sorted(set(base_version.parts) - set(removed)) + added
            batches = base_version.batches | (
                {batch.stream: batch.number} if batch else {}
            )
            new_version = _Version(
                base_version.number + 1, self._schema.names, parts, batches
            )
            if self._folder.create_text(
                new_version.path, json.dumps(new_version._asdict())
            ):
                break
        active_dirs = {part.folder for part in parts}
        stale_paths = {
            base_version.path,
            *(
                part.path if part.folder in active_dirs else part.folder
                for part in removed
            ),
        }
        self._replaced_at |= dict.fromkeys(
            filter(self._folder.made, stale_paths), time.monotonic()
        )


def merge_by_latest_batch(keys: Sequence[str]) -> Transform:
    """Return a merge function that keeps the row with the highest ``batch`` number for each key."""
    return lambda df: latest_by_key(df, keys, "batch")


def merge_by_sum(keys: Sequence[str]) -> Transform:
    """Return a merge function that sums all non-key columns for each key."""
    return lambda df: sum_by_key(df, keys)


def get_published_columns(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of the table at ``path``, or an empty list if it has no commits."""
    return _read_latest_version(Folder(spark, path)).columns


def leftovers(
    spark: SparkSession, path: str, retention: timedelta = RETENTION
) -> list[str]:
    """List directories not referenced by the latest version, excluding those modified within ``retention``."""
    root = Folder(spark, path)
    parts = _read_latest_version(root).parts
    orphan_dirs = {name for name in root.names() if name.startswith(_WRITE)} - {
        part.folder for part in parts
    }
    for write_dir in {part.folder for part in parts if part.division}:
        orphan_dirs |= {
            f"{write_dir}/{partition}" for partition in root.names(write_dir)
        }
    orphan_dirs -= {part.path for part in parts}
    return sorted(
        f"{root.path}/{name}" for name in orphan_dirs if root.age(name) >= retention
    )


def _read_latest_version(root: Folder) -> _Version:
    name = root.last_name(f"{_VERSIONS}/*.json")
    if name is None:
        return _Version(0, [], [], {})
    metadata = json.loads(root.read_text(f"{_VERSIONS}/{name}"))
    return _Version(
        **metadata | {"parts": [_PartitionWrite(*part) for part in metadata["parts"]]}
    )


def _unmerged_parts(parts: list[_PartitionWrite]) -> list[_PartitionWrite]:
    """Return the parts that share a partition with another part or may contain duplicate keys."""
    write_counts = Counter(part.division for part in parts)
    return [
        part for part in parts if write_counts[part.division] > 1 or not part.merged
    ]
