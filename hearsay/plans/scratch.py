"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from hearsay.session import is_local
from hearsay.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Make a new folder under ``spark.checkpoint.dir`` that lasts until its scope or the application ends."""
    return _create_folder(spark, label, _scope.get())


def create_app_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a scratch folder that is kept until the application ends, even when called within a scope."""
    return _create_folder(spark, label, None)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in this context on exit, so long-running streams do not accumulate them."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, to reuse the result or truncate its lineage."""
    return _written(rows, _scope.get())


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of the context. Tables materialized inside it keep their usual lifetime."""
    with ExitStack() as scope:
        yield _written(rows, scope)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and return it with the aggregate metrics observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(value.alias(name) for name, value in metrics.items())
        )
    )
    return materialized_df, observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with its row count."""
    materialized_df, metrics = materialize_with_metrics(rows, rows_written=count("*"))
    return materialized_df, metrics["rows_written"]


def _written(rows: DataFrame, scope: ExitStack | None) -> DataFrame:
    spark = rows.sparkSession
    path = _create_folder(spark, "step", scope)
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _create_folder(spark: SparkSession, label: str, scope: ExitStack | None) -> str:
    root = Folder(spark, _get_checkpoint_root(spark))
    name = root.new_subfolder(f"hearsay-{label}-")
    if scope:
        scope.callback(root.discard, name)
    else:
        root.discard_at_exit(name)
    return f"{root.path}/{name}"


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hearsay-"))
    return sc.getCheckpointDir()
