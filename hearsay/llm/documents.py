"""Read documents, assign them unique keys, and filter or replicate them by key."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    crc32,
    explode,
    isnull,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    struct,
    xxhash64,
)

from hearsay.plans.joins import FIELD_BYTES, LookupJoin
from hearsay.plans.scratch import materialize_with_count
from hearsay.sources.files import Folder

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Key columns that identify a document in the operators' narrow intermediate tables.
KEY = ["id", "variant"]

_MAX_ID = 2**63 - 1

# Spark's minimum file split size. Less data than this per core leaves cores idle.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it if it is too small to give every core a split."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    num_cores = spark.sparkContext.defaultParallelism
    is_small = (
        Folder(spark, data_dir).size_in_bytes("documents.parquet")
        < num_cores * _MIN_SPLIT_BYTES
    )
    return docs.repartition(num_cores) if is_small else docs


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read ``(doc_id, label)`` from the ``labels`` table, using ``label_col`` as the label."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").select(
        "doc_id", col(label_col).alias("label")
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def sanitize_utf8(text: Column | str) -> Column:
    """Replace invalid UTF-8 bytes with U+FFFD and nulls with empty strings."""
    return make_valid_utf8(coalesce(text, lit("")))


def split_on_whitespace(text: Column) -> Column:
    """Split text into non-empty tokens on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``num_folds`` is ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


class DocumentKey:
    """Unique document key that lets operators select documents without shuffling their text.

    The key is normally ``doc_id``. If any id is null or duplicated, a hash of the text and any ``extra_cols`` is
    added. ``columns`` holds the two non-null expressions, aliased to the names in ``KEY``.
    """

    def __init__(self, docs: DataFrame, *extra_cols: Column | str):
        self._docs = docs
        self._is_ambiguous = (
            docs.groupBy("doc_id").count().filter("doc_id is null or count > 1").count()
            > 0
        )
        variant = (
            xxhash64(isnull("doc_id"), text_or_empty(), *extra_cols)
            if self._is_ambiguous
            else lit(0)
        )
        self.columns = [
            coalesce("doc_id", lit(_MAX_ID)).alias("id"),
            variant.cast("long").alias("variant"),
        ]

    def rows(self) -> DataFrame:
        """Return one row per document, with the ``KEY`` columns and all original columns in a ``row`` struct."""
        return self.each_once(
            self._docs.select(*self.columns, struct("*").alias("row"))
        )

    def each_once(self, df: DataFrame) -> DataFrame:
        """Deduplicate a DataFrame derived from the documents on ``KEY``. No-op if all ids are unique and non-null."""
        return df.dropDuplicates(KEY) if self._is_ambiguous else df

    def take(self, copy_counts: DataFrame) -> DataFrame:
        """Replicate each document, with all its columns, according to ``(KEY, copies)``. Defaults to one copy."""
        overrides, num_overrides = materialize_with_count(
            copy_counts.filter(col("copies") != 1).select(*KEY, "copies")
        )
        joined = LookupJoin(self.rows(), KEY, num_overrides * 3 * FIELD_BYTES).join(
            overrides, "left"
        )
        copies = coalesce(col("copies").cast("int"), lit(1))
        return joined.select("row", explode(array_repeat(lit(True), copies))).select(
            "row.*"
        )

    def without(self, excluded_keys: DataFrame) -> DataFrame:
        """Return each document once with all its columns, except those in ``excluded_keys`` (one row per ``KEY``)."""
        return self.take(excluded_keys.select(*KEY, lit(0).alias("copies")))
