"""Map each word in an array column to its value in a lookup table."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
)

from hearsay.plans.joins import lookup_join
from hearsay.plans.limits import BROADCAST_BYTES, INLINE_WORDS
from hearsay.plans.scratch import materialize
from hearsay.plans.shaping import with_column_evaluated_once

_WORDS_PER_BUCKET = 2


class WordIndex:
    """A ``(scope, word, value)`` lookup table, unique on scope and word. The scope is usually a language.

    Within the size limits, the table is embedded in the plan as a scalar subquery and words are looked up
    inline. This is stateless and needs no shuffle, so it also works on streams. A larger table is joined to
    the exploded words, which works on batches and inside ``foreachBatch``.

    ``is_inline`` indicates which strategy is used. If it is true, ``words`` lists the distinct words.
    """

    def __init__(self, entries: DataFrame, default: Column):
        spark = entries.sparkSession
        self._default = default
        self._entries = entries.select("scope", "word", "value")
        limit = INLINE_WORDS.of(spark)
        head = (
            self._entries.withColumn("hash", F.hash("word")).limit(limit + 1).toArrow()
        )
        self.is_inline = head.num_rows <= limit and head.nbytes <= BROADCAST_BYTES.of(
            spark
        )
        self.words: list[str] | None = None
        if self.is_inline:
            self.words = head["word"].unique().to_pylist()
            self._buckets_by_scope = spark.createDataFrame(_pack_hash_buckets(head))

    def look_up(
        self, df: DataFrame, key: str, scope: Column, words_col: str, output_col: str
    ) -> DataFrame:
        """Add the array ``output_col`` with the value of each word in ``words_col``, or the default if not found.

        Rows with the same ``key`` must be duplicates, and some of those duplicates may be dropped.
        """
        if self.is_inline:
            return self._inline_values(df, scope, words_col, output_col)
        if df.isStreaming:
            raise ValueError(
                f"word lists or keywords exceed {INLINE_WORDS.key} or {BROADCAST_BYTES.key}; "
                "raise the limit, or look them up inside foreachBatch"
            )
        return self._join_values(
            materialize(df.dropDuplicates([key])), key, scope, words_col, output_col
        )

    def _inline_values(
        self, df: DataFrame, scope: Column, words_col: str, output_col: str
    ) -> DataFrame:
        def get_value(buckets: Column, word: Column) -> Column:
            return coalesce(
                buckets[pmod(F.hash(word), size(buckets))][word], self._default
            )

        # A lambda cannot contain a subquery, so the buckets are passed as a column. It is the only expression in its
        # projection and is referenced once, so Catalyst collapses it into the next one and never copies it per row.
        df = with_column_evaluated_once(df, words_col, col(words_col))
        df = df.withColumn(output_col, array(self._buckets_by_scope.scalar()[scope]))
        values = transform(
            output_col,
            lambda buckets: transform(words_col, lambda word: get_value(buckets, word)),
        )
        return df.withColumn(output_col, values[0])

    def _join_values(
        self, df: DataFrame, key: str, scope: Column, words_col: str, output_col: str
    ) -> DataFrame:
        occurrences_df = df.select(
            key, scope.alias("scope"), posexplode(words_col).alias("position", "word")
        )
        values_df = (
            lookup_join(occurrences_df, self._entries, ["scope", "word"], "left")
            .withColumn("value", coalesce("value", self._default))
            .groupBy(key)
            .agg(
                sort_array(collect_list(struct("position", "value")))["value"].alias(
                    output_col
                )
            )
        )
        return df.join(values_df, key, "left").withColumn(
            output_col, coalesce(output_col, array())
        )


def _pack_hash_buckets(entries: pa.Table) -> pa.Table:
    """Pack entries into a single value of type ``map<scope, array<map<word, value>>>``.

    Map lookups in Spark are linear scans, so each scope's words are hash-bucketed into many small maps.
    """
    scopes = entries["scope"].combine_chunks().dictionary_encode()
    scope_count = len(scopes.dictionary)
    buckets_per_scope = (
        entries.num_rows // (max(scope_count, 1) * _WORDS_PER_BUCKET) + 1
    )
    bucket_ids = (
        scopes.indices.to_numpy() * buckets_per_scope
        + entries["hash"].to_numpy() % buckets_per_scope
    )
    sorted_entries = entries.take(np.argsort(bucket_ids))
    offsets = np.searchsorted(
        np.sort(bucket_ids), np.arange(scope_count * buckets_per_scope + 1)
    )
    maps = pa.MapArray.from_arrays(
        offsets,
        sorted_entries["word"].combine_chunks(),
        sorted_entries["value"].combine_chunks(),
    )
    lists = pa.ListArray.from_arrays(
        np.arange(scope_count + 1) * buckets_per_scope, maps
    )
    return pa.table(
        {"buckets": pa.MapArray.from_arrays([0, scope_count], scopes.dictionary, lists)}
    )
