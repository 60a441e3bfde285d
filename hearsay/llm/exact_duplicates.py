"""Exact deduplication by progressive refinement: compare length, then prefix hash, then SHA-256.

Each stage checks only the candidates left by the previous one, and no text is shuffled. Texts are not normalized, and
null is treated as empty. Among duplicates, the largest ``doc_id`` is kept; a null id has the lowest priority.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    pmod,
    sha2,
    shiftright,
    struct,
    substring,
    unhex,
    xxhash64,
)

from hearsay.llm.documents import KEY, DocumentKey, text_or_empty
from hearsay.plans.joins import FIELD_BYTES, LookupJoin
from hearsay.plans.scratch import materialize, materialize_with_count

PREFIX_BYTES = 256

# Maximum number of 64-bit words in the broadcast bitset of candidate groups, regardless of corpus size.
_BITSET_WORDS = 1 << 20


def exact_duplicates(
    docs: DataFrame, *extra_cols: Column, prefix_bytes: int = PREFIX_BYTES
) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept)`` and any ``extra_cols`` for every input row.

    Repeated rows all count toward ``group_size`` and get the same ``kept`` value. Texts are compared in full.
    Other columns are ignored, and empty input produces no rows.
    """
    doc_key = DocumentKey(docs)
    duplicates, num_duplicates = materialize_with_count(
        _find_duplicate_groups(docs, doc_key, prefix_bytes).drop("doc_id")
    )
    keyed_docs = docs.select(
        *doc_key.columns, "doc_id", struct(*extra_cols).alias("extra")
    )
    joined = LookupJoin(keyed_docs, KEY, num_duplicates * 4 * FIELD_BYTES).join(
        duplicates, "left"
    )
    keep_id = coalesce("keep_id", "doc_id")
    return joined.select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
        "extra.*",
    )


def drop_exact_duplicates(
    docs: DataFrame, prefix_bytes: int = PREFIX_BYTES
) -> DataFrame:
    """Keep one row per distinct text, with all columns unchanged. Repeated rows are also deduplicated."""
    doc_key = DocumentKey(docs)
    return doc_key.without(
        _find_duplicate_groups(docs, doc_key, prefix_bytes).filter(
            "not doc_id <=> keep_id"
        )
    )


def find_duplicate_candidates(
    docs: DataFrame, *columns: Column, prefix_bytes: int = PREFIX_BYTES
) -> DataFrame:
    """Return ``text`` and the given ``columns`` for rows whose length and prefix match another row's.

    The bitset filter allows a few false positives. Each costs one extra hash, whereas a join would shuffle every text.
    """
    text = text_or_empty()
    length = octet_length(text)
    prefix_hash = xxhash64(
        length, substring(text.cast("binary"), 1, prefix_bytes)
    ).alias("head")
    fingerprints = materialize(docs.select(length.alias("length"), prefix_hash))
    duplicate_lengths, num_lengths = materialize_with_count(
        _find_duplicate_values(fingerprints, "length")
    )
    duplicate_hashes = _find_duplicate_values(
        LookupJoin(fingerprints, ["length"], num_lengths * FIELD_BYTES).join(
            duplicate_lengths, "left_semi"
        ),
        "head",
    )

    word_index = pmod(shiftright("head", 6), lit(_BITSET_WORDS))
    bit_mask = expr("shiftleft(1L, int(head & 63))")
    bitset = duplicate_hashes.groupBy(word_index.alias("word")).agg(
        bit_or(bit_mask).alias("bits")
    )
    joined = docs.select(*columns, text, prefix_hash).join(
        broadcast(bitset), word_index == col("word")
    )
    return joined.filter(bit_mask.bitwiseAND(col("bits")) != 0).drop(
        "head", "word", "bits"
    )


def _find_duplicate_groups(
    docs: DataFrame, doc_key: DocumentKey, prefix_bytes: int
) -> DataFrame:
    """Return one ``(KEY, doc_id, keep_id, group_size)`` row per document whose text appears in multiple rows."""
    candidates = find_duplicate_candidates(
        docs, *doc_key.columns, col("doc_id"), prefix_bytes=prefix_bytes
    )
    digests = materialize(
        candidates.groupBy(
            *KEY, "doc_id", unhex(sha2("text", 256)).alias("digest")
        ).count()
    )
    groups, num_groups = materialize_with_count(
        digests.groupBy("digest")
        .agg(F.max("doc_id").alias("keep_id"), F.sum("count").alias("group_size"))
        .filter("group_size > 1")
    )
    return (
        LookupJoin(digests, ["digest"], num_groups * 7 * FIELD_BYTES)
        .join(groups)
        .drop("digest", "count")
    )


def _find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(column).count().filter("count > 1").select(column)
