"""Queries that run each operator on a data directory's full ``documents`` table and return one row per document.

Queries whose result can be specified exactly have a DuckDB equivalent of the same name in the ``sql`` directory.
"""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, lit, sha2

from hearsay.llm import quality_rules
from hearsay.llm.byte_pairs import Tokenizer
from hearsay.llm.documents import (
    in_fold,
    read_documents,
    read_labels,
    text_or_empty,
    split_on_whitespace,
)
from hearsay.llm.exact_duplicates import exact_duplicates
from hearsay.llm.language_model import LanguageModel
from hearsay.llm.mixing import plan_mix
from hearsay.llm.near_duplicates import near_duplicates
from hearsay.llm.quality_classifier import QualityModel
from hearsay.llm.sharding import plan_shards, stored_size
from hearsay.llm.substrings import remove_duplicate_substrings
from hearsay.llm.toxicity import ToxicityModel

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SOURCE_WEIGHTS = (1, 2, 3)

# Held-out test fold for each model, as (remainder, divisor).
_TOXICITY_TEST = (0, 5)
_QUALITY_TEST = (1, 3)
_LANGUAGE_TEST = (0, 10)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each text is toxic. Labels for a fifth of the documents are held out."""
    return _classify_documents(
        read_documents(spark, data_dir),
        toxicity_model(spark, data_dir).score("text"),
        _TOXICITY_TEST,
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's main metrics, whether it fails the base policy, and whether it passes the current policy."""
    results = quality_rules.apply_policy(
        quality_rules.evaluate_rules(read_documents(spark, data_dir))
    )
    base_failed = (quality_rules.BASE_POLICY.failures != 0).alias("base_failed")
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return results.select(
        "doc_id", *metric_cols, base_failed, "kept", "failure_bits", "policy_version"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using an 85% similarity threshold on three-word shingles."""
    return near_duplicates(read_documents(spark, data_dir), width=3, percent=85)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document is sampled into a data mix whose source weights cycle through 1, 2, 3."""
    return plan_mix(read_documents(spark, data_dir), SOURCE_WEIGHTS)


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards of roughly equal byte size, clustered by source, language and size."""
    checksum = crc32(text_or_empty().cast("binary")).alias("text_crc32")
    plan = plan_shards(
        read_documents(spark, data_dir),
        24,
        ["source", "lang", stored_size()],
        checksum,
        law="bytes",
    )
    balance_strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return plan.select(
        "doc_id",
        "size",
        "text_crc32",
        balance_strategy,
        "shard",
        "slot",
        grown_shard,
        "curve",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each text is high quality. Labels for a third of the documents are held out."""
    docs = read_documents(spark, data_dir)
    model = QualityModel.train(
        docs, read_labels(spark, data_dir, "quality").filter(~in_fold(*_QUALITY_TEST))
    )
    return _classify_documents(docs, model.score("text"), _QUALITY_TEST)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates and include each text's SHA-256 digest."""
    return exact_duplicates(
        read_documents(spark, data_dir), sha2(text_or_empty(), 256).alias("text_sha256")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's log10 probability under trigram and unigram models trained on 90% of the documents."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(*_LANGUAGE_TEST)
    model = LanguageModel.train(docs.filter(~held_out), order=3)
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.scores("text").alias("scores")
    )
    return scored.select(
        "doc_id",
        "held_out",
        "scores.n_tokens",
        "scores.n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        col("scores.unigram_score").alias("base_score"),
        "scores.score",
        "scores.perplexity",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's token count and the digests of its token ids and decoded text."""
    return tokenize_documents(spark, read_documents(spark, data_dir)).drop("packed_ids")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of 20+ words and return each text's word counts and a digest of the remaining words."""
    remaining_words = array_join(split_on_whitespace(col("text")), " ")
    deduplicated = remove_duplicate_substrings(
        read_documents(spark, data_dir), width=20
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(remaining_words, 256).alias("kept_sha256"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents in ``data_dir``, excluding the held-out fold."""
    labels = read_labels(spark, data_dir, "toxic").filter(~in_fold(*_TOXICITY_TEST))
    return ToxicityModel.train(read_documents(spark, data_dir), labels)


def tokenize_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Tokenize with ``RANK_FILE`` and return ``(doc_id, n_tokens, ids_sha256, decoded_sha256, packed_ids)``."""
    digests = [
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]
    return (
        Tokenizer(spark, RANK_FILE)
        .round_trip(docs)
        .select("doc_id", "n_tokens", *digests, "packed_ids")
    )


def sql_for(name: str) -> str:
    """Load the DuckDB SQL for a query that has an equivalent. The statement reads from a ``documents`` view."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def _classify_documents(
    docs: DataFrame, score: Column, test_fold: tuple[int, int]
) -> DataFrame:
    scored = docs.select(
        "doc_id", in_fold(*test_fold).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))
