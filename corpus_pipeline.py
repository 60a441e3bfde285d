"""Convert raw documents to token ids: filter toxic texts, remove exact and near duplicates, mix sources, and tokenize.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUTPUT

Each stage consumes the full output of the previous stage, and all but the last preserve their input columns,
regardless of column names. Null and empty texts pass the toxicity filter, are treated as identical by exact
deduplication, and are dropped during mixing. Exact deduplication collapses duplicate rows into one. Every stage
accepts an empty DataFrame.
"""

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from hearsay import build_session
from hearsay.llm import queries
from hearsay.llm.documents import read_documents
from hearsay.llm.exact_duplicates import drop_exact_duplicates
from hearsay.llm.mixing import mix_sources
from hearsay.llm.near_duplicates import drop_near_duplicates
from hearsay.llm.toxicity import drop_toxic
from hearsay.plans.scratch import materialize, scratch_scope, staged


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the labelled documents in ``data_dir``."""
    return drop_toxic(docs, queries.toxicity_model(spark, data_dir))


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents by exact text match, keeping the one with the largest id."""
    return drop_exact_duplicates(docs)


def without_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Cluster near duplicates at 80% five-word shingle overlap and keep the document with the smallest id in each."""
    return drop_near_duplicates(docs, width=5, percent=80)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample documents to match the source weights (1, 2, 3, repeating), with at most three copies of each."""
    return mix_sources(docs, queries.SOURCE_WEIGHTS)


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and return token ids with digests of the ids and the decoded text."""
    return queries.tokenize_documents(spark, docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("mixing", mixed),
    ("byte_pair_encoding", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline stages on the ``documents`` table.

    Each intermediate result is checkpointed to ``spark.checkpoint.dir`` as Parquet, read back, and deleted once the
    next result is written.
    """
    docs = read_documents(spark, data_dir)
    *preprocessing_stages, encode = (stage for _, stage in STAGES)
    with ExitStack() as current_checkpoint:
        for stage in preprocessing_stages:
            with ExitStack() as next_checkpoint, scratch_scope():
                docs = next_checkpoint.enter_context(
                    staged(stage(spark, docs, data_dir))
                )
                current_checkpoint.close()
                current_checkpoint.push(next_checkpoint.pop_all())
        return materialize(encode(spark, docs, data_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.data_dir).write.parquet(
        arguments.output
    )
