"""Tests for the built-in queries and the corpus pipeline on sample, edge-case and empty tables."""

import hashlib
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from hearsay.llm import queries
from hearsay.llm.documents import read_documents
from hearsay.plans.scratch import materialize
from tests.compare import assert_results_equal, run_sql
from tests.llm.corpus import EDGE_CASE_ROWS, create_docs_df
from tests.rows import create_df

NATIVE_QUERIES = [
    queries.quality_verdicts,
    queries.source_mix,
    queries.shard_assignments,
]
QUERIES_WITH_SQL = [
    NATIVE_QUERIES[0],
    queries.near_duplicate_groups,
    queries.exact_duplicate_groups,
    queries.repeated_passages,
]
MODEL_QUERIES = [
    queries.toxicity_scores,
    queries.quality_scores,
    queries.language_model_scores,
]
PER_DOCUMENT_QUERIES = [
    *QUERIES_WITH_SQL,
    *NATIVE_QUERIES[1:],
    *MODEL_QUERIES,
    queries.token_digests,
]


def write_data_folder(spark, folder, rows):
    create_docs_df(spark, rows).write.parquet(f"{folder}/documents.parquet")
    labels = [
        (doc_id, n % 2, n % 2 if n % 5 else None) for n, (doc_id, *_) in enumerate(rows)
    ]
    create_df(spark, "doc_id long, quality long, toxic long", labels).write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def result(spark, sample_dir, tmp_path_factory):
    """Look up a result by query and dataset. Small queries are latency-bound, so all are submitted up front."""
    data_dirs = {
        "sample": sample_dir,
        "odd": write_data_folder(spark, tmp_path_factory.mktemp("odd"), EDGE_CASE_ROWS),
        "wordless": write_data_folder(
            spark, tmp_path_factory.mktemp("wordless"), EDGE_CASE_ROWS[:3]
        ),
        "empty": write_data_folder(spark, tmp_path_factory.mktemp("empty"), []),
    }

    def run_query(query, data):
        return query(spark.newSession(), data_dirs[data]).toArrow()

    pool = ThreadPoolExecutor(6)
    futures = {
        (q, data): pool.submit(run_query, q, data)
        for q in [corpus_pipeline.run, *PER_DOCUMENT_QUERIES]
        for data in data_dirs
    }
    yield lambda query, data: futures[query, data].result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def labels(sample_dir):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    }


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(result, sample_dir, query):
    assert_results_equal(
        result(query, "sample"), run_sql(sample_dir, queries.sql_for(query.__name__))
    )


@pytest.mark.parametrize("query", PER_DOCUMENT_QUERIES)
@pytest.mark.parametrize(
    "data, rows",
    [("odd", EDGE_CASE_ROWS), ("wordless", EDGE_CASE_ROWS[:3]), ("empty", [])],
)
def test_query_returns_one_row_per_input_row(result, query, data, rows):
    assert Counter(result(query, data)["doc_id"].to_pylist()) == Counter(
        doc_id for doc_id, *_ in rows
    )
    assert result(query, data).schema.types == result(query, "sample").schema.types


@pytest.mark.parametrize(
    "query, label, fold",
    [(MODEL_QUERIES[0], "toxic", (0, 5)), (MODEL_QUERIES[1], "quality", (1, 3))],
)
def test_held_out_accuracy(result, labels, query, label, fold):
    rows = result(query, "sample").to_pylist()
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % fold[1] == fold[0])
        for row in rows
    )
    held_out = [row for row in rows if row["held_out"] and row["doc_id"] in labels]
    confusion_matrix = Counter(
        (labels[row["doc_id"]][label], row["predicted"]) for row in held_out
    )
    assert (
        confusion_matrix[0, 0] + confusion_matrix[1, 1]
    ) / confusion_matrix.total() >= 0.95
    assert (
        confusion_matrix[0, 0] > 3 * confusion_matrix[0, 1]
        and confusion_matrix[1, 1] > 3 * confusion_matrix[1, 0]
    )


def test_trigrams_outperform_unigrams_on_held_out_texts(result):
    rows = [
        row
        for row in result(queries.language_model_scores, "sample").to_pylist()
        if row["held_out"]
    ]
    assert sum(row["score"] > row["base_score"] for row in rows) > 0.8 * len(rows)


@pytest.mark.parametrize("data", ["odd", "wordless", "empty"])
def test_pipeline_handles_edge_case_tables(result, data):
    encoded = result(corpus_pipeline.run, data)
    assert encoded.schema.types == result(corpus_pipeline.run, "sample").schema.types
    assert (encoded.num_rows > 0) == (data == "odd")


def test_each_pipeline_stage_produces_expected_output(
    spark, result, sample_dir, labels
):
    stage_dfs = [read_documents(spark, sample_dir)]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], sample_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs)
    _, non_toxic, exact_deduped, near_deduped, mixed = (
        df.collect() for df in stage_dfs
    )

    retained_counts = Counter(
        labels[row.doc_id]["toxic"] for row in non_toxic if row.doc_id in labels
    )
    input_counts = Counter(row["toxic"] for row in labels.values())
    assert (
        retained_counts[0] > 0.98 * input_counts[0]
        and retained_counts[1] < 0.2 * input_counts[1]
    )
    assert sorted(exact_deduped) == sorted(
        {row.text: row for row in sorted(non_toxic)}.values()
    )
    assert set(near_deduped) < set(exact_deduped) and len(near_deduped) > 0.8 * len(
        exact_deduped
    )
    assert set(mixed) < set(near_deduped) and max(Counter(mixed).values()) == 3
    encoded = result(corpus_pipeline.run, "sample").to_pylist()
    expected = [
        (row.doc_id, hashlib.sha256(row.text.encode()).hexdigest()) for row in mixed
    ]
    assert sorted((row["doc_id"], row["decoded_sha256"]) for row in encoded) == sorted(
        expected
    )
