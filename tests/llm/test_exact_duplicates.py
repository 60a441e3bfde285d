"""Test exact deduplication against a reference that groups by the full text."""

from pyspark.sql.functions import col

from hearsay.llm.exact_duplicates import (
    drop_exact_duplicates,
    exact_duplicates,
    find_duplicate_candidates,
)
from tests.llm.corpus import EDGE_CASE_ROWS, create_docs_df, sort_rows, make_doc_rows

COMMON_PREFIX = "p" * 300
ROWS = EDGE_CASE_ROWS + make_doc_rows(
    [COMMON_PREFIX + "a", COMMON_PREFIX + "b", COMMON_PREFIX + "a", "ab", "ba", "Ab"]
    + ["flood"] * 40
)


def ids_with_text(text):
    return [doc_id for doc_id, doc_text, *_ in ROWS if (doc_text or "") == (text or "")]


def max_non_null_id(ids):
    return max((doc_id for doc_id in ids if doc_id is not None), default=None)


def test_assigns_each_row_to_its_duplicate_group(spark, either_plan):
    groups = [(doc_id, ids_with_text(text)) for doc_id, text, *_ in ROWS]
    expected = [
        (doc_id, max_non_null_id(ids), len(ids), doc_id == max_non_null_id(ids))
        for doc_id, ids in groups
    ]
    assert sort_rows(
        exact_duplicates(create_docs_df(spark, ROWS)).collect()
    ) == sort_rows(expected)


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    docs_df = create_docs_df(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = {
        (max_non_null_id(ids_with_text(text)), text or "", "mine")
        for _, text, *_ in ROWS
    }
    assert sort_rows(
        deduplicated_df.select("doc_id", "text", "copies").collect()
    ) == sort_rows(expected)


def test_duplicate_candidates_require_same_length_and_prefix(spark):
    docs_df = create_docs_df(
        spark,
        make_doc_rows(
            [
                COMMON_PREFIX + "a",
                COMMON_PREFIX + "b",
                COMMON_PREFIX,
                "q" * 301,
                "ab",
                "ba",
            ],
            0,
        ),
    )
    assert sorted(
        row.doc_id
        for row in find_duplicate_candidates(docs_df, col("doc_id")).collect()
    ) == [0, 1]
