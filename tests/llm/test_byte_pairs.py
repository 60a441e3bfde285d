"""Test the pretokenizer against its reference regex and the BPE encoder against tiktoken."""

import base64
import os
import random
import struct
import sys
from itertools import accumulate, pairwise, product
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken

from hearsay.llm.byte_pairs import Tokenizer, Vocabulary
from hearsay.llm.pretokenizer import split_pieces
from hearsay.llm.queries import RANK_FILE
from tests.llm.corpus import EDGE_CASE_ROWS, create_docs_df, sort_rows, make_doc_rows

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
ROWS = EDGE_CASE_ROWS + make_doc_rows(
    [
        "I'll  say 'tis 3½ °C\n\n <|endoftext|>",
        "漢字かな 한국어 مرحبا",
        " " * 5_000,
        "'s" * 999,
    ]
)


@pytest.fixture(scope="module")
def ranks():
    lines = Path(os.environ["TOKENIZER_DIR"], RANK_FILE).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_pretokenizer_matches_regex_on_short_texts():
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("'srel1! \n", repeat=length)
    ]
    texts += [
        "".join(random.Random(n).choices("'''  stmdrvelSé٣😀 \x1c　\t", k=40))
        for n in range(3_000)
    ]
    pieces, offsets = split_pieces(pa.array(texts))
    pieces = pieces.cast(pa.string()).to_pylist()
    assert [pieces[start:end] for start, end in pairwise(offsets)] == [
        regex.findall(PATTERN, text) for text in texts
    ]


def test_encoding_matches_tiktoken_across_unicode_planes(ranks, library):
    characters = [
        chr(code)
        for code in range(0, sys.maxunicode, 23)
        if not 0xD800 <= code < 0xE000
    ]
    text = "".join(f"{character}'s 1{character}" for character in characters)
    assert Vocabulary(ranks).encode(pa.array([text]))[
        0
    ].tolist() == library.encode_ordinary(text)


def test_dataframe_encoding_matches_tiktoken_and_round_trips(
    spark, library, either_plan
):
    tokenizer = Tokenizer(spark, RANK_FILE)
    docs_df = create_docs_df(spark, ROWS)
    expected = [
        (doc_id, library.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text, *_ in ROWS
    ]
    assert sort_rows(tokenizer.encode(docs_df).collect()) == sort_rows(
        (doc_id, ids, [0, *accumulate(map(len, library.decode_tokens_bytes(ids)))][:-1])
        for doc_id, ids, _ in expected
    )
    assert sort_rows(
        tokenizer.decode(tokenizer.encode(docs_df)).collect()
    ) == sort_rows((i, t) for i, _, t in expected)
    assert sort_rows(tokenizer.round_trip(docs_df).collect()) == sort_rows(
        (doc_id, len(ids), struct.pack(f"<{len(ids)}I", *ids), text)
        for doc_id, ids, text in expected
    )


def test_decode_skips_invalid_token_ids(spark, ranks):
    rows = [(1, None), (2, []), (3, [-1, ranks[b"a"], None, 10**9, ranks[b"\xc3"]])]
    decoded_df = Tokenizer(spark, RANK_FILE).decode(
        spark.createDataFrame(rows, "doc_id long, token_ids array<int>")
    )
    assert sort_rows(decoded_df.collect()) == [(1, b""), (2, b""), (3, b"a\xc3")]


def test_vocabulary_requires_all_single_byte_tokens():
    with pytest.raises(ValueError):
        Vocabulary({b"a": 0})
