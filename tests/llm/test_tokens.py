"""Test BPE, per-word encoding and token files against the Hugging Face tokenizers library."""

import json
from collections import Counter
from functools import cache
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    sort_rows,
    collect_sorted,
    random_text,
    table,
)
from tests.support import settings as session_settings
from tillhouse.llm import vbyte
from tillhouse.llm.bpe import ByteBpe, decode_documents, encode_documents
from tillhouse.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tillhouse.llm.token_files import read_token_files, write_token_files
from tillhouse.llm.tokenizing import LibraryEncoder
from tillhouse.llm.vocabularies import read_tokenizer_json
from tillhouse.llm.words import WordCache, vectorize

FRAGMENTS = [
    *"aAzé ÿ×\n\t\r'.|<1\u0301\u00a0\x1c",
    "'s",
    "'ll",
    "the",
    "  ",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join)
)
DETERMINISTIC_SETTINGS = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer_json(name))


@cache
def encoder(kind: type, name: str):
    return kind(read_tokenizer_json(name))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize(
    ("kind", "name"),
    [
        (ByteBpe, BYTE_TOKENIZER),
        (LibraryEncoder, WORD_TOKENIZER),
        (LibraryEncoder, BYTE_TOKENIZER),
    ],
)
@DETERMINISTIC_SETTINGS
@given(texts=TEXTS)
def test_encode_matches_reference_tokenizer(kind, name, texts):
    sliced_texts = pa.array(["skipped", *texts], pa.string())[1:]
    expected = [reference_token_ids(name, text) for text in texts]
    assert encoder(kind, name).encode(sliced_texts).to_pylist() == expected


@DETERMINISTIC_SETTINGS
@given(ids=st.lists(st.integers(0, 300) | st.integers(0, 50_300)))
def test_decode_matches_reference_tokenizer(ids):
    sliced_ids = pa.array([[1], ids], pa.list_(pa.int32()))[1:]
    decoded = encoder(ByteBpe, BYTE_TOKENIZER).decode(sliced_ids)
    assert decoded.to_pylist() == [
        library(BYTE_TOKENIZER).decode(ids, skip_special_tokens=False)
    ]


def test_word_cache_computes_each_word_once_until_full():
    cache_misses = []
    length_spy = vectorize(lambda word: cache_misses.append(word) or len(word))
    word_cache = WordCache(length_spy, pa.int8(), capacity=20)
    for words in (["a", "bb", "a"], ["bb", "c"], ["a", "dddddd"], ["a", "bb"]):
        assert word_cache(pa.array(words)).to_pylist() == list(map(len, words))
    assert cache_misses == ["a", "bb", "c", "dddddd", "bb"]


def test_byte_bpe_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(json.dumps({"model": {"type": "WordPiece"}}))


def test_document_encoding_round_trip(spark):
    tokenizer_json = read_tokenizer_json(BYTE_TOKENIZER)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "ab" * 100_000]),
        (None, "twice"),
        (None, "twice"),
    ]
    encoded_df = encode_documents(table(spark, rows), tokenizer_json)
    assert collect_sorted(encoded_df) == sort_rows(
        (doc_id, reference_token_ids(BYTE_TOKENIZER, text)) for doc_id, text in rows
    )

    with_nulls_df = encoded_df.union(
        spark.sql("VALUES (100L, NULL), (101L, array(64, NULL, -5))")
    )
    expected = [*((doc_id, text or "") for doc_id, text in rows), (100, ""), (101, "a")]
    assert collect_sorted(decode_documents(with_nulls_df, tokenizer_json)) == sort_rows(
        expected
    )


def test_vbyte_stores_lengths_in_separate_control_stream():
    control, data = vbyte.encode(np.array([255, 256, 2**16, 2**24, 7]))
    assert control == bytes([0b11_10_01_00, 0])
    assert data == bytes([255, 0, 1, 0, 0, 1, 0, 0, 0, 1, 7, 0, 0, 0])


@DETERMINISTIC_SETTINGS
@given(numbers=st.lists(st.integers(0, 2**32 - 1)))
def test_vbyte_round_trip(numbers):
    streams = vbyte.encode(np.array(numbers, np.uint32))
    assert vbyte.decode(*streams, len(numbers)).tolist() == numbers


def test_token_files_round_trip_in_order_and_detect_corruption(spark, tmp_path):
    random = Random(5)
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(random, 20_000),
        *(random_text(random, 30) for _ in range(60)),
    ]
    rows = list(zip(random.sample(range(-99, 2**40), len(texts)), texts))
    rows += [(None, "b"), (0, "b"), (0, "a")]
    docs_df = table(spark, rows)
    tokenizer_json = read_tokenizer_json(WORD_TOKENIZER)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        blocks_df = write_token_files(
            docs_df, str(tmp_path), tokenizer_json, 2, block_text_bytes=500
        )
    assert blocks_df.count() > blocks_df.select("path").distinct().count() > 1
    # Simulate a partial file left behind by a task attempt on a lost executor.
    (tmp_path / "data/part-00000-lost.unlisted").write_bytes(b"TOK1 cut off")

    rows = sort_rows(rows)
    ids = [[*reference_token_ids(WORD_TOKENIZER, text), 2] for _, text in rows]
    expected = zip(
        accumulate(map(len, ids), initial=0), (doc_id for doc_id, _ in rows), ids
    )
    assert collect_sorted(
        read_token_files(spark, str(tmp_path)), "start", "doc_id", "ids"
    ) == [*expected]

    counts = Counter(token for doc_tokens in ids for token in doc_tokens)
    ranks = collect_sorted(
        spark.read.parquet(str(tmp_path / "ranks")), "rank", "token_id"
    )
    assert ranks == [
        *enumerate(sorted(counts, key=lambda token: (-counts[token], token)))
    ]

    corrupt_file = next(tmp_path.glob("data/*.tokens"))
    corrupt_file.write_bytes(corrupt_file.read_bytes()[:-3] + b"\xff\xfe\xfd")
    with pytest.raises(Exception, match="damaged"):
        read_token_files(spark, str(tmp_path)).collect()
