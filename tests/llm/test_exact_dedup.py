"""Test chunk-based exact deduplication against direct text comparison."""

from hashlib import sha256
from random import Random

import pytest

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    sort_rows,
    collect_sorted,
    random_text,
    table,
)
from tillhouse.llm.decisions import apply_dedup_decisions
from tillhouse.llm.exact_dedup import (
    Chunker,
    ChunkIdAssigner,
    exact_duplicates,
    resolve_digest_collisions,
)

SMALL_CHUNKS = Chunker(min_bytes=16, mask_bits=3, max_bytes=48)


@pytest.mark.parametrize(
    "data", [b"", b"a", b"\0" * 5000, Random(1).randbytes(5000)], ids=len
)
def test_chunks_reconstruct_input_and_respect_size_limits(data):
    chunks = SMALL_CHUNKS.chunks(data)
    assert b"".join(chunks) == data
    assert all(16 <= len(chunk) <= 48 for chunk in chunks[:-1])


def test_insertion_changes_only_nearby_chunks():
    data = Random(2).randbytes(200_000)
    before = Chunker().chunks(data)
    after = Chunker().chunks(data[:999] + b"new" + data[999:])
    assert len(before) > 100
    assert len(set(after) - set(before)) <= 3


@pytest.mark.parametrize(
    "digest_bytes", [8, 1], ids=["usual digests", "colliding digests"]
)
def test_groups_identical_texts_ignoring_whitespace(spark, digest_bytes):
    random = Random(3)
    long_text = random_text(random, 3000)
    texts = [
        None,
        "",
        " \n",
        "a b",
        "ab ",
        "a\tb",
        "a\u00a0b",
        "é😀",
        "é 😀",
        long_text,
        f"{long_text}.",
    ]
    texts += [long_text.replace(" ", "\r\n"), *(f"text {n % 300}" for n in range(400))]

    def remove_whitespace(text):
        return b"".join((text or "").encode().split())

    expected = []
    for doc_id, text in enumerate(texts):
        group = [
            (-len(other or ""), i)
            for i, other in enumerate(texts)
            if remove_whitespace(other) == remove_whitespace(text)
        ]
        keep_id = min(group)[1]
        digest = sha256(remove_whitespace(text)).hexdigest()
        expected.append((doc_id, keep_id, len(group), keep_id == doc_id, digest))
    decisions_df = exact_duplicates(
        table(spark, enumerate(texts)), chunker=SMALL_CHUNKS, digest_bytes=digest_bytes
    )
    assert (
        collect_sorted(
            decisions_df, "doc_id", "keep_id", "group_size", "kept", "text_sha256"
        )
        == expected
    )


def test_digest_size_grows_when_collisions_exceed_limit(spark):
    docs_df = table(spark, enumerate(f"text {n}" for n in range(60)))
    assigner = resolve_digest_collisions(
        docs_df, b"", Chunker(), ChunkIdAssigner(1), max_clash_bytes=0
    )
    assert (assigner.digest_bytes, assigner.variants) == (2, {})


@pytest.mark.parametrize("broadcast_bytes", [10**6, 0])
def test_deduplicates_rows_with_duplicate_or_null_ids(spark, broadcast_bytes):
    rows = [(1, "twice"), (1, "twice"), (1, "other")]
    rows += [(None, "other"), (None, "own"), (None, "o wn")]
    docs_df = table(spark, rows, "id long, body string")
    decisions_df = exact_duplicates(docs_df, "id", "body")
    deduplicated_df = apply_dedup_decisions(
        docs_df, decisions_df, "id", "body", broadcast_bytes
    )
    expected = [(1, "twice"), (1, "other"), (None, "o wn")]
    assert collect_sorted(deduplicated_df) == sort_rows(
        (*row, *CONFLICTING_COLUMNS) for row in expected
    )
