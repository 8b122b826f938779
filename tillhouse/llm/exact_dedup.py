"""Exact deduplication using content-defined chunking.

Each text is split at content-defined boundaries, and each distinct chunk is assigned an ID. A
text's recipe is its ordered list of chunk IDs, about 1% of its size, and two texts are equal if and
only if their recipes are. Chunk bytes are shuffled once, to check for hash collisions; after that
only recipes are shuffled, so shuffled rows stay small even for long documents.
"""

from bisect import bisect_left
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    lower,
    posexplode,
    size,
    sort_array,
)

from tillhouse.llm.decisions import dedup_sort_key, text_hash
from tillhouse.llm.tasks import map_texts, make_text_udf, select_id_and_text
from tillhouse.operators.joins import join_salted, estimate_size_bytes, salt_bitmask
from tillhouse.sources.scratch import materialize

WHITE_SPACE = b" \t\n\v\f\r"

_WINDOW_BYTES = 16
# Odd multipliers that mix the two halves of a window into the high bits of the hash.
_MULTIPLIERS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


@dataclass(frozen=True)
class Chunker:
    """Splits after each window whose hash has ``mask_bits`` leading zeros, within size limits."""

    min_bytes: int = 256
    mask_bits: int = 10
    max_bytes: int = 8192

    def chunks(self, data: bytes) -> list[bytes]:
        """Split ``data`` into contiguous chunks. An edit affects only nearby chunks."""
        boundaries = [*self._marks(data), len(data) + self.min_bytes]
        chunks, start = [], 0
        while start < len(data):
            stop = min(
                boundaries[bisect_left(boundaries, start + self.min_bytes)],
                start + self.max_bytes,
            )
            chunks.append(data[start:stop])
            start = stop
        return chunks

    def _marks(self, data: bytes) -> list[int]:
        if len(data) <= max(self.min_bytes, _WINDOW_BYTES):
            return []
        half_windows = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
        hashes = (
            half_windows[:-8] * _MULTIPLIERS[0] + half_windows[8:] * _MULTIPLIERS[1]
        )
        return (
            np.flatnonzero(hashes < 2 ** (64 - self.mask_bits)) + _WINDOW_BYTES
        ).tolist()


@dataclass(frozen=True)
class ChunkIdAssigner:
    """Builds a chunk's ID from its digest, plus a variant index if digests collide."""

    digest_bytes: int = 8
    variants: Mapping[bytes, int] = field(default_factory=dict)

    def digest(self, chunk: bytes) -> bytes:
        return sha256(chunk).digest()[: self.digest_bytes]

    def of(self, chunk: bytes) -> bytes:
        variant = self.variants.get(chunk) if self.variants else None
        return self.digest(chunk) + (variant.to_bytes(4) if variant else b"")


def exact_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    ignored_chars: bytes = WHITE_SPACE,
    chunker: Chunker = Chunker(),
    digest_bytes: int = 8,
) -> DataFrame:
    """Group texts that are identical after removing the ASCII characters in ``ignored_chars``.

    Returns one row per input row, with ``doc_id``, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256`` (of the normalized text), ``n_chunks`` and ``text_hash``. Each group keeps the
    row whose original text has the most code points, breaking ties by smallest ID, nulls last.
    Texts that are null, empty or contain only ignored characters form one group. Rows with the same
    ID and text are counted separately and get the same decision; ``apply_dedup_decisions`` keeps
    one of them. Empty input produces empty output.
    """
    texts = select_id_and_text(documents, id_column, text_column)
    id_assigner = resolve_digest_collisions(
        texts, ignored_chars, chunker, ChunkIdAssigner(digest_bytes)
    )
    recipes = materialize(
        compute_chunk_recipes(texts, ignored_chars, chunker, id_assigner)
    )

    sort_key = dedup_sort_key((-col("n_chars")).alias("shortness"))
    groups = recipes.groupBy("recipe").agg(
        F.min(sort_key).alias("winner"),
        count("*").alias("group_size"),
        salt_bitmask("doc_id"),
    )
    return join_salted(recipes, groups, ["recipe"], "doc_id").select(
        "doc_id",
        col("winner.doc_id").alias("keep_id"),
        "group_size",
        sort_key.eqNullSafe(col("winner")).alias("kept"),
        lower(F.hex("sha256")).alias("text_sha256"),
        size("recipe").alias("n_chunks"),
        "text_hash",
    )


def resolve_digest_collisions(
    texts: DataFrame,
    ignored_chars: bytes,
    chunker: Chunker,
    id_assigner: ChunkIdAssigner,
    max_clash_bytes: int = 16 * 2**20,
) -> ChunkIdAssigner:
    """Detect digest collisions by comparing chunk bytes, and assign variant indices to them.

    The colliding chunks are broadcast to every task. If they exceed ``max_clash_bytes``, the digest
    is too short for this corpus, and the check is retried with twice the digest length.
    """

    def extract_distinct_chunks(batch: pa.RecordBatch) -> dict:
        normalized = (
            data.translate(None, ignored_chars) for data in _to_utf8(batch["text"])
        )
        chunks = list({chunk for data in normalized for chunk in chunker.chunks(data)})
        return {
            "digest": [id_assigner.digest(chunk) for chunk in chunks],
            "chunk": chunks,
        }

    collisions = materialize(
        map_texts(
            texts.select("text"), extract_distinct_chunks, "digest binary, chunk binary"
        )
        .groupBy("digest")
        .agg(collect_set("chunk").alias("chunks"))
        .filter(size("chunks") > 1)
        .select(posexplode(sort_array("chunks")).alias("variant", "chunk"))
        .filter("variant > 0")
    )
    if estimate_size_bytes(collisions) > max_clash_bytes:
        wider_assigner = ChunkIdAssigner(2 * id_assigner.digest_bytes)
        return resolve_digest_collisions(
            texts, ignored_chars, chunker, wider_assigner, max_clash_bytes
        )
    return replace(
        id_assigner,
        variants={bytes(row.chunk): row.variant for row in collisions.collect()},
    )


def compute_chunk_recipes(
    texts: DataFrame,
    ignored_chars: bytes,
    chunker: Chunker,
    id_assigner: ChunkIdAssigner,
) -> DataFrame:
    """Compute each text's ``recipe``, original length ``n_chars`` and normalized ``sha256``."""
    id_assigner_bc = texts.sparkSession.sparkContext.broadcast(id_assigner)

    def fingerprint_text(text: str) -> tuple:
        data = text.encode().translate(None, ignored_chars)
        return (
            list(map(id_assigner_bc.value.of, chunker.chunks(data))),
            len(text),
            sha256(data).digest(),
        )

    fingerprint_udf = make_text_udf(
        texts.sparkSession,
        lambda batch: [fingerprint_text(text) for text in batch.to_pylist()],
        "recipe array<binary>, n_chars long, sha256 binary",
    )
    return texts.select(
        "doc_id", text_hash(), fingerprint_udf("text").alias("found")
    ).select("doc_id", "text_hash", "found.*")


def _to_utf8(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.binary()).to_pylist()
