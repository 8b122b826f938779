"""Compact file storage for a tokenized corpus, in ascending order of document id.

Each token id is replaced by its corpus-wide frequency rank, so the 256 most frequent tokens take one
byte, and the ranks are encoded with ``vbyte``. A corpus folder contains:

- ``ranks``: a Parquet table with the ``token_id`` and count ``n`` of each ``rank``.
- ``data``: block files. A block has a header (magic, CRC-32 of the body, document count and token
  count); an id, a null flag and a length per document; control bytes; data bytes.
- ``blocks``: a Parquet manifest with each block's location and starting token offset. It is
  written last, and only the blocks it lists belong to the corpus.

The texts are tokenized twice, to count and to write, which is cheaper than storing the raw ids.
"""

import struct
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, posexplode, sort_array

from tillhouse.llm import vbyte
from tillhouse.llm.storage import commit_manifest, create_unique_file, open_file
from tillhouse.llm.tasks import (
    to_list_array,
    sanitize_text,
    map_batches,
    map_texts,
    split_batches,
)
from tillhouse.llm.tokenizing import LibraryEncoder
from tillhouse.operators.ordered import with_running_totals
from tillhouse.sources.files import escape_glob, qualify_path
from tillhouse.sources.scratch import materialize

_MAGIC = b"TOK1"
_HEADER = struct.Struct("<4sIIQ")
_DOCUMENT_DTYPE = np.dtype([("id", "<i8"), ("unnamed", "?"), ("n_tokens", "<u4")])
_BLOCK_SCHEMA = (
    "part int, path string, offset long, n_bytes long, n_documents long, n_tokens long"
)


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_json: str,
    eod_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_text_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Tokenize each text in full, append ``eod_id``, write a new corpus and return its manifest.

    A null or empty text produces only the end-of-document token. Document ids are integers, with
    nulls sorted first. Rows with duplicate ids are all kept, ordered by text. Empty input produces
    a corpus with no blocks.
    """
    spark = documents.sparkSession
    folder = qualify_path(spark, folder)
    encoder = spark.sparkContext.broadcast(LibraryEncoder(tokenizer_json))
    texts = documents.select(
        col(id_column).cast("long").alias("doc_id"),
        sanitize_text(text_column).alias("text"),
    )

    def tokenize_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        encoded = encoder.value.encode(batch["text"].cast(pa.string()))
        offsets = encoded.offsets.to_numpy()
        return (
            np.insert(encoded.values.to_numpy(), offsets[1:], eod_id),
            np.diff(offsets) + 1,
        )

    def count_tokens(batch: pa.RecordBatch) -> dict:
        counts = np.bincount(tokenize_batch(batch)[0])
        return {"token_id": np.flatnonzero(counts), "n": counts[counts > 0]}

    counts = map_texts(
        texts.select("text"), count_tokens, "token_id int, n long", block_text_bytes
    )
    ids_by_rank = _collect_ids_by_rank(
        commit_manifest(_rank_tokens_by_frequency(counts), f"{folder}/ranks")
    )
    ranks_by_id = np.zeros(ids_by_rank.max(initial=0) + 1, np.uint32)
    ranks_by_id[ids_by_rank] = np.arange(len(ids_by_rank))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        block_batches = split_batches(batches, block_text_bytes)
        if (first_batch := next(block_batches, None)) is None:
            return
        path, file = create_unique_file(f"{folder}/data", ".tokens")
        location = TaskContext.get().partitionId(), path.removeprefix(f"{folder}/")
        with file:
            for batch in chain([first_batch], block_batches):
                ids, lengths = tokenize_batch(batch)
                block = _pack_block(batch["doc_id"], lengths, ranks_by_id.take(ids))
                yield [(*location, file.tell(), len(block), len(lengths), len(ids))]
                file.write(block)

    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    blocks = materialize(map_batches(sorted_texts, write_partition, _BLOCK_SCHEMA))
    totals = with_running_totals(
        blocks, ["part", "offset"], {"tokens": col("n_tokens")}
    )
    start = (col("running_tokens") - col("n_tokens")).alias("start")
    return commit_manifest(totals.select(*blocks.columns, start), f"{folder}/blocks")


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is an array or, if ``packed`` is set, a binary value of little-endian 32-bit integers
    that a training loop can use directly. A corrupt block fails the job.
    """
    folder = qualify_path(spark, folder)
    ids_by_rank = _collect_ids_by_rank(
        spark.read.parquet(escape_glob(f"{folder}/ranks"))
    )
    blocks = spark.read.parquet(escape_glob(f"{folder}/blocks"))

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for block in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{folder}/{block['path']}") as file:
                documents, ranks = _unpack_block(
                    file.read_at(block["n_bytes"], block["offset"])
                )
            ids = ids_by_rank.take(ranks)
            lengths = documents["n_tokens"].astype(np.int64)
            yield {
                "doc_id": pa.array(
                    documents["id"].copy(), mask=documents["unnamed"].copy()
                ),
                "start": block["start"] + np.cumsum(lengths) - lengths,
                "n_tokens": lengths,
                "ids": (
                    _to_binary_array(ids, lengths)
                    if packed
                    else to_list_array(ids, lengths)
                ),
            }

    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    # Set the partition count explicitly: manifest rows are tiny, but each refers to megabytes of data.
    n_partitions = max(spark.sparkContext.defaultParallelism, blocks.count() // 16)
    return map_batches(
        blocks.repartitionByRange(n_partitions, "start"), read_blocks, schema
    )


def _rank_tokens_by_frequency(counts: DataFrame) -> DataFrame:
    # The vocabulary size bounds the number of totals, so collecting them into one row is safe.
    entry = F.struct((-col("n")).alias("rarity"), "token_id", "n")
    return (
        counts.groupBy("token_id")
        .agg(F.sum("n").alias("n"))
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .select(posexplode("entries").alias("rank", "entry"))
        .select("rank", "entry.token_id", "entry.n")
    )


def _collect_ids_by_rank(ranks: DataFrame) -> np.ndarray:
    return ranks.toArrow().sort_by("rank")["token_id"].to_numpy().astype("<i4")


def _pack_block(doc_ids: pa.Array, lengths: np.ndarray, ranks: np.ndarray) -> bytes:
    documents = np.empty(len(lengths), _DOCUMENT_DTYPE)
    documents["id"] = doc_ids.fill_null(0)
    documents["unnamed"] = doc_ids.is_null()
    documents["n_tokens"] = lengths
    body = b"".join([documents.tobytes(), *vbyte.encode(ranks)])
    return _HEADER.pack(_MAGIC, zlib.crc32(body), len(lengths), len(ranks)) + body


def _unpack_block(block: bytes) -> tuple[np.ndarray, np.ndarray]:
    magic, checksum, n_documents, n_tokens = _HEADER.unpack_from(block)
    body = memoryview(block)[_HEADER.size :]
    if magic != _MAGIC or zlib.crc32(body) != checksum:
        raise ValueError("a block of tokens is damaged")
    documents = np.frombuffer(body, _DOCUMENT_DTYPE, n_documents)
    streams = body[documents.nbytes :]
    control_size = vbyte.control_stream_size(n_tokens)
    return documents, vbyte.decode(
        streams[:control_size], streams[control_size:], n_tokens
    )


def _to_binary_array(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = (np.r_[0, np.cumsum(lengths)] * ids.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)
