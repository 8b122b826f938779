"""Near-duplicate detection using SimHash fingerprints.

The texts are read once and never shuffled. Fingerprints are deduplicated before the search, so any
number of identical documents contributes a single value to the join.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lower, lpad
from xxhash import xxh64_intdigest

from tillhouse.llm.decisions import dedup_sort_key, text_hash
from tillhouse.llm.hamming_join import find_hamming_links
from tillhouse.llm.tasks import make_text_udf, select_id_and_text
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import join_salted, salt_bitmask
from tillhouse.sources.scratch import materialize

SEED = 42

_HASH_BATCH_SIZE = 2**15


def fingerprint(data: bytes, shingle_words: int) -> int:
    """Compute a signed SimHash: the bits set in more than half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. Repeated shingles count every time.
    A text shorter than ``shingle_words`` is a single shingle, and a text with no words returns zero.
    """
    words = data.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def find_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Group documents into connected components by linking fingerprints within ``max_distance``.

    Returns one row per input row: ``doc_id``, ``fingerprint`` in hex, ``component_id`` (the group's
    smallest id), ``kept`` (true for the row with that id), and ``text_hash``. Null texts and texts
    with no words have fingerprint zero, which is matched like any other. Null ids sort last. Rows
    with the same id and text get the same decision; ``apply_dedup_decisions`` keeps one of them.
    Empty input produces empty output.
    """
    simhash_udf = make_text_udf(
        documents.sparkSession,
        lambda texts: [
            fingerprint(d, shingle_words) for d in texts.cast(pa.binary()).to_pylist()
        ],
        "long",
    )
    texts = select_id_and_text(documents, id_column, text_column)
    fingerprints = materialize(
        texts.select("doc_id", text_hash(), simhash_udf("text").alias("fingerprint"))
    )
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(dedup_sort_key()).alias("first"), salt_bitmask("doc_id")
        )
    )

    components = connected_components(
        find_hamming_links(distinct_fingerprints, max_distance)
    )
    members = materialize(
        distinct_fingerprints.select("fingerprint", "first").join(
            components.withColumnRenamed("vertex", "fingerprint"), "fingerprint"
        )
    )
    representatives = members.groupBy("component").agg(
        F.min("first").alias("leader"), salt_bitmask("fingerprint")
    )
    assignments = join_salted(
        members, representatives, ["component"], "fingerprint"
    ).select("fingerprint", "leader")

    representative = coalesce("leader", "first")
    groups = distinct_fingerprints.join(assignments, "fingerprint", "left")
    return join_salted(fingerprints, groups, ["fingerprint"], "doc_id").select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        representative["doc_id"].alias("component_id"),
        dedup_sort_key().eqNullSafe(representative).alias("kept"),
        "text_hash",
    )
