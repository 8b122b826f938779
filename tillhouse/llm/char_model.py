"""Interpolated Kneser-Ney models of character 4-grams, stored as sorted arrays of hashes.

Text is normalized to lowercase letters and marks, with each run of other characters collapsed to
one boundary symbol. Symbols are nonzero 16-bit values, so an n-gram packs into one integer with its
last symbol in the high bits. Spark counts the n-grams and computes the statistics; only the final
model, whose size is configurable, is collected to the driver.
"""

import math
import unicodedata
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    create_map,
    element_at,
    floor,
    lit,
    log2,
    shiftrightunsigned,
)

from tillhouse.llm.tasks import SLICE_BYTES, sanitize_text, map_batches, split_batches
from tillhouse.operators.reshape import explode_structs, named_struct
from tillhouse.sources.scratch import materialize

NGRAM_ORDER = 4
SYMBOL_BITS = 16
BOUNDARY = ord(" ")
MAX_MODELS = 1000

_CODE_POINTS_WITH_LETTERS = 0x34000
# Letters that don't fit in 16 bits share the surrogate range, which never occurs in valid text.
_SPARE_SYMBOLS = range(0xD800, 0xE000)
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class HashTable:
    """Maps packed n-grams to floats. The hash is bijective, so distinct n-grams never collide."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> "HashTable":
        hashes = _hash(keys)
        sort_indices = np.argsort(hashes)
        return cls(hashes[sort_indices], values[sort_indices].astype(np.float32))

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(keys), default)
        hashes = _hash(keys)
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)

    def get_one(self, key: int, default: float) -> float:
        """Look up a single key without the array overhead of ``get``."""
        mixed = key * _HASH_MULTIPLIER % 2**64
        key_hash = mixed ^ mixed >> 32
        hashes = self.hashes.data
        index = bisect_left(hashes, key_hash)
        is_present = index < len(hashes) and hashes[index] == key_hash
        return self.values.item(index) if is_present else default


@dataclass(frozen=True)
class CharModel:
    """Discounted n-gram probabilities (``shares``) and context backoff weights (``leftovers``)."""

    shares: HashTable
    leftovers: HashTable

    def costs(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the surprisal, in nats, of each 4-gram's last symbol given the first three."""
        probability = np.full(len(ngrams), 2.0**-SYMBOL_BITS)
        for order in range(1, NGRAM_ORDER + 1):
            suffixes = ngrams >> np.uint64(SYMBOL_BITS * (NGRAM_ORDER - order))
            backoff_weights = self.leftovers.get(
                suffixes & np.uint64(_context_mask(order)), 1.0
            )
            probability = self.shares.get(suffixes, 0.0) + backoff_weights * probability
        return -np.log(probability)

    def cost(self, ngram: int) -> float:
        """Return the surprisal of a single 4-gram. Scalar version of ``costs`` for decoders."""
        probability = 2.0**-SYMBOL_BITS
        for order in range(1, NGRAM_ORDER + 1):
            suffix = ngram >> SYMBOL_BITS * (NGRAM_ORDER - order)
            backoff_weight = self.leftovers.get_one(suffix & _context_mask(order), 1.0)
            probability = (
                self.shares.get_one(suffix, 0.0) + backoff_weight * probability
            )
        return -math.log(probability)


_EMPTY_TABLE = HashTable(np.zeros(0, np.uint64), np.zeros(0, np.float32))
UNTRAINED = CharModel(_EMPTY_TABLE, _EMPTY_TABLE)


def encode_symbols(text: str) -> np.ndarray:
    """Map each character to its 16-bit symbol."""
    return _symbol_table().take(
        np.frombuffer(text.encode("utf-32-le"), "<u4"), mode="clip"
    )


def extract_ngrams(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed 4-gram ending at each symbol, and the number of 4-grams per text.

    Requires at least one text.
    """
    context_size = NGRAM_ORDER - 1
    symbols = encode_symbols("".join(f"{' ' * context_size}{text} " for text in texts))
    offsets = np.cumsum([0, *(len(text) + NGRAM_ORDER for text in texts[:-1])])
    is_target = symbols != BOUNDARY
    is_target[1:] |= is_target[:-1].copy()
    keep_mask = is_target.copy()
    keep_mask[offsets[:, None] + np.arange(context_size)] = True
    symbols = np.r_[symbols[keep_mask], np.zeros(1, "<u2")]
    windows = np.ndarray((len(symbols) - NGRAM_ORDER,), "<u8", symbols, strides=(2,))
    return windows[is_target[keep_mask][context_size:]], np.add.reduceat(
        is_target, offsets, dtype=np.int64
    )


def count_ngrams(df: DataFrame) -> DataFrame:
    """Return partial counts ``n`` of each ``gram`` in ``text``.

    Counts are grouped by all other columns, which must not contain nulls.
    """
    group_columns = [name for name in df.columns if name != "text"]

    def count_per_batch(batches):
        for batch in split_batches(batches, 2 * SLICE_BYTES):
            groups = (
                pa.table(batch)
                .group_by(group_columns, use_threads=False)
                .aggregate([("text", "list")])
            )
            for group in groups.to_pylist():
                counts = pc.value_counts(
                    extract_ngrams(group["text_list"])[0].view(np.int64)
                )
                keys = {
                    name: pa.repeat(group[name], len(counts)) for name in group_columns
                }
                yield {
                    **keys,
                    "gram": counts.field("values"),
                    "n": counts.field("counts"),
                }

    schema = f"{df.select(*group_columns).schema.toDDL()}, gram long, n long"
    return map_batches(
        df.withColumn("text", sanitize_text("text")), count_per_batch, schema
    )


def fit_char_models(counts: DataFrame, max_ngrams: int) -> dict[str, CharModel]:
    """Fit one model per ``label`` from the output of ``count_ngrams``.

    The models hold at most ``max_ngrams`` n-grams in total. A model that exceeds its share is
    pruned of its rarest n-grams, whose probability mass backs off to lower orders.
    """
    ngram_counts = materialize(_count_all_ngram_orders(counts))
    histogram_df = ngram_counts.groupBy(
        "label", "order", floor(log2("n")).alias("magnitude")
    ).agg(count("*").alias("size"), count_if(col("n") == 2).alias("twice"))
    histogram = (
        histogram_df.limit(MAX_MODELS * NGRAM_ORDER * 64 + 1).toArrow().to_pandas()
    )
    labels = sorted(histogram["label"].unique())
    if len(labels) > MAX_MODELS:
        raise ValueError(f"there are more than {MAX_MODELS} different labels")
    if not labels:
        return {}

    min_counts, discounts = [], {}
    for label, bins in histogram.groupby("label"):
        cumulative_sizes = (
            bins.groupby("magnitude")["size"].sum().sort_index(ascending=False).cumsum()
        )
        pruned_magnitudes = cumulative_sizes.index[
            cumulative_sizes > max_ngrams // len(labels)
        ]
        min_counts += [
            lit(label),
            lit(2 ** (int(max(pruned_magnitudes, default=-1)) + 1)).cast("long"),
        ]
        n_singletons = np.bincount(
            bins["order"], bins["size"] * (bins["magnitude"] == 0), NGRAM_ORDER + 1
        )
        n_doubletons = np.bincount(bins["order"], bins["twice"], NGRAM_ORDER + 1)
        discounts[label] = (n_singletons + 1) / (n_singletons + 2 * n_doubletons + 2)
    frequent_ngrams = ngram_counts.where(
        col("n") >= create_map(*min_counts)[col("label")]
    ).toArrow()
    return {
        label: _build_model(
            frequent_ngrams.filter(pc.equal(frequent_ngrams["label"], label)),
            discounts[label],
        )
        for label in labels
    }


def _count_all_ngram_orders(counts: DataFrame) -> DataFrame:
    """Return raw counts for 4-grams and Kneser-Ney continuation counts for lower orders."""
    raw_counts = materialize(counts.groupBy("label", "gram").agg(F.sum("n").alias("n")))
    left_extensions = (
        named_struct(
            order=order,
            longer=shiftrightunsigned("gram", SYMBOL_BITS * (NGRAM_ORDER - order - 1)),
        )
        for order in range(1, NGRAM_ORDER)
    )
    continuation_counts = (
        raw_counts.select("label", explode_structs(left_extensions))
        .distinct()
        .groupBy(
            "label", "order", shiftrightunsigned("longer", SYMBOL_BITS).alias("gram")
        )
        .agg(count("*").alias("n"))
    )
    masks = array(
        *(lit(_context_mask(order)).cast("long") for order in range(1, NGRAM_ORDER + 1))
    )
    # A context has at most one row per symbol, which bounds the size of each window partition.
    return (
        raw_counts.withColumn("order", lit(NGRAM_ORDER))
        .unionByName(continuation_counts)
        .withColumn("context", col("gram").bitwiseAND(element_at(masks, col("order"))))
        .withColumn("total", F.sum("n").over(Window.partitionBy("label", "context")))
    )


def _build_model(entries: pa.Table, discounts: np.ndarray) -> CharModel:
    entries = entries.sort_by("gram")
    ngrams, contexts, orders, counts, totals = (
        entries[name].to_numpy() for name in ("gram", "context", "order", "n", "total")
    )
    discounted_probs = (counts - discounts[orders]) / totals
    unique_contexts, context_indices = np.unique(contexts, return_inverse=True)
    backoff_weights = 1 - np.bincount(
        context_indices, discounted_probs, len(unique_contexts)
    )
    return CharModel(
        HashTable.of(ngrams, discounted_probs),
        HashTable.of(unique_contexts, backoff_weights.clip(1e-15)),
    )


def _context_mask(order: int) -> int:
    return 2 ** (SYMBOL_BITS * (order - 1)) - 1


def _hash(keys: np.ndarray) -> np.ndarray:
    mixed = keys.view(np.uint64) * np.uint64(_HASH_MULTIPLIER)
    return mixed ^ (mixed >> np.uint64(32))


@cache
def _symbol_table() -> np.ndarray:
    table = np.full(_CODE_POINTS_WITH_LETTERS + 1, BOUNDARY, "<u2")
    for code_point in range(_CODE_POINTS_WITH_LETTERS):
        if unicodedata.category(chr(code_point))[0] in "LM":
            lower = ord(chr(code_point).lower()[0])
            table[code_point] = (
                lower if lower < 2**16 else _SPARE_SYMBOLS[lower % len(_SPARE_SYMBOLS)]
            )
    return table
