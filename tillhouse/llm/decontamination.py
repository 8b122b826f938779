"""Benchmark contamination detection using approximate string matching.

An item that allows k edits is split into k + 1 segments, so every match contains at least one
segment exactly. An Aho-Corasick automaton finds the segments of all items in a single pass over a
text, and Myers's bit-parallel edit distance verifies a window around each hit. Matching never
shuffles the texts.

Hits are verified hierarchically (Navarro and Baeza-Yates, 1999): if j segments match with fewer
than j edits, one of their halves also matches with fewer edits than it has segments. This rejects
false positives long before the whole item is compared, with no false negatives. One comparison
covers all hits within an item's length, so the runtime stays linear even on highly repetitive text.
"""

import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property, lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    floor,
    length,
    sha2,
    size,
    sort_array,
    struct,
)

from tillhouse.llm.decisions import join_lookup
from tillhouse.llm.tasks import make_text_udf, select_id_and_text
from tillhouse.operators.ordered import with_running_totals
from tillhouse.operators.reshape import union_all
from tillhouse.sources.scratch import materialize

_SPACE = ord(" ")
_CODE_POINTS_WITH_LETTERS = 0x34000
# Segments per verification group; must be even. The last group also takes the remainder.
_GROUP_SIZE = 4


@dataclass(frozen=True)
class MatchConfig:
    """Matching thresholds. Lengths refer to the normalized text; see ``normalize_text``.

    The maximum edit distance is ``error_rate`` times the item's length. Items shorter than
    ``min_chars`` are skipped because they would match by chance. Tasks hold about ``block_chars``
    characters of items at a time, so a larger benchmark needs one corpus scan per block.
    """

    error_rate: float = 0.1
    min_chars: int = 30
    block_chars: int = 2 * 2**20


def normalize_text(text: str) -> tuple[str, np.ndarray]:
    """Case-fold the text and collapse each non-alphanumeric run to a single space.

    Returns the normalized text and a mask of the retained characters.
    """
    code_points = _normalization_table().take(
        np.frombuffer(text.casefold().encode("utf-32-le"), "<u4"), mode="clip"
    )
    keep_mask = code_points != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    return code_points[keep_mask].tobytes().decode("utf-32-le").rstrip(), keep_mask


def best_occurrence(pattern: str, text: str) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best substring match of ``pattern``."""
    char_masks = _position_bitmasks(pattern)
    full_mask = 2 ** len(pattern) - 1
    high_bit = 2 ** (len(pattern) - 1)
    vert_pos, vert_neg = full_mask, 0
    distance = min_distance = len(pattern)
    best_end = 0
    for end, char in enumerate(text, start=1):
        match_mask = char_masks.get(char, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        if horiz_pos & high_bit:
            distance += 1
        elif horiz_neg & high_bit:
            distance -= 1
            if distance < min_distance:
                min_distance, best_end = distance, end
        horiz_pos <<= 1
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = diag_zero & horiz_pos & full_mask
    return min_distance, best_end


class BenchmarkMatcher:
    """Searches texts for benchmark items, given as a mapping from normalized text to item IDs."""

    def __init__(self, items: dict[str, list], error_rate: float):
        self._items, self._error_rate = items, error_rate
        # Longer than any segment. Left-padding the text by this much avoids a bounds check per hit.
        self._margin = (
            max((len(item) // self._n_pieces(item) for item in items), default=0) + 2
        )

    def find(self, raw_text: str) -> list[tuple]:
        """Return ``(item_id, distance, start, end)`` for the best match of each item found."""
        text, keep_mask = normalize_text(raw_text)
        best_matches = self._best_occurrences(text)
        positions = _original_positions(raw_text, keep_mask) if best_matches else None
        matches = []
        for item, (distance, end) in best_matches.items():
            reversed_window = text[max(0, end - len(item) - distance) : end][::-1]
            start = end - best_occurrence(item[::-1], reversed_window)[1]
            span = int(positions[start]), int(positions[end - 1]) + 1
            matches += [(item_id, distance, *span) for item_id in self._items[item]]
        return matches

    def _n_pieces(self, item: str) -> int:
        return int(len(item) * self._error_rate) + 1

    def _best_occurrences(self, text: str) -> dict[str, tuple[int, int]]:
        """Return the minimum distance and its first end offset per item within its edit limit."""
        best_matches = {}
        verified_until = {}
        n_attempts = Counter()
        padded = " " * self._margin + text
        for hit_pos, candidates in self._automaton.iter(text):
            for (
                item,
                n_segments,
                segment_index,
                segment_end,
                (start, end, prefix, suffix),
            ) in candidates:
                window = padded[hit_pos + start : hit_pos + end]
                if (
                    prefix not in window and suffix not in window
                ) or hit_pos < verified_until.get(item, 0):
                    continue
                # Once filter attempts outnumber the segments, comparing the whole item is cheaper.
                n_attempts[item] += 1
                item_start = hit_pos + 1 - segment_end
                if n_attempts[item] > n_segments or _passes_segment_filter(
                    text, item_start, item, n_segments, segment_index
                ):
                    radius = len(item) + n_segments
                    left, verified_until[item], n_attempts[item] = (
                        max(0, hit_pos - radius),
                        hit_pos + radius,
                        0,
                    )
                    distance, match_end = best_occurrence(
                        item, text[left : hit_pos + 2 * radius]
                    )
                    if distance < best_matches.get(item, (n_segments,))[0]:
                        best_matches[item] = distance, left + match_end
        return best_matches

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        candidates_by_segment = defaultdict(list)
        for item in self._items:
            n_segments = self._n_pieces(item)
            spans = list(
                pairwise(len(item) * i // n_segments for i in range(n_segments + 1))
            )
            for segment_index, (start, end) in enumerate(spans):
                sibling_span = (
                    spans[segment_index ^ 1]
                    if segment_index ^ 1 < n_segments
                    else (end, end)
                )
                sibling = _split_segment(item, *sibling_span, self._margin + 1 - end)
                candidates_by_segment[item[start:end]].append(
                    (item, n_segments, segment_index, end, sibling)
                )
        automaton = ahocorasick.Automaton()
        for segment_index, candidates in candidates_by_segment.items():
            automaton.add_word(segment_index, candidates)
        automaton.make_automaton()
        return automaton


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    matching: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and sorted ``matches`` for each input row.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Each match holds the ``item_id``, the
    edit ``distance``, and the ``start`` and ``end`` of the best occurrence as code point offsets in
    the original text. Null and empty texts are never contaminated, null items are skipped, and
    duplicate benchmark rows count once.
    """
    texts = select_id_and_text(documents, id_column, text_column)
    return _with_matches(texts, "text", benchmark, matching).select(
        "row.doc_id",
        (size("matches") > 0).alias("contaminated"),
        size("matches").cast("long").alias("n_items"),
        sort_array("matches").alias("matches"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    matching: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, preserving all columns."""
    matches_df = _with_matches(documents, text_column, benchmark, matching)
    return matches_df.filter(size("matches") == 0).select("row.*")


def _with_matches(
    documents: DataFrame, text_column: str, benchmark: DataFrame, matching: MatchConfig
) -> DataFrame:
    if not 0 <= matching.error_rate < 0.5:
        raise ValueError("the error rate must be at least 0 and under 0.5")
    spark = documents.sparkSession
    id_type = dict(benchmark.dtypes)["item_id"]
    schema = f"array<struct<item_id:{id_type},distance:int,start:long,end:long>>"

    def match_block(items: dict[str, list]) -> Column:
        matcher_bc = spark.sparkContext.broadcast(
            BenchmarkMatcher(items, matching.error_rate)
        )
        match_udf = make_text_udf(
            spark,
            lambda texts: [*map(matcher_bc.value.find, texts.to_pylist())],
            schema,
        )
        return match_udf(col("row")[text_column])

    df, empty_matches = documents.select(struct("*").alias("row")), array().cast(schema)
    blocks = _iter_item_blocks(benchmark, matching)
    first_block = next(blocks, None)
    # Each additional block needs its own corpus scan, which materializes only the hits.
    digest = sha2(col("row")[text_column], 256).alias("digest")
    hit_dfs = [
        materialize(df.select(digest, explode(match_block(block)).alias("hit")))
        for block in blocks
    ]
    if not hit_dfs:
        return df.withColumn(
            "matches", match_block(first_block) if first_block else empty_matches
        )
    extra_matches_df = materialize(
        union_all(hit_dfs).groupBy("digest").agg(collect_set("hit").alias("more"))
    )
    df = join_lookup(df.select("row", digest), extra_matches_df, ["digest"], "row")
    return df.withColumn(
        "matches", concat(match_block(first_block), coalesce("more", empty_matches))
    )


def _iter_item_blocks(
    benchmark: DataFrame, matching: MatchConfig
) -> Iterator[dict[str, list]]:
    items = benchmark.select("item_id", "text").filter(
        length("text") >= matching.min_chars
    )
    n_chars = items.agg(F.sum(length("text"))).first()[0] or 0
    blocks = [items]
    if n_chars > matching.block_chars:
        totals_df = with_running_totals(
            items.distinct(), ["text", "item_id"], {"chars": length("text")}
        )
        block_id = floor(col("running_chars") / matching.block_chars)
        blocks_df = materialize(
            totals_df.select("item_id", "text", block_id.alias("block"))
        )
        block_ids = range(n_chars // matching.block_chars + 1)
        blocks = [blocks_df.filter(col("block") == i).drop("block") for i in block_ids]
    for block in blocks:
        ids_by_text = defaultdict(list)
        for item_id, text in dict.fromkeys(block.collect()):
            if len(normalized := normalize_text(text)[0]) >= max(matching.min_chars, 1):
                ids_by_text[normalized].append(item_id)
        if ids_by_text:
            yield dict(ids_by_text)


def _split_segment(
    item: str, start: int, end: int, offset: int
) -> tuple[int, int, str, str]:
    """Return the bounds of a segment's search window and the segment's two halves.

    If the adjacent segment matches exactly, a single edit leaves at least one half intact.
    """
    middle = (start + end) // 2
    return start + offset - 1, end + offset + 1, item[start:middle], item[middle:end]


def _passes_segment_filter(
    text: str, item_start: int, item: str, n_segments: int, segment_index: int
) -> bool:
    """Check that the segments around an exact hit also match, for an item near ``item_start``."""
    pair_start = segment_index - segment_index % 2
    last_group_start = max(0, n_segments - n_segments % _GROUP_SIZE - _GROUP_SIZE)
    group_start = min(segment_index - segment_index % _GROUP_SIZE, last_group_start)
    group_stop = (
        n_segments if group_start == last_group_start else group_start + _GROUP_SIZE
    )
    for first, stop in (pair_start, min(pair_start + 2, n_segments)), (
        group_start,
        group_stop,
    ):
        start = len(item) * first // n_segments
        end = len(item) * stop // n_segments
        max_edits = stop - first - 1
        window = text[
            max(0, item_start + start - max_edits) : max(
                0, item_start + end + max_edits
            )
        ]
        if best_occurrence(item[start:end], window)[0] > max_edits:
            return False
    return True


def _original_positions(raw_text: str, keep_mask: np.ndarray) -> np.ndarray:
    """Map normalized offsets to raw offsets. Case folding can expand a character, e.g. ß to ss."""
    widths = (
        1 if len(keep_mask) == len(raw_text) else [len(c.casefold()) for c in raw_text]
    )
    return np.arange(len(raw_text)).repeat(widths)[keep_mask]


@lru_cache(maxsize=2**14)
def _position_bitmasks(pattern: str) -> dict[str, int]:
    """Map each character to a bitmask of its positions in the pattern."""
    char_masks = {}
    for pos, char in enumerate(pattern):
        char_masks[char] = char_masks.get(char, 0) | 1 << pos
    return char_masks


@cache
def _normalization_table() -> np.ndarray:
    table = np.full(_CODE_POINTS_WITH_LETTERS + 1, _SPACE, "<u4")
    for code_point in range(_CODE_POINTS_WITH_LETTERS):
        if unicodedata.category(chr(code_point))[0] in "LMN":
            table[code_point] = code_point
    return table
