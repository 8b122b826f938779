"""Split text into words and cache results so that expensive work runs once per distinct word."""

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.tasks import to_list_array

# UTF-8 lead and continuation bytes of U+00C0 to U+00FF, excluding the multiply and divide signs.
_LATIN_LEAD = 0xC3
_LATIN_TAILS = bytes(set(range(0x80, 0xC0)) - {0x97, 0xB7})
_AFTER_LETTER = 1
_BEFORE_SPACE = 2
_LATIN_TAIL = 4


class WordCache:
    """Cache of per-word ``compute`` results, limited to ``capacity`` bytes.

    Words and results are stored in Arrow arrays, which use a fraction of the memory of a dict. When
    the cache exceeds its capacity, it evicts everything except the words of the current call.
    """

    def __init__(
        self,
        compute: Callable[[pa.Array], pa.Array | list],
        result_type: pa.DataType,
        capacity: int = 48 * 2**20,
    ):
        self._compute, self._capacity = compute, capacity
        self._words = pa.array([], pa.string())
        self._results = pa.array([], result_type)

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the result for each word, computing only the cache misses."""
        encoded = words.dictionary_encode()
        distinct_words = encoded.dictionary
        hits = pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[hits[hits >= 0]] = np.flatnonzero(hits >= 0)

        misses = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        computed = pa.array(self._compute(misses), self._results.type)
        self._words = pa.concat_arrays([self._words, misses])
        self._results = pa.concat_arrays([self._results, computed])

        results = self._results.take(cache_indices)
        if self._words.nbytes + self._results.nbytes > self._capacity:
            self._words, self._results = distinct_words, results
        return results.take(encoded.indices)


def vectorize(compute: Callable[[str], object]) -> Callable[[pa.Array], list]:
    """Wrap a single-word function as the batch function that ``WordCache`` expects."""
    return lambda words: list(map(compute, words.to_pylist()))


def split_into_words(texts: pa.Array, never_before: str = "") -> pa.ListArray:
    """Split each text losslessly at boundaries where word-level tokenizers always split.

    A boundary falls between a visible ASCII character and whitespace, or between a Latin letter
    and an ASCII non-letter. Text is never split before a character in ``never_before``.
    """
    offsets = np.frombuffer(
        texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset
    )
    buffer = (texts.buffers()[2] or pa.py_buffer(b""))[offsets[0] : offsets[-1]]
    data = buffer.to_pybytes()
    offsets = offsets - offsets[0]

    # Low bits flag the boundary types allowed after a byte; high bits flag those allowed before it.
    byte_classes = np.frombuffer(
        data.translate(_build_byte_class_table(never_before)), np.uint8
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[:-1] & byte_classes[1:] >> 4
    lead_offsets = np.flatnonzero(np.frombuffer(data, np.uint8)[:-2] == _LATIN_LEAD)
    letter_ends = lead_offsets[byte_classes[lead_offsets + 1] == _LATIN_TAIL] + 2
    is_boundary[letter_ends] = byte_classes[letter_ends] >> 4 & _AFTER_LETTER
    is_boundary[offsets] = True

    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), buffer
    )
    return to_list_array(words, np.diff(np.searchsorted(boundaries, offsets)))


def flat_map(
    words: pa.ListArray, expand: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Map each word to a list with ``expand`` and concatenate the lists for each text."""
    expanded = expand(words.flatten())
    return pa.ListArray.from_arrays(
        expanded.offsets.take(words.offsets), expanded.values
    )


def _build_byte_class_table(never_before: str) -> bytes:
    byte_classes = np.zeros(256, np.uint8)
    letters = string.ascii_letters.encode()
    allowed = set(range(128)) - set(never_before.encode())
    byte_classes[list(letters)] |= _AFTER_LETTER
    byte_classes[list(allowed - set(letters))] |= _AFTER_LETTER << 4
    byte_classes[0x21:0x7F] |= _BEFORE_SPACE
    byte_classes[list(allowed & set(b" \t\n\r"))] |= _BEFORE_SPACE << 4
    byte_classes[list(_LATIN_TAILS)] = _LATIN_TAIL
    return byte_classes.tobytes()
