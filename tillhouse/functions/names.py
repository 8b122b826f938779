"""Place name normalization and fuzzy matching."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    levenshtein,
    lit,
    overlay,
    regexp_replace,
    sequence,
    sort_array,
    split,
    transform,
    translate,
    trim,
    xxhash64,
)

# Map accented Latin letters to their base letters using NFD decomposition.
_ACCENTED = "".join(
    letter
    for letter in map(chr, range(0xC0, 0x250))
    if unicodedata.normalize("NFD", letter) != letter
)
_UNACCENTED = "".join(unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED)


def strip_suffix(name: Column) -> Column:
    """Normalize whitespace and truncate at a comma, slash, parenthesis or standalone dash."""
    single_spaced = regexp_replace(name, r"\p{IsWhite_Space}+", " ")
    return trim(regexp_replace(single_spaced, r"(?<=.)(?:[,/(]| - ).*", ""))


def normalize_name(name: Column) -> Column:
    """Remove accents (precomposed or combining) and non-alphanumeric characters."""
    return regexp_replace(
        translate(name, _ACCENTED, _UNACCENTED), r"[^\p{L}\p{N}]+", ""
    )


def typo_signatures(name: Column) -> Column:
    """Return hashes of the name and each of its single-character deletions.

    Names that are one typo apart always share at least one signature.
    """
    positions = sequence(lit(1), length(name) + 1)
    return transform(
        positions, lambda pos: xxhash64(overlay(name, lit(""), pos, lit(1)))
    )


def is_one_typo_apart(name: Column, other: Column) -> Column:
    """Return whether the names differ by one insertion, deletion, substitution, move or swap."""
    distance = levenshtein(name, other, 2)
    is_anagram = sort_array(split(name, "")) == sort_array(split(other, ""))
    return (distance == 1) | ((distance == 2) & is_anagram)
