"""Parse string columns into numbers, integers and timestamps.

Spark's casts are too lenient for raw exports: they accept ``7d`` and ``NaN`` as doubles and
``2023`` as a timestamp. These parsers validate the format first and return null for invalid input.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    expr,
    lower,
    regexp_replace,
    upper,
    when,
)

from tillhouse.functions.money import round2

# Placeholders that spreadsheet and DataFrame tools write to CSV for missing values.
NULL_TOKENS = (
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_INTEGER_PATTERN = r"\A *+[+-]?\d++ *+\z"
_NUMBER_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_TIMESTAMP_PATTERN = (
    r"\A *+(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?)? *+\z"
)

# Unicode whitespace and the four ASCII separators. The lookbehind keeps matching linear on long
# runs of interior whitespace.
_WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"
_TRIM_PATTERN = (
    rf"\A{_WHITESPACE_PATTERN}++|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z"
)


def is_non_empty(cell: Column) -> Column:
    """Return whether the value is neither null nor empty. Whitespace counts as non-empty."""
    return cell.isNotNull() & (cell != "")


def null_if_missing(cell: Column) -> Column:
    """Replace empty strings and exact ``NULL_TOKENS`` matches with null."""
    return when(~array_contains(expr(f"array{('', *NULL_TOKENS)}"), cell), cell)


def strip(cell: Column) -> Column:
    """Remove all leading and trailing whitespace; Spark's ``trim`` only removes spaces."""
    return regexp_replace(cell, _TRIM_PATTERN, "")


def to_city(cell: Column) -> Column:
    """Trim and lowercase a city name, preserving accents."""
    return lower(strip(cell))


def to_state(cell: Column) -> Column:
    """Trim and uppercase a state code."""
    return upper(strip(cell))


def is_integer(cell: Column) -> Column:
    """Return whether the value is all digits, allowing a sign and surrounding spaces."""
    return cell.rlike(_INTEGER_PATTERN)


def is_number(cell: Column) -> Column:
    """Check for decimal or scientific notation, allowing a sign and surrounding spaces."""
    return cell.rlike(_NUMBER_PATTERN)


def to_number(cell: Column) -> Column:
    """Parse the value as a finite double."""
    value = cell.try_cast("double")
    return when(is_number(cell) & (F.abs(value) < float("inf")), value)


def to_decimal(cell: Column) -> Column:
    """Parse the value as a decimal, for sums that must cancel exactly at sub-cent precision."""
    return when(is_number(cell), cell.try_cast("decimal(38,18)"))


def to_amount(cell: Column) -> Column:
    """Parse a monetary amount or measurement, rounded to two decimal places."""
    return round2(to_number(cell))


def to_integer(cell: Column) -> Column:
    """Parse a whole number as a bigint: ``01`` and ``3.0`` are valid, ``2.5`` is not."""
    value = cell.try_cast("double")
    return when(is_number(cell) & (value % 1 == 0), value.try_cast("bigint"))


def to_time(cell: Column, formats: Sequence[str] = ()) -> Column:
    """Parse an ISO date or datetime as ``timestamp_ntz``.

    Other values fall back to the first match in ``formats``, e.g. ``DD/MM/YYYY HH:MM``.
    ``MM`` means minutes when it follows ``HH``. Fields must be zero-padded, and hours, minutes
    or seconds omitted from the format default to 0.
    """
    parsed = when(cell.rlike(_TIMESTAMP_PATTERN), cell.try_cast("timestamp_ntz"))
    return (
        coalesce(parsed, *(to_time(_to_iso_format(cell, fmt)) for fmt in formats))
        if formats
        else parsed
    )


def _to_iso_format(cell: Column, time_format: str) -> Column:
    pattern, groups = "", {}
    for token in re.findall("YYYY|MM|DD|HH|SS|.", time_format):
        field = "minutes" if token == "MM" and [*groups][-1:] == ["HH"] else token
        if len(token) == 1:
            pattern += re.escape(token)
        elif field in groups:
            raise ValueError(f"the time format {time_format} has {token} twice")
        else:
            pattern, groups[field] = (
                rf"{pattern}(\d{{{len(token)}}})",
                f"${len(groups) + 1}",
            )
    if not groups.keys() >= {"YYYY", "MM", "DD"}:
        raise ValueError(f"the time format {time_format} needs YYYY, MM and DD")
    pattern = rf"\A *+{pattern} *+\z"
    time_defaults = dict.fromkeys(("HH", "minutes", "SS"), "00")
    replacement = "{YYYY}-{MM}-{DD} {HH}:{minutes}:{SS}".format_map(
        time_defaults | groups
    )
    return when(cell.rlike(pattern), regexp_replace(cell, pattern, replacement))
