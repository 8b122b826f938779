"""Tests for value parsers, rounding, durations and order flags."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit, struct

from tests.support import settings
from tillhouse.functions import cells, dates, money, names
from tillhouse.functions import orders as order


@pytest.fixture
def apply(spark):
    """Provide a helper that evaluates a column function and returns results keyed by input."""

    def evaluate(column_fn, inputs, dtype="string"):
        df = spark.createDataFrame([(value,) for value in inputs], f"value {dtype}")
        return dict(df.select("value", column_fn(col("value"))).collect())

    return evaluate


def test_to_number_accepts_only_decimal_or_scientific_notation(apply):
    valid = {" 12.5 ": 12.5, "+3": 3, "-.5": -0.5, "7.": 7, "1.2e3": 1200, "4E-1": 0.4}
    invalid = [
        *[None, "", " ", "NaN", "inf", "1e999"],
        *["7d", "2f", "12,50", "$5", "0x1F", "5\n", "٣"],
    ]
    assert apply(cells.to_number, [*valid, *invalid]) == valid | dict.fromkeys(invalid)


def test_to_integer_accepts_only_integral_values(apply):
    expected = {
        "01": 1,
        "3.0": 3,
        " -2 ": -2,
        "1e2": 100,
        "2.5": None,
        "3x": None,
        "1e30": None,
    }
    assert apply(cells.to_integer, expected) == expected


def test_to_amount_rounds_scaled_double_half_to_even(apply):
    expected = {"0.125": 0.12, "1.015": 1.01, "0.545": 0.55, "-19.995": -20.0, "8": 8.0}
    assert apply(cells.to_amount, expected) == expected
    assert str(apply(cells.to_amount, ["-0.001"])["-0.001"]) == "0.0"


def test_to_time_accepts_iso_dates_with_optional_time(apply):
    valid = {
        "2024-02-29": datetime(2024, 2, 29),
        " 2024-02-29T23:59:59 ": datetime(2024, 2, 29, 23, 59, 59),
        "2024-02-29 01:02:03.25": datetime(2024, 2, 29, 1, 2, 3, 250_000),
    }
    invalid = [
        *["", "soon", "2024", "29/02/2024", "2024-2-9", "2023-02-29", "0000-01-01"],
        *["2024-02-29 24:00:00", "2024-02-29 10:00", "2024-02-29 10:00:00+01:00"],
        *["2024-02-29 10:00:00.1234567", "2024-02-29\n"],
    ]
    assert apply(cells.to_time, [*valid, *invalid]) == valid | dict.fromkeys(invalid)


def test_only_empty_values_and_exact_null_tokens_become_null(apply):
    non_missing = [" ", " NA", "na", "Null", "0"]
    missing = ["", None, *cells.NULL_TOKENS]
    expected = {value: value for value in non_missing} | dict.fromkeys(missing)
    assert apply(cells.null_if_missing, expected) == expected


def test_city_and_state_normalization_matches_python_whitespace_and_case_rules(apply):
    spaces = [chr(codepoint) for codepoint in range(0x3001) if chr(codepoint).isspace()]
    texts = [
        f"{space}São  Brás{space}" for space in [*spaces, "\u200b", "\ufeff", "\x00"]
    ]
    texts += ["İSTANBUL", "Straße", "ΟΔΟΣ", " \t\n", "E\u0301"]
    assert apply(cells.to_city, texts) == {text: text.strip().lower() for text in texts}
    assert apply(cells.to_state, texts) == {
        text: text.strip().upper() for text in texts
    }


def test_parsers_handle_very_long_strings(apply):
    long_strings = ["9" * 200_000 + "x", "a" + " " * 200_000 + "b"]
    assert set(apply(cells.to_number, long_strings).values()) == {None}
    assert list(apply(cells.strip, long_strings).values()) == long_strings


def test_sum_money_is_exact_regardless_of_partitioning(spark):
    df = spark.range(30_000).select(lit(0.1).alias("amount"))
    for n_partitions in (1, 7):
        assert (
            df.repartition(n_partitions).agg(money.sum_money("amount")).first()[0]
            == 3000.0
        )
    assert df.filter("false").agg(money.sum_money("amount")).first()[0] == 0.0


def test_sum_money_does_not_overflow(spark):
    df = spark.range(20_000).select(lit(9e12).alias("amount"))
    assert df.agg(money.sum_money("amount")).first()[0] == 1.8e17


def test_elapsed_days_rounds_toward_negative_infinity(apply):
    start = datetime(1700, 3, 9, 23)
    durations = [timedelta(hours=hours) for hours in (-24, -6, 0, 2, 6, 24, 47)]
    durations += [timedelta(microseconds=-1), timedelta(days=200_000, microseconds=-1)]

    def days_since_start(end):
        return dates.elapsed_days(lit(str(start)).cast("timestamp_ntz"), end)

    expected = {start + duration: duration.days for duration in durations}
    assert apply(days_since_start, expected, "timestamp_ntz") == expected


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo", "Pacific/Kiritimati"])
def test_calendar_parts_uses_iso_week_and_calendar_year_in_any_time_zone(
    spark, apply, zone
):
    def build_calendar_struct(date_col):
        return struct(*dates.calendar_parts(date_col).values())

    expected = {
        date(2023, 1, 1): (2023, 1, 1, "January", 52, 6, "Sunday", True),
        date(2018, 11, 4): (2018, 4, 11, "November", 44, 6, "Sunday", True),
        date(2024, 12, 30): (2024, 4, 12, "December", 1, 0, "Monday", False),
    }
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert apply(build_calendar_struct, expected, "date") == expected


def test_status_flags_match_exactly_and_are_never_null(spark):
    expected = {
        "delivered": (True, False),
        "canceled": (False, True),
        "unavailable": (False, True),
        "Delivered": (False, False),
        None: (False, False),
    }
    df = spark.createDataFrame(
        [(status,) for status in expected], "order_status string"
    )
    flags = struct(order.is_delivered(), order.is_canceled())
    assert dict(df.select("order_status", flags).collect()) == expected


def test_name_normalization_removes_suffixes_accents_and_punctuation(apply):
    def normalize(name):
        return names.normalize_name(names.strip_suffix(name))

    spellings = [
        "são brás",
        "sao  bras, centro",
        "sa\u0303o-bras / sb",
        "são brás - sb",
    ]
    assert set(apply(normalize, spellings).values()) == {"saobras"}


def test_extra_timestamp_formats_are_tried_in_order_and_require_a_full_match(spark):
    formats = ["YYYY-MM-DD HH:MM", "DD/MM/YYYY", "MM/DD/YYYY"]
    expected = {
        "2023-02-01 10:56:07": datetime(2023, 2, 1, 10, 56, 7),
        " 2023-02-01 10:56 ": datetime(2023, 2, 1, 10, 56),
        "01/02/2023": datetime(2023, 2, 1),
        "02/13/2023": datetime(2023, 2, 13),
        **dict.fromkeys(
            ["1/2/2023", "31/02/2023", "2023-02-01 24:00", "2023-02-01T10:56", "x"]
        ),
    }
    df = spark.createDataFrame([(value,) for value in expected], "cell string")
    assert (
        dict(df.select("cell", cells.to_time(col("cell"), formats)).collect())
        == expected
    )
    with pytest.raises(ValueError, match="needs YYYY"):
        cells.to_time(col("cell"), ["DD/MM"])
