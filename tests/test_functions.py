"""Tests for cell parsing, wall-clock time and text cleaning functions."""

import math
from datetime import date
from functools import partial

from cardledger.functions import cells, clock, text
from tests.support import to_datetime, evaluate

# This time does not exist in the session time zone, where DST skips from 02:00 to 03:00.
DST_GAP_TIMESTAMP = to_datetime("2024-03-10 02:30:59.900")


def test_to_text_nulls_only_exact_na_tokens(spark):
    unchanged = ("02134", " ", " NA", "na", "Nantes", "NONE")
    expected = dict.fromkeys((*cells.NA_TOKENS, None)) | {
        cell: cell for cell in unchanged
    }
    assert evaluate(spark, cells.to_text, expected) == expected


def test_to_int_accepts_only_signed_64_bit_ascii_integers(spark):
    invalid = ("7.9", "7.0", "1e3", "x", "7L", "7\n", "\t7", "٧", str(2**63), None)
    expected = {
        "7": 7,
        " 007 ": 7,
        "+7": 7,
        str(-(2**63)): -(2**63),
    } | dict.fromkeys(invalid)
    assert evaluate(spark, cells.to_int, expected) == expected


def test_parse_currency_strips_dollar_signs_without_rounding(spark):
    invalid = ("$1,234.50", "($5.00)", "$5d", "5f", "$", "Infinity", "0x10", "1e", None)
    expected = dict.fromkeys(invalid) | {
        "-$5.25": -5.25,
        "$-5.25": -5.25,
        " $1.005$ ": 1.005,
        "$1e2": 100.0,
        ".5": 0.5,
        "5.": 5.0,
        "1e999": math.inf,
    }
    assert evaluate(spark, cells.parse_currency, expected) == expected


def test_parse_timestamp_drops_fractional_seconds_and_time_zone(spark):
    expected = {
        "2024-01-07": to_datetime("2024-01-07"),
        " 2024-02-29T01:02 ": to_datetime("2024-02-29 01:02"),
        "2024-01-06 23:59:59.9999999": to_datetime("2024-01-06 23:59:59"),
        "2024-01-07 01:00:00+02:00": to_datetime("2024-01-07 01:00"),
        "2024-03-10T02:30:00Z": to_datetime("2024-03-10 02:30"),
        "1/2/2024": to_datetime("2024-01-02"),
        "12/31/2024 3:04:05": to_datetime("2024-12-31 03:04:05"),
    }
    assert evaluate(spark, cells.parse_timestamp, expected) == expected


def test_parse_timestamp_returns_null_for_invalid_and_partial_dates(spark):
    invalid = ("2023-02-29", "2024-01-07 24:00", "2024-01-07 23:59:60", "13/1/2024")
    expected = dict.fromkeys(
        (*invalid, "2024", "2024-1-7", "12:30:00", "today", "1/2/24", None)
    )
    assert evaluate(spark, cells.parse_timestamp, expected) == expected


def test_parse_timestamp_accepts_custom_formats(spark):
    parse = partial(cells.parse_timestamp, formats=["dd.MM.yyyy HH:mm"])
    expected = {
        "10.03.2024 02:30": to_datetime("2024-03-10 02:30"),
        "31.02.2024 00:00": None,
        "x": None,
    }
    assert evaluate(spark, parse, expected) == expected


def test_to_flag_is_true_unless_false_or_zero(spark):
    expected = dict.fromkeys(("False", " FALSE ", "0", "-0.0", "0e5"), False)
    expected |= dict.fromkeys(
        ("True", "1", "0.1", "Swipe", "no", "", "nan", None), True
    )
    assert evaluate(spark, cells.to_flag, expected) == expected


def test_to_flag_with_true_values_keeps_missing_values_null(spark):
    expected = {" Chip ": True, "Swipe": False, "NA": None, None: None}
    assert (
        evaluate(spark, partial(cells.to_flag, true_values=["chip"]), expected)
        == expected
    )


def test_clock_functions_are_unaffected_by_dst(spark):
    def eval_in_gap(func):
        return evaluate(spark, func, [DST_GAP_TIMESTAMP], "timestamp_ntz")[
            DST_GAP_TIMESTAMP
        ]

    assert eval_in_gap(clock.hour_of_day) == 2
    assert eval_in_gap(clock.day_of_week) == 1
    assert eval_in_gap(clock.month_of_year) == 3
    assert eval_in_gap(clock.format_timestamp) == "2024-03-10 02:30:59"
    assert eval_in_gap(lambda ts: clock.floor_time(ts, clock.HOUR)) == to_datetime(
        "2024-03-10 02:00"
    )
    assert (
        eval_in_gap(
            partial(clock.seconds_between, clock.wall_clock(to_datetime("2024-03-10")))
        )
        == 9059
    )
    assert eval_in_gap(clock.second_number) == int(
        (DST_GAP_TIMESTAMP - to_datetime("1970-01-01")).total_seconds()
    )


def test_chunks_start_on_thursday_before_and_after_epoch(spark):
    expected = {
        to_datetime("2024-01-04"): date(2024, 1, 4),
        to_datetime("2024-01-03 23:59:59.999999"): date(2023, 12, 28),
        to_datetime("1969-12-31 12:00"): date(1969, 12, 25),
    }
    assert evaluate(spark, clock.chunk_start, expected, "timestamp_ntz") == expected
    assert [clock.format_chunk_start(ts) for ts in expected] == [
        *map(str, expected.values())
    ]


def test_place_name_uppercases_only_ascii(spark):
    expected = {
        " Cañon ": "CAñON",
        "straße": "STRAßE",
        "\tny": "\tNY",
        "  ": None,
        None: None,
    }
    assert evaluate(spark, text.place_name, expected) == expected


def test_repair_zip_changes_only_numeric_codes(spark):
    unchanged = ("12", "123456", "2134.00", " 2134", "02134-1234", "K1A", "", None)
    expected = {"2134.0": "02134", "501": "00501", "50010.0": "50010"} | {
        z: z for z in unchanged
    }
    assert evaluate(spark, text.repair_zip, expected) == expected
