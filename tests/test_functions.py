"""Tests for rounding, formatting, string parsing and timestamp conversion."""

import math
import random
from datetime import UTC, date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from pyspark.sql.functions import lit

from quotemill.functions import numbers, text, times
from tests.building import evaluate_expression


def generate_rounding_inputs(places: int) -> list[float]:
    """Generate rounding ties of varying magnitude, nearby doubles and random values."""
    rng = random.Random(places)
    values = [0.0, 1e-320, 1e15, -1e22, 1e300]
    for _ in range(400):
        tie = (
            (rng.randrange(10 ** rng.randint(0, 12)) + 0.5)
            / 10**places
            * rng.choice([1, -1])
        )
        values += [tie + ulps * math.ulp(tie) for ulps in (-30, -9, -3, -1, 0, 1, 3, 9)]
        values.append(tie * rng.random())
    return values


def assert_expression_cases(expression, data_type: str, cases: dict) -> None:
    assert (
        dict(zip(cases, evaluate_expression(expression, data_type, list(cases))))
        == cases
    )


@pytest.mark.parametrize("places", [0, 2, 3])
def test_round_decimal_rounds_half_up_from_15_significant_digits(places):
    values = generate_rounding_inputs(places)
    quantum = Decimal(10) ** -places
    context = Context(prec=400, rounding=ROUND_HALF_UP)
    expected = [
        float(context.quantize(Decimal(f"{value:.14e}"), quantum)) for value in values
    ]
    assert (
        evaluate_expression(numbers.round_decimal("value", places), "double", values)
        == expected
    )


@pytest.mark.parametrize("places", [2, 3, 4])
def test_round_binary_matches_python_round(places):
    values = generate_rounding_inputs(places)
    expected = [round(value, places) for value in values]
    assert (
        evaluate_expression(numbers.round_binary("value", places), "double", values)
        == expected
    )


def test_display_formats_match_python_formatting():
    values = [
        1.005,
        0.125,
        0.135,
        -0.004,
        1_234_567.891,
        *generate_rounding_inputs(2)[5:],
    ]
    prices = evaluate_expression(
        numbers.format_price("value"), "double", [*values, None]
    )
    changes = evaluate_expression(
        numbers.format_change("value"), "double", [*values, None]
    )
    assert prices == [*(f"{value:.2f}" for value in values), None]
    assert changes == [*(f"{value:+.2f}%" for value in values), None]


def test_percent_change_is_null_for_zero_or_null_base():
    change = numbers.percent_change(lit(3.0), "value")
    assert_expression_cases(
        change, "double", {2.0: 50.0, -3.0: -200.0, 0.0: None, None: None}
    )


def test_ticker_lists_are_trimmed_and_upper_cased():
    cases = {
        " aaa,\tBbb\r\n, écu　": ["AAA", "BBB", "ÉCU"],
        "a b,,A B, ": ["A B", "A B"],
        "": [],
        None: None,
    }
    assert_expression_cases(text.ticker_list("value"), "string", cases)


def test_parse_date_uses_iso_date_prefix():
    valid_cases = dict.fromkeys(
        [" 2024-02-29 ", "2024-02-29T23:59:00-11:00"], date(2024, 2, 29)
    )
    invalid_cases = dict.fromkeys(
        ["2026-02-29", "2026-1-5", "01/05/2026", "x2026-01-05", "", None]
    )
    assert_expression_cases(
        text.parse_date("value"), "string", valid_cases | invalid_cases
    )


def test_parse_double_accepts_only_finite_decimals():
    valid_cases = {" 12.5 ": 12.5, "-.5": -0.5, "+7.": 7.0, "41E2": 4100.0}
    invalid_cases = dict.fromkeys(
        ["NaN", "inf", "1e999", "1,204.50", "12d", "0x1p3", "1\n", "", None]
    )
    assert_expression_cases(
        text.parse_double("value"), "string", valid_cases | invalid_cases
    )


def test_parse_long_accepts_only_exact_integers_in_range():
    valid_cases = {
        "300.0": 300,
        "41e2": 4100,
        "1500e-2": 15,
        "-0.0e9": 0,
        str(2**63 - 1): 2**63 - 1,
    }
    invalid_cases = dict.fromkeys(
        ["412.5", "15e-1", "1.000000000000000001", str(2**63), "1e40", "x"]
    )
    assert_expression_cases(
        text.parse_long("value"), "string", valid_cases | invalid_cases
    )


def test_epoch_millisecond_conversions_use_utc():
    timestamps_by_ms = {
        -1: datetime(1969, 12, 31, 23, 59, 59, 999_000),
        1_772_937_000_000: datetime(2026, 3, 8, 2, 30),
        253_402_300_799_999: datetime(9999, 12, 31, 23, 59, 59, 999_000),
    }
    assert_expression_cases(times.ms_to_timestamp("value"), "bigint", timestamps_by_ms)
    assert_expression_cases(
        times.ms_to_date("value"),
        "bigint",
        {ms: ts.date() for ms, ts in timestamps_by_ms.items()},
    )
    truncation_cases = {
        ts + timedelta(microseconds=999): ms for ms, ts in timestamps_by_ms.items()
    }
    assert_expression_cases(
        times.timestamp_to_ms("value"), "timestamp_ntz", truncation_cases
    )


def test_run_timestamp_is_utc():
    noon_utc_plus_9 = datetime(2026, 1, 5, 12, tzinfo=timezone(timedelta(hours=9)))
    assert evaluate_expression(times.run_timestamp(noon_utc_plus_9), "int", [0]) == [
        datetime(2026, 1, 5, 3)
    ]
    (now,) = evaluate_expression(times.run_timestamp(), "int", [0])
    assert abs(datetime.now(UTC) - now.replace(tzinfo=UTC)) < timedelta(minutes=5)
