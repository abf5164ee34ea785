from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.support import rows
from weekbook import functions as fn

THOUSANDTHS = [n / 1000 for n in range(-20_000, 20_001)]


def evaluate_expression(spark, expression, x, y=None):
    table = pa.table(
        {"x": pa.array(x, pa.float64()), "y": pa.array(y or x, pa.float64())}
    )
    return [value for (value,) in rows(spark.createDataFrame(table).select(expression))]


@pytest.mark.parametrize(
    ("rounding", "expected"),
    [
        (
            fn.round_half_up,
            lambda x: float(Decimal(repr(x)).quantize(Decimal("0.01"), ROUND_HALF_UP)),
        ),
        (fn.round_scaled_even, lambda x: np.round(x, 2)),
        (fn.round_exact_even, lambda x: round(x, 2)),
    ],
)
def test_rounding_modes_match_reference_on_ties(spark, rounding, expected):
    assert evaluate_expression(spark, rounding("x"), THOUSANDTHS) == list(
        map(expected, THOUSANDTHS)
    )
    assert (
        str(evaluate_expression(spark, rounding("x"), [-0.001, None])) == "[0.0, None]"
    )


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.floats(-1e17, 1e17), min_size=100, max_size=200), st.integers(0, 10))
@example([0.05, 0.15, 0.25, 0.35, -0.05, 1e15 + 0.125], 1)
@example(
    [2**45 + 0.125, 2**46 + 0.375, 2**47 + 0.03125, 1e300, -1e-300, float("inf")], 2
)
@example([(10**power + n + 0.5) / 100 for power in range(16) for n in range(200)], 2)
def test_round_exact_even_matches_python_at_any_magnitude(spark, values, decimals):
    assert evaluate_expression(spark, fn.round_exact_even("x", decimals), values) == [
        round(x, decimals) for x in values
    ]


def test_formatting_rounds_exact_binary_value(spark):
    assert evaluate_expression(spark, fn.format_percent("x"), THOUSANDTHS) == [
        f"{x:.1f}%" for x in THOUSANDTHS
    ]
    assert evaluate_expression(spark, fn.format_money("x", 2), THOUSANDTHS) == [
        f"₹{x:.2f}" for x in THOUSANDTHS
    ]


def test_mean_of_hundredths_avoids_floating_point_error(spark):
    assert (0.01 + 0.06) / 2 < 0.035
    assert evaluate_expression(
        spark, fn.mean_of_hundredths("x", rounded=True), [0.01, 0.06, None]
    ) == [0.04]
    assert evaluate_expression(
        spark, fn.mean_of_hundredths("x", rounded=True), [-0.01, -0.06]
    ) == [-0.04]


def test_decimal_total_is_order_independent(spark):
    assert evaluate_expression(spark, fn.decimal_total("x"), [0.1, 0.2, 0.3]) == [0.6]
    assert evaluate_expression(spark, fn.decimal_total("x"), [0.3, 0.2, 0.1]) == [0.6]


def test_ratios_handle_nulls_and_zero_denominators(spark):
    x, y = [1, 80, None, 1], [4, 0, 1, None]
    assert evaluate_expression(spark, fn.safe_ratio("x", "y", 100), x, y) == [
        25,
        None,
        None,
        None,
    ]
    assert evaluate_expression(spark, fn.percent_change("x", "y"), x, y) == [
        -75,
        None,
        None,
        None,
    ]
    assert evaluate_expression(spark, fn.floored_ratio("x", "y"), x, y) == [
        0.25,
        80,
        None,
        None,
    ]


def test_truncate_count_rounds_toward_zero(spark):
    assert evaluate_expression(spark, fn.truncate_count("x"), [2.99, -2.99, None]) == [
        2,
        -2,
        None,
    ]


def test_threshold_band_returns_first_match_and_default_for_null(spark):
    band = fn.threshold_band("x", [(">", 52, "high"), (">=", 46, "medium")], "low")
    assert evaluate_expression(spark, band, [52.001, 52, 46, 45.999, None]) == [
        "high",
        "medium",
        "medium",
        "low",
        "low",
    ]
    with pytest.raises(ValueError, match="unknown comparison"):
        fn.threshold_band("x", [("=>", 1, "high")], "low")


def test_range_check_bounds_are_inclusive(spark):
    statuses = evaluate_expression(
        spark, fn.range_check("x", 38, 42), [37.99, 38, 42, 42.01, None]
    )
    assert statuses == ["below", "within", "within", "above", None]


def test_calendar_functions(spark):
    assert evaluate_expression(spark, fn.week_start_date("x"), [1, 53]) == [
        date(2024, 1, 1),
        date(2024, 12, 30),
    ]
    assert evaluate_expression(spark, fn.quarter_of("x"), [1, 13, 14, 53]) == [
        1,
        1,
        2,
        5,
    ]
    assert evaluate_expression(spark, fn.linear_growth("x", 0.25), [1, 3]) == [1, 1.5]
    assert evaluate_expression(
        spark, fn.week_range("x", "y"), [2, 2, 2], [4, 2, 1]
    ) == [[2, 3, 4], [2], None]


def test_display_formats(spark):
    amounts = [1_234_500_000, None]
    assert evaluate_expression(
        spark, fn.format_money("x", 2, millions=True), amounts
    ) == ["₹1234.50M", None]
    assert evaluate_expression(
        spark, fn.format_money("x", 0, grouped=True, currency="€"), amounts
    ) == ["€1,234,500,000", None]
    assert evaluate_expression(spark, fn.format_count("x"), amounts) == [
        "1,234,500,000",
        None,
    ]
    signed = evaluate_expression(
        spark, fn.format_percent("x", signed=True), [3.14, -0.0, -0.04, -1234.5, None]
    )
    assert signed == ["+3.1%", "+0.0%", "-0.0%", "-1234.5%", None]


def test_text_template_propagates_nulls(spark):
    template_expr = fn.text_template("{{{x}}} is {size}", size=lit("small"))
    assert evaluate_expression(spark, template_expr, [1.5, None]) == [
        "{1.5} is small",
        None,
    ]


def test_trend_marker_points_up_only_on_strict_increase(spark):
    current = [110, 100, 90, 5, 5]
    previous = [100, 100, 100, 0, None]
    assert evaluate_expression(
        spark, fn.trend_marker("x", "y", "%"), current, previous
    ) == ["▲ 10.0%", "▼ 0.0%", "▼ 10.0%", None, None]
    assert evaluate_expression(
        spark, fn.trend_marker("x", "y", "pp"), current, previous
    )[3:] == ["▲ 5.0pp", None]
    tones = evaluate_expression(
        spark, fn.marker_tone(fn.trend_marker("x", "y")), current, previous
    )
    assert tones == ["good", "bad", "bad", "good", "neutral"]
