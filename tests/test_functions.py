"""Tests for column expressions against hand-computed values and Python's exact arithmetic."""

import math
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from hashlib import md5
from random import Random

from pyspark.sql import functions as F

from fareline.functions import numbers, text, times
from fareline.sources.scratch import create_small_df
from tests.comparing import get_physical_plan

AMOUNTS_SCHEMA = "a decimal(38,9), b decimal(38,9)"


def evaluate(spark, expression, columns, *rows):
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        value
        for (value,) in create_small_df(spark, rows, columns)
        .select(expression)
        .collect()
    ]


def evaluate_on_amounts(spark, function, *pairs):
    rows = [
        tuple(None if value is None else Decimal(value) for value in pair)
        for pair in pairs
    ]
    return evaluate(spark, function(F.col("a"), F.col("b")), AMOUNTS_SCHEMA, *rows)


def test_to_integer_rounds_half_away_from_zero_and_never_raises(spark):
    cases = {
        1.5: 2,
        2.5: 3,
        -0.5: -1,
        0.49999999999999994: 0,
        4e15: 4 * 10**15,
        1e19: None,
        1e30: None,
        None: None,
    }
    cases |= {math.nan: None, -math.inf: None}
    assert evaluate(spark, numbers.to_integer("x"), "x double", *cases) == list(
        cases.values()
    )


def test_to_integer_matches_shortest_repr_near_powers_of_two(spark):
    powers = [sign * 2.0**exponent for exponent in range(51, 65) for sign in (1, -1)]
    values = [
        math.nextafter(power, direction)
        for power in powers
        for direction in (-math.inf, power, math.inf)
    ]
    rounded = [int(Decimal(repr(value)).to_integral(ROUND_HALF_UP)) for value in values]
    expected = [number if abs(number) < 2**63 else None for number in rounded]
    assert evaluate(spark, numbers.to_integer("x"), "x double", *values) == expected


def test_to_integer_uses_whole_stage_codegen(spark):
    converted_df = (
        spark.range(3).selectExpr("id / 2 AS x").select(numbers.to_integer("x"))
    )
    assert "Project [codegen id" in get_physical_plan(converted_df)


def test_to_integer_preserves_bigint_boundary_values(spark):
    boundary_values = [-(2**63), 2**53 + 1, 2**63 - 1]
    assert (
        evaluate(spark, numbers.to_integer("x"), "x bigint", *boundary_values)
        == boundary_values
    )


def test_to_amount_rounds_decimal_repr_directly_and_via_comparable_amount(spark):
    rng = Random(1)
    values = [
        round(rng.uniform(-1, 1) * 10 ** rng.randint(-9, 14), rng.randint(0, 12))
        for _ in range(3000)
    ]
    values += [0.1234567895, -0.0000000005, 8388607.9999999995]
    expected = [
        Decimal(repr(value)).quantize(Decimal("1e-9"), ROUND_HALF_UP, Context(prec=38))
        for value in values
    ]
    df = create_small_df(
        spark,
        [(value,) for value in [*values, math.nan, math.inf, 1e29, None]],
        "x double",
    )
    df = df.withColumn("y", numbers.comparable_amount("x")).select(
        numbers.to_amount("x"), numbers.to_amount("y")
    )
    assert [tuple(row) for row in df.collect()] == [
        (value, value) for value in expected + [None] * 4
    ]


def test_large_doubles_convert_using_shortest_repr(spark):
    rng = Random(2)
    values = [1e23, 2e23, -2.82879384806159e17]
    values += [
        float(f"{10 ** rng.uniform(15, 28.9):.{rng.randint(0, 17)}e}")
        for _ in range(20_000)
    ]
    expected_amounts = [Decimal(repr(value)) for value in values]
    assert (
        evaluate(spark, numbers.to_amount("x"), "x double", *values) == expected_amounts
    )
    expected_integers = [
        int(value.to_integral(ROUND_HALF_UP)) if value < 2**63 else None
        for value in expected_amounts
    ]
    assert (
        evaluate(spark, numbers.to_integer("x"), "x double", *values)
        == expected_integers
    )


def test_rounded_share_rounds_half_away_from_zero(spark):
    pairs = [
        ("1", "20000"),
        ("-1", "20000"),
        ("1.005", "100"),
        ("0.999999999", "20000"),
        ("1", "0"),
        (None, "1"),
    ]
    assert evaluate_on_amounts(spark, numbers.rounded_share, *pairs) == [
        0.0001,
        -0.0001,
        0.0101,
        0.0,
        None,
        None,
    ]


def test_growth_percent(spark):
    pairs = [
        ("150", "100"),
        ("100.005", "100"),
        ("99.995", "100"),
        ("50", "-100"),
        ("1", "0"),
        ("1", None),
    ]
    assert evaluate_on_amounts(spark, numbers.growth_percent, *pairs) == [
        50.0,
        0.01,
        -0.01,
        -150.0,
        None,
        None,
    ]
    assert evaluate_on_amounts(spark, numbers.growth_percent, ("6e28", "3e28")) == [
        100.0
    ]


def test_subtraction_and_multiplication_preserve_decimal_scale(spark):
    assert evaluate_on_amounts(
        spark, numbers.amount_difference, ("1.000000003", "1")
    ) == [Decimal("3e-9")]
    assert evaluate_on_amounts(spark, numbers.amount_times, ("1.000000003", "3")) == [
        Decimal("3.000000009")
    ]


def test_surrogate_keys(spark):
    rows = [(5, datetime(2019, 1, 1)), (None, datetime(2019, 3, 10, 2, 30, 0, 120_000))]
    assert evaluate(
        spark, text.surrogate_key("v", "t"), "v bigint, t timestamp_ntz", *rows
    ) == [
        "09a1223fa45d31a3fbdb20fb2fe996c9",
        md5(f"{text.NULL_KEY_PLACEHOLDER}-2019-03-10 02:30:00.12".encode()).hexdigest(),
    ]


def test_payment_labels(spark):
    labels = evaluate(
        spark, text.payment_label("code"), "code bigint", 1, 2, 3, 4, 5, 6, 0, 7, None
    )
    assert labels == [
        "Credit card",
        "Cash",
        "No charge",
        "Dispute",
        "Unknown",
        "Voided trip",
        *["EMPTY"] * 3,
    ]


def test_normalize_base_number_only_trims_spaces_and_uppercases_ascii(spark):
    cleaned = evaluate(
        spark,
        text.normalize_base_number("base"),
        "base string",
        " b01 ",
        "\tbß",
        "  ",
        "",
        None,
    )
    assert cleaned == ["B01", "\tBß", None, None, None]


def test_duration_counts_wall_clock_second_boundaries(spark):
    cases = {
        ("2019-01-01 00:00:00.9", "2019-01-01 00:00:01.1"): 1,
        ("2019-01-01 00:00:10", "2019-01-01 00:00:00"): -10,
        ("2019-03-10 01:30:00", "2019-03-10 03:30:00"): 7200,
        ("1969-12-31 23:59:58.5", "1970-01-01 00:00:00.5"): 2,
    }
    rows = [tuple(map(datetime.fromisoformat, pair)) for pair in cases]
    actual = evaluate(
        spark,
        times.duration_seconds("a", "b"),
        "a timestamp_ntz, b timestamp_ntz",
        *rows,
    )
    assert actual == list(cases.values())


def test_period_includes_start_and_excludes_end(spark):
    timestamps = [
        datetime(2020, 11, 30, 23, 59, 59, 999_999),
        datetime(2020, 12, 1),
        datetime(2021, 1, 1),
        None,
    ]
    december = times.Period.month(2020, 12)
    assert evaluate(spark, december.holds("t"), "t timestamp_ntz", *timestamps) == [
        False,
        True,
        False,
        None,
    ]


def test_month_range_crosses_years():
    assert times.month_range(date(2019, 12, 31), date(2020, 1, 2)) == [
        date(2019, 12, 1),
        date(2020, 1, 1),
    ]
