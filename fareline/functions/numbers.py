"""Numeric conversions and exact ratios.

Feeds store codes and monetary amounts as doubles. Each is converted from its decimal string representation
and rounded half away from zero; NaN, infinite and out-of-range values become null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT = "decimal(38,9)"


def to_integer(column: str) -> Column:
    """Convert a numeric column to bigint. Whole numbers, the common case, skip decimal arithmetic."""
    return F.expr(integer_sql(column))


def to_amount(column: str) -> Column:
    """Convert a numeric column to an exact decimal with scale 9."""
    return F.expr(amount_sql(column))


def comparable_amount(column: str) -> Column:
    """Return a double that sorts, groups and converts exactly like ``to_amount(column)``.

    Sorting and shuffling doubles takes about half the time of wide decimals, so rows are compared
    in this form and converted afterwards.
    """
    return F.expr(comparable_amount_sql(column))


def integer_sql(column: str) -> str:
    """Build the SQL for ``to_integer``. It avoids lambdas so keys and codes stay within whole-stage codegen.

    Above 2^53, a double's shortest representation has the most trailing zeros. A bigint has up to four excess digits.
    """
    as_bigint = f"cast({column} AS bigint)"
    magnitude = f"abs(double({column}))"
    candidates = [f"round({as_bigint}, -{zeros})" for zeros in (4, 3, 2, 1)]
    when_clauses = " ".join(
        f"WHEN {candidate} = {column} THEN {candidate}" for candidate in candidates
    )
    return (
        f"CASE WHEN rint({column}) = {column} AND {magnitude} < {2**53}D THEN {as_bigint}"
        f" WHEN typeof({column}) != 'double' OR {magnitude} < {2**53}D"
        f" THEN try_cast(try_cast({column} AS decimal(38,0)) AS bigint)"
        f" WHEN {magnitude} < {2**63}D THEN CASE {when_clauses} ELSE {as_bigint} END END"
    )


def amount_sql(column: str) -> str:
    """Build the SQL for ``to_amount``."""
    return _decimal_sql(column)


def comparable_amount_sql(column: str) -> str:
    """Build the SQL for ``comparable_amount``."""
    rounded = f"if(rint({column} * 1e9) / 1e9 = {column}, {column}, round({column}, 9))"
    return f"CASE WHEN abs({column}) < 1e29 THEN {rounded} END"


def _decimal_sql(x: str) -> str:
    """Build a decimal cast using a double's shortest representation, which Java before 19 can miss above 2^53.

    That is the number with the most trailing zeros that still rounds to the same double. The search uses
    a loop because unrolling it for nine amount columns would make the generated code too large for the JVM to compile.
    """
    candidate_offsets = f"transform(sequence(0, 14), zeros -> {x} % pow(10, zeros) - 2D * {x} % pow(10, zeros))"
    offset = f"element_at(filter({candidate_offsets}, step -> {x} + step = {x}), -1)"
    high = f"rint({x} / {2**48}D)"
    shortest = f"cast({high} AS decimal(15,0)) * {2**48}BD + cast({x} - {high} * {2**48}D + {offset} AS decimal(16,0))"
    is_large_double = f"typeof({x}) = 'double' AND abs(double({x})) > {2**53}D AND abs(double({x})) < 1e29"
    return f"if({is_large_double}, try_cast({shortest} AS {AMOUNT}), try_cast({x} AS {AMOUNT}))"


def sum_or_zero(amount: Column | str) -> Column:
    """Return the exact sum of an amount column, or 0 if it has no non-null values."""
    return F.coalesce(F.sum(amount), F.expr(f"cast(0 AS {AMOUNT})"))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded ratio, or null if either operand is null or the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def basis_points(numerator: Column, denominator: Column) -> Column:
    """Return a ratio of decimals or integers in whole basis points, rounded half away from zero.

    Floating-point division can round ties incorrectly, and dividing wide decimals reduces the scale to 6, so
    rounding uses integer division. It falls back to doubles only where that would overflow.
    """
    estimate = ratio(numerator, denominator) * 10_000
    dividend, divisor = (
        F.abs(operand.try_cast("decimal(30,9)")) for operand in (numerator, denominator)
    )
    magnitude = F.call_function("div", dividend * 20_000 + divisor, divisor * 2)
    exact = F.when(
        F.abs(estimate) < 1e15, magnitude * F.signum(estimate).cast("bigint")
    )
    return F.coalesce(exact.cast("double"), F.round(estimate))


def rounded_share(part: Column, whole: Column) -> Column:
    """Return ``part / whole`` to four decimal places, or null if either is null or ``whole`` is 0."""
    return basis_points(part, whole) / 10_000


def growth_percent(current: Column, earlier: Column) -> Column:
    """Return the percentage change to two decimal places, or null if either amount is null or ``earlier`` is 0."""
    # Reserve one digit of precision for the subtraction, or Spark reduces the scale from 9 to 8.
    change = current.try_cast("decimal(37,9)") - earlier.try_cast("decimal(37,9)")
    return F.coalesce(
        basis_points(change, earlier) / 100,
        F.round((ratio(current, earlier) - 1) * 100, 2),
    )


def amount_difference(minuend: Column, subtrahend: Column) -> Column:
    """Subtract two amounts, preserving scale 9. Plain subtraction reduces the scale to 8."""
    exact = minuend.try_cast("decimal(37,9)") - subtrahend.try_cast("decimal(37,9)")
    return F.coalesce(exact, (minuend - subtrahend).cast(AMOUNT))


def amount_times(amount: Column, count: Column) -> Column:
    """Multiply an amount by a row count, preserving scale 9. Plain multiplication reduces the scale to 6."""
    # The fallback is safe: an amount that overflows the narrower type came from a double with no fractional part.
    exact = amount.try_cast("decimal(25,9)") * count.try_cast("decimal(12,0)")
    return F.coalesce(exact, (amount * count).cast(AMOUNT))
