"""Per-row array expressions that use only Spark's built-in functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` references it repeatedly or in a loop."""
    return F.get(F.transform(F.array(value), body), 0)


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sums or maxima of an array of non-negative numbers.

    The scan doubles its stride at each step, because appending to an array copies it and would take quadratic time.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    strides = F.expr(f"array({', '.join(str(1 << power) for power in range(31))})")
    return bind(
        numbers,
        lambda values: F.aggregate(
            F.filter(strides, lambda n: n < F.size(values)), values, scan_step
        ),
    )


def find_matches_with_positions(text: Column, pattern: str, group: int = 0) -> Column:
    """Return the ``value``, ``start`` and ``end`` of a capture group for each leftmost non-overlapping regex match.

    ``match_start`` is the start of the full match. Positions are measured in code points. The pattern must not match
    the empty string, and the group must end where the match ends.
    """

    def build_match_struct(match: Column, end: Column) -> Column:
        return bind(
            F.regexp_extract(match, pattern, group) if group else match,
            lambda value: F.struct(
                value.alias("value"),
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                (end - F.length(match)).alias("match_start"),
            ),
        )

    def add_positions(matches: Column) -> Column:
        gaps = F.when(
            F.size(matches) > 0, F.slice(F.split(text, pattern), 1, F.size(matches))
        ).otherwise(matches)
        segment_lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        return F.zip_with(
            matches,
            prefix_scan(segment_lengths, lambda x, y: x + y),
            build_match_struct,
        )

    return bind(F.regexp_extract_all(text, F.lit(pattern), 0), add_positions)
