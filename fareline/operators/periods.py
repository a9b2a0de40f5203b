"""Year-over-year and share-of-total calculations for aggregated reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions.numbers import growth_percent


def with_yoy_growth(
    totals: DataFrame, keys: Sequence[str], amount_col: str, prior_year_col: str
) -> DataFrame:
    """Add the prior year's amount as ``prior_year_col`` and the year-over-year percentage change as ``growth``.

    ``totals`` must have one row per ``year`` and ``keys``. Both new columns are null if the prior year has no row.
    """
    prior_year_window = Window.partitionBy(*keys).orderBy("year").rangeBetween(-1, -1)
    with_prior_year = totals.withColumn(
        prior_year_col, F.max(amount_col).over(prior_year_window)
    )
    return with_prior_year.withColumn(
        "growth", growth_percent(F.col(amount_col), F.col(prior_year_col))
    )


def share_of_group_total(count_col: str, keys: Sequence[str]) -> Column:
    """Return ``count_col`` as a fraction of its total over all rows with the same keys."""
    return F.col(count_col) / F.sum(count_col).over(Window.partitionBy(*keys))
