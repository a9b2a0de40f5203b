"""Per-group deduplication and top-N selection.

Both operators discard non-qualifying rows map-side before the shuffle, so even a skewed key holding
a third of the input sends only a few rows per task to its reducer.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_greatest(
    rows: DataFrame,
    keys: Sequence[str],
    preference: Sequence[str],
    read_as: Callable[[str], Column] = F.col,
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the greatest row when ordered by the ``preference`` columns.

    Only the key and ``preference`` columns are returned. Nulls sort lowest and null keys compare equal.
    ``read_as`` maps a column name to the expression used for both comparison and output.
    """
    if not preference:
        return rows.select(*keys).distinct()
    max_struct = F.max(F.struct(*map(read_as, preference))).alias("_greatest")
    return (
        rows.groupBy(*keys)
        .agg(max_struct)
        .selectExpr(*keys, "_greatest.*")
        .toDF(*keys, *preference)
    )


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], score_col: str, n: int
) -> DataFrame:
    """Return the rows ranked in the top ``n`` of each group by descending score, with the rank as ``place``.

    Ties share a rank and leave a gap after it. Null scores rank last.
    """
    window = Window.partitionBy(*keys).orderBy(F.desc_nulls_last(score_col))
    return rows.withColumn("place", F.rank().over(window)).filter(F.col("place") <= n)
