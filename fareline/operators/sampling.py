"""Deterministic stratified sampling."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.operators.combine import join_null_safe

_BUCKET_PREFIX_DIGITS = 3


@dataclass(frozen=True)
class StratifiedSample:
    """Sampler that selects the ``ceil(n / one_in)`` rows with the smallest IDs from each stratum of n rows.

    The ``hashed_id`` column must hold a hex digest that is unique within a stratum. Its prefix distributes
    each stratum evenly across buckets. Bucket counts determine which buckets contain sampled rows, and only
    those are sorted, each independently, so no task ranks an entire stratum.
    """

    strata: Sequence[str]
    hashed_id: str
    one_in: int

    def plan(self, df: DataFrame) -> DataFrame:
        """Return the buckets to sample from. Needs only strata and IDs; output size does not scale with row count."""
        stratum_window = Window.partitionBy(*self.strata)
        return (
            self._shelved(df)
            .groupBy(*self.strata, "_shelf")
            .agg(F.count("*").alias("_rows"))
            .withColumn(
                "_before",
                F.sum("_rows").over(stratum_window.orderBy("_shelf")) - F.col("_rows"),
            )
            .withColumn("_total", F.sum("_rows").over(stratum_window))
            .withColumn(
                "_quota", F.expr(f"(_total + {self.one_in - 1}) div {self.one_in}")
            )
            .filter("_before < _quota")
        )

    def draw(self, df: DataFrame, plan: DataFrame) -> DataFrame:
        """Return the sampled rows with a sampling ``weight``, the number of input rows each one represents."""
        bucket_keys = [*self.strata, "_shelf"]
        rank_in_bucket = F.row_number().over(
            Window.partitionBy(*bucket_keys).orderBy(self.hashed_id)
        )
        return (
            join_null_safe(self._shelved(df), plan, bucket_keys)
            .withColumn("_place", F.col("_before") + rank_in_bucket)
            .filter("_place <= _quota")
            .selectExpr(*df.columns, "_total / _quota AS weight")
        )

    def _shelved(self, df: DataFrame) -> DataFrame:
        # Only small strata sample beyond twice the sampling fraction of the hash range, so use coarse buckets there.
        num_buckets = 16**_BUCKET_PREFIX_DIGITS
        cutoff = F.lit(
            f"{min(2 * num_buckets // self.one_in + 1, num_buckets - 1):0{_BUCKET_PREFIX_DIGITS}x}"
        )
        prefix, coarse_prefix = (
            F.substring(self.hashed_id, 1, digits)
            for digits in (_BUCKET_PREFIX_DIGITS, 1)
        )
        return df.withColumn(
            "_shelf",
            F.when(prefix < cutoff, prefix).otherwise(
                F.greatest(coarse_prefix, cutoff)
            ),
        )
