"""Helpers for unions, joins and repartitioning that are verbose in the DataFrame API."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.sources.scratch import new_scratch_path, stored


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    extra_condition: str = "true",
) -> DataFrame:
    """Join on null-safe key equality and an optional extra SQL condition, keeping the left key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(
            [
                *(f"{key} <=> {alias}" for key, alias in right_keys.items()),
                f"({extra_condition})",
            ]
        )
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def semi_join_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``df`` with a null-safe semi join on all columns of ``keys``.

    The keys are first written to the shared scratch directory so Spark knows their size before any shuffle.
    Below the broadcast threshold, ``df`` is filtered map-side; above it, ``df`` is shuffled and skewed keys are split.
    """
    return join_null_safe(
        df,
        stored(keys, new_scratch_path(df.sparkSession, "keys")),
        keys.columns,
        "semi",
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, for explicitly repartitioning small, compute-heavy inputs."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(df: DataFrame) -> int:
    """Return the session's auto-broadcast join threshold in bytes, or a negative value if disabled."""
    setting = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.match(r"(-?\d+)([kmgtp]?)", setting.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Ensure at least one partition per core for compute-heavy work. Scans with enough partitions are not shuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
