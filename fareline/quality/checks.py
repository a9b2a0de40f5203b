"""Data quality checks for built tables. Failures are reported without failing the job."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.functions.text import PAYMENT_LABELS

# Maps each fact table check to the SQL predicate that matches failing rows.
FACT_CHECKS = {
    "vendorid_present": "vendorid IS NULL",
    "times_present": "pickup_datetime IS NULL OR dropoff_datetime IS NULL",
    "times_ordered": "dropoff_datetime < pickup_datetime",
    "payment_type_accepted": f"payment_type NOT IN {tuple(PAYMENT_LABELS)}",
}


def run_checks(
    df: DataFrame, unique_key: str, failure_conditions: Mapping[str, str]
) -> DataFrame:
    """Count rows with a duplicate ``unique_key`` and rows matching each failure condition, in a single scan."""
    unique_check = f"{unique_key}_unique"
    failures_by_key = df.groupBy(unique_key).agg(
        F.expr(f"if(count(*) > 1, count(*), 0) AS {unique_check}"),
        *[
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in failure_conditions.items()
        ],
    )
    check_names = [unique_check, *failure_conditions]
    return (
        failures_by_key.selectExpr(
            *[f"coalesce(sum({name}), 0) AS {name}" for name in check_names]
        )
        .unpivot([], check_names, "check_name", "failing_rows")
        .withColumn("passed", F.col("failing_rows") == 0)
    )


def check_facts(facts: DataFrame) -> DataFrame:
    """Check trip facts for unique IDs, required values, accepted payment codes and timestamp order."""
    return run_checks(facts, "tripid", FACT_CHECKS)
