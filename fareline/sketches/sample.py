"""A small, deterministic sample of the trip fact table for development."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fareline.functions.times import month_start
from fareline.models.tables import TripTables
from fareline.operators.sampling import StratifiedSample
from fareline.sources.scratch import scratch_folder, stored
from fareline.sources.warehouse import Warehouse

STRATA = ("service_type", "pickup_month", "pickup_borough")


def store_fact_sample(
    warehouse: Warehouse,
    tables: TripTables,
    table_name: str = "fact_trips_sample",
    downsample_factor: int = 100,
) -> DataFrame:
    """Write a stratified sample of the fact table with all columns and a ``weight``.

    Samples one in ``downsample_factor`` rows per service, month and pickup borough. The small sampling
    plan is materialized first so that Spark can broadcast it and filter the facts without a shuffle.
    """
    sampler = StratifiedSample(STRATA, "tripid", downsample_factor)
    trip_ids = tables.facts("tripid").withColumn("pickup_month", month_start())
    facts = tables.whole_facts().withColumn("pickup_month", month_start())
    with scratch_folder(warehouse.spark, "sample-plan") as plan_dir:
        return warehouse.replace_table(
            table_name, sampler.draw(facts, stored(sampler.plan(trip_ids), plan_dir))
        )
