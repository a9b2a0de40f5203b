"""Build a namespace's staging, core and serving models from its source tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from fareline.concurrency import run_concurrently
from fareline.errors import SPARK_ERRORS, first_line
from fareline.feeds import CAB_FEEDS, FHV, GREEN, YELLOW, ZONES_TABLE
from fareline.ingest.backfill import backfill
from fareline.ingest.monthly import Landing
from fareline.ingest.source_tables import load_source_tables
from fareline.ingest.zones import land_zone_file, load_zones
from fareline.models import core, serving, staging, views
from fareline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

VIEW, TABLE = "view", "table"
TEST_RUN_SUFFIX = "_test"


@dataclass(frozen=True)
class Model:
    """A table defined by a function of its input DataFrames, or a view defined by SQL over its input names."""

    name: str
    materialization: str
    inputs: tuple[str, ...]
    definition: Callable[..., DataFrame | str]
    partition_by: tuple[str, ...] = ()


class BuildFailed(RuntimeError):
    """Raised when one or more models fail to build. Models that do not depend on them are still built."""

    def __init__(self, failed: dict[str, str], skipped: list[str]) -> None:
        super().__init__(f"failed: {failed}; skipped as a result: {skipped}")
        self.failed = failed
        self.skipped = skipped


def get_all_models(test_run: bool = False) -> tuple[Model, ...]:
    """Return all models in dependency order."""

    def build_facts(green: DataFrame, yellow: DataFrame, zones: DataFrame) -> DataFrame:
        return core.partition_by_pickup_month(
            core.build_trip_facts(
                staging.union_services({YELLOW: yellow, GREEN: green}), zones
            )
        )

    staging_view = partial(views.cab_staging_view, test_run=test_run)
    return (
        Model(
            "stg_green_trips", VIEW, (GREEN.table,), partial(staging_view, feed=GREEN)
        ),
        Model(
            "stg_yellow_trips",
            VIEW,
            (YELLOW.table,),
            partial(staging_view, feed=YELLOW),
        ),
        Model("stg_fhv_trips", VIEW, (FHV.table,), views.fhv_staging_view),
        Model("dim_zones", TABLE, (ZONES_TABLE,), core.zone_dimension),
        Model(
            "fact_trips",
            TABLE,
            ("stg_green_trips", "stg_yellow_trips", "dim_zones"),
            build_facts,
            (core.PICKUP_MONTH,),
        ),
        Model(
            "dim_fhv_trips",
            VIEW,
            ("stg_fhv_trips", "dim_zones"),
            views.fhv_dimension_view,
        ),
        Model(
            "quarterly_revenue_yoy", TABLE, ("fact_trips",), serving.quarterly_revenue
        ),
        Model(
            "monthly_fare_percentiles", TABLE, ("fact_trips",), serving.fare_percentiles
        ),
        Model(
            "fhv_second_slowest_destination",
            TABLE,
            ("dim_fhv_trips",),
            serving.nth_slowest_destinations,
        ),
    )


def build_models(
    warehouse: Warehouse,
    select: Collection[str] = (),
    *,
    zone_lookup: DataFrame | None = None,
    upstream: bool = True,
    test_run: bool = False,
) -> dict[str, DataFrame]:
    """Create or replace the selected models (all by default) and return them keyed by name.

    Source tables are resolved by name in the namespace; ``zone_lookup``, if given, is loaded into it first.
    Upstream dependencies are built too, but if ``upstream`` is False, existing tables are reused and only
    upstream views are rebuilt. ``test_run`` limits green and yellow staging to 100 rows each and builds
    every model as ``<name>_test``, so test output is not mistaken for production data.
    Independent models are built concurrently.
    """
    pending = _select_models(get_all_models(test_run), select, upstream)
    if zone_lookup is not None:
        warehouse.replace_table(ZONES_TABLE, zone_lookup)
    built: dict[str, DataFrame] = {}
    failed: dict[str, str] = {}

    def build_model(model: Model) -> None:
        suffix = TEST_RUN_SUFFIX if test_run else ""
        try:
            inputs = [name + suffix if name in built else name for name in model.inputs]
            built[model.name] = _materialize(
                warehouse, model, model.name + suffix, inputs
            )
            log.info("built %s %s", model.materialization, model.name + suffix)
        except SPARK_ERRORS as error:
            failed[model.name] = first_line(error)
            log.error("could not build %s: %s", model.name, failed[model.name])

    def is_ready(model: Model) -> bool:
        return {*failed, *(other.name for other in pending)}.isdisjoint(model.inputs)

    while ready := list(filter(is_ready, pending)):
        run_concurrently(warehouse.spark, build_model, ready)
        pending = [model for model in pending if model not in ready]
    if failed:
        raise BuildFailed(failed, skipped=[model.name for model in pending])
    return built


def define_views(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Open a namespace in a new catalog: create the views whose inputs exist and return tables and views by name."""
    available = {name: warehouse.read(name) for name in warehouse.table_names()}
    for model in get_all_models():
        if model.materialization == VIEW and available.keys() >= set(model.inputs):
            available[model.name] = _materialize(
                warehouse, model, model.name, model.inputs
            )
    return available


def run_revenue_pipeline(
    warehouse: Warehouse,
    source_dir: str,
    zone_file: str,
    raw_dir: str,
    capitalized_cols: Collection[str] = (),
) -> tuple[DataFrame, list[Landing]]:
    """Build the quarterly revenue table from published cab files: land, load, stage, build facts and serve.

    Landing resumes where it stopped and each later step overwrites its table, so the pipeline can be rerun
    after a failure at any point. ``capitalized_cols`` lists the columns that are capitalized in the source files.
    The report covers only landed months, so it is returned with the landing result of each month that was pending.
    """
    spark = warehouse.spark
    feeds = [feed.spelled(*capitalized_cols) for feed in CAB_FEEDS]
    landings = backfill(spark, source_dir, raw_dir, feeds, months_per_step=24)
    load_zones(warehouse, land_zone_file(spark, zone_file, raw_dir))
    load_source_tables(warehouse, raw_dir, CAB_FEEDS)
    report = build_models(warehouse, ["quarterly_revenue_yoy"])["quarterly_revenue_yoy"]
    return report.orderBy("service_type", "year", "quarter"), landings


def _materialize(
    warehouse: Warehouse, model: Model, name: str, inputs: Sequence[str]
) -> DataFrame:
    input_dfs = [warehouse.read(input_name) for input_name in inputs]
    if model.materialization == TABLE:
        return warehouse.replace_table(
            name, model.definition(*input_dfs), model.partition_by
        )
    return warehouse.replace_view(
        name, model.definition(*map(warehouse.table_name, inputs))
    )


def _select_models(
    models: tuple[Model, ...], select: Collection[str], upstream: bool
) -> list[Model]:
    model_names = {model.name for model in models}
    if unknown := set(select) - model_names:
        raise ValueError(f"no such model: {', '.join(sorted(unknown))}")
    view_names = {model.name for model in models if model.materialization == VIEW}
    required = set(select) or model_names
    for model in reversed(models):
        if model.name in required:
            required |= {
                name for name in model.inputs if upstream or name in view_names
            }
    return [model for model in models if model.name in required]
