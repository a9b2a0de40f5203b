"""Revenue and fare reports built on the trip fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions.numbers import ratio, sum_or_zero
from fareline.functions.times import REPORTED_YEARS, Period, month_start
from fareline.models.core import ROUTE_KEY
from fareline.models.serving import FARE_PERCENTS, valid_fares
from fareline.operators.percentiles import exact_percentiles
from fareline.operators.periods import share_of_group_total, with_yoy_growth
from fareline.operators.ranking import top_n_per_group

_DAYS_IN_52_WEEKS = 364


def zone_revenue_growth(facts: DataFrame, period: Period = REPORTED_YEARS) -> DataFrame:
    """Compute monthly trip counts, revenue and year-over-year revenue growth per service and pickup zone."""
    zone_keys = ["service_type", "pickup_locationid"]
    monthly_totals = (
        facts.filter(period.holds())
        .withColumns(
            {"year": F.year("pickup_datetime"), "month": F.month("pickup_datetime")}
        )
        .groupBy(*zone_keys, "pickup_zone", "year", "month")
        .agg(F.count("*").alias("trips"), F.sum("total_amount").alias("revenue"))
    )
    return with_yoy_growth(
        monthly_totals, [*zone_keys, "month"], "revenue", "revenue_last_year"
    )


def payment_mix(facts: DataFrame, period: Period = REPORTED_YEARS) -> DataFrame:
    """Compute trip counts, revenue, tips and share of monthly trips per service, month and payment type."""
    return (
        facts.filter(period.holds())
        .groupBy(
            "service_type",
            month_start().alias("pickup_month"),
            "payment_type_description",
        )
        .agg(
            F.count("*").alias("trips"),
            F.sum("total_amount").alias("revenue"),
            F.sum("tip_amount").alias("tips"),
        )
        .withColumn(
            "trip_share",
            share_of_group_total("trips", ["service_type", "pickup_month"]),
        )
    )


def borough_flows(facts: DataFrame, period: Period = REPORTED_YEARS) -> DataFrame:
    """Aggregate trip counts and revenue by service, year, pickup borough and dropoff borough.

    Fare per mile only includes trips with a positive fare and distance.
    """
    is_metered = F.expr("fare_amount > 0 AND trip_distance > 0")
    total_fare, total_miles = (
        F.sum(F.when(is_metered, F.col(column)))
        for column in ("fare_amount", "trip_distance")
    )
    return (
        facts.filter(period.holds())
        .groupBy(
            "service_type",
            F.year("pickup_datetime").alias("year"),
            "pickup_borough",
            "dropoff_borough",
        )
        .agg(
            F.count("*").alias("trips"),
            F.sum("total_amount").alias("revenue"),
            ratio(total_fare, total_miles).alias("fare_per_mile"),
        )
    )


def top_routes(
    facts: DataFrame, top_n: int = 10, period: Period = REPORTED_YEARS
) -> DataFrame:
    """Return the ``top_n`` routes by revenue per service and month, including ties."""
    route_totals = (
        facts.filter(period.holds())
        .groupBy("service_type", month_start().alias("pickup_month"), *ROUTE_KEY)
        .agg(F.count("*").alias("trips"), sum_or_zero("total_amount").alias("revenue"))
    )
    return top_n_per_group(
        route_totals, ["pickup_month", "service_type"], "revenue", top_n
    )


def daily_trend(facts: DataFrame, period: Period = REPORTED_YEARS) -> DataFrame:
    """Compute daily revenue per service and pickup borough, with a rolling 7-day sum and a 52-week lag.

    The lag gives the same weekday in the prior year. Missing dates are zero-filled so that row offsets
    equal day offsets. Each series has one entry per day in the period, regardless of trip volume.
    """
    series_keys = ["service_type", "pickup_borough"]
    daily_totals = (
        facts.filter(period.holds())
        .groupBy(*series_keys, F.to_date("pickup_datetime").alias("day"))
        .agg(
            F.struct(
                F.count("*").alias("trips"), F.sum("total_amount").alias("revenue")
            ).alias("totals")
        )
        .groupBy(*series_keys)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("day", "totals"))).alias(
                "by_day"
            )
        )
        .withColumn("pickup_date", F.explode(period.days()))
        .selectExpr(
            *series_keys,
            "pickup_date",
            "coalesce(by_day[pickup_date].trips, 0) AS trips",
            "coalesce(by_day[pickup_date].revenue, 0) AS revenue",
        )
    )
    date_window = Window.partitionBy(*series_keys).orderBy("pickup_date")
    return daily_totals.withColumns(
        {
            "revenue_7d": F.sum("revenue").over(
                date_window.rowsBetween(-6, Window.currentRow)
            ),
            "revenue_year_ago": F.lag("revenue", _DAYS_IN_52_WEEKS).over(date_window),
        }
    )


def exact_fare_percentiles(
    facts: DataFrame, period: Period = REPORTED_YEARS
) -> DataFrame:
    """Compute exact, interpolated upper percentiles of valid fares per service and month."""
    group_keys = ["service_type", "year", "month"]
    return exact_percentiles(
        valid_fares(facts, period),
        group_keys,
        "fare_amount",
        FARE_PERCENTS,
        banded=True,
    )
