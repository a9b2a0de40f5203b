"""Entry points for running each audit over a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareline.feeds import CAB_FEEDS, FEEDS, YELLOW
from fareline.models.tables import TripTables
from fareline.quality import checks, corrections, losses, monitoring, raw_audits


def file_month_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving, future-dated and undated rows in each monthly file."""
    return TripTables(spark, data_dir).per_feed(FEEDS, raw_audits.pickup_month_fit)


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric columns of each monthly cab file."""
    return TripTables(spark, data_dir).per_feed(
        CAB_FEEDS, lambda raw, _: raw_audits.profile_numeric_columns(raw)
    )


def fare_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile trip totals against the sum of their charges, per monthly cab file."""
    return TripTables(spark, data_dir).per_feed(
        CAB_FEEDS, raw_audits.total_reconciliation
    )


def monthly_file_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag monthly files that are missing, or much smaller or larger than the preceding files."""
    return TripTables(spark, data_dir).per_feed(FEEDS, monitoring.file_volumes)


def vendor_meter_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clock resets and implausible durations and distances, per monthly cab file and vendor."""
    return TripTables(spark, data_dir).per_feed(CAB_FEEDS, monitoring.meter_faults)


def trip_reporting_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many monthly files it takes for each month's cab trips to be fully reported."""
    return TripTables(spark, data_dir).per_feed(CAB_FEEDS, monitoring.reporting_lags)


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize yellow refunds with and without a matching charge, per pickup month."""
    return raw_audits.match_refunds(TripTables(spark, data_dir).raw(YELLOW), YELLOW)


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate (vendor, pickup time) keys in the cab feeds and the revenue dropped by deduplication."""
    return losses.find_duplicate_keys(TripTables(spark, data_dir).cabs())


def row_loss_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped at each step between the raw feeds and the core models."""
    tables = TripTables(spark, data_dir)
    return tables.per_feed(
        FEEDS, lambda raw, feed: losses.build_row_loss_funnel(raw, feed, tables.zones)
    )


def unmatched_location_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unmatched location IDs that exclude trips from the core models."""
    tables = TripTables(spark, data_dir)
    return tables.per_feed(
        FEEDS, lambda raw, _: losses.find_unmatched_locations(raw, tables.zones)
    )


def fact_table_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data quality checks on the trip facts and return the results."""
    facts = TripTables(spark, data_dir).facts(
        "tripid", "vendorid", "dropoff_datetime", "payment_type"
    )
    return checks.check_facts(facts)


def reissue_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each corrected yellow file against its previous edition."""
    tables = TripTables(spark, data_dir)
    return corrections.diff_editions(
        tables.raw(YELLOW), tables.reissues(YELLOW), YELLOW
    )


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how corrected files change reported yellow trip counts and revenue."""
    tables = TripTables(spark, data_dir)
    return corrections.compute_restated_revenue(
        tables.raw(YELLOW), tables.reissues(YELLOW), YELLOW, tables.zones
    )
