"""Incrementally apply corrected monthly files to the fact table and the revenue report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareline.feeds import FILE_MONTH, GREEN, ISSUE_NO, YELLOW
from fareline.models.serving import quarterly_revenue
from fareline.plans.incremental import PICKUP_MONTH, FactStore
from fareline.sources.monthly_table import MonthlyTable, highest_issues
from fareline.sources.scratch import plan_write_batches
from fareline.sources.warehouse import Warehouse


def apply_corrections(
    warehouse: Warehouse, store: FactStore, yellow_editions: DataFrame, green: DataFrame
) -> None:
    """Overwrite each month with its yellow files in ascending ``issue_no``, skipping applied or superseded issues.

    After each issue, the facts in ``store`` and the ``quarterly_revenue_yoy`` table match a full rebuild from
    the yellow source, which is stored alongside the facts. Progress is derived from persisted state, so the
    call is idempotent: rerunning it resumes an interrupted run and changes no rows after a completed one.
    """
    schema = StructType([*YELLOW.published_schema, FILE_MONTH, ISSUE_NO])
    source = MonthlyTable(warehouse.spark, f"{store.path}/{YELLOW.table}", schema)
    applied_issues = highest_issues(source.read())
    editions = yellow_editions.select("file_month", "issue_no").distinct().collect()
    pending = [
        (month, issue_no)
        for month, issue_no in editions
        if issue_no > applied_issues.get(month, 0)
    ]

    def refresh_facts_and_report(report: DataFrame | None = None) -> DataFrame:
        """Refresh both tables, skipping green trips and unchanged quarters if given this run's last ``report``."""
        since = store.table.last_change()
        sources = (
            {YELLOW: source.read(), GREEN: green}
            if report is None
            else {YELLOW: source.read()}
        )
        store.refresh(sources, known_issues={YELLOW: applied_issues})
        trips = (
            store.dated_facts()
            if report is None
            else _build_revenue_refresh_input(store, report, since)
        )
        return warehouse.replace_table(
            "quarterly_revenue_yoy", quarterly_revenue(trips)
        )

    report = None
    for issue_no in sorted({issue for _, issue in pending}):
        for months in plan_write_batches(
            month for month, issue in pending if issue == issue_no
        ):
            month_filter = F.col("file_month").isin(months)
            source.overwrite(
                yellow_editions.filter(
                    (F.col("issue_no") == issue_no) & month_filter
                ).to(schema)
            )
            applied_issues.update(
                {month: issue_no for month in months if month is not None}
            )
        report = refresh_facts_and_report(report)
    if not pending:
        refresh_facts_and_report()


def _build_revenue_refresh_input(
    store: FactStore, report: DataFrame, since: int
) -> DataFrame:
    """Union the facts of quarters changed after ``since`` with one synthetic trip per unchanged ``report`` total."""
    changed_quarters = [
        F.trunc(month, "quarter") for month in store.table.months_changed_since(since)
    ]
    is_changed = F.trunc(PICKUP_MONTH, "quarter").isin(changed_quarters)
    unchanged = report.withColumn(
        PICKUP_MONTH, F.expr("make_date(year, quarter * 3 - 2, 1)")
    ).filter(~is_changed)
    totals = unchanged.selectExpr(
        "service_type",
        f"cast({PICKUP_MONTH} AS timestamp_ntz) AS pickup_datetime",
        "revenue AS total_amount",
    )
    return store.dated_facts(is_changed).select(*totals.columns).unionByName(totals)
