"""Incremental updates to the stored trip tables.

Both tables are partitioned by pickup month. The pickup time is part of the trip key, so a
duplicate or correction always lands in the same partition as the existing row. A merge reads only
the partitions with incoming rows, and writes only the trips that have an incoming row.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping
from datetime import date
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareline.feeds import FILE_MONTH, YELLOW, ZONES_SCHEMA, Feed
from fareline.functions.times import month_start
from fareline.models.core import FACT_COLUMNS, join_zones
from fareline.models.staging import (
    DEDUP_ORDER,
    SERVICE_TRIP_KEY,
    STAGED_COLUMNS,
    TRIP_KEY,
    finish_staging,
    select_keyed_rows,
    union_keyed_rows,
    deduplicate_trips,
)
from fareline.operators.combine import union_all
from fareline.sources.keyed_table import KeyedTable
from fareline.sources.ledger import FeedMonth, MonthLedger
from fareline.sources.scratch import create_empty_df

log = logging.getLogger(__name__)

PICKUP_MONTH = "pickup_month"
_METADATA_COLUMNS = (FILE_MONTH.name, PICKUP_MONTH)
# Sentinel issue number recorded for a month whose latest edition is empty.
_NO_ROWS = 0


class FactStore:
    """A fact table with idempotent, order-independent merges.

    A deduplicated trip with an unknown zone is not a valid fact, but is still needed to deduplicate
    late-arriving rows. It stays in the table with a null borough, and ``facts`` filters it out.
    Each trip also retains its source ``file_month``, in case that file is corrected.
    """

    def __init__(self, path: str, zones: DataFrame) -> None:
        self.path = path
        self.spark = zones.sparkSession

        def build_facts(df: DataFrame) -> DataFrame:
            staged = finish_staging(
                df, [*STAGED_COLUMNS, "service_type", *_METADATA_COLUMNS]
            )
            return join_zones(staged, zones, how="left").selectExpr(
                *FACT_COLUMNS, *_METADATA_COLUMNS
            )

        empty_trips = create_empty_df(
            self.spark, StructType([*YELLOW.schema, FILE_MONTH])
        )
        schema = self._winners(self._keyed({YELLOW: empty_trips})).schema
        self.table = KeyedTable(
            self.spark,
            f"{path}/trips",
            schema,
            SERVICE_TRIP_KEY,
            PICKUP_MONTH,
            build_facts,
        )

    def facts(self, as_of: int | None = None) -> DataFrame:
        """Return facts equivalent to a full rebuild from all merged rows, or from the first ``as_of`` changes."""
        return self.dated_facts(as_of=as_of).drop(PICKUP_MONTH)

    def dated_facts(
        self, months: Column | None = None, as_of: int | None = None
    ) -> DataFrame:
        """Return the facts, optionally filtered by ``months``, with ``pickup_month`` for partition pruning."""
        trips = self.table.read(months, as_of)
        return trips.filter(
            "pickup_borough IS NOT NULL AND dropoff_borough IS NOT NULL"
        ).drop(FILE_MONTH.name)

    def merge(self, raw: Mapping[Feed, DataFrame], from_files: bool = False) -> None:
        """Upsert raw rows, keeping one row per key according to the staging deduplication order.

        Set ``from_files`` for rows read directly from immutable files to skip the intermediate copy.
        """
        self.table.upsert(
            self._keyed(raw), resolve=self._winners, from_files=from_files
        )

    def refresh(
        self,
        sources: Mapping[Feed, DataFrame],
        through: date = date.max,
        known_issues: Mapping[Feed, Mapping[date, int]] | None = None,
    ) -> list[FeedMonth]:
        """Sync with the full source tables up to ``through``, then record and return the changed months.

        New months are merged. A month is treated as corrected if its ``issue_no`` (1 if the column is absent)
        differs from the ledger, or if it no longer has rows. Each source is scanned for its months and their
        latest issues unless ``known_issues`` provides them.
        """
        ledger = MonthLedger(self.spark, f"{self.path}/merged_months")
        feed_names = {feed.name for feed in sources}
        issues = {key: _NO_ROWS for key in ledger.finished if key[0] in feed_names}
        issues |= _current_issues(sources, known_issues or {})
        pending = {
            key: issue
            for key, issue in issues.items()
            if key[1] <= through and ledger.finished.get(key) != issue
        }
        corrected_months = pending.keys() & ledger.finished.keys()
        new_months = pending.keys() - ledger.finished.keys()
        if corrected_months:
            self._correct(sources, corrected_months)
        if new_months or not self.table.exists():
            self.merge(
                {
                    feed: df.filter(_file_month_filter(feed, new_months))
                    for feed, df in sources.items()
                }
            )
        ledger.record(pending)
        return sorted(pending)

    def _correct(
        self, sources: Mapping[Feed, DataFrame], months: Collection[FeedMonth]
    ) -> None:
        """Restage from all files every key stored from a superseded edition or present in its replacement."""
        feeds = [
            feed for feed in sources if any(name == feed.name for name, _ in months)
        ]
        filters = [
            (F.col("service_type") == feed.service_type)
            & _file_month_filter(feed, months)
            for feed in feeds
        ]
        keyed = self._keyed({feed: sources[feed] for feed in feeds})
        key_columns = [*SERVICE_TRIP_KEY, PICKUP_MONTH]
        affected = union_all(
            df.filter(reduce(or_, filters)).select(*key_columns)
            for df in (self.table.read(), keyed)
        )
        self.table.rebuild(affected, keyed, resolve=self._winners)

    @staticmethod
    def _keyed(raw: Mapping[Feed, DataFrame]) -> DataFrame:
        return _with_pickup_month(union_keyed_rows(raw, carried=[FILE_MONTH.name]))

    @staticmethod
    def _winners(candidates: DataFrame) -> DataFrame:
        return _with_pickup_month(
            deduplicate_trips(
                candidates, SERVICE_TRIP_KEY, [*DEDUP_ORDER, FILE_MONTH.name]
            )
        )


def compact_facts(spark: SparkSession, path: str) -> DataFrame:
    """Compact the ``FactStore`` at ``path`` into plain Parquet without reading its sources, and return the facts."""
    store = FactStore(path, create_empty_df(spark, ZONES_SCHEMA))
    store.table.compact()
    log.info(
        "facts are in %s; no longer read: %s",
        store.table.plain_folder(),
        store.table.superseded_folders(),
    )
    return store.facts()


def compare_monthly_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return both snapshots' trip counts and the later snapshot's revenue, per service and pickup month."""
    before_df = before.selectExpr(
        "service_type", "pickup_datetime", "false AS is_after", "NULL AS total_amount"
    )
    after_df = after.selectExpr(
        "service_type", "pickup_datetime", "true AS is_after", "total_amount"
    )
    return (
        _with_pickup_month(before_df.unionByName(after_df))
        .groupBy("service_type", PICKUP_MONTH)
        .agg(
            F.count_if(~F.col("is_after")).alias("trips_before"),
            F.count_if("is_after").alias("trips_after"),
            F.sum("total_amount").alias("revenue_after"),
        )
    )


def upsert_trips(path: str, raw: DataFrame, feed: Feed) -> DataFrame:
    """Stage raw rows with an ``issue_no``, upsert them into the trip table at ``path``, and return the table.

    The highest issue of a trip overwrites all its columns, and trips are never deleted. Issues may be
    out of order, batched or replayed: the result is the same as applying each once in ascending order.
    """

    def deduplicate_by_issue(candidates: DataFrame) -> DataFrame:
        return _with_pickup_month(
            deduplicate_trips(candidates, TRIP_KEY, ["issue_no", *DEDUP_ORDER])
        )

    updates = _with_pickup_month(select_keyed_rows(raw, feed, carried=["issue_no"]))
    stage_rows = partial(
        finish_staging, columns=[*STAGED_COLUMNS, "issue_no", PICKUP_MONTH]
    )
    table = KeyedTable(
        raw.sparkSession,
        path,
        deduplicate_by_issue(updates).schema,
        TRIP_KEY,
        PICKUP_MONTH,
        stage_rows,
    )
    table.upsert(updates, resolve=deduplicate_by_issue)
    return table.read().drop(PICKUP_MONTH)


def _current_issues(
    sources: Mapping[Feed, DataFrame], known: Mapping[Feed, Mapping[date, int]]
) -> dict[FeedMonth, int]:
    def select_edition_columns(feed: Feed, df: DataFrame) -> DataFrame:
        issue_expr = "coalesce(issue_no, 1)" if "issue_no" in df.columns else "1"
        return df.selectExpr(
            f"'{feed.name}' AS feed", "file_month", f"{issue_expr} AS issue_no"
        )

    latest = [
        (feed.name, month, issue_no)
        for feed in sources
        for month, issue_no in known.get(feed, {}).items()
    ]
    if editions := [
        select_edition_columns(feed, df)
        for feed, df in sources.items()
        if feed not in known
    ]:
        latest += (
            union_all(editions)
            .groupBy("feed", "file_month")
            .agg(F.max("issue_no"))
            .collect()
        )
    return {(feed, month): issue_no for feed, month, issue_no in latest}


def _file_month_filter(feed: Feed, months: Collection[FeedMonth]) -> Column:
    return F.col("file_month").isin(
        [month for name, month in months if name == feed.name]
    )


def _with_pickup_month(trips: DataFrame) -> DataFrame:
    return trips.withColumn(PICKUP_MONTH, month_start())
