"""Tests for monthly file ingestion: schema drift, rejected files, corrections, reruns and restarts."""

import time
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fareline.feeds import YELLOW
from fareline.ingest.history import TripHistory
from fareline.sources.monthly_table import MonthlyTable
from tests.comparing import get_parquet_mtimes, collect_sorted
from tests.records import make_csv_line, month, trip

JANUARY, FEBRUARY, MARCH = (month(f"2019-0{number}") for number in (1, 2, 3))


@pytest.fixture
def raw_dir(tmp_path):
    return str(tmp_path / "raw")


@pytest.fixture
def no_rows_held_back(monkeypatch):
    """Fail any ingest task that buffers all its input before opening an output file, as a sort would."""
    original_overwrite = MonthlyTable.overwrite

    def checked_overwrite(table, df):
        table_dir = Path(table.path)

        def fail_if_buffered(batches):
            batch = None
            for batch in batches:
                yield batch
            deadline = time.monotonic() + 20
            while batch is not None and not any(
                table_dir.glob(".spark-staging-*/**/*.parquet")
            ):
                if time.monotonic() > deadline:
                    raise TimeoutError("the task holds all its rows")
                time.sleep(0.05)

        original_overwrite(table, df.mapInArrow(fail_if_buffered, df.schema))

    monkeypatch.setattr(MonthlyTable, "overwrite", checked_overwrite)


def get_statuses(results):
    return [result.status for result in results]


def test_history_adds_charge_column_and_overwrites_only_reloaded_delivery(
    spark, inbox, tmp_path
):
    history = TripHistory(spark, f"{tmp_path}/history")
    inbox.publish_csv("a.csv", make_csv_line())
    history.load_csv("csv", f"{inbox.path}/a.csv")
    original_mtimes = get_parquet_mtimes(history.path)
    for pickups in (["2024-01-05", None], ["2024-02-05"]):
        inbox.publish(
            YELLOW,
            "2024-01",
            *[trip(pickup, toll_fee=0.75) for pickup in pickups],
            toll_fee=pa.float64(),
        )
        history.load_parquet("newer", inbox.path, new_charges=["toll_fee"])
    rows = collect_sorted(
        TripHistory(spark, history.path).read(), "delivery", "pickup_month", "toll_fee"
    )
    assert rows == [("csv", month("2021-01"), None), ("newer", month("2024-02"), 0.75)]
    assert original_mtimes.items() <= get_parquet_mtimes(history.path).items()
