"""Tests for checkpoints, scratch directories and unsorted writes."""

import time
from pathlib import Path
from types import SimpleNamespace

import pytest

from fareline.sources.scratch import (
    reliable_checkpoint,
    scratch_folder,
    get_checkpoint_dir,
    stored,
    written_unsorted,
)


def test_checkpoints_are_written_to_configured_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    assert reliable_checkpoint(spark.range(3)).count() == 3
    assert len(set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints) == 1


def test_checkpoint_dir_is_required_on_cluster():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)


def test_scratch_folder_cleanup_leaves_other_folders_intact(spark):
    with scratch_folder(spark, "outer") as outer_dir:
        outer_df = stored(spark.range(2), outer_dir)
        with scratch_folder(spark, "inner") as inner_dir:
            stored(spark.range(1), inner_dir)
        assert not Path(inner_dir).exists()
        assert outer_df.count() == 2


def test_unsorted_write_does_not_buffer_rows_with_all_partition_writers_open(
    spark, tmp_path
):
    def fail_if_buffered(batches):
        yield from batches
        # A partition rolls over to its second file (c001) only on rows read well after the last partition was opened.
        deadline = time.monotonic() + 20
        while not any(tmp_path.rglob("*c001*.parquet")):
            if time.monotonic() > deadline:
                raise TimeoutError("the task holds its rows")
            time.sleep(0.05)

    df = spark.range(0, 64_000, numPartitions=1).selectExpr("id", "id % 64 AS part")
    with written_unsorted(df.mapInArrow(fail_if_buffered, df.schema)) as unsorted_df:
        unsorted_df.write.option("maxRecordsPerFile", 500).partitionBy("part").parquet(
            f"{tmp_path}/table"
        )
    assert spark.read.parquet(f"{tmp_path}/table").count() == 64_000
