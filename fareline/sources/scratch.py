"""Scratch directories on storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fareline.sources.files import FileSystemClient

# Writer options for a full table overwrite, regardless of the session's overwrite mode. Only
# Parquet v2 dictionary-encodes wide decimals, which makes the fact table 25% smaller.
TABLE_OPTIONS = {"partitionOverwriteMode": "static", "parquet.writer.version": "v2"}
# A task that writes to more partitions than this falls back to sorting its remaining rows.
_OPEN_FILES_PER_TASK = 64


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fareline-"))
    return sc.getCheckpointDir()


def new_scratch_path(
    spark: SparkSession, purpose: str, parent: str | None = None
) -> str:
    """Return a unique path under ``parent``, which defaults to the checkpoint directory."""
    return f"{(parent or get_checkpoint_dir(spark)).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(
    spark: SparkSession, purpose: str, parent: str | None = None
) -> Iterator[str]:
    """Yield a scratch directory path that is deleted on success and kept on failure for recovery or debugging."""
    folder = new_scratch_path(spark, purpose, parent)
    yield folder
    fs, hadoop_path = FileSystemClient(spark).locate(folder)
    fs.delete(hadoop_path, True)


def stored(rows: DataFrame, folder: str, **options: int | str) -> DataFrame:
    """Materialize a DataFrame as Parquet in ``folder`` and read it back.

    Downstream steps then start from files of a known size instead of recomputing the DataFrame.
    """
    rows.write.mode("overwrite").options(**options).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def written_unsorted(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield ``rows`` with concurrent output writers enabled, so partitioned writes within the block skip the sort.

    By default each task first sorts all its rows, which takes many times their Parquet size. Only a session
    config disables that, so the write runs in its own session and the caller's other jobs are not affected.
    Open files per task are capped, so use ``plan_write_batches`` when writing many partitions.
    """
    spark = rows.sparkSession
    view_name = f"unsorted_{uuid.uuid4().hex}"
    write_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - write_session.conf.getAll.items():
        write_session.conf.set(key, value)
    # Add one because Spark starts sorting when it reaches the limit, not when it exceeds it.
    write_session.conf.set(
        "spark.sql.maxConcurrentOutputFileWriters", _OPEN_FILES_PER_TASK + 1
    )
    rows.createGlobalTempView(view_name)
    try:
        yield write_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def plan_write_batches(partitions: Iterable) -> list[list]:
    """Split the sorted, distinct partition values into batches that ``written_unsorted`` can write without a sort."""
    sorted_values = sorted(set(partitions))
    return [
        sorted_values[start : start + _OPEN_FILES_PER_TASK]
        for start in range(0, len(sorted_values), _OPEN_FILES_PER_TASK)
    ]


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Persist a DataFrame for the duration of the block. Partitions lost with an executor are recomputed."""
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()


def reliable_checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of an iterative computation with a reliable checkpoint on shared storage."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))
    return rows.checkpoint()


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], columns: str
) -> DataFrame:
    """Create a small metadata DataFrame whose size is known to the optimizer. ``columns`` is a DDL schema string."""
    schema = StructType.fromDDL(columns)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows to be empty."""
    null_exprs = [
        f"cast(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]
    return spark.range(1).selectExpr(*null_exprs).where("false")
