"""DataFrame helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fareline.llm.arrays import SLICE_BYTES, iter_slices
from fareline.operators.combine import get_shuffle_partitions
from fareline.sources.scratch import reliable_checkpoint

Columns = Mapping[str, np.ndarray | pa.Array | pa.ChunkedArray | list]
Aggregate = Callable[[Column], Column]


def arrow_schema(columns: str | StructType) -> pa.Schema:
    """Convert a DDL string or ``StructType`` to the Arrow schema that Spark expects from a task."""
    return to_arrow_schema(
        StructType.fromDDL(columns) if isinstance(columns, str) else columns
    )


def to_arrow_table(columns: Columns, schema: pa.Schema) -> pa.Table:
    """Build an Arrow table with the columns ordered and cast to match ``schema``."""
    return pa.table({name: columns[name] for name in schema.names}).cast(schema)


def map_batches(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    columns: str,
) -> DataFrame:
    """Stream the record batches of each partition through ``work``."""
    schema = arrow_schema(columns)
    return rows.mapInArrow(
        lambda batches: (
            batch
            for result in work(batches)
            for batch in to_arrow_table(result, schema).to_batches()
        ),
        columns,
    )


def split_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices with about ``target_bytes`` of ``text`` each."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"], target_bytes)
    )


def checkpoint_and_clean_shuffles(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory and delete its shuffle files to free executor disk space."""
    checkpointed = reliable_checkpoint(rows)
    rows.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed


def with_group_totals(
    rows: DataFrame, key: str, salt_by: str, **aggregations: tuple[Aggregate, Column]
) -> DataFrame:
    """Add group aggregates to each row, like a window function, but salted to spread large groups across all tasks.

    Each aggregation is a (function, input column) pair. The function must support re-aggregation (min, max or sum).
    """
    salted = rows.withColumn(
        "salt", F.pmod(F.hash(salt_by), F.lit(get_shuffle_partitions(rows)))
    )
    aggregated = salted.groupBy(key).agg(
        F.collect_set("salt").alias("salt"),
        *(func(column).alias(name) for name, (func, column) in aggregations.items()),
    )
    return salted.join(
        aggregated.withColumn("salt", F.explode("salt")), [key, "salt"]
    ).drop("salt")
