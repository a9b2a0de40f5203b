"""What the two vector searches share: which vectors take part, and the order of results."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.llm.arrays import ranges, run_starts
from fareline.llm.frames import Columns


def one_vector_per_id(vectors: DataFrame) -> DataFrame:
    """The rows with an id and some components; of rows that share an id, the greatest vector."""
    present = vectors.filter("vec_id IS NOT NULL AND size(embedding) > 0")
    return present.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.max("embedding").alias("embedding")
    )


def commonest_dimension(vectors: DataFrame) -> tuple[int, int]:
    """The most frequent length of the vectors, the greater of equally frequent ones, and how many have it."""
    lengths = vectors.groupBy(F.size("embedding").alias("length")).count()
    return tuple(lengths.orderBy(F.desc("count"), F.desc("length")).first() or (0, 0))


def matrix_of(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """The ``embedding`` of one or more rows as the rows of a matrix."""
    column = rows["embedding"]
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def best_matches(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> Columns:
    """In a task: the ``k`` best of each query's matches."""
    order = np.lexsort((vec_ids, -scores, query_ids))
    starts = run_starts(query_ids[order])
    best = order[ranges(starts, np.diff(starts, append=len(order)).clip(max=k))]
    return {"query_id": query_ids[best], "vec_id": vec_ids[best], "score": scores[best]}


def merged_matches(matches: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of what all tasks found for each query, with their ``rank``. Ties go to the smaller id."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
