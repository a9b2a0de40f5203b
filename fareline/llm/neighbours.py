"""Approximate nearest neighbours by inner product, from a small-world graph per shard.

Vectors are dealt into shards by a hash of their id, so all shards are alike in size however the vectors cluster. The
index is a DataFrame with one row of flat arrays per shard, which can be stored as Parquet and searched later. Every
query visits every shard, in blocks of bounded size, and the shards' results are merged. Nothing is broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.arrays import as_lists, bounds_of, ranges
from fareline.llm.frames import Columns, arrow_schema, table_of
from fareline.llm.small_world import SmallWorld
from fareline.llm.vectors import (
    best_matches,
    commonest_dimension,
    matrix_of,
    merged_matches,
    one_vector_per_id,
)
from fareline.operators.combine import shuffle_tasks
from fareline.sources.scratch import checkpointed

# A node is a distinct vector of the shard; ``copies`` tells how many of the ``vec_ids`` belong to each.
_INDEX = (
    "shard long, vectors array<double>, vec_ids array<long>, copies array<int>, "
    "layer_sizes array<int>, links array<int>"
)
_MATCHES = "query_id long, vec_id long, score double"
_SEARCHED_AT_ONCE = 256


def build_index(
    data: DataFrame, shard_rows: int = 8192, degree: int = 32, beam_width: int = 64
) -> DataFrame:
    """Index every usable vector, in shards of about ``shard_rows``, and checkpoint the index in the shared folder.

    A row takes no part if its id, its vector or a component is null, if a component is not finite, if all are zero, or
    if its length is not the commonest one. Of rows that share an id, the greatest vector counts. Other columns are
    ignored, and no rows give an empty index.
    """
    if degree < 4:
        raise ValueError("degree must be at least 4")
    data = checkpointed(_usable(data))
    dimension, count = commonest_dimension(data)
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, math.ceil(count / shard_rows))))
    dealt = data.filter(F.size("embedding") == dimension).withColumn("shard", shard)
    schema = arrow_schema(_INDEX)
    shards = dealt.repartition(shuffle_tasks(data), "shard").groupBy("shard")
    return checkpointed(
        shards.applyInArrow(
            lambda rows: table_of(_indexed(rows, degree, beam_width), schema), _INDEX
        )
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam_width: int = 128,
    block_queries: int = 4096,
) -> DataFrame:
    """The ``k`` nearest vectors of another id found for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    The score is the inner product of the original vectors, summed in double precision in the order of the components.
    Ties go to the smaller id; with fewer candidates, all are returned. Queries take part as in ``build_index``. A wider
    beam finds more of the true neighbours and takes longer.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    last_shard, dimension = index.selectExpr(
        "max(shard)", "max(size(vectors) div size(copies))"
    ).first()
    queries = checkpointed(
        _usable(queries).filter(F.size("embedding") == (dimension or 0))
    )
    blocks = max(1, math.ceil(queries.count() / block_queries))
    asking = queries.select(
        "*",
        F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"),
        F.expr(f"explode(sequence(0L, {last_shard or 0})) AS shard"),
    )
    asked = index.withColumn("block", F.expr(f"explode(sequence(0L, {blocks - 1}))"))
    tasks = shuffle_tasks(index)
    schema = arrow_schema(_MATCHES)

    def searched(block: pa.Table, shard: pa.Table) -> pa.Table:
        found = _searched(block, shard, k, max(beam_width, k + 1)) if len(shard) else []
        return pa.concat_tables(
            [schema.empty_table(), *(table_of(matches, schema) for matches in found)]
        )

    one, other = (
        side.repartition(tasks, "shard", "block").groupBy("shard", "block")
        for side in (asking, asked)
    )
    return merged_matches(one.cogroup(other).applyInArrow(searched, _MATCHES), k)


def _usable(vectors: DataFrame) -> DataFrame:
    doubles = vectors.select("vec_id", F.col("embedding").cast("array<double>"))
    return one_vector_per_id(
        doubles.filter(
            "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
        )
    )


def _single_precision(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Scaled so that no product overflows. Scaling all data, or one query, changes no ranking."""
    return (vectors / np.abs(vectors).max(axis=axis, keepdims=True)).astype(np.float32)


def _indexed(rows: pa.Table, degree: int, beam_width: int) -> Columns:
    distinct, kinds = np.unique(matrix_of(rows), axis=0, return_inverse=True)
    shuffle = np.random.default_rng(0).permutation(len(distinct))
    vectors = distinct[shuffle]
    nodes = np.argsort(shuffle)[kinds]
    vec_ids = rows["vec_id"].to_numpy()
    graph = SmallWorld.build(_single_precision(vectors), degree, beam_width)
    flat = {
        "vectors": vectors.ravel(),
        "vec_ids": vec_ids[np.lexsort((vec_ids, nodes))],
        "copies": np.bincount(nodes),
        "layer_sizes": graph.layer_sizes,
        "links": graph.links.ravel(),
    }
    return {
        "shard": rows["shard"][:1],
        **{name: as_lists(each, bounds_of([len(each)])) for name, each in flat.items()},
    }


def _searched(
    block: pa.Table, shard: pa.Table, k: int, beam_width: int
) -> Iterator[Columns]:
    vectors, vec_ids, copies, layer_sizes, links = (
        shard[name][0].values.to_numpy()
        for name in ("vectors", "vec_ids", "copies", "layer_sizes", "links")
    )
    vectors = vectors.reshape(len(copies), -1)
    first_copy = bounds_of(copies)
    graph = SmallWorld(
        _single_precision(vectors), layer_sizes, links.reshape(layer_sizes.sum(), -1)
    )
    components = vectors.T.copy()
    for batch in (
        block.combine_chunks().to_batches(_SEARCHED_AT_ONCE) if len(block) else ()
    ):
        queries = matrix_of(batch)
        nodes = graph.search(_single_precision(queries, axis=1), beam_width)
        scores = sum(
            component.take(nodes) * own[:, None]
            for component, own in zip(components, queries.T, strict=True)
        )
        scores[nodes < 0] = -np.inf
        contends = (nodes >= 0) & ~(
            scores < np.partition(scores, -k - 1, axis=1)[:, -k - 1, None]
        )
        nodes, taken = nodes[contends], copies[nodes[contends]].clip(max=k + 1)
        query_ids = np.repeat(
            batch["vec_id"].to_numpy()[np.nonzero(contends)[0]], taken
        )
        found_ids = vec_ids[ranges(first_copy[nodes], taken)]
        other = found_ids != query_ids
        yield best_matches(
            query_ids[other],
            found_ids[other],
            np.repeat(scores[contends], taken)[other],
            k,
        )
