"""The exact top-k inner-product join by Voronoi partitioning (after Lu et al., 2012).

With one more coordinate all vectors lie on the unit sphere, where a larger inner product is a shorter distance, so the
triangle inequality applies.

1. Data and queries are assigned to the cell of their nearest pivot.
2. A data cell is summarised by its size, its radius and its innermost points. Those points give each query a score
   that its k-th match must reach, and so a radius to search. A query cell is summarised by the largest of those.
3. Neighbouring query cells form groups. A data point is sent only to the groups that its bounds cannot rule out.
4. Groups are cut into tiles of bounded size, however many vectors fall in one cell, and each task solves a tile.

The bounds only save work. Where the vectors form no clusters, every group gets all the data.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from fareline.llm.arrays import bounds_of, run_starts, split_ranges
from fareline.llm.frames import Columns, arrow_schema, map_batches, table_of
from fareline.llm.hashing import mixed
from fareline.llm.vectors import (
    best_matches,
    commonest_dimension,
    matrix_of,
    merged_matches,
    one_vector_per_id,
)
from fareline.operators.combine import shuffle_tasks
from fareline.sources.scratch import checkpointed, small_frame

_LOCATED = "vec_id long, embedding array<long>, cell long, distance double"
_BOUNDED = f"{_LOCATED}, least_score long, radius double"
_MATCHES = "query_id long, vec_id long, score long"
_NO_SCORE = np.iinfo(np.int64).min
_ROUNDING = 1e-6
_ROWS_AT_ONCE = 1024


def quantized(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """The rows with ``floor(scale * x)`` for each component of ``embedding``, or null where that fits no bigint."""
    whole = f"transform(embedding, x -> if(abs(double(x) * {scale}) < 9e18, floor(double(x) * {scale}), NULL))"
    return vectors.withColumn("embedding", F.expr(whole))


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    pivots: int = 256,
    tile_queries: int = 512,
    tile_rows: int = 16_384,
) -> DataFrame:
    """Each query's ``k`` largest inner products with data of another id: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both sides have integer vectors, and scores are exact. Ties go to the smaller id; with fewer candidates, all are
    returned. A row takes no part if its id, its vector or a component is null, if its length is not the commonest one
    of the data, or if its squared norm is 2**62 or more. Of rows that share an id, the greatest vector counts. Other
    columns are ignored, and an empty side gives no rows. No more than ``pivots * (k + 2)`` vectors are collected and
    sent to all tasks.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    data = checkpointed(_usable(data))
    dimension, count = commonest_dimension(data)
    if not count:
        return merged_matches(small_frame(data.sparkSession, [], _MATCHES), k)
    data, queries = (
        side.filter(F.size("embedding") == dimension)
        for side in (data, _usable(queries))
    )
    cells = _Cells.drawn_from(data, pivots)
    data = checkpointed(
        map_batches(
            data, lambda batches: map(cells.located, _in_pieces(batches)), _LOCATED
        )
    )

    place = F.row_number().over(
        Window.partitionBy("cell").orderBy("distance", "vec_id")
    )
    innermost = (
        data.withColumn("place", place).filter(F.col("place") <= k + 1).toArrow()
    )
    bounded = partial(cells.bounded, innermost=innermost, k=k)
    queries = checkpointed(
        map_batches(
            queries, lambda batches: map(bounded, _in_pieces(batches)), _BOUNDED
        )
    )
    tiling = _Tiling.of(cells, queries, data, tile_queries, tile_rows)

    # A tile is far more work than its bytes suggest, so adaptive execution is not left to merge the tasks.
    tasks = shuffle_tasks(data)
    schema = arrow_schema(_MATCHES)
    asking = map_batches(
        queries, tiling.dealt_queries, f"{_BOUNDED}, tile long"
    ).repartition(tasks, "tile")
    asked = map_batches(data, tiling.dealt_data, f"{_LOCATED}, tile long").repartition(
        tasks, "tile"
    )
    tiles = asking.groupBy("tile").cogroup(asked.groupBy("tile"))
    matches = tiles.applyInArrow(
        lambda one, other: table_of(cells.solved(one, other, k), schema), _MATCHES
    )
    return merged_matches(matches, k)


def _usable(vectors: DataFrame) -> DataFrame:
    if not isinstance(vectors.schema["embedding"].dataType.elementType, IntegralType):
        raise TypeError("exact scores need integer vectors; see quantized")
    whole = vectors.select("vec_id", F.col("embedding").cast("array<long>"))
    return one_vector_per_id(whole.filter(_squared_norm() < 2.0**62))


def _squared_norm() -> Column:
    return F.expr("aggregate(embedding, 0D, (total, x) -> total + double(x) * x)")


def _in_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(at, _ROWS_AT_ONCE)
        for batch in batches
        for at in range(0, len(batch), _ROWS_AT_ONCE)
    )


def _columns(batch: pa.RecordBatch, **more: np.ndarray) -> Columns:
    return dict(zip(batch.schema.names, batch.columns, strict=True)) | more


def _scores(queries: pa.Table | pa.RecordBatch, data: pa.Table) -> np.ndarray:
    """All inner products, with ``_NO_SCORE`` for a query's own row. Doubles are faster, and used where exact."""
    left = matrix_of(queries)
    right = matrix_of(data).T
    if int(np.abs(left).max()) * int(np.abs(right).max()) * len(right) < 2**53:
        left = left.astype(np.float64)
        right = right.astype(np.float64)
    scores = (left @ right).astype(np.int64)
    scores[queries["vec_id"].to_numpy()[:, None] == data["vec_id"].to_numpy()] = (
        _NO_SCORE
    )
    return scores


@dataclass(frozen=True)
class _Cells:
    """The pivots on the unit sphere, and the norm of the longest data vector, which is scaled onto its equator."""

    pivots: np.ndarray
    longest: float

    @classmethod
    def drawn_from(cls, data: DataFrame, count: int) -> _Cells:
        longest = math.sqrt(data.agg(F.max(_squared_norm())).first()[0]) or 1.0
        drawn = matrix_of(data.orderBy(F.xxhash64("vec_id")).limit(count).toArrow())
        return cls(cls(drawn, longest).data_points(drawn), longest)

    def data_points(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.longest
        return np.column_stack((scaled, np.sqrt((1 - (scaled**2).sum(axis=1)).clip(0))))

    @staticmethod
    def query_points(vectors: np.ndarray) -> np.ndarray:
        """A query's length changes no ranking. The zero query stays at the centre, equally far from all data."""
        return np.column_stack(
            (
                vectors / np.linalg.norm(vectors, axis=1).clip(1)[:, None],
                np.zeros(len(vectors)),
            )
        )

    def distances(self, points: np.ndarray) -> np.ndarray:
        """From each point to each pivot."""
        return np.sqrt(
            ((points**2).sum(axis=1)[:, None] + 1 - 2 * points @ self.pivots.T).clip(0)
        )

    def located(self, data: pa.RecordBatch) -> Columns:
        distances = self.distances(self.data_points(matrix_of(data)))
        return _columns(
            data, cell=distances.argmin(axis=1), distance=distances.min(axis=1)
        )

    def bounded(self, queries: pa.RecordBatch, innermost: pa.Table, k: int) -> Columns:
        """Queries with their cell, the score of their k-th best among the innermost points, and the distance to it."""
        vectors = matrix_of(queries)
        points = self.query_points(vectors)
        norms = np.linalg.norm(vectors, axis=1)
        scores = np.pad(
            _scores(queries, innermost), ((0, 0), (0, k)), constant_values=_NO_SCORE
        )
        least = np.partition(scores, -k, axis=1)[:, -k]
        radius = (
            np.sqrt(
                ((norms > 0) + 1 - least / norms.clip(1) / self.longest * 2).clip(0)
            )
            + _ROUNDING
        )
        distances = self.distances(points)
        return _columns(
            queries,
            cell=distances.argmin(axis=1),
            distance=distances.min(axis=1),
            least_score=least.clip(_NO_SCORE + 1),
            radius=radius,
        )

    def solved(self, queries: pa.Table, data: pa.Table, k: int) -> Columns:
        """The best matches within one tile. A cell's points are scored only for the queries that reach the cell."""
        found = [np.empty((3, 0), np.int64)]
        if len(queries) and len(data):
            data = data.sort_by([("cell", "ascending"), ("vec_id", "ascending")])
            cells = data["cell"].to_numpy()
            distances = data["distance"].to_numpy()
            gaps = (
                self.distances(self.query_points(matrix_of(queries)))
                - queries["radius"].to_numpy()[:, None]
            )
            firsts = run_starts(cells)
            starts, lengths, _ = split_ranges(
                firsts, np.diff(firsts, append=len(cells)), _ROWS_AT_ONCE
            )
            for start, length in zip(starts.tolist(), lengths.tolist(), strict=True):
                reaching = (
                    gaps[:, cells[start]] <= distances[start : start + length].max()
                )
                if reaching.any():
                    found += _contenders(
                        queries.filter(reaching), data.slice(start, length), k
                    )
        return best_matches(*np.hstack(found), k)


def _contenders(queries: pa.Table, data: pa.Table, k: int) -> Iterator[np.ndarray]:
    """Each query's best ``k`` among data sorted by id, as far as they reach its least score."""
    scores = _scores(queries, data)
    vec_ids = data["vec_id"].to_numpy()
    query_ids = queries["vec_id"].to_numpy()
    least = queries["least_score"].to_numpy()
    for _ in range(min(k, len(data))):
        best = np.arange(len(scores)), scores.argmax(axis=1)
        top, scores[best] = scores[best], _NO_SCORE
        good = top >= least
        yield np.vstack((query_ids, vec_ids[best[1]], top))[:, good]
        scores = scores[good]
        query_ids = query_ids[good]
        least = least[good]


@dataclass(frozen=True)
class _Tiling:
    """Where vectors go. A group has a tile for each of its ``query_parts`` and each of its ``data_parts``.

    Per cell: its ``group``, the largest search ``radius`` of its queries, and their ``reach`` from the pivot.
    """

    cells: _Cells
    group: np.ndarray
    radius: np.ndarray
    reach: np.ndarray
    query_parts: np.ndarray
    data_parts: np.ndarray

    @classmethod
    def of(
        cls,
        cells: _Cells,
        queries: DataFrame,
        data: DataFrame,
        tile_queries: int,
        tile_rows: int,
    ) -> _Tiling:
        def summary(rows: DataFrame, *measures: str) -> np.ndarray:
            table = np.zeros((len(measures), len(cells.pivots)))
            for cell, *values in (
                rows.groupBy("cell").agg(*map(F.expr, measures)).collect()
            ):
                table[:, cell] = values
            return table

        n_queries, radius, reach = summary(
            queries, "count(*)", "max(radius)", "max(radius + distance)"
        )
        n_data, cell_radius = summary(data, "count(*)", "max(distance)")
        reach[n_queries == 0] = -np.inf
        apart = cells.distances(cells.pivots)
        group = apart[:, : max(1, math.ceil(n_queries.sum() / tile_queries))].argmin(
            axis=1
        )
        needs_cell = apart - cell_radius <= reach[:, None]
        needed_rows = [
            n_data[needs_cell[group == each].any(axis=0)].sum()
            for each in range(group.max() + 1)
        ]
        query_parts = np.ceil(
            np.bincount(group, n_queries) / (2 * tile_queries)
        ).astype(np.int64)
        return cls(
            cells,
            group,
            radius,
            reach,
            query_parts,
            (np.array(needed_rows) // tile_rows + 1).astype(np.int64),
        )

    def dealt_queries(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Each query once for every part of its group's data."""
        for batch in batches:
            groups = self.group[batch["cell"].to_numpy()]
            for group in np.unique(groups):
                rows = batch.filter(groups == group)
                own = _part_of(rows, self.query_parts[group])
                yield from (
                    _columns(rows, tile=self._tile(group, own, n))
                    for n in range(self.data_parts[group])
                )

    def dealt_data(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Each point once for every part of the queries of each group that may need it.

        A cell's queries cannot need a point beyond their reach, nor one that is more than their radius away from the
        plane between their pivot and its own.
        """
        apart = self.cells.distances(self.cells.pivots)
        for batch in batches:
            distances = self.cells.distances(self.cells.data_points(matrix_of(batch)))
            beyond_plane = distances**2 - batch["distance"].to_numpy()[:, None] ** 2
            near_plane = (
                beyond_plane
                <= 2 * apart[batch["cell"].to_numpy()] * self.radius + _ROUNDING
            )
            needed = near_plane & (distances <= self.reach)
            for group in np.flatnonzero(self.query_parts):
                rows = batch.filter(needed[:, self.group == group].any(axis=1))
                own = _part_of(rows, self.data_parts[group])
                yield from (
                    _columns(rows, tile=self._tile(group, n, own))
                    for n in range(self.query_parts[group])
                )

    def _tile(
        self, group: int, query_part: np.ndarray | int, data_part: np.ndarray | int
    ) -> np.ndarray:
        return (
            bounds_of(self.query_parts * self.data_parts)[group]
            + query_part * self.data_parts[group]
            + data_part
        )


def _part_of(rows: pa.RecordBatch, parts: int) -> np.ndarray:
    return (mixed(rows["vec_id"].to_numpy()) % np.uint64(parts)).astype(np.int64)
