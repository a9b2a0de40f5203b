"""A per-shard hierarchical navigable small-world (HNSW) graph for inner-product search (Malkov and Yashunin, 2018).

Points must be in random order, so that layer n can simply hold the first ``layer_sizes[n]`` of them. All links are
stored in one matrix with a row per layer and node, padded with -1. Searches and insertions run in vectorized batches.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from fareline.llm.arrays import lengths_to_offsets, expand_ranges, run_starts

_EMPTY_SLOT = np.iinfo(np.int64).max
_INSERT_BATCH_SIZE = 512
_PRUNE_BATCH_SIZE = 256


@dataclass(frozen=True)
class HnswGraph:
    """An HNSW index with float32 ``points``, ``layer_sizes`` from the bottom up, and adjacency lists in ``links``."""

    points: np.ndarray
    layer_sizes: np.ndarray
    links: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, degree: int, beam_width: int) -> HnswGraph:
        """Build the graph from the top layer down. Each new node initially fills half of its ``degree`` link slots."""
        sizes = [len(points)]
        while sizes[-1] > degree:
            sizes.append(sizes[-1] // (degree // 2))
        graph = cls(
            points, np.array(sizes), np.full((sum(sizes), degree + 1), -1, np.int32)
        )
        for layer in reversed(range(len(sizes))):
            start = 1
            while start < sizes[layer]:
                end = min(sizes[layer], 2 * start, start + _INSERT_BATCH_SIZE)
                graph._insert(np.arange(start, end), layer, degree, beam_width)
                start = end
            # An extra link connects the nodes in a ring, so every node stays reachable regardless of pruning.
            links = graph._layer(layer)
            successors = np.roll(np.arange(sizes[layer]), -1)
            links[:, -1] = np.where(
                (links == successors[:, None]).any(axis=1), -1, successors
            )
        return graph

    def search(
        self, queries: np.ndarray, beam_width: int, layer: int = 0
    ) -> np.ndarray:
        """Descend greedily to ``layer`` and return the nearest nodes found per query, best first and padded with -1."""
        is_top = layer + 1 == len(self.layer_sizes)
        entry_points = (
            np.zeros(len(queries), np.int64)
            if is_top
            else self.search(queries, 1, layer + 1)[:, 0]
        )
        return self._beam_search(queries, entry_points, layer, beam_width)

    def _layer(self, layer: int) -> np.ndarray:
        offsets = lengths_to_offsets(self.layer_sizes)
        return self.links[offsets[layer] : offsets[layer + 1]]

    def _closeness(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return (self.points.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]

    def _beam_search(
        self, queries: np.ndarray, entry_points: np.ndarray, layer: int, beam_width: int
    ) -> np.ndarray:
        """Search one layer. Each beam is a sorted row of integers bit-packed as (distance, node, expanded flag)."""

        def pack_entries(query_ids: np.ndarray, nodes: np.ndarray) -> np.ndarray:
            bits = (
                (-self._closeness(queries[query_ids], nodes))
                .view(np.int32)
                .astype(np.int64)
            )
            return (bits ^ (bits >> 31 & 0x7FFFFFFF)) << 32 | nodes << 1

        links = self._layer(layer)
        query_ids = np.arange(len(queries))
        visited = np.zeros((len(queries), len(links) + 1), bool)
        visited[:, -1] = visited[query_ids, entry_points] = True
        results = np.empty((len(queries), beam_width), np.int64)
        beams = np.full_like(results, _EMPTY_SLOT)
        beams[:, :1] = pack_entries(query_ids, entry_points[:, None])
        while len(query_ids):
            nearest = np.arange(len(beams)), (beams & 1).argmin(axis=1)
            expanded = beams[nearest]
            beams[nearest] |= 1
            is_active = expanded & 1 == 0
            results[query_ids[~is_active]] = beams[~is_active]
            query_ids = query_ids[is_active]
            neighbours = links[(expanded[is_active] & 0xFFFFFFFF) >> 1]
            candidates = np.where(
                visited[query_ids[:, None], neighbours],
                _EMPTY_SLOT,
                pack_entries(query_ids, neighbours),
            )
            visited[query_ids[:, None], neighbours] = True
            beams = np.sort(np.hstack((beams[is_active], candidates)), axis=1)[
                :, :beam_width
            ]
        return np.where(results == _EMPTY_SLOT, -1, (results & 0xFFFFFFFF) >> 1)

    def _insert(
        self, nodes: np.ndarray, layer: int, degree: int, beam_width: int
    ) -> None:
        links = self._layer(layer)[:, :degree]
        points = self.points[nodes]
        can_descend = (
            layer + 1 < len(self.layer_sizes)
            and nodes[0] >= self.layer_sizes[layer + 1]
        )
        entry_points = (
            self.search(points, 1, layer + 1)[:, 0]
            if can_descend
            else np.zeros_like(nodes)
        )
        # Nodes in the same batch cannot reach each other through the graph yet, so compare them directly.
        batch_neighbours = nodes[
            np.argsort(-points @ points.T, axis=1)[:, : degree // 2]
        ]
        candidates = np.hstack(
            (
                self._beam_search(points, entry_points, layer, beam_width),
                batch_neighbours,
            )
        )
        selected = self._diverse(nodes, candidates, degree // 2)
        links[nodes, : selected.shape[1]] = selected

        sources = np.repeat(nodes, selected.shape[1])[selected.ravel() >= 0]
        targets = selected[selected >= 0]
        order = np.lexsort((-self._closeness(points, selected)[selected >= 0], targets))
        group_starts = run_starts(targets[order])
        counts = np.diff(group_starts, append=len(order)).clip(max=degree)
        incoming = np.full((len(group_starts), degree), -1)
        incoming[np.arange(degree) < counts[:, None]] = sources[
            order[expand_ranges(group_starts, counts)]
        ]
        self._link_back(links, targets[order[group_starts]], incoming)

    def _link_back(
        self, links: np.ndarray, nodes: np.ndarray, incoming: np.ndarray
    ) -> None:
        degree = links.shape[1]
        candidates = -np.sort(
            -_mask_duplicates(np.hstack((links[nodes], incoming))), axis=1
        )
        links[nodes] = candidates[:, :degree]
        counts = (candidates >= 0).sum(axis=1)
        rows_to_prune = np.argsort(counts)[np.count_nonzero(counts <= degree) :]
        for start in range(0, len(rows_to_prune), _PRUNE_BATCH_SIZE):
            batch = rows_to_prune[start : start + _PRUNE_BATCH_SIZE]
            links[nodes[batch]] = self._diverse(
                nodes[batch], candidates[batch, : counts[batch].max()], degree
            )

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, max_links: int
    ) -> np.ndarray:
        """Select neighbours, nearest first. Candidates closer to a selected neighbour than to the node rank last."""
        candidates = _mask_duplicates(
            np.where(candidates == nodes[:, None], -1, candidates)
        )
        similarity = np.where(
            candidates < 0, -np.inf, self._closeness(self.points[nodes], candidates)
        )
        order = np.argsort(-similarity, axis=1)
        candidates = np.take_along_axis(candidates, order, 1)
        similarity = np.take_along_axis(similarity, order, 1)
        points = self.points.take(candidates, axis=0)
        dominates = points @ points.transpose(0, 2, 1).copy() > similarity[:, None, :]
        is_pruned = candidates < 0
        for rank in range(candidates.shape[1] - 1):
            is_pruned[:, rank + 1 :] |= (
                dominates[:, rank, rank + 1 :] & ~is_pruned[:, rank, None]
            )
        return np.take_along_axis(
            candidates, np.argsort(is_pruned, axis=1, kind="stable")[:, :max_links], 1
        )


def _mask_duplicates(nodes: np.ndarray) -> np.ndarray:
    sorted_nodes = np.sort(nodes, axis=1)
    return np.where(np.diff(sorted_nodes, axis=1, prepend=-1) == 0, -1, sorted_nodes)
