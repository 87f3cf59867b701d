"""A hierarchical navigable small-world graph (Malkov and Yashunin, 2018) over unit vectors.

Insertions and searches traverse the graph in batches so that NumPy can vectorize each step.
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np

from kithgraph.llm.tasks import concat_ranges

DEGREE = 12
BUILD_BEAM = 32
BATCH_SIZE = 128
# Number of top open candidates that a search expands per step.
EXPANSIONS_PER_STEP = 4
PAIRS_PER_PASS = 1 << 13
NO_NODE = -1


class Hnsw:
    """HNSW index for one shard.

    The vectors arrive in random order, so each layer can be a prefix of them: layer ``l`` holds the
    first ``n / DEGREE**l``, and node 0 is the entry point. Each layer is a table of adjacency lists.
    """

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]) -> None:
        self.vectors = vectors.astype(np.float32)
        self.layers = layers

    @classmethod
    def build(cls, vectors: np.ndarray) -> "Hnsw":
        """Build an index by inserting all vectors in batches."""
        sizes = [len(vectors)]
        while sizes[-1] >= 2 * DEGREE:
            sizes.append(sizes[-1] // DEGREE)
        graph = cls(
            vectors, [np.full((size, 2 * DEGREE), NO_NODE, np.int32) for size in sizes]
        )
        for start in range(0, len(vectors), BATCH_SIZE):
            graph._insert(np.arange(start, min(start + BATCH_SIZE, len(vectors))))
        return graph

    def within(
        self,
        queries: np.ndarray,
        min_similarity: float,
        beam_width: int,
        hints: np.ndarray | None = None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Run a range search, yielding batches of query and node indices that meet ``min_similarity``.

        Each search flood-fills from the matches in its beam and from its node in ``hints`` for as
        long as it finds matches, so the beam width does not limit the number of results. A beam at
        least as wide as the shard falls back to a brute-force scan.
        """
        for start in range(0, len(queries), BATCH_SIZE):
            batch = queries[start : start + BATCH_SIZE].astype(np.float32)
            if beam_width >= len(self.vectors):
                rows, nodes = np.nonzero(batch @ self.vectors.T >= min_similarity)
            else:
                entry_points = np.zeros((len(batch), 1), np.int32)
                for layer in self.layers[:0:-1]:
                    entry_points = self._search(
                        batch, entry_points, layer, EXPANSIONS_PER_STEP
                    )
                entry_points = self._search(
                    batch, entry_points, self.layers[0], beam_width
                )
                if hints is not None:
                    entry_points = np.column_stack(
                        [entry_points, hints[start : start + BATCH_SIZE]]
                    )
                rows, nodes = self._flood(batch, entry_points, min_similarity)
            yield start + rows, nodes

    def _similarities(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Compute the similarity of each query to the nodes in its row of ``nodes``."""
        products = (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        return np.where(nodes == NO_NODE, -np.inf, products)

    def _search(
        self,
        queries: np.ndarray,
        entry_points: np.ndarray,
        layer: np.ndarray,
        beam_width: int,
    ) -> np.ndarray:
        """Beam-search one layer and return each query's top ``beam_width`` nodes, best first."""
        active = np.arange(len(queries))[:, None]
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        results = np.full((len(queries), beam_width), NO_NODE, np.int32)
        nodes, scores = results.copy(), np.full(results.shape, -np.inf, np.float32)
        is_open, candidates = np.zeros(results.shape, bool), entry_points
        while len(active):
            candidates = _deduplicate_per_row(
                np.where(visited[active, candidates], NO_NODE, candidates)
            )
            visited[active, candidates] = True
            scores = np.hstack(
                [scores, self._similarities(queries[active[:, 0]], candidates)]
            )
            top_k = (
                np.arange(len(active))[:, None],
                np.argsort(-scores, axis=1)[:, :beam_width],
            )
            nodes, scores = np.hstack([nodes, candidates])[top_k], scores[top_k]
            is_open = np.hstack([is_open, candidates != NO_NODE])[top_k]
            results[active[:, 0]] = nodes

            has_open = is_open.any(axis=1)
            active, nodes, scores, is_open = (
                x[has_open] for x in (active, nodes, scores, is_open)
            )
            positions = np.argsort(~is_open, axis=1, kind="stable")[
                :, :EXPANSIONS_PER_STEP
            ]
            expanded = np.arange(len(active))[:, None], positions
            candidates = np.where(
                is_open[expanded][:, :, None], layer[nodes[expanded]], NO_NODE
            )
            candidates = candidates.reshape(
                len(active), positions.shape[1] * layer.shape[1]
            )
            is_open[expanded] = False
        return results

    def _flood(
        self, queries: np.ndarray, entry_points: np.ndarray, min_similarity: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find matches reachable from ``entry_points`` via nodes within twice the threshold angle."""
        expand_threshold = 2 * max(min_similarity, 0) ** 2 - 1
        stride = len(self.vectors) + 1
        visited = np.zeros(len(queries) * stride, bool)
        visited[::stride] = True
        offsets, neighbours = self._both_ways
        # Encode each (query, node) pair as one integer. Each query's first id represents NO_NODE.
        pending = [np.arange(len(queries))[:, None] * stride + entry_points + 1]
        matches = []
        while pending:
            pair_ids = pending.pop()
            pair_ids = np.unique(pair_ids[~visited[pair_ids]])
            visited[pair_ids] = True
            for start in range(0, len(pair_ids), PAIRS_PER_PASS):
                rows, nodes = np.divmod(
                    pair_ids[start : start + PAIRS_PER_PASS] - 1, stride
                )
                scores = np.einsum("ij,ij->i", queries[rows], self.vectors[nodes])
                matches.append(np.stack([rows, nodes])[:, scores >= min_similarity])
                degrees = (offsets[nodes + 1] - offsets[nodes]) * (
                    scores >= expand_threshold
                )
                next_nodes = neighbours[concat_ranges(offsets[nodes], degrees)]
                pending.append(np.repeat(rows * stride + 1, degrees) + next_nodes)
        return tuple(np.hstack(matches))

    @cached_property
    def _both_ways(self) -> tuple[np.ndarray, np.ndarray]:
        """The base layer's undirected adjacency in CSR form, as ``(offsets, neighbours)``.

        In a cluster of near duplicates, all nodes link to a few central ones whose adjacency lists
        cannot hold them all. A flood fill needs the reverse edges to reach the whole cluster.
        """
        layer, size = self.layers[0], len(self.vectors)
        sources = np.nonzero(layer != NO_NODE)[0]
        targets = layer[layer != NO_NODE].astype(np.int64)
        edges = np.unique([sources * size + targets, targets * size + sources])
        return np.searchsorted(edges, np.arange(size + 1) * size), edges % size

    def _insert(self, new_nodes: np.ndarray) -> None:
        entry_points = np.full(
            (len(new_nodes), 1), 0 if new_nodes[0] else NO_NODE, np.int32
        )
        for layer in reversed(self.layers):
            to_insert = new_nodes[new_nodes < len(layer)]
            beam_width = BUILD_BEAM if len(to_insert) else EXPANSIONS_PER_STEP
            entry_points = self._search(
                self.vectors[new_nodes], entry_points, layer, beam_width
            )
            if len(to_insert):
                # Nodes in the same batch are not searchable yet, so add them as candidates directly.
                peer_scores = self.vectors[to_insert] @ self.vectors[to_insert].T
                peers = to_insert[np.argsort(-peer_scores, axis=1)[:, : DEGREE + 1]]
                self._connect(
                    layer, to_insert, np.hstack([entry_points[: len(to_insert)], peers])
                )
            entry_points = np.where(entry_points < new_nodes[0], entry_points, NO_NODE)

    def _connect(
        self, layer: np.ndarray, nodes: np.ndarray, candidates: np.ndarray
    ) -> None:
        """Add bidirectional edges to the selected candidates and prune overflowing adjacency lists."""
        layer[nodes, :DEGREE] = selected = self._choose(nodes, candidates, DEGREE)
        sources = nodes[np.nonzero(selected != NO_NODE)[0]]
        targets = selected[selected != NO_NODE]
        order = np.argsort(targets, kind="stable")
        unique_targets, starts, rows = np.unique(
            targets[order], return_index=True, return_inverse=True
        )
        columns = np.arange(len(order)) - starts[rows]
        incoming = np.full(
            (len(unique_targets), columns.max(initial=0) + 1), NO_NODE, np.int32
        )
        incoming[rows, columns] = sources[order]

        adjacency = _deduplicate_per_row(np.hstack([layer[unique_targets], incoming]))
        max_degree = layer.shape[1]
        layer[unique_targets, : adjacency.shape[1]] = adjacency[:, :max_degree]
        overflow_rows = np.flatnonzero(
            (adjacency[:, max_degree:] != NO_NODE).any(axis=1)
        )
        for start in range(0, len(overflow_rows), BATCH_SIZE):
            chunk = overflow_rows[start : start + BATCH_SIZE]
            layer[unique_targets[chunk]] = self._choose(
                unique_targets[chunk], adjacency[chunk], max_degree
            )

    def _choose(
        self, nodes: np.ndarray, candidates: np.ndarray, max_degree: int
    ) -> np.ndarray:
        """Select the nearest candidates, skipping any closer to a selected one than to the node."""
        candidates = np.where(candidates == nodes[:, None], NO_NODE, candidates)
        scores = self._similarities(self.vectors[nodes], candidates)
        nearest = np.arange(len(nodes))[:, None], np.argsort(-scores, axis=1)
        candidates = candidates[nearest]
        scores = scores[nearest]
        vectors = self.vectors[candidates]
        occludes = vectors @ vectors.transpose(0, 2, 1) > scores[:, None, :]
        is_selected = candidates != NO_NODE
        for i in range(candidates.shape[1] - 1):
            is_selected[:, i + 1 :] &= ~(
                is_selected[:, i, None] & occludes[:, i, i + 1 :]
            )
        top_k = (
            nearest[0],
            np.argsort(~is_selected, axis=1, kind="stable")[:, :max_degree],
        )
        return np.where(is_selected[top_k], candidates[top_k], NO_NODE)


def _deduplicate_per_row(nodes: np.ndarray) -> np.ndarray:
    """Deduplicate each row, left-align its nodes and drop columns that hold only padding."""
    nodes = np.sort(nodes, axis=1)
    nodes[:, 1:][nodes[:, 1:] == nodes[:, :-1]] = NO_NODE
    width = (nodes != NO_NODE).sum(axis=1).max(initial=0)
    return np.sort(nodes, axis=1)[:, ::-1][:, :width]
