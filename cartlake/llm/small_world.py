"""A hierarchical navigable small-world graph over unit vectors, searched for many queries at once."""

from __future__ import annotations

import io

import numpy as np

#: Links that a new node chooses, and as many that later nodes give it.
DEGREE = 16
#: Each layer has this many times the nodes of the one above; the top one is scanned whole.
SPREAD = 24
BATCH = 256
#: Beam entries that a query expands at once.
STEP = 4
EMPTY = -2.0


def _top(scores: np.ndarray, size: int) -> np.ndarray:
    """Positions of the ``size`` largest scores of each row, unordered."""
    if scores.shape[1] <= size:
        return np.broadcast_to(np.arange(scores.shape[1]), scores.shape)
    return np.argpartition(-scores, size - 1, axis=1)[:, :size]


class SmallWorld:
    """Layers over one random order of the vectors; each layer holds the first nodes of that order."""

    def __init__(self, vectors: np.ndarray, links: list[np.ndarray] | None = None):
        self.vectors = vectors.astype(np.float32)
        self.links = links if links is not None else self._build()

    def _build(self) -> list[np.ndarray]:
        sizes = [len(self.vectors)]
        while sizes[-1] > BATCH:
            sizes.append(max(BATCH // 2, sizes[-1] // SPREAD))
        self.links = []
        for size in reversed(sizes):
            links = np.full((size, 2 * DEGREE), -1, np.int32)
            above, self.links = self.links, [*self.links, links]
            for first in range(0, size, BATCH):
                self._insert(above, links, first, min(size, first + BATCH))
        return self.links

    def _insert(self, above: list[np.ndarray], links: np.ndarray, first: int, end: int) -> None:
        """Link nodes to diverse near ones that came before; nodes of one batch see each other too."""
        new = self.vectors[first:end]
        within = new @ new.T
        within[np.triu_indices(len(new))] = EMPTY
        ids, scores = np.broadcast_to(np.arange(first, end), within.shape), within
        if first:
            found, near = self._descend(new, above, links, first, 3 * DEGREE)
            ids, scores = np.hstack([found, ids]), np.hstack([near, scores])
        at = _top(scores, 3 * DEGREE)
        ids, scores = np.take_along_axis(ids, at, 1), np.take_along_axis(scores, at, 1)
        order = np.argsort(-scores, axis=1, kind="stable")
        ids, scores = np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)
        # A node is worth a link if it is nearer to the new one than to those chosen before it.
        among = np.einsum("qad,qbd->qab", self.vectors[ids], self.vectors[ids], optimize=True)
        chosen = np.zeros(ids.shape, bool)
        for i in range(ids.shape[1]):
            nearest = np.where(chosen, among[:, i], EMPTY).max(1)
            chosen[:, i] = (scores[:, i] > EMPTY) & (nearest < scores[:, i]) & (chosen.sum(1) < DEGREE)
        rank = np.where(chosen, 2.0, 0.0) + np.where(scores > EMPTY, scores / 2, -9)
        best = np.argsort(-rank, axis=1, kind="stable")[:, :DEGREE]
        real = np.take_along_axis(scores, best, 1) > EMPTY
        links[first:end, :best.shape[1]] = np.where(real, np.take_along_axis(ids, best, 1), -1)
        back = links[:, DEGREE:]
        for node, to, score in zip(np.repeat(np.arange(first, end), best.shape[1])[real.ravel()],
                                   np.take_along_axis(ids, best, 1)[real], np.take_along_axis(scores, best, 1)[real]):
            row = back[to]
            free = np.flatnonzero(row < 0)
            if len(free):
                row[free[0]] = node
            else:
                held = self.vectors[row] @ self.vectors[to]
                if held.min() < score:
                    row[held.argmin()] = node

    def _descend(self, queries: np.ndarray, above: list[np.ndarray], links: np.ndarray, size: int,
                 beam: int) -> tuple[np.ndarray, np.ndarray]:
        start = np.zeros((len(queries), 1), np.int64)
        for i, layer in enumerate(above):
            if i == 0:
                near = queries @ self.vectors[:len(layer)].T
                start = _top(near, STEP)
            else:
                start, _ = self._walk(queries, layer, len(layer), start, 2 * STEP)
                start = np.maximum(start, 0)
        return self._walk(queries, links, size, start, beam)

    def _walk(self, queries: np.ndarray, links: np.ndarray, size: int, start: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Best-first search of one layer's first ``size`` nodes: ids and scores of each query's beam."""
        rows = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), size + 1), bool)  # the last column stands for no node
        seen[:, size] = True
        ids = np.full((len(queries), beam), size)
        scores = np.full((len(queries), beam), EMPTY, np.float32)
        open_ = np.zeros((len(queries), beam), bool)
        new = np.where(start < size, start, size)
        while True:
            new = np.sort(new, axis=1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = size
            new[seen[rows, new]] = size
            seen[rows, new] = True
            near = np.einsum("qmd,qd->qm", self.vectors[np.minimum(new, size - 1)], queries, optimize=True)
            near[new == size] = EMPTY
            ids, scores = np.hstack([ids, new]), np.hstack([scores, near])
            open_ = np.hstack([open_, new < size])
            at = _top(scores, beam)
            ids, scores, open_ = (np.take_along_axis(x, at, 1) for x in (ids, scores, open_))
            if not open_.any():
                return np.where(ids < size, ids, -1), scores
            at = _top(np.where(open_, scores, EMPTY), STEP)
            expanded = np.where(np.take_along_axis(open_, at, 1), np.take_along_axis(ids, at, 1), -1)
            np.put_along_axis(open_, at, False, 1)
            new = np.where(expanded[:, :, None] < 0, size, links[expanded]).reshape(len(queries), -1)
            new = np.where((new < 0) | (new >= size), size, new)

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids (-1: none) and scores of up to ``beam`` near nodes for each query."""
        return self._descend(queries.astype(np.float32), self.links[:-1], self.links[-1], len(self.vectors), beam)

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, vectors=self.vectors, **{f"layer{i}": links for i, links in enumerate(self.links)})
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> SmallWorld:
        held = np.load(io.BytesIO(data))
        return cls(held["vectors"], [held[f"layer{i}"] for i in range(len(held.files) - 1)])
