"""A hierarchical navigable small-world graph over unit vectors, in array operations.

Vectors within the link threshold of a node are its members and no nodes of
their own, so a dense group costs few nodes.  Whole batches are searched and
inserted at once.
"""

from __future__ import annotations

import numpy as np

DEGREE = 16
BATCH = 256


class SmallWorld:
    def __init__(self, vectors: np.ndarray, threshold: float, beam: int = 48, seed: int = 5) -> None:
        self.threshold = threshold
        self.vectors = vectors
        self.search_vectors = vectors.astype(np.float32)
        n = len(vectors)
        self.node_of = np.full(n, -1)  # row of the node that each vector belongs to
        rng = np.random.default_rng(seed)
        self.level = np.minimum(np.floor(-np.log(1 - rng.random(n)) / np.log(DEGREE)).astype(int), 4)
        self.links = [np.full((n, 2 * DEGREE), -1, np.int32) for _ in range(int(self.level.max(initial=0)) + 1)]
        self.entries: list[np.ndarray] = [np.zeros(0, np.int64) for _ in self.links]
        for start in range(0, n, BATCH):
            self._insert(np.arange(start, min(n, start + BATCH)), beam)
        self._reach()

    def _insert(self, rows: np.ndarray, beam: int) -> None:
        found = self._descend(self.search_vectors[rows], beam)
        ids, sims = found[0]
        best = sims.argmax(axis=1)
        nearest = np.take_along_axis(sims, best[:, None], 1)[:, 0]
        member = nearest >= self.threshold
        self.node_of[rows[member]] = np.take_along_axis(ids, best[:, None], 1)[:, 0][member]
        fresh = np.flatnonzero(~member)
        among = self.search_vectors[rows[fresh]] @ self.search_vectors[rows[fresh]].T
        chosen: list[int] = []
        for i in range(len(fresh)):  # the first of near copies in a batch becomes their node
            near = [j for j in chosen if among[i, j] >= self.threshold] if (among[i, :i] >= self.threshold).any() else []
            if near:
                self.node_of[rows[fresh[i]]] = rows[fresh[near[0]]]
            else:
                chosen.append(i)
                self.node_of[rows[fresh[i]]] = rows[fresh[i]]
        keep = np.array(chosen, int)
        nodes, at = rows[fresh[keep]], fresh[keep]
        for layer in range(len(self.links)):
            of = np.flatnonzero(self.level[nodes] >= layer)
            if not len(of):
                continue
            own = among[np.ix_(keep[of], keep[of])].copy()
            np.fill_diagonal(own, -2)
            ids, sims = found[layer]
            ids = np.concatenate((ids[at[of]], np.broadcast_to(nodes[of], (len(of), len(of)))), axis=1)
            sims = np.concatenate((sims[at[of]], own), axis=1)
            order = np.argsort(-sims, axis=1)[:, :DEGREE]
            ids, sims = np.take_along_axis(ids, order, 1), np.take_along_axis(sims, order, 1)
            ids[sims <= -1.5] = -1
            self.links[layer][nodes[of], : ids.shape[1]] = ids
            self._link_back(layer, np.repeat(nodes[of], ids.shape[1]), ids.ravel())
            if len(self.entries[layer]) < DEGREE:
                self.entries[layer] = np.concatenate((self.entries[layer], nodes[of]))[:DEGREE]

    def _link_back(self, layer: int, new: np.ndarray, targets: np.ndarray) -> None:
        new, targets = new[targets >= 0], targets[targets >= 0]
        order = np.argsort(targets, kind="stable")
        new, targets = new[order], targets[order]
        unique, first, counts = np.unique(targets, return_index=True, return_counts=True)
        width = int(counts.max(initial=0))
        if not width:
            return
        more = np.full((len(unique), width), -1, np.int32)
        more[np.repeat(np.arange(len(unique)), counts), np.arange(len(targets)) - np.repeat(first, counts)] = new
        ids = np.concatenate((self.links[layer][unique], more), axis=1)
        sims = np.einsum("td,tkd->tk", self.search_vectors[unique], self.search_vectors[ids])
        ordered = np.sort(ids, axis=1)
        sims[ids < 0] = -2
        if (ordered[:, 1:] == ordered[:, :-1]).any():  # a link may be known already
            for k in range(self.links[layer].shape[1], ids.shape[1]):
                sims[(ids[:, :k] == ids[:, k : k + 1]).any(axis=1), k] = -2
        order = np.argsort(-sims, axis=1)[:, : self.links[layer].shape[1]]
        kept = np.take_along_axis(ids, order, 1)
        kept[np.take_along_axis(sims, order, 1) <= -1.5] = -1
        self.links[layer][unique] = kept

    def _reach(self) -> None:
        """Nodes that no path leads to become entries of the bottom layer."""
        nodes = np.flatnonzero(self.node_of == np.arange(len(self.node_of)))
        seen = np.zeros(len(self.node_of) + 1, bool)
        while True:
            front = self.entries[0]
            seen[front] = True
            while len(front):
                following = np.unique(self.links[0][front])
                front = following[(following >= 0) & ~seen[following]]
                seen[front] = True
            missed = nodes[~seen[nodes]]
            if not len(missed):
                return
            self.entries[0] = np.concatenate((self.entries[0], missed[: 1 + len(missed) // 4]))

    def _descend(self, queries: np.ndarray, beam: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per layer, bottom first: ids and cosines of the beam of every query."""
        found: list = [None] * len(self.links)
        above = np.full((len(queries), 1), -1, np.int64)
        for layer in range(len(self.links) - 1, -1, -1):
            found[layer] = self._search(layer, queries, above, beam if layer == 0 else DEGREE)
            above = found[layer][0][:, :4]
        return found

    def _search(self, layer: int, queries: np.ndarray, above: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        n, links = len(queries), self.links[layer]
        rows = np.arange(n)[:, None]
        starts = np.concatenate((above, np.broadcast_to(self.entries[layer], (n, len(self.entries[layer])))), axis=1)
        seen = np.zeros((n, len(self.vectors) + 1), bool)  # the last column stands for no node
        ids, sims, done = np.full((n, beam), -1, np.int64), np.full((n, beam), -2, np.float32), np.ones((n, beam), bool)

        def take(new: np.ndarray, of: np.ndarray) -> None:
            """Merge new nodes into the beams of queries ``of``."""
            new = np.sort(new, axis=1)
            fresh = (new >= 0) & ~seen[of[:, None], new]
            fresh[:, 1:] &= new[:, 1:] != new[:, :-1]
            seen[of[:, None], new] = True
            near = np.full(new.shape, -2, np.float32)
            q, k = np.nonzero(fresh)  # most neighbours have been seen before
            near[q, k] = np.einsum("id,id->i", queries[of[q]], self.search_vectors[new[q, k]])
            both = np.concatenate((sims[of], near), axis=1)
            order = np.argpartition(-both, beam - 1, axis=1)[:, :beam]
            sims[of] = np.take_along_axis(both, order, 1)
            ids[of] = np.take_along_axis(np.concatenate((ids[of], new), axis=1), order, 1)
            done[of] = np.take_along_axis(np.concatenate((done[of], ~fresh), axis=1), order, 1)

        if len(self.vectors) and starts.shape[1]:
            take(starts, np.arange(n))
        live = np.arange(n)
        while len(live):
            open_ = np.where(done[live], -3, sims[live])
            top = np.argpartition(-open_, 1, axis=1)[:, :2] if beam > 2 else open_.argmax(axis=1)[:, None]
            more = np.take_along_axis(open_, top, 1) > -3
            live, top, more = live[more.any(axis=1)], top[more.any(axis=1)], more[more.any(axis=1)]
            if not len(live):
                break
            following = links[ids[live[:, None], top]]
            following[~more] = -1
            done[live[:, None], top] = True
            take(following.reshape(len(live), -1), live)
        order = np.argsort(-sims, axis=1)
        return ids[rows, order], sims[rows, order]

    def candidates(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, node) whose members may reach the threshold."""
        # members lie within the threshold's angle of their node, so nodes count up to twice that angle
        angle = 2 * np.arccos(self.threshold)
        least = np.cos(angle) - 1e-5 if angle < np.pi else -1.0
        queries = queries.astype(np.float32)
        found: list[np.ndarray] = []
        for start in range(0, len(queries), BATCH):
            ids, sims = self._descend(queries[start : start + BATCH], beam)[0]
            q, k = np.nonzero((sims >= least) & (ids >= 0))
            found.append(np.stack((q + start, ids[q, k])))
        pairs = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
        return pairs[0], pairs[1]
