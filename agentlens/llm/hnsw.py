"""Nearest neighbours by a hierarchical navigable small-world graph in numpy, many vectors at a time.

Each layer links a vector to near ones in different directions. The layers are nested: every one holds the first sixteenth of
the vectors of the one below, so vectors must come in random order. A search starts among the few at the top
and goes down, keeping the best found so far in a beam of fixed width.
"""

from __future__ import annotations

import numpy as np

#: Links chosen for a new vector, and how many a vector can gather before they are thinned out to that number.
LINKS, MOST_LINKS = 12, 24
#: Vectors of the top layer, which are compared with every query.
TOP = 256
#: Width of the beam in all layers but the lowest.
ENTRIES = 4
#: Each layer is smaller than the one below by this factor.
SHRINK = 16
#: Queries that walk the graph together, few enough for the vectors that they meet to stay in the cache.
TOGETHER = 512


#: A vector in a beam is one integer: its cosine in the upper half, then its id, and a bit that tells whether its links were followed.
SEEN, IDS, NOTHING = 1, (1 << 32) - 1, 1


def packed(sims: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Vectors not yet seen as integers that sort by cosine. Positive floats sort like their bits."""
    keys = (sims + 2).astype(np.float32).view(np.int32).astype(np.int64) << 32 | ids.astype(np.int64) << 1
    return np.where(ids < 0, NOTHING, keys)


def unpacked(beam: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids and cosines of a beam."""
    sims = (beam >> 32).astype(np.int32).view(np.float32) - 2
    return np.where(beam == NOTHING, -1, (beam & IDS) >> 1).astype(np.int32), np.where(beam == NOTHING, -np.inf, sims)


def best(sims: np.ndarray, count: int) -> np.ndarray:
    """The places of the ``count`` highest values in each row, in no order."""
    return np.argpartition(-sims, count - 1, axis=1)[:, :count] if count < sims.shape[1] else np.broadcast_to(np.arange(sims.shape[1]), sims.shape)


class Graph:
    """A graph over unit vectors, one in each row."""

    def __init__(self, vectors: np.ndarray, width: int = 16):
        self.vectors = vectors
        sizes = [len(vectors)]
        while sizes[-1] > TOP:
            sizes.append(max(TOP, sizes[-1] // SHRINK))
        self.top = sizes.pop()
        #: From the bottom up: the neighbours of each vector, -1 where it has fewer.
        self.layers: list[np.ndarray] = []
        done = 0
        for size in reversed(sizes or [self.top]):
            layer = np.full((size, MOST_LINKS), -1, np.int32)
            if self.layers:
                layer[:done] = self.layers[0]
            self.layers.insert(0, layer)
            while done < size:
                # Vectors added together don't find each other by searching, so they are compared directly.
                new = np.arange(done, min(size, done + min(max(done, TOP), TOGETHER)))
                self.add(layer, new, width)
                done = int(new[-1]) + 1

    def add(self, layer: np.ndarray, new: np.ndarray, width: int) -> None:
        """Link the vectors ``new`` into a layer that holds all before them."""
        own = self.vectors[new]
        among = own @ own.T
        np.fill_diagonal(among, -np.inf)
        near = best(among, min(width, len(new)))
        ids, sims = new[near], np.take_along_axis(among, near, 1)
        if new[0]:
            found, found_sims = self.search(own, width)
            ids, sims = np.concatenate([ids, found], 1), np.concatenate([sims, found_sims], 1)
        chosen = self.spread_out(ids, sims)
        layer[new, :chosen.shape[1]] = chosen
        # The way back: each neighbour links to the new vector as well.
        source, target = np.repeat(new, chosen.shape[1]), chosen.ravel()
        source, target = source[target >= 0], target[target >= 0]
        if not len(target):
            return
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        first = np.flatnonzero(np.r_[True, target[1:] != target[:-1]])
        count = np.diff(np.r_[first, len(target)])
        at = (layer[target[first]] >= 0).sum(1)
        place = np.arange(len(target)) - np.repeat(first, count) + np.repeat(at, count)
        fits = np.repeat(at + count <= MOST_LINKS, count)
        layer[target[fits], place[fits]] = source[fits]
        full = at + count > MOST_LINKS
        if full.any():
            targets, width = target[first][full], int((at + count)[full].max())
            row = np.repeat(np.cumsum(full) - 1, count)[~fits]
            ids = np.full((len(targets), width), -1, np.int32)
            ids[:, :MOST_LINKS] = layer[targets]
            ids[row, place[~fits]] = source[~fits]
            for part in np.array_split(np.arange(len(targets)), 1 + ids.size // 100_000):
                sims = self.compare(self.vectors[targets[part]], ids[part])
                layer[targets[part]] = -1
                kept = self.spread_out(ids[part], sims)
                layer[targets[part], :kept.shape[1]] = kept

    def compare(self, queries: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Cosine of each query with the vectors in its row of ``ids``; that of -1 is minus infinity."""
        sims = np.einsum("acd,ad->ac", self.vectors.take(ids, 0), queries)
        sims[ids < 0] = -np.inf
        return sims

    def spread_out(self, ids: np.ndarray, sims: np.ndarray) -> np.ndarray:
        """Up to LINKS neighbours for each row of candidates: from the nearest on, those that are nearer to the row's
        vector than to any neighbour chosen before, and then the nearest of the rest."""
        near = best(sims, min(2 * LINKS, ids.shape[1]))
        near = np.take_along_axis(near, np.argsort(-np.take_along_axis(sims, near, 1), axis=1), 1)
        ids, sims = np.take_along_axis(ids, near, 1), np.take_along_axis(sims, near, 1)
        there = self.vectors.take(ids, 0)
        hidden = np.matmul(there, there.transpose(0, 2, 1)) >= sims[:, None, :]
        chosen = np.zeros(ids.shape, bool)
        for i in range(ids.shape[1]):
            chosen[:, i] = ~(hidden[:, :i, i] & chosen[:, :i]).any(1)
        first = np.argsort(~chosen, axis=1, kind="stable")[:, :LINKS]
        return np.where(np.isfinite(np.take_along_axis(sims, first, 1)), np.take_along_axis(ids, first, 1), -1).astype(np.int32)

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of about the ``width`` nearest vectors for each query, the nearest last; -1 where there are fewer."""
        sims = queries @ self.vectors[:self.top].T
        near = best(sims, ENTRIES)
        beam = packed(np.take_along_axis(sims, near, 1), near)
        for layer in reversed(self.layers):
            room = (width if layer is self.layers[0] else ENTRIES) - beam.shape[1]
            beam = np.pad(np.where(beam == NOTHING, beam, beam & ~SEEN), ((0, 0), (max(0, room), 0)), constant_values=NOTHING)
            self.walk(queries, beam, layer)
        return unpacked(beam)

    def around(self, ids: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """As ``search`` for vectors of the graph, each one's search starting at itself."""
        beam = np.full((len(ids), width), NOTHING)
        beam[:, -1:] = packed(self.compare(self.vectors[ids], ids[:, None]), ids[:, None])
        self.walk(self.vectors[ids], beam, self.layers[0])
        return unpacked(beam)

    def walk(self, queries: np.ndarray, beam: np.ndarray, layer: np.ndarray) -> None:
        """Follow the links of one layer from the nearest vector in the beam not yet seen, until all have been."""
        width, going = beam.shape[1], np.arange(len(queries))
        while len(going):
            own, rows = beam[going], np.arange(len(going))
            at = width - 1 - (own & SEEN == 0)[:, ::-1].argmax(1)
            after = layer[(own[rows, at] & IDS) >> 1]
            own[rows, at] |= SEEN
            wider = np.sort(np.concatenate([own, packed(self.compare(queries[going], after), after)], 1), axis=1)
            # A vector met again is next to itself, the one seen before coming last.
            again = wider[:, 1:] >> 1 == wider[:, :-1] >> 1
            wider[:, :-1][again] = NOTHING
            wider.sort(axis=1)
            beam[going] = own = wider[:, -width:]
            going = going[(own & SEEN == 0).any(1)]
