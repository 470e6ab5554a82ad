"""Approximate nearest neighbours by counting collisions of projections.

Each block of rows is projected on random directions, and every direction keeps
its rows in sorted order.  A query looks at a window around its own projection in
each of these arrays.  The windows grow together, which is as good as hashing
again with wider buckets.  A row that lies in enough windows is verified: its true
distance is computed.  The search of a block ends when the windows are so wide
that a row as near as the k-th found one would hardly have been missed.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.vector_blocks import best, matrices, search_blocks, store_rows, usable

DIRECTIONS = 64
#: Half a window at the end of a search, in distances of the k-th neighbour.
REACH = 1.5
#: A row at that distance lies in a window with this probability, and is missed if
#: it lies in fewer windows than expected by so many standard deviations.
INSIDE = math.erf(REACH / math.sqrt(2))
DEVIATIONS = 1.5
COLLISIONS = math.floor(DIRECTIONS * INSIDE - DEVIATIONS * math.sqrt(DIRECTIONS * INSIDE * (1 - INSIDE)))
#: Half of the first window, in standard deviations of the projections, and by how
#: much windows grow.
FIRST, GROWTH = 0.25, 1.25

FOUND = "query long, query_id long, vec_id long, score double"


def directions(width: int) -> np.ndarray:
    """Random directions, the same in every task.  They come in sets at right
    angles, which count more evenly than independent ones."""
    rng = np.random.default_rng(width)
    sets = [np.linalg.qr(rng.normal(size=(width, width)))[0] for _ in range(-(-DIRECTIONS // width))]
    return np.concatenate(sets, axis=1)[:, :DIRECTIONS] * math.sqrt(width)


class SortedProjections:
    """A block of rows with its sorted projections."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows
        self.directions = directions(rows.shape[1])
        values = np.ascontiguousarray((rows @ self.directions).T)
        self.order = np.argsort(values, axis=1, kind="stable").astype(np.int32)
        self.values = np.take_along_axis(values, self.order, 1)
        self.first = FIRST * float(values.std()) or 1.0

    def search(self, queries: np.ndarray, own: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each query: rows, and their distances; the ``k`` nearest are among
        them, but for a few missed ones.  ``own`` is the row that is the query
        itself, or -1."""
        n, centres = len(self.rows), queries @ self.directions
        half = np.full(len(queries), self.first)
        low = np.stack([np.searchsorted(v, c) for v, c in zip(self.values, centres.T)], 1)
        high = low.copy()
        seen = np.zeros((len(queries), n), np.uint8)
        found = [(np.zeros(0, np.int64), np.zeros(0)) for _ in queries]
        active = np.arange(len(queries))
        while len(active):
            at, reach = centres[active], half[active, None]
            wider = [np.stack([np.searchsorted(v, c, side) for v, c in zip(self.values, edge.T)], 1)
                     for edge, side in ((at - reach, "left"), (at + reach, "right"))]
            going = []
            for i, left, right in zip(active, *wider):
                left, right = np.minimum(left, low[i]), np.maximum(right, high[i])
                parts = [o[a:b] for o, a, b in zip(self.order, left, low[i])] + [o[a:b] for o, a, b in zip(self.order, high[i], right)]
                before = seen[i] >= COLLISIONS
                seen[i] += np.bincount(np.concatenate(parts), minlength=n).astype(np.uint8)
                low[i], high[i] = left, right
                new = np.flatnonzero((seen[i] >= COLLISIONS) & ~before)
                new = new[new != own[i]]
                if len(new):
                    distances = np.sqrt(((self.rows[new] - queries[i]) ** 2).sum(1))
                    found[i] = (np.concatenate([found[i][0], new]), np.concatenate([found[i][1], distances]))
                if left.any() or (right < n).any():
                    enough = REACH * np.partition(found[i][1], k - 1)[k - 1] if len(found[i][1]) >= k else np.inf
                    if half[i] < enough:
                        half[i] = enough if enough < np.inf else half[i] * GROWTH
                        going.append(i)
            active = np.array(going, np.int64)
        return found


def nearest_neighbours(rows: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``, the Euclidean distance:
    the ``k`` nearest rows found for every row that is a query, itself excluded.

    ``rows`` has ``vec_id`` and ``embedding``; other columns are ignored.  Rows
    with a null id or vector, a vector of zeros only, or a component that is null
    or not finite take no part.  Rows that share an id are rows of their own, and
    equal distances are ordered by id.
    """

    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        q, x = matrices(queries["embedding"], rows["embedding"], dtype=np.float64)
        positions, ids, asked = rows["position"].to_numpy(), rows["vec_id"].to_numpy(), queries["position"].to_numpy()
        where = {p: i for i, p in enumerate(positions.tolist())}
        index, out = SortedProjections(x), []
        for start in range(0, len(q), 256):
            own = np.array([where.get(p, -1) for p in asked[start : start + 256].tolist()])
            for i, (row, distance) in enumerate(index.search(q[start : start + 256], own, k), start):
                top = np.lexsort((ids[row], distance))[:k]
                out.append((np.full(len(top), i), row[top], distance[top]))
        at, row, distance = (np.concatenate(c) for c in zip(*out))
        return pa.table({"query": asked[at], "query_id": queries["vec_id"].to_numpy()[at], "vec_id": ids[row], "score": distance})

    components = F.transform("embedding", lambda x: x.cast("double"))
    kept = rows.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")) & F.exists("embedding", lambda x: x != 0))
    kept = store_rows(kept.select(F.col("vec_id").cast("long").alias("vec_id"), components.alias("embedding"), is_query.alias("is_query")), "vectors")
    found = search_blocks(kept.where("is_query").drop("is_query"), kept.drop("is_query"), search, FOUND)
    return best(found, ["query"], [F.asc("score"), F.asc("vec_id")], k).select("query_id", "rank", "vec_id", "score")
