"""Exact search for the vectors with the greatest inner product, by M-trees.

Inner products become distances by one more coordinate that gives every stored
vector the same length; the nearest vectors are then those with the greatest
inner product.  Stored vectors are dealt into blocks of bounded size, each with
an M-tree: pages of entries, each entry with a pivot, a covering radius and the
distance to the pivot of the page above.  A search visits pages best first.  By
the triangle inequality the stored distances rule out most entries before any
distance to them is computed.  Final scores are exact integers, so the result is
the same as that of a full scan, ties included."""

from __future__ import annotations

import heapq
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 4_096
PAGE = 1024
# Beyond this, sums of products are no longer exact in double precision.
_EXACT = 2.0**52


class _Page:
    """Entries of one page.  An inner page has child pages, a leaf has rows."""

    __slots__ = ("children", "rows", "pivots", "radii", "to_parent", "first_id", "vectors", "ids")

    def __init__(self, rows: np.ndarray, to_parent: np.ndarray):
        self.rows, self.to_parent, self.children = rows, to_parent, None


class MTree:
    """An M-tree over the rows of an integer-valued matrix with distinct or repeated ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, seed: int = 0):
        self.ids, self.vectors = ids, vectors
        squares = np.einsum("ij,ij->i", vectors, vectors)
        self.square = float(squares.max(initial=0.0))
        self._points = np.column_stack([vectors, np.sqrt(np.maximum(self.square - squares, 0))])
        self._random = np.random.default_rng(seed)
        everything = np.argsort(ids, kind="stable")
        self._top = self._points.mean(0) if len(ids) else np.zeros(vectors.shape[1] + 1)
        self._root = self._build(everything, self._distances(everything, self._top), self._top)

    def _distances(self, rows: np.ndarray, point: np.ndarray) -> np.ndarray:
        gap = self._points[rows] - point
        return np.sqrt(np.einsum("ij,ij->i", gap, gap))

    def _build(self, rows: np.ndarray, to_parent: np.ndarray, parent: np.ndarray) -> _Page:
        page = _Page(rows, to_parent)
        if len(rows) <= PAGE:
            page.vectors, page.ids = self.vectors[rows], self.ids[rows]
            return page
        pivots = self._random.choice(rows, min(64, ceil(len(rows) / PAGE) + 1), replace=False)
        apart = np.stack([self._distances(rows, self._points[p]) for p in pivots], 1)
        nearest, least = apart.argmin(1), apart.min(1)
        if (nearest == nearest[0]).all():  # equal vectors: pages of the same pivot, in the order of ids
            nearest = np.arange(len(rows)) * len(pivots) // len(rows)
            least = apart[np.arange(len(rows)), nearest]
        parts = [np.flatnonzero(nearest == k) for k in range(len(pivots))]
        kept = [(p, part) for p, part in zip(pivots, parts) if len(part)]
        page.pivots = self._points[[p for p, _ in kept]]
        page.radii = np.array([least[part].max() for _, part in kept])
        gap = page.pivots - parent
        page.to_parent = np.sqrt(np.einsum("ij,ij->i", gap, gap))
        page.first_id = self.ids[[rows[part[0]] for _, part in kept]]
        page.children = [self._build(rows[part], least[part], pivot) for (_, part), pivot in zip(kept, page.pivots)]
        page.rows = None
        return page

    def search(self, query: np.ndarray, own: int, k: int) -> list[tuple[int, int]]:
        """The ``k`` best (score, id), greatest score first, ties to the smaller id; rows with the id ``own`` are left out."""
        length = float(query @ query)
        if length * self.square >= _EXACT**2:
            scores = self.vectors.astype(object) @ query.astype(object)
            return sorted(((int(s), int(i)) for s, i in zip(scores, self.ids) if i != own), key=lambda s: (-s[0], s[1]))[:k]
        point, total = np.append(query, 0.0), length + self.square
        slack = 1 + 1e-6 * total  # above any rounding error of a bound
        best: list[tuple[int, int]] = []  # heap with the worst kept result first, as (score, -id)
        gap = point - self._top
        queue = [(-np.inf, 0, float(np.sqrt(gap @ gap)), 0, self._root)]
        made = 1

        def limit(distance: np.ndarray) -> np.ndarray:
            """The greatest score at the given distance or beyond."""
            return np.floor((total - np.maximum(distance, 0) ** 2) / 2 + slack)

        def open_(bound: np.ndarray, first_id: np.ndarray) -> np.ndarray:
            if len(best) < k:
                return np.ones(len(bound), bool)
            return (bound > best[0][0]) | ((bound == best[0][0]) & (first_id < -best[0][1]))

        while queue:
            bound, _, away, first_id, page = heapq.heappop(queue)
            if len(best) == k and (-bound, -first_id) <= best[0]:
                if -bound < best[0][0]:
                    break
                continue
            if page.children is None:
                near = open_(limit(np.abs(away - page.to_parent)), page.ids)
                if not near.any():
                    continue
                stored, ids = (page.vectors, page.ids) if near.all() else (page.vectors[near], page.ids[near])
                scores = stored @ query
                if len(best) == k:
                    good = scores >= best[0][0]
                    scores, ids = scores[good], ids[good]
                for score, one in zip(scores.tolist(), ids.tolist()):
                    if one != own and (len(best) < k or (score, -one) > best[0]):
                        (heapq.heappush if len(best) < k else heapq.heapreplace)(best, (int(score), -one))
                continue
            near = np.flatnonzero(open_(limit(np.abs(away - page.to_parent) - page.radii), page.first_id))
            gaps = page.pivots[near] - point
            distances = np.sqrt(np.einsum("ij,ij->i", gaps, gaps))
            bounds = limit(distances - page.radii[near])
            for i in np.flatnonzero(open_(bounds, page.first_id[near])):
                heapq.heappush(queue, (-bounds[i], made, distances[i], page.first_id[near[i]], page.children[near[i]]))
                made += 1
        return [(score, -one) for score, one in sorted(best, key=lambda s: (-s[0], -s[1]))]


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors end in zeros."""
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024, key: str = "vec_id",
                vector: str = "embedding") -> DataFrame:
    """For each query the ``k`` stored vectors with the greatest integer inner product:
    ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    Components count as floor(``scale`` * x).  Rows with the query's own key are no
    candidates; ties go to the smaller key.  Vectors that are NULL or hold a NULL or
    non-finite component take no part, nor do rows without a key; of two vectors the
    shorter counts as ending in zeros.  Equal queries must have different keys."""
    whole = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale).cast("double"))

    def usable(df: DataFrame) -> DataFrame:
        fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return df.filter(F.col(key).isNotNull() & F.col(vector).isNotNull() & fine).select(F.col(key).cast("long").alias("id"), whole.alias("v"))

    vectors, queries = usable(vectors), usable(queries)
    blocks = max(1, ceil(vectors.count() / BLOCK_VECTORS))
    chunks = max(1, ceil(queries.count() / BLOCK_QUERIES))

    def deal(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(m - 1))))

    def search(cell: tuple, stored: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(stored) and len(asked):
            width = max(stored.v.map(len).max(), asked.v.map(len).max())
            tree = MTree(stored.id.to_numpy(np.int64), _matrix(stored.v, width))
            for one, query in zip(asked.id.tolist(), _matrix(asked.v, width)):
                rows += [(one, match, score) for score, match in tree.search(query, one, k)]
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"]).astype("int64")

    found = (deal(vectors, "block", blocks, "chunk", chunks).groupBy("block", "chunk")
             .cogroup(deal(queries, "chunk", chunks, "block", blocks).groupBy("block", "chunk"))
             .applyInPandas(search, "query_id long, vec_id long, score long"))
    order = "row_number() over (partition by query_id order by score desc, vec_id)"
    return found.select("query_id", F.expr(order).alias("rank"), "vec_id", "score").filter(F.col("rank") <= k)
