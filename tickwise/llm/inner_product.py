"""Exact search for the largest inner products with a pivot-distance index.

One more component makes all indexed vectors equally long, so the largest inner
product becomes the smallest distance.  Vectors are keyed by their nearest pivot
and their distance from it.  A query looks at the rings around the pivots in the
order of how near their vectors can be at best, by the triangle inequality, and
stops when no ring left can hold a better one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.tables import table
from tickwise.llm.vectors import bounded_sample, matrix, nearest_first, valid_vectors

PIVOTS = 24
RING_ROWS = 256


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


def spread_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Far-apart vectors of the sample: each is the farthest from those before it."""
    if not len(sample):
        return np.zeros((1, 1))
    chosen = [0]
    nearest = distances(sample, sample[:1])[:, 0]
    while len(chosen) < min(count, len(sample)):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, distances(sample, sample[chosen[-1:]])[:, 0])
    return sample[chosen]


def products(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; one beyond 64 bits raises an OverflowError."""
    if np.abs(vectors).max(initial=0) * np.abs(query).sum() < 2**53:
        return (vectors @ query).astype(np.int64)
    whole = [int(x) for x in query]
    return np.array([sum(a * int(b) for a, b in zip(whole, v, strict=True)) for v in vectors], np.int64)


class PivotIndex:
    """Vectors in rings around pivots, each ring sorted by distance."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray):
        # Scaled, so that squares stay in range; bounds then allow for rounding.
        self.scale = np.abs(vectors).max(initial=0) or 1.0
        lengths = ((vectors / self.scale) ** 2).sum(1)
        self.longest = lengths.max(initial=0)
        raised = np.column_stack([vectors / self.scale, np.sqrt(self.longest - lengths)])
        self.pivots = np.column_stack([pivots / self.scale, np.zeros(len(pivots))])
        to_pivots = distances(raised, self.pivots)
        pivot, near = to_pivots.argmin(1), to_pivots.min(1)
        order = np.lexsort((near, pivot))
        self.ids, self.vectors = ids[order], vectors[order]
        pivot, near = pivot[order], near[order]
        edges = [0, *(np.flatnonzero(np.diff(pivot)) + 1), len(order)]
        starts = [x for a, b in zip(edges, edges[1:], strict=False) for x in range(a, b, RING_ROWS)]
        self.rings = list(zip(starts, [*starts[1:], len(order)], strict=True))
        self.pivot = pivot[starts]
        self.inner, self.outer = near[starts], near[[end - 1 for _, end in self.rings]]

    def search(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and products of the ``k`` largest, ties to the smaller id, without ``own``."""
        scaled = query / self.scale
        length = (scaled**2).sum()
        away = distances(np.append(scaled, 0)[None], self.pivots)[0][self.pivot]
        at_best = np.maximum(0, np.maximum(self.inner - away, away - self.outer))
        ids, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        for ring in at_best.argsort():
            if len(ids) == k:
                reach = np.sqrt(max(0.0, length + self.longest - 2 * float(scores[-1]) / self.scale**2))
                if at_best[ring] > reach + 1e-6 * (1 + reach + away[ring]):
                    break
            start, end = self.rings[ring]
            ids = np.append(ids, self.ids[start:end])
            scores = np.append(scores, products(query, self.vectors[start:end]))
            ids, scores = ids[other := ids != own], scores[other]
            best = np.lexsort((ids, -scores.astype(float) if abs(scores).max(initial=0) < 2**53 else ~scores))[:k]
            ids, scores = ids[best], scores[best]
        return ids, scores


def largest_products(embeddings: DataFrame, every: int = 50, k: int = 5, scale: int = 256) -> DataFrame:
    """For each vec_id divisible by ``every``, the ``k`` other vectors with the largest
    inner product, after each component x became floor(scale * x).

    Vectors that are null or hold a null or non-finite component take no part.
    """
    whole = F.transform("vector", lambda x: F.floor(x * scale).cast("double"))
    vectors = valid_vectors(embeddings, nonzero=False).withColumn("vector", whole)
    pivots = spread_pivots(bounded_sample(vectors, 2_000), PIVOTS)

    def search(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        index = PivotIndex(vectors["vec_id"].to_numpy(), matrix(vectors["vector"]), pivots)
        found = []
        for own, query in zip(queries["vec_id"], matrix(queries["vector"]), strict=True):
            ids, scores = index.search(query, own, k)
            found.append(pd.DataFrame({"query_id": own, "vec_id": ids, "score": scores}))
        return pd.concat(found)

    return nearest_first(vectors, F.col("vec_id") % every == 0, k, search, "bigint", falling=True)


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 largest inner products of every 50th of ``embeddings``."""
    return largest_products(table(spark, folder, "embeddings"))
