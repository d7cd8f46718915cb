"""Approximate nearest neighbours by multi-index hashing.

A rotation learned from a sample turns each vector into 64 bits.  The codes are
cut into four parts with an index each: of two codes that differ in r bits, at
least one part differs in r / 4 bits or fewer, so looking up near parts finds
every code within r bits.  The vectors found are ranked by their true distance,
and r grows until the sample says that hardly any nearer vector can be outside.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.tables import table
from tickwise.llm.vectors import bounded_sample, matrix, nearest_first, valid_vectors

BITS, PARTS = 64, 4
SAMPLE_ROWS = 4_000


@dataclass(frozen=True)
class Coder:
    """Codes of vectors, and the bits that vectors ``distance`` apart differ in at most:
    all but a few of such pairs in the sample stay below ``bits + distance * each``."""

    centre: np.ndarray
    rotation: np.ndarray
    bits: float
    each: float

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Four parts of 16 bits for each vector."""
        return np.packbits((vectors - self.centre) @ self.rotation > 0, axis=1).view(np.uint16)

    def radius(self, distance: float) -> int:
        return int(np.clip(np.ceil(self.bits + distance * self.each), 0, BITS))


def fit_coder(sample: np.ndarray, rounds: int = 30) -> Coder:
    """Rotate the sample's main directions until its codes lose least of it."""
    width = sample.shape[1] if sample.size else 1
    if len(sample) < 2:
        return Coder(np.zeros(width), np.zeros((width, BITS)), BITS, 0)
    centre, random = sample.mean(0), np.random.default_rng(0)
    moved = sample - centre
    axes = np.linalg.svd(moved.T @ moved)[0][:, :BITS]
    turn = np.linalg.qr(random.normal(size=(BITS, BITS)))[0][: axes.shape[1]]
    for _ in range(rounds):
        u, _, v = np.linalg.svd((moved @ axes).T @ np.where(moved @ axes @ turn > 0, 1.0, -1.0), full_matrices=False)
        turn = u @ v
    coder = Coder(centre, axes @ turn, 0, 0)
    codes = coder.codes(sample)
    a, b = random.integers(len(sample), size=(2, 200_000))
    apart = np.linalg.norm(sample[a] - sample[b], axis=1)
    differ = np.bitwise_count(codes[a] ^ codes[b]).sum(1)
    each = (apart @ differ) / max(apart @ apart, 1e-300)
    return Coder(centre, coder.rotation, 2 * float(np.std(differ - each * apart)), float(each))


class MultiIndex:
    """For each part of the codes, the vectors by the part's value."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.parts = []
        for part in codes.T:
            order = part.argsort(kind="stable")
            values, starts = np.unique(part[order], return_index=True)
            self.parts.append((order, values, starts, np.append(starts[1:], len(order))))

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """The places of all codes that differ in ``radius`` bits at most."""
        found = np.zeros(len(self.codes), bool)
        for i, (order, values, starts, ends) in enumerate(self.parts):
            # If the first parts differ in more than that, one of the others differs in one less.
            near = radius // PARTS - (i > radius % PARTS)
            hit = np.bitwise_count(values ^ code[i]) <= near if near >= 0 else np.zeros(len(values), bool)
            edges = np.zeros(len(order) + 1, np.int32)
            edges[starts[hit]] += 1
            edges[ends[hit]] -= 1
            found[order[np.cumsum(edges[:-1]) > 0]] = True
        places = np.flatnonzero(found)
        return places[np.bitwise_count(self.codes[places] ^ code).sum(1) <= radius]


def near_vectors(embeddings: DataFrame, every: int = 100, k: int = 10) -> DataFrame:
    """For each vec_id divisible by ``every``, the ``k`` nearest other vectors found.

    Vectors that are null, zero or hold a null or non-finite component take no part.
    With ``k`` others or fewer in reach, the search widens to all vectors.
    """
    vectors = valid_vectors(embeddings, nonzero=True)
    coder = fit_coder(bounded_sample(vectors, SAMPLE_ROWS))

    def search(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        ids, rows = vectors["vec_id"].to_numpy(), matrix(vectors["vector"])
        index = MultiIndex(coder.codes(rows))
        wanted = matrix(queries["vector"])
        found = []
        for own, query, code in zip(queries["vec_id"], wanted, coder.codes(wanted), strict=True):
            radius, reached = BITS // PARTS, -1
            while reached < radius:
                places = index.within(code, radius)
                places = places[ids[places] != own]
                away = np.sqrt(((rows[places] - query) ** 2).sum(1))
                best = np.lexsort((ids[places], away))[:k]
                reached = radius
                radius = max(radius, coder.radius(away[best[-1]])) if len(best) == k else min(BITS, radius + 8)
            found.append(pd.DataFrame({"query_id": own, "vec_id": ids[places[best]], "score": away[best]}))
        return pd.concat(found)

    return nearest_first(vectors, F.col("vec_id") % every == 0, k, search, "double", falling=False)


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest others of every 100th of ``embeddings``."""
    return near_vectors(table(spark, folder, "embeddings"))
