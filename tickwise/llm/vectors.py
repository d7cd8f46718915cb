"""What the vector searches share: valid vectors, and queries against shards.

Each shard, a bounded number of vectors dealt out evenly, gets an index of its
own and answers one block of queries in one task; the answers of all shards are
then merged.  Neither a task nor the driver ever holds a whole table.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.tables import written

SHARD_ROWS = 30_000
BLOCK_ROWS = 2_000


def valid_vectors(embeddings: DataFrame, nonzero: bool) -> DataFrame:
    """vec_id and ``vector``, of doubles, without vectors that are null or hold a
    null or non-finite component (or, with ``nonzero``, only zeros).  Shorter
    vectors are filled up with zeros."""
    vector = F.col("embedding").cast("array<double>")
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    rows = embeddings.select("vec_id", vector.alias("vector")).filter(
        F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", bad)
    )
    if nonzero:
        rows = rows.filter(F.exists("vector", lambda x: x != 0))
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    fill = F.array_repeat(F.lit(0.0), F.lit(longest) - F.size("vector"))
    return rows.withColumn("vector", F.concat("vector", fill))


def bounded_sample(vectors: DataFrame, rows: int) -> np.ndarray:
    """The ``rows`` vectors with the least hash of vec_id."""
    found = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(rows).select("vector").collect()
    return np.array([r["vector"] for r in found], float)


def matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(float)


def nearest_first(
    vectors: DataFrame,
    is_query: Column,
    k: int,
    search: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    score: str,
    falling: bool,
) -> DataFrame:
    """The ``k`` best other vectors of each query.

    ``search(vectors, queries)`` answers a block of queries from one shard, with
    the columns query_id, vec_id and score; it may return more than ``k``.
    ``score`` is its type.  Ties go to the smaller vec_id.
    """
    vectors = written(vectors, "vectors")
    queries = vectors.filter(is_query)
    shards = -(-vectors.count() // SHARD_ROWS) or 1
    blocks = -(-queries.count() // BLOCK_ROWS) or 1
    deal = lambda n: F.pmod(F.monotonically_increasing_id(), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = vectors.withColumn("shard", deal(shards)).withColumn("block", every(blocks))
    right = queries.withColumn("block", deal(blocks)).withColumn("shard", every(shards))

    def answer(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if vectors.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        return search(vectors, queries)

    found = (
        left.groupBy("shard", "block")
        .cogroup(right.groupBy("shard", "block"))
        .applyInPandas(answer, f"query_id bigint, vec_id bigint, score {score}")
    )
    order = F.col("score").desc() if falling else F.col("score").asc()
    best = Window.partitionBy("query_id").orderBy(order, "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
