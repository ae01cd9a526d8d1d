"""Nearest neighbours by a block matrix join with int8 tiles.

Queries and candidates are dealt into blocks of bounded size. Each pair of blocks is one
tile: the product of the int8 codes gives approximate squared distances, and the exact
length of each vector's rounding error bounds how far off they can be. Pairs whose lower
bound lies within the k-th best upper bound are computed again in double precision. A tile
yields k rows per query, and a rank over these merges the tiles. No neighbour is missed.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.llm.common import table

BLOCK = 16384


def usable_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, vector, dims) of the vectors that can be compared.

    Left out are null, empty and zero vectors and those with a null or non-finite part.
    Exact repeats of a row count once.
    """
    parts = F.col(vector_col).cast("array<double>")
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return (rows.select(F.col(id_col).alias("id"), parts.alias("vector"))
            .where(F.col("id").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", bad)
                   & F.exists("vector", lambda x: x != 0))
            .distinct().withColumn("dims", F.size("vector")))


def _codes(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 codes, their scale per vector and the length of the rounding error.

    Codes are held as float32: their products and sums are whole numbers below 2**24 for up
    to 1,040 dimensions, hence exact, and use the fast matrix product.
    """
    scale = np.abs(x).max(axis=1) / 127
    codes = np.rint(x / scale[:, None]).astype(np.int8)
    return codes.astype(np.float32), scale, np.linalg.norm(x - codes * scale[:, None], axis=1)


def nearest_in_tile(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k nearest candidates of each query, ties to smaller ids."""
    out: list[tuple] = []
    if len(queries) and len(candidates):
        candidates = candidates.sort_values("id", kind="stable")
        ids = candidates["id"].to_numpy()
        y, x = np.stack(candidates["vector"]), np.stack(queries["vector"])
        cy, sy, ey = _codes(y)
        cx, sx, ex = _codes(x)
        ny = (cy.astype(np.float64) ** 2).sum(axis=1) * sy ** 2
        nx = (cx.astype(np.float64) ** 2).sum(axis=1) * sx ** 2
        step = max(1, (1 << 22) // len(ids))
        for at in range(0, len(x), step):
            rows = slice(at, at + step)
            square = nx[rows, None] + ny - 2 * (cx[rows] @ cy.T) * sx[rows, None] * sy
            near = np.sqrt(np.maximum(square, 0))
            # Slack for rounding in the sums above, which the error lengths don't cover.
            slack = ex[rows, None] + ey + 1e-6 * np.sqrt(nx[rows, None] + ny)
            own = ids == queries["id"].to_numpy()[rows, None]
            high = np.where(own, np.inf, near + slack)
            worst = np.partition(high, min(k, high.shape[1]) - 1, axis=1)[:, min(k, high.shape[1]) - 1]
            for i in range(len(near)):
                left = np.flatnonzero((near[i] - slack[i] <= worst[i]) & ~own[i])
                exact = np.sqrt(((y[left] - x[at + i]) ** 2).sum(axis=1))
                best = heapq.nsmallest(k, zip(exact.tolist(), ids[left].tolist()))
                query = queries.iloc[at + i]
                out += [(query["id"], query["copy"], j, d) for d, j in best]
    return pd.DataFrame(out, columns=["query_id", "copy", "id", "score"])


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, block: int = BLOCK) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest of ``vectors`` to each of ``queries``.

    Both are results of ``usable_vectors``. A query is never its own neighbour; vectors of
    another length aren't compared. With fewer than k candidates, all are returned.
    """
    n_vectors, n_queries = vectors.count(), queries.count()
    tall, wide = max(1, math.ceil(n_queries / block)), max(1, math.ceil(n_vectors / block))
    deal = lambda n, seed: F.pmod(F.xxhash64(F.lit(seed), "id", "vector"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = (queries.withColumn("copy", F.xxhash64("vector")).withColumn("q", deal(tall, 1)).withColumn("c", every(wide)))
    right = vectors.withColumn("c", deal(wide, 2)).withColumn("q", every(tall))
    tiles = left.groupBy("dims", "q", "c").cogroup(right.groupBy("dims", "q", "c")).applyInPandas(
        lambda a, b: nearest_in_tile(a, b, k), "query_id long, copy long, id long, score double")
    # A query's rows here are k per block of candidates.
    best = tiles.groupBy("query_id", "copy").agg(
        F.slice(F.array_sort(F.collect_list(F.struct("score", "id"))), 1, k).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("rank", "b")).select(
        "query_id", (F.col("rank") + 1).cast("int").alias("rank"), F.col("b.id").alias("vec_id"), "b.score")


def nearest_embeddings(spark: SparkSession, folder: str, every: int = 100, k: int = 10) -> DataFrame:
    """The k nearest embeddings of each vector whose id is divisible by ``every``."""
    vectors = usable_vectors(table(spark, folder, "embeddings")).checkpoint()
    return nearest_neighbours(vectors, vectors.where(F.col("id") % every == 0), k)
