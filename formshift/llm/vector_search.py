"""Exact nearest vectors by inner product, with a vector-approximation file.

Vectors are dealt into blocks. Each block keeps a coarse copy in which every
component is only known to lie in one of a few cells. Scanning the cells gives an
upper and a lower bound of each inner product; the exact vectors are then read
from the highest upper bound down, until no unread one can still be among the
best. Queries are dealt into chunks; each chunk meets each block in a task of its
own, which holds nothing else, and the best of all blocks are merged.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formshift.sources.tables import load_table

CELLS = 16
BLOCK_VECTORS = 16_384
CHUNK_QUERIES = 16_384
# Exact vectors are read this many at a time.
READ_AT_ONCE = 32


class ApproximationFile:
    """Cells of a block of whole-numbered vectors."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        low = vectors.min(axis=0)
        step = np.maximum(1, -(-(vectors.max(axis=0) - low + 1) // CELLS))
        cells = ((vectors - low) // step).astype(np.uint8)
        self.low = (low + cells * step).astype(np.float64)
        self.width = (step - 1).astype(np.float64)

    def bounds(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest score that each vector's cells allow. Cells of one
        component are equally wide, so the scores of their lower ends give both."""
        ends = self.low @ query.astype(np.float64)
        return ends + self.width @ np.minimum(query, 0), ends + self.width @ np.maximum(query, 0)

    def search(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of the vectors whose score is no less than the k-th
        best; more than k where scores tie, all where there are fewer."""
        lower, upper = self.bounds(query)
        slack = 1e-9 * np.abs(upper).max() if np.abs(upper).max() > 2**52 else 0.0
        k = min(k, len(upper))
        rows = np.flatnonzero(upper + slack >= np.partition(lower, -k)[-k])
        rows = rows[np.argsort(-upper[rows], kind="stable")]
        scores = np.zeros(0, np.int64)
        while len(scores) < len(rows):
            if len(scores) >= k and np.partition(scores, -k)[-k] > upper[rows[len(scores)]] + slack:
                break
            scores = np.append(scores, self.vectors[rows[len(scores) : len(scores) + READ_AT_ONCE]] @ query)
        best = scores >= np.partition(scores, -k)[-k]
        return rows[: len(scores)][best], scores[best]


def _search_block(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    matrix = lambda t: np.array(t["vector"].combine_chunks().flatten()).reshape(len(t), -1)

    def run(queries: pa.Table, block: pa.Table) -> pa.Table:
        found = {"query_id": [], "vec_id": [], "score": []}
        if len(queries) and len(block):
            file, ids = ApproximationFile(matrix(block)), block["ids"].to_pylist()
            for query_id, query in zip(queries["query_id"].to_pylist(), matrix(queries), strict=True):
                # One more, since the query itself may be among the best.
                rows, scores = file.search(query, k + 1)
                best = sorted((-s, i) for r, s in zip(rows, scores.tolist(), strict=True) for i in ids[r] if i != query_id)[:k]
                found["query_id"] += [query_id] * len(best)
                found["vec_id"] += [i for _, i in best]
                found["score"] += [-s for s, _ in best]
        return pa.table({name: pa.array(x, pa.int64()) for name, x in found.items()})

    return run


def _numbers(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))


def exact_top_k(
    vectors: DataFrame, is_query: str, k: int = 5, block_vectors: int = BLOCK_VECTORS, chunk_queries: int = CHUNK_QUERIES
) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query.

    ``vectors`` has ``vec_id`` and ``vector`` (an array of long); the rows that
    satisfy the SQL condition ``is_query`` are the queries and every row but the
    query's own is a candidate. Returns ``(query_id, rank, vec_id, score)``; ties
    go to the smaller id. Vectors that are null or hold nulls take no part, and
    vectors are compared with those of the same length only. Equal vectors are
    scored once: only their k + 1 smallest ids can be in a result. Of rows that share
    an id, the one with the smallest vector, compared from its first component on,
    stands for all. A task holds at most about ``chunk_queries`` queries and
    ``block_vectors`` vectors.
    """
    size = F.size("vector").alias("size")
    # A filter before the aggregate would compute derived vectors again for each of its conditions.
    whole = F.expr("CASE WHEN size(vector) > 0 AND NOT exists(vector, x -> x IS NULL) THEN vector END")
    vectors = (
        vectors.where("vec_id IS NOT NULL").groupBy("vec_id").agg(F.min(whole).alias("vector")).where("vector IS NOT NULL")
    ).checkpoint()
    copies = Window.partitionBy("vector").orderBy("vec_id")
    distinct = (
        vectors.select("vec_id", "vector").withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
        .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    ).checkpoint()
    queries = vectors.where(is_query)
    blocks, chunks = -(-distinct.count() // block_vectors) or 1, -(-queries.count() // chunk_queries) or 1
    candidates = distinct.select(
        size, F.pmod(F.xxhash64("vector"), F.lit(blocks)).alias("block"), _numbers(chunks).alias("chunk"), "vector", "ids")
    queries = queries.select(
        size, _numbers(blocks).alias("block"), F.pmod(F.xxhash64("vec_id"), F.lit(chunks)).alias("chunk"),
        F.col("vec_id").alias("query_id"), "vector")
    cell = ("size", "chunk", "block")
    found = queries.groupBy(*cell).cogroup(candidates.groupBy(*cell)).applyInArrow(
        _search_block(k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_components(embedding: str = "embedding", scale: int = 256) -> Column:
    """An embedding's components times ``scale``, rounded down; null if the
    embedding is null or has a null or non-finite component."""
    scaled = F.transform(embedding, lambda x: x.cast("double") * scale)
    finite = F.forall(scaled, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(scaled, lambda x: F.floor(x)))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = load_table(spark, folder, "embeddings").select("vec_id", whole_components().alias("vector"))
    return exact_top_k(vectors, "vec_id % 50 = 0")
