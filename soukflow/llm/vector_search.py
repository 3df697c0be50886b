"""Exact top-k search by inner product with MaxScore over a vector's components.

Components are the terms of a query.  In each shard a component's largest and
smallest values bound what it can add to a score.  The components with the
widest bounds are essential: their postings are traversed for every vector.
The others are probed in groups, only for vectors whose score so far and the
bounds of what is left can still reach the k-th best.  The shards' best are
merged per query.  Queries reach the shards in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 1024
QUERIES_AT_ONCE = 4096
_GROUP = 8
_FOUND = "query_id long, vec_id long, score long"


def scaled(vectors: list[list[float]], width: int = 0) -> np.ndarray:
    """``floor(SCALE * x)`` of each component, one column per vector; short vectors end in zeros."""
    rows = np.zeros((len(vectors), max([width, *map(len, vectors)])))
    for row, vector in zip(rows, vectors, strict=True):
        row[: len(vector)] = vector
    return np.floor(SCALE * rows).astype(np.int64).T.copy()


def best_in_shard(
    query: np.ndarray, postings: np.ndarray, low: np.ndarray, high: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """``(columns, scores)`` of ``postings`` that can be among the k best, all ties with the k-th included."""
    most, least = np.maximum(query * low, query * high), np.minimum(query * low, query * high)
    order = np.argsort(least - most, kind="stable")
    left = np.r_[np.cumsum(most[order][::-1])[::-1], 0]
    at = np.arange(postings.shape[1])
    scores = query[order[:_GROUP]] @ postings[order[:_GROUP]]
    if len(at) > k:
        # the full scores of the k most promising vectors give the first threshold
        first = np.argpartition(-scores, k - 1)[:k]
        threshold = (query @ postings[:, first]).min()
        for start in range(_GROUP, len(query), _GROUP):
            competitive = scores + left[start] >= threshold
            at, scores = at[competitive], scores[competitive]
            terms = order[start : start + _GROUP]
            scores = scores + query[terms] @ postings[np.ix_(terms, at)]
        if len(at) > k:
            competitive = scores >= np.partition(scores, -k)[-k]
            at, scores = at[competitive], scores[competitive]
        return at, scores
    return at, query @ postings


def nearest(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's k best other vectors, ties to the smaller id.

    ``vectors`` has ``vec_id`` and ``embedding``; queries are those of its rows
    that fit ``is_query``.  Vectors that are null or hold a null or non-finite
    component take no part, nor do rows without ``vec_id``.  A shorter vector
    counts as if it ended in zeros.  Of queries that repeat an id one is used.
    """
    embedding = F.col("embedding").cast("array<double>")
    is_finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select(F.col("vec_id").cast("long"), embedding.alias("embedding")).filter(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & is_finite
    )
    queries = usable.filter(is_query).dropDuplicates(["vec_id"])
    blocks = -(-queries.count() // QUERIES_AT_ONCE)

    def search(shared):
        def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            query_ids, wanted = shared.value
            for batch in batches:
                ids = batch.column("vec_id").to_numpy()
                postings = scaled(batch.column("embedding").to_pylist(), len(wanted))
                queries = np.pad(wanted, ((0, len(postings) - len(wanted)), (0, 0))).T
                low, high, found = postings.min(axis=1), postings.max(axis=1), []
                for query_id, query in zip(query_ids, queries, strict=True):
                    at, scores = best_in_shard(query, postings, low, high, k + int((ids == query_id).sum()))
                    at, scores = at[ids[at] != query_id], scores[ids[at] != query_id]
                    top = np.lexsort((ids[at], -scores))[:k]
                    found.append((np.full(len(top), query_id), ids[at[top]], scores[top]))
                columns = [pa.array(np.concatenate(column)) for column in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])

        return per_batch

    def block_result(block: int) -> DataFrame:
        rows = queries.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).collect()
        shared = vectors.sparkSession.sparkContext.broadcast(
            ([row.vec_id for row in rows], scaled([row.embedding for row in rows]))
        )
        return usable.mapInArrow(search(shared), _FOUND) if rows else usable.sparkSession.createDataFrame([], _FOUND)

    empty = vectors.sparkSession.createDataFrame([], _FOUND)
    found = reduce(DataFrame.union, map(block_result, range(blocks)), empty)
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
