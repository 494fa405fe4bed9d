"""Exact search for the highest inner products by the threshold algorithm."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topiclinks.llm.storage import stored

CANDIDATES, QUERIES = 8192, 8192
# Queries that are scored together, and the most tasks that share the pairs of blocks.
TOGETHER, TASKS = 512, 4096


def best_matches(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the queries, ids and scores of the ``k`` highest inner products with each query, the smaller id first among equals.

    Each dimension lists the rows by value. The lists are read from both ends, some entries at a time, and every row met is scored in full,
    for many queries at once. The values last read bound the score of all rows still unseen, so a query is done when its kth score is above its bound.
    """
    n, order = len(ids), np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    # One more dimension makes scores unique: the products count n times, and the smaller id adds more, but less than n.
    highest = np.abs(vectors.astype(float)).max(axis=0) @ np.abs(queries.astype(float)).max(axis=0)
    exact = np.float64 if (highest + 1) * n < 2**53 else object
    vectors = np.column_stack([vectors.astype(exact) * n, np.arange(n)[::-1].astype(exact)])
    queries = np.column_stack([queries.astype(exact), np.ones(len(queries), exact)])
    lists = np.argsort(vectors, axis=0, kind="stable")
    place = np.empty_like(lists)
    np.put_along_axis(place, lists, np.arange(n)[:, None], axis=0)
    depth = np.minimum(place, n - 1 - place).min(axis=1)
    met = np.argsort(depth, kind="stable")

    found = []
    for first in range(0, len(queries), TOGETHER):
        due = np.arange(first, min(first + TOGETHER, len(queries)))
        best, start, read = np.full((len(due), k), -np.inf, exact), 0, 32
        while len(due):
            stop = np.searchsorted(depth[met], read)
            rows = met[start:stop]
            scores = queries[due] @ vectors[rows].T
            same = np.flatnonzero(np.isin(ids[rows], own[due]))
            scores[:, same] = np.where(own[due][:, None] == ids[rows[same]], -np.inf, scores[:, same])
            best = np.partition(np.concatenate([best, scores], axis=1), -k, axis=1)[:, -k:]
            done = np.full(len(due), stop == n)
            if stop < n:
                low, high = (vectors[lists[i], np.arange(vectors.shape[1])] for i in (read, n - 1 - read))
                done = best.min(axis=1) > np.maximum(queries[due] * low, queries[due] * high).sum(axis=1)
            at, column = np.nonzero(done[:, None] & (best > -np.inf))
            score = best[at, column].astype(np.int64 if exact is np.float64 else object)
            found.append((due[at], ids[n - 1 - (score % n).astype(np.int64)], (score // n).astype(np.int64)))
            due, best, start, read = due[~done], best[~done], stop, read * 4
    return tuple(np.concatenate(part) for part in zip(*found))


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` highest inner products for each query.

    Both tables have ``vec_id`` and ``vector`` (integers). A query is compared with all vectors of its length but those of its own id; equal scores go to
    the smaller id. Fewer vectors give fewer rows. Rows with null ids or vectors, or nulls inside, take no part; repeated rows count once.

    Vectors and queries are dealt into blocks of bounded size; each pair of blocks is searched in one go, and yields ``k`` rows for each query.
    """
    def blocks(table: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
        whole = stored(table.where("vec_id is not null and vector is not null and forall(vector, x -> x is not null)")
                       .select("vec_id", "vector").dropDuplicates(), name)
        n = -(-whole.count() // size) or 1
        block = F.pmod(F.xxhash64("vec_id"), F.lit(n))
        return whole.groupBy(F.size("vector").alias(f"{name}_length"), block.alias(name)).agg(
            F.collect_list("vec_id").alias(f"{name}_ids"), F.flatten(F.collect_list("vector")).alias(f"{name}_values")), n

    rows, n_rows = blocks(vectors, CANDIDATES, "vectors")
    asked, n = blocks(queries, QUERIES, "queries")
    met = rows.withColumn("with", F.explode(F.sequence(F.lit(0), F.lit(n - 1)))).join(
        asked, (F.col("with") == F.col("queries")) & (F.col("vectors_length") == F.col("queries_length")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, values, query_ids, query_values = (batch.column(c)[row].values.to_numpy() for c in (
                    "vectors_ids", "vectors_values", "queries_ids", "queries_values"))
                at, found, scores = best_matches(values.reshape(len(ids), -1), ids, query_values.reshape(len(query_ids), -1), query_ids, k)
                yield pa.RecordBatch.from_arrays([pa.array(query_ids[at]), pa.array(found), pa.array(scores)], names=["query_id", "vec_id", "score"])

    # The work of a pair of blocks is much larger than its bytes, by which Spark would merge tasks.
    dealt = met.select("vectors_ids", "vectors_values", "queries_ids", "queries_values").repartition(min(n_rows * n, TASKS))
    best = dealt.mapInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
