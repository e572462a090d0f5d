"""Exact search: every query against all vectors, by tiled matrix products.

Queries and vectors are dealt into blocks of bounded size.  Each pair of blocks
is a tile: one matrix product, of which every query keeps its best candidates.
The lists of a query then merge in a tree, some of them at a time.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VECTOR_ROWS, QUERY_ROWS = 32_768, 4096
#: Lists that merge at a time.
FAN_IN = 16


def is_finite_vector(vector: str | Column) -> Column:
    """True for arrays without any component that is null, NaN or infinite, so also for empty ones."""
    finite = lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)) & ~F.isnan(x)
    return F.coalesce(F.forall(vector, finite), F.lit(False))


def in_whole_steps(vector: str | Column, steps: int) -> Column:
    """Each component times ``steps``, rounded down, as a double; held within 1e150, so that products stay finite."""
    scaled = lambda x: F.greatest(F.lit(-1e150), F.least(F.lit(1e150), x.cast("double") * steps))
    # From 2**53 on every double is whole, and from 2**63 on floor() would not fit its result.
    return F.transform(vector, lambda x: F.when(F.abs(scaled(x)) < 2.0**53, F.floor(scaled(x)).cast("double")).otherwise(scaled(x)))


def as_long(score: str) -> Column:
    """A whole double as a 64-bit number; one that doesn't fit becomes the nearest that does."""
    c = F.col(score)
    return (F.when(c >= 2.0**63, F.lit(2**63 - 1)).when(c <= -(2.0**63), F.lit(-(2**63)))
            .otherwise(c.cast("long")))


def matrix(vectors: pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Lists of numbers as the rows of a matrix of doubles; shorter ones end in zeros."""
    vectors = pa.concat_arrays(vectors.chunks) if vectors.num_chunks else pa.array([], vectors.type)
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), max(width, int(lengths.max(initial=0)))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def membership(lists: pa.ChunkedArray, values: np.ndarray) -> np.ndarray:
    """Which of ``values`` each list of small whole numbers holds, one row per list."""
    lists = pa.concat_arrays(lists.chunks)
    held = lists.flatten().to_numpy()
    table = np.zeros((len(lists), max(held.max(initial=0), values.max(initial=0)) + 1), bool)
    table[np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()), held] = True
    return table[:, values]


def best_of_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                 k: int, allowed: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query its ``k`` largest inner products, equal ones by id, without its own row.

    ``ids`` ascend.  ``allowed`` may say which vectors each query compares.  Matrix products may round equal vectors differently, so all
    that come close to the k-th are computed again, each by itself.
    """
    scores = queries @ vectors.T
    if allowed is not None:
        scores[~allowed] = -np.inf
    own = np.searchsorted(ids, query_ids), np.searchsorted(ids, query_ids, "right")
    for row, first, end in zip(scores, *own):
        row[first:end] = -np.inf
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    kth = np.partition(scores, -k, axis=1)[:, -k] if k < len(ids) else np.full(len(scores), -np.inf)
    slack = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(vectors).max(initial=0)
    for i, row in enumerate(scores):
        near = np.flatnonzero((row >= kth[i] - slack[i]) & (row > -np.inf))
        exact = (vectors[near] * queries[i]).sum(axis=1)
        top = np.argsort(-exact, kind="stable")[:k]
        found.append((np.full(len(top), query_ids[i]), ids[near[top]], exact[top]))
    if not found:
        return np.array([], "i8"), np.array([], "i8"), np.array([])
    return tuple(map(np.concatenate, zip(*found)))


def best_of_tiles(queries: DataFrame, vectors: DataFrame, tile: list[str], k: int, by_leaf: bool = False) -> DataFrame:
    """Search each tile.

    ``queries`` holds ``query_id``, ``query`` and the columns that name the tile,
    ``vectors`` holds ``vec_id``, ``vector`` and those columns.  With ``by_leaf``
    a query compares only vectors whose ``leaf`` is in its list ``leaves``.
    """

    found = pa.schema({"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64(), "part": pa.int64()})

    def search(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return found.empty_table()
        q = matrix(left["query"])
        v = matrix(right["vector"], q.shape[1])
        q = np.pad(q, ((0, 0), (0, v.shape[1] - q.shape[1])))
        part, asking, ids = key[0].as_py(), left["query_id"].to_numpy(), right["vec_id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        ids, v = ids[order], v[order]
        leaf = right["leaf"].to_numpy()[order] if by_leaf else None
        parts = []
        for at in range(0, len(q), 512):
            allowed = membership(left["leaves"][at : at + 512], leaf) if by_leaf else None
            parts.append(best_of_tile(asking[at : at + 512], q[at : at + 512], ids, v, k, allowed))
        query_id, vec_id, score = map(np.concatenate, zip(*parts))
        return pa.table([query_id, vec_id, score, np.full(len(score), part)], schema=found)

    return queries.groupBy(*tile).cogroup(vectors.groupBy(*tile)).applyInArrow(
        search, "query_id long, vec_id long, score double, part long")


def merge_lists(lists: DataFrame, parts: int, k: int) -> DataFrame:
    """Merge each query's lists of ``parts`` parts, ``FAN_IN`` at a time; adds ``rank`` from 1."""
    best_first = (F.desc("score"), "vec_id")
    while parts > FAN_IN:
        parts = math.ceil(parts / FAN_IN)
        lists = lists.withColumn("part", F.floor(F.col("part") / FAN_IN))
        rank = F.row_number().over(Window.partitionBy("query_id", "part").orderBy(*best_first))
        lists = lists.withColumn("rank", rank).filter(F.col("rank") <= k).drop("rank")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*best_first))
    return lists.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def exact_top_k(vectors: DataFrame, is_query: Column, k: int, vector_rows: int = VECTOR_ROWS,
                query_rows: int = QUERY_ROWS) -> DataFrame:
    """The ``k`` rows with the largest inner product for every row where ``is_query`` holds.

    ``vectors`` has ``vec_id`` and ``vector``, an array of numbers that are all
    finite; a shorter array counts as ending in zeros.  A query isn't its own
    candidate.  Returns ``query_id``, ``rank`` (from 1, equal scores by
    ``vec_id``), ``vec_id`` and ``score``; fewer than ``k`` rows if there are no
    more candidates.  Sums of whole numbers below 2**53 are exact.
    """
    counts = vectors.agg(F.count(F.lit(1)).alias("all"), F.count_if(is_query).alias("queries")).first()
    shards, blocks = (max(1, math.ceil(n / most)) for n, most in zip(counts, (vector_rows, query_rows)))
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    queries = vectors.filter(is_query).select(
        F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), deal(blocks).alias("block"),
        every(shards).alias("shard"))
    candidates = vectors.select("vec_id", "vector", every(blocks).alias("block"), deal(shards).alias("shard"))
    return merge_lists(best_of_tiles(queries, candidates, ["shard", "block"], k), shards, k)
