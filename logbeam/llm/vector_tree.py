"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a bounded sample of the vectors; every vector then
belongs to the leaf that it reaches by the nearest centre at each level.  A
query opens nodes through a priority queue, the most promising first, and so
meets the leaves in its own order.  How many it visits is calibrated: some
queries are answered exactly over all rows, and visits widen until the leaves
hold the wanted part of those answers.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logbeam.llm.top_k import best_of_tiles, exact_top_k, is_finite_vector, merge_lists
from logbeam.sources.workspace import stored_table

SAMPLE_ROWS, CALIBRATION_QUERIES = 20_000, 200
BRANCHES, LEAF_SAMPLE = 8, 300
WANTED_RECALL = 0.96
GROUP_ROWS, QUERY_PART_ROWS = 32_768, 4096


def _rows(vectors) -> np.ndarray:
    """Vectors as rows of a matrix; shorter ones end in zeros."""
    width = max((len(v) for v in vectors), default=0)
    return np.array([np.pad(np.asarray(v, float), (0, width - len(v))) for v in vectors]).reshape(len(vectors), width)


class VectorTree:
    """``centres`` of all nodes and each one's ``children``; a node without children is a leaf."""

    def __init__(self, sample: np.ndarray, branches: int = BRANCHES, leaf_rows: int = LEAF_SAMPLE, seed: int = 5):
        self.centres, self.children = [sample.mean(axis=0) if len(sample) else np.zeros(sample.shape[1])], [[]]
        random, waiting = np.random.default_rng(seed), [(0, sample)]
        while waiting:
            node, rows = waiting.pop()
            if len(rows) <= leaf_rows:
                continue
            centres, nearest = self._cluster(rows, branches, random)
            used = np.unique(nearest)
            if len(used) < 2:
                continue  # nothing but copies
            for cluster in used:
                self.children[node].append(len(self.centres))
                waiting.append((len(self.centres), rows[nearest == cluster]))
                self.centres.append(centres[cluster])
                self.children.append([])
        self.centres = np.array(self.centres)

    @staticmethod
    def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
        return ((centres**2).sum(axis=1) - 2 * rows @ centres.T).argmin(axis=1)

    def _cluster(self, rows: np.ndarray, k: int, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
        centres = np.unique(rows[random.choice(len(rows), min(k, len(rows)), replace=False)], axis=0)
        for _ in range(12):
            nearest = self._nearest(rows, centres)
            for c in np.unique(nearest):
                centres[c] = rows[nearest == c].mean(axis=0)
        return centres, self._nearest(rows, centres)

    def fit_width(self, rows: np.ndarray) -> np.ndarray:
        """Cut or pad vectors to the tree's width, for choosing nodes only."""
        width = self.centres.shape[1]
        return np.pad(rows[:, :width], ((0, 0), (0, max(0, width - rows.shape[1]))))

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each row."""
        rows, at = self.fit_width(rows), np.zeros(len(rows), int)
        waiting = [0]
        while waiting:
            node = waiting.pop()
            if self.children[node] and len(here := np.flatnonzero(at == node)):
                below = np.array(self.children[node])
                at[here] = below[self._nearest(rows[here], self.centres[below])]
                waiting += self.children[node]
        return at

    def visits(self, promise: np.ndarray) -> Iterator[int]:
        """Leaves in best-bin-first order; ``promise`` has the query's inner product with every centre."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if not self.children[node]:
                yield node
            for child in self.children[node]:
                heapq.heappush(queue, (-promise[child], child))


def calibrated_visits(tree: VectorTree, queries: np.ndarray, answers: list[np.ndarray], recall: float) -> int:
    """The fewest leaves to visit so that ``recall`` of the answers, given by leaf, are among them."""
    wanted = sum(map(len, answers))
    found_at = np.zeros(len(tree.children) + 1)
    for promise, leaves in zip(tree.fit_width(queries) @ tree.centres.T, answers):
        place = {leaf: i for i, leaf in enumerate(tree.visits(promise))}
        np.add.at(found_at, [place[leaf] for leaf in leaves], 1)
    visits = 1
    while found_at[:visits].sum() < recall * wanted:
        visits += 1
    return visits


def leaf_groups(sizes: dict[int, int], rows: int) -> tuple[dict[int, tuple[int, int]], int]:
    """Share leaves out to groups of about ``rows`` rows: each leaf's first group and how many it fills; all groups.

    Neighbouring leaves share a group, so a query's leaves lie in few groups.
    """
    groups, total, room = {}, 0, 0
    for leaf, size in sorted(sizes.items()):
        if total and size <= room:
            groups[leaf], room = (total - 1, 1), room - size
        else:
            parts = max(1, math.ceil(size / rows))
            groups[leaf], total, room = (total, parts), total + parts, rows - size
    return groups, total


def nearest_neighbours(spark: SparkSession, embeddings: DataFrame, is_query: Column, k: int = 20,
                       recall: float = WANTED_RECALL, group_rows: int = GROUP_ROWS) -> DataFrame:
    """About the ``k`` rows with the largest inner product for every row where ``is_query`` holds.

    ``embeddings`` has ``vec_id`` and ``embedding``.  Null or empty arrays, zero
    vectors and those with a null or non-finite component neither ask nor
    answer.  Returns ``query_id``, ``rank`` (from 1, equal scores by ``vec_id``),
    ``vec_id`` and ``score``, computed in double precision on the vectors
    themselves.  Every row is indexed; ``recall`` is the part of the true
    neighbours to find, measured on a sample of the queries over all rows.
    """
    usable = embeddings.filter(is_finite_vector("embedding") & F.exists("embedding", lambda x: x != 0)).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("asks"))
    n, asking = usable.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    pick = lambda most, of: F.pmod(F.xxhash64("vec_id", F.lit(3)), F.lit(1_000_000)) < 1e6 * most / max(of, 1)
    tree = VectorTree(_rows(usable.filter(pick(SAMPLE_ROWS, n)).select("vector").toPandas()["vector"]))
    shared = spark.sparkContext.broadcast(tree)

    @F.pandas_udf("int")
    def leaf_of(vectors: pd.Series) -> pd.Series:
        return pd.Series(shared.value.leaves(_rows(vectors)), dtype="int32")

    indexed = stored_table(spark, "vectors-by-leaf", usable.withColumn("leaf", leaf_of("vector")))

    tested = F.col("asks") & pick(CALIBRATION_QUERIES, asking)
    answers = exact_top_k(indexed, tested, k).join(indexed.select("vec_id", "leaf"), "vec_id")
    answers = answers.groupBy("query_id").agg(F.collect_list("leaf").alias("leaves"))
    known = answers.join(indexed.select(F.col("vec_id").alias("query_id"), "vector"), "query_id").toPandas()
    visits = calibrated_visits(tree, _rows(known["vector"]), list(known["leaves"]), recall) if len(known) else 1

    @F.pandas_udf("array<int>")
    def leaves_to_visit(vectors: pd.Series) -> pd.Series:
        from itertools import islice

        own = shared.value
        return pd.Series([list(islice(own.visits(p), visits)) for p in own.fit_width(_rows(vectors)) @ own.centres.T])

    # Small leaves are searched together, large ones in parts, and many queries in blocks.
    sizes = {r["leaf"]: r["n"] for r in indexed.groupBy("leaf").agg(F.count(F.lit(1)).alias("n")).collect()}
    groups, total = leaf_groups(sizes or {0: 0}, group_rows)
    of_leaf = lambda i: F.create_map(*[F.lit(x) for leaf, group in groups.items() for x in (leaf, group[i])])
    first, parts = of_leaf(0), of_leaf(1)
    blocks = max(1, math.ceil(asking / QUERY_PART_ROWS))
    visited = F.transform(F.filter("leaves", lambda leaf: F.map_contains_key(first, leaf)),
                          lambda leaf: F.sequence(first[leaf], first[leaf] + parts[leaf] - 1))
    queries = (
        indexed.filter("asks")
        .select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), leaves_to_visit("vector").alias("leaves"))
        .select("*", F.explode(F.array_distinct(F.flatten(visited))).alias("group"),
                F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int").alias("block"))
    )
    part = F.pmod(F.xxhash64("vec_id"), parts[F.col("leaf")]).cast("int")
    candidates = indexed.select(
        "vec_id", "vector", "leaf", (first[F.col("leaf")] + part).alias("group"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    return merge_lists(best_of_tiles(queries, candidates, ["group", "block"], k, by_leaf=True), total, k)
