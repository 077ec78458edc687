"""Approximate nearest neighbours by stable projections and a kd-tree.

Vectors are projected to a few dimensions with independent normal weights, so a
projected squared distance, divided by the true one, follows a chi-square
distribution.  A kd-tree over the projected points yields candidates from the
nearest outwards; each is verified on the original vectors.  The search of a
query ends once a closer neighbour among the rest is unlikely by that
distribution.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from shoplake.llm.scratch import written
from shoplake.sources import read_table

#: Projected dimensions, points in a leaf of the tree, vectors in a tree, queries searched together.
PROJECTED, LEAF, BLOCK, QUERIES = 12, 64, 8192, 1024
#: Projected neighbours verified between two stopping tests.
STEP = 128


def chi_square_limit(dimensions: int, missed: float) -> float:
    """The value that a chi-square variable of an even number of dimensions exceeds with chance ``missed``."""
    low, high = 0.0, 1000.0
    for _ in range(80):
        x = (low + high) / 2
        term = total = 1.0
        for i in range(1, dimensions // 2):
            term *= x / 2 / i
            total += term
        low, high = (x, high) if np.exp(-x / 2) * total > missed else (low, x)
    return high


def leaves(points: np.ndarray, size: int = LEAF) -> list[np.ndarray]:
    """Row numbers of each kd-tree leaf; every split halves the rows along their widest dimension."""
    todo, done = [np.arange(len(points))], []
    while todo:
        rows = todo.pop()
        if len(rows) <= size:
            done.append(rows)
            continue
        own = points[rows]
        order = np.argpartition(own[:, np.argmax(own.max(0) - own.min(0))], len(rows) // 2)
        todo += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
    return done


class Tree:
    """Vectors of one block in the leaves of a kd-tree over their projections."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.projection = np.random.default_rng(11).standard_normal((vectors.shape[1], PROJECTED))
        self.low = low = vectors @ self.projection
        self.leaves = leaves(low)
        self.ids, self.vectors = ids, vectors
        self.least = np.array([low[rows].min(0) for rows in self.leaves])
        self.most = np.array([low[rows].max(0) for rows in self.leaves])
        self.longest = np.sqrt(np.einsum("ij,ij->i", vectors, vectors).max())

    def nearest(self, own_id: int, query: np.ndarray, k: int, limit: float) -> tuple[np.ndarray, np.ndarray, int]:
        """(ids, distances, vectors verified) of the k nearest found, ties to smaller ids."""
        point = query @ self.projection
        away = np.maximum(np.maximum(self.least - point, point - self.most), 0)
        boxes = np.einsum("ij,ij->i", away, away)
        order = np.argsort(boxes, kind="stable")
        boxes = np.append(boxes[order], np.inf)
        ids, found, seen, opened = np.empty(0, np.int64), np.empty(0), 0, 0
        waiting, gaps = np.empty(0, np.int64), np.empty(0)
        # Equal vectors may be projected this far apart, since products of matrices round differently.
        rounding = 4 * len(query) * np.finfo(float).eps * np.linalg.norm(self.projection) * max(self.longest, np.linalg.norm(query))
        last = 0.0
        while opened < len(order) or len(waiting):
            # Open leaves until the next projected neighbours are known to be the nearest.
            to = min(len(order), 2 * opened + 4)
            rows = np.concatenate([waiting[:0], *(self.leaves[i] for i in order[opened:to])])
            rows, opened = rows[self.ids[rows] != own_id], to
            gap = self.low[rows] - point
            waiting, gaps = np.append(waiting, rows), np.append(gaps, np.einsum("ij,ij->i", gap, gap))
            near = np.argsort(gaps, kind="stable")
            waiting, gaps = waiting[near], gaps[near]
            ready, at = int(np.searchsorted(gaps, boxes[opened], "right")), 0
            while at < ready:
                # Never between copies of one vector: the smaller ids may be among the rest.
                if len(found) == k and np.sqrt(gaps[at]) > max(np.sqrt(limit) * found[-1], last) + rounding:
                    return ids, found, seen
                rows = waiting[at:min(at + STEP, ready)]
                at += len(rows)
                last = np.sqrt(gaps[at - 1])
                seen += len(rows)
                gap = self.vectors[rows] - query
                ids = np.append(ids, self.ids[rows])
                found = np.append(found, np.sqrt(np.einsum("ij,ij->i", gap, gap)))
                best = np.lexsort((ids, found))[:k]
                ids, found = ids[best], found[best]
            waiting, gaps = waiting[ready:], gaps[ready:]
        return ids, found, seen


def nearest_neighbours(queries: DataFrame, vectors: DataFrame, k: int = 10, missed: float = 0.1) -> DataFrame:
    """The k nearest vectors found for each query, by Euclidean distance in double precision.

    Both inputs have (vec_id, embedding).  Returns query_id, rank from 1,
    vec_id and score; a row is no neighbour of its own id, and equal distances
    go to the smaller vec_id.  ``missed`` bounds the chance, by the stopping
    test, that a true neighbour is passed over.  Vectors that are null, zero or
    hold null or non-finite components take no part, nor do those of another
    length than the query's.  Each vector is indexed in a tree of about BLOCK
    vectors, each tree meets the queries in groups of QUERIES, and only k rows
    per query leave it.  Equal vectors are spread over all trees.
    """
    limit = chi_square_limit(PROJECTED, missed)
    valid = (F.col("embedding").isNotNull() & (F.size("embedding") > 0)
             & F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
             & F.exists("embedding", lambda x: x != 0))
    clean = [df.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"),
                       F.size("embedding").alias("width")).where(valid) for df in (queries, vectors)]
    blocks = max(1, -(-vectors.count() // BLOCK))
    groups = max(1, -(-queries.count() // QUERIES))
    asked = (clean[0].withColumn("group", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(groups)).cast("int"))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    offered = (clean[1].withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(2)), F.lit(blocks)).cast("int"))
               .withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))))

    def search(_, asked: pd.DataFrame, offered: pd.DataFrame) -> pd.DataFrame:
        out: list[pd.DataFrame] = []
        if len(asked) and len(offered):
            tree = Tree(offered.vec_id.to_numpy(), np.stack(offered.embedding.to_numpy()))
            for own_id, query in zip(asked.vec_id, asked.embedding):
                ids, found, seen = tree.nearest(own_id, query, k, limit)
                out.append(pd.DataFrame({"query_id": own_id, "vec_id": ids, "score": found, "verified": seen}))
        return pd.concat(out) if out else pd.DataFrame({c: [] for c in ("query_id", "vec_id", "score", "verified")})

    keys = ("width", "group", "block")
    near = asked.groupBy(*keys).cogroup(offered.groupBy(*keys)).applyInPandas(
        search, "query_id long, vec_id long, score double, verified long")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, base_dir: str, every: int = 100) -> DataFrame:
    """The 10 nearest embeddings of each one whose vec_id is divisible by ``every``."""
    vectors = read_table(spark, base_dir, "embeddings")
    return nearest_neighbours(vectors.where(F.col("vec_id") % every == 0), vectors)
