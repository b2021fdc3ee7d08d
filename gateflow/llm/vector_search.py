"""Nearest neighbours with vantage-point trees, one per shard of the vectors.

A tree's inner node holds a vantage point and a radius that halves its vectors into near
and far ones. A search enters the side that the query lies on; the triangle inequality
tells whether the other side can hold anything nearer than what has been found. ``slack``
relaxes that test: at 1 the search is exact, below 1 it skips sides that would only
rarely help.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gateflow.llm.working import stored

#: Vectors in a shard and queries searched for together; both bound a task's memory.
SHARD_VECTORS = 4096
BLOCK_QUERIES = 4096
#: Vectors in a leaf, and those compared with a block of queries at once.
LEAF_VECTORS = 64


class Leaf(NamedTuple):
    rows: np.ndarray


class Split(NamedTuple):
    point: np.ndarray
    radius: float
    near: Leaf | Split
    far: Leaf | Split


def distances(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Euclidean distances, queries by vectors, in double precision."""
    return np.sqrt(np.square(queries[:, None, :] - vectors[None, :, :]).sum(axis=2))


def build_tree(vectors: np.ndarray, rows: np.ndarray, random: np.random.Generator) -> Leaf | Split:
    """A tree over the given rows; rows that no radius can part share a leaf."""
    if len(rows) <= LEAF_VECTORS:
        return Leaf(rows)
    point = vectors[random.choice(rows)]
    away = distances(point[None], vectors[rows])[0]
    radius = float(np.median(away))
    near = away <= radius
    if near.all():
        near = away < radius
    if not near.any():
        return Leaf(rows)
    return Split(point, radius, build_tree(vectors, rows[near], random),
                 build_tree(vectors, rows[~near], random))


class Search:
    """The nearest vectors found so far for a block of queries, equal distances by id."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray,
                 ids: np.ndarray, count: int, slack: float):
        self.queries, self.query_ids, self.slack = queries, query_ids, slack
        self.vectors, self.ids = vectors, ids
        self.distance = np.full((len(queries), count), np.inf)
        self.found = np.full((len(queries), count), np.iinfo(np.int64).max)

    def visit(self, node: Leaf | Split, active: np.ndarray) -> None:
        """Search a subtree for the active queries."""
        if not len(active):
            return
        if isinstance(node, Leaf):
            # equal vectors share a leaf, however many they are
            for begin in range(0, len(node.rows), LEAF_VECTORS):
                self.compare(node.rows[begin:begin + LEAF_VECTORS], active)
            return
        away = distances(self.queries[active], node.point[None])[:, 0]
        inside = away <= node.radius
        self.visit(node.near, active[inside])
        self.visit(node.far, active[~inside])
        reach = np.abs(away - node.radius) <= self.slack * self.distance[active, -1]
        self.visit(node.far, active[inside & reach])
        self.visit(node.near, active[~inside & reach])

    def compare(self, rows: np.ndarray, active: np.ndarray) -> None:
        away = distances(self.queries[active], self.vectors[rows])
        ids = np.broadcast_to(self.ids[rows], away.shape)
        away[ids == self.query_ids[active, None]] = np.inf
        away = np.concatenate([self.distance[active], away], axis=1)
        ids = np.concatenate([self.found[active], ids], axis=1)
        best = np.lexsort((ids, away), axis=1)[:, :self.distance.shape[1]]
        self.distance[active] = np.take_along_axis(away, best, axis=1)
        self.found[active] = np.take_along_axis(ids, best, axis=1)


def usable(vector: Column) -> Column:
    """Whether a vector is not null, not all zero, and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest_vectors(vectors: DataFrame, is_query: Column, count: int = 10, slack: float = 0.7,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each query row its ``count`` nearest other rows, or all if there are fewer.

    Columns: ``query_id``, ``rank`` (from 1), the id column and ``score``, the Euclidean
    distance in double precision. Equal distances go to the smaller id. Rows whose vector
    is null, zero or not finite throughout take no part; vectors are compared with those
    of their own length only. Ids must be integers and should be unique: a row is never
    its own neighbour, nor is another row with its id.

    Every shard's tree serves one block of queries per task, so memory stays bounded.
    """
    rows = stored(vectors.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), is_query.alias("asks"),
        F.col(vector_col).cast("array<double>").alias("vector")), "vectors")
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    shards = -(-total // SHARD_VECTORS) or 1
    blocks = -(-asking // BLOCK_QUERIES) or 1
    width = F.size("vector").alias("width")

    def one_of(parts: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")

    def each_of(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    held = rows.select("id", "vector", width, one_of(shards).alias("shard"),
                       each_of(blocks).alias("block"))
    asked = rows.where("asks").select("id", "vector", width, each_of(shards).alias("shard"),
                                      one_of(blocks).alias("block"))

    def search(candidates: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if candidates.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        candidates = candidates.sort_values("id")
        points = np.stack(candidates["vector"].to_numpy())
        task = Search(np.stack(queries["vector"].to_numpy()), queries["id"].to_numpy(),
                      points, candidates["id"].to_numpy(), count, slack)
        tree = build_tree(points, np.arange(len(points)), np.random.default_rng(0))
        task.visit(tree, np.arange(len(queries)))
        query, place = np.nonzero(np.isfinite(task.distance))
        return pd.DataFrame({"query_id": task.query_ids[query], "id": task.found[query, place],
                             "score": task.distance[query, place]})

    keys = "width", "shard", "block"
    found = held.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(
        search, "query_id long, id long, score double")
    nearest = Window.partitionBy("query_id").orderBy("score", "id")
    return (
        found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= count)
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
    )
