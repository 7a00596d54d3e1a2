"""Exact top-k search by inner product with two cover trees.

Queries and data are cut into blocks. For each pair of blocks a task indexes
both sides in trees of covering balls and walks them together. A pair of nodes
is skipped when even the best inner product that their radii allow is below the
worst k-th score of the node's queries.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Vectors per block on either side; a task holds one block of each.
DATA_BLOCK, QUERY_BLOCK = 20_000, 5_000
LEAF = 512
# Doubles hold whole numbers exactly up to here.
EXACT = float(1 << 53)


class Node(NamedTuple):
    """A ball around `centre` that covers the vectors `rows`; leaves have no children."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    length: float
    children: list[Node]


def cover_tree(vectors: np.ndarray, rows: np.ndarray) -> Node:
    """Split a ball into balls of half its radius, as long as these gather vectors.

    Where vectors lie so far apart that small balls hold next to nothing, as they do in many dimensions, the node
    stays a leaf and its vectors are compared in bulk.
    """
    centre = vectors[rows[0]]
    distance = np.sqrt(((vectors[rows] - centre) ** 2).sum(1))
    radius, children = float(distance.max()), []
    if len(rows) > LEAF and radius > 0:
        open_rows, groups = rows, []
        while len(open_rows):
            near = ((vectors[open_rows] - vectors[open_rows[0]]) ** 2).sum(1) <= (radius / 2) ** 2
            groups.append(open_rows[near])
            open_rows = open_rows[~near]
            if len(groups) > 8 and sum(map(len, groups)) < len(groups) * LEAF // 8:
                groups = []
                break
        children = [cover_tree(vectors, g) for g in groups]
    return Node(rows, centre, radius, float(np.sqrt((centre**2).sum())), children)


class Search:
    """Best k of each query so far; ties go to the smaller id."""

    def __init__(self, query_ids, queries, ids, vectors, k):
        self.query_ids, self.queries, self.ids, self.vectors, self.k = query_ids, queries, ids, vectors, k
        self.best = [(np.zeros(0, vectors.dtype), np.zeros(0, np.int64))] * len(queries)
        self.worst = np.full(len(queries), -np.inf)

    def compare(self, q: Node, d: Node) -> None:
        """Score all vectors of two leaves."""
        ids = self.ids[d.rows]
        for row, scores in zip(q.rows.tolist(), self.queries[q.rows] @ self.vectors[d.rows].T):
            fit = np.flatnonzero((scores >= self.worst[row]) & (ids != self.query_ids[row]))
            if len(fit) > self.k:
                fit = fit[scores[fit] >= np.partition(scores[fit], -self.k)[-self.k]]
            if len(fit):
                old_scores, old_ids = self.best[row]
                s, i = np.concatenate([old_scores, scores[fit]]), np.concatenate([old_ids, ids[fit]])
                order = np.lexsort((i, -s))[: self.k]
                self.best[row] = s[order], i[order]
                if len(order) == self.k:
                    self.worst[row] = s[order[-1]]

    def walk(self, q: Node, d: Node) -> None:
        bound = float(q.centre @ d.centre) + q.length * d.radius + d.length * q.radius + q.radius * d.radius
        if bound * (1 + 1e-9 * np.sign(bound)) + 1e-6 < self.worst[q.rows].min():
            return
        if not q.children and not d.children:
            self.compare(q, d)
        elif q.children and (not d.children or q.radius > d.radius):
            for child in q.children:
                self.walk(child, d)
        else:
            for child in sorted(d.children, key=lambda c: -float(q.centre @ c.centre)):
                self.walk(q, child)


def _vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    lists = table["vector"].combine_chunks()
    return table["id"].to_numpy(), lists.flatten().to_numpy().reshape(len(lists), -1) if len(lists) and len(lists[0]) else np.zeros((len(lists), 0))


def _search_blocks(queries: pa.Table, data: pa.Table, k: int) -> pa.Table:
    found = []
    if queries.num_rows and data.num_rows:
        (query_ids, q), (ids, d) = _vectors(queries), _vectors(data)
        if max(np.abs(q).max(initial=0) * np.abs(d).max(initial=0) * q.shape[1], 1) < EXACT:
            q, d = q.astype(float), d.astype(float)
        search = Search(query_ids, q, ids, d, k)
        trees = [cover_tree(x.astype(float), np.arange(len(x))) for x in (q, d)]
        search.walk(*trees)
        found = [(query, i, s) for query, (scores, best) in zip(query_ids.tolist(), search.best) for i, s in zip(best.tolist(), scores.tolist())]
    columns = list(zip(*found)) or [[], [], []]
    return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()), "score": pa.array([int(s) for s in columns[2]], pa.int64())})


def whole_vector(vector: Column, scale: int) -> Column:
    """Components as floor(scale * x); null if the vector or a component is null or not finite."""
    inf = F.lit(float("inf"))
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < inf))
    return F.when(fine, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def top_k(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The k largest inner products of each query with all other vectors: query_id, rank (from 1), vec_id, score.

    `vectors` has vec_id and `vector`, an array of whole numbers; `is_query` picks the queries among its rows. Ties
    go to the smaller vec_id. Rows with a null id or vector take no part, and vectors are only compared with vectors
    of their length. Every query meets every vector, in blocks; queries with no other vector give no row.
    """
    rows = vectors.select(F.col("vec_id").alias("id"), "vector", F.size("vector").alias("size"), is_query.alias("query")).where("id is not null and vector is not null")
    n, n_queries = rows.agg(F.count("*"), F.count_if("query")).first()
    data_blocks, query_blocks = -(-n // DATA_BLOCK) or 1, -(-n_queries // QUERY_BLOCK) or 1

    def block(blocks: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(blocks))

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint")))

    queries = rows.where("query").select("id", "vector", "size", block(query_blocks).alias("q"), every(data_blocks).alias("d"))
    data = rows.select("id", "vector", "size", block(data_blocks).alias("d"), every(query_blocks).alias("q"))
    key = ["size", "q", "d"]
    found = queries.groupBy(key).cogroup(data.groupBy(key)).applyInArrow(lambda q, d: _search_blocks(q, d, k), "query_id bigint, vec_id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

