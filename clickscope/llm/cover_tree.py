"""Exact top-k search by inner product with two cover trees.

Queries and data are both indexed by cover trees: a node is a point with the
radius that covers everything below it, and radii halve from level to level. A
pair of nodes bounds every inner product between their points, so a pair
that can't reach the worst k-th score of its queries is dropped whole.

Queries go through in blocks of fixed size, each block against all data where the
data lie; only k results for each query and task are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickscope.llm.staging import stage

LEAF = 128
#: Score of a place that no candidate has taken yet.
NEVER = -(1 << 62)
#: Data points indexed together in a task, and queries sent out together.
DATA_BLOCK, QUERY_BLOCK = 8192, 4096


@dataclass
class Node:
    """A point of the tree: ``centre`` covers ``rows`` (places in the indexed matrix) within ``radius``."""

    centre: np.ndarray
    radius: float
    norm: float
    rows: np.ndarray
    children: list[Node] = field(default_factory=list)


def build(points: np.ndarray, rows: np.ndarray | None = None, centre: int | None = None, reach: float | None = None) -> Node:
    """Cover tree over ``points``.

    Each node picks centres among its points that lie more than half its
    reach apart, and every point joins its nearest one. Where nearly all points lie that far apart, a node
    takes only so many centres that it has about as many as points for each; its children then
    reach further, and their radii say how far. Small nodes, and those whose points are all equal, are leaves.
    """
    rows = np.arange(len(points)) if rows is None else rows
    centre = int(rows[0]) if centre is None else centre
    own = points[rows]
    squares = np.einsum("ij,ij->i", own, own)

    def distances(i: int) -> np.ndarray:
        return np.sqrt(np.maximum(squares + points[i] @ points[i] - 2 * (own @ points[i]), 0))

    gaps = distances(centre)
    node = Node(points[centre], float(gaps.max()), float(np.linalg.norm(points[centre])), rows)
    if len(rows) <= LEAF or node.radius == 0:
        return node
    reach = min(node.radius, reach or np.inf) / 2
    centres, nearest, owner = [centre], gaps, np.zeros(len(rows), dtype=int)
    while nearest.max() > reach and len(centres) ** 2 <= len(rows):
        far = int(nearest.argmax())
        gap = distances(int(rows[far]))
        closer = gap < nearest
        owner[closer], nearest = len(centres), np.minimum(gap, nearest)
        centres.append(int(rows[far]))
    node.children = [build(points, rows[owner == i], c, max(reach, nearest.max())) for i, c in enumerate(centres)]
    return node


class Best:
    """The k best scores of every query so far, each id once with its best score; ties go to the smaller id."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.scores = np.full((queries, k), NEVER)
        self.ids = np.full((queries, k), np.iinfo(np.int64).max)

    def worst(self, rows: np.ndarray) -> int:
        return self.scores[rows, -1].min()

    def add(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Offer ``scores`` (rows, candidates) of the candidates ``ids``."""
        hopeful = np.flatnonzero((scores >= self.scores[rows, -1][:, None]).any(1))
        for i in hopeful:
            r = rows[i]
            keep = np.flatnonzero(scores[i] >= self.scores[r, -1])
            s, n = np.append(self.scores[r], scores[i, keep]), np.append(self.ids[r], ids[keep])
            order = np.lexsort((n, -s))
            order = order[np.sort(np.unique(n[order], return_index=True)[1])][:self.k]
            self.scores[r], self.ids[r] = NEVER, np.iinfo(np.int64).max
            self.scores[r, :len(order)], self.ids[r, :len(order)] = s[order], n[order]


def search(queries: Node, query_points: np.ndarray, query_ids: np.ndarray, data: Node, points: np.ndarray, ids: np.ndarray, best: Best) -> None:
    """Offer to ``best`` every data point below ``data`` that can matter to a query below ``queries``; a point is no answer to itself."""
    stack = [(queries, data)]
    while stack:
        q, d = stack.pop()
        bound = float(q.centre @ d.centre) + q.radius * d.norm + d.radius * q.norm + q.radius * d.radius
        if bound * (1 + 1e-9) + 1 < best.worst(q.rows):
            continue
        if not q.children and not d.children:
            scores = inner_products(query_points[q.rows], points[d.rows])
            scores[query_ids[q.rows][:, None] == ids[d.rows]] = NEVER
            best.add(q.rows, scores, ids[d.rows])
        elif d.children and (not q.children or d.radius >= q.radius):
            # The most promising pair goes last on the stack, so it raises the bar for the others.
            stack += [(q, c) for c in sorted(d.children, key=lambda c: float(q.centre @ c.centre))]
        else:
            stack += [(c, d) for c in q.children]


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors; in floating point only where that is exact."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2 ** 53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def quantised(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """(vec_id, vector) with every component x as floor(scale * x).

    Rows without an id, vector or components, and those with a null or non-finite component, are left out.
    """
    x = F.transform("embedding", lambda v: F.floor(v.cast("double") * scale).cast("double"))
    sound = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v.cast("double")) < float("inf")))
    return vectors.filter(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & sound).select(F.col("vec_id").cast("long"), x.alias("vector"))


def top_k(queries: DataFrame, data: DataFrame, k: int = 10) -> DataFrame:
    """The k data vectors with the largest inner product for every query: (query_id, rank, vec_id, score).

    Both tables hold (vec_id, vector) as :func:`quantised` makes them. Ties
    go to the smaller vec_id. A row is no answer to a query of its own id, and
    vectors of another length than the query's are no candidates. An id
    that repeats in ``data`` counts once, with its best score; a repeated query
    is asked once. A query with fewer than k candidates gets them all.
    """
    spark = data.sparkSession
    data = stage(data, "vectors")
    asked = stage(queries.dropDuplicates(["vec_id"]).withColumn("length", F.size("vector"))
                  .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30))), "queries")
    # Blocks of queries: ranges of a hash, each small enough to send to all tasks.
    blocks = -(-asked.count() // QUERY_BLOCK)
    found = None
    for b in range(blocks):
        low, high = ((1 << 30) * i // blocks for i in (b, b + 1))
        rows = asked.filter(F.col("block").between(low, high - 1)).select("vec_id", "vector", "length").toArrow().sort_by("vec_id")
        part = _search_block(spark, rows, data, k)
        found = part if found is None else found.union(part)
    if found is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return once.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search_block(spark, rows: pa.Table, data: DataFrame, k: int) -> DataFrame:
    """Best k of every task's data for one block of queries."""
    lengths = rows["length"].to_numpy()
    groups = {}
    for length in np.unique(lengths):
        own = rows.filter(pa.array(lengths == length))
        groups[int(length)] = (own["vec_id"].to_numpy(), own["vector"].combine_chunks().flatten().to_numpy().reshape(-1, length))
    shared = spark.sparkContext.broadcast(groups)

    def run(batches):
        asked = {n: (ids, points, build(points), Best(len(ids), k)) for n, (ids, points) in shared.value.items()}
        for batch in batches:
            sizes = np.diff(batch.column(1).offsets.to_numpy())
            for n, (query_ids, query_points, tree, best) in asked.items():
                own = batch.filter(pa.array(sizes == n))
                for start in range(0, len(own), DATA_BLOCK):
                    part = own.slice(start, DATA_BLOCK)
                    ids, points = part.column(0).to_numpy(), part.column(1).flatten().to_numpy().reshape(-1, n)
                    search(tree, query_points, query_ids, build(points), points, ids, best)
        for query_ids, _, _, best in asked.values():
            real = best.scores > NEVER
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(query_ids, real.sum(1))), pa.array(best.ids[real]), pa.array(best.scores[real])],
                                             ["query_id", "vec_id", "score"])

    return data.mapInArrow(run, "query_id long, vec_id long, score long")
