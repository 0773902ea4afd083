"""Nearest neighbours by largest inner product, with vantage-point trees.

Adding one coordinate that brings every vector to the same length turns the largest inner
product into the smallest distance. The vectors are dealt to shards, and each shard is
indexed as a tree: a node holds a vantage point and splits its vectors into a nearer and a
farther half. A search skips a half when the triangle inequality, with the distance found
so far multiplied by ``relax``, says that nothing nearer lies there. A factor of 1 gives exact
results; smaller ones skip more.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parlake.llm.common import cut

# Vectors in a shard, queries in a block, and vectors in a leaf.
SHARD, BLOCK, LEAF = 8192, 2048, 256
PAIRS = "query_id long, vec_id long, score double"


def build(points: np.ndarray, rows: np.ndarray) -> tuple:
    """A tree over the given rows: (vantage point, per half: nearest, farthest, subtree), or a leaf's rows."""
    if len(rows) <= LEAF:
        return (rows,)
    centre = points[rows].mean(axis=0)
    vantage = points[rows[np.argmax(((points[rows] - centre) ** 2).sum(axis=1))]]
    distance = np.sqrt(((points[rows] - vantage) ** 2).sum(axis=1))
    order = np.argsort(distance, kind="stable")
    halves = order[:len(rows) // 2], order[len(rows) // 2:]
    return (vantage, *((distance[h[0]], distance[h[-1]], build(points, rows[h])) for h in halves))


class Search:
    """The best ``k`` rows of one shard for a block of queries."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray,
                 longest: float, k: int, relax: float):
        self.vectors, self.ids, self.queries, self.query_ids = vectors, ids, queries, query_ids
        self.k, self.relax = k, relax
        # On lifted points, squared distance = |q|^2 + longest^2 - 2 q.x.
        self.lengths = (queries ** 2).sum(axis=1) + longest ** 2
        self.lifted = np.hstack([queries, np.zeros((len(queries), 1))])
        self.scores = np.full((len(queries), k), -np.inf)
        self.rows = np.full((len(queries), k), -1)

    def reach(self, some: np.ndarray) -> np.ndarray:
        """The distance within which each query still looks."""
        worst = self.scores[some, -1]
        return self.relax * np.sqrt(np.maximum(self.lengths[some] - 2 * np.where(np.isinf(worst), -1e300, worst), 0)) + 1e-9

    def visit(self, node: tuple, some: np.ndarray) -> None:
        if not len(some):
            return
        if len(node) == 1:
            self.scan(node[0], some)
            return
        vantage, near, far = node
        distance = np.sqrt(np.maximum(((self.lifted[some] - vantage) ** 2).sum(axis=1), 0))
        first = distance <= (near[1] + far[0]) / 2
        for half, chosen in ((near, first), (far, ~first)):
            self.visit(half[2], some[chosen])
        for half, chosen in ((far, first), (near, ~first)):
            left, at = some[chosen], distance[chosen]
            reach = self.reach(left)
            self.visit(half[2], left[(at + reach >= half[0]) & (at - reach <= half[1])])

    def scan(self, rows: np.ndarray, some: np.ndarray) -> None:
        """Take the leaf's rows into the best of the queries, ties to the smaller id."""
        product = self.queries[some] @ self.vectors[rows].T
        product[self.query_ids[some, None] == self.ids[rows][None, :]] = -np.inf
        k = min(self.k, len(rows))
        kth = -np.partition(-product, k - 1, axis=1)[:, k - 1]
        # Equal vectors may differ in the last digits of a matrix product: take all near the k-th.
        where, column = np.nonzero((product >= np.maximum(kth, self.scores[some, -1])[:, None] - 1e-9) & np.isfinite(product))
        exact = np.einsum("ij,ij->i", self.queries[some[where]], self.vectors[rows[column]])
        owner = np.concatenate([where, np.repeat(np.arange(len(some)), self.k)])
        score = np.concatenate([exact, self.scores[some].ravel()])
        row = np.concatenate([rows[column], self.rows[some].ravel()])
        order = np.lexsort((np.where(row >= 0, self.ids[row], np.iinfo(np.int64).max), -score, owner))
        starts = np.searchsorted(owner[order], np.arange(len(some)))
        best = order[starts[:, None] + np.arange(self.k)]
        self.scores[some], self.rows[some] = score[best], row[best]


def index_shards(vectors: DataFrame, longest: float, shards: int) -> DataFrame:
    """``shard`` and ``tree``: the vectors and ids of each shard with the tree over them."""

    def run(pdf):
        vectors = np.stack(pdf["vector"].to_numpy()).astype(float)
        # The coordinate that brings each vector to the length of the longest one.
        lift = np.sqrt(np.maximum(longest ** 2 - (vectors ** 2).sum(axis=1), 0))
        tree = build(np.hstack([vectors, lift[:, None]]), np.arange(len(vectors)))
        packed = pickle.dumps((vectors.astype(pdf["vector"].iloc[0].dtype), pdf["vec_id"].to_numpy(), tree))
        return type(pdf)({"shard": pdf["shard"].iloc[:1], "size": pdf["size"].iloc[:1], "tree": [packed]})

    return (vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)))
            .groupBy("size", "shard").applyInPandas(run, "shard long, size int, tree binary"))


def usable(table: DataFrame) -> DataFrame:
    """``vec_id``, ``vector`` and ``size`` of the vectors that can be compared.

    Null or zero vectors and those holding null or non-finite components take no part. Of
    rows that repeat a ``vec_id``, the one with the smallest vector counts.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (table.where("vec_id is not null").where(finite & F.exists("embedding", lambda x: x != 0))
            .groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min("embedding").alias("vector"))
            .withColumn("size", F.size("vector")))


def nearest(table: DataFrame, queries, k: int = 20, relax: float = 0.8) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` nearest vectors.

    ``table`` has ``vec_id`` and ``embedding``; ``queries`` is the condition that marks its
    query rows. All usable rows but the query's own are candidates, if they have as many
    components as the query. The score is the inner product in double precision; equal
    scores go to the smaller id. Other columns are ignored.

    Equal vectors form a class that is searched through its ``k + 1`` smallest ids, as no
    query can need more of them.
    """
    vectors = cut(usable(table))
    whole = vectors.agg(F.count("*"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))).first()
    shards, longest = max(1, -(-whole[0] // SHARD)), float(whole[1] or 0) ** 0.5
    alike = Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("vec_id")
    distinct = vectors.withColumn("copy", F.row_number().over(alike)).where(F.col("copy") <= k + 1).drop("copy")
    index = index_shards(distinct, longest, shards)
    asked = vectors.where(queries)
    blocks = max(1, -(-asked.count() // BLOCK))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)))

    def pack(pdf):
        packed = pickle.dumps((np.stack(pdf["vector"].to_numpy()), pdf["vec_id"].to_numpy()))
        return type(pdf)({"block": pdf["block"].iloc[:1], "size": pdf["size"].iloc[:1], "queries": [packed]})

    packed = asked.groupBy("size", "block").applyInPandas(pack, "block long, size int, queries binary")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, block in zip(batch.column(0), batch.column(1)):
                vectors, ids, root = pickle.loads(tree.as_py())
                asked, query_ids = pickle.loads(block.as_py())
                run = Search(vectors.astype(float), ids, asked.astype(float), query_ids, longest, k, relax)
                run.visit(root, np.arange(len(asked)))
                query, column = np.nonzero(run.rows >= 0)
                yield pa.RecordBatch.from_arrays([
                    pa.array(query_ids[query]), pa.array(ids[run.rows[query, column]]), pa.array(run.scores[query, column])],
                    ["query_id", "vec_id", "score"])

    # Every shard meets every block of queries: the shards are copied to each block's number.
    meet = (index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))
            .join(packed, ["size", "block"]).select("tree", "queries")
            .repartition(max(1, min(shards * blocks, 100_000))))
    found = meet.mapInArrow(search, PAIRS)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
