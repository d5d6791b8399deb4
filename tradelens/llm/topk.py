"""Exact search for the highest inner products with ball trees.

Vectors are spread over shards and queries over blocks; every shard meets every
block once. A shard keeps its vectors in a tree of balls. The product of a
query with any vector of a ball is at most its product with the centre plus its
own length times the radius, so a search opens the more promising ball first
and skips balls that cannot reach the k-th score found so far. That score
starts from a pilot search, whose result all shards share.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Vectors of a shard, queries of a block, vectors of the pilot search and of a leaf.
SHARD = 8192
BLOCK = 2048
PILOT = 2048
LEAF = 128
K = 5
QUERY_EVERY = 50


@dataclass
class Ball:
    centre: np.ndarray
    radius: float
    rows: np.ndarray
    parts: tuple["Ball", "Ball"] | None = None


def build(points: np.ndarray, rows: np.ndarray) -> Ball:
    """Halve the points along the line between two distant ones, down to leaves."""
    inside = points[rows]
    centre = inside.mean(axis=0)
    distance = np.linalg.norm(inside - centre, axis=1)
    ball = Ball(centre, float(distance.max()), rows)
    if len(rows) > LEAF and ball.radius > 0:
        one = inside[distance.argmax()]
        other = inside[np.linalg.norm(inside - one, axis=1).argmax()]
        order = np.argsort(inside @ (other - one), kind="stable")
        half = len(rows) // 2
        ball.parts = build(points, rows[order[:half]]), build(points, rows[order[half:]])
    return ball


class Search:
    """The best ``k`` candidates of each query while a tree is searched."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int):
        self.ids, self.points, self.query_ids, self.queries, self.k = ids, points, query_ids, queries, k
        self.lengths = np.linalg.norm(queries, axis=1)
        self.scores = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)
        self.least = floor.astype(float).copy()

    def bound(self, ball: Ball, which: np.ndarray) -> np.ndarray:
        """No product of these queries with a vector of the ball is higher; scores are whole numbers."""
        top = self.queries[which] @ ball.centre + ball.radius * self.lengths[which]
        return top + 0.5 + 1e-9 * np.abs(top)

    def visit(self, ball: Ball, which: np.ndarray) -> None:
        which = which[self.bound(ball, which) >= self.least[which]]
        if not len(which):
            return
        if ball.parts is None:
            for start in range(0, len(ball.rows), 4 * LEAF):
                self.open(ball.rows[start:start + 4 * LEAF], which)
            return
        left, right = ball.parts
        nearer = self.bound(left, which) >= self.bound(right, which)
        self.visit(left, which[nearer])
        self.visit(right, which[~nearer])
        self.visit(right, which[nearer])
        self.visit(left, which[~nearer])

    def open(self, rows: np.ndarray, which: np.ndarray) -> None:
        scores = self.queries[which] @ self.points[rows].T
        ids = np.broadcast_to(self.ids[rows], scores.shape)
        scores = np.where(ids == self.query_ids[which][:, None], -np.inf, scores)
        scores = np.concatenate([self.scores[which], scores], axis=1)
        ids = np.concatenate([self.found[which], ids], axis=1)
        order = np.lexsort((ids, -scores), axis=-1)[:, :self.k]
        self.scores[which] = np.take_along_axis(scores, order, axis=1)
        self.found[which] = np.take_along_axis(ids, order, axis=1)
        self.least[which] = np.maximum(self.least[which], self.scores[which, -1])


def as_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of equal length; shorter vectors are filled up with zeros."""
    flat = vectors.combine_chunks()
    if isinstance(flat, pa.ChunkedArray):
        flat = flat.chunk(0) if flat.num_chunks else pa.array([], vectors.type)
    lengths = np.diff(flat.offsets.to_numpy())
    out = np.zeros((len(flat), width))
    out[np.arange(width) < lengths[:, None]] = flat.flatten().to_numpy()
    return out


def search_shard(vectors: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """Best ``k`` vectors of one shard for each query of one block."""
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])
    if not len(vectors) or not len(queries):
        return schema.empty_table()
    width = max(int(np.diff(c.offsets.to_numpy()).max(initial=0)) for t in (vectors, queries) for c in t["vector"].chunks)
    points, ids = as_matrix(vectors["vector"], width), vectors["vec_id"].to_numpy()
    search = Search(ids, points, queries["vec_id"].to_numpy(), as_matrix(queries["vector"], width), queries["floor"].to_numpy(), k)
    search.visit(build(points, np.arange(len(ids))), np.arange(len(queries)))
    row, place = np.nonzero(search.scores > -np.inf)
    return pa.table([search.query_ids[row], search.found[row, place], search.scores[row, place].astype(np.int64)], schema=schema)


def whole_numbers(embedding: Column) -> Column:
    """floor(256 x) of each component, or null if one is null or not finite."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * 256).cast("double")))


def top_products(vectors: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` highest inner products of each query.

    Both inputs have vec_id long and vector array<double> of whole numbers;
    products are exact below 2**53. A query does not find its own id; ties go
    to the smaller vec_id. Rows with a null id or vector take no part, repeated
    rows count once for each row, and a query with fewer candidates returns all.
    """
    vectors = vectors.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull()).select("vec_id", "vector")
    queries = queries.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull()).select("vec_id", "vector")
    shards = max(1, math.ceil(vectors.count() / SHARD))
    blocks = max(1, math.ceil(queries.count() / BLOCK))
    pilot = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PILOT).toArrow()
    shared = vectors.sparkSession.sparkContext.broadcast(pilot)

    def floors(ids: pa.Array, wanted: pa.Array) -> pa.Array:
        table = pa.table({"vec_id": ids, "vector": wanted, "floor": np.full(len(ids), -np.inf)})
        found = search_shard(shared.value, table, k)
        out = np.full(len(ids), -np.inf)
        if len(found):
            query, count = np.unique(found["query_id"].to_numpy(), return_counts=True)
            last = np.cumsum(count) - 1
            order = np.lexsort((-found["score"].to_numpy(), found["query_id"].to_numpy()))
            kth = np.where(count >= k, found["score"].to_numpy()[order][last], -np.inf)
            place = np.minimum(np.searchsorted(query, ids.to_numpy()), len(query) - 1)
            out = np.where(query[place] == ids.to_numpy(), kth[place], -np.inf)
        return pa.array(out)

    spread = lambda n, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = vectors.withColumn("shard", spread(shards, "shard")).withColumn("block", each(blocks))
    right = (queries.withColumn("floor", F.arrow_udf(floors, "double")("vec_id", "vector"))
             .withColumn("block", spread(blocks, "block")).withColumn("shard", each(shards)))
    found = (left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block"))
             .applyInArrow(lambda a, b: search_shard(a, b, k), "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest products of every fiftieth embedding with all others."""
    rows = spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet")
    vectors = rows.select(F.col("vec_id").cast("long").alias("vec_id"), whole_numbers(F.col("embedding")).alias("vector"))
    return top_products(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
