"""Exact top-k search by inner product over KD-trees, one tree per shard of the vectors.

Rows are dealt to shards by a hash of their id, so equal or crowded vectors
spread over all shards. Each shard builds a KD-tree with median splits whose
nodes keep the tight box around their vectors. A query walks a tree best-first:
the box with the highest reachable inner product comes first, and the walk ends
when no open box can beat the k-th score found so far.

The search runs in two waves. First every query searches only the shard its own
row lives in; the k-th score found there travels with the query into all other
shards, where most boxes then fall below it at once.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.storage import stored

LEAF_ROWS = 128
#: Above this bound on a score, doubles no longer hold every integer.
EXACT_DOUBLE = 2.0 ** 53
LONG_LIMIT = 2 ** 63 - 1

FOUND = "query_id long, vec_id long, score long"


def usable_vector(vector: Column) -> Column:
    """True for vectors that are not null and hold only finite numbers."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(odd, F.lit(False))


class ShardTree:
    """A KD-tree over one shard's integer vectors, stored as flat arrays of nodes."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.order = np.arange(len(ids))
        self.children: list[tuple[int, int] | None] = []
        self.spans: list[tuple[int, int]] = []
        lows, highs, least_ids = [], [], []
        open_spans = [(0, len(ids), -1, 0)]
        while open_spans:
            start, end, parent, side = open_spans.pop()
            rows = self.order[start:end]
            low, high = vectors[rows].min(axis=0), vectors[rows].max(axis=0)
            node = len(self.spans)
            self.spans.append((start, end))
            self.children.append(None)
            lows.append(low)
            highs.append(high)
            least_ids.append(ids[rows].min())
            if parent >= 0:
                pair = self.children[parent] or (0, 0)
                self.children[parent] = (node, pair[1]) if side == 0 else (pair[0], node)
            width = high - low
            if end - start > LEAF_ROWS and len(width) and width.max() > 0:
                middle = (end - start) // 2
                along = vectors[rows, int(width.argmax())]
                self.order[start:end] = rows[np.argpartition(along, middle)]
                open_spans += [(start, start + middle, node, 0), (start + middle, end, node, 1)]
        self.low, self.high = np.array(lows), np.array(highs)
        self.least_ids = np.array(least_ids)

    def best_reachable(self, queries: np.ndarray) -> np.ndarray:
        """Per query and node, the highest inner product any point of the node's box can have."""
        zero = queries.dtype.type(0) if queries.dtype != object else 0
        return np.maximum(queries, zero) @ self.high.T + np.minimum(queries, zero) @ self.low.T

    def search(self, own_id: int, query: np.ndarray, reach: np.ndarray, k: int,
               floor: float) -> list[tuple[int, int]]:
        """The k best (score, id) of this shard that are not below ``floor``; ties to smaller ids."""
        best: list[tuple[int, int]] = []  # a heap of (score, -id): its first entry is the k-th best
        open_nodes = [(-reach[0], 0)]
        while open_nodes:
            negative_reach, node = heapq.heappop(open_nodes)
            kth = best[0] if len(best) == k else (floor, -math.inf)
            if -negative_reach < kth[0]:
                break
            if (-negative_reach, -self.least_ids[node]) < kth:
                continue
            pair = self.children[node]
            if pair is not None:
                for child in pair:
                    heapq.heappush(open_nodes, (-reach[child], child))
                continue
            start, end = self.spans[node]
            rows = self.order[start:end]
            scores = self.vectors[rows] @ query
            near = np.flatnonzero((scores >= kth[0]) & (self.ids[rows] != own_id))
            for at in near:
                entry = (int(scores[at]), -int(self.ids[rows[at]]))
                if len(best) < k:
                    heapq.heappush(best, entry)
                elif entry > best[0]:
                    heapq.heapreplace(best, entry)
        return [(score, -negative_id) for score, negative_id in best]


def _integer_matrix(vectors: pd.Series, bound: float) -> np.ndarray:
    """Vectors as a matrix whose inner products are exact: doubles, or Python integers if large."""
    matrix = np.array(vectors.to_list(), dtype=np.float64).reshape(len(vectors), -1)
    if bound < EXACT_DOUBLE:
        return matrix
    return np.array([[int(x) for x in row] for row in matrix], dtype=object).reshape(matrix.shape)


def _search_group(k: int):
    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out: list[tuple[int, int, int]] = []
        if len(queries) and len(rows):
            largest = [max((float(np.abs(v).max()) for v in part if len(v)), default=0.0)
                       for part in (queries["vector"], rows["point"])]
            bound = largest[0] * largest[1] * max(1, len(rows["point"].iloc[0]))
            points = _integer_matrix(queries["vector"], bound)
            tree = ShardTree(rows["vec_id"].to_numpy(), _integer_matrix(rows["point"], bound))
            floors = queries["floor"].fillna(-math.inf).to_numpy()
            for at in range(0, len(queries), 1024):
                reach = tree.best_reachable(points[at:at + 1024])
                for i, reach_one in enumerate(reach, start=at):
                    own = int(queries["query_id"].iloc[i])
                    for score, vec_id in tree.search(own, points[i], reach_one, k, floors[i]):
                        out.append((own, vec_id, max(-LONG_LIMIT, min(LONG_LIMIT, score))))
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype("int64")

    return search


def top_k_inner_product(vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256.0,
                        id_col: str = "vec_id", vector_col: str = "embedding",
                        shard_rows: int = 16384) -> DataFrame:
    """Each query row's ``k`` nearest other rows by exact integer inner product.

    Components are turned into ``floor(scale * x)`` first, so that scores are
    whole numbers and ties are real ties. ``is_query`` picks the query rows.
    Returns ``query_id, rank, vec_id, score``; ties go to the smaller id, and a
    query with fewer than ``k`` other rows gets all of them.

    Defined cases: vectors that are null or hold a null or non-finite component
    take no part. A query only meets vectors of its own length. Rows repeated
    with the same id and vector count once, and a row never meets its own id.
    Scores beyond 64 bits are held at the limit. Other columns are ignored.
    An empty table gives an empty result.
    """
    clean = vectors.select(F.col(id_col).cast("long").alias("vec_id"), is_query.alias("asks"),
                           F.col(vector_col).alias("raw")).where(
        F.col("vec_id").isNotNull() & usable_vector(F.col("raw")))
    grid = clean.select("vec_id", "asks", F.transform(
        "raw", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"))
    n_rows, n_queries = clean.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    shards = max(1, math.ceil(n_rows / shard_rows))
    blocks = max(1, math.ceil(n_queries / shard_rows))
    placed = stored(grid.dropDuplicates(["vec_id", "vector"]).select(
        "*", F.size("vector").alias("length"),
        F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"),
        F.pmod(F.xxhash64("vec_id", F.lit("block")), F.lit(blocks)).cast("int").alias("block")),
        "vectors")
    queries = placed.where("asks").select(
        F.col("vec_id").alias("query_id"), "vector", "length", F.col("shard").alias("home"), "block")
    rows = placed.select("vec_id", F.col("vector").alias("point"), F.col("length").alias("in_length"),
                         F.col("shard").alias("in_shard"),
                         F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("for_block"))

    def wave(asking: DataFrame) -> DataFrame:
        return (asking.groupBy("length", "shard", "block")
                .cogroup(rows.groupBy("in_length", "in_shard", "for_block"))
                .applyInPandas(_search_group(k), schema=FOUND))

    home = stored(wave(queries.select(
        "query_id", "vector", "length", F.col("home").alias("shard"), "block",
        F.lit(None).cast("double").alias("floor"))), "home-neighbours")
    kth = home.groupBy("query_id").agg(F.count(F.lit(1)).alias("found"), F.min("score").alias("least"))
    floors = kth.select("query_id", F.when(F.col("found") >= k, F.col("least")).cast("double").alias("floor"))
    away = queries.join(floors, "query_id", "left").select(
        "query_id", "vector", "length", "block", "floor", "home",
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")).where("shard != home")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (home.unionByName(wave(away)).dropDuplicates()
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))

