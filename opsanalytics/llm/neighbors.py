"""Approximate nearest neighbours by inner product, over stable projections in kd-trees.

Vectors get one more coordinate that makes their lengths equal, so the largest inner
product is the smallest distance.  A few Gaussian projections keep distances up to a
chi-square factor.  Candidates are dealt into blocks; each block holds a kd-tree over its
projected vectors.  A query visits leaves from near to far and computes exact products,
until a chi-square test says that a vector nearer than its worst match so far would have
been met already with probability ``CONFIDENCE``.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

NEIGHBORS = 20
PROJECTIONS = 8       # even, for the closed form of the chi-square distribution
CONFIDENCE = 0.95
LEAF_ROWS = 256
BLOCK_ROWS = (4096, 131072)  # fewest and most candidates in a block
QUERY_ROWS = 4096
SEED = 20

_MATCH = "query_id long, vec_id long, score double"


def chi_square_quantile(probability: float, freedom: int) -> float:
    """Value that a chi-square variable of even ``freedom`` stays below with ``probability``."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        x = (low + high) / 2
        above = math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(freedom // 2))
        low, high = (x, high) if 1 - above < probability else (low, x)
    return high


def build_tree(points: np.ndarray) -> tuple[np.ndarray, list[slice], np.ndarray, np.ndarray]:
    """Row order, leaves as slices of it, and the lowest and highest corner of each leaf."""
    order, leaves, todo = np.arange(len(points)), [], [(0, len(points))]
    while todo:
        start, end = todo.pop()
        if end - start <= LEAF_ROWS:
            leaves.append(slice(start, end))
            continue
        own = points[order[start:end]]
        widest = int(np.argmax(own.max(0) - own.min(0)))
        middle = (end - start) // 2
        order[start:end] = order[start:end][np.argpartition(own[:, widest], middle)]
        todo += [(start, start + middle), (start + middle, end)]
    boxes = [points[order[leaf]] for leaf in leaves]
    return order, leaves, np.array([b.min(0) for b in boxes]), np.array([b.max(0) for b in boxes])


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row-wise inner products, summed in one order, so equal vectors get equal scores."""
    step = 1 << 16
    return np.concatenate([(a[i:i + step] * b[i:i + step]).sum(1) for i in range(0, len(a), step)] or [np.empty(0)])


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                 longest: float, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query positions, candidate positions and scores of each query's ``k`` best in a block."""
    rng = np.random.default_rng(SEED)
    project = rng.standard_normal((vectors.shape[1] + 1, PROJECTIONS))
    lengths = np.sqrt((queries ** 2).sum(1))
    scale = longest / lengths  # the length of a query doesn't change its order of candidates
    points = vectors @ project[:-1] + np.sqrt(np.maximum(longest ** 2 - (vectors ** 2).sum(1), 0))[:, None] * project[-1]
    places = (queries * scale[:, None]) @ project[:-1]
    order, leaves, low, high = build_tree(points)
    vectors, ids = vectors[order], ids[order]
    apart = np.zeros((len(queries), len(leaves)))
    for d in range(PROJECTIONS):
        gap = np.maximum(low[:, d] - places[:, d, None], places[:, d, None] - high[:, d])
        apart += np.maximum(gap, 0) ** 2
    turn = np.argsort(np.argsort(apart, axis=1), axis=1)
    factor, slack = chi_square_quantile(CONFIDENCE, PROJECTIONS), 1e-9 * longest * lengths
    who, row, score = np.empty(0, int), np.empty(0, int), np.empty(0)
    worst = np.full(len(queries), -np.inf)  # a query's k-th best score so far
    first, last = 0, 1
    while first < len(leaves):
        # Squared distance of the k-th best, after scaling the query to the longest vector's length.
        reach = factor * np.maximum(2 * longest ** 2 - 2 * np.where(np.isinf(worst), -np.inf, worst * scale), 0)
        visit = (turn >= first) & (turn < last) & (apart <= reach[:, None])
        found = [(who, row)]
        for leaf in np.flatnonzero(visit.any(0)):
            asking, own = np.flatnonzero(visit[:, leaf]), leaves[leaf]
            near = queries[asking] @ vectors[own].T
            near[query_ids[asking][:, None] == ids[own]] = -np.inf
            least = worst[asking]
            if near.shape[1] > k:
                least = np.maximum(least, np.partition(near, -k, axis=1)[:, -k])
            q, r = np.nonzero((near >= (least - slack[asking])[:, None]) & (near > -np.inf))
            found.append((asking[q], r + own.start))
        who, row = (np.concatenate(x) for x in zip(*found))
        score = _products(queries[who], vectors[row])
        by = np.lexsort((ids[row], -score, who))
        who, row, score = who[by], row[by], score[by]
        place = np.arange(len(who)) - np.searchsorted(who, who)
        worst[who[place == k - 1]] = score[place == k - 1]
        who, row, score = who[place < k], row[place < k], score[place < k]
        first, last = last, last * 4
    return who, order[row], score


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float)
    return flat.reshape(len(column), -1)


def _length(vector: Column) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))


def nearest(vectors: DataFrame, is_query: Column, k: int = NEIGHBORS, key: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` nearest found, ties to the smaller id.

    Every row but those with the query's own id is a candidate.  Rows without an id, and
    vectors that are NULL, zero, of another length than most, or hold NULL or non-finite
    components take no part.  Fewer than ``k`` candidates are all returned.
    """
    usable = (vectors.select(F.col(key).alias("id"), F.col(vector).alias("vector"), is_query.alias("asks"))
              .where(F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull()))
              .withColumn("length", _length(F.col("vector"))).where("length > 0 and length < double('inf')"))
    kinds = usable.groupBy(F.size("vector").alias("size")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("asks").alias("asking"), F.max("length").alias("longest"))
    kind = kinds.orderBy(F.desc("rows"), "size").first()
    if kind is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    longest, fewest, most = float(kind["longest"]), *BLOCK_ROWS
    parallel = 2 * vectors.sparkSession.sparkContext.defaultParallelism
    blocks = max(-(-kind["rows"] // most), min(parallel, -(-kind["rows"] // fewest)))
    parts = max(1, -(-kind["asking"] // QUERY_ROWS))

    usable = usable.where(F.size("vector") == kind["size"]).select("id", "vector", "asks")
    spread = lambda n: F.pmod(F.xxhash64("id", F.lit("block")), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))
    asked = usable.where("asks").select("id", "vector").distinct().withColumn("part", spread(parts)).withColumn("block", every(blocks))
    offered = usable.select("id", "vector").withColumn("block", spread(blocks)).withColumn("part", every(parts))

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not len(queries) or not len(candidates):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        query_ids, ids = queries["id"].to_numpy(), candidates["id"].to_numpy()
        who, row, score = search_block(query_ids, _matrix(queries["vector"]), ids, _matrix(candidates["vector"]), longest, k)
        return pa.table({"query_id": query_ids[who], "vec_id": ids[row], "score": score})

    found = asked.groupBy("block", "part").cogroup(offered.groupBy("block", "part")).applyInArrow(search, _MATCH)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every embedding whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    return nearest(vectors, F.coalesce(F.col("vec_id") % 20 == 0, F.lit(False)))
