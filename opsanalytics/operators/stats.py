"""Correlation matrices and least-squares fits as single aggregation passes."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from opsanalytics.operators.ranking import average_ranks_by_column
from opsanalytics.operators.relational import q

FREQUENT_VALUES = 1000


def _pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per task with sums over the rows that hold both columns of each pair, as flat squares of numbers."""
    sums, least, most = None, None, None
    for batch in (b for b in batches if len(b)):
        x = np.stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns], axis=1)
        there = ~np.isnan(x)
        held, x = there.astype(float), np.where(there, x, 0.0)
        # In order: rows, sums of a, of a squared and of a times b, for every pair (a, b).
        own = np.stack([held.T @ held, x.T @ held, (x * x).T @ held, x.T @ x])
        low, high = (np.stack([end(np.where(there[:, [a]] & there, x[:, [a]], none), 0) for a in range(x.shape[1])])
                     for end, none in ((np.min, np.inf), (np.max, -np.inf)))
        sums = own if sums is None else sums + own
        least, most = (low, high) if least is None else (np.minimum(least, low), np.maximum(most, high))
    if sums is not None:
        yield pa.RecordBatch.from_pydict({"sums": [sums.ravel().tolist()], "least": [least.ravel().tolist()], "most": [most.ravel().tolist()]})


def pearson_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(col_a, col_b, r)`` for every ordered pair, self-pairs included.

    r covers the rows where both values are present and is NULL when one is constant or fewer than
    2 rows are left; NaN counts as missing.  Values are centred first, then every task adds up its
    own rows, so one small row per task is all that leaves it.
    """
    cols, size = list(cols), len(cols)
    values = df.select(*[q(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)])
    means = values.agg(*[F.avg(F.when(~F.isnan(c), F.col(c))).alias(c) for c in values.columns]).first()
    centred = values.select(*[(F.col(c) - F.lit(means[c] or 0.0)).alias(c) for c in values.columns])
    parts = centred.mapInArrow(_pair_sums, "sums array<double>, least array<double>, most array<double>")
    total = lambda name, place, f: f(F.col(name)[place])
    square = size * size
    added = parts.agg(F.array(*[total("sums", i, F.sum) for i in range(4 * square)]).alias("sums"),
                      F.array(*[total("least", i, F.min) for i in range(square)]).alias("least"),
                      F.array(*[total("most", i, F.max) for i in range(square)]).alias("most")).first()
    n, s, ss, product = np.array([v or 0.0 for v in added["sums"]]).reshape(4, size, size)
    varies = np.array([(a is not None and a < b) for a, b in zip(added["least"], added["most"])]).reshape(size, size)
    rows = []
    for a in range(size):
        for b in range(size):
            i, j = min(a, b), max(a, b)  # so that r(a, b) = r(b, a) exactly
            r = None
            if varies[i, j] and varies[j, i]:
                spread = math.sqrt(ss[i, j] - s[i, j] ** 2 / n[i, j]) * math.sqrt(ss[j, i] - s[j, i] ** 2 / n[i, j])
                r = float((product[i, j] - s[i, j] * s[j, i] / n[i, j]) / spread) if spread else None
            rows.append((cols[a], cols[b], r))
    return df.sparkSession.createDataFrame(rows, "col_a string, col_b string, r double")


def spearman_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rank correlation over complete rows; tied values take their average rank.

    All columns are ranked in one distributed pass over a long table (range partitions plus
    offsets, no single-task window).  Ranks of frequent values, of which there can't be many, are
    broadcast; only rows with other values are shuffled to find theirs.
    """
    cols = list(cols)
    complete = (df.select(*[q(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)]).na.drop(how="any")
                .withColumn("__row", F.monotonically_increasing_id()))
    names = [f"c{i}" for i in range(len(cols))]
    long = complete.unpivot("__row", names, "column", "value")
    ranks = average_ranks_by_column(long).checkpoint()
    least = complete.count() / FREQUENT_VALUES  # at most so many values of a column occur more often
    frequent = F.broadcast(ranks.where(F.col("rows") > least).select("column", "value", F.col("rank").alias("known")))
    tried = long.join(frequent, ["column", "value"], "left")
    rest = tried.where("known is null").join(ranks.where(F.col("rows") <= least), ["column", "value"]).select("__row", "column", "rank")
    ranked = (tried.where("known is not null").select("__row", "column", F.col("known").alias("rank")).unionByName(rest)
              .groupBy("__row").pivot("column", names).agg(F.first("rank")))
    return pearson_matrix(ranked.select(*[F.col(n).alias(c) for n, c in zip(names, cols)]), cols)


def linear_fit(df: DataFrame, x: str, y: str, keys: Sequence[str] = ()) -> DataFrame:
    """Least-squares line y = intercept + slope * x per group, with n and r2.

    Slope, intercept and r2 are NULL when x is constant within the group.
    """
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    both = xs.isNotNull() & ys.isNotNull()
    g = df.where(both).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.covar_pop(xs, ys).alias("__cxy"), F.var_pop(xs).alias("__vx"),
        F.var_pop(ys).alias("__vy"), F.avg(xs).alias("__mx"), F.avg(ys).alias("__my"))
    slope = F.when(F.col("__vx") > 0, F.col("__cxy") / F.col("__vx"))
    r2 = F.when((F.col("__vx") > 0) & (F.col("__vy") > 0),
                F.col("__cxy") * F.col("__cxy") / (F.col("__vx") * F.col("__vy"))) \
        .otherwise(F.when(F.col("__vx") > 0, F.lit(1.0)))
    return g.select(*keys, "n", slope.alias("slope"), (F.col("__my") - slope * F.col("__mx")).alias("intercept"),
                    r2.alias("r2"))


def strong_pairs(matrix: DataFrame, threshold: float = 0.5, column: str | None = None) -> DataFrame:
    """Pairs with r strictly above ``threshold`` (NULL never kept), ascending by r; only those of ``column`` if given."""
    chosen = matrix if column is None else matrix.where(F.col("col_a") == column)
    return chosen.where(F.col("r") > threshold).orderBy("r", "col_a", "col_b")
