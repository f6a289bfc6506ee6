"""Distributed ranks over sorted distinct values.

A global rank needs each value's position in a total order.  Instead of a
window with no partition (one task), distinct values are range-partitioned,
counted per range, and each range adds the counts of the ranges before it.
The ranked values are checkpointed once so both passes see the same ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from opsanalytics.operators.relational import q
from opsanalytics.session import ensure_checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _positions(values: DataFrame, value_col: str, weight_col: str | None) -> DataFrame:
    """Sorted distinct values with ``before`` = total weight of all smaller values."""
    spark = values.sparkSession
    ensure_checkpoint_dir(spark)
    weight = F.col(weight_col) if weight_col else F.lit(1).cast("bigint")
    ordered = (values.select(F.col(value_col).alias("value"), weight.alias("weight"))
               .repartitionByRange("value").sortWithinPartitions("value")
               .withColumn("__id", F.monotonically_increasing_id()))
    ordered = ordered.select("value", "weight", F.shiftright("__id", _ROW_BITS).alias("part"),
                             F.col("__id").alias("seq")).checkpoint(eager=True)
    totals = ordered.groupBy("part").agg(F.sum("weight").alias("part_weight"))
    offsets = totals.select("part", F.coalesce(
        F.sum("part_weight").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("offset"))
    within = F.sum("weight").over(Window.partitionBy("part").orderBy("seq")
                                  .rowsBetween(Window.unboundedPreceding, -1))
    return (ordered.join(F.broadcast(offsets), "part")
            .select("value", "weight", (F.col("offset") + F.coalesce(within, F.lit(0))).alias("before")))


def dense_codes(df: DataFrame, col: str) -> DataFrame:
    """``(value, code)``: each distinct non-NULL value's 0-based position in sorted order."""
    distinct = df.select(col).where(F.col(col).isNotNull()).distinct()
    return _positions(distinct, col, None).select(F.col("value").alias(col), F.col("before").cast("int").alias("code"))


def average_ranks(df: DataFrame, col: str) -> DataFrame:
    """``(value, rank)``: 1-based rank of each value over ``df``'s rows, ties averaged."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    pos = _positions(counts, col, "n")
    return pos.select(F.col("value").alias(col),
                      (F.col("before") + (F.col("weight") + F.lit(1)) / F.lit(2.0)).alias("rank"))


def average_ranks_by_column(long: DataFrame, column: str = "column", value: str = "value") -> DataFrame:
    """``(column, value, rank, rows)`` for many columns at once, from a long ``(column, value)`` table.

    Every column is ranked within itself (ties averaged) in a single
    distributed pass: values are ordered by (column, value), and the rows of
    earlier columns are subtracted from each value's position.
    """
    counts = (long.where(F.col(value).isNotNull()).groupBy(column, value)
              .agg(F.count(F.lit(1)).alias("n")))
    keyed = counts.select(F.struct(column, value).alias("key"), "n")
    pos = _positions(keyed, "key", "n")
    earlier = (counts.groupBy(column).agg(F.sum("n").alias("rows"))
               .select(column, F.coalesce(F.sum("rows").over(
                   Window.orderBy(column).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier")))
    return (pos.select(F.col("value")[column].alias(column), F.col("value")[value].alias(value), "weight", "before")
            .join(F.broadcast(earlier), column)
            .select(column, value, (F.col("before") - F.col("earlier") + (F.col("weight") + F.lit(1)) / F.lit(2.0))
                    .alias("rank"), F.col("weight").alias("rows")))


def number_within_groups(df: DataFrame, keys: list[str], order: str, name: str = "row_num", first: str = "first") -> DataFrame:
    """Number rows 1, 2, ... within each group of ``keys`` by ``order`` (unique within a group).

    Whole rows are ordered by (keys, order) over range partitions, so a group
    holding a large share of the rows is split across tasks; a row's number
    is its global position minus the position of its group's first row, whose
    ``order`` value is returned as ``first``.  NULL keys form their own group.
    """
    cols = df.columns
    rows = df.select(F.struct(*keys, order, *[c for c in cols if c not in (*keys, order)]).alias("row"))
    pos = _positions(rows, "row", None).select("value", "before")
    flat = pos.select(*[F.col(f"value.{c}").alias(c) for c in cols], "before")
    starts = flat.groupBy(*keys).agg(F.min("before").alias("__start"), F.min_by(order, "before").alias(first))
    renamed = starts.select(*[F.col(k).alias(f"__k_{k}") for k in keys], "__start", first)
    cond = None
    for k in keys:
        c = flat[k].eqNullSafe(renamed[f"__k_{k}"])
        cond = c if cond is None else cond & c
    return (flat.join(renamed, cond, "inner")
            .select(*cols, (F.col("before") - F.col("__start") + 1).cast("int").alias(name), first))


def fill_forward(df: DataFrame, group: str, order: str, cols: list[str], suffix: str = "_filled") -> DataFrame:
    """Carry the last non-NULL value of each column forward within ``group`` in ``order``.

    Rows are range-partitioned by (group, order) and filled within each
    partition; the value entering a partition comes from the last non-NULL
    value of the earlier partitions of the same group (one row per partition
    and group), so a very large group is filled by many tasks.
    """
    ensure_checkpoint_dir(df.sparkSession)
    # The row travels whole, so its columns may have any names.
    values = [f"value{i}" for i in range(len(cols))]
    rows = df.select(F.struct("*").alias("row"), q(group).alias("group"), q(order).alias("order"), *[q(c).alias(v) for c, v in zip(cols, values)])
    ordered = rows.repartitionByRange("group", "order").sortWithinPartitions("group", "order").withColumn("id", F.monotonically_increasing_id())
    ordered = ordered.withColumn("part", F.shiftright("id", _ROW_BITS)).checkpoint()
    so_far = Window.partitionBy("part", "group").orderBy("id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ordered.select("row", "part", "group", *[F.last(v, ignorenulls=True).over(so_far).alias(v) for v in values])
    ends = ordered.groupBy("part", "group").agg(
        *[F.max(F.when(F.col(v).isNotNull(), F.struct("id", F.col(v).alias("v"))))["v"].alias(v) for v in values])
    earlier = Window.partitionBy("group").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carries = ends.select(F.col("part").alias("carry_part"), F.col("group").alias("carry_group"),
                          *[F.last(v, ignorenulls=True).over(earlier).alias(f"carry_{v}") for v in values])
    joined = local.join(carries, (F.col("part") == F.col("carry_part")) & F.col("group").eqNullSafe(F.col("carry_group")), "left")
    return joined.select(*[F.col("row")[c].alias(c) for c in df.columns],
                         *[F.coalesce(v, f"carry_{v}").alias(c + suffix) for c, v in zip(cols, values)])


def dense_codes_by_column(long: DataFrame, column: str = "column", value: str = "value") -> DataFrame:
    """``(column, value, code)`` for many columns in one pass over a long ``(column, value)`` table.

    A value's code is its 0-based position among its own column's sorted
    distinct non-NULL values: its position in (column, value) order minus
    the number of distinct values of the earlier columns.
    """
    distinct = long.where(F.col(value).isNotNull()).select(column, value).distinct()
    pos = _positions(distinct.select(F.struct(column, value).alias("key")), "key", None)
    earlier = (distinct.groupBy(column).agg(F.count(F.lit(1)).alias("values"))
               .select(column, F.coalesce(F.sum("values").over(
                   Window.orderBy(column).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier")))
    return (pos.select(F.col("value")[column].alias(column), F.col("value")[value].alias(value), "before")
            .join(F.broadcast(earlier), column)
            .select(column, value, (F.col("before") - F.col("earlier")).cast("int").alias("code")))


def encode_categories(df: DataFrame, cols: list[str], suffix: str = "_code") -> DataFrame:
    """Add an integer code per column: position among its sorted distinct values, NULL gives -1.

    Columns of one type are coded together in a single distributed pass.
    """
    out = df
    by_type: dict[str, list[str]] = {}
    for c in cols:
        by_type.setdefault(df.schema[c].dataType.simpleString(), []).append(c)
    for group in by_type.values():
        long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value"))
                                             for c in group])).alias("cell")).select("cell.column", "cell.value")
        codes = dense_codes_by_column(long)
        for c in group:
            mine = codes.where(F.col("column") == F.lit(c)).select(F.col("value").alias(c), F.col("code").alias(c + suffix))
            out = out.join(mine, c, "left").withColumn(c + suffix, F.coalesce(F.col(c + suffix), F.lit(-1)))
    return out
