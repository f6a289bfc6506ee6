"""Quotation costing: price-list markup, price-outline flattening and quote roll-ups."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, functions as F

from opsanalytics.operators.ranking import fill_forward

# Levels used in a price outline column.
CATEGORY, SUBCATEGORY, ITEM = "category", "subcategory", "item"


def marked_up_prices(prices: DataFrame, rate: Decimal | str = "0.6", key: str = "p_partkey") -> DataFrame:
    """markup = (base + extra) x rate rounded half up to cents; price = base + extra + markup.

    A blank cost counts as 0.  Arithmetic stays in decimals.
    """
    cost = (F.coalesce(F.col("base_cost"), F.lit(Decimal("0.00")))
            + F.coalesce(F.col("extra_cost"), F.lit(Decimal("0.00"))))
    markup = F.round(cost * F.lit(Decimal(str(rate))), 2).cast("decimal(18,2)")
    return prices.select(key, "base_cost", "extra_cost", markup.alias("markup"),
                         (cost + markup).cast("decimal(18,2)").alias("price"))


def flatten_outline(outline: DataFrame, list_col: str = "list_id", order: str = "row_no", level: str = "level",
                    text: str = "text", keep: Sequence[str] = ("base_cost", "extra_cost")) -> DataFrame:
    """Turn one column mixing categories, subcategories and items into three columns.

    Each item row takes the nearest category above it and the nearest
    subcategory above it that comes after that category, so a new category
    clears the subcategory.  Header rows are dropped.  The carry-forward is
    distributed, so one very long price list is still filled by many tasks.
    """
    is_cat, is_sub = F.col(level) == F.lit(CATEGORY), F.col(level) == F.lit(SUBCATEGORY)
    marked = outline.select(
        "*", F.when(is_cat, F.col(text)).alias("__cat"), F.when(is_cat, F.col(order)).alias("__cat_row"),
        F.when(is_sub, F.col(text)).alias("__sub"), F.when(is_sub, F.col(order)).alias("__sub_row"))
    filled = fill_forward(marked, list_col, order, ["__cat", "__cat_row", "__sub", "__sub_row"])
    sub = F.when(F.col("__cat_row_filled").isNull() | (F.col("__sub_row_filled") > F.col("__cat_row_filled")),
                 F.col("__sub_filled"))
    return (filled.where(F.col(level) == F.lit(ITEM))
            .select(list_col, order, F.col("__cat_filled").alias("category"), sub.alias("subcategory"),
                    F.col(text).alias("item"), *keep))


def quote_rollup(lines: DataFrame, recipes: DataFrame, prices: DataFrame, cost_types: Sequence[str],
                 direct_type: str = "direct") -> DataFrame:
    """Expand quoted items one recipe level, price components, total each quote by cost type.

    An item without a recipe is priced as itself under ``direct_type``.  A
    component's price is its first price-list row (lowest ``row_no``); a
    miss leaves the cost NULL and is counted, and never multiplies rows.
    Costs of types not listed are totalled as ``other_cost``.
    """
    first_price = prices.groupBy("component").agg(F.min_by("unit_price", "row_no").alias("unit_price"))
    parts = recipes.select("item", F.struct("component", "cost_type", "qty").alias("part"))
    own = F.struct(F.col("item").alias("component"), F.lit(direct_type).alias("cost_type"),
                   F.lit(1).cast(recipes.schema["qty"].dataType).alias("qty"))
    expanded = (lines.join(parts, "item", "left").withColumn("part", F.coalesce("part", own))
                .select("quote_id", "part.component", "part.cost_type", (F.col("qty") * F.col("part.qty")).alias("qty")))
    priced = expanded.join(first_price, "component", "left").withColumn(
        "cost", (F.col("qty") * F.col("unit_price")).cast("decimal(28,2)"))
    types = [*cost_types, direct_type]

    def total(rows: Column) -> Column:
        return F.coalesce(F.sum(F.when(rows, F.col("cost"))), F.lit(0)).cast("decimal(28,2)")

    listed = F.coalesce(F.col("cost_type").isin(types), F.lit(False))
    return priced.groupBy("quote_id").agg(
        *[total(F.col("cost_type") == t).alias(f"{t}_cost") for t in types], total(~listed).alias("other_cost"),
        total(F.lit(True)).alias("total_cost"), F.count(F.lit(1)).alias("components"),
        F.count_if(F.col("unit_price").isNull()).alias("unpriced"))
