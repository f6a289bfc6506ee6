"""Forecast tracking: stacking forecast versions and comparing them with actuals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, functions as F

from opsanalytics.operators.relational import append_by_name

KEY = ["month", "material", "plant"]
SALES_KEY = ["sku", "label", "country", "month", "channel"]


def stack_forecasts(versions: Mapping[str, DataFrame]) -> DataFrame:
    """Union monthly forecast tables by column name, labelled by version."""
    out = append_by_name(list(versions.values()), source_col="version", labels=list(versions))
    return out.select("version", "month", "material", "plant", F.col("qty").cast("bigint"),
                      F.col("revenue").cast("decimal(28,2)"))


def compare_versions(actuals: DataFrame, forecasts: DataFrame, key: Sequence[str]) -> DataFrame:
    """Actual and forecast quantity and revenue of each ``version`` and ``key``, with variances.

    Both sides have ``version``, the key, ``qty`` and ``revenue``.  A missing side and NULL revenue
    count as 0.  Variance is actual minus forecast.

    Both sides are summed in one pass, so no task sorts them to join.  Keys with a NULL match nothing.
    """
    unmatched = reduce(or_, [F.col(k).isNull() for k in ("version", *key)])

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select("version", *key, F.when(unmatched, F.lit(name)).alias("apart"),
                         F.col("qty").alias(f"{name}_qty"), F.col("revenue").alias(f"{name}_revenue"))

    sums = [F.sum(f"{s}_{m}").alias(f"{s}_{m}") for s in ("actual", "forecast") for m in ("qty", "revenue")]
    joined = (side(actuals, "actual").unionByName(side(forecasts, "forecast"), allowMissingColumns=True)
              .groupBy("version", *key, "apart").agg(*sums))
    out = []
    for measure, kind in (("qty", "bigint"), ("revenue", "decimal(28,2)")):
        actual, forecast = (F.coalesce(F.col(f"{s}_{measure}"), F.lit(0)).cast(kind) for s in ("actual", "forecast"))
        out += [actual.alias(f"actual_{measure}"), forecast.alias(f"forecast_{measure}"), (actual - forecast).cast(kind).alias(f"{measure}_variance")]
    return joined.select("version", *key, *out)


def forecast_vs_actual(actuals: DataFrame, forecasts: DataFrame, products: DataFrame,
                       versions: Sequence[str]) -> DataFrame:
    """Each version's forecasts against all actuals per month, material and plant, with product attributes."""
    every = actuals.select(*KEY, "qty", F.col("amount").alias("revenue"), F.explode(F.array(*[F.lit(v) for v in versions])).alias("version"))
    compared = compare_versions(every, forecasts.where(F.col("version").isin(list(versions))), KEY)
    return (compared.join(products.select("material", "description", "material_group"), "material", "left")
            .select(*compared.columns, "description", "material_group"))


def track_forecasts(actuals: DataFrame, forecasts: DataFrame, products: DataFrame) -> DataFrame:
    """Each version's forecasts against sales per product, label, country, month and channel.

    Labels, countries and channels compare without outer spaces and in upper case.  A version is
    compared over the months for which it forecasts anything.
    """
    def aligned(df: DataFrame) -> DataFrame:
        texts = {c: F.upper(F.trim(c)) for c in ("label", "country", "channel")}
        return df.withColumns({**texts, "month": F.trunc("month", "month")})

    forecasts, actuals = aligned(forecasts), aligned(actuals)
    covered = forecasts.select("version", "month").distinct()
    compared = compare_versions(actuals.join(covered, "month"), forecasts, SALES_KEY)
    attributes = products.select("sku", "country", "channel", "product_name", "category", "sales_team")
    return (compared.join(attributes, ["sku", "country", "channel"], "left")
            .select(*compared.columns, "product_name", "category", "sales_team"))
