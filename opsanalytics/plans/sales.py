"""Goods-issue reporting: monthly actuals, top customers, reach, quantiles, forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from opsanalytics.plans.inventory import not_cancelled, shipped_lines
from opsanalytics.sources.tables import Tables

# Binary logarithm of the distinct-customer sketch's size: about 1.6% error.
REACH_LG_K = 12


def monthly_outbound_by_material(outbound: DataFrame) -> DataFrame:
    """Shipped quantity, amount and line count per month, material and plant."""
    return (shipped_lines(outbound, ["posting_date", "material", "plant", "qty", "amount"])
            .groupBy(F.trunc("posting_date", "month").alias("month"), "material", "plant")
            .agg(F.sum("qty").alias("qty"), F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("lines")))


def top_customers_by_year(outbound: DataFrame, customers: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest shipped amount per calendar year.

    Ranking keeps ``rank <= n``, which Spark turns into a per-partition group
    limit ahead of the shuffle, so each year ships at most ``n`` rows per task.
    """
    per_customer = (shipped_lines(outbound, ["posting_date", "customer", "amount"])
                    .where(F.col("customer").isNotNull())
                    .groupBy(F.year("posting_date").alias("year"), "customer")
                    .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("amount"),
                         F.count(F.lit(1)).alias("lines")))
    w = Window.partitionBy("year").orderBy(F.col("amount").desc(), F.col("customer").asc())
    ranked = per_customer.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    names = customers.select(F.col("customer_id").alias("customer"), F.col("name").alias("customer_name"))
    return (ranked.join(names, "customer", "left")
            .select(F.col("year").cast("int"), F.col("rank").cast("int"), "customer", "customer_name", "amount",
                    "lines"))


def approx_customers_per_material(outbound: DataFrame, lg_k: int = REACH_LG_K) -> DataFrame:
    """Estimated distinct customers per month and material (HyperLogLog sketch).

    Sketches merge map-side and grow with what they count up to a fixed size, so the many
    groups of a few customers stay small and a material bought by very many costs
    one bounded sketch per task, not a customer list.
    """
    return (outbound.where(F.col("customer").isNotNull() & not_cancelled())
            .groupBy(F.trunc("posting_date", "month").alias("month"), "material")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer", lg_k)).cast("bigint").alias("customers")))


def outbound_qty_percentiles(outbound: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line quantity per plant and month."""
    pct = F.percentile_approx("qty", [0.5, 0.9, 0.99], accuracy)
    g = (shipped_lines(outbound, ["plant", "posting_date", "qty"])
         .groupBy("plant", F.trunc("posting_date", "month").alias("month"))
         .agg(F.count(F.lit(1)).alias("lines"), pct.alias("p")))
    return g.select("plant", "month", "lines", *[F.col("p")[i].cast("bigint").alias(n)
                                                  for i, n in enumerate(["p50", "p90", "p99"])])


def monthly_history(monthly: DataFrame, first_month, last_month) -> DataFrame:
    """Dense monthly quantity per (material, plant) from ``first_month`` to ``last_month``; gaps are 0."""
    f, l_ = F.lit(first_month).cast("date"), F.lit(last_month).cast("date")
    window = monthly.where(F.col("month").between(f, l_))
    keys = window.groupBy("material", "plant").agg(F.count_distinct("month").alias("active_months"))
    dense = keys.withColumn("month", F.explode(F.sequence(f, l_, F.expr("interval 1 month"))))
    return (dense.join(window.select("material", "plant", "month", "qty"), ["material", "plant", "month"], "left")
            .withColumn("qty", F.coalesce(F.col("qty"), F.lit(0)).cast("double")))


def forecast_monthly_demand(history: DataFrame, last_month, horizon: int = 3, min_months: int = 6,
                            alpha: float = 0.15) -> DataFrame:
    """Forecast the next ``horizon`` months per key by exponential smoothing of its history.

    The smoothed level is a weighted sum over the key's months (weights
    alpha(1-alpha)^age, the oldest month carrying the remaining weight), so
    it is one grouped aggregation; keys need ``min_months`` active months.
    """
    lm = F.lit(last_month).cast("date")
    age = F.months_between(lm, F.col("month")).cast("int")
    oldest = F.max(age).over(Window.partitionBy("material", "plant"))
    weight = F.when(age == oldest, F.pow(F.lit(1 - alpha), age)).otherwise(
        F.lit(alpha) * F.pow(F.lit(1 - alpha), age))
    level = (history.withColumn("w", weight)
             .groupBy("material", "plant")
             .agg(F.sum(F.col("w") * F.col("qty")).alias("level"), F.max("active_months").alias("active_months"))
             .where(F.col("active_months") >= min_months))
    months = F.sequence(F.add_months(lm, 1), F.add_months(lm, horizon), F.expr("interval 1 month"))
    return level.select("material", "plant", F.explode(months).alias("month"),
                        F.greatest(F.col("level"), F.lit(0.0)).alias("forecast_qty"))


def demand_forecast(outbound: DataFrame, first_month=dt.date(2022, 1, 1), last_month=dt.date(2023, 12, 1),
                    horizon: int = 3) -> DataFrame:
    """Next-quarter monthly demand per material and plant from two years of actuals."""
    history = monthly_history(monthly_outbound_by_material(outbound), first_month, last_month)
    return forecast_monthly_demand(history, last_month, horizon)


# ---------------------------------------------------------------------- jobs

def monthly_outbound_by_material_job(spark: SparkSession, base: str) -> DataFrame:
    return monthly_outbound_by_material(Tables(spark, base).outbound_moves)


def top_customers_by_year_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return top_customers_by_year(t.outbound_moves, t.customer_master)


def approx_customers_per_material_job(spark: SparkSession, base: str) -> DataFrame:
    return approx_customers_per_material(Tables(spark, base).outbound_moves)


def outbound_qty_percentiles_job(spark: SparkSession, base: str) -> DataFrame:
    return outbound_qty_percentiles(Tables(spark, base).outbound_moves)


def demand_forecast_job(spark: SparkSession, base: str) -> DataFrame:
    return demand_forecast(Tables(spark, base).outbound_moves)
