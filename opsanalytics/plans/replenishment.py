"""Replenishment: coming shortages, reorder points, late deliveries and transfer balances.

All jobs work on the stock movements of ``inventory`` without its daily grid:
movements are summed per material, plant and day first, so a material that
holds a large share of all goods issues leaves at most one row per day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from opsanalytics.functions.dates import DEFAULT_LEAD_DAYS
from opsanalytics.plans.inventory import (
    HORIZON_END, HORIZON_START, inbound_supply, opening_stock, outbound_supply, shipped_lines, stock_movements,
)
from opsanalytics.sources.tables import Tables

KEY = ["material", "plant"]


def stock_cover_alerts(opening: DataFrame, movements: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    """Materials and plants whose projected stock falls below zero from ``as_of`` to ``days`` days later.

    ``balance`` is the stock projected for ``as_of``, ``short_date`` the first day below zero and
    ``lowest_qty`` the lowest projected stock of the range.  Undated movements don't count.
    """
    first = F.lit(as_of)
    moves = (movements.where(F.col("date") <= F.date_add(first, days))
             .select(*KEY, F.greatest("date", first).alias("day"), (F.col("qty_in") - F.col("qty_out")).alias("net")))
    opens = opening.select(*KEY, first.alias("day"), F.col("opening").alias("net"))
    daily = moves.unionByName(opens).groupBy(*KEY, "day").agg(F.sum("net").alias("net"))
    stock = daily.withColumn("stock", F.sum("net").over(Window.partitionBy(*KEY).orderBy("day")))
    return (stock.groupBy(*KEY)
            .agg(F.coalesce(F.max(F.when(F.col("day") == first, F.col("stock"))), F.lit(0)).alias("balance"),
                 F.min(F.when(F.col("stock") < 0, F.col("day"))).alias("short_date"),
                 F.min("stock").alias("lowest_qty"))
            .where(F.col("short_date").isNotNull())
            .select(*KEY, "balance", "short_date", F.date_diff("short_date", first).alias("days_left"), "lowest_qty"))


def reorder_points(opening: DataFrame, movements: DataFrame, start: dt.date = HORIZON_START,
                   end: dt.date = HORIZON_END, lead_days: Mapping[str, int] | None = None) -> DataFrame:
    """What goes out during each plant's lead time at the average daily rate, against closing stock.

    The rate is that of ``start`` to ``end``; the point is rounded up to a whole unit and holds no
    safety stock.  ``reorder`` tells whether the stock at ``end`` lies below it.
    """
    leads = DEFAULT_LEAD_DAYS if lead_days is None else lead_days
    lead = F.lit(0)
    for plant, n in leads.items():
        lead = F.when(F.col("plant") == plant, F.lit(n)).otherwise(lead)
    moves = movements.where(F.col("date") <= F.lit(end)).select(
        *KEY, (F.col("qty_in") - F.col("qty_out")).alias("net"),
        F.when(F.col("date") >= F.lit(start), F.col("qty_out")).otherwise(0).alias("out"))
    opens = opening.select(*KEY, F.col("opening").alias("net"), F.lit(0).cast("bigint").alias("out"))
    sums = moves.unionByName(opens).groupBy(*KEY).agg(F.sum("out").alias("demand_qty"), F.sum("net").alias("closing_qty"))
    horizon, need = F.lit((end - start).days + 1), F.col("demand_qty") * F.col("lead_days")
    point = ((need + F.pmod(-need, horizon)) / horizon).cast("bigint")
    return (sums.withColumn("lead_days", lead).withColumn("reorder_point", point)
            .select(*KEY, "lead_days", "demand_qty", "reorder_point", "closing_qty",
                    (F.col("closing_qty") < F.col("reorder_point")).alias("reorder")))


def backorder_dates(opening: DataFrame, inbound: DataFrame, outbound: DataFrame, sales: DataFrame) -> DataFrame:
    """Open deliveries that stock can't cover on their date, with the day when receipts will cover them.

    Stock serves what goes out in order of date; on one date transfers come first, then ``sales``
    (lines taken once, with their status) by document and item.  A line without such a day keeps
    NULL.  Running demand is summed over days first and then within each day, so a
    material with very many lines is spread over as many groups as it has days.
    """
    days = Window.partitionBy(*KEY).orderBy("date")
    before = (outbound.where(F.col("date").isNotNull()).groupBy(*KEY, "date")
              .agg(F.sum("qty").alias("day_qty"),
                   F.sum(F.when(F.col("source") != "sale", F.col("qty")).otherwise(0)).alias("moved"))
              .select(*KEY, F.col("date").alias("posting_date"),
                      (F.sum("day_qty").over(days) - F.col("day_qty") + F.col("moved")).alias("earlier")))
    within = Window.partitionBy(*KEY, "posting_date").orderBy("document", "item")
    lines = (sales.where(F.col("posting_date").isNotNull())
             .withColumn("so_far", F.sum("qty").over(within.rowsBetween(Window.unboundedPreceding, 0)))
             .where(F.upper(F.trim("status")) == "OPEN")
             .join(before, [*KEY, "posting_date"])
             .withColumn("demand", F.col("earlier") + F.col("so_far")))
    # Stock on hand counts as received before any date; one entry per key and day of receipt.
    received = (inbound.where(F.col("date").isNotNull()).select(*KEY, "date", "qty")
                .unionByName(opening.select(*KEY, F.lit("0001-01-01").cast("date").alias("date"), F.col("opening").alias("qty")))
                .groupBy(*KEY, "date").agg(F.sum("qty").alias("qty"))
                .withColumn("supply", F.sum("qty").over(days))
                .groupBy(*KEY).agg(F.sort_array(F.collect_list(F.struct("date", "supply"))).alias("supplies")))
    covered = F.get(F.filter("supplies", lambda s: s["supply"] >= F.col("demand")), F.lit(0))["date"]
    available = F.when(covered.isNotNull(), F.greatest(covered, "posting_date"))
    return (lines.join(received, KEY, "left").withColumn("available_date", available)
            .where(F.col("available_date").isNull() | (F.col("available_date") > F.col("posting_date")))
            .select("document", "item", "customer", *KEY, "posting_date", "qty", "available_date",
                    F.date_diff("available_date", "posting_date").alias("days_late")))


def transfer_imbalance(transfers: DataFrame) -> DataFrame:
    """Quantity sent and received per month and pair of plants; the plant that sorts first comes first.

    Transfers within one plant have rows of their own, with the plant as its own partner.
    """
    out, back = F.col("from_plant") <= F.col("to_plant"), F.col("from_plant") >= F.col("to_plant")
    return (transfers.groupBy(F.trunc("transfer_date", "month").alias("month"),
                              F.least("from_plant", "to_plant").alias("plant"),
                              F.greatest("from_plant", "to_plant").alias("partner"))
            .agg(F.sum(F.when(out, F.col("qty")).otherwise(0)).alias("sent_qty"),
                 F.sum(F.when(back, F.col("qty")).otherwise(0)).alias("received_qty"))
            .withColumn("imbalance", F.col("sent_qty") - F.col("received_qty")))


# ---------------------------------------------------------------------- jobs

def _flows(t: Tables) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (opening_stock(t.plant_stock), inbound_supply(t.purchase_lines, t.transit_orders, t.stock_transfers),
            outbound_supply(t.outbound_moves, t.stock_transfers))


def stock_cover_alerts_job(spark: SparkSession, base: str) -> DataFrame:
    opening, inbound, outbound = _flows(Tables(spark, base))
    return stock_cover_alerts(opening, stock_movements(inbound, outbound), dt.date(2023, 6, 30), 30)


def reorder_points_job(spark: SparkSession, base: str) -> DataFrame:
    opening, inbound, outbound = _flows(Tables(spark, base))
    return reorder_points(opening, stock_movements(inbound, outbound))


def backorder_dates_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    sales = shipped_lines(t.outbound_moves, ["customer", *KEY, "posting_date", "qty", "status"])
    return backorder_dates(*_flows(t), sales)


def transfer_imbalance_job(spark: SparkSession, base: str) -> DataFrame:
    return transfer_imbalance(Tables(spark, base).stock_transfers)
