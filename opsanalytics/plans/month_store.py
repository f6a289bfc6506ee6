"""Balances stored by month, brought up to date by rewriting only the months that change.

Every update writes the months it changes into a fresh folder and leaves older ones as they are.
Readers take each month from the newest finished update, or from an earlier one to see what
was reported then.  Nothing is deleted, so an update that dies while writing does no harm.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from opsanalytics.plans.inventory import HORIZON_END, HORIZON_START, closing_inventory, movement_inputs, shipped_lines, stock_movements
from opsanalytics.session import matching_paths, run_folder
from opsanalytics.sources.tables import Tables

KEY = ["material", "plant"]


class MonthStore:
    """A table with a date column ``month`` below ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def updates(self) -> list[str]:
        """Folders of the finished updates, the oldest first."""
        return [m.removesuffix("/_SUCCESS") for m in matching_paths(self.spark, f"{self.path}/update=*/_SUCCESS")]

    def replace(self, rows: DataFrame) -> None:
        """Store ``rows`` in place of all rows of their months."""
        number = int(self.updates()[-1].rsplit("=", 1)[1].split("-")[0]) + 1 if self.updates() else 0
        by_month = rows.withColumn("stored_month", F.date_format("month", "yyyy-MM"))
        by_month.write.partitionBy("stored_month").parquet(f"{self.path}/update={number:012d}-{uuid.uuid4().hex}")

    def months(self, updates: int | None = None) -> dict[str, str]:
        """The folder that holds each month after the first ``updates`` updates, or after all."""
        found = {}
        for update in self.updates()[:updates]:
            found |= {f.rsplit("=", 1)[1]: f for f in matching_paths(self.spark, f"{update}/stored_month=*")}
        return found

    def read(self, schema: str, updates: int | None = None, months: set[str] | None = None) -> DataFrame:
        """The table after the first ``updates`` updates, or after all; only some ``months`` if given."""
        folders = [f for m, f in self.months(updates).items() if months is None or m in months]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)


# ------------------------------------------------------------ daily balances

CLOSING_SCHEMA = "month date, date_key date, material long, plant string, qty_in long, qty_out long, closing_qty long"


def store_closing_inventory(store: MonthStore, opening: DataFrame, movements: DataFrame, start=HORIZON_START, end=HORIZON_END) -> None:
    """Compute and store all days from ``start`` to ``end``."""
    store.replace(closing_inventory(opening, movements, start, end).withColumn("month", F.trunc("date_key", "month")))


def add_late_movements(store: MonthStore, late: DataFrame, start=HORIZON_START, end=HORIZON_END) -> None:
    """Bring the stored days up to date with movements that weren't known when they were computed.

    Balances add up, so the late movements' own balances are added to the stored ones, from the
    month of the earliest one on.  A material that is new at a plant gets rows for all days, and
    then every month is rewritten.
    """
    late = late.where(F.col("date").isNotNull() & (F.col("date") <= F.lit(end)))
    first = late.agg(F.min("date")).first()[0]
    if first is None:
        return
    last_month = f"{end:%Y-%m}"
    known = store.read(CLOSING_SCHEMA, months={last_month}).select(*KEY).distinct()
    if first < start or not late.select(*KEY).distinct().join(known, KEY, "left_anti").isEmpty():
        first = start
    first = max(start, first.replace(day=1))
    nothing = late.sparkSession.createDataFrame([], "material long, plant string, opening long")
    added = closing_inventory(nothing, late, first, end).withColumn("month", F.trunc("date_key", "month"))
    stored = store.read(CLOSING_SCHEMA, months={m for m in store.months() if m >= f"{first:%Y-%m}"})
    keys = ["month", "date_key", *KEY]
    store.replace(stored.unionByName(added).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("qty_in", "qty_out", "closing_qty")]))


# -------------------------------------------------------- month-end balances

MONTH_END_SCHEMA = "month date, material long, plant string, qty long"


def month_end_balances(opening: DataFrame, movements: DataFrame, start=HORIZON_START, end=HORIZON_END) -> DataFrame:
    """``(month, material, plant, qty)``: the balance at the end of every month, without the days between."""
    first, last = (F.trunc(F.lit(d).cast("date"), "month") for d in (start, end))
    moves = movements.where(F.col("date").isNotNull() & (F.col("date") <= F.lit(end))).select(
        *KEY, F.greatest(F.trunc("date", "month"), first).alias("month"), (F.col("qty_in") - F.col("qty_out")).alias("qty"))
    opens = opening.select(*KEY, first.alias("month"), F.col("opening").alias("qty"))
    nets = moves.unionByName(opens).groupBy(*KEY, "month").agg(F.sum("qty").alias("net"))
    by_month = Window.partitionBy(*KEY).orderBy("month")  # at most one row a month
    marked = nets.select(*KEY, F.sum("net").over(by_month).alias("qty"), F.when(F.lag("month").over(by_month).isNull(), F.col("month")).alias("opens"),
                         "month", F.lead("month").over(by_month).alias("next"))
    until = F.coalesce(F.add_months("next", -1), last)
    spread = marked.select(*KEY, F.explode(F.sequence(F.when(F.col("opens").isNotNull(), first).otherwise(F.col("month")), until, F.expr("interval 1 month"))).alias("on"),
                           "qty", "month")
    return spread.select(F.col("on").alias("month"), F.col("material").cast("long"), "plant",
                         F.when(F.col("on") < F.col("month"), 0).otherwise(F.col("qty")).cast("long").alias("qty"))


def late_issues(issues: DataFrame, start=HORIZON_START, end=HORIZON_END) -> DataFrame:
    """``(month, material, plant, late_qty)``: what had left by a month-end but reached the warehouse only later.

    ``issues`` are counted goods issues with ``posting_date`` and ``loaded_at``.
    """
    month = lambda c: F.trunc(F.col(c).cast("date"), "month")
    waiting = (issues.where(F.col("posting_date") <= F.lit(end))
               .groupBy(*KEY, F.greatest(month("posting_date"), F.trunc(F.lit(start).cast("date"), "month")).alias("first"),
                        F.least(F.add_months(month("loaded_at"), -1), F.trunc(F.lit(end).cast("date"), "month")).alias("last"))
               .agg(F.sum("qty").alias("qty")).where("first <= last"))
    months = F.explode(F.sequence("first", "last", F.expr("interval 1 month")))
    return waiting.select(months.alias("month"), *KEY, "qty").groupBy("month", *KEY).agg(F.sum("qty").alias("late_qty"))


def restate_month_ends(store: MonthStore, opening: DataFrame, movements: DataFrame, issues: DataFrame) -> DataFrame:
    """Store month-end balances as reported, bring them up to date, and return what changed.

    Reported are all movements but issues that reached the warehouse after the month-end.
    ``movements`` hold these too.  Only months with such issues are rewritten.
    """
    late = late_issues(issues).where("late_qty <> 0")
    keys = ["month", *KEY]
    balances = month_end_balances(opening, movements)
    reported = balances.join(late, keys, "left").select(*keys, (F.col("qty") + F.coalesce("late_qty", F.lit(0))).alias("qty"))
    store.replace(reported)
    before = len(store.updates())
    changed = {f"{r.month:%Y-%m}" for r in late.select("month").distinct().collect()}  # at most all months of the horizon
    stored = store.read(MONTH_END_SCHEMA, months=changed)
    if changed:
        store.replace(stored.join(late, keys, "left").select(*keys, (F.col("qty") - F.coalesce("late_qty", F.lit(0))).alias("qty")))
    old = store.read(MONTH_END_SCHEMA, before, changed).withColumnRenamed("qty", "reported_qty")
    new = store.read(MONTH_END_SCHEMA, months=changed).withColumnRenamed("qty", "restated_qty")
    return (old.join(new, keys).where("reported_qty <> restated_qty")
            .select(*keys, "reported_qty", "restated_qty", (F.col("restated_qty") - F.col("reported_qty")).alias("change_qty")))


def restate_month_ends_job(spark: SparkSession, base: str) -> DataFrame:
    """Month-end balances that late goods issues have changed since they were reported."""
    t = Tables(spark, base)
    opening, inbound, outbound = movement_inputs(t)
    issues = shipped_lines(t.outbound_moves, ["material", "plant", "posting_date", "qty", "loaded_at"])
    store = MonthStore(spark, run_folder(spark, "month_ends"))
    return restate_month_ends(store, opening, stock_movements(inbound, outbound), issues)
