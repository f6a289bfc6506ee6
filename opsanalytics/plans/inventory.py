"""Inventory planning: stock positions, expected receipts and daily balances.

The stock extract, purchase lines, transit orders, plant transfers and goods
issues are turned into signed stock movements per material and plant.  The
daily closing balance is computed on the sparse movement days and only then
spread over the calendar, so the dense grid is generated, never joined.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from opsanalytics.functions.dates import add_lead_time, calendar_parts, parse_mixed_date
from opsanalytics.functions.text import strip_separators
from opsanalytics.operators.relational import dense_grid, duplicate_rows, keep_frequent_keys, skip_first_keys
from opsanalytics.session import run_folder
from opsanalytics.sources.tables import Tables, write_table

HORIZON_START = dt.date(2022, 1, 1)
HORIZON_END = dt.date(2023, 12, 31)
# Date the stock snapshot was taken; also the fallback date of a stock row with no receipt.
STOCK_DATE = dt.date(2022, 1, 1)
PLANTS = ("VN49", "VNT0", "VN51")


def _d(value) -> F.Column:
    return F.lit(value).cast("date")


def not_cancelled(status: str = "status") -> F.Column:
    """Goods-issue status other than CANCELLED, ignoring case and surrounding spaces."""
    return F.upper(F.trim(F.col(status))) != F.lit("CANCELLED")


def shipped_lines(outbound: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Goods issues taken once per (document, item), cancelled lines removed.

    Rows sharing a document and item are identical copies, so the status
    filter can run first and a distinct over the needed columns keeps one
    row per line.  That plans as a hash aggregate on the projected columns
    only, instead of a sort-based first-row pick over every column.
    """
    keep = columns if columns is not None else [c for c in outbound.columns if c not in ("document", "item")]
    return outbound.where(not_cancelled()).select("document", "item", *keep).distinct()


# ------------------------------------------------------------------ calendar

def date_dimension(spark: SparkSession, start, end, existing: DataFrame | None = None) -> DataFrame:
    """Nine-column calendar from ``start`` to ``end`` inclusive.

    With ``existing``, only days it lacks are returned appended to it, so a
    calendar can be extended without repeating a day.
    """
    if _as_date(start) > _as_date(end):
        raise ValueError("calendar start is after its end")
    days = spark.range(1).select(F.explode(F.sequence(_d(start), _d(end))).alias("date_key"))
    cal = days.select("date_key", F.col("date_key").alias("full_date"),
                      *[c.alias(n) for n, c in calendar_parts("date_key").items()])
    if existing is None:
        return cal
    return existing.unionByName(cal.join(existing.select("date_key"), "date_key", "left_anti"))


def _as_date(v) -> dt.date:
    return v if isinstance(v, dt.date) else dt.date.fromisoformat(str(v))


# ------------------------------------------------------------- stock extract

def current_stock(stock: DataFrame, update_date=STOCK_DATE) -> DataFrame:
    """Stock totals per material, description and plant, as the stock extract lists them.

    Descriptions compare exactly, and repeated rows are summed as listed.
    """
    return (stock.where(F.col("material").isNotNull())
            .groupBy("material", "material_description", "plant")
            .agg(F.sum("unrestricted").alias("unres_qty"),
                 F.sum("quality_inspection").alias("insp_qty"),
                 F.sum(strip_separators("transit_and_transfer")).alias("trans_qty"),
                 F.sum("restricted_use").alias("restricted_qty"))
            .select("material", "material_description", "plant", _d(update_date).alias("update_date"),
                    "unres_qty", "insp_qty", "trans_qty", "restricted_qty"))


def opening_stock(stock: DataFrame) -> DataFrame:
    """Unrestricted opening stock per (material, plant) over distinct snapshot rows."""
    return (stock.where(F.col("material").isNotNull()).distinct()
            .groupBy("material", "plant").agg(F.sum("unrestricted").alias("opening")))


def stock_duplicate_materials(stock: DataFrame) -> DataFrame:
    """Every stock row whose material occurs more than once (NULL counts as a value)."""
    return duplicate_rows(stock, ["material"], "occurrences")


def unpivot_stock_buckets(stock: DataFrame) -> DataFrame:
    """One row per stock row and bucket; NULL quantities keep their row."""
    wide = stock.select("material", "plant", "storage_location", "batch",
                        F.col("unrestricted").cast("bigint").alias("unrestricted"),
                        F.col("quality_inspection").cast("bigint").alias("quality_inspection"),
                        strip_separators("transit_and_transfer").alias("transit_and_transfer"),
                        F.col("restricted_use").cast("bigint").alias("restricted_use"))
    return wide.unpivot(["material", "plant", "storage_location", "batch"],
                        ["unrestricted", "quality_inspection", "transit_and_transfer", "restricted_use"],
                        "bucket", "qty")


# ------------------------------------------------------------ expected supply

def incoming_stock(purchase_lines: DataFrame, lead_days: Mapping[str, int] | None = None) -> DataFrame:
    """Undelivered purchase quantity per material, text, plant, vendor, date and document.

    Deleted lines and lines without a material are skipped; groups whose
    quantity sums to 0 or less are dropped.  ``available_date`` adds the
    receiving plant's lead time.
    """
    lines = purchase_lines.where(F.col("deletion_indicator").isNull() & F.col("material").isNotNull())
    grouped = (lines.groupBy(F.col("material"), F.col("short_text").alias("material_description"),
                             F.col("plant"), F.col("vendor").alias("supplying"),
                             F.to_date(parse_mixed_date("document_date")).alias("document_date"),
                             F.col("purchasing_document"))
               .agg(F.sum(strip_separators("still_to_be_delivered_qty")).alias("qty"))
               .where(F.col("qty") > 0))
    return grouped.select("material", "material_description", "plant", "supplying", "document_date",
                          "purchasing_document",
                          add_lead_time("document_date", "plant", lead_days).alias("available_date"), "qty")


def inbound_supply(purchase_lines: DataFrame, transit_orders: DataFrame, transfers: DataFrame,
                   lead_days: Mapping[str, int] | None = None) -> DataFrame:
    """Expected receipts from four feeds, labelled by source.

    'po': open purchase lines, dated by document date plus lead time;
    'unshipped' / 'in_transit': transit orders by stage; 'transfer': transfers
    into a different plant.  Callers pass feeds that do not overlap.
    """
    remaining = strip_separators("still_to_be_delivered_qty")
    po = (purchase_lines.distinct()
          .where(F.col("deletion_indicator").isNull() & F.col("material").isNotNull() & (remaining > 0))
          .select(F.lit("po").alias("source"), F.col("purchasing_document").alias("document"), "item",
                  "material", "plant",
                  add_lead_time(F.to_date(parse_mixed_date("document_date")), "plant", lead_days).alias("date"),
                  remaining.alias("qty")))
    transit = transit_orders.select(F.col("stage").alias("source"), "document", "item", "material",
                                    F.col("to_plant").alias("plant"), F.col("order_date").alias("date"), "qty")
    moved_in = (transfers.where(F.col("from_plant") != F.col("to_plant"))
                .select(F.lit("transfer").alias("source"), "document", "item", "material",
                        F.col("to_plant").alias("plant"), F.col("transfer_date").alias("date"), "qty"))
    return (po.unionByName(transit).unionByName(moved_in)
            .select("source", F.col("document").cast("bigint"), F.col("item").cast("bigint"),
                    F.col("material").cast("bigint"), "plant", F.col("date").cast("date"),
                    F.col("qty").cast("bigint")))


def outbound_supply(outbound: DataFrame, transfers: DataFrame) -> DataFrame:
    """Stock leaving a plant: counted sales lines and transfers out, labelled by source."""
    sales = shipped_lines(outbound, ["material", "plant", "posting_date", "qty"]).select(
        F.lit("sale").alias("source"), "document", "item", "material", "plant",
        F.col("posting_date").alias("date"), "qty")
    moved_out = (transfers.where(F.col("from_plant") != F.col("to_plant"))
                 .select(F.lit("transfer_out").alias("source"), "document", "item", "material",
                         F.col("from_plant").alias("plant"), F.col("transfer_date").alias("date"), "qty"))
    return sales.unionByName(moved_out)


def stock_movements(inbound: DataFrame, outbound: DataFrame) -> DataFrame:
    """Signed movements ``(material, plant, date, qty_in, qty_out)`` from both directions."""
    ins = inbound.select("material", "plant", "date", F.col("qty").cast("bigint").alias("qty_in"),
                         F.lit(0).cast("bigint").alias("qty_out"))
    outs = outbound.select("material", "plant", "date", F.lit(0).cast("bigint").alias("qty_in"),
                           F.col("qty").cast("bigint").alias("qty_out"))
    return ins.unionByName(outs)


# ------------------------------------------------------------------ balances

def closing_inventory(opening: DataFrame, movements: DataFrame, start=HORIZON_START, end=HORIZON_END) -> DataFrame:
    """Closing stock per day, material and plant from ``start`` to ``end``.

    closing = opening + all in - all out dated on or before the day, earlier
    movements folded into the first day.  Keys are every (material, plant)
    with opening stock or a dated movement up to ``end``.

    Plan: movements are pre-aggregated per key and day (partial aggregation
    absorbs hot materials), a running sum runs over at most one row per day
    and key, and each movement day is then exploded forward until the next
    one.  No grid is joined, and no window partition exceeds the horizon.
    """
    s, e = _d(start), _d(end)
    dated = movements.where(F.col("date").isNotNull() & (F.col("date") <= e))
    day = F.greatest(F.col("date"), s)
    in_horizon = F.col("date") >= s
    moves = dated.select(
        "material", "plant", day.alias("day"),
        F.when(in_horizon, F.lit(0)).otherwise(F.col("qty_in") - F.col("qty_out")).cast("bigint").alias("carry"),
        F.when(in_horizon, F.col("qty_in")).otherwise(F.lit(0)).cast("bigint").alias("qty_in"),
        F.when(in_horizon, F.col("qty_out")).otherwise(F.lit(0)).cast("bigint").alias("qty_out"))
    opens = opening.select("material", "plant", s.alias("day"), F.col("opening").cast("bigint").alias("carry"),
                           F.lit(0).cast("bigint").alias("qty_in"), F.lit(0).cast("bigint").alias("qty_out"))
    daily = (moves.unionByName(opens)
             .groupBy("material", "plant", "day")
             .agg(F.sum("carry").alias("carry"), F.sum("qty_in").alias("qty_in"), F.sum("qty_out").alias("qty_out"))
             # Each key becomes a row per day, so adaptive execution must not put all keys into a few tasks.
             # Dealt out by material alone, those rows needn't move again to meet other tables by material.
             .repartition(int(opening.sparkSession.conf.get("spark.sql.shuffle.partitions")), "material"))
    w = Window.partitionBy("material", "plant").orderBy("day")
    cumulative = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = daily.select(
        "material", "plant", "day", "qty_in", "qty_out",
        F.sum(F.col("carry") + F.col("qty_in") - F.col("qty_out")).over(cumulative).alias("closing"),
        F.lead("day", 1).over(w).alias("next_day"),
        F.lag("day", 1).over(w).isNull().alias("is_first"))
    span_from = F.when(F.col("is_first"), s).otherwise(F.col("day"))
    span_to = F.date_sub(F.coalesce(F.col("next_day"), F.date_add(e, 1)), 1)
    spread = marked.select("*", F.explode(F.sequence(span_from, span_to)).alias("date_key"))
    on_day = F.col("date_key") == F.col("day")
    return spread.select(
        "date_key", F.col("material").cast("bigint").alias("material"), "plant",
        F.when(on_day, F.col("qty_in")).otherwise(F.lit(0)).cast("bigint").alias("qty_in"),
        F.when(on_day, F.col("qty_out")).otherwise(F.lit(0)).cast("bigint").alias("qty_out"),
        F.when(F.col("date_key") < F.col("day"), F.lit(0)).otherwise(F.col("closing")).cast("bigint")
        .alias("closing_qty"))


def stock_as_of(opening: DataFrame, movements: DataFrame, as_of, end=HORIZON_END) -> DataFrame:
    """Balance per (material, plant) at the end of ``as_of``, without a daily grid.

    Keys are those of ``closing_inventory`` over the horizon ending at ``end``.
    """
    a, e = _d(as_of), _d(end)
    nets = (movements.where(F.col("date").isNotNull() & (F.col("date") <= e))
            .groupBy("material", "plant")
            .agg(F.sum(F.when(F.col("date") <= a, F.col("qty_in") - F.col("qty_out")).otherwise(0)).alias("net")))
    return (opening.join(nets, ["material", "plant"], "full")
            .select(F.col("material").cast("bigint"), "plant", a.alias("as_of"),
                    (F.coalesce("opening", F.lit(0)) + F.coalesce("net", F.lit(0))).cast("bigint").alias("balance")))


def free_quantity(opening: DataFrame, movements: DataFrame) -> DataFrame:
    """Balance per (material, plant) after every movement, whatever its date."""
    nets = movements.groupBy("material", "plant").agg(F.sum(F.col("qty_in") - F.col("qty_out")).alias("net"))
    return (opening.join(nets, ["material", "plant"], "full")
            .select(F.col("material").cast("bigint"), "plant",
                    (F.coalesce("opening", F.lit(0)) + F.coalesce("net", F.lit(0))).cast("bigint").alias("free_qty")))


def static_net(opening: DataFrame, inbound: DataFrame, transfers: DataFrame) -> DataFrame:
    """Opening + all inbound - transfers out per (material, plant): the balance before sales."""
    moved_out = (transfers.where(F.col("from_plant") != F.col("to_plant"))
                 .select("material", F.col("from_plant").alias("plant"), F.col("transfer_date").alias("date"), "qty"))
    moves = stock_movements(inbound, moved_out)
    return free_quantity(opening, moves).withColumnRenamed("free_qty", "net")


def movement_details(stock: DataFrame, inbound: DataFrame, outbound: DataFrame, start, end) -> DataFrame:
    """Documents dated in ``[start, end]`` with quantities in and out and all-plant stock."""
    s, e = _d(start), _d(end)
    ins = inbound.where(F.col("date").between(s, e)).select(
        "source", "document", "item", "material", "plant", "date",
        F.col("qty").cast("bigint").alias("qty_in"), F.lit(0).cast("bigint").alias("qty_out"))
    outs = outbound.where(F.col("date").between(s, e)).select(
        "source", "document", "item", "material", "plant", "date",
        F.lit(0).cast("bigint").alias("qty_in"), F.col("qty").cast("bigint").alias("qty_out"))
    all_plants = (stock.where(F.col("material").isNotNull()).distinct()
                  .groupBy("material").agg(F.sum("unrestricted").alias("stock_all_plants")))
    return (ins.unionByName(outs).join(all_plants, "material", "left")
            .select("source", "document", "item", "material", "plant", "date", "qty_in", "qty_out",
                    F.coalesce("stock_all_plants", F.lit(0)).cast("bigint").alias("stock_all_plants")))


# -------------------------------------------------------------- availability

def daily_availability(materials: DataFrame, stock_rows: DataFrame, receipts: DataFrame,
                       start=HORIZON_START, end=HORIZON_END) -> DataFrame:
    """Stock plus any receipt landing that day, per grid day, material and plant.

    Deliberately not cumulative: each day shows the snapshot's unrestricted
    stock plus only the receipts available that very day.  Receipts that
    match no grid row appear once with the grid and stock columns NULL.

    Plan: receipts are joined to the (small) stock rows, not to the grid.
    The grid is generated afterwards per stock row, skipping the days that
    already carry a receipt; that day set is bounded by the horizon length.
    """
    s, e = _d(start), _d(end)
    keys = ["material", "material_description", "plant"]
    with_stock = (materials.select("material").distinct()
                  .join(stock_rows.select(*keys, "unres_qty"), "material", "left"))
    rcpt = receipts.select("material", "plant", "available_date", F.col("qty").alias("r_qty"))
    in_range = F.col("available_date").between(s, e)
    matched = with_stock.join(rcpt.where(in_range), ["material", "plant"], "inner")
    receipt_days = matched.groupBy(*keys).agg(F.collect_set("available_date").alias("receipt_days"))
    plain_days = (dense_grid(with_stock.join(receipt_days, keys, "left"), start, end)
                  .where(F.col("receipt_days").isNull() | ~F.array_contains("receipt_days", F.col("date_key"))))
    pairs = with_stock.where(F.col("plant").isNotNull()).select("material", "plant").distinct() \
        .withColumn("__on_grid", F.lit(True))
    orphans = (rcpt.join(pairs, ["material", "plant"], "left")
               .where(F.col("__on_grid").isNull() | ~F.coalesce(in_range, F.lit(False))))
    rows = (plain_days.select("date_key", *keys, "unres_qty", F.lit(0).cast("bigint").alias("qty"),
                              F.col("date_key").alias("available_date"))
            .unionByName(matched.select(F.col("available_date").alias("date_key"), *keys, "unres_qty",
                                        F.col("r_qty").cast("bigint").alias("qty"), "available_date"))
            .unionByName(orphans.select(
                F.lit(None).cast("date").alias("date_key"), F.lit(None).cast("bigint").alias("material"),
                F.lit(None).cast("string").alias("material_description"),
                F.lit(None).cast("string").alias("plant"), F.lit(None).cast("bigint").alias("unres_qty"),
                F.col("r_qty").cast("bigint").alias("qty"), "available_date")))
    return rows.select("date_key", "material", "material_description", "plant", "unres_qty", "qty",
                       "available_date", (F.col("unres_qty") + F.col("qty")).cast("bigint").alias("available_qty"),
                       F.col("available_date").alias("stock_date"))


def receipt_availability(stock_rows: DataFrame, receipts: DataFrame, plant: str = "VN49", more_than: int = 2,
                         fallback_date=STOCK_DATE) -> DataFrame:
    """Stock plus each open receipt at one plant, for materials with many stock rows."""
    frequent = keep_frequent_keys(stock_rows, "material", more_than)
    at_plant = frequent.where(F.col("plant") == F.lit(plant))
    rcpt = receipts.select("material", "plant", "supplying", "available_date", "qty")
    return (at_plant.join(rcpt, ["material", "plant"], "left")
            .select("material", "material_description", "plant", "unres_qty", "qty", "supplying",
                    "available_date", (F.col("unres_qty") + F.col("qty")).cast("bigint").alias("available_qty"),
                    F.coalesce("available_date", _d(fallback_date)).alias("stock_date")))


def material_plant_grid(materials: DataFrame, skip: int = 5000, plants=PLANTS,
                        start=HORIZON_START, end=HORIZON_END) -> DataFrame:
    """Every day x material x plant, skipping the first ``skip`` material codes in order."""
    # A few bytes per material become thousands of rows, so adaptive execution must not put all materials
    # into a few tasks.  It ignores a repartition by material here, as the keys are already dealt out so.
    tasks = int(materials.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kept = skip_first_keys(materials, "material", skip).repartition(tasks).select(F.col("material").alias("material_id"))
    plant_col = F.explode(F.array(*[F.lit(p) for p in plants])).alias("plant")
    keyed = kept.select("material_id", plant_col)
    return dense_grid(keyed, start, end).select("date_key", "plant", "material_id")


# ---------------------------------------------------------- customer stock

def consignment_position(consignment: DataFrame, customers: DataFrame) -> DataFrame:
    """Stock held at each customer site per material and plant, summed over batches."""
    sums = (consignment.groupBy("customer", "material", "plant")
            .agg(*[F.sum(c).cast("bigint").alias(c) for c in
                   ("unrestricted", "in_quality_insp", "restricted_use", "in_transfer")],
                 F.count_distinct("batch").cast("bigint").alias("batches")))
    names = customers.select(F.col("customer_id").alias("customer"), F.col("name").alias("customer_name"))
    return (sums.join(names, "customer", "left")
            .select("customer", "customer_name", "material", "plant", "unrestricted", "in_quality_insp",
                    "restricted_use", "in_transfer", "batches"))


# ------------------------------------------------------------------- staging

def fill_rate_extracts(stock: DataFrame, open_orders: DataFrame, outbound: DataFrame,
                       location: str = "1100") -> dict[str, DataFrame]:
    """Fill-rate staging tables: stock at one location, renamed orders and sales, shipments."""
    return {
        "stock": stock.where(F.col("storage_location") == F.lit(location)).select(
            "material", "plant", "unrestricted", F.col("value_unrestricted").alias("val_unrestricted"),
            F.col("transit_and_transfer").alias("trans"), F.col("value_in_transit").alias("val_trans")),
        "open_orders": open_orders.select(
            "order_no", F.col("customer_po_line").alias("item"), F.col("date_entered").alias("order_date"),
            F.col("customer_abbreviation").alias("customer_code"), F.col("part_no").alias("material"),
            F.col("qty_open").alias("order_qty")),
        "sales_orders": outbound.select(F.col("document").alias("sales_doc"), F.col("customer").alias("sold_to"),
                                        "material", "qty", "plant"),
        "shipments": outbound,
    }


# ---------------------------------------------------------------------- jobs

def movement_inputs(t: Tables) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Opening stock, and everything that comes in and goes out, from the standard tables."""
    inbound = inbound_supply(t.purchase_lines, t.transit_orders, t.stock_transfers)
    outbound = outbound_supply(t.outbound_moves, t.stock_transfers)
    return opening_stock(t.plant_stock), inbound, outbound


def date_dimension_job(spark: SparkSession, base: str) -> DataFrame:
    """Write the two-year calendar, extended to every posting date of the goods issues, and return it."""
    first, last = Tables(spark, base).outbound_moves.agg(F.min("posting_date"), F.max("posting_date")).first()
    calendar = write_table(date_dimension(spark, HORIZON_START, HORIZON_END), run_folder(spark, "calendar"))
    extended = date_dimension(spark, min(first or HORIZON_START, HORIZON_START), max(last or HORIZON_END, HORIZON_END),
                              calendar)
    return write_table(extended, run_folder(spark, "calendar"))


def closing_inventory_job(spark: SparkSession, base: str) -> DataFrame:
    """Write the two-year closing-inventory table partitioned by month and return it."""
    opening, inbound, outbound = movement_inputs(Tables(spark, base))
    result = closing_inventory(opening, stock_movements(inbound, outbound))
    path = run_folder(spark, "closing_inventory")
    stored = write_table(result.withColumn("month", F.trunc("date_key", "month")), path, ["month"])
    return stored.select("date_key", "material", "plant", "qty_in", "qty_out", "closing_qty")


def closing_inventory_plan(spark: SparkSession, base: str) -> DataFrame:
    """The closing-inventory result as a lazy plan, without writing it."""
    opening, inbound, outbound = movement_inputs(Tables(spark, base))
    return closing_inventory(opening, stock_movements(inbound, outbound))


def stock_as_of_job(spark: SparkSession, base: str) -> DataFrame:
    opening, inbound, outbound = movement_inputs(Tables(spark, base))
    return stock_as_of(opening, stock_movements(inbound, outbound), dt.date(2023, 6, 30))


def free_quantity_job(spark: SparkSession, base: str) -> DataFrame:
    opening, inbound, outbound = movement_inputs(Tables(spark, base))
    return free_quantity(opening, stock_movements(inbound, outbound))


def movement_details_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    _, inbound, outbound = movement_inputs(t)
    return movement_details(t.plant_stock, inbound, outbound, dt.date(2023, 1, 1), dt.date(2023, 3, 31))


def inbound_supply_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return inbound_supply(t.purchase_lines, t.transit_orders, t.stock_transfers)


def current_stock_job(spark: SparkSession, base: str) -> DataFrame:
    return current_stock(Tables(spark, base).plant_stock)


def incoming_stock_job(spark: SparkSession, base: str) -> DataFrame:
    return incoming_stock(Tables(spark, base).purchase_lines)


def daily_availability_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return daily_availability(t.material_master, current_stock(t.plant_stock), incoming_stock(t.purchase_lines))


def receipt_availability_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return receipt_availability(current_stock(t.plant_stock), incoming_stock(t.purchase_lines))


def material_plant_grid_job(spark: SparkSession, base: str) -> DataFrame:
    """Write the material-plant-day grid table and return it."""
    grid = material_plant_grid(Tables(spark, base).material_master)
    return write_table(grid, run_folder(spark, "material_plant_grid"))


def stock_duplicate_materials_job(spark: SparkSession, base: str) -> DataFrame:
    return stock_duplicate_materials(Tables(spark, base).plant_stock)


def unpivot_stock_buckets_job(spark: SparkSession, base: str) -> DataFrame:
    return unpivot_stock_buckets(Tables(spark, base).plant_stock)


def consignment_position_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return consignment_position(t.consignment_stock, t.customer_master)


def fill_rate_extracts_job(spark: SparkSession, base: str) -> DataFrame:
    """Write the four fill-rate staging tables and return the stock staging table."""
    t = Tables(spark, base)
    folder = run_folder(spark, "fill_rate_extracts")
    stored = {name: write_table(df, f"{folder}/{name}")
              for name, df in fill_rate_extracts(t.plant_stock, t.open_orders, t.outbound_moves).items()}
    return stored["stock"]
