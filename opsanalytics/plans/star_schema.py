"""The inventory reports' star schema: dimension and fact tables, with unmatched facts set aside.

A fact row is loaded if each of its keys occurs in that key's dimension.  Every fact table is
computed and written once, partitioned by ``rejected``; rejected rows name the keys that failed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from opsanalytics.plans import inventory
from opsanalytics.session import run_folder
from opsanalytics.sources.tables import Tables, write_table


def match_dimensions(fact: DataFrame, dimensions: dict[str, DataFrame], large: Sequence[str] = ()) -> DataFrame:
    """``fact`` with ``reason``, the keys without a dimension row, and ``rejected``.

    ``dimensions`` maps a column of ``fact`` to the table whose first column holds its allowed
    values.  Values compare exactly, and NULL never matches.  Keys in ``large`` have dimensions that
    grow with the data: their values are looked up in a hash table per task, so facts aren't sorted.
    """
    missing = []
    for key, dimension in dimensions.items():
        known, found = f"__{key}", f"__has_{key}"
        allowed = dimension.select(F.col(dimension.columns[0]).alias(known)).distinct().withColumn(found, F.lit(True))
        allowed = allowed.hint("shuffle_hash") if key in large else allowed
        fact = fact.join(allowed, F.col(key) == F.col(known), "left").drop(known)
        missing.append(found)
    reason = F.concat_ws(", ", *[F.when(F.col(m).isNull(), f"no {key}") for m, key in zip(missing, dimensions)])
    return fact.withColumn("reason", reason).drop(*missing).withColumn("rejected", F.col("reason") != "")


def inventory_star_schema_job(spark: SparkSession, base: str) -> DataFrame:
    """Write all dimension and fact tables; returns rows loaded and rejected per table."""
    t, folder = Tables(spark, base), run_folder(spark, "star_schema")
    plants = spark.createDataFrame([(p,) for p in inventory.PLANTS], "plant string")
    date, material, plant = (write_table(df, f"{folder}/{name}") for name, df in {
        "dim_date": inventory.date_dimension_job(spark, base), "dim_material": t.material_master, "dim_plant": plants}.items())
    by_key = {"material": material, "plant": plant}
    facts = {
        "stock": (t.plant_stock.distinct(), by_key),
        "inbound": (inventory.inbound_supply(t.purchase_lines, t.transit_orders, t.stock_transfers), by_key | {"date": date}),
        "outbound": (inventory.outbound_supply(t.outbound_moves, t.stock_transfers), by_key | {"date": date}),
        "closing_inventory": (inventory.closing_inventory_plan(spark, base), by_key | {"date_key": date}),
    }
    tables = {"dim_date": date, "dim_material": material, "dim_plant": plant} | {
        name: write_table(match_dimensions(fact, keys, large=["material"]), f"{folder}/{name}", ["rejected"])
        for name, (fact, keys) in facts.items()}

    def report(name: str, table: DataFrame) -> DataFrame:
        rejected = F.count_if(F.col("rejected").cast("boolean")) if "rejected" in table.columns else F.lit(0).cast("long")
        return table.agg(F.lit(name).alias("table_name"), (F.count(F.lit(1)) - rejected).alias("rows_loaded"),
                         rejected.alias("rows_rejected"))

    return reduce(DataFrame.unionByName, [report(name, table) for name, table in tables.items()])
