import datetime as dt

from pyspark.sql import functions as F

from opsanalytics.plans import inventory as inv
from opsanalytics.sources.tables import Tables, write_table

D = dt.date


def movements(spark, rows):
    return spark.createDataFrame(rows, "material long, plant string, date date, qty_in long, qty_out long")


def opening(spark, rows):
    return spark.createDataFrame(rows, "material long, plant string, opening long")


def test_closing_inventory_example(spark):
    op = opening(spark, [(1, "VN49", 10)])
    mv = movements(spark, [(1, "VN49", D(2022, 1, 2), 5, 0), (1, "VN49", D(2022, 1, 3), 0, 20)])
    rows = inv.closing_inventory(op, mv, D(2022, 1, 1), D(2022, 1, 3)).orderBy("date_key").collect()
    assert [(r.qty_in, r.qty_out, r.closing_qty) for r in rows] == [(0, 0, 10), (5, 0, 15), (0, 20, -5)]


def test_closing_inventory_keys_prior_and_late_movements(spark):
    op = opening(spark, [(1, "A", 8)])
    mv = movements(spark, [
        (1, "A", D(2021, 12, 1), 2, 0),        # before the horizon: folded into day one
        (2, "B", D(2022, 1, 3), 4, 0),         # a key without opening stock
        (3, "C", D(2022, 2, 1), 9, 0),         # only after the horizon: not a key
        (1, "A", None, 100, 0),                # undated: ignored
        (1, "A", D(2022, 1, 2), 1, 1), (1, "A", D(2022, 1, 2), 0, 3),
    ])
    out = inv.closing_inventory(op, mv, D(2022, 1, 1), D(2022, 1, 3))
    got = {(r.material, r.date_key.day): (r.qty_in, r.qty_out, r.closing_qty) for r in out.collect()}
    assert got == {(1, 1): (0, 0, 10), (1, 2): (1, 4, 7), (1, 3): (0, 0, 7),
                   (2, 1): (0, 0, 0), (2, 2): (0, 0, 0), (2, 3): (4, 0, 4)}


def test_as_of_and_free_quantity_examples(spark):
    op = opening(spark, [(1, "VN49", 8)])
    mv = movements(spark, [(1, "VN49", D(2022, 10, 26), 0, 8), (1, "VN49", D(2023, 2, 15), 0, 8)])
    as_of = inv.stock_as_of(op, mv, D(2023, 1, 30), D(2023, 12, 31)).first()
    assert as_of.balance == 0
    assert inv.free_quantity(op, mv).first().free_qty == -8


def test_daily_availability_example(spark):
    mats = spark.createDataFrame([(1,), (2,)], "material long")
    stock = spark.createDataFrame([(1, "part", "VN49", 10)], "material long, material_description string, "
                                                             "plant string, unres_qty long")
    receipts = spark.createDataFrame([(1, "VN49", D(2022, 1, 2), 5), (1, "VN49", D(2025, 1, 1), 7),
                                      (9, "VN49", D(2022, 1, 2), 3)],
                                     "material long, plant string, available_date date, qty long")
    out = inv.daily_availability(mats, stock, receipts, D(2022, 1, 1), D(2022, 1, 3))
    by_mat = out.where("material = 1").orderBy("date_key").collect()
    assert [r.available_qty for r in by_mat] == [10, 15, 10]
    assert out.where("material = 2").count() == 3
    assert out.where("material = 2 and available_qty is null and qty = 0").count() == 3
    orphans = out.where("material is null").collect()
    assert sorted(r.qty for r in orphans) == [3, 7]


def test_date_dimension(spark):
    cal = inv.date_dimension(spark, D(2022, 1, 1), D(2023, 12, 31))
    assert cal.count() == 730
    first = cal.orderBy("date_key").first()
    assert (first.day_name, first.quarter, first.is_weekend) == ("Saturday", "Q1", True)
    extended = inv.date_dimension(spark, D(2023, 12, 1), D(2024, 1, 31), existing=cal)
    assert extended.count() == 730 + 31 and extended.select("date_key").distinct().count() == 761


def test_grid_size_is_the_product(spark):
    mats = spark.range(5010).select((F.col("id") + 100).alias("material"))
    grid = inv.material_plant_grid(mats, 5000, ("VN49", "VNT0"), D(2022, 1, 1), D(2022, 1, 10))
    assert grid.count() == 10 * 2 * 10
    assert grid.agg(F.min("material_id")).first()[0] == 5100


def test_closing_matches_as_of_and_free_quantity(spark, sf001):
    t = Tables(spark, sf001)
    op = inv.opening_stock(t.plant_stock)
    mv = inv.stock_movements(inv.inbound_supply(t.purchase_lines, t.transit_orders, t.stock_transfers),
                             inv.outbound_supply(t.outbound_moves, t.stock_transfers))
    closing = inv.closing_inventory(op, mv)
    day = closing.where(F.col("date_key") == F.lit(D(2023, 6, 30))).select("material", "plant", "closing_qty")
    as_of = inv.stock_as_of(op, mv, D(2023, 6, 30))
    assert day.join(as_of, ["material", "plant"], "full").where("closing_qty <=> balance").count() == as_of.count()
    assert closing.count() == 730 * as_of.count()
    # Movements dated within the horizon only: the last day equals the all-time balance.
    dated = mv.where(F.col("date").between(D(2022, 1, 1), D(2023, 12, 31)))
    last = inv.closing_inventory(op, dated).where(F.col("date_key") == F.lit(D(2023, 12, 31)))
    free = inv.free_quantity(op, dated)
    assert last.join(free, ["material", "plant"]).where("closing_qty != free_qty").count() == 0


def test_consignment_position(spark):
    cons = spark.createDataFrame([(1, 5, "VN49", 1, 2, 3, 4, 10), (1, 5, "VN49", 1, 2, 3, 4, None),
                                  (2, 5, "VNT0", 1, 1, 1, 1, 11)],
                                 "customer long, material long, plant string, unrestricted long, in_quality_insp long,"
                                 " restricted_use long, in_transfer long, batch long")
    cust = spark.createDataFrame([(1, "Acme  ")], "customer_id long, name string")
    rows = {r.customer: r for r in inv.consignment_position(cons, cust).collect()}
    assert (rows[1].unrestricted, rows[1].batches, rows[1].customer_name) == (2, 1, "Acme  ")
    assert rows[2].customer_name is None


def test_daily_rows_are_made_by_many_tasks(spark, tmp_path):
    materials = spark.range(40).withColumnRenamed("id", "material")
    grid = inv.material_plant_grid(materials, skip=10)
    write_table(grid, str(tmp_path / "grid"))
    assert len(list((tmp_path / "grid").glob("part-*.parquet"))) > 1
    opening = materials.selectExpr("material", "'VN49' as plant", "1L as opening")
    moves = spark.createDataFrame([], "material long, plant string, date date, qty_in long, qty_out long")
    days = inv.closing_inventory(opening, moves)
    write_table(days, str(tmp_path / "days"))
    assert len(list((tmp_path / "days").glob("part-*.parquet"))) > 1


def test_writing_a_partitioned_table_leaves_the_session_as_it_was(spark, tmp_path):
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    rows = spark.range(0, 1000, 1, 1).selectExpr("id", "id % 7 as part")
    stored = write_table(rows, str(tmp_path / "parts"), ["part"])
    assert stored.count() == 1000 and len(list((tmp_path / "parts").glob("part=*/*.parquet"))) == 7
    assert spark.conf.get(setting) == before
