from opsanalytics.plans import inventory, star_schema
from opsanalytics.sources.tables import Tables


def test_rows_without_a_dimension_row_say_which_key_failed(spark):
    fact = spark.createDataFrame([(1, "A", 5), (1, "A", 5), (2, "A", 1), (None, "a", 1), (1, None, 0)], "m int, p string, qty int")
    materials, plants = spark.createDataFrame([(1,), (1,)], "id int"), spark.createDataFrame([("A",)], "code string")
    found = star_schema.match_dimensions(fact, {"m": materials, "p": plants})
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, [
        (1, "A", 5, "", False), (1, "A", 5, "", False), (2, "A", 1, "no m", True), (None, "a", 1, "no m, no p", True),
        (1, None, 0, "no p", True)]))


def test_loaded_and_rejected_rows_are_all_rows(spark, sf001):
    found = {r.table_name: (r.rows_loaded, r.rows_rejected)
             for r in star_schema.inventory_star_schema_job(spark, sf001).collect()}
    t = Tables(spark, sf001)
    assert list(found) == ["dim_date", "dim_material", "dim_plant", "stock", "inbound", "outbound", "closing_inventory"]
    assert found["dim_material"] == (t.material_master.count(), 0) and found["dim_plant"] == (3, 0)
    assert sum(found["stock"]) == t.plant_stock.distinct().count()
    assert sum(found["inbound"]) == inventory.inbound_supply_job(spark, sf001).count()
    assert sum(found["outbound"]) == inventory.outbound_supply(t.outbound_moves, t.stock_transfers).count()
    assert sum(found["closing_inventory"]) == inventory.closing_inventory_plan(spark, sf001).count()
    materials = {r[0] for r in t.material_master.select("material").collect()}
    stock = t.plant_stock.distinct().select("material", "plant").collect()
    assert found["stock"][0] == sum(r.material in materials and r.plant in inventory.PLANTS for r in stock)


def test_daily_rows_stay_in_place_when_matched_by_material(spark, capsys):
    stock = spark.createDataFrame([(1, "VN49", 5)], "material long, plant string, opening long")
    moves = spark.createDataFrame([], "material long, plant string, date date, qty_in long, qty_out long")
    daily = inventory.closing_inventory(stock, moves)
    matched = star_schema.match_dimensions(daily, {"material": spark.createDataFrame([(1,)], "material long")}, large=["material"])
    matched.explain()
    plan = capsys.readouterr().out
    above = plan[:plan.index("explode(sequence")]
    assert "ShuffledHashJoin" in above and "Exchange" not in above and "Sort" not in above
    assert matched.where("not rejected").count() == 730
