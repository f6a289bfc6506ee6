import datetime as dt
from decimal import Decimal

from opsanalytics.plans import forecasts, quotes


def test_markup_examples(spark):
    prices = spark.createDataFrame([(1, Decimal("35.87"), None), (2, Decimal("1300.00"), None),
                                    (3, None, Decimal("1.00"))],
                                   "p_partkey long, base_cost decimal(18,2), extra_cost decimal(18,2)")
    got = {r.p_partkey: (r.markup, r.price) for r in quotes.marked_up_prices(prices, "0.6").collect()}
    assert got == {1: (Decimal("21.52"), Decimal("57.39")), 2: (Decimal("780.00"), Decimal("2080.00")),
                   3: (Decimal("0.60"), Decimal("1.60"))}


def test_flatten_outline_new_category_clears_subcategory(spark):
    rows = [("L", 1, "category", "Filters"), ("L", 2, "subcategory", "Oil"), ("L", 3, "item", "F-1"),
            ("L", 4, "category", "Hoses"), ("L", 5, "item", "H-1"), ("L", 6, "subcategory", "Air"),
            ("L", 7, "item", "H-2"), ("M", 1, "item", "orphan")]
    df = spark.createDataFrame(rows, "list_id string, row_no int, level string, text string")
    got = {r.item: (r.category, r.subcategory) for r in quotes.flatten_outline(df, keep=()).collect()}
    assert got == {"F-1": ("Filters", "Oil"), "H-1": ("Hoses", None), "H-2": ("Hoses", "Air"), "orphan": (None, None)}


def test_quote_rollup_first_price_and_misses(spark):
    lines = spark.createDataFrame([(1, "kit", Decimal("2")), (1, "bolt", Decimal("3"))],
                                  "quote_id long, item string, qty decimal(18,2)")
    recipes = spark.createDataFrame([("kit", "bolt", "material", Decimal("4")), ("kit", "hour", "labour", Decimal("1")),
                                     ("kit", "gasket", "material", Decimal("1")), ("kit", "bolt", "freight", Decimal("10"))],
                                    "item string, component string, cost_type string, qty decimal(18,2)")
    prices = spark.createDataFrame([("bolt", 2, Decimal("9.00")), ("bolt", 1, Decimal("0.50")),
                                    ("hour", 1, Decimal("30.00"))],
                                   "component string, row_no int, unit_price decimal(18,2)")
    row = quotes.quote_rollup(lines, recipes, prices, ["material", "labour"]).first()
    # Freight is no listed type: it counts in the total and as other cost.
    assert (row.material_cost, row.labour_cost, row.direct_cost, row.other_cost, row.total_cost, row.unpriced) == (
        Decimal("4.00"), Decimal("60.00"), Decimal("1.50"), Decimal("10.00"), Decimal("75.50"), 1)


def test_forecast_vs_actual(spark):
    m = dt.date(2023, 1, 1)
    actual = spark.createDataFrame([(m, 1, "A", 5, Decimal("10.00")), (m, 2, "A", 1, None)],
                                   "month date, material long, plant string, qty long, amount decimal(28,2)")
    fc = forecasts.stack_forecasts({"v1": spark.createDataFrame(
        [(m, 1, "A", 3, Decimal("4.00")), (m, 3, "A", 2, Decimal("1.00"))],
        "month date, material long, plant string, qty long, revenue decimal(28,2)")})
    products = spark.createDataFrame([(1, "bolt", "MG1")], "material long, description string, material_group string")
    got = {r.material: (r.actual_qty, r.forecast_qty, r.qty_variance, r.revenue_variance, r.description)
           for r in forecasts.forecast_vs_actual(actual, fc, products, ["v1"]).collect()}
    assert got == {1: (5, 3, 2, Decimal("6.00"), "bolt"), 2: (1, 0, 1, Decimal("0.00"), None),
                   3: (0, 2, -2, Decimal("-1.00"), None)}


def test_both_sides_are_summed_in_one_pass(spark, capsys):
    sales = spark.createDataFrame([("v1", 1, 5, 2), ("v1", None, 3, None)], "version string, sku long, qty long, revenue long")
    compared = forecasts.compare_versions(sales, sales, ["sku"])
    compared.explain()
    assert "Join" not in capsys.readouterr().out
    # A NULL key matches nothing, so each side has its own row.
    assert sorted((r.sku or 0, r.actual_qty, r.forecast_qty) for r in compared.collect()) == [(0, 0, 3), (0, 3, 0), (1, 5, 5)]
