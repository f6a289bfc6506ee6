import datetime as dt
import math
from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F

from opsanalytics.plans import sales
from opsanalytics.plans.inventory import shipped_lines
from opsanalytics.sources.tables import Tables


def open_order_rows(spark, rows):
    cols = ["extract_week", "order_no", "customer_po_line", "customer_abbreviation", "part_no", "qty_open",
            "qty_reserved", "qty_picked", "qty_backordered", "total_value_open"]
    return spark.createDataFrame(rows, "extract_week date, order_no long, customer_po_line long, "
                                       "customer_abbreviation long, part_no string, qty_open long, qty_reserved long, "
                                       "qty_picked long, qty_backordered long, total_value_open decimal(18,2)").select(*cols)


WEEK_1, WEEK_2, WEEK_3 = dt.date(2023, 1, 2), dt.date(2023, 1, 9), dt.date(2023, 1, 16)


def weeks(spark):
    return open_order_rows(spark, [
        (WEEK_1, 1, 1, 7, "007", 10, 0, 0, 0, Decimal("100.00")),
        (WEEK_1, 2, 1, 7, "008", 5, 0, 0, 0, Decimal("50.00")),
        (WEEK_2, 1, 1, 7, "007", 8, 0, 0, 0, Decimal("80.00")),
        (WEEK_3, 1, 1, 7, "007", 6, 0, 0, 0, Decimal("60.00")),
        (WEEK_3, 1, 1, 7, "007", 7, 0, 0, 0, Decimal("70.00")),   # a repeat within one week: larger qty wins
        (WEEK_3, 2, 1, 7, "008", 5, 0, 0, 0, Decimal("50.00")),   # missing in WEEK_2, back in WEEK_3
        (WEEK_3, None, None, None, None, None, None, None, None, None),  # junk trailer
    ])


def exact_lines(spark, base):
    return shipped_lines(Tables(spark, base).outbound_moves)


def test_reach_estimates_within_bounds(spark, sf01):
    t = Tables(spark, sf01)
    est = sales.approx_customers_per_material(t.outbound_moves)
    exact = (t.outbound_moves.where(F.col("customer").isNotNull()
                                    & (F.upper(F.trim("status")) != "CANCELLED"))
             .groupBy(F.trunc("posting_date", "month").alias("month"), "material")
             .agg(F.count_distinct("customer").alias("exact")))
    both = est.join(exact, ["month", "material"], "full").toPandas()
    assert both["customers"].notna().all() and both["exact"].notna().all()
    err = (both["customers"] - both["exact"]).abs() / both["exact"]
    assert (err <= 0.05).mean() >= 0.95 and (err <= 0.15).all()


def test_percentiles_rank_within_one_percent(spark, sf001):
    got = sales.outbound_qty_percentiles(Tables(spark, sf001).outbound_moves).toPandas()
    lines = exact_lines(spark, sf001).select("plant", F.trunc("posting_date", "month").alias("month"), "qty").toPandas()
    for _, row in got.iterrows():
        qs = sorted(lines[(lines.plant == row.plant) & (lines.month == row.month)]["qty"])
        n = len(qs)
        assert n == row.lines
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(qs) if v == row[col]]
            assert ranks and min(abs(r - target) for r in ranks) <= max(0.01 * n, 1)


def test_forecast_beats_repeating_last_month(spark, sf01):
    monthly = sales.monthly_outbound_by_material(Tables(spark, sf01).outbound_moves)
    hist = sales.monthly_history(monthly, dt.date(2022, 1, 1), dt.date(2023, 9, 1))
    fc = sales.forecast_monthly_demand(hist, dt.date(2023, 9, 1))
    actual = (sales.monthly_history(monthly, dt.date(2022, 1, 1), dt.date(2023, 12, 1))
              .where("month >= '2023-10-01'").select("material", "plant", "month", F.col("qty").alias("actual")))
    naive = hist.where("month = '2023-09-01'").select("material", "plant", F.col("qty").alias("naive"))
    j = fc.join(actual, ["material", "plant", "month"], "left").join(naive, ["material", "plant"]).fillna(0.0)
    err = j.agg(F.sum(F.abs(F.col("forecast_qty") - F.col("actual"))).alias("m"),
                F.sum(F.abs(F.col("naive") - F.col("actual"))).alias("n")).first()
    assert err.m <= err.n
    assert fc.where("forecast_qty < 0").count() == 0


def test_top_customers_ties_and_limit(spark):
    rows = [(i, 10, 1, "P", dt.date(2023, 5, 1), 1, "SHIPPED", Decimal("5.00") if i != 3 else None, c)
            for i, c in enumerate([5, 4, 3, 3, 9] + list(range(100, 110)))]
    moves = spark.createDataFrame(rows, "document long, item long, material long, plant string, posting_date date, "
                                        "qty long, status string, amount decimal(18,2), customer long")
    names = spark.createDataFrame([(4, "four")], "customer_id long, name string")
    out = sales.top_customers_by_year(moves, names).orderBy("rank").toPandas()
    assert len(out) == 10
    assert list(out.customer[:3]) == [3, 4, 5] or list(out.customer[:1]) == [3]
    assert out.loc[out.customer == 4, "customer_name"].iloc[0] == "four"
    assert isinstance(out, pd.DataFrame)
