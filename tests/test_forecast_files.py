"""Forecast files: right files load whole, wrong ones are set aside, and tracking compares versions with sales."""

import datetime as dt
import decimal
import os

import duckdb

from opsanalytics.plans.forecasts import track_forecasts
from opsanalytics.streaming.forecast_files import LINES_SCHEMA, ForecastFiles

HEADER = "sku,label,country,month,channel,qty,revenue"


def test_files_load_whole_or_not_at_all(spark, tmp_path):
    # Made up: one file for every way in which a header or line can be wrong.
    files = {
        "right": [" SKU ,Label,country,month,channel,revenue,qty", "1,a b,VN, 2023-04 ,OEM,12.5,7", "2,c,VN,2023-05,OEM,3,0"],
        "no data": [HEADER], "twice": ["sku,sku,country,month,channel,qty,revenue", "1,1,VN,2023-04,OEM,1,1"],
        "more": [HEADER + ",x", "1,a,VN,2023-04,OEM,1,1,1"], "headless": [None, "1,a,VN,2023-04,OEM,1,1"],
        "lines": [HEADER, "", "1,a,VN,2023-04,OEM,1", "1,a,VN,2023-04,OEM,1,1,", "1, ,VN,2023-04,OEM,1,1", "x,a,VN,2023-04,OEM,1,1",
                  "1,a,VN,2023-13,OEM,1,1", "1,a,VN,2023-4,OEM,1,1", "1,a,VN,2023-04,OEM,-1,1", "1,a,VN,2023-04,OEM,1,1.234",
                  "1,a,VN,2023-04,OEM,1,1.", "1234567890123456,a,VN,2023-04,OEM,1,1", "1,a,VN,2023-04,OEM,1,1"],
    }
    landing, store = tmp_path / "in", ForecastFiles(spark, str(tmp_path / "out"))
    for name, lines in files.items():
        rows = [(name, "April", dt.datetime(2023, 4, 1), i, line) for i, line in enumerate(lines, 1) if line is not None]
        spark.createDataFrame(rows, LINES_SCHEMA).coalesce(1).write.parquet(str(landing / name.replace(" ", "-")))
        if name in ("twice", "lines"):
            store.update(str(landing), str(tmp_path / "progress"))
    store.update(str(landing), str(tmp_path / "progress"))
    outcomes = {r.file: tuple(r)[1:] for r in store.outcomes().collect()}
    assert outcomes == {"right": (True, None, 2, 0), "no data": (True, None, 0, 0), "twice": (False, "header", 1, 0), "more": (False, "header", 1, 0),
                        "headless": (False, "header", 1, 0), "lines": (False, "lines", 12, 11)}
    assert store.outcomes().count() == len(files)
    money = decimal.Decimal
    assert sorted(tuple(r)[3:] for r in store.forecasts().collect()) == [
        (1, "a b", "VN", dt.date(2023, 4, 1), "OEM", 7, money("12.50")), (2, "c", "VN", dt.date(2023, 5, 1), "OEM", 0, money("3.00"))]
    assert store.wrong_lines().where("file = 'lines'").count() == 11


def test_tracking_matches_a_plain_count(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    actuals = spark.read.parquet(f"{folder}/sales_actuals.parquet")
    products = spark.read.parquet(f"{folder}/sales_products.parquet")
    # Made up from the sales: two versions that cover some months each, one with lower-case labels.
    forecasts = actuals.where("qty % 3 = 0 and month >= '2023-04-01'").selectExpr("'April' as version", "sku", "lower(label) || ' ' as label", "country", "month", "channel", "qty * 2 as qty", "revenue")
    forecasts = forecasts.unionByName(forecasts.where("month >= '2023-08-01'").selectExpr("'May' as version", "sku + 1 as sku", "label", "country", "month", "channel", "qty", "revenue"))
    got = track_forecasts(actuals, forecasts, products).toPandas()
    con = duckdb.connect()
    con.register("f", forecasts.toPandas())
    con.register("a", actuals.toPandas())
    expected = con.execute("""
        with fs as (select version, sku, upper(trim(label)) l, upper(trim(country)) c, month::date m, upper(trim(channel)) h, sum(qty) q from f group by all),
        acts as (select version, sku, upper(trim(label)) l, upper(trim(country)) c, a.month::date m, upper(trim(channel)) h, sum(qty) q
                 from a join (select distinct version, month::date m from f) v on a.month::date = v.m group by all)
        select count(*), sum(coalesce(acts.q, 0)), sum(coalesce(fs.q, 0)), sum(abs(coalesce(acts.q, 0) - coalesce(fs.q, 0)))
        from fs full join acts using (version, sku, l, c, m, h)""").fetchone()
    assert (len(got), got.actual_qty.sum(), got.forecast_qty.sum(), got.qty_variance.abs().sum()) == expected
    assert got.product_name.notna().any() and not got.duplicated(["version", "sku", "label", "country", "month", "channel"]).any()
