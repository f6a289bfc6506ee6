"""Balances stored by month: updates rewrite only what changes and equal a full computation."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from opsanalytics.plans import inventory, inventory_sql, month_store
from opsanalytics.plans.month_store import MonthStore
from tests.compare import differences

MOVES = "material long, plant string, date date, qty_in long, qty_out long"


def moves(rng, count, materials):
    day = lambda: dt.date(2021, 12, 1) + dt.timedelta(days=rng.randrange(800))
    return [(rng.choice(materials), rng.choice(["A", "B"]), day(), rng.randrange(9), rng.randrange(9)) for _ in range(count)]


def balances(df):
    return sorted(tuple(r) for r in df.select("date_key", "material", "plant", "qty_in", "qty_out", "closing_qty").collect())


def test_late_movements_rewrite_their_month_and_later_ones(spark, tmp_path):
    rng = random.Random(1)
    opening = spark.createDataFrame([(1, "A", 10), (4, "B", 3)], "material long, plant string, opening long")
    known = moves(rng, 60, [1, 2]) + [(m, p, dt.date(2022, 1, 5), 1, 0) for m in (1, 2) for p in "AB"]
    store = MonthStore(spark, str(tmp_path))
    month_store.store_closing_inventory(store, opening, spark.createDataFrame(known, MOVES))
    late = [(1, "A", dt.date(2023, 10, 30), 0, 7), (2, "B", dt.date(2023, 11, 2), 5, 0), (1, "A", None, 1, 1), (1, "A", dt.date(2024, 3, 1), 1, 0)]
    month_store.add_late_movements(store, spark.createDataFrame(late, MOVES))
    rewritten = [m for m, folder in store.months().items() if folder.startswith(store.updates()[1])]
    assert rewritten == ["2023-10", "2023-11", "2023-12"]
    full = inventory.closing_inventory(opening, spark.createDataFrame(known + late, MOVES))
    assert balances(store.read(month_store.CLOSING_SCHEMA)) == balances(full)

    fresh = [(9, "A", dt.date(2023, 12, 30), 4, 0)]  # a new material needs rows for all days
    month_store.add_late_movements(store, spark.createDataFrame(fresh, MOVES))
    full = inventory.closing_inventory(opening, spark.createDataFrame(known + late + fresh, MOVES))
    assert balances(store.read(month_store.CLOSING_SCHEMA)) == balances(full)
    month_store.add_late_movements(store, spark.createDataFrame([], MOVES))
    assert len(store.updates()) == 3


def test_month_ends_equal_the_last_days(spark):
    movements = spark.createDataFrame(moves(random.Random(2), 80, [1, 2, 3]), MOVES)
    opening = spark.createDataFrame([(1, "A", 10), (7, "A", 0)], "material long, plant string, opening long")
    days = inventory.closing_inventory(opening, movements).where("date_key = last_day(date_key)")
    expected = sorted((r.date_key.replace(day=1), r.material, r.plant, r.closing_qty) for r in days.collect())
    assert sorted(tuple(r) for r in month_store.month_end_balances(opening, movements).collect()) == expected


def test_an_issue_changes_the_month_ends_until_it_is_loaded(spark, tmp_path):
    opening = spark.createDataFrame([(1, "A", 10)], "material long, plant string, opening long")
    issues = spark.createDataFrame([(1, "A", dt.date(2023, 3, 30), 4, dt.datetime(2023, 5, 2)), (1, "A", dt.date(2023, 6, 30), 1, dt.datetime(2023, 6, 30, 23))],
                                   "material long, plant string, posting_date date, qty long, loaded_at timestamp_ntz")
    movements = issues.select("material", "plant", F.col("posting_date").alias("date"), F.lit(0).cast("long").alias("qty_in"), F.col("qty").alias("qty_out"))
    changes = month_store.restate_month_ends(MonthStore(spark, str(tmp_path)), opening, movements, issues)
    assert sorted(tuple(r) for r in changes.collect()) == [(dt.date(2023, m, 1), 1, "A", 10, 6, -4) for m in (3, 4)]


def test_restated_month_ends_match_sql(spark, data_root):
    for folder in ("sf0.001", "odd"):
        base = os.path.join(data_root, folder)
        assert differences(month_store.restate_month_ends_job(spark, base), inventory_sql.RESTATED_MONTH_ENDS, base) == {}
