import datetime as dt

from opsanalytics.plans import inventory, replenishment as rep
from opsanalytics.sources.tables import Tables

D = dt.date
MOVES = "material long, plant string, date date, qty_in long, qty_out long"
OPENING = "material long, plant string, opening long"
FLOW = "source string, document long, item long, material long, plant string, date date, qty long"


def test_shortage_is_dated_and_measured(spark):
    opening = spark.createDataFrame([(1, "A", 10), (2, "A", -1), (3, "A", 5)], OPENING)
    moves = spark.createDataFrame([
        (1, "A", D(2023, 7, 5), 0, 12), (1, "A", D(2023, 7, 8), 5, 0), (1, "A", None, 0, 99),
        (3, "A", D(2023, 7, 31), 0, 9),                      # a day after the range
        (4, "B", D(2023, 7, 30), 0, 1)], MOVES)              # no opening stock, short on the last day
    got = {tuple(r) for r in rep.stock_cover_alerts(opening, moves, D(2023, 6, 30), 30).collect()}
    assert got == {(1, "A", 10, D(2023, 7, 5), 5, -2), (2, "A", -1, D(2023, 6, 30), 0, -1),
                   (4, "B", 0, D(2023, 7, 30), 30, -1)}


def test_reorder_point_is_rounded_up(spark):
    opening = spark.createDataFrame([(1, "VN49", 103), (2, "VN51", 1)], OPENING)
    moves = spark.createDataFrame([(1, "VN49", D(2022, 5, 1), 0, 100), (1, "VN49", D(2024, 1, 1), 0, 50),
                                   (3, "VNT0", D(2021, 12, 1), 0, 7), (4, "VN49", D(2022, 1, 1), 0, 730)], MOVES)
    got = {tuple(r) for r in rep.reorder_points(opening, moves).collect()}
    assert got == {(1, "VN49", 28, 100, 4, 3, True), (2, "VN51", 0, 0, 0, 1, False), (3, "VNT0", 35, 0, 0, -7, True),
                   (4, "VN49", 28, 730, 28, -730, True)}


def test_alerts_and_points_agree_with_the_daily_balance(spark, sf001):
    daily = inventory.closing_inventory_plan(spark, sf001)
    short, last = {}, {}
    for r in daily.where("date_key between '2023-06-30' and '2023-07-30' or date_key = '2023-12-31'").collect():
        if r.date_key == D(2023, 12, 31):
            last[r.material, r.plant] = r.closing_qty
        elif r.closing_qty < 0:
            day, low = short.get((r.material, r.plant), (r.date_key, 0))
            short[r.material, r.plant] = min(day, r.date_key), min(low, r.closing_qty)
    alerts = rep.stock_cover_alerts_job(spark, sf001).collect()
    assert {(r.material, r.plant): (r.short_date, r.lowest_qty) for r in alerts} == short
    points = rep.reorder_points_job(spark, sf001).collect()
    assert {(r.material, r.plant): r.closing_qty for r in points} == last


def test_backorders_wait_for_the_receipt_that_covers_them(spark):
    opening = spark.createDataFrame([(1, "A", 10)], OPENING)
    inbound = spark.createDataFrame([("po", 9, 1, 1, "A", D(2023, 1, 4), 5)], FLOW)
    sales = [(1, 10, 7, 1, "A", D(2023, 1, 1), 8, "OPEN"), (2, 10, 7, 1, "A", D(2023, 1, 2), 5, " open "),
             (3, 10, 7, 1, "A", D(2023, 1, 3), 1, "SHIPPED"), (3, 20, 7, 1, "A", D(2023, 1, 3), 2, "OPEN"),
             (4, 10, 7, 2, "A", D(2023, 1, 3), 1, "OPEN")]   # a material without any stock or receipt
    lines = spark.createDataFrame(sales, "document long, item long, customer long, material long, plant string, "
                                         "posting_date date, qty long, status string")
    out = spark.createDataFrame([("sale", d, i, m, p, day, n) for d, i, _, m, p, day, n, _ in sales], FLOW)
    got = {(r.document, r.item): (r.available_date, r.days_late)
           for r in rep.backorder_dates(opening, inbound, out, lines).collect()}
    assert got == {(2, 10): (D(2023, 1, 4), 2), (3, 20): (None, None), (4, 10): (None, None)}


def test_backorders_agree_with_serving_lines_one_by_one(spark, sf001):
    t = Tables(spark, sf001)
    flows = rep._flows(t)
    opening, inbound, outbound = [[r.asDict() for r in df.collect()] for df in flows]
    supply, demand, expected = {}, {}, {}
    for r in opening:
        supply.setdefault((r["material"], r["plant"]), []).append((D(1, 1, 1), r["opening"]))
    for r in inbound:
        if r["date"]:
            supply.setdefault((r["material"], r["plant"]), []).append((r["date"], r["qty"]))
    for r in outbound:
        if r["date"]:
            demand.setdefault((r["material"], r["plant"]), []).append(
                (r["date"], r["source"] == "sale", r["document"], r["item"], r["qty"]))
    open_lines = {(r.document, r.item) for r in t.outbound_moves.where("upper(trim(status)) = 'OPEN'").collect()}
    for key, lines in demand.items():
        receipts, served = sorted(supply.get(key, [])), 0
        for day, is_sale, document, item, qty in sorted(lines):
            served += qty
            if is_sale and (document, item) in open_lines:
                have, covered = 0, None
                for i, (when, n) in enumerate(receipts):
                    have += n
                    if have >= served and (i + 1 == len(receipts) or receipts[i + 1][0] != when):
                        covered = max(when, day)
                        break
                if covered != day:
                    expected[document, item] = covered
    got = rep.backorder_dates_job(spark, sf001).collect()
    assert expected and {(r.document, r.item): r.available_date for r in got} == expected


def test_transfers_are_balanced_per_pair_and_month(spark):
    day = D(2023, 3, 9)
    rows = [(5, day, "B", "A"), (2, day, "A", "B"), (3, day, "A", "A"), (4, None, "A", "B")]
    got = rep.transfer_imbalance(spark.createDataFrame(rows, "qty long, transfer_date date, from_plant string, "
                                                             "to_plant string"))
    assert {tuple(r) for r in got.collect()} == {
        (D(2023, 3, 1), "A", "B", 2, 5, -3), (D(2023, 3, 1), "A", "A", 3, 3, 0), (None, "A", "B", 4, 0, 4)}


def test_calendar_covers_every_posting_date_once(spark, sf001):
    days = [r.date_key for r in inventory.date_dimension_job(spark, sf001).orderBy("date_key").collect()]
    first, last = Tables(spark, sf001).outbound_moves.selectExpr("min(posting_date)", "max(posting_date)").first()
    assert days[0] == min(first, D(2022, 1, 1)) and days[-1] == max(last, D(2023, 12, 31))
    assert len(days) == len(set(days)) == (days[-1] - days[0]).days + 1
