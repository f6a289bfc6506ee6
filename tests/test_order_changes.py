"""The change log of weekly open orders, over small made-up extracts."""

import datetime as dt

from pyspark.sql import functions as F
from opsanalytics.sources.tables import Tables
from opsanalytics.streaming.order_changes import OrderChangeLog

WEEKS = [dt.date(2023, 1, 2) + dt.timedelta(weeks=i) for i in range(5)]
JAN_10, JAN_11 = dt.date(2023, 1, 10), dt.date(2023, 1, 11)

# Per week: (order, line, open quantity, due serial day); 44936 is 2023-01-10.
EXTRACTS = [
    [(1, 1, 5, "44936"), (2, 1, 7, "44936.5"), (3, None, 1, None), (None, None, None, None)],
    [(1, 1, 5, "44936"), (1, 1, 4, "44937"), (2, 1, 6, "44936"), (3, None, 1, None)],
    [(1, 1, 5, "44937"), (3, None, 1, None)],
    [(None, None, None, None)],
    [(1, 1, 5, "44937")],
]
WANTED = {
    (WEEKS[0], 1, 1, "new", None, 5, None, JAN_10), (WEEKS[0], 2, 1, "new", None, 7, None, JAN_10),
    (WEEKS[0], 3, None, "new", None, 1, None, None),
    (WEEKS[1], 2, 1, "changed", 7, 6, JAN_10, JAN_10),
    (WEEKS[2], 1, 1, "changed", 5, 5, JAN_10, JAN_11), (WEEKS[2], 2, 1, "closed", 6, None, JAN_10, None),
    (WEEKS[3], 1, 1, "closed", 5, None, JAN_11, None), (WEEKS[3], 3, None, "closed", 1, None, None, None),
    (WEEKS[4], 1, 1, "new", None, 5, None, JAN_11),
}


def logged(log):
    rows = [tuple(r) for r in log.changes().collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_last_logged_lines_are_those_of_the_latest_extract(spark, sf001, tmp_path):
    orders = Tables(spark, sf001).open_orders
    log = OrderChangeLog(spark, f"{tmp_path}/log")
    log._append(orders, 0)
    last = log.changes().groupBy("order_no", "customer_po_line").agg(F.max_by("change", "extract_week").alias("change"))
    latest = orders.where("order_no is not null").where(F.col("extract_week") == orders.agg(F.max("extract_week")).first()[0])
    still_open = last.where("change != 'closed'").drop("change")
    assert sorted(map(tuple, still_open.collect())) == sorted(
        map(tuple, latest.select("order_no", "customer_po_line").distinct().collect()))
