import csv
import datetime as dt

from pyspark.sql import functions as F

from opsanalytics.plans.inventory import shipped_lines
from opsanalytics.streaming import outbound


def extract_row(doc, item, date_text, qty):
    return [doc, item, 600000001, "BOLT, \"M8\"", "VN49", "V1", date_text, "", qty, qty, "po 2023-01-02.csv",
            "2023-01-02 08:00:00"]


def issue(doc, item, posting, loaded, qty, status="SHIPPED", material=1, plant="VN49"):
    return (doc, item, material, plant, posting, qty, status, None, 7, loaded)


def test_stream_totals_equal_batch_with_late_and_repeated_rows(spark, tmp_path):
    landing, target, ckpt = str(tmp_path / "landing"), str(tmp_path / "daily"), str(tmp_path / "ckpt")
    d = dt.date(2023, 1, 1)
    t0 = dt.datetime(2023, 1, 1, 10)
    batches = [
        [issue(1, 10, d, t0, 5), issue(1, 10, d, t0, 5), issue(2, 10, d, t0, 3, " cancelled ")],
        [issue(3, 10, d + dt.timedelta(days=1), t0 + dt.timedelta(days=1), 4)],
        # 90 days late, for the first day, and a repeated pair arriving together.
        [issue(4, 10, d, t0 + dt.timedelta(days=90), 2), issue(4, 10, d, t0 + dt.timedelta(days=90), 2)],
    ]
    rows = []
    for b in batches:
        df = spark.createDataFrame(b, outbound.OUTBOUND_SCHEMA)
        rows += b
        df.write.mode("append").parquet(landing)
        outbound.update_daily_totals(spark, landing, target, ckpt)
    outbound.update_daily_totals(spark, landing, target, ckpt)  # restart with nothing new
    got = {(r.posting_date, r.plant): (r.qty, r.lines) for r in outbound.daily_totals(spark, target).collect()}
    batch = (shipped_lines(spark.createDataFrame(rows, outbound.OUTBOUND_SCHEMA))
             .groupBy("posting_date", "plant").agg(F.sum("qty").alias("qty"), F.count(F.lit(1)).alias("lines")))
    assert got == {(r.posting_date, r.plant): (r.qty, r.lines) for r in batch.collect()}
    assert got[(d, "VN49")] == (7, 2)


def test_issues_that_arrive_long_after_later_ones_are_counted(spark, tmp_path):
    import datetime

    from opsanalytics.streaming.outbound import OUTBOUND_SCHEMA, counted_issues

    day = lambda d: datetime.datetime(2023, 1, 1) + datetime.timedelta(days=d)
    for i, loaded in enumerate([60, 1, 30, 60]):  # the last file repeats the first one's issue
        row = (i % 3, 10, 1, "VN49", day(0).date(), 5, "SHIPPED", None, None, day(loaded))
        spark.createDataFrame([row], OUTBOUND_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    stream = counted_issues(spark.readStream.schema(OUTBOUND_SCHEMA).option("maxFilesPerTrigger", "1").parquet(str(tmp_path / "in")))
    query = (stream.writeStream.format("memory").queryName("late_issues").trigger(availableNow=True)
             .option("checkpointLocation", str(tmp_path / "state")).start())
    query.awaitTermination()
    assert sorted(r.document for r in spark.table("late_issues").collect()) == [0, 1, 2]


def test_keys_are_forgotten_once_no_copy_can_follow(spark, tmp_path):
    start = dt.datetime(2022, 1, 1)
    for i in range(8):
        loaded = start + dt.timedelta(days=60 * i)
        rows = [issue(100 * i + j, 10, start.date(), loaded, 1) for j in range(50)] * 2
        rows += [issue(100 * (i - 1), 10, start.date(), loaded - dt.timedelta(days=60), 1)] if i else []  # a copy of the file before
        spark.createDataFrame(rows, outbound.OUTBOUND_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    stream = spark.readStream.schema(outbound.OUTBOUND_SCHEMA).option("maxFilesPerTrigger", "1").parquet(str(tmp_path / "in"))
    query = (outbound.counted_issues(stream).writeStream.format("memory").queryName("bounded_issues").trigger(availableNow=True)
             .option("checkpointLocation", str(tmp_path / "state")).start())
    query.awaitTermination()
    assert spark.table("bounded_issues").count() == 8 * 50
    remembered = [p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]]
    assert max(remembered) <= 5 * 50 and remembered[-1] <= 4 * 50
