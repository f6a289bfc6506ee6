"""Change log of the weekly open-order report, kept up to date as extracts arrive.

Every run picks up the extracts that are new in a folder, stores them with decoded dates, and
compares each with the extract before.  One pass over the order lines covers all extracts of a
run, so catching up on a year costs about as much as one week.

Each micro-batch writes into a fresh folder, and only folders that Spark has marked as finished
count.  A batch that dies while writing is run again; one that is replayed after it finished adds
nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from opsanalytics.functions.dates import EARLIEST_SERIAL, parse_day_month_name, serial_to_timestamp
from opsanalytics.plans.orders import OPEN_ORDER_SCHEMA, ORDER_KEY
from opsanalytics.session import matching_paths

LOADED_SCHEMA = ("order_no long, customer_po_line long, qty_open long, total_value_open decimal(18,2), "
                 "date_entered date, due date, esd date, extract_week date")
CHANGES_SCHEMA = ("extract_week date, order_no long, customer_po_line long, change string, qty_before long, "
                  "qty_after long, due_before date, due_after date")


def decode_extracts(extracts: DataFrame) -> DataFrame:
    """Raw extract rows with their dates decoded.  Trailer rows stay: they show that a week was reported."""
    serial_day = lambda c: F.to_date(serial_to_timestamp(c, EARLIEST_SERIAL))
    return extracts.select(
        *ORDER_KEY, "qty_open", "total_value_open", parse_day_month_name("date_entered").alias("date_entered"),
        serial_day("revised_due_date").alias("due"), serial_day("esd").alias("esd"), "extract_week")


def order_changes(extracts: DataFrame, logged_week=None) -> DataFrame:
    """Order lines that are new, changed or closed against the extract before.

    ``extracts`` are decoded; those up to ``logged_week`` only serve as what came before.  A line
    changes if its open quantity or due date does.  Of repeats within a week, the one with the
    larger quantity, then value, then later due date counts.  A line that returns is new again.
    """
    by_week = Window.orderBy("extract_week")
    weeks = extracts.select("extract_week").distinct().select(
        "extract_week", F.lag("extract_week").over(by_week).alias("week_before"),
        F.lead("extract_week").over(by_week).alias("week_after"))
    lines = (extracts.where(F.col("order_no").isNotNull()).groupBy("extract_week", *ORDER_KEY)
             .agg(F.max(F.struct("qty_open", "total_value_open", "due")).alias("line"))
             .select("extract_week", *ORDER_KEY, F.struct("line.qty_open", "line.due").alias("line"))
             .join(F.broadcast(weeks), "extract_week"))  # one row per extract
    history = Window.partitionBy(*ORDER_KEY).orderBy("extract_week")
    seen = lines.withColumns({
        "before": F.when(F.lag("extract_week").over(history) == F.col("week_before"), F.lag("line").over(history)),
        "stays": F.coalesce(F.lead("extract_week").over(history) == F.col("week_after"), F.lit(False)),
    })

    def entry(week: str, change, before, after):
        return F.struct(F.col(week).alias("extract_week"), *ORDER_KEY, change.alias("change"),
                        before["qty_open"].alias("qty_before"), after["qty_open"].alias("qty_after"),
                        before["due"].alias("due_before"), after["due"].alias("due_after"))

    line, before = F.col("line"), F.col("before")
    nothing = F.lit(None).cast("struct<qty_open:bigint,due:date>")
    fresh = F.lit(True) if logged_week is None else F.col("extract_week") > F.lit(logged_week)
    listed = F.when(fresh & ~before.eqNullSafe(line),
                    entry("extract_week", F.when(before.isNull(), "new").otherwise("changed"), before, line))
    closed = F.when(F.col("week_after").isNotNull() & ~F.col("stays"), entry("week_after", F.lit("closed"), line, nothing))
    return seen.select(F.inline(F.array_compact(F.array(listed, closed))))


class OrderChangeLog:
    """Stored extracts and their change log below ``path``, one folder per micro-batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _finished(self, batch: str = "*") -> list[str]:
        marks = matching_paths(self.spark, f"{self.path}/batch={batch}/*/changes/_SUCCESS")
        return [m.removesuffix("/changes/_SUCCESS") for m in marks]

    def _append(self, extracts: DataFrame, batch_id: int) -> None:
        spark, batch = extracts.sparkSession, f"{batch_id:012d}"
        if self._finished(batch):
            return
        folder, earlier = f"{self.path}/batch={batch}/{uuid.uuid4().hex}", self._finished()
        lines, logged_week = decode_extracts(extracts), None
        if earlier:
            stored = spark.read.schema(LOADED_SCHEMA).parquet(f"{earlier[-1]}/extracts")
            logged_week = stored.agg(F.max("extract_week")).first()[0]
            latest = stored.where(F.col("extract_week") == F.lit(logged_week))
            lines = lines.where(F.col("extract_week") > F.lit(logged_week)).unionByName(latest)
        lines.write.partitionBy("extract_week").parquet(f"{folder}/extracts")
        loaded = spark.read.schema(LOADED_SCHEMA).parquet(f"{folder}/extracts")
        order_changes(loaded, logged_week).write.parquet(f"{folder}/changes")

    def update(self, source_dir: str, checkpoint: str) -> None:
        """Log every extract that is new in ``source_dir``, then stop.

        Extracts are Parquet files or folders, moved in whole and in order of their weeks.  A week
        that is not newer than those logged is taken for a repeated delivery and adds nothing.
        """
        arriving = (self.spark.readStream.schema(OPEN_ORDER_SCHEMA).option("recursiveFileLookup", "true")
                    .parquet(source_dir))
        query = (arriving.writeStream.foreachBatch(self._append).option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()

    def changes(self) -> DataFrame:
        """The whole change log."""
        folders = [f"{f}/changes" for f in self._finished()]
        if not folders:
            return self.spark.createDataFrame([], CHANGES_SCHEMA)
        return self.spark.read.schema(CHANGES_SCHEMA).parquet(*folders)
