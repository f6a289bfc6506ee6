"""Goods issues as a stream: daily shipped totals and running free stock.

Goods-issue rows arrive in load order, up to 90 days after posting, and some arrive twice.
Copies of a line share document, item and load time, so each line counts once if its key is
remembered for as long as its copies may take.  A watermark on ``loaded_at`` then lets the stream
forget it, and its state stays bounded however long it runs.

Each micro-batch stores what it adds to the totals, once (see ``batches``), so a restart neither
loses nor repeats anything.  Readers add the parts up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from opsanalytics.plans.inventory import not_cancelled
from opsanalytics.streaming.batches import BatchTable

COPIES_WITHIN = "90 days"  # of load time, after which a line's key is forgotten
DAILY_SCHEMA = "posting_date date, plant string, qty long, lines long"
SHIPPED_SCHEMA = "material long, plant string, qty long, lines long"

OUTBOUND_SCHEMA = T.StructType([
    T.StructField("document", T.LongType()), T.StructField("item", T.LongType()),
    T.StructField("material", T.LongType()), T.StructField("plant", T.StringType()),
    T.StructField("posting_date", T.DateType()), T.StructField("qty", T.LongType()),
    T.StructField("status", T.StringType()), T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("customer", T.LongType()), T.StructField("loaded_at", T.TimestampNTZType()),
])


def counted_issues(stream: DataFrame, copies_within: str = COPIES_WITHIN) -> DataFrame:
    """Stream of goods issues once per (document, item), cancelled lines removed.

    Issues may come out of load order by up to ``copies_within``, and copies may follow each
    other at that distance; rows that are later still are dropped as unknown copies.
    """
    timed = stream.where(not_cancelled()).withColumn("loaded", F.col("loaded_at").cast("timestamp"))
    return timed.withWatermark("loaded", copies_within).dropDuplicatesWithinWatermark(["document", "item"]).drop("loaded")


def _add_up(stream: DataFrame, keys: list[str], target: str, checkpoint: str) -> int:
    """Store what new issues add to quantity and lines per ``keys``; returns the number of micro-batches."""
    def store(batch: DataFrame, batch_id: int) -> None:
        added = batch.groupBy(*keys).agg(F.sum("qty").alias("qty"), F.count(F.lit(1)).alias("lines"))
        BatchTable(batch.sparkSession, target).add(added, batch_id)

    query = (counted_issues(stream).writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return len(query.recentProgress)


def _source(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(OUTBOUND_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def update_daily_totals(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> int:
    """Fold newly arrived goods-issue files into daily shipped totals per plant."""
    return _add_up(_source(spark, source_dir, max_files_per_trigger), ["posting_date", "plant"], target, checkpoint)


def update_shipped_by_key(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> int:
    """Fold newly arrived goods-issue files into shipped quantity per material and plant."""
    return _add_up(_source(spark, source_dir, max_files_per_trigger), ["material", "plant"], target, checkpoint)


def daily_totals(spark: SparkSession, target: str) -> DataFrame:
    """Shipped quantity and lines per posting date and plant, so far."""
    parts = BatchTable(spark, target).read(DAILY_SCHEMA)
    return parts.groupBy("posting_date", "plant").agg(F.sum("qty").alias("qty"), F.sum("lines").alias("lines"))


def free_stock(spark: SparkSession, target: str, static_net: DataFrame) -> DataFrame:
    """Free stock per (material, plant): static net (opening + in - transfers out) less shipped."""
    parts = BatchTable(spark, target).read(SHIPPED_SCHEMA)
    shipped = parts.groupBy("material", "plant").agg(F.sum("qty").alias("shipped"))
    return (static_net.join(shipped, ["material", "plant"], "full")
            .select(F.col("material").cast("bigint"), "plant",
                    (F.coalesce("net", F.lit(0)) - F.coalesce("shipped", F.lit(0))).cast("bigint").alias("free_qty")))
