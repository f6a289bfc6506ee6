"""Loading the sales teams' forecast files as they arrive.

Teams order and spell their columns differently, so every file is read by its own header.  A
file loads whole or not at all; the outcome of each one is kept with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from opsanalytics.streaming.batches import BatchTable

FIELDS = ["sku", "label", "country", "month", "channel", "qty", "revenue"]
LINES_SCHEMA = "file string, version string, received_at timestamp_ntz, line_no long, line string"
FORECAST_SCHEMA = ("file string, line_no long, version string, sku long, label string, country string, month date, "
                   "channel string, qty long, revenue decimal(18,2)")
OUTCOME_SCHEMA = "file string, loaded boolean, reason string, data_lines long, wrong_lines long"
WRONG_SCHEMA = "file string, reason string, line_no long, line string"

# What a field must look like; the others only have to be there.
PATTERNS = {"sku": r"\A[0-9]{1,15}\z", "qty": r"\A[0-9]{1,15}\z", "month": r"\A[0-9]{4}-(0[1-9]|1[0-2])\z",
            "revenue": r"\A[0-9]{1,15}([.][0-9]{1,2})?\z"}


def judge_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Data lines with their ``fields`` by name, ``reason`` (of their file) and ``wrong``, and the outcome of each file."""
    parts = F.transform(F.split("line", ","), lambda x: F.trim(x))
    header = F.transform(parts, F.lower)
    right = F.sort_array(header) == F.array(*[F.lit(f) for f in sorted(FIELDS)])
    headers = lines.where("line_no = 1").groupBy("file").agg(F.max(F.when(right, header)).alias("header"))
    data = lines.where("line_no <> 1").join(headers, "file", "left").withColumn("parts", parts)
    whole = F.col("header").isNotNull() & (F.size("parts") == len(FIELDS))
    by_name = F.struct(*[F.when(whole, F.try_element_at("parts", F.array_position("header", f).cast("int"))).alias(f) for f in FIELDS])
    data = data.withColumn("fields", by_name)
    fits = [F.col(f"fields.{f}").rlike(PATTERNS[f]) if f in PATTERNS else F.col(f"fields.{f}") != "" for f in FIELDS]
    data = data.withColumn("wrong", ~F.coalesce(F.forall(F.array(*fits), lambda x: x), F.lit(False)))
    counts = data.groupBy("file").agg(F.count(F.lit(1)).alias("data_lines"), F.count_if("wrong").alias("wrong_lines"))
    none = F.lit(0).cast("long")
    files = (lines.select("file").distinct().join(headers, "file", "left").join(counts, "file", "left")
             .withColumn("reason", F.when(F.col("header").isNull(), "header").when(F.col("wrong_lines") > 0, "lines")))
    outcomes = files.select("file", F.col("reason").isNull().alias("loaded"), "reason", F.coalesce("data_lines", none).alias("data_lines"),
                            F.when(F.col("header").isNull(), none).otherwise(F.coalesce("wrong_lines", none)).alias("wrong_lines"))
    return data, outcomes


class ForecastFiles:
    """Loaded forecasts, wrong lines and the outcome of every file, below ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._loaded, self._wrong, self._outcomes = (BatchTable(spark, f"{path}/{t}") for t in ("loaded", "wrong", "outcomes"))

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        lines, outcomes = (df.persist() for df in judge_lines(batch))
        lines_of = lines.join(outcomes.select("file", "loaded", "reason"), "file")
        fields = F.col("fields")
        self._loaded.add(lines_of.where("loaded").select(
            "file", "line_no", "version", fields["sku"].cast("long").alias("sku"), "fields.label", "fields.country",
            F.to_date(F.concat(fields["month"], F.lit("-01"))).alias("month"), "fields.channel",
            fields["qty"].cast("long").alias("qty"), fields["revenue"].cast("decimal(18,2)").alias("revenue")), batch_id)
        self._wrong.add(lines_of.where("not loaded and wrong").select("file", "reason", "line_no", "line"), batch_id)
        self._outcomes.add(outcomes, batch_id)
        outcomes.unpersist()
        lines.unpersist()

    def update(self, source_dir: str, checkpoint: str) -> None:
        """Load every file whose lines are new in ``source_dir``, then stop.

        All lines of a file must arrive together.
        """
        arriving = self.spark.readStream.schema(LINES_SCHEMA).option("recursiveFileLookup", "true").parquet(source_dir)
        query = (arriving.writeStream.foreachBatch(self._store).option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()

    def forecasts(self) -> DataFrame:
        """The typed lines of all files that were loaded."""
        return self._loaded.read(FORECAST_SCHEMA)

    def wrong_lines(self) -> DataFrame:
        """Wrong lines of files that were set aside; all data lines of those with a wrong header."""
        return self._wrong.read(WRONG_SCHEMA)

    def outcomes(self) -> DataFrame:
        """One row per file: whether it was loaded, or else why not, and how many of its lines are wrong."""
        return self._outcomes.read(OUTCOME_SCHEMA)
