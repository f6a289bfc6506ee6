"""Relational databases over JDBC: parallel range reads and replacing writes.

Reads split a numeric column into ranges so that every task pulls its own
slice; writes replace the table through Spark's JDBC writer.  The driver
class of the database must be on the cluster's class path.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
               lower: int | None = None, upper: int | None = None, partitions: int = 8,
               properties: Mapping[str, str] | None = None) -> DataFrame:
    """Scan ``table``; with ``partition_column`` the scan runs as ``partitions`` parallel ranges."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if lower is None or upper is None:
            raise ValueError("a partitioned read needs lower and upper bounds of the partition column")
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower))
                  .option("upperBound", str(upper)).option("numPartitions", str(partitions)))
    return reader.load()


def write_table(df: DataFrame, url: str, table: str, mode: str = "overwrite",
                properties: Mapping[str, str] | None = None, batch_size: int = 10000) -> None:
    """Replace (or append to) ``table`` from every partition of ``df`` in parallel."""
    writer = (df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
              .option("batchsize", str(batch_size)))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
