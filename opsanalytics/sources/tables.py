"""Named Parquet tables: reading a table folder and writing result tables."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

OPEN_FILES = 32


class Tables:
    """Reads ``<base>/<name>.parquet`` lazily, one DataFrame per table name."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.base}/{name}.parquet"

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.spark.read.parquet(self.path(name))

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back.

    Reading the written files back cuts the lineage, so later steps start from
    stored data rather than recomputing the plan.  Never point ``path`` at a
    table that ``df`` itself reads.

    A task keeps the files of up to ``OPEN_FILES`` partitions open, so it need not sort its rows by
    partition first, which would hold or spill them all.
    """
    writer, conf, setting = df.write.mode(mode), df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(setting)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
        conf.set(setting, str(OPEN_FILES))
    try:
        writer.parquet(path)
    finally:
        conf.set(setting, before)
    # An empty partitioned table has no files to take a schema from.
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_buckets(df: DataFrame, path: str, key: str, buckets: int) -> str:
    """Write ``df`` at ``path`` as a session table dealt into buckets by ``key``; returns its name.

    Joins on ``key`` between tables with equally many buckets, and groups and windows that
    include it, move no rows.
    """
    name = f"{path.rsplit('/', 1)[-1]}_{uuid.uuid4().hex[:16]}"
    df.write.bucketBy(buckets, key).format("parquet").option("path", path).saveAsTable(name)
    return name
