"""Session catalog: named views and typed staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from opsanalytics.operators.relational import q
from opsanalytics.sources.tables import write_table


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Name a query as a session view and return the view read back."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def drop_view(spark, name: str) -> bool:
    return spark.catalog.dropTempView(name)


def stage_table(df: DataFrame, name: str, path: str, schema: StructType | None = None) -> DataFrame:
    """Materialise a typed session table at ``path`` and name it ``name``.

    With ``schema``, columns are matched by position and cast to its types,
    as an INSERT into a declared table would.
    """
    if schema is not None:
        if len(schema.fields) != len(df.columns):
            raise ValueError(f"{name}: {len(df.columns)} columns for {len(schema.fields)} declared")
        df = df.select([q(c).cast(f.dataType).alias(f.name) for c, f in zip(df.columns, schema.fields)])
    stored = write_table(df, path)
    stored.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
