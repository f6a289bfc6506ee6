"""Reshaping operators: wide to long, nested lists to rows, nested objects to columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F, types as T

from opsanalytics.operators.relational import q


def unpivot_columns(df: DataFrame, ids: Sequence[str], values: Sequence[str] | None = None,
                    variable: str = "variable", value: str = "value") -> DataFrame:
    """Wide to long, keeping NULL cells; value columns of mixed types are cast to text first."""
    values = list(values) if values is not None else [c for c in df.columns if c not in set(ids)]
    types = {df.schema[c].dataType for c in values}
    cast = df.select(*[q(c) for c in ids],
                     *[(q(c).cast("string") if len(types) > 1 else q(c)).alias(c) for c in values])
    return cast.unpivot(list(ids), values, variable, value)


def explode_list(df: DataFrame, col: str, alias: str | None = None) -> DataFrame:
    """One row per list element; an empty or NULL list keeps one row with NULL."""
    return df.withColumn(alias or col, F.explode_outer(q(col)))


def flatten_structs(df: DataFrame, sep: str = ".") -> DataFrame:
    """Nested objects become ``parent<sep>child`` columns, recursively, in one projection."""
    def walk(schema: T.StructType, prefix: list[str]):
        for f in schema.fields:
            path = [*prefix, f.name]
            if isinstance(f.dataType, T.StructType):
                yield from walk(f.dataType, path)
            else:
                ref = F.col("`" + path[0] + "`")
                for p in path[1:]:
                    ref = ref.getField(p)
                yield ref.alias(sep.join(path))
    return df.select(*walk(df.schema, []))


def typed_value(value: Column, kind: T.DataType) -> Column:
    """A variant as ``kind``, for records whose fields change their type or go missing.

    A value that can't be read as its type is NULL.  A single value where a list
    belongs is a list of one, and a nested object asked for as text is its JSON.
    """
    if isinstance(kind, T.StructType):
        path = lambda name: f'$["{name}"]' if "'" in name else f"$['{name}']"
        return F.struct(*[typed_value(F.try_variant_get(value, path(f.name), "variant"), f.dataType).alias(f.name) for f in kind.fields])
    if isinstance(kind, T.ArrayType):
        listed = F.coalesce(F.try_variant_get(value, "$", "array<variant>"), F.when(~F.is_variant_null(value), F.array(value)))
        return F.transform(listed, lambda item: typed_value(item, kind.elementType))
    return F.try_variant_get(value, "$", kind.simpleString())


def flatten_listings(df: DataFrame, keep: Sequence[str], list_col: str) -> DataFrame:
    """One row per record and list element, the element's fields as columns."""
    exploded = df.select(*[q(c) for c in keep], F.explode_outer(q(list_col)).alias(list_col))
    return flatten_structs(exploded, sep=".")
