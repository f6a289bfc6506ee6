"""Relational operators: projection, retyping, joins, grouping, windows, sets.

Each is a small composition of DataFrame calls, kept as a function so that
jobs read as a sequence of named steps and share tested edge-case handling.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F, types as T


def q(name: str) -> Column:
    """A column reference that tolerates spaces, dots and other punctuation."""
    return F.col("`" + name.replace("`", "``") + "`")


# ----------------------------------------------------------------- projection

def select_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Pick columns by raw name (spaces, '#', '/', parentheses allowed) and rename them."""
    return df.select([q(src).alias(dst) for src, dst in mapping.items()])


def clean_header(name: str) -> str:
    """Trim, turn each space into '_' and delete parentheses; case, '.', '-', '/' survive."""
    return re.sub(r"[()]", "", name.strip().replace(" ", "_"))


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column by ``clean_header``; raise when two names collide."""
    new = [clean_header(c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, n in zip(df.columns, new):
        if n in seen:
            raise ValueError(f"columns {seen[n]!r} and {old!r} both clean to {n!r}")
        seen[n] = old
    return df.toDF(*new)


def cast_columns(df: DataFrame, types: Mapping[str, str], strict: bool = True) -> DataFrame:
    """Retype columns; strict casts raise on bad values, lenient ones give NULL."""
    exprs = {c: (q(c).cast(t) if strict else q(c).try_cast(t)) for c, t in types.items()}
    return df.withColumns(exprs)


def update_columns(df: DataFrame, exprs: Mapping[str, Column], where: Column | None = None) -> DataFrame:
    """Add or overwrite columns, optionally only on rows matching ``where``."""
    if where is None:
        return df.withColumns(dict(exprs))
    return df.withColumns({c: F.when(where, e).otherwise(q(c)) if c in df.columns else F.when(where, e)
                           for c, e in exprs.items()})


def recode_values(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Replace listed values exactly; every other value, NULL included, stays."""
    col = F.col(c) if isinstance(c, str) else c
    out = col
    for src, dst in mapping.items():
        out = F.when(col == F.lit(src), F.lit(dst)).otherwise(out)
    return out


def fill_nulls(df: DataFrame, defaults: Mapping[str, Column | object]) -> DataFrame:
    """Fall back to a constant or another column where a column is NULL."""
    return df.withColumns({c: F.coalesce(q(c), v if isinstance(v, Column) else F.lit(v))
                           for c, v in defaults.items()})


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows missing any of the chosen columns (all columns by default)."""
    return df.na.drop(how="any", subset=list(subset) if subset else None)


def reorder_columns(df: DataFrame, first: Sequence[str] = (), last: Sequence[str] = (),
                    drop: Sequence[str] = ()) -> DataFrame:
    """Move columns to the front or back, or drop them."""
    middle = [c for c in df.columns if c not in set(first) | set(last) | set(drop)]
    return df.select([q(c) for c in [*first, *middle, *last]])


# ---------------------------------------------------------------------- joins

def left_enrich(a: DataFrame, b: DataFrame, keys: Sequence[str], null_safe: bool = False) -> DataFrame:
    """Attach ``b``'s columns to every row of ``a``; NULL keys match when ``null_safe``."""
    if not null_safe:
        return a.join(b, list(keys), "left")
    cond = reduce(lambda x, y: x & y, [a[k].eqNullSafe(b[k]) for k in keys])
    return a.join(b, cond, "left").drop(*[b[k] for k in keys])


def keep_frequent_keys(df: DataFrame, key: str, more_than: int = 2, counted: DataFrame | None = None) -> DataFrame:
    """Rows of ``df`` whose key occurs more than ``more_than`` times in ``counted`` (default ``df``).

    The count is a partial-then-final aggregation, so a hot key never lands
    whole in one task; the result is applied with a semi join.
    """
    source = df if counted is None else counted
    frequent = source.groupBy(key).count().where(F.col("count") > more_than).select(key)
    return df.join(frequent, key, "left_semi")


def impute_from_peers(df: DataFrame, key: str, col: str, out: str | None = None) -> DataFrame:
    """Fill a NULL from the smallest non-NULL value among rows with the same key."""
    donors = df.groupBy(key).agg(F.min(col).alias("__donor"))
    return (df.join(donors, key, "left")
              .withColumn(out or col, F.coalesce(F.col(col), F.col("__donor")))
              .drop("__donor"))


def lookup_first(df: DataFrame, table: DataFrame, key: str, order: str, value_cols: Sequence[str]) -> DataFrame:
    """Attach the first matching row of ``table`` (smallest ``order``); never multiplies rows."""
    firsts = table.groupBy(key).agg(*[F.min_by(c, order).alias(c) for c in value_cols])
    return df.join(firsts, key, "left")


def dense_grid(keys: DataFrame, start, end, date_col: str = "date_key") -> DataFrame:
    """Every day from ``start`` to ``end`` (inclusive) for every key row.

    The calendar is generated per key row with ``sequence``, so the grid is
    built where the keys already are, with no cartesian join or shuffle.
    """
    s, e = F.lit(start).cast("date"), F.lit(end).cast("date")
    return keys.withColumn(date_col, F.explode(F.sequence(s, e)))


def skip_first_keys(df: DataFrame, key: str, n: int) -> DataFrame:
    """Distinct non-NULL keys after the first ``n`` in ascending order.

    The first ``n`` come from a bounded top-n (size fixed by ``n``), removed
    by an anti join; no global row numbering is needed.
    """
    distinct = df.select(key).where(F.col(key).isNotNull()).distinct()
    first = distinct.orderBy(key).limit(n)
    return distinct.join(F.broadcast(first), key, "left_anti")


# ----------------------------------------------------------------- aggregates

def group_sum(df: DataFrame, keys: Sequence[str], cols: Sequence[str], having: Column | None = None) -> DataFrame:
    out = df.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in cols])
    return out.where(having) if having is not None else out


def group_max(df: DataFrame, keys: Sequence[str], exprs: Mapping[str, Column]) -> DataFrame:
    """Peak of columns or ratios per group; NULLs are ignored."""
    return df.groupBy(*keys).agg(*[F.max(e).alias(n) for n, e in exprs.items()])


def ratio_of_sums(df: DataFrame, keys: Sequence[str], num: str, den: str, name: str = "ratio") -> DataFrame:
    """100 x sum(num) / sum(den) per group, NULL for a zero denominator."""
    from opsanalytics.functions.text import percent_of
    g = df.groupBy(*keys).agg(F.sum(num).alias(num), F.sum(den).alias(den))
    return g.withColumn(name, percent_of(num, den))


def count_unique(df: DataFrame, keys: Sequence[str], col: str, name: str = "n_unique") -> DataFrame:
    return df.groupBy(*keys).agg(F.count_distinct(col).alias(name))


def value_counts(df: DataFrame, col: str, name: str = "counting") -> DataFrame:
    """Frequency of each value, counting non-NULL values so the NULL group shows 0."""
    return df.groupBy(col).agg(F.count(col).alias(name))


def profile_columns(df: DataFrame) -> DataFrame:
    """Position, name, type, null count and null fraction of every column, in one pass."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("total"), *[F.count_if(q(f.name).isNull()).alias(f"n{i}") for i, f in enumerate(fields)])
    rows = [F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                     F.col(f"n{i}").alias("null_count"), F.try_divide(F.col(f"n{i}").cast("double"), F.col("total").cast("double")).alias("null_fraction"))
            for i, f in enumerate(fields)]
    return counts.select(F.inline(F.array(*rows)))


def reconcile_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: rows before and after a step, and whether the count changed."""
    b = before.agg(F.count(F.lit(1)).alias("rows_before"))
    a = after.agg(F.count(F.lit(1)).alias("rows_after"))
    return b.join(a, how="cross").withColumn("changed", F.col("rows_before") != F.col("rows_after"))


# -------------------------------------------------------------------- windows

def running_total(df: DataFrame, keys: Sequence[str], order: str, col: str, name: str) -> DataFrame:
    """Cumulative sum with a RANGE frame, so rows tied on ``order`` share a total."""
    w = Window.partitionBy(*keys).orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(name, F.sum(col).over(w))


def deduplicate(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], surplus: bool = False,
                row_col: str | None = None) -> DataFrame:
    """Keep the first row per key, or (``surplus``) list the rows that would go.

    NULL keys group together.  Keeping one row is rewritten by Spark into a
    per-partition group limit before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    rn = row_col or "__rn"
    out = df.withColumn(rn, F.row_number().over(w))
    out = out.where(F.col(rn) > 1) if surplus else out.where(F.col(rn) == 1)
    return out if row_col else out.drop(rn)


def duplicate_rows(df: DataFrame, keys: Sequence[str], count_col: str = "occurrences") -> DataFrame:
    """Every row whose key occurs more than once, with the key's row count.

    Counts come from a grouped aggregate joined back null-safely, so a key
    holding a large share of the rows is pre-aggregated, not windowed whole.
    """
    counts = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
                .where(F.col(count_col) > 1))
    renamed = counts.select(*[F.col(k).alias(f"__k_{k}") for k in keys], count_col)
    cond = reduce(lambda x, y: x & y, [df[k].eqNullSafe(renamed[f"__k_{k}"]) for k in keys])
    return df.join(renamed, cond, "inner").drop(*[f"__k_{k}" for k in keys])


# ---------------------------------------------------------------- sort, limit

def sort_rows(df: DataFrame, by: Sequence[Column | str]) -> DataFrame:
    return df.orderBy(*by)


def top_rows(df: DataFrame, by: Sequence[Column | str], n: int) -> DataFrame:
    """The first ``n`` rows in a required sort order (a bounded top-n)."""
    return df.orderBy(*by).limit(n)


# ----------------------------------------------------------------------- sets

def append_by_name(frames: Iterable[DataFrame], source_col: str | None = None,
                   labels: Sequence[str] | None = None) -> DataFrame:
    """Union all by column name, NULL for missing columns, optional source label last.

    Columns whose types conflict across frames are widened to string first,
    so text never fails a numeric cast.
    """
    frames = list(frames)
    if source_col:
        labels = labels or [str(i) for i in range(len(frames))]
        frames = [f.withColumn(source_col, F.lit(lbl)) for f, lbl in zip(frames, labels)]
    types: dict[str, set] = {}
    for f in frames:
        for fld in f.schema.fields:
            types.setdefault(fld.name, set()).add(fld.dataType)
    conflicting = {c for c, ts in types.items() if len(ts) > 1}
    if conflicting:
        frames = [f.withColumns({c: q(c).cast(T.StringType()) for c in conflicting if c in f.columns})
                  for f in frames]
    out = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    if source_col:
        out = reorder_columns(out, last=[source_col])
    return out


def chain(df: DataFrame, *steps: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply steps in order with ``DataFrame.transform``."""
    return reduce(lambda acc, step: acc.transform(step), steps, df)
