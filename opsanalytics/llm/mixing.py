"""Mixing sources so that their shares of a corpus meet target weights.

Tokens are summed per source, targets follow from the weights, and a source's
repetition rate is its target over its tokens.  A document is emitted
``floor(rate)`` times, plus once more if a uniform number hashed from the document
and a seed falls below the rate's fraction.  Several seeds are weighed in one
pass over the documents and each source takes the seed that lands nearest its
target, so long documents do not pull a small source off course.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
SEEDS = 64

_WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights=WEIGHTS, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Target per source from ``(source, source_size)``, one row per source.

    Sources in code-point order, NULL last, take the weights in turn.  All targets
    together equal all sizes; a target stops at ``max_repeats`` times its source's
    size, and the others share the excess by weight.  That is the level where
    ``sum(min(cap, level * weight))`` meets the total, found by filling sources
    in order of cap per weight.
    """
    turn = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights)))
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
    cap = F.col("source_size") * F.lit(float(max_repeats))
    order = Window.orderBy(F.col("full_at"), F.col("source").asc_nulls_last())
    everyone = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    filled = weighted.withColumns({"cap": cap, "full_at": cap / F.col("weight")}).withColumns({
        "total": F.sum("source_size").over(everyone).cast("double"),
        "capped": F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)),
        "open_weight": F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing)),
    }).withColumn("level", (F.col("total") - F.col("capped")) / F.col("open_weight"))
    # The first source whose cap lies above the level left for it and all later ones sets the level.
    level = F.min(F.when(F.col("full_at") >= F.col("level"), F.struct("full_at", "level"))).over(everyone)["level"]
    return filled.withColumn("target", F.least("cap", F.coalesce(level, F.lit(float("inf"))) * F.col("weight"))).select(
        "source", "source_size", "target")


def _draw(seed: Column | int, keys: list[str]) -> Column:
    """A uniform number in [0, 1) from the document's keys and a seed."""
    mixed = F.xxhash64(F.lit(seed) if isinstance(seed, int) else seed, *keys)
    return F.shiftrightunsigned(mixed, 11) / F.lit(float(1 << 53))


def assign_copies(docs: DataFrame, size: str, keys: list[str], source: str = "source", weights=WEIGHTS,
                  max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Every row with ``source_size``, ``target`` and ``copies``, how often the mix takes it.

    ``keys`` seed a document's draw; rows with equal keys share it, and reruns agree.
    Rows of size 0 (NULL or blank text) draw like any other.  Existing columns with the
    three new names are replaced.  Targets are found in one task, which suits thousands of
    sources, not millions.
    """
    kept = [c for c in docs.columns if c not in ("source_size", "target", "copies")]
    docs = docs.select(F.struct(*kept).alias("__row"), F.col(size).alias("__size"), F.col(source).alias("__of"), F.struct(*keys).alias("__keys"))
    size, source, keys = "__size", "__of", ["__keys"]
    per_source = docs.groupBy(F.col(source).alias("source")).agg(
        F.coalesce(F.sum(size), F.lit(0)).cast("long").alias("source_size"))
    targets = source_targets(per_source, weights, max_repeats).withColumn(
        "rate", F.coalesce(F.col("target") / F.when(F.col("source_size") > 0, F.col("source_size")), F.lit(1.0)))
    rated = docs.join(targets.withColumnRenamed("source", "__source"), F.col(source).eqNullSafe(F.col("__source")), "left")
    fraction = F.col("rate") - F.floor("rate")
    # What each seed's extra copies would add, summed before anything is shuffled.
    extra = rated.groupBy("__source").agg(
        F.first("target").alias("t"), F.first("source_size").alias("s"), F.first("rate").alias("r"),
        F.array(*[F.sum(F.when(_draw(seed, keys) < fraction, F.col(size)).otherwise(F.lit(0)))
                  for seed in range(SEEDS)]).alias("sums"))
    misses = F.transform("sums", lambda x, seed: F.struct(
        F.abs(F.col("t") - F.floor("r") * F.col("s") - x).alias("miss"), seed.alias("seed")))
    seeds = extra.select(F.col("__source").alias("__seeded"), F.array_min(misses)["seed"].alias("seed"))
    chosen = rated.join(seeds, F.col("__source").eqNullSafe(F.col("__seeded")), "left")
    copies = F.floor("rate") + (_draw(F.col("seed"), keys) < fraction).cast("int")
    return chosen.select(*[F.col("__row")[c].alias(c) for c in kept], "source_size", "target", copies.cast("int").alias("copies"))


def emit_copies(assigned: DataFrame) -> DataFrame:
    """One row per copy taken; rows with no copies drop out."""
    return (assigned.where(F.col("copies") > 0)
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))))


def word_count(text: str = "text") -> Column:
    """Words of a text; NULL has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(_WORD)), F.lit(0)).cast("long")


def source_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix takes."""
    docs = (spark.read.parquet(f"{folder}/documents.parquet")
            .select("doc_id", "source", word_count().alias("size"), F.xxhash64("text").alias("text_hash")))
    mixed = assign_copies(docs, "size", ["doc_id", "text_hash"])
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                        "source", "copies")
