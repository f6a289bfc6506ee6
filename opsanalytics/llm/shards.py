"""Splitting a table into shards of near-equal bytes with a histogram sort.

Rows are ordered by a 64-bit key whose upper bits hash their group (here: equal texts)
and whose lower bits hash the row, so a group lies together but a huge one can still be
split.  The exact bytes below candidate boundaries are counted over all partitions, and
the candidates around each wanted boundary are refined until it meets the tolerance.
Only then are rows exchanged, once, by range of the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from opsanalytics.session import ensure_checkpoint_dir

SHARDS = 8
PROBES = 512          # candidate boundaries counted per round and open splitter
TOLERANCE = 0.001     # of a shard's share of all bytes
GROUP_BITS = 40

_LOW, _HIGH = 0, 1 << 62
_ROW_BITS = 62 - GROUP_BITS


def _sort_key(group: Column, row: Column) -> Column:
    upper = F.shiftleft(F.shiftrightunsigned(F.xxhash64(group), 64 - GROUP_BITS), _ROW_BITS)
    return upper + F.shiftrightunsigned(F.xxhash64(row), 64 - _ROW_BITS)


def find_splitters(rows: DataFrame, key: str, size: str, shards: int, probes: int = PROBES,
                   tolerance: float = TOLERANCE) -> list[int]:
    """Keys at which shards 1, 2, ... begin, so that each holds near-equal bytes.

    Every round counts bytes between ``probes`` candidates per open splitter, so the driver
    sees at most ``probes * shards`` sums however large the table is.  A splitter stops at
    the first candidate within the tolerance, or at the nearest key.
    """
    total = rows.agg(F.sum(size)).first()[0] or 0
    goal = {s: total * s / shards for s in range(1, shards)}
    spans = {s: (_LOW, _HIGH, 0) for s in goal}  # lowest, highest candidate and the bytes below the lowest
    found: dict[int, int] = {}
    while spans:
        ranges = sorted({(low, high, below) for low, high, below in spans.values()})
        place = F.lit(None).cast("struct<span:int,probe:long>")
        for i, (low, high, _) in enumerate(ranges):
            step = max(1, -(-(high - low) // probes))
            inside = (F.col(key) >= low) & (F.col(key) < high)
            probe = F.expr(f"(`{key}` - {low}) div {step}")
            place = F.when(inside, F.struct(F.lit(i).alias("span"), probe.alias("probe"))).otherwise(place)
        counted = (rows.select(place.alias("at"), size).where("at is not null")
                   .groupBy("at.span", "at.probe").agg(F.sum(size).alias("bytes")).collect())
        for s, (low, high, below) in list(spans.items()):
            i, step = ranges.index((low, high, below)), max(1, -(-(high - low) // probes))
            sums = sorted((r["probe"], r["bytes"]) for r in counted if r["span"] == i)
            edges, run = [(low, below)], below
            for probe, part in sums:
                edges.append((low + probe * step, run))
                run += part
                edges.append((min(high, low + (probe + 1) * step), run))
            edge, at = min(edges, key=lambda e: (abs(e[1] - goal[s]), e[0]))
            if abs(at - goal[s]) <= tolerance * total / shards or step == 1:
                found[s] = edge
                del spans[s]
            else:
                start = max((e for e in edges if e[1] <= goal[s]), key=lambda e: (e[1], e[0]))
                spans[s] = (start[0], min(high, start[0] + step), start[1])
    splitters = [found[s] for s in sorted(found)]
    return [max(splitters[:i + 1]) for i in range(len(splitters))]


def shard_rows(df: DataFrame, size: str, group: Column, row: Column, shards: int = SHARDS,
               tolerance: float = TOLERANCE) -> DataFrame:
    """Every row with ``shard`` (from 0) and ``slot``, its place in the shard without gaps.

    ``size`` must not be NULL.  Rows of one ``group`` share a shard unless a boundary within
    the tolerance has to split them.  ``row`` tells the rows of a group apart; rows that
    agree in it as well are told apart by their place in the table.  Give ``df`` only the
    columns to be moved: they are checkpointed twice, before counting and after the exchange.
    Existing columns named ``shard`` or ``slot`` are replaced.
    """
    ensure_checkpoint_dir(df.sparkSession)
    kept = [c for c in df.columns if c not in ("shard", "slot")]
    keyed = df.select(F.struct(*kept).alias("row"), F.col(size).alias("size"),
                      _sort_key(group, F.struct(row, F.monotonically_increasing_id())).alias("__key")).checkpoint()
    splitters = find_splitters(keyed, "__key", "size", shards, tolerance=tolerance)
    shard = sum([(F.col("__key") >= s).cast("int") for s in splitters], F.lit(0))
    ordered = (keyed.withColumn("shard", shard).repartitionByRange("__key").sortWithinPartitions("__key")
               .withColumn("__at", F.monotonically_increasing_id())
               .withColumn("__part", F.spark_partition_id()).drop("__key").checkpoint())
    # A shard covers neighbouring partitions: its rows in earlier ones come before a partition's own.
    parts = ordered.groupBy("shard", "__part").agg(F.count(F.lit(1)).alias("rows"), F.min("__at").alias("first"))
    earlier = Window.partitionBy("shard").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(F.col("shard").alias("__s"), F.col("__part").alias("__p"), "first",
                          F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("offset"))
    return (ordered.join(F.broadcast(starts), (F.col("shard") == F.col("__s")) & (F.col("__part") == F.col("__p")))
            .select(*[F.col("row")[c].alias(c) for c in kept], "shard", (F.col("offset") + F.col("__at") - F.col("first")).alias("slot")))


def shard_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, shards near equal in bytes; equal texts lie together."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.xxhash64("text").alias("text_hash"))
    sharded = shard_rows(docs, "size", F.col("text_hash"), F.col("doc_id"))
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"))
