"""Removing byte windows that occur more than once in a corpus.

Every window of ``length`` bytes is the head of a suffix; windows that are equal must be
found without ordering all suffixes of the corpus.  Suffixes are sorted from the most
significant digit down, only as deep as the window, and leave as soon as they are alone:

1. The first digit is the smallest hash of any short piece in the window.  Neighbouring
   windows mostly share it, so a whole run of suffixes travels as one row.  Runs whose digit
   occurs once are done.
2. Runs are compared by all their bytes.  Those that occur twice are repeated throughout.
3. The rest, at the edges of repeated passages, are compared window by window.  Windows that
   meet an equal one within a task are settled there, and one of them goes on, so a passage
   that many documents share does not gather in one task.

Digits are 64-bit hashes, so the order within a pass is that of hashes, not of bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from opsanalytics.llm.hashing import Spans, text_slices
from opsanalytics.session import ensure_checkpoint_dir

WINDOW_BYTES = 400
BUCKET_WINDOWS = 2_000_000  # windows compared in one task

_RUNS = "digit long, body long, key long, start int, count int, inner boolean"
_TOP = np.uint64((1 << 64) - 1)


def _piece(length: int) -> int:
    return max(1, length * 3 // 10)


def _suffix_runs(data: np.ndarray, offsets: np.ndarray, length: int):
    """``(digit, body, row, start, count, inner)`` of the runs of windows in a slice of texts.

    ``inner`` marks runs that hold their digit's piece twice, so windows may repeat within.
    """
    last = len(data) - length + 1
    if last <= 0:
        return None
    spans, width = Spans(data), length - _piece(length) + 1
    pieces = spans.windows(_piece(length))
    blocks = np.concatenate([pieces, np.full(-len(pieces) % width, _TOP)]).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    digit = np.minimum(behind[:last], ahead[width - 1:width - 1 + last])
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:last]
    inside = np.arange(last) + length <= offsets[1:][row]
    opens = np.ones(last, bool)
    opens[1:] = (digit[1:] != digit[:-1]) | (row[1:] != row[:-1])
    starts = np.flatnonzero(opens & inside)
    stops = np.append(np.flatnonzero(opens | ~inside), last)
    ends = stops[np.searchsorted(stops, starts, "right")]
    body = spans.hash(starts, ends - 1 + length)
    digit = digit[starts]
    values = np.unique(digit)
    places = np.flatnonzero(pieces <= (values[-1] if len(values) else 0))
    rank = np.searchsorted(values, pieces[places])
    equal = values[rank] == pieces[places] if len(values) else rank < 0
    held = np.sort(rank[equal] * len(data) + places[equal])  # places of digits' pieces, by digit
    own = np.searchsorted(values, digit) * len(data)
    inner = np.searchsorted(held, own + ends - 1 + width) - np.searchsorted(held, own + starts) > 1
    return digit, body, row[starts], starts - offsets[row[starts]], ends - starts, inner


def _find_runs(length: int) -> Callable:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["key"].to_numpy()
            for first, data, offsets in text_slices(batch["text"]):
                if (found := _suffix_runs(data, offsets, length)) is not None:
                    digit, body, row, start, count, inner = found
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(digit.view(np.int64)), pa.array(body.view(np.int64)), pa.array(keys[first + row]),
                         pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32)), pa.array(inner)],
                        names=["digit", "body", "key", "start", "count", "inner"])
    return find


def _places(key: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """Starts gathered per key, as bytes; ``key`` must be sorted.

    Steps are stored instead of places: they are small, so they compress well in a shuffle.
    """
    at = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.empty(0, int)
    return key[at], [np.diff(part, prepend=0).astype(np.int32).tobytes() for part in np.split(start, at[1:])] if len(key) else []


def _hash_windows(length: int, buckets: int) -> Callable:
    """Windows to compare, by bucket of their hash.

    Windows that meet an equal one within a batch are settled.  They go on without hashes, in
    buckets of their own, and only one of them is compared further.
    """
    def hash_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, runs, parts = batch["key"].to_numpy(), batch["asked"], []
            bounds = runs.offsets.to_numpy()
            flat = runs.flatten()
            start, count = flat.field("start").to_numpy(), flat.field("count").to_numpy()
            for first, data, offsets in text_slices(batch["text"]):
                spans = Spans(data)
                low, high = bounds[first] - bounds[0], bounds[first + len(offsets) - 1] - bounds[0]
                n = count[low:high]
                rows = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds[first:first + len(offsets)]))
                row, within = np.repeat(rows, n), np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                place = np.repeat(start[low:high], n) + within
                at = offsets[row] + place
                parts.append((spans.hash(at, at + length), first + row, place))
            if not parts:
                continue
            hashes, row, place = (np.concatenate(x) for x in zip(*parts))
            order = np.argsort(hashes, kind="stable")
            fresh = np.r_[True, hashes[order][1:] != hashes[order][:-1]][:len(order)]
            group = np.cumsum(fresh) - 1
            settled = np.zeros(len(order), bool)
            settled[order] = np.bincount(group)[group] > 1 if len(order) else False
            sent = np.zeros(len(order), bool)
            sent[order[fresh]] = True
            bucket = (hashes % np.uint64(buckets)).astype(np.int32)
            aside = buckets + int(keys[0]) % buckets
            chosen = np.concatenate([np.flatnonzero(settled), np.flatnonzero(sent)])
            to = np.concatenate([np.full(int(settled.sum()), aside), bucket[sent]])
            order = np.argsort(to, kind="stable")
            chosen, to = chosen[order], to[order]
            first = np.flatnonzero(np.append(True, to[1:] != to[:-1])[:len(to)])
            for b, own in zip(to[first].tolist(), np.split(chosen, first[1:])):
                by, starts = _places(row[own], place[own])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([b], pa.int32()), pa.array([hashes[own].tobytes() if b < buckets else b""], pa.binary()),
                     pa.array([keys[by].tolist()], pa.list_(pa.int64())), pa.array([starts], pa.list_(pa.binary()))],
                    names=["bucket", "hashes", "keys", "starts"])
    return hash_batch


def _flat(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """``(key, start)`` of every window in rows that gather starts by key."""
    starts = [np.cumsum(np.frombuffer(s.as_buffer(), np.int32)) for s in rows["starts"].combine_chunks().flatten()]
    keys = rows["keys"].combine_chunks().flatten().to_numpy()
    return np.repeat(keys, [len(s) for s in starts]), np.concatenate([np.empty(0, np.int64), *starts])


def _compare_windows(homes: int) -> Callable:
    """Of one bucket: the windows that occur twice or more, gathered by the home of their text.

    Settled windows pass as they are.
    """
    def compare(rows: pa.Table) -> pa.Table:
        key, start = _flat(rows)
        hashes = np.concatenate([np.frombuffer(h.as_buffer(), np.uint64) for h in rows["hashes"]])
        if len(hashes):
            order = np.argsort(hashes)
            same = hashes[order][1:] == hashes[order][:-1]
            again = order[np.r_[False, same] | np.r_[same, False]]
            key, start = key[again], start[again]
        order = np.lexsort((start, key))
        key, start = key[order], start[order]
        home = (key.view(np.uint64) % np.uint64(homes)).astype(np.int32)
        found = [(h, *_places(key[home == h], start[home == h])) for h in np.unique(home).tolist()]
        return pa.table({"home": pa.array([h for h, *_ in found], pa.int32()),
                         "keys": pa.array([k.tolist() for _, k, _ in found], pa.list_(pa.int64())),
                         "starts": pa.array([s for *_, s in found], pa.list_(pa.binary()))})
    return compare


def _by_text(rows: pa.Table) -> pa.Table:
    """All repeated windows of each text of one home, in one row."""
    key, start = _flat(rows)
    order = np.lexsort((start, key))
    key, starts = _places(key[order], start[order])
    return pa.table({"key": key, "starts": pa.array(starts, pa.binary())})


def _merge(spans: np.ndarray) -> np.ndarray:
    """Sorted, disjoint ``[start, end)`` rows that cover the same bytes."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    opens = np.r_[True, spans[1:, 0] > reach[:-1]]
    return np.stack([spans[opens, 0], reach[np.r_[np.flatnonzero(opens)[1:] - 1, len(spans) - 1]]], axis=1)


def _kept(text: str | None, whole: list | None, starts: bytes | None, length: int) -> tuple[bytes, int, int, int]:
    """Remaining bytes, all bytes, removed bytes and removed runs of one text."""
    data = (text or "").encode()
    spans = [np.array([(r["start"], r["start"] + r["count"] - 1 + length) for r in whole or []], np.int64).reshape(-1, 2)]
    at = np.cumsum(np.frombuffer(starts or b"", np.int32))
    spans.append(np.stack([at, at + length], axis=1))
    spans = np.concatenate(spans)
    if not len(spans):
        return data, len(data), 0, 0
    spans = _merge(spans)
    edges = [0, *spans.ravel().tolist(), len(data)]
    left = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
    return left, len(data), len(data) - len(left), len(spans)


def _map_repeats(df: DataFrame, text: str, length: int, new: str, describe: Callable) -> DataFrame:
    """Add columns that ``describe(kept bytes, bytes, removed, runs)`` gives for every text."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    others = [c for c in df.columns if c != text]
    rows = df.select(F.struct(*others).alias("row") if others else F.lit(None).cast("int").alias("row"),
                     F.col(text).alias("text"))
    docs = rows.withColumn("key", F.xxhash64("row", "text"))

    def runs() -> DataFrame:
        return docs.select("key", "text").mapInArrow(_find_runs(length), _RUNS)

    # Pass 1: runs whose digit occurs twice, or that may repeat within.
    digits = runs().groupBy("digit").agg(
        F.count(F.lit(1)).alias("n"), (F.min("body") != F.max("body")).alias("mixed"), F.max("inner").alias("inner"))
    digits = digits.where("n > 1 or inner").select("digit", "mixed").checkpoint()
    runs_left = runs().join(digits, "digit").checkpoint()
    # Pass 2: runs equal in all bytes.  One of them stays to be compared with others of its digit.
    place = F.struct("key", "start")
    bodies = runs_left.groupBy("digit", "body").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("first")).checkpoint()
    judged = runs_left.join(bodies, ["digit", "body"]).select(
        "key", "start", "count", (F.col("n") > 1).alias("whole"),
        ((F.col("mixed") & (F.col("first") == place)) | F.col("inner")).alias("asked"))
    run = F.struct("start", "count")
    by_text = judged.groupBy("key").agg(F.collect_set(F.when(F.col("whole"), run)).alias("whole"),
                                        F.collect_set(F.when(F.col("asked"), run)).alias("asked")).checkpoint()
    # Pass 3: single windows.
    windows = by_text.select(F.sum(F.aggregate("asked", F.lit(0).cast("long"), lambda n, r: n + r["count"]))).first()[0] or 0
    buckets = max(1, -(-windows // BUCKET_WINDOWS))
    # Both joins with the texts take the same columns, so Spark shuffles the texts only once.
    compared = (docs.join(by_text.where(F.size("asked") > 0).select("key", "asked"), "key").select("row", "key", "text", "asked")
                .mapInArrow(_hash_windows(length, buckets), "bucket int, hashes binary, keys array<long>, starts array<binary>"))
    repeated = (compared.groupBy("bucket").applyInArrow(_compare_windows(buckets), "home int, keys array<long>, starts array<binary>")
                .groupBy("home").applyInArrow(_by_text, "key long, starts binary"))
    found = by_text.select("key", "whole").join(repeated, "key", "left")

    fields = [f.strip().split(" ")[0] for f in new.split(",")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [describe(*_kept(t.as_py(), w.as_py(), s.as_py(), length))
                   for t, w, s in zip(batch["text"], batch["whole"], batch["starts"])]
            columns = [pa.array([o[i] for o in out]) for i in range(len(fields))]
            yield pa.RecordBatch.from_arrays([batch["row"], *columns], names=["row", *fields])

    row_type = docs.schema["row"].dataType.simpleString()
    result = (docs.join(found, "key", "left").select("row", "text", "whole", "starts")
              .mapInArrow(cut, f"row {row_type}, {new}"))
    return result.select(*[F.col("row")[c].alias(c) for c in others if c not in fields], *fields)


def remove_repeats(df: DataFrame, text: str = "text", length: int = WINDOW_BYTES) -> DataFrame:
    """``df`` without the bytes of any ``length``-byte window that also starts elsewhere.

    All places of a repeated window are cut, the first included; overlapping places count,
    and windows are judged on the input.  A character that a cut divides goes as a whole.
    NULL and empty texts come back empty, and every row is kept.
    """
    cut = _map_repeats(df, text, length, f"{text} string", lambda left, *_: (left.decode("utf-8", "ignore"),))
    return cut.select(*df.columns)


def digest_repeats(df: DataFrame, text: str = "text", length: int = WINDOW_BYTES) -> DataFrame:
    """What ``remove_repeats`` leaves of each text, after its bytes, removed bytes, removed runs and SHA-256.

    The digest is that of the remaining bytes, before half a character at a cut goes too.
    """
    return _map_repeats(df, text, length, f"n_bytes long, n_removed long, n_spans long, kept_sha256 string, {text} string",
                        lambda left, size, removed, runs: (size, removed, runs, hashlib.sha256(left).hexdigest(), left.decode("utf-8", "ignore")))


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats in windows of 400 bytes."""
    return digest_repeats(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
