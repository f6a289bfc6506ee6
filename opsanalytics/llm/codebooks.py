"""Compressing vectors to short codes: one entry of a learned codebook for each part of a vector.

Codebooks are learned in rounds: every part goes to its nearest entry, then each entry moves to
the mean of its parts.  A part keeps its entry without a search if it lies closer than any
other entry can.  What is known of the others is their least distance when the part was last
compared with all of them, stamped with that round.  All codebooks are retained, so the bound
loses only the net distance that an entry has moved since: the norm of the summed steps, which
is never longer than the sum of their norms.  Only where the bound fails are all distances
computed again.

Components are scaled to whole numbers, so distances, means and ties are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from opsanalytics.session import ensure_checkpoint_dir

PARTS, ENTRIES, ROUNDS = 4, 256, 4
SCALE = 1024


class Codebooks:
    """All codebooks so far, each ``(parts, entries, width)``, and how far entries have moved."""

    def __init__(self, first: np.ndarray):
        self.rounds = [first]

    def moved(self, part: int, since: int) -> np.ndarray:
        """For each entry, the farthest net move of any other entry since a round."""
        steps = np.sqrt(((self.rounds[-1][part] - self.rounds[since][part]).astype(float) ** 2).sum(1))
        if len(steps) == 1:
            return np.zeros(1)
        first, second = np.sort(steps)[::-1][:2]
        farthest = np.full(len(steps), first)
        farthest[np.argmax(steps)] = second
        return farthest

    def assign(self, part: int, x: np.ndarray, code: np.ndarray, bound: np.ndarray, stamp: np.ndarray):
        """New codes, bounds and stamps of one part of many vectors, its squared errors, and which were compared with all entries."""
        book, now = self.rounds[-1][part].astype(float), len(self.rounds) - 1
        own = ((x - book[code]) ** 2).sum(1)
        moved = np.stack([self.moved(part, s) for s in range(now + 1)])
        # The margin covers rounding, so a part that may tie with another entry is compared again.
        again = np.flatnonzero(np.sqrt(own) * (1 + 1e-9) + 1e-6 >= bound - moved[stamp, code])
        code, bound, stamp = code.copy(), bound.copy(), stamp.copy()
        far = (x[again] ** 2).sum(1)[:, None] - 2 * (x[again] @ book.T) + (book ** 2).sum(1)
        best = far.argmin(1)
        own[again], code[again], stamp[again] = far[np.arange(len(again)), best], best, now
        far[np.arange(len(again)), best] = np.inf
        bound[again] = np.sqrt(np.maximum(far.min(1), 0))
        return code, bound, stamp, own, again


def _matrix(column: pa.Array, kind: type = float) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def _lists(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)), pa.array(values.ravel()))


def _assign(state: DataFrame, books: Codebooks) -> DataFrame:
    """``state`` after every part went to its nearest entry, stored so that it is computed once."""
    shared = state.sparkSession.sparkContext.broadcast(books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = shared.value
        for batch in batches:
            if not len(batch):
                continue
            whole, codes, bounds, stamps = (_matrix(batch[c], k) for c, k in (("whole", float), ("codes", int), ("bounds", float), ("stamps", int)))
            parts = whole.reshape(len(whole), codes.shape[1], -1)
            found = [books.assign(p, parts[:, p], codes[:, p], bounds[:, p], stamps[:, p]) for p in range(codes.shape[1])]
            codes, bounds, stamps, errors = (np.stack([f[i] for f in found], axis=1) for i in range(4))
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["whole"], _lists(codes.astype(np.int32)), _lists(bounds), _lists(stamps.astype(np.int32)),
                 pa.array(errors.sum(1).astype(np.int64))], names=["row", "whole", "codes", "bounds", "stamps", "error"])

    return state.mapInArrow(run, state.schema).checkpoint()


def _move(state: DataFrame, book: np.ndarray) -> np.ndarray:
    """The next codebook: entries at the rounded-down mean of their parts; unused ones stay."""
    parts, entries, width = book.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each entry that a task has used."""
        count, total = np.zeros(parts * entries, np.int64), np.zeros((parts * entries, width), np.int64)
        for batch in batches:
            slots = (_matrix(batch["codes"], np.int64) + np.arange(parts) * entries).ravel()
            count += np.bincount(slots, minlength=len(count))
            np.add.at(total, slots, _matrix(batch["whole"], np.int64).reshape(-1, width))
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(count[used]), _lists(total[used])], names=["slot", "n", "total"])

    sums = (state.select("whole", "codes").mapInArrow(add_up, "slot long, n long, total array<long>").groupBy("slot")
            .agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("total")[i]) for i in range(width)]).alias("total")))
    moved = book.reshape(-1, width).copy()
    for slot, n, total in sums.collect():  # at most one row for each entry
        moved[slot] = np.array(total) // n
    return moved.reshape(book.shape)


def compress(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = PARTS, entries: int = ENTRIES,
             rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """``vectors`` with ``codes`` (one entry number per part) and ``error`` in place of the vector, and the final codebooks.

    Codebooks start as the parts of the ``entries`` vectors with the smallest keys, or of all if
    there are fewer.  Distances are squared and Euclidean, of components times 1,024, rounded
    down; ties go to the smaller entry number.  They are exact for components up to about 10,000.
    Vectors that are NULL or hold NULL or non-finite components are left out, as are those of
    another length than most; missing components of a last, shorter part count as 0.  Existing
    columns with the new names are replaced.  Without any usable vector the codebooks are empty.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    kept = [c for c in vectors.columns if c not in (vector, "codes", "error")]
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = vectors.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & F.forall(vector, lambda x: finite(x.cast("double"))))
    size = usable.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), "size").first()
    width = -(-size["size"] // parts) if size else 1
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))
    padding = F.array_repeat(F.lit(0).cast("long"), parts * width - size["size"]) if size else F.array().cast("array<long>")
    usable = usable.where(F.size(vector) == (size["size"] if size else -1)).withColumn("__whole", F.concat(whole, padding))
    first = usable.orderBy(key, "__whole").limit(entries).select("__whole").collect()
    book = np.array([r[0] for r in first], np.int64).reshape(len(first), parts, width).transpose(1, 0, 2)

    fill = lambda value, kind: F.array_repeat(F.lit(value).cast(kind), parts)
    # A bound of minus infinity makes the first round compare every part with all entries.
    state = usable.select(F.struct(*kept).alias("row"), F.col("__whole").alias("whole"), fill(0, "int").alias("codes"),
                          fill(float("-inf"), "double").alias("bounds"), fill(0, "int").alias("stamps"), F.lit(0).cast("long").alias("error"))
    books = Codebooks(book)
    for _ in range(rounds if first else 0):
        state = _assign(state, books)
        books.rounds.append(_move(state, books.rounds[-1]))
    state = _assign(state, books)
    return state.select(*[F.col("row")[c].alias(c) for c in kept], "codes", "error"), books.rounds[-1]


def hex_code(codes: Column) -> Column:
    """Entry numbers below 256 as two lower-case hex digits each."""
    return F.array_join(F.transform(codes, lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")


def digest_codebooks(book: np.ndarray) -> str:
    """SHA-256 of all components, joined by commas in order of part, entry and position."""
    return hashlib.sha256(",".join(map(str, book.ravel().tolist())).encode()).hexdigest()


def embedding_codes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every embedding, with the error of all embeddings that share its label."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "label", "embedding")
    coded, book = compress(vectors)
    sums = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "__label")
    return (coded.join(sums, F.col("label").eqNullSafe(F.col("__label")))
            .select("vec_id", hex_code(F.col("codes")).alias("code"), "error", "label_error", F.lit(digest_codebooks(book)).alias("codebooks_sha256")))
