"""Rearranging texts so that a model learns to fill in the middle.

A text is cut at two borders between units, a unit being a word with the white space before
it.  Every byte of a batch falls into one of four classes: whether it closes a unit, and
whether it opens a character.  A wavelet matrix over these classes counts units and characters
up to any byte, so both cuts are found by bisection on counts of units, for all texts at once,
and their places in characters follow from the same matrix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from opsanalytics.llm.hashing import text_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 42
FILLED_PERCENT = 50        # share of texts that are rearranged
SUFFIX_FIRST_PERCENT = 80  # share of those that begin with the suffix

_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True


class BitCounts:
    """Counts of ones before any place of a row of bits."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.concatenate([packed, np.zeros(-len(packed) % 8 + 8, np.uint8)]).view(np.uint64)
        self._before = np.append(0, np.cumsum(np.bitwise_count(self._words), dtype=np.int64))

    def __call__(self, at: np.ndarray) -> np.ndarray:
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[at >> 6] + np.bitwise_count(self._words[at >> 6] & below)


class WaveletMatrix:
    """Ranks of symbols: how often one occurs before any place.

    Each level holds one bit of every symbol, the highest first, and passes the symbols on
    with those that have a zero in front.
    """

    def __init__(self, symbols: np.ndarray, levels: int):
        self._levels = []
        for level in reversed(range(levels)):
            bits = (symbols >> level & 1).astype(bool)
            self._levels.append((level, BitCounts(bits), len(bits) - int(bits.sum())))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])

    def rank(self, symbol: int, at: np.ndarray) -> np.ndarray:
        start = np.zeros_like(at)
        for level, ones, zeros in self._levels:
            if symbol >> level & 1:
                start, at = zeros + ones(start), zeros + ones(at)
            else:
                start, at = start - ones(start), at - ones(at)
        return at - start


class Cutter:
    """Finds borders between units in a slice of texts."""

    CLOSES, OPENS = 2, 1  # a unit, a character

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        white = _WHITE[data]
        last = np.zeros(len(data), bool)
        last[offsets[1:][offsets[1:] > offsets[:-1]] - 1] = True
        closes = last | (~white & np.append(white[1:], False))
        self._classes = WaveletMatrix(closes * np.uint8(self.CLOSES) + ((data & 0xC0) != 0x80) * np.uint8(self.OPENS), 2)
        self._starts, self._ends = offsets[:-1], offsets[1:]
        self._before = self.units(self._starts)

    def units(self, at: np.ndarray) -> np.ndarray:
        """Units that end before each byte."""
        return self._classes.rank(self.CLOSES, at) + self._classes.rank(self.CLOSES | self.OPENS, at)

    def characters(self, at: np.ndarray) -> np.ndarray:
        """Characters that begin before each byte."""
        return self._classes.rank(self.OPENS, at) + self._classes.rank(self.CLOSES | self.OPENS, at)

    def sizes(self) -> np.ndarray:
        """The number of units of each text."""
        return self.units(self._ends) - self._before

    def cut(self, count: np.ndarray) -> np.ndarray:
        """The byte after the first ``count`` units of each text."""
        low, high = self._starts.copy(), self._ends.copy()
        while (low < high).any():
            middle = (low + high) // 2
            enough = self.units(middle) - self._before >= count
            low, high = np.where(enough, low, np.minimum(middle + 1, high)), np.where(enough, middle, high)
        return low


def _draws(key: Column, seed: int) -> list[Column]:
    """Four numbers below 2**32 that depend on the key alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(df: DataFrame, key: str = "doc_id", text: str = "text", seed: int = SEED,
                   filled_percent: int = FILLED_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """Add ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` to each row.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain``,
    where ``output`` is the text itself and has no cuts.  ``key`` and ``seed`` decide form and
    cuts, so reruns agree.  Empty texts, NULL among them, and texts that hold a marker stay
    plain.  Existing columns with the new names are replaced.
    """
    fields = [T.StructField("n_units", T.LongType()), T.StructField("form", T.StringType()), T.StructField("prefix_chars", T.LongType()),
              T.StructField("middle_chars", T.LongType()), T.StructField("output", T.StringType())]
    new = [f.name for f in fields]
    kept = [c for c in df.columns if c not in new]
    first, second, fills, turns = _draws(df[key], seed)
    body = F.coalesce(df[text], F.lit(""))
    plain = (body == "") | F.contains(body, F.lit(PREFIX)) | F.contains(body, F.lit(SUFFIX)) | F.contains(body, F.lit(MIDDLE))
    form = (F.when(plain | (fills % 100 >= filled_percent), "plain").when(turns % 100 < suffix_first_percent, "spm").otherwise("psm"))
    rows = df.select(*kept, body.alias("__text"), form.alias("__form"), first.alias("__first"), second.alias("__second"))

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, data, offsets in text_slices(batch["__text"]):
                part = batch.slice(start, len(offsets) - 1)
                cutter, forms = Cutter(data, offsets), part["__form"].to_pylist()
                units = cutter.sizes()
                one, two = (part[c].to_numpy() % (units + 1) for c in ("__first", "__second"))
                cuts = [offsets[:-1], cutter.cut(np.minimum(one, two)), cutter.cut(np.maximum(one, two)), offsets[1:]]
                places = [cutter.characters(c) for c in cuts]
                plain, raw, out = pa.array([f == "plain" for f in forms]), data.tobytes(), []
                for form, a, b, c, d in zip(forms, *(x.tolist() for x in cuts)):
                    prefix, middle, suffix = raw[a:b].decode(), raw[b:c].decode(), raw[c:d].decode()
                    out.append(PREFIX + prefix + SUFFIX + suffix + MIDDLE + middle if form == "psm" else
                               SUFFIX + suffix + PREFIX + prefix + MIDDLE + middle if form == "spm" else prefix + middle + suffix)
                chars = [pa.array(places[i + 1] - places[i], mask=plain.to_numpy(zero_copy_only=False)) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays([*part.columns[:len(kept)], pa.array(units), part["__form"], *chars, pa.array(out, pa.string())],
                                                 names=[*kept, *new])

    return rows.mapInArrow(rearrange, T.StructType([*[df.schema[c] for c in kept], *fields]))


def restored_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` rearranged, from its ``output`` and ``form``."""
    def parts(second: str) -> tuple[Column, Column, Column]:
        """What follows the first marker, the second one and the last one."""
        body = F.substring(output, len(PREFIX) + 1, F.length(output))
        head = F.substring_index(body, second, 1)
        rest = F.substring(body, F.length(head) + len(second) + 1, F.length(body))
        return head, F.substring_index(rest, MIDDLE, 1), F.substring_index(rest, MIDDLE, -1)

    prefix, suffix, middle = parts(SUFFIX)
    suffix_first, prefix_second, middle_last = parts(PREFIX)
    return (F.when(form == "psm", F.concat(prefix, middle, suffix))
            .when(form == "spm", F.concat(prefix_second, middle_last, suffix_first)).otherwise(output))


def fill_in_middle_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cuts of every document and digests of its rearranged text and of the text restored from it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    filled = fill_in_middle(docs).drop("text")
    return filled.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                         F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
