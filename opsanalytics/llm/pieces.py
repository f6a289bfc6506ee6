"""Encoding and decoding text with a SentencePiece vocabulary of merges.

Text is cut where a space follows another character, which no piece of the vocabulary
spans.  Within a unit, adjacent pairs wait in an agenda ordered by score: the best pair
merges first, the leftmost of equals before others, and its new neighbours join the
agenda.  Units recur, so each Python worker remembers those it has encoded, up to a limit.
The sentencepiece library encodes each batch's new units too, and decodes every text; if
either disagrees, the library's answer for the whole text is used and the row says so.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
REMEMBERED_UNITS = 400_000  # about 100 MB per Python worker
SHORT_UNIT = 48
SLICE_BYTES = 1 << 20  # of texts encoded at once

_UNIT = re.compile(f"{SPACE}+[^{SPACE}]*")


class Vocabulary:
    """Pieces and scores of a merge-type model, with the units encoded so far."""

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        size = self.library.get_piece_size()
        pieces = [self.library.id_to_piece(i) for i in range(size)]
        special = {i for i in range(size) if self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i)}
        self.ids = {p: i for i, p in enumerate(pieces) if i not in special}
        self.scores = {p: self.library.get_score(i) for p, i in self.ids.items()}
        self.bytes = {int(p[3:5], 16): i for i, p in enumerate(pieces) if self.library.is_byte(i)}
        self.names = [str(i) for i in range(size)]
        self.units: dict[str, tuple[int, ...]] = {}
        self.wrong: set[str] = set()  # remembered units that the library encodes differently
        if any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError("the vocabulary has pieces with a space inside; texts can't be cut at spaces")

    def merge(self, unit: str) -> tuple[int, ...]:
        """Ids of one unit, by merging adjacent symbols in order of score."""
        symbols = self._merge_short(unit) if len(unit) <= SHORT_UNIT else self._merge_long(unit)
        out: list[int] = []
        for s in symbols:
            known = self.ids.get(s)
            if known is not None:
                out.append(known)
            else:
                out.extend(self.bytes[b] for b in s.encode())
        return tuple(out)

    def _merge_short(self, unit: str) -> list[str]:
        """The agenda is a list of scores, searched anew for each merge."""
        symbols, score, none = list(unit), self.scores.get, float("-inf")
        agenda = [score(a + b, none) for a, b in zip(unit, unit[1:])]
        while agenda and (best := max(agenda)) > none:
            i = agenda.index(best)
            symbols[i] += symbols.pop(i + 1)
            del agenda[i]
            if i < len(agenda):
                agenda[i] = score(symbols[i] + symbols[i + 1], none)
            if i:
                agenda[i - 1] = score(symbols[i - 1] + symbols[i], none)
        return symbols

    def _merge_long(self, unit: str) -> list[str]:
        """The agenda is a heap, so the time stays near proportional to the length."""
        symbols: list[str | None] = list(unit)
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        agenda: list[tuple[float, int, str]] = []

        def offer(left: int, right: int) -> None:
            pair = symbols[left] + symbols[right]
            score = self.scores.get(pair)
            if score is not None:
                heapq.heappush(agenda, (-score, left, pair))

        for i in range(len(symbols) - 1):
            offer(i, i + 1)
        while agenda:
            _, left, pair = heapq.heappop(agenda)
            right = after[left]
            if symbols[left] is None or right >= len(symbols) or symbols[left] + symbols[right] != pair:
                continue  # one of the two has merged with another symbol since
            symbols[left], symbols[right] = pair, None
            after[left] = after[right]
            if after[right] < len(symbols):
                before[after[right]] = left
                offer(left, after[left])
            if before[left] >= 0:
                offer(before[left], left)
        return [s for s in symbols if s is not None]

    def learn(self, units: set[str]) -> None:
        """Encode units not seen before, and note those where the library disagrees."""
        if len(self.units) + len(units) > REMEMBERED_UNITS:
            self.units.clear()
            self.wrong.clear()
        new = [u for u in units if u not in self.units]
        # The library puts one space in front of a text, so a unit is handed over without its first.
        expected = self.library.encode([u[1:] if len(u) > 1 else "" for u in new], num_threads=1)
        for unit, theirs in zip(new, expected):
            ours = self.merge(unit)
            self.units[unit] = ours
            if len(unit) > 1 and list(ours) != theirs:
                self.wrong.add(unit)

    def encode(self, texts: list[str]) -> list[tuple[list[int], str, bool]]:
        """Ids, decoded text and whether the library agrees, for each text."""
        cut = [_UNIT.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        self.learn({u for units in cut for u in units})
        known = self.units
        ids = [[i for u in units for i in known[u]] for units in cut]
        decoded = self.library.decode(ids) if ids else []
        out = []
        for text, units, own, back in zip(texts, cut, ids, decoded):
            agrees = back == text.replace(SPACE, " ") and self.wrong.isdisjoint(units)
            if not agrees:
                theirs = self.library.encode(text)
                agrees, own, back = theirs == own, theirs, self.library.decode(theirs)
            out.append((own, back, agrees))
        return out


@lru_cache(maxsize=2)
def _vocabulary(name: str) -> Vocabulary:
    with open(SparkFiles.get(name), "rb") as f:
        return Vocabulary(f.read())


def _slices(batch: pa.RecordBatch, at: int) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``SLICE_BYTES`` of text each, so only those become Python objects."""
    sizes = pc.fill_null(pc.binary_length(batch.column(at)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = (np.cumsum(sizes) - sizes) // SLICE_BYTES
    edges = [*np.flatnonzero(np.append(True, part[1:] != part[:-1])[:len(part)]).tolist(), len(part)]
    for start, end in zip(edges, edges[1:]):
        yield batch.slice(start, end - start)


def _map_texts(df: DataFrame, model_path: str, text: str, fields: list[T.StructField], describe) -> DataFrame:
    """Add columns that ``describe(vocabulary, ids, decoded, agrees)`` gives for every text."""
    spark, name = df.sparkSession, os.path.basename(model_path)
    spark.sparkContext.addFile(model_path)
    new = [f.name for f in fields]
    kept = [c for c in df.columns if c not in new]
    at = kept.index(text) if text in kept else None
    rows = df.select(*kept) if at is not None else df.select(*kept, text)
    at = len(rows.columns) - 1 if at is None else at

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(name)
        for batch in batches:
            for part in _slices(batch, at):
                found = [describe(vocabulary, *x) for x in vocabulary.encode([t or "" for t in part.column(at).to_pylist()])]
                added = [pa.array([row[i] for row in found], t) for i, t in enumerate(types)]
                yield pa.RecordBatch.from_arrays([*part.columns[:len(kept)], *added], names=[*kept, *new])

    from pyspark.sql.pandas.types import to_arrow_type

    types = [to_arrow_type(f.dataType) for f in fields]
    return rows.mapInArrow(encode, T.StructType([*[df.schema[c] for c in kept], *fields]))


def encode_texts(df: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """Add ``ids``, ``decoded`` and ``agrees``; existing columns with these names are replaced.

    No begin or end ids are added.  NULL and empty texts give no ids and an empty ``decoded``.
    """
    fields = [T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType()),
              T.StructField("agrees", T.BooleanType())]
    return _map_texts(df, model_path, text, fields, lambda _, ids, decoded, agrees: (ids, decoded, agrees))


def digest_tokens(df: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens`` and SHA-256 digests of the ids, joined by commas, and of the decoded text."""
    def describe(vocabulary, ids, decoded, agrees):
        joined = ",".join(map(vocabulary.names.__getitem__, ids))
        return (len(ids), hashlib.sha256(joined.encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest(), agrees)

    fields = [T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()),
              T.StructField("decoded_sha256", T.StringType()), T.StructField("agrees", T.BooleanType())]
    return _map_texts(df, model_path, text, fields, describe)


def default_model() -> str:
    """The model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def token_digest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's ids and decoded text."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return digest_tokens(docs, default_model()).drop("text")
