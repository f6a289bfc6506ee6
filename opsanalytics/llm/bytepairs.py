"""Encoding and decoding text with a byte-level vocabulary of merges.

Texts are cut into words as the vocabulary's own splitter does, for a whole batch at once.
Each different word is encoded once by speculation: the longest token that fits is taken, again
and again.  Such a proposal is right if every two adjacent tokens are compatible, that is, if
no merge across their border would have come before the merges that built them.  All pairs of
a batch are tested together, and only words with an incompatible pair are merged step by step.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, types as T
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer

from opsanalytics.llm.hashing import text_slices

MODEL_FILE = "byte_bpe_50k.json"
REMEMBERED_WORDS = 500_000  # about 100 MB per Python worker
SHORT_WORD = 64
SLICE_BYTES = 2 << 20

CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")  # cut off together with the apostrophe before them
SPACE, WHITE, LETTER, NUMBER, OTHER, SPECIAL, UNKNOWN = range(7)

_NEVER = 1 << 40


def byte_characters() -> list[str]:
    """The character that stands for each byte in a vocabulary file: itself if it prints, else one from 256 on."""
    prints = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in prints]
    return [chr(b) if b in prints else chr(256 + others.index(b)) for b in range(256)]


class Splitter:
    """Cuts texts into words where the library's splitter does.

    How the library sees a character is asked once, so both always know the same characters.
    """

    def __init__(self, library: Tokenizer, special: list[str]):
        self._pieces = library.pre_tokenizer.pre_tokenize_str
        self._kinds = np.full(0x110000, UNKNOWN, np.uint8)
        self._kinds[ord(" ")] = SPACE
        self._special = re.compile("|".join(re.escape(s) for s in special).encode()) if special else None

    def _learn(self, chars: np.ndarray) -> None:
        for c in np.unique(chars).tolist():
            joins = (kind for kind, lead in ((LETTER, "a"), (NUMBER, "1"), (OTHER, "!")) if len(self._pieces(lead + chr(c))) == 1)
            self._kinds[c] = next(joins, WHITE)

    def starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The first byte of every word in a slice of texts."""
        raw = data.tobytes()
        heads = np.flatnonzero((data & 0xC0) != 0x80)
        chars = np.frombuffer(raw.decode().encode("utf-32-le"), np.uint32)
        kind = self._kinds[chars]
        if (kind == UNKNOWN).any():
            self._learn(chars[kind == UNKNOWN])
            kind = self._kinds[chars]
        opens = np.zeros(len(chars) + 1, bool)  # where a text or a special token begins or ends
        opens[np.searchsorted(heads, offsets)] = True
        for found in self._special.finditer(raw) if self._special else ():
            if np.searchsorted(offsets, found.start(), "right") == np.searchsorted(offsets, found.end(), "left"):
                first, last = np.searchsorted(heads, found.span())
                opens[[first, last]], opens[first + 1:last], kind[first:last] = True, False, SPECIAL

        white = kind <= WHITE
        run = np.maximum(kind, WHITE)
        starts = opens[:-1].copy()
        starts[1:] |= run[1:] != run[:-1]
        inner = ~opens[1:-1]
        before = inner & white[:-1] & ~white[1:]         # white space right before a word
        starts[:-1] |= before
        starts[1:] &= ~(before & (kind[:-1] == SPACE))   # a space belongs to the word after it

        quotes = np.flatnonzero(starts & (chars == ord("'")) & (kind == OTHER))
        padded, closed = np.append(chars, [0, 0, 0]), np.append(opens, [True, True])
        for letters in CONTRACTIONS:
            fits = np.ones(len(quotes), bool)
            for i, letter in enumerate(letters, 1):
                fits &= (padded[quotes + i] == ord(letter)) & ~closed[quotes + i]
            own = quotes[fits]
            after = own + len(letters) + 1
            starts[own + 1], starts[after[after < len(chars)]] = False, True
        return heads[starts]


class Vocabulary:
    """Tokens and merges of a vocabulary file, with the words encoded so far."""

    def __init__(self, file: bytes):
        config = json.loads(file)
        model, splitter, added = config["model"], config["pre_tokenizer"], config["added_tokens"]
        if (config["normalizer"] or splitter["type"] != "ByteLevel" or splitter["add_prefix_space"] or not splitter["use_regex"]
                or model.get("ignore_merges") or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added)):
            raise ValueError("only plain byte-level vocabularies without a normalizer are supported")
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        self.ids = {bytes(byte_of[c] for c in token): i for token, i in model["vocab"].items()}
        self._special = {t["content"].encode(): t["id"] for t in added}
        self.splitter = Splitter(Tokenizer.from_str(file.decode()), [t["content"] for t in added])
        size = 1 + max(chain(self.ids.values(), self._special.values()))
        self.tokens: list[bytes] = [b""] * size
        for token, i in chain(self.ids.items(), self._special.items()):
            self.tokens[i] = token
        self._longest: dict[bytes, int] = {}  # by a token's first three bytes
        for token in self.ids:
            self._longest[token[:3]] = max(len(token), self._longest.get(token[:3], 0))

        pairs = [tuple(m.split(" ")) if isinstance(m, str) else m for m in model["merges"]]
        left, right = (np.array([model["vocab"][p[i]] for p in pairs], np.int64) for i in (0, 1))
        built = np.array([model["vocab"][a + b] for a, b in pairs], np.int64)
        self._size = size
        self._born = np.full(size, -1, np.int64)  # the merge that builds a token; single bytes come first
        self._left, self._right = np.arange(size), np.arange(size)
        self._born[built], self._left[built], self._right[built] = np.arange(len(pairs)), left, right
        if len(np.unique(built)) < len(built) or (np.maximum(self._born[left], self._born[right]) >= np.arange(len(pairs))).any():
            raise ValueError("merges must be in the order in which they were learned")
        key = left * size + right
        self._order = np.argsort(key)
        self._keys = np.append(key[self._order], _NEVER)
        self._built, self._merges = built, dict(zip(key.tolist(), range(len(pairs))))
        self._bytes = np.array([self.ids[bytes([b])] for b in range(256)])
        # A token is sound if its own bytes are encoded as that token.
        self._sound = np.ones(size, bool)
        self._sound[built] = self.compatible(left, right, np.arange(len(pairs)))
        while (still := self._sound & self._sound[self._left] & self._sound[self._right]).sum() < self._sound.sum():
            self._sound = still
        self.words: dict[bytes, list[int]] = {}

    def _rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The place of each pair's merge, or ``_NEVER``."""
        key = a * self._size + b
        at = np.searchsorted(self._keys[:-1], key)
        return np.where(self._keys[at] == key, np.append(self._order, 0)[at], _NEVER)

    def compatible(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | int = _NEVER) -> np.ndarray:
        """Whether tokens stay as they are when one follows the other; only merges before ``until`` count.

        Undoes the merges at both sides of the border, latest first, and looks for a merge
        across it that would have come earlier than those that used up its two symbols.
        """
        fine, at = np.ones(len(a), bool), np.arange(len(a))
        end_a = end_b = np.broadcast_to(np.int64(until), len(a))
        while len(at):
            rank = self._rank(a, b)
            crossed = (rank < end_a) & (rank <= end_b)  # of equal merges, the left one comes first
            fine[at[crossed]] = False
            born_a, born_b = self._born[a], self._born[b]
            undo_a = born_a > born_b
            going = ~crossed & (np.maximum(born_a, born_b) >= 0)
            end_a, end_b = np.where(undo_a, born_a, end_a)[going], np.where(undo_a, end_b, born_b)[going]
            a, b = np.where(undo_a, self._right[a], a)[going], np.where(undo_a, b, self._left[b])[going]
            at = at[going]
        return fine

    def propose(self, word: bytes) -> list[int]:
        """Tokens of a word by always taking the longest one."""
        out, at, get, longest = [], 0, self.ids.get, self._longest.get
        while at < len(word):
            end = min(len(word), at + longest(word[at:at + 3], 2))
            while (token := get(word[at:end])) is None:
                end -= 1
            out.append(token)
            at = end
        return out

    def merge(self, words: list[bytes]) -> list[list[int]]:
        """Tokens of words by merging adjacent ones in order: one merge in every word at a time."""
        out: dict[int, list[int]] = {i: self._merge_long(w) for i, w in enumerate(words) if len(w) > SHORT_WORD}
        short = [i for i in range(len(words)) if i not in out]
        symbols = self._bytes[np.frombuffer(b"".join(words[i] for i in short), np.uint8)]
        word = np.repeat(np.array(short, np.int64), [len(words[i]) for i in short])
        rank = np.append(self._rank(symbols[:-1], symbols[1:]), _NEVER)[:len(word)]  # of a symbol and the next one
        rank[np.append(word[1:] != word[:-1], True)[:len(word)]] = _NEVER
        while len(word):
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            least = np.minimum.reduceat(rank, first)
            sizes = np.diff(np.append(first, len(word)))
            for i in np.flatnonzero(least == _NEVER).tolist():
                out[int(word[first[i]])] = symbols[first[i]:first[i] + sizes[i]].tolist()
            best = np.flatnonzero(rank == np.repeat(np.where(least == _NEVER, -1, least), sizes))
            at = best[np.append(True, word[best][1:] != word[best][:-1])[:len(best)]]  # the leftmost of equals
            symbols[at] = self._built[rank[at]]
            stay = np.repeat(least < _NEVER, sizes)
            stay[at + 1] = False
            rank[at] = rank[at + 1]  # whether another symbol follows
            at = (np.cumsum(stay) - 1)[at]
            symbols, word, rank = symbols[stay], word[stay], rank[stay]
            near = np.concatenate([at, at[at > 0] - 1])
            near = near[near + 1 < len(word)]
            near = near[word[near] == word[near + 1]]
            rank[near] = self._rank(symbols[near], symbols[near + 1])
        return [out[i] for i in range(len(words))]

    def _merge_long(self, word: bytes) -> list[int]:
        """An agenda of pairs, so the time stays near proportional to the length."""
        symbols: list[int] = self._bytes[np.frombuffer(word, np.uint8)].tolist()
        after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        agenda: list[tuple[int, int, int, int]] = []

        def offer(left: int, right: int) -> None:
            found = self._merges.get(symbols[left] * self._size + symbols[right])
            if found is not None:
                heapq.heappush(agenda, (found, left, symbols[left], symbols[right]))

        for i in range(len(word) - 1):
            offer(i, i + 1)
        while agenda:
            merge, left, a, b = heapq.heappop(agenda)
            right = after[left]
            if symbols[left] != a or right >= len(word) or symbols[right] != b:
                continue  # one of the two has merged with another symbol since
            symbols[left], symbols[right] = int(self._built[merge]), -1
            after[left] = after[right]
            if after[right] < len(word):
                before[after[right]] = left
                offer(left, after[left])
            if before[left] >= 0:
                offer(before[left], left)
        return [s for s in symbols if s >= 0]

    def learn(self, words: list[bytes]) -> None:
        """Encode words not seen before."""
        if len(self.words) + len(words) > REMEMBERED_WORDS:
            self.words.clear()
        new = [w for w in words if w not in self.words]
        guessed = [[self._special[w]] if w in self._special else self.propose(w) for w in new]
        sizes = np.fromiter(map(len, guessed), np.int64, len(new))
        flat = np.fromiter(chain.from_iterable(guessed), np.int64, sizes.sum())
        owner = np.repeat(np.arange(len(new)), sizes)
        wrong = np.zeros(len(new), bool)
        wrong[owner[~self._sound[flat]]] = True
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, back = np.unique(flat[inner] * self._size + flat[inner + 1], return_inverse=True)
        wrong[owner[inner[~self.compatible(pairs // self._size, pairs % self._size)[back]]]] = True
        failed = np.flatnonzero(wrong).tolist()
        for i, tokens in zip(failed, self.merge([new[i] for i in failed])):
            guessed[i] = tokens
        self.words.update(zip(new, guessed))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a slice of texts, and where each text's ids begin and end."""
        starts = self.splitter.starts(data, offsets)
        edges = np.append(starts, len(data)).astype(np.int32)
        words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(edges), pa.py_buffer(data)]).dictionary_encode()
        distinct, which = words.dictionary.to_pylist(), words.indices.to_numpy()
        self.learn(distinct)
        known = [self.words[w] for w in distinct]
        sizes = np.fromiter(map(len, known), np.int64, len(known))
        flat = np.fromiter(chain.from_iterable(known), np.int32, sizes.sum())
        many = sizes[which]
        ends = np.append(0, np.cumsum(many))
        ids = flat[np.repeat((np.cumsum(sizes) - sizes)[which] - ends[:-1], many) + np.arange(ends[-1])]
        return ids, ends[np.searchsorted(starts, offsets)]


@lru_cache(maxsize=2)
def _vocabulary(name: str) -> Vocabulary:
    with open(SparkFiles.get(name), "rb") as f:
        return Vocabulary(f.read())


def _strings(values: list[bytes], ids: np.ndarray) -> tuple[memoryview, np.ndarray]:
    """The bytes that ``values`` has for all ids, joined, and where those of each id begin."""
    sizes = np.fromiter(map(len, values), np.int64, len(values))
    return memoryview(b"".join(map(values.__getitem__, ids.tolist()))), np.append(0, np.cumsum(sizes[ids]))


def _map_column(df: DataFrame, model_path: str, column: str, fields: list[T.StructField], describe: Callable) -> DataFrame:
    """Add the columns that ``describe(vocabulary, values)`` yields, a slice of rows at a time."""
    name, new = os.path.basename(model_path), [f.name for f in fields]
    df.sparkSession.sparkContext.addFile(model_path)
    kept = [c for c in df.columns if c not in new]
    rows = df.select(*kept, df[column].alias("__value"))
    types = [to_arrow_type(f.dataType) for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(name)
        for batch in batches:
            start = 0
            for columns in describe(vocabulary, batch.column(len(kept))):
                size = len(columns[0])
                added = [pa.array(c, t) if isinstance(c, list) else c.cast(t) for c, t in zip(columns, types)]
                yield pa.RecordBatch.from_arrays([*batch.slice(start, size).columns[:len(kept)], *added], names=[*kept, *new])
                start += size

    return rows.mapInArrow(run, T.StructType([*[df.schema[c] for c in kept], *fields]))


def encode_texts(df: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """Add ``ids``, the token ids of each text; an existing column of that name is replaced.

    The names of special tokens in a text become those tokens.  NULL and empty texts give no ids.
    """
    def describe(vocabulary: Vocabulary, texts: pa.Array):
        for _, data, offsets in text_slices(texts, SLICE_BYTES):
            ids, bounds = vocabulary.encode(data, offsets)
            yield [pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))]

    return _map_column(df, model_path, text, [T.StructField("ids", T.ArrayType(T.IntegerType()))], describe)


def decode_ids(df: DataFrame, model_path: str, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the text of each list of ids; an existing column of that name is replaced.

    Bytes that form no character become U+FFFD.  NULL gives an empty text, and so do ids that
    the vocabulary doesn't have.
    """
    def describe(vocabulary: Vocabulary, lists: pa.Array):
        names = dict(enumerate(vocabulary.tokens))
        yield [[b"".join(names.get(i, b"") for i in own or ()).decode("utf-8", "replace") for own in lists.to_pylist()]]

    return _map_column(df, model_path, ids, [T.StructField("decoded", T.StringType())], describe)


def digest_tokens(df: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens`` and SHA-256 digests of each text's ids, joined by commas, and of their decoded text."""
    def describe(vocabulary: Vocabulary, texts: pa.Array):
        numbers = [b"%d," % i for i in range(len(vocabulary.tokens))]
        for _, data, offsets in text_slices(texts, SLICE_BYTES):
            ids, bounds = vocabulary.encode(data, offsets)
            joined, at = _strings(numbers, ids)
            decoded, byte = _strings(vocabulary.tokens, ids)
            ends = list(zip(bounds[:-1].tolist(), bounds[1:].tolist()))
            yield [[b - a for a, b in ends],
                   [hashlib.sha256(joined[at[a]:max(at[a], at[b] - 1)]).hexdigest() for a, b in ends],
                   [hashlib.sha256(decoded[byte[a]:byte[b]]).hexdigest() for a, b in ends]]

    fields = [T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()),
              T.StructField("decoded_sha256", T.StringType())]
    return _map_column(df, model_path, text, fields, describe)


def default_model() -> str:
    """The vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def byte_token_digest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's byte-level ids and decoded text."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return digest_tokens(docs, default_model()).drop("text")
