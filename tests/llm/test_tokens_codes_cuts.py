"""Byte-level tokens, codebooks and fill-in-middle cuts against the library and plain versions."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from opsanalytics.llm import bytepairs, codebooks, infill

# Made up for the tests: odd white space, contractions, names of special tokens, markers, unusual characters.
PIECES = ["a", "s", "t", "'", "'s", "'re", "'ll", "'D", " ", "  ", "\n", "\t", "1", "23", "!", "...", "é", "日本", "\U0001f600", "the",
          "ing", "<|endoftext|>", "<|endof", "՘", "\x1c", "\x85", " ", " ", "\0", "<P>", "<", "aaaa"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    mixed = ["".join(rng.choice(PIECES) for _ in range(rng.randint(0, 40))) for _ in range(1500)]
    words = [" ".join("".join(rng.choice("etaoinshrdlu") for _ in range(rng.randint(1, 12))) for _ in range(rng.randint(1, 90)))
             for _ in range(300)]
    return mixed + words + ["", None, None, "x" * 40_000, "ab " * 50_000, " " * 3001, "\n" * 500 + "a", words[0], words[0]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, ids long").repartition(5)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bytepairs.default_model())


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_ids_and_digests_equal_the_library(docs, texts, library):
    encoded = bytepairs.encode_texts(docs, bytepairs.default_model())
    assert encoded.columns == ["doc_id", "text", "ids"]
    decoded = {r.doc_id: r for r in bytepairs.decode_ids(encoded, bytepairs.default_model()).collect()}
    digests = {r.doc_id: r for r in bytepairs.digest_tokens(docs, bytepairs.default_model()).collect()}
    assert len(decoded) == len(digests) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        back = library.decode(ids, skip_special_tokens=False)
        assert decoded[i].ids == ids, text
        assert decoded[i].decoded == back
        assert (digests[i].n_tokens, digests[i].ids_sha256, digests[i].decoded_sha256) == (len(ids), sha(",".join(map(str, ids))), sha(back))


def test_decoding_odd_ids(spark, library):
    rows = [([258, 10_000_000, 447], ), ([],), (None,)]
    got = bytepairs.decode_ids(spark.createDataFrame(rows, "ids array<int>").coalesce(1), bytepairs.default_model()).collect()
    assert [r.decoded for r in got] == [library.decode([258, 447]), "", ""]


def test_speculation_fails_only_where_a_merge_crosses(library):
    with open(bytepairs.default_model(), "rb") as f:
        vocabulary = bytepairs.Vocabulary(f.read())
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, 50_000, (2, 3000))
    fine = vocabulary.compatible(a, b)
    assert 0 < fine.sum() < len(fine)
    for x, y, ok in zip(a.tolist(), b.tolist(), fine.tolist()):
        assert (vocabulary.merge([vocabulary.tokens[x] + vocabulary.tokens[y]]) == [[x, y]]) == ok


def plain_codebooks(rows, rounds=4, parts=4, entries=256):
    """Codes, errors and codebooks by comparing every part with every entry in every round."""
    x = np.floor(np.array([v for _, v in rows], np.float64) * 1024).astype(np.int64).reshape(len(rows), parts, -1)
    order = np.argsort([k for k, _ in rows], kind="stable")
    book = x[order[:entries]].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        far = ((x[:, :, None, :] - book[None]) ** 2).sum(3)
        codes = far.argmin(2)
        if turn < rounds:
            for p in range(parts):
                for e in range(book.shape[1]):
                    own = x[codes[:, p] == e, p]
                    if len(own):
                        book[p, e] = own.sum(0) // len(own)
    return codes, far.min(2).sum(1), book


@pytest.mark.parametrize("count", [1, 100, 1500])
def test_codes_equal_full_comparison(spark, count):
    rng = np.random.default_rng(count)
    centres = rng.normal(size=(12, 16))
    values = np.round(centres[rng.integers(0, 12, count)] + rng.normal(size=(count, 16)) * 0.2, 1).astype(np.float32)
    values[: count // 4] = values[0]  # many equal vectors
    rows = [(int(k), v.tolist()) for k, v in zip(rng.permutation(count), values)]
    odd = [(-1, None), (-2, [1.0] * 15 + [None]), (-3, [float("nan")] * 16), (-4, [float("inf")] * 16), (-5, [1.0]), (-6, [])]
    df = spark.createDataFrame([(k, v, k % 3 or None, "clash") for k, v in rows + (odd if count > 1 else [])],
                               "vec_id long, embedding array<float>, label long, codes string").repartition(3)
    coded, book = codebooks.compress(df)
    codes, errors, expected = plain_codebooks(rows)
    assert coded.columns == ["vec_id", "label", "codes", "error"]
    assert (book == expected).all()
    got = {r.vec_id: (r.codes, r.error) for r in coded.collect()}
    assert got == {k: (codes[i].tolist(), errors[i]) for i, (k, _) in enumerate(rows)}


def test_net_moves_spare_comparisons():
    rng = np.random.default_rng(5)
    x = (rng.integers(0, 8, 4000)[:, None] * 1000 + rng.normal(size=(4000, 4)) * 50).round()
    books = codebooks.Codebooks(np.arange(8.0)[None, :, None] * 1000 + np.zeros((1, 8, 4)))
    state = np.zeros(4000, int), np.full(4000, -np.inf), np.zeros(4000, int)
    *state, _, again = books.assign(0, x, *state)
    assert len(again) == 4000
    for step in (200, -190):  # entries go and come back, so their net move is small
        books.rounds.append(books.rounds[-1] + step)
    *state, own, again = books.assign(0, x, *state)
    assert len(again) == 0
    assert (own == ((x[:, None] - books.rounds[-1][0]) ** 2).sum(2).min(1)).all()


def test_no_vectors(spark):
    coded, book = codebooks.compress(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>"))
    assert coded.collect() == [] and book.size == 0


UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain_cut(key, text):
    """Units, form, cuts and output as the definition reads."""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{key}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    form = "spm" if h[3] % 100 < 80 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), form, len(prefix), len(middle), output


def test_cuts_equal_a_plain_version_and_texts_are_restored(docs, texts):
    filled = infill.fill_in_middle(docs.withColumn("form", F.lit(1)))
    assert filled.columns == ["doc_id", "text", "ids", "n_units", "form", "prefix_chars", "middle_chars", "output"]
    rows = filled.withColumn("restored", infill.restored_text(F.col("output"), F.col("form"))).collect()
    assert len(rows) == len(texts) and {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        assert (r.n_units, r.form, r.prefix_chars, r.middle_chars, r.output) == plain_cut(r.doc_id, texts[r.doc_id] or "")
        assert r.restored == (texts[r.doc_id] or "")


def test_wavelet_ranks():
    symbols = np.random.default_rng(2).integers(0, 4, 1000).astype(np.uint8)
    matrix, at = infill.WaveletMatrix(symbols, 2), np.arange(1001)
    for s in range(4):
        assert (matrix.rank(s, at) == np.append(0, np.cumsum(symbols == s))).all()


def test_jobs_cover_every_row(spark, data_root):
    folder = os.path.join(data_root, "odd")
    documents = spark.read.parquet(f"{folder}/documents.parquet").count()
    assert bytepairs.byte_token_digest_job(spark, folder).count() == documents
    assert infill.fill_in_middle_job(spark, folder).where("output_sha256 is not null and restored_sha256 is not null").count() == documents
    codes = codebooks.embedding_codes_job(spark, folder).toPandas()
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").toPandas()
    usable = vectors[[v is not None and np.isfinite(np.array(v, float)).all() for v in vectors.embedding]]
    expected, errors, book = plain_codebooks(list(zip(usable.vec_id, usable.embedding)))
    assert dict(zip(codes.vec_id, codes.code)) == {k: bytes(c.tolist()).hex() for k, c in zip(usable.vec_id, expected)}
    by_label = usable.assign(error=errors).groupby("label", dropna=False).error.transform("sum")
    assert dict(zip(codes.vec_id, codes.label_error)) == dict(zip(usable.vec_id, by_label))
    assert set(codes.codebooks_sha256) == {hashlib.sha256(",".join(map(str, book.ravel().tolist())).encode()).hexdigest()}


def test_empty_tables(docs, spark):
    none = docs.limit(0)
    assert bytepairs.encode_texts(none, bytepairs.default_model()).collect() == []
    assert bytepairs.digest_tokens(none, bytepairs.default_model()).collect() == []
    assert infill.fill_in_middle(none).collect() == []
