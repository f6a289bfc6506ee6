"""Documents: quality rules, near-duplicates, repeated passages, mixing, shards and tokens."""

import collections
import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from opsanalytics.llm import mixing, neardup, pieces, quality, repeats, shards

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(rng, words):
    return " ".join(rng.choice(["the", "of", "and", "to"]) if rng.random() < 0.3 else
                    "".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: prose, copies, edited copies, shared passages, repetition and odd cases."""
    rng = random.Random(5)
    base = [prose(rng, n) for n in (30, 60, 120, 200, 400, 5000)]
    passage = prose(rng, 90)
    edited = base[3].split()
    edited[100] = "changed"
    return base + [
        base[2], base[2], " ".join(edited), base[0] + " " + passage, passage + " " + base[1], passage,
        "again and " * 300, "x" * 900, "é" * 500, "", None, " \n\t ", "one", "one", "a b c", "a  b\tc",
        "line one is here\nline two\nline one is here\n\n", "end of text\U0001f600 " * 60,
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i if i % 7 else i - 7 * (i == 14), t, f"s{i % 3}" if i % 5 else None, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, kept string").repartition(4)


def test_quality_measures_match_a_plain_count(docs, texts):
    for r in quality.judge(docs).collect():
        words = WORD.findall(r.text or "")
        lines = [x for x in (r.text or "").split("\n") if WORD.search(x)]
        places = collections.defaultdict(list)
        for i in range(len(words) - 7):
            places[tuple(words[i:i + 8])].append(i)
        repeated = {j for at in places.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_quality_rules_keep_prose_and_drop_noise(spark):
    rng = random.Random(1)
    good = prose(rng, 100)
    noise = [good.upper().replace(" ", "!! "), " ".join(w + "&&&" for w in good.split()), " | ".join(good.split()), None, ""]
    df = spark.createDataFrame([(i, t, i) for i, t in enumerate([good, *noise])], "doc_id int, text string, n_words int")
    left = quality.keep_good(df)
    assert left.columns == df.columns
    assert [tuple(r) for r in left.collect()] == [(0, good, 0)]


def shingle_set(text):
    words = WORD.findall(text or "")
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else {("", text or "")})


def test_near_duplicates_match_all_pairs(docs):
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    sets = [shingle_set(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    firsts = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in group}
    want = collections.Counter((rows[i][0], firsts[group[i]]) for i in range(len(rows)))
    found = neardup.near_duplicates(docs)
    assert found.columns == [*docs.columns, "class_id"]
    assert collections.Counter((r.doc_id, r.class_id) for r in found.collect()) == want
    assert neardup.drop_near_duplicates(docs).count() == len(set(group))


def test_near_duplicates_are_found_among_filled_in_templates(spark):
    # Made-up letters: all share most of their text, and two of each kind a little more.
    rng = random.Random(7)
    template, rows = prose(rng, 420).split(), []
    for i in range(600):
        own = prose(rng, 84).split()
        for _ in range(2):
            rows.append((len(rows), " ".join(template + own[:34] + prose(rng, 50).split())))
    sets = [shingle_set(t) for _, t in rows]
    alike = [i for i in range(0, len(rows), 2) if len(sets[i] & sets[i + 1]) >= 0.8 * len(sets[i] | sets[i + 1])]
    assert len(alike) == 600 and len(sets[0] & sets[2]) < 0.75 * len(sets[0] | sets[2])
    found = neardup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: i - i % 2 for i in range(len(rows))}


def test_a_line_repeated_often_does_not_part_near_duplicates(spark):
    rng = random.Random(8)
    rows = []  # made-up texts with a last line that occurs once or a hundred times
    for i in range(20):
        body, line = prose(rng, 300), "\n" + prose(rng, 10)
        rows += [(2 * i, body + line), (2 * i + 1, body + line * 100)]
    found = neardup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: i - i % 2 for i in range(len(rows))}


def test_classes_follow_long_chains(spark):
    n = 200
    links = spark.createDataFrame([(i, i + 1) for i in range(n)] + [(1000, 1001), (1001, 1000)], "a long, b long")
    found = {r["node"]: r["class"] for r in neardup.connected_classes(links).collect()}
    assert all(found.get(i, 0) == 0 for i in range(n + 1)) and found[1001] == 1000


@pytest.mark.parametrize("length", [30, 400])
def test_repeats_match_a_plain_search(docs, length):
    rows = [(r.text or "").encode() for r in docs.collect()]
    seen = collections.Counter(b[i:i + length] for b in rows for i in range(len(b) - length + 1))
    want = collections.Counter()
    for b in rows:
        gone = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if seen[b[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        left = bytes(x for x, g in zip(b, gone) if not g)
        runs = len([x for x in bytes(gone).split(b"\0") if x])
        want[len(b), sum(gone), runs, hashlib.sha256(left).hexdigest()] += 1
    found = repeats.digest_repeats(docs, length=length).collect()
    assert collections.Counter((r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found) == want


def test_repeats_leave_valid_text_and_all_columns(docs):
    left = repeats.remove_repeats(docs, length=31)
    assert left.columns == docs.columns and left.count() == docs.count()
    assert all(len(r.text) < 31 for r in left.collect() if r.text.startswith("é"))


def test_targets_reshare_what_capped_sources_leave(spark):
    sizes = {"a": 1000, "b": 10, "c": 50, "d": 0, "e": 3, None: 400}
    weights, left = dict(zip(sizes, [5, 2, 1, 5, 2, 1])), float(sum(sizes.values()))
    want, open_ = {}, set(sizes)
    while open_:
        share = left / sum(weights[s] for s in open_)
        over = {s for s in open_ if share * weights[s] > 3 * sizes[s]}
        want |= {s: 3.0 * sizes[s] if over else share * weights[s] for s in (over or open_)}
        left, open_ = left - sum(want[s] for s in over), open_ - (over or open_)
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(rows).collect()}
    assert found == pytest.approx(want)


def test_mix_meets_targets_and_agrees_with_itself(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice(["a", "b", None]), rng.randint(0, 50)) for i in range(3000)]
    df = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mixed = mixing.assign_copies(df, "size", ["doc_id"]).collect()
    assert sorted(map(tuple, mixed), key=str) == sorted(map(tuple, mixing.assign_copies(df.repartition(3), "size", ["doc_id"]).collect()), key=str)
    for source in ("a", "b", None):
        own = [r for r in mixed if r.source == source]
        assert sum(r.size * r.copies for r in own) == pytest.approx(own[0].target, rel=0.01)
    assert max(r.copies for r in mixed) <= 3 and len(mixed) == len(rows)
    assert mixing.emit_copies(mixing.assign_copies(df, "size", ["doc_id"])).count() == sum(r.copies for r in mixed)


def test_mix_of_blank_or_no_documents(spark):
    df = spark.createDataFrame([(1, "a", 0), (2, None, 0)], "doc_id long, source string, size long")
    assert all(r.target == 0 and r.source_size == 0 for r in mixing.assign_copies(df, "size", ["doc_id"]).collect())
    assert mixing.assign_copies(df.limit(0), "size", ["doc_id"]).count() == 0


def test_shards_have_near_equal_bytes_and_gapless_slots(spark):
    rng = random.Random(3)
    # A third of all rows are one text, and some rows are the same in all columns.
    rows = [(i // 2 if i % 10 == 0 else i, "hot" if i % 3 == 0 else f"t{i % 500}", rng.randint(1, 100)) for i in range(6000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, size long")
    found = shards.shard_rows(df, "size", F.col("text"), F.col("doc_id")).collect()
    assert collections.Counter((r.doc_id, r.text, r.size) for r in found) == collections.Counter(rows)
    held = collections.defaultdict(list)
    for r in found:
        held[r.shard].append(r)
    sizes = [sum(r.size for r in held[s]) for s in range(shards.SHARDS)]
    assert max(sizes) - min(sizes) <= 0.01 * sum(sizes)
    assert all(sorted(r.slot for r in own) == list(range(len(own))) for own in held.values())
    apart = collections.Counter(t for t, _ in {(r.text, r.shard) for r in found if r.text != "hot"})
    assert sum(n > 1 for n in apart.values()) <= shards.SHARDS


def test_few_or_no_rows_can_be_sharded(spark):
    df = spark.createDataFrame([(1, None, 1), (1, None, 1)], "doc_id long, text string, size long")
    assert shards.shard_rows(df, "size", F.col("text"), F.col("doc_id")).count() == 2
    assert shards.shard_rows(df.limit(0), "size", F.col("text"), F.col("doc_id")).count() == 0


def test_tokens_equal_the_library(docs, spark):
    library = SentencePieceProcessor(model_file=pieces.default_model())
    rng = random.Random(4)
    odd = ["".join(rng.choice("ab e ▁th\n\r\tin漢字é\U0001f600<s>/[].") for _ in range(rng.randint(0, 120))) for _ in range(300)]
    odd += ["<s> </s> [INST]", "<0x41>", "▁", " ", "  two  spaces  ", "ab" * 3000]
    more = spark.createDataFrame([(i, t) for i, t in enumerate(odd)], "doc_id long, text string")
    rows = pieces.encode_texts(docs.select("doc_id", "text").unionByName(more), pieces.default_model()).collect()
    assert len(rows) == docs.count() + len(odd)
    for r in rows:
        want = library.encode(r.text or "")
        assert (r.ids, r.decoded, r.agrees) == (want, library.decode(want), True)


def test_a_full_memory_of_units_changes_nothing(monkeypatch):
    with open(pieces.default_model(), "rb") as f:
        vocabulary = pieces.Vocabulary(f.read())
    monkeypatch.setattr(pieces, "REMEMBERED_UNITS", 3)
    for text in ("one two three four", "two five six", "one two"):
        assert vocabulary.encode([text])[0][0] == vocabulary.library.encode(text)


def test_units_that_the_library_encodes_differently_stay_noted(monkeypatch):
    with open(pieces.default_model(), "rb") as f:
        vocabulary = pieces.Vocabulary(f.read())
    monkeypatch.setattr(vocabulary, "merge", lambda unit: tuple(vocabulary.ids[c] for c in unit))
    want = vocabulary.library.encode("two")
    assert [vocabulary.encode(["two"]) for _ in range(2)] == [[(want, "two", False)]] * 2


def test_clashing_column_names(spark):
    rows = [(i, f"text {i % 5}", i + 1, "a") for i in range(40)]
    df = spark.createDataFrame(rows, "doc_id long, text string, size long, source string")
    odd = df.withColumns({c: F.lit("kept") for c in ("offset", "rate", "row", "seed", "shard", "target", "first", "probe")})
    sharded = shards.shard_rows(odd, "size", F.col("text"), F.col("doc_id"))
    assert sharded.columns == [c for c in odd.columns if c != "shard"] + ["shard", "slot"]
    assert sharded.where("offset = 'kept' and row = 'kept'").select("shard", "slot").distinct().count() == 40
    mixed = mixing.assign_copies(odd, "size", ["doc_id"])
    assert mixed.columns == [c for c in odd.columns if c != "target"] + ["source_size", "target", "copies"]
    assert mixed.where("rate = 'kept' and source_size = 820").count() == 40


def test_prose_in_other_letters_is_kept(spark):
    # Made up: a plain Russian paragraph, and a list of words in Latin letters.
    russian = ("Вчера вечером мы долго гуляли по старому городу и говорили о том как быстро меняется погода в наших краях "
               "а потом вернулись домой и пили горячий чай с вареньем")
    listed = " ".join(f"wort{chr(97 + i)}{chr(98 + i // 2)}" for i in range(24))
    found = quality.judge(spark.createDataFrame([(russian,), (listed,)], "text string")).collect()
    assert [r.broken_rules for r in found] == [[], ["stop_word_share"]]


def test_symbols_are_counted(spark):
    found = quality.judge(spark.createDataFrame([("a # b ** $ %& |<> # c",), (None,)], "text string")).collect()
    assert [r.n_symbols for r in found] == [10, 0]


def test_common_shingles_are_counted_in_all_texts(spark, monkeypatch):
    """Made-up texts: one line in all of them, one in every second and one in every tenth."""
    lines = {1: "a line that all share", 2: "a line that half share", 10: "a line that few share"}
    rows = [(" ".join(line for n, line in lines.items() if i % n == 0),) for i in range(200)]
    want = collections.Counter()
    for text, in rows:
        words = text.split()
        want.update({" ".join(words[i:i + 5]) for i in range(len(words) - 4)})
    monkeypatch.setattr(neardup, "COMMON_SHINGLES", 6)
    known, often = neardup._common_shingles(spark.createDataFrame(rows, "text string"))
    # Five shingles are in every second text at least; the next five are equally common, so they are too many.
    assert sorted(often) == sorted(n for n in want.values() if n >= 100) and len(set(known)) == len(often)
