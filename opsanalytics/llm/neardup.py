"""Finding near-duplicate documents with ProbMinHash.

A document is the set of its five-word shingles.  Each shingle sends arrivals of a Poisson
process to random components of a signature; the earliest arrival of each component wins, and
a document stops as soon as later arrivals can't win any more.  All shingles have the same
rate, however often they occur, so two signatures agree in a component with the Jaccard
similarity of the sets, by which links are judged too.

Documents that agree in a whole band of components meet in a bucket.  There each is compared
with the bucket's first document and with its neighbours, and a link holds if the exact
similarity of the texts reaches the threshold.  That joins most buckets into one class.  The
documents of all other buckets are joined on their rarest shingles: two sets that are similar
enough must share one of those, so no pair is left out, and few others are compared.
Linked documents form a class.  Equal texts are handled as one, however many there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from opsanalytics.llm.filters import split_by_keys
from opsanalytics.llm.hashing import Spans, mix, text_slices
from opsanalytics.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_SIZE = 30, 5   # misses a pair of similarity 0.8 about once in 150,000
VERIFIED_ROWS = 500        # pairs whose texts are compared at once
CHAIN_ROWS = 1024          # neighbours are found within parts of a bucket of about this size
STORED_ROWS = 200_000      # pairs of nodes in a partition
COMMON_SHINGLES = 500_000  # the commonest shingles, at most so many, are told apart by how common they are

_SPACES = np.zeros(256, bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(row, hash)`` of every shingle in a slice of texts; a shorter text is one shingle of all its words."""
    gap = np.ones(len(data) + 2, bool)
    gap[1:-1] = _SPACES[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    inside = ~gap
    starts = np.flatnonzero(inside[1:-1] & (gap[:-2] | cut[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (gap[2:] | cut[1:])) + 1
    words = Spans(data).hash(starts, ends)
    row = np.searchsorted(offsets, starts, "right") - 1
    count = np.bincount(row, minlength=len(offsets) - 1)
    first = np.cumsum(count) - count
    size = np.minimum(count[row], SHINGLE_WORDS)
    place = np.arange(len(words)) - first[row]
    head = place + size <= count[row]
    head &= (count[row] >= SHINGLE_WORDS) | (place == 0)
    at, total = np.flatnonzero(head), np.zeros(int(head.sum()), np.uint64)
    for i in range(SHINGLE_WORDS):
        more = i < size[at]
        total[more] = mix(total[more] + words[at[more] + i], i + 1)
    return row[at], total


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(row, hash)`` of every different shingle of each text, in order."""
    row, hashes = shingles(data, offsets)
    order = np.lexsort((hashes, row))
    row, hashes = row[order], hashes[order]
    keep = np.r_[True, (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])][:len(row)]
    return row[keep], hashes[keep]


def signatures(row: np.ndarray, hashes: np.ndarray, rows: int) -> np.ndarray:
    """ProbMinHash signatures, ``rows`` by ``BANDS * BAND_SIZE``, of sets of shingles."""
    parts = BANDS * BAND_SIZE
    # The arrival time's bits lead, so the smallest number is the earliest arrival and names its shingle.
    best = np.full(rows * parts, np.iinfo(np.uint64).max, np.uint64)
    time, label, turn = np.zeros(len(row)), hashes & np.uint64(0xFFFFFFFF), 0
    while len(row):
        draw = mix(hashes, 2 * turn + 100)
        time = time - np.log(((draw >> np.uint64(11)).astype(float) + 0.5) / (1 << 53))
        part = (mix(draw, 7) % np.uint64(parts)).astype(np.int64)
        packed = (time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | label
        np.minimum.at(best, row * parts + part, packed)
        latest = (best.reshape(rows, parts).max(1) >> np.uint64(32)).astype(np.uint32)
        going = packed >> np.uint64(32) <= latest[row]
        row, hashes, time, label = row[going], hashes[going], time[going], label[going]
        turn += 1
    return (best & np.uint64(0xFFFFFFFF)).reshape(rows, parts)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(node, size, buckets)`` of every text with a word; the same text in a batch is signed once.

    ``size`` is the number of the text's different shingles.
    """
    for batch in batches:
        nodes = batch["node"].to_numpy()
        fresh = np.sort(np.unique(nodes, return_index=True)[1])
        nodes, texts = nodes[fresh], batch["text"].take(pa.array(fresh))
        for first, data, offsets in text_slices(texts):
            row, hashes = shingle_sets(data, offsets)
            used, row, size = np.unique(row, return_inverse=True, return_counts=True)
            bands = signatures(row, hashes, len(used)).reshape(len(used), BANDS, BAND_SIZE)
            bucket = np.zeros((len(used), BANDS), np.uint64)
            for i in range(BAND_SIZE):
                bucket = mix(bucket + bands[:, :, i], i + 1)
            bucket = mix(bucket + np.arange(BANDS, dtype=np.uint64), 50).view(np.int64)
            offsets = pa.array(np.arange(0, bucket.size + 1, BANDS, dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes[first + used]), pa.array(size), pa.ListArray.from_arrays(offsets, pa.array(bucket.ravel()))],
                names=["node", "size", "buckets"])


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose sets of shingles have a Jaccard similarity of ``SIMILARITY`` or more."""
    for batch in (b.slice(i, VERIFIED_ROWS) for b in batches for i in range(0, len(b), VERIFIED_ROWS)):
        sets = []
        for name in ("text_a", "text_b"):
            found = []
            for first, data, offsets in text_slices(batch[name]):
                row, hashes = shingle_sets(data, offsets)
                found.append((first + row, hashes))
            sets.append([np.concatenate(x) for x in zip(*found)] if found else (np.empty(0, int), np.empty(0, np.uint64)))
        (row_a, a), (row_b, b) = sets
        row, both = np.r_[row_a, row_b], np.r_[a, b]
        order = np.lexsort((both, row))
        row, both = row[order], both[order]
        shared = np.bincount(row[1:][(row[1:] == row[:-1]) & (both[1:] == both[:-1])], minlength=len(batch))
        union = np.bincount(row, minlength=len(batch)) - shared
        alike = shared >= SIMILARITY * np.maximum(union, 1)
        yield pa.RecordBatch.from_arrays([c.filter(pa.array(alike)) for c in (batch["a"], batch["b"])], names=["a", "b"])


def _list_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every different shingle of each text."""
    for batch in batches:
        for _, data, offsets in text_slices(batch["text"]):
            yield pa.RecordBatch.from_arrays([pa.array(shingle_sets(data, offsets)[1].view(np.int64))], names=["shingle"])


def _least_shared(size):
    """How many shingles two sets share at least if they are similar enough and hold ``size`` together."""
    return SIMILARITY / (1 + SIMILARITY) * size - 1e-6


def _common_shingles(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The commonest shingles, in order, and how many of all ``texts`` hold each.

    All shingles that are in as many texts as the rarest of these are among them.
    """
    counts = texts.select("text").mapInArrow(_list_shingles, "shingle long").groupBy("shingle").count().where("count > 1").checkpoint()
    least = None
    total = 0
    for often, shingles_ in counts.groupBy("count").agg(F.count(F.lit(1))).orderBy(F.desc("count")).toLocalIterator():
        total += shingles_
        if total > COMMON_SHINGLES:
            break
        least = often
    found = counts.where(F.col("count") >= least if least else F.lit(False)).toArrow()
    known, often = found["shingle"].to_numpy().view(np.uint64), found["count"].to_numpy()
    order = np.argsort(known)
    return known[order], often[order]


def _rarest_shingles(texts: DataFrame) -> DataFrame:
    """The shingles of each text (``node``, ``class``, ``text``) of which a similar text must share one.

    ``place`` counts a text's shingles from the rarest on, and ``size`` is their number.  A text
    that is similar to a larger one shares a shingle that is ``early`` in it.  That holds for any
    order that is the same for all texts; shingles that are not among the common ones go by their hash.
    """
    known, often = _common_shingles(texts)
    common = texts.sparkSession.sparkContext.broadcast((np.append(known, np.uint64(0)), np.append(often, 0)))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, often = common.value
        for batch in batches:
            nodes, classes = batch["node"].to_numpy(), batch["class"].to_numpy()
            for first, data, offsets in text_slices(batch["text"]):
                row, hashes = shingle_sets(data, offsets)
                at = np.searchsorted(known[:-1], hashes)
                order = np.lexsort((hashes, np.where(known[at] == hashes, often[at], 0), row))
                row, hashes = row[order], hashes[order]
                sizes = np.bincount(row, minlength=len(offsets) - 1)
                place, size = np.arange(len(row)) - (np.cumsum(sizes) - sizes)[row], sizes[row]
                keep = place <= size - np.ceil(SIMILARITY * size - 1e-6)
                row, hashes, place, size = row[keep], hashes[keep], place[keep], size[keep]
                early = place <= size - np.ceil(_least_shared(2 * size))
                columns = [hashes.view(np.int64), nodes[first + row], classes[first + row], size, place, early]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["shingle", "node", "class", "size", "place", "early"])

    return texts.select("node", "class", "text").mapInArrow(pick, "shingle long, node long, class long, size long, place long, early boolean")


def _pairs_across_classes(texts: DataFrame) -> DataFrame:
    """All pairs (``a``, ``b``) of texts in different classes that can be similar enough."""
    rare = _rarest_shingles(texts).checkpoint()
    # Within the class that holds most of a shingle's texts, none are paired, however many there are.
    shared = (rare.groupBy("shingle", "class").agg(F.count(F.lit(1)).alias("n"), F.max("early").alias("early"))
              .groupBy("shingle").agg(F.max(F.struct("n", "class"))["class"].alias("main"), F.max("early").alias("any"), F.count(F.lit(1)).alias("classes"))
              .where("classes > 1 and any").select("shingle", "main"))
    rare = rare.join(shared, "shingle").withColumn("in_main", F.expr("class = main")).drop("main")
    # A similar text is at most a step longer, so a common shingle is compared in parts of near lengths.
    rare = rare.withColumn("step", F.floor(F.log("size") / -math.log(SIMILARITY)))
    small = (rare.where("early").withColumn("in_main", F.explode(F.expr("if(in_main, array(false), array(false, true))")))
             .withColumn("step", F.explode(F.array("step", F.col("step") + 1))))
    least = F.ceil(_least_shared(F.col("x.size") + F.col("y.size")))
    return (small.alias("x").join(rare.alias("y"), ["shingle", "in_main", "step"])
            .where("x.class != y.class and (x.size < y.size or x.size = y.size and x.node < y.node)")
            .where((F.col("x.size") - F.col("x.place") >= least) & (F.col("y.size") - F.col("y.place") >= least))
            .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct())


def _compact(rows: DataFrame, count: int) -> DataFrame:
    """``rows``, of which there are ``count``, in partitions of a useful size.

    Small results would otherwise stay spread over all shuffle partitions, and each later
    shuffle would write a file for every one of them.
    """
    return rows.coalesce(count // STORED_ROWS + 1)


def _stored(rows: DataFrame) -> DataFrame:
    """``rows`` of a few numbers, computed once.

    Those that fit one partition are sent whole to the tasks that join them, so that neither
    side of such a join is shuffled.
    """
    stored = rows.checkpoint()
    count = stored.count()
    return F.broadcast(_compact(stored, count)) if count < STORED_ROWS else _compact(stored, count)


def connected_classes(links: DataFrame) -> DataFrame:
    """``(node, class)``: the smallest node that each node of ``links`` (``a``, ``b``) can reach.

    Alternately hangs larger and smaller neighbours on each node's smallest one until nothing
    moves.  The number of rounds grows with the logarithm of the longest chain.  Links that fit
    one partition stay in it, so that a round over them is one task without a shuffle.
    """
    def pull(edges: DataFrame) -> DataFrame:
        """Edges (node, other) with the smallest of each node and its others."""
        return edges.join(edges.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("low")), "node")

    def turned(*pairs: tuple[str, str]) -> F.Column:
        return F.inline(F.array(*[F.struct(F.col(a).alias("node"), F.col(b).alias("other")) for a, b in pairs]))

    state = None
    edges = links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct()
    while True:
        edges = edges.checkpoint()
        seen = tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first())
        edges = _compact(edges, seen[0])
        if seen == state:
            return edges.select("node", F.col("other").alias("class"))
        state = seen
        hung = pull(edges.select(turned(("node", "other"), ("other", "node")))).where("other > node").select(turned(("other", "low"))).distinct()
        edges = pull(hung).select(turned(("other", "low"), ("node", "low"))).where("node != other").distinct()


def _classes(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``(node, class, first)`` for every text that has near-duplicates or copies; ``first`` is the class's smallest key."""
    ensure_checkpoint_dir(docs.sparkSession)
    clean = F.coalesce(F.col(text), F.lit(""))
    keyed = docs.select(F.col(key).alias("key"), clean.alias("text"), F.xxhash64(clean).alias("node"))
    nodes = keyed.groupBy("node").agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("copies")).checkpoint()

    signed = keyed.select("node", "text").mapInArrow(_sign, "node long, size long, buckets array<long>").checkpoint()
    members = signed.select("node", "size", F.explode("buckets").alias("bucket"))
    low = F.min(F.struct("node", "size")).alias("low")
    buckets = _stored(members.groupBy("bucket").agg(low, F.max("node").alias("high"), F.count(F.lit(1)).alias("n"))
                      .where("low.node != high").select("bucket", "low", "n"))
    met = _stored(members.join(buckets, "bucket").distinct())
    part = F.pmod(F.xxhash64("node"), F.ceil(F.col("n") / CHAIN_ROWS))
    beside = F.lag(F.struct("node", "size")).over(Window.partitionBy("bucket", part).orderBy("node"))
    # Sets whose sizes are too far apart can't be similar enough, whatever they hold.
    near = F.least("size", "other.size") >= SIMILARITY * F.greatest("size", "other.size") - 1e-6
    pairs = _stored(met.select("node", "size", "low", beside.alias("beside"))
                    .select("node", "size", F.explode(F.array("low", "beside")).alias("other")).where((F.col("node") != F.col("other.node")) & near)
                    .select(F.col("other.node").alias("a"), F.col("node").alias("b")).distinct())

    def texts_of(wanted: DataFrame) -> DataFrame:
        """``(node, text)`` of the wanted nodes and a few others; only the first document of each text brings it."""
        wanted = wanted.join(nodes, "node")
        brought, _ = split_by_keys(keyed, F.xxhash64("node", "key"), wanted, F.xxhash64("node", "first"))
        return brought.select("node", "text").dropDuplicates(["node"]).checkpoint()

    def links_among(pairs: DataFrame, texts: DataFrame) -> DataFrame:
        side = lambda x: texts.select(F.col("node").alias(x), F.col("text").alias(f"text_{x}"))
        both = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b")
        return _stored(both.mapInArrow(_verify, "a long, b long").distinct())

    links = links_among(pairs, texts_of(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()))
    classes = connected_classes(links)

    # In a bucket of several classes, texts that were not compared may still be similar.
    placed = met.where("n > 2").join(classes, "node", "left").withColumn("class", F.coalesce("class", "node"))
    split = placed.groupBy("bucket").agg(F.min("class").alias("least"), F.max("class").alias("most")).where("least != most")
    apart = _stored(placed.join(split, "bucket", "left_semi").select("node", "class").distinct())
    if not apart.isEmpty():
        texts = texts_of(apart.select("node"))
        across = _pairs_across_classes(texts.join(apart, "node"))
        more = links_among(_stored(across.join(pairs, ["a", "b"], "left_anti")), texts)
        if not more.isEmpty():
            classes = connected_classes(links.unionByName(more))

    grouped = nodes.join(classes, "node", "left").withColumn("class", F.coalesce("class", "node"))
    firsts = grouped.groupBy("class").agg(F.min("first").alias("first"), F.sum("copies").alias("size")).where("size > 1")
    return grouped.select("node", "class").join(firsts.select("class", "first"), "class").checkpoint()


def _classify(docs: DataFrame, key: str, text: str) -> tuple[DataFrame, DataFrame]:
    """Rows that may have near-duplicates, with ``__class`` and ``__first``, its smallest key, and rows that have none.

    Only the former are shuffled.
    """
    classes = _classes(docs, key, text).select(F.col("node").alias("__node"), F.col("class").alias("__class"), F.col("first").alias("__first"))
    node = F.xxhash64(F.coalesce(F.col(text), F.lit("")))
    grouped, alone = split_by_keys(docs, node, classes, F.col("__node"))
    grouped = grouped.withColumn("__own", node).join(classes, F.col("__own") == F.col("__node"), "left")
    first = F.when(F.col("__node").isNull(), F.col(key)).otherwise(F.col("__first"))
    return grouped.withColumns({"__first": first, "__class": F.coalesce("__class", "__own")}).drop("__node", "__own"), alone


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``class_id``, the smallest ``key`` among a document's near-duplicates and itself.

    Texts are near-duplicates if their sets of five-word shingles have a Jaccard similarity of
    0.8 or more, directly or through others.  Texts without a word, NULL among them, are alike
    only if they are equal; NULL counts as empty.  Rows without a key get a class only from others.
    An empty table stays empty.
    """
    kept = [c for c in docs.columns if c != "class_id"]
    grouped, alone = _classify(docs.select(*kept), key, text)
    return grouped.select(*kept, F.col("__first").alias("class_id")).unionByName(alone.select(*kept, F.col(key).alias("class_id")))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of ``docs`` for each class of near-duplicates: that with the smallest ``key``."""
    grouped, alone = _classify(docs, key, text)
    # Rows that share a key can still be several.
    left = grouped.where(F.col(key).eqNullSafe(F.col("__first"))).dropDuplicates(["__class"])
    return left.select(*docs.columns).unionByName(alone)


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the smallest id of its class of near-duplicates."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return near_duplicates(docs).select("doc_id", "class_id")
