"""Preparing a corpus for training: from raw documents to token ids.

Each stage takes the documents that the one before kept.  ``run`` writes every stage's result
as Parquet in a fresh folder of the warehouse, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from opsanalytics.llm import mixing, neardup, pieces, quality, repeats
from opsanalytics.session import run_folder

PASSAGE_BYTES = 200  # less than fifty words


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return neardup.drop_near_duplicates(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that occur elsewhere too."""
    return repeats.remove_repeats(docs, length=PASSAGE_BYTES).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    sized = docs.select(F.struct("*").alias("row"), "source", mixing.word_count().alias("size"),
                        F.xxhash64("doc_id", "text").alias("draw"))
    return mixing.emit_copies(mixing.assign_copies(sized, "size", ["draw"])).select("row.*")


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    encoded = pieces.encode_texts(docs, pieces.default_model())
    return encoded.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"), "agrees")


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("source mix", mix_sources),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), run_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{i}")
        docs = spark.read.parquet(f"{out}/{i}")
    return docs
