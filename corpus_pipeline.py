"""The corpus pipeline: from raw documents to shards ready for training.

Each stage takes (spark, docs, folder) and returns a DataFrame. ``run`` writes
every stage as Parquet to shared storage and reads it again for the next one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesleuth.llm import decontamination, jaccard_join, language, mixing, sharding
from tablesleuth.llm.storage import BATCH, stored

SHARDS = 8


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be told; the languages are learned from the documents themselves.

    As the first stage, it also sets how many texts the session sends to Python at once.
    """
    for name, value in BATCH.items():
        spark.conf.set(name, value)
    return language.keep_known_languages(docs, language.learn_languages(docs))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return jaccard_join.one_per_group(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the ``benchmark`` table in ``folder``."""
    return decontamination.remove_benchmark(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


#: Where in training a document is due, from 0 to 1.
DUE = "due_in_training"


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources uses them, in training order, with the time DUE."""
    # the mix adds columns of its own, so those of the documents stay together meanwhile
    sizes = docs.select(F.struct(*docs.columns).alias("document"), "doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    return mixing.training_copies(mixing.plan_mix(sizes)).select("document.*", F.col("position").alias(DUE))


def sharded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their ``shard`` and their ``slot`` in it; slots follow the time DUE."""
    return sharding.assign_shards(docs, "doc_id", [1.0] * SHARDS, position=DUE).drop(DUE)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("known_languages", known_languages),
    ("distinct_documents", distinct_documents),
    ("without_benchmarks", without_benchmarks),
    ("mixed_sources", mixed_sources),
    ("sharded", sharded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
