"""Prepares documents as training text: quality rules, near-duplicates, benchmark leaks, mixing, sharding.

``run(spark, folder)`` applies the stages to the folder's documents. Each stage takes what its
predecessor kept; its result is written to the shared working folder and read back, so a failure
repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermograph.llm import contamination, mixing, quality, sharding, simhash
from thermograph.llm.queries import table
from thermograph.llm.tables import stored

SHARDS = 24


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the web policy's quality rules."""
    return quality.accepted(docs, "web-1")


def different_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose fingerprints lie within three bits."""
    return simhash.representatives(docs, shingle=3, distance=3)


def unseen_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that leak no item of the benchmark."""
    return contamination.without_leaks(docs, table(spark, folder, "benchmark"))


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in training order, as often as their source's target asks for."""
    return mixing.mixed(docs)


def sharded_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The shard and slot of every document of the mix."""
    return sharding.balanced_shards(docs, SHARDS)


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", different_documents),
    ("benchmark leaks", unseen_documents),
    ("mixing", mixed_documents),
    ("sharding", sharded_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The result of all stages over the folder's documents."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
