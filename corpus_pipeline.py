"""The corpus pipeline: from raw documents to sharded training text.

Each stage works on what the one before it kept, which is written as Parquet in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketdeck.llm import decontamination, mixing, ngram_join, quality_classifier, sharding
from marketdeck.llm.storage import keep

SHARDS = 24


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality_classifier.reject_low_quality(docs, spark.read.parquet(f"{root}/labels.parquet"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return ngram_join.keep_one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontamination.drop_leaking(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their target shares."""
    return mixing.repeat_documents(docs)


def in_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with the shard that each belongs to."""
    return sharding.shard_documents(docs, SHARDS)


STAGES = [
    ("quality classifier", good_quality),
    ("near-duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("source mixing", mixed_sources),
    ("sharding", in_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages, applied to the documents table under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, root), name.replace(" ", "_"))
    return docs
