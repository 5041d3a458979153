"""From a folder of raw documents to a training corpus, stage by stage.

Low-quality documents go, one of each group of near duplicates stays, benchmark
passages are cut out, sources are interleaved by their target weights, and the
documents are dealt into shards that keep the mixed order.  Each stage takes the documents that the one
before it kept, reread from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlake.llm.decontaminate import without_benchmark
from meterlake.llm.mixing import mixed_documents
from meterlake.llm.near_duplicates import one_of_each_group
from meterlake.llm.quality import keep_quality, train_quality
from meterlake.llm.sharding import with_shard
from meterlake.llm.stored import documents, stored


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return keep_quality(docs, train_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return one_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out, and drop documents that are mostly such passages."""
    return without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give the documents positions at which every stretch holds the sources by their weights."""
    return mixed_documents(docs)


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document its shard, and sort each shard by the mixed positions."""
    return with_shard(docs, order="position")


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after another, over the documents in ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
