"""The corpus operators applied to the tables in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm import (
    collocations,
    decontaminate,
    language,
    lines,
    mixing,
    near_duplicates,
    personal_data,
    quality,
    repeats,
    secret_scan,
    sharding,
    topk,
)
from meterlake.llm.stored import documents


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels."""
    return quality.quality_report(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))


def identify_document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document."""
    return language.language_report(documents(spark, data_dir))


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents' words that lie inside passages of benchmark items."""
    return decontaminate.contamination_report(
        documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet")
    )


def find_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best partners of every fiftieth vector."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return topk.nearest_vectors(vectors, F.col("vec_id") % 50 == 0, k=5)


def list_document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard of every document, and its place there."""
    return sharding.shard_listing(documents(spark, data_dir))


def mix_document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in a mix of all sources."""
    mixed = mixing.mixed_order(documents(spark, data_dir).select("doc_id", "text", "source"))
    return mixed.select("doc_id", "source", "position", "block", "release", "deadline", "balanced")


def scan_document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document."""
    return secret_scan.secret_report(documents(spark, data_dir))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.personal_data_report(documents(spark, data_dir))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return repeats.without_repeats(documents(spark, data_dir))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word runs."""
    return near_duplicates.near_duplicate_groups(documents(spark, data_dir), words=3, percent=90)


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's lines, and those that an earlier document has."""
    return lines.line_report(documents(spark, data_dir))


def mine_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language that stand out most."""
    return collocations.collocations(documents(spark, data_dir))
