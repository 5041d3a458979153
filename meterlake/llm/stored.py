"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from meterlake.sources.storage import new_workspace


#: Rows of an Arrow batch: whole texts are long, and each executor holds some batches outside its heap.
BATCH_ROWS = 1_000

_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs started meanwhile hand texts to Python in batches of at most ``BATCH_ROWS``."""
    before = spark.conf.get(_BATCH_SETTING)
    if 0 < int(before) <= BATCH_ROWS:
        yield
        return
    spark.conf.set(_BATCH_SETTING, BATCH_ROWS)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_SETTING, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back.

    Later steps then recompute from these files when an executor is lost, and a
    table that several steps use is computed once.
    """
    path = new_workspace(df.sparkSession, name)
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table of documents in ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")
