"""Raw trip records: read with the fixed raw schema and land month by month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.schemas import RAW_TRIP_COLUMNS, RAW_TRIP_SCHEMA


def scan_raw_trips(spark: SparkSession, path: str) -> DataFrame:
    """Read trip Parquet with the fixed 21-column raw schema.

    Names match without regard to case (Spark's default), every column is
    nullable, and a file written before the CBD fee existed simply yields a
    null ``cbd_congestion_fee``.
    """
    return spark.read.schema(RAW_TRIP_SCHEMA).parquet(path).select(*RAW_TRIP_COLUMNS)


def landed_months(raw: DataFrame) -> list[dt.date]:
    """The distinct load batches (``file_month``) in ascending order.

    Only one value per monthly file reaches the driver.
    """
    rows = raw.select("file_month").where(F.col("file_month").isNotNull()).distinct().collect()
    return sorted(r[0] for r in rows)


def month_batch(raw: DataFrame, month: dt.date) -> DataFrame:
    """The rows of one landed file; the filter reaches the Parquet scan."""
    return raw.where(F.col("file_month") == F.lit(month))


def append_month(batch: DataFrame, raw_table_path: str) -> None:
    """Append one monthly file to the stored raw table, partitioned by batch.

    Landing the same file twice adds its rows twice, as a repeated file
    delivery would; cleaning later keeps one copy per trip key.
    """
    (
        batch.select(*RAW_TRIP_COLUMNS)
        .write.mode("append")
        .partitionBy("file_month")
        .parquet(raw_table_path)
    )


def replace_month(batch: DataFrame, month: dt.date, raw_table_path: str) -> None:
    """Put ``batch`` in the place of all rows that the stored raw table has for the file of ``month``."""
    columns = [c for c in RAW_TRIP_COLUMNS if c != "file_month"]
    batch.select(*columns).write.mode("overwrite").parquet(f"{raw_table_path}/file_month={month.isoformat()}")


def land_monthly_file(spark: SparkSession, path: str, month: dt.date, raw_table_path: str) -> None:
    """Append a monthly file as it is delivered, without ``file_month``, as the batch of ``month``."""
    batch = scan_raw_trips(spark, path).withColumn("file_month", F.lit(month.replace(day=1)))
    append_month(batch, raw_table_path)


def read_raw_table(spark: SparkSession, raw_table_path: str) -> DataFrame:
    """Read the landed raw table back with its raw column order."""
    return spark.read.schema(RAW_TRIP_SCHEMA).parquet(raw_table_path).select(*RAW_TRIP_COLUMNS)


def land_monthly_files(spark: SparkSession, source: DataFrame, raw_table_path: str) -> DataFrame:
    """Land every monthly file of ``source`` in ascending month order."""
    for month in landed_months(source):
        append_month(month_batch(source, month), raw_table_path)
    return read_raw_table(spark, raw_table_path)
