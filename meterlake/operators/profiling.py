"""Profiles of the landed raw files and the cleaning step."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.schemas import RAW_TRIP_COLUMNS


def file_batch_profile(raw: DataFrame) -> DataFrame:
    """Per landed file: rows, exact repeats, rows dated outside its month and
    its pickup range.

    Repeats are rows equal in every column.  Rows are first grouped by file, pickup
    and two hashes of all columns, which fold repeats before the shuffle and keep it
    narrow, and the groups are then added up per file.
    """
    pickup = F.col("tpep_pickup_datetime")
    month_start = F.col("file_month").cast("timestamp_ntz")
    next_month = F.add_months(F.col("file_month"), 1).cast("timestamp_ntz")
    # A hash skips nulls; the flags tell which columns they stood in.
    missing = [F.col(c).isNull() for c in RAW_TRIP_COLUMNS]
    prints = [F.xxhash64(F.lit(seed), *RAW_TRIP_COLUMNS, *missing).alias(f"_print{seed}") for seed in (1, 2)]
    copies = raw.groupBy("file_month", "tpep_pickup_datetime", *prints).agg(F.count(F.lit(1)).alias("_copies"))
    return copies.groupBy("file_month").agg(
        F.sum("_copies").cast("bigint").alias("rows"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        F.sum(F.when(pickup < month_start, F.col("_copies")).otherwise(0)).cast("bigint").alias("before_month"),
        F.sum(F.when(pickup >= next_month, F.col("_copies")).otherwise(0)).cast("bigint").alias("after_month"),
        F.min(pickup).alias("min_pickup"),
        F.max(pickup).alias("max_pickup"),
    )


def approx_distinct_trips_by_zone_day(staged: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct trip keys per pickup date and pickup zone.

    Uses the DataSketches HLL aggregate: a group keeps a list of hashed
    coupons while it is small (practically exact) and becomes a fixed-size
    sketch (relative standard error about 0.8% at ``lg_config_k`` 14) when it
    grows, so only small sketches are shuffled however busy a zone is.
    """
    return (
        staged.where(F.col("meter_on").isNotNull())
        .groupBy(F.to_date("meter_on").alias("date"), "meter_on_zone_id")
        .agg(F.hll_sketch_agg("trip_id", lg_config_k).alias("_sketch"))
        .select("date", "meter_on_zone_id", F.hll_sketch_estimate("_sketch").cast("double").alias("approx_trips"))
    )


def approx_fare_quantiles_by_month(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimated 50th, 90th and 99th percentile fare per month (Greenwald-Khanna sketch)."""
    q = F.percentile_approx(F.col("fare_amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        fact.where(F.col("fare_amount").isNotNull())
        .withColumn("report_year_month", F.trunc(F.to_date("meter_on"), "month").cast("timestamp_ntz"))
        .groupBy("report_year_month")
        .agg(q.alias("_q"))
        .select(
            "report_year_month",
            F.col("_q")[0].alias("fare_p50"),
            F.col("_q")[1].alias("fare_p90"),
            F.col("_q")[2].alias("fare_p99"),
        )
    )


def approx_top_pickup_zones(raw: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Pickup zones carrying at least ``min_share`` of raw records, with shares.

    Counting per zone is a grouped aggregate whose partial aggregation leaves
    one row per zone and partition, so the shares come out exact at the cost
    of an estimate; the share uses the total over those few rows.
    """
    counts = raw.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("_n"))
    total = F.sum("_n").over(Window.partitionBy())
    return (
        counts.withColumn("approx_share", F.col("_n") / total)
        .where(F.col("PULocationID").isNotNull() & (F.col("approx_share") >= min_share))
        .select("PULocationID", "approx_share")
    )
