"""Quality flags: suspicious trips and charge-and-reversal pairs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.schemas import FLAGGED_NAMES, REVERSAL_KEYS

# A fare of zero is not suspicious for this payment type (no charge).
NO_CHARGE_PAYMENT = 3


def suspicious() -> Column:
    """Zero passengers; or a missing or non-positive distance; or a zero or
    missing fare on a trip whose payment type is known and is not "no charge".

    Null passengers are fine.  Never null.
    """
    zero_passengers = F.coalesce(F.col("passenger_count") == 0, F.lit(False))
    bad_distance = F.col("trip_distance").isNull() | F.coalesce(
        F.col("trip_distance") <= 0, F.lit(False)
    )
    no_fare = F.col("fare_amount").isNull() | F.coalesce(F.col("fare_amount") == 0, F.lit(False))
    charged = F.col("payment_type").isNotNull() & (F.col("payment_type") != NO_CHARGE_PAYMENT)
    return zero_passengers | bad_distance | (no_fare & charged)


def flag_suspicious(df: DataFrame) -> DataFrame:
    return df.withColumn("is_suspicious", suspicious())


def reversal_groups(cleaned: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per vendor, times and zones: the count and sum of non-null fares, and the
    sum of totals.  A grouped aggregate with map-side partial aggregation, so a
    busy key is combined before it is shuffled."""
    keys = keys or REVERSAL_KEYS
    return cleaned.groupBy(*keys).agg(
        F.count("fare_amount").alias("fares"),
        F.sum("fare_amount").alias("fare_sum"),
        F.sum("total_amount").alias("total_sum"),
    )


def is_reversal_group() -> Column:
    """Exactly two non-null fares that cancel out."""
    return (F.col("fares") == 2) & (F.col("fare_sum") == 0)


def reversal_pairs(cleaned: DataFrame) -> DataFrame:
    """Each charge-and-reversal group, nulls grouped as values."""
    return (
        reversal_groups(cleaned)
        .where(is_reversal_group())
        .select(
            *REVERSAL_KEYS,
            F.col("fare_sum").cast("decimal(38,2)").alias("fare_sum"),
            F.col("total_sum").cast("decimal(38,2)").alias("total_sum"),
        )
    )


def may_be_reversed() -> Column:
    """Flagged trips that a reversal group can hold: returned ones, and those without
    a flag of their own because one of the keys is null."""
    return reduce(Column.__or__, [F.col(k).isNull() for k in REVERSAL_KEYS], F.col("is_returned"))


def flag_returned(cleaned: DataFrame) -> DataFrame:
    """Mark every row of a reversal group as returned.

    Rows meet in one shuffle by their five keys, of which the pickup time keeps
    every group small.  A group with a null key stays unflagged.
    """
    group = Window.partitionBy(*REVERSAL_KEYS)
    fares, fare_sum = F.count("fare_amount").over(group), F.sum("fare_amount").over(group)
    known = reduce(Column.__and__, [F.col(k).isNotNull() for k in REVERSAL_KEYS])
    return cleaned.withColumn("is_returned", F.coalesce(known & (fares == 2) & (fare_sum == 0), F.lit(False)))


def flag_trips(cleaned: DataFrame) -> DataFrame:
    """Cleaned trips with ``is_suspicious`` and ``is_returned``, both never null."""
    return flag_returned(flag_suspicious(cleaned)).select(*FLAGGED_NAMES)

