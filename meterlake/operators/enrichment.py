"""The enriched trip fact: durations, speeds, code labels and zone labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions import int_div, whole_seconds_between
from meterlake.operators.dimensions import unique_codes, unique_zones
from meterlake.schemas import FACT_COLUMNS

FLEX_FARE_PAYMENT = 0
FLEX_FARE_RATE_CODE = 99
NO_MATCH = "No match"
NO_ZONE_MATCH = "No zone match"


def normalize_rate_code(df: DataFrame) -> DataFrame:
    """Every flex-fare trip (payment type 0) gets rate code 99, even if it had one."""
    return df.withColumn(
        "rate_code_id",
        F.when(
            F.col("payment_type") == FLEX_FARE_PAYMENT, F.lit(FLEX_FARE_RATE_CODE).cast("smallint")
        ).otherwise(F.col("rate_code_id")),
    )


def average_speed() -> Column:
    """Miles per hour to two places, half away from zero on the exact ratio.

    ``distance * 3600 / whole seconds``; null when the distance is zero or
    null or no whole second passes.
    """
    s = whole_seconds_between(F.col("meter_on"), F.col("meter_off"))
    d = (F.col("trip_distance") * 100).cast("bigint")
    k = int_div(F.abs(d) * 7200 + F.abs(s), F.abs(s) * 2)
    negative = (d < 0) != (s < 0)
    hundredths = F.when(negative, -k).otherwise(k)
    return F.when((d == 0) | (s == 0) | d.isNull() | s.isNull(), F.lit(None).cast("double")).otherwise(
        hundredths.cast("double") / F.lit(100.0)
    )


def add_trip_measures(df: DataFrame) -> DataFrame:
    """``duration_time`` (an interval) and ``average_speed``."""
    return df.select(
        "*",
        (F.col("meter_off") - F.col("meter_on")).alias("duration_time"),
        average_speed().alias("average_speed"),
    )


def describe_codes(
    df: DataFrame,
    vendors: DataFrame,
    rate_codes: DataFrame,
    payment_types: DataFrame,
    store_flags: DataFrame,
) -> DataFrame:
    """Vendor, rate-code, payment-type and store-flag labels; ``No match`` when
    a code has no row or its label is null.  Spark broadcasts the lookups while
    their size allows it, so the trips are not shuffled for them."""
    lookups = [
        ("vendor_id", unique_codes(vendors, "id", "_vendor_key", "vendor_name")),
        ("rate_code_id", unique_codes(rate_codes, "id", "_rate_key", "rate_code_description")),
        ("payment_type", unique_codes(payment_types, "id", "_payment_key", "payment_type_description")),
        ("stored_flag", unique_codes(store_flags, "flag", "_flag_key", "stored_flag_description")),
    ]
    out = df
    labels = []
    for code, lookup in lookups:
        key, label = lookup.columns
        left = F.col(code) if code == "stored_flag" else F.col(code).cast("bigint")
        out = out.join(lookup, left == F.col(key), "left")
        labels.append(label)
    return out.select(*df.columns, *[F.coalesce(F.col(lb), F.lit(NO_MATCH)).alias(lb) for lb in labels])


def attach_zones(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickup and drop-off borough, zone, service zone and status;
    ``No zone match`` when the id has no zone or the label is null."""
    z = unique_zones(zones)
    out = df
    labels = []
    for side, id_col in (("pickup", "meter_on_zone_id"), ("dropoff", "meter_off_zone_id")):
        renamed = z.select(
            F.col("location_id").alias(f"_{side}_id"),
            *[F.col(c).alias(f"{side}_{c}") for c in ("borough", "zone", "service_zone", "zone_status")],
        )
        out = out.join(renamed, F.col(id_col) == F.col(f"_{side}_id"), "left")
        labels += [f"{side}_{c}" for c in ("borough", "zone", "service_zone", "zone_status")]
    return out.select(*df.columns, *[F.coalesce(F.col(lb), F.lit(NO_ZONE_MATCH)).alias(lb) for lb in labels])


def build_fact(
    flagged: DataFrame,
    zones: DataFrame,
    vendors: DataFrame,
    rate_codes: DataFrame,
    payment_types: DataFrame,
    store_flags: DataFrame,
) -> DataFrame:
    """Flagged trips as the 39-column fact, one row per ``trip_id``."""
    df = add_trip_measures(normalize_rate_code(flagged))
    df = describe_codes(df, vendors, rate_codes, payment_types, store_flags)
    df = attach_zones(df, zones)
    return df.select(*FACT_COLUMNS)
