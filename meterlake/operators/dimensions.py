"""Lookup joins against the small code tables and the zone lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unique_codes(table: DataFrame, key: str, alias_key: str, alias_label: str) -> DataFrame:
    """One description per key, so a repeated key cannot multiply trips.

    The key stays unique after this even if a code table breaks its promise;
    the lowest description wins, deterministically.
    """
    return table.groupBy(F.col(key).alias(alias_key)).agg(F.min("description").alias(alias_label))


def unique_zones(zones: DataFrame) -> DataFrame:
    """One enriched zone row per ``location_id`` (the lowest labels win)."""
    best = F.min(F.struct("borough", "zone", "service_zone", "zone_status")).alias("z")
    return zones.where(F.col("location_id").isNotNull()).groupBy("location_id").agg(best).select(
        "location_id", "z.borough", "z.zone", "z.service_zone", "z.zone_status"
    )
