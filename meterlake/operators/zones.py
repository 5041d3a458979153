"""The zone lookup: typed, with the unknown and outside zones marked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Placeholder zone ids of the lookup and the labels they are given.
UNKNOWN_ZONE_ID = 264
OUTSIDE_ZONE_ID = 265
UNKNOWN_LABEL = "Unknown"
OUTSIDE_LABEL = "Outside of service area"
STATUS_UNKNOWN = "Zone unknown"
STATUS_OUTSIDE = "Zone outside service area"
STATUS_INSIDE = "Zone inside service area"
ZONE_STATUSES = [STATUS_UNKNOWN, STATUS_OUTSIDE, STATUS_INSIDE]


def stage_zones(raw_zones: DataFrame) -> DataFrame:
    """Rename ``locationid`` to ``location_id`` as ``smallint``; labels stay text."""
    return raw_zones.select(
        F.col("locationid").cast("smallint").alias("location_id"),
        F.col("borough").cast("string").alias("borough"),
        F.col("zone").cast("string").alias("zone"),
        F.col("service_zone").cast("string").alias("service_zone"),
    )


def enrich_zones(staged: DataFrame) -> DataFrame:
    """Relabel the unknown (264) and outside (265) zones and add ``zone_status``.

    Every other row keeps its labels exactly as given, nulls included.
    """
    lid = F.col("location_id")

    def label(c: str):
        return (
            F.when(lid == UNKNOWN_ZONE_ID, F.lit(UNKNOWN_LABEL))
            .when(lid == OUTSIDE_ZONE_ID, F.lit(OUTSIDE_LABEL))
            .otherwise(F.col(c))
            .alias(c)
        )

    status = (
        F.when(lid == UNKNOWN_ZONE_ID, F.lit(STATUS_UNKNOWN))
        .when(lid == OUTSIDE_ZONE_ID, F.lit(STATUS_OUTSIDE))
        .otherwise(F.lit(STATUS_INSIDE))
        .alias("zone_status")
    )
    return staged.select("location_id", label("borough"), label("zone"), label("service_zone"), status)


def load_zone_lookup(raw_zones: DataFrame) -> DataFrame:
    """Staged and enriched zones, one row per lookup row."""
    return enrich_zones(stage_zones(raw_zones))
