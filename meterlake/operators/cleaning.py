"""Cleaning: drop impossible trips, then keep one copy per trip key.

The speed test is exact.  With the staged distance ``D`` in hundredths of a
mile and ``s`` whole seconds, ``(D / 100) / (s / 3600) < max_mph`` is the
integer comparison ``36 * D < max_mph * s`` (for ``s > 0``), so no floating
point rounding can move a trip across the limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions import whole_seconds_between
from meterlake.schemas import RECONCILED_NAMES

MAX_MILES = 500
MAX_MPH = 100


def _hundredths(distance: Column) -> Column:
    return (distance * 100).cast("bigint")


def times_ok(df: DataFrame | None = None) -> Column:
    """Drop-off strictly after pickup; a null fails."""
    return F.coalesce(F.col("meter_on") < F.col("meter_off"), F.lit(False))


def distance_ok(max_miles: float = MAX_MILES) -> Column:
    """``0 < trip_distance < max_miles`` on the staged (rounded) distance; a null fails."""
    d = F.col("trip_distance")
    return F.coalesce((d > 0) & (d < F.lit(max_miles)), F.lit(False))


def speed_ok(max_mph: int = MAX_MPH) -> Column:
    """Average speed below ``max_mph``; false when it cannot be computed."""
    s = whole_seconds_between(F.col("meter_on"), F.col("meter_off"))
    d = _hundredths(F.col("trip_distance"))
    return F.coalesce((s > 0) & (d * 36 < s * max_mph), F.lit(False))


def valid_trip(max_miles: float = MAX_MILES, max_mph: int = MAX_MPH) -> Column:
    """True for a trip that passes every outlier rule."""
    return times_ok() & distance_ok(max_miles) & speed_ok(max_mph)


def filter_outliers(df: DataFrame, max_miles: float = MAX_MILES, max_mph: int = MAX_MPH) -> DataFrame:
    """Keep trips with ``meter_on < meter_off``, ``0 < distance < 500`` and speed ``< 100`` mph."""
    return df.where(valid_trip(max_miles, max_mph))


def rejection_reason(max_miles: float = MAX_MILES, max_mph: int = MAX_MPH) -> Column:
    """The first outlier rule a row breaks, or null for a valid row."""
    return (
        F.when(~times_ok(), F.lit("bad_times"))
        .when(~distance_ok(max_miles), F.lit("bad_distance"))
        .when(~speed_ok(max_mph), F.lit("too_fast"))
    )


def rejected_trip_rows(
    reconciled: DataFrame, max_miles: float = MAX_MILES, max_mph: int = MAX_MPH
) -> DataFrame:
    """Raw rows the outlier filter drops, with the first rule each one breaks."""
    return (
        reconciled.withColumn("reason", rejection_reason(max_miles, max_mph))
        .where(F.col("reason").isNotNull())
        .select("trip_id", "meter_on", "meter_off", "trip_distance", "reason")
    )


def copy_preference(columns: list[str] | None = None) -> list[Column]:
    """Order of preference among copies of a trip: longest distance first.

    Ties are broken on every other column in a fixed order, so the survivor
    is always one of the tied rows, whole, and the same on every run.
    """
    names = columns or RECONCILED_NAMES
    rest = [c for c in names if c not in ("trip_id", "trip_distance")]
    return [F.col("trip_distance").desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in rest]


def deduplicate_trips(df: DataFrame) -> DataFrame:
    """Keep the row with the greatest ``trip_distance`` per ``trip_id``.

    Planned as a top-1-per-group window: Spark first keeps the best copy per
    key inside every input partition (so a key with a huge number of copies
    is reduced before the shuffle), then once more after it.  Copies share their
    pickup time, so rows dealt out by it are not shuffled again.
    """
    w = Window.partitionBy("meter_on", "trip_id").orderBy(*copy_preference(df.columns))
    ranked = df.select("*", F.row_number().over(w).alias("_copy"))
    return ranked.where(F.col("_copy") == 1).select(*df.columns)


def clean_trips(reconciled: DataFrame) -> DataFrame:
    """Outlier filter, then one row per trip key (the longest valid copy)."""
    return deduplicate_trips(filter_outliers(reconciled.select(*RECONCILED_NAMES)))


def duplicate_trip_keys(reconciled: DataFrame) -> DataFrame:
    """Trip keys held by two or more valid rows: copies, kept and least distance.

    A plain grouped aggregate, so partial aggregation combines copies before
    the shuffle however many there are.
    """
    return (
        filter_outliers(reconciled)
        .groupBy("trip_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.max("trip_distance").alias("kept_distance"),
            F.min("trip_distance").alias("min_distance"),
            F.count_distinct("trip_distance").alias("distinct_distances"),
        )
        .where(F.col("copies") >= 2)
    )
