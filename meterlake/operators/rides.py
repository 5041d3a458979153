"""Reports over rides: what vehicles did, whatever was charged for it.

A ride is one vendor, pickup and drop-off time and pair of zones.  A reversal or
a corrected total is another trip of the same ride.  All of these columns are
part of the trip key, so the rides of the cleaned trips are simply the distinct
rides of the valid raw rows, and repeated copies vanish before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions import hour_start, ratio_half_away
from meterlake.operators.cleaning import filter_outliers, rejection_reason
from meterlake.schemas import REVERSAL_KEYS


def rides(staged: DataFrame) -> DataFrame:
    """The distinct rides of the valid trips."""
    return filter_outliers(staged).select(*REVERSAL_KEYS).distinct()


def speed_outlier_share_by_zone_pair(staged: DataFrame) -> DataFrame:
    """Per zone pair: all raw rows, and those rejected only for being too fast."""
    return (
        staged.withColumn("_reason", rejection_reason())
        .groupBy("meter_on_zone_id", "meter_off_zone_id")
        .agg(
            F.count(F.lit(1)).alias("total_trips"),
            F.count_if(F.col("_reason") == "too_fast").alias("too_fast_trips"),
        )
        .withColumn("too_fast_share", ratio_half_away(F.col("too_fast_trips"), F.col("total_trips"), 4))
    )


def cab_surplus_by_zone_hour(staged: DataFrame) -> DataFrame:
    """Cabs taken and set free per zone and hour, and their balance since midnight.

    Every ride counts once where and when it began and once where and when it
    ended; a null zone is a zone of its own.
    """
    side = F.explode(
        F.array(
            F.struct(F.col("meter_on_zone_id").alias("zone_id"), F.col("meter_on").alias("at"), F.lit(1).alias("taken")),
            F.struct(F.col("meter_off_zone_id").alias("zone_id"), F.col("meter_off").alias("at"), F.lit(0).alias("taken")),
        )
    )
    today = Window.partitionBy("zone_id", F.to_date("hour_start")).orderBy("hour_start")
    return (
        rides(staged)
        .select(side.alias("s"))
        .groupBy(F.col("s.zone_id").alias("zone_id"), hour_start(F.col("s.at")).alias("hour_start"))
        .agg(F.count_if(F.col("s.taken") == 1).alias("pickups"), F.count_if(F.col("s.taken") == 0).alias("dropoffs"))
        .withColumn(
            "surplus_since_midnight",
            F.sum(F.col("dropoffs") - F.col("pickups")).over(today.rowsBetween(Window.unboundedPreceding, 0)),
        )
    )


def peak_trips_in_progress_by_day(staged: DataFrame) -> DataFrame:
    """Per day: the rides under way at some time, and the most at once and when.

    Rides are reduced to the change in their number at each instant, so a busy
    day is never longer than its distinct pickup and drop-off times.  Running
    sums within the day give its highest rise over what midnight carried in; one
    row per day then carries the open rides from day to day.  A ride that ends at
    midnight is not under way on the new day; days that begin and end within one
    long ride have a row too.
    """
    change = F.explode(
        F.array(
            F.struct(F.col("meter_on").alias("at"), F.lit(1).alias("begun"), F.lit(0).alias("ended")),
            F.struct(F.col("meter_off").alias("at"), F.lit(0).alias("begun"), F.lit(1).alias("ended")),
        )
    )
    midnight = F.col("date").cast("timestamp_ntz")
    so_far = Window.partitionBy("date").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    instants = (
        rides(staged)
        .select(change.alias("c"))
        .groupBy(F.col("c.at").alias("at"))
        .agg(F.sum("c.begun").alias("begun"), F.sum("c.ended").alias("ended"))
        .withColumn("date", F.to_date("at"))
        .withColumn("rise", F.sum(F.col("begun") - F.col("ended")).over(so_far))
    )
    days = instants.groupBy("date").agg(
        F.sum(F.col("begun") - F.col("ended")).alias("net"),
        F.sum("begun").alias("begun"),
        F.sum(F.when(F.col("at") == midnight, F.col("ended")).otherwise(0)).alias("ended_at_midnight"),
        F.max(F.col("at") == midnight).alias("changes_at_midnight"),
        # Highest rise first, then the earliest time.
        F.min(F.struct((-F.col("rise")).alias("fall"), F.col("at"))).alias("top"),
    )
    # One row per day from here on.
    in_order = Window.orderBy("date")
    days = days.withColumn(
        "carried", F.coalesce(F.sum("net").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).withColumn("next_date", F.lead("date").over(in_order))
    rise = -F.col("top.fall")
    at_midnight = ~F.col("changes_at_midnight") & (rise <= 0)
    eventful = days.select(
        "date",
        (F.col("carried") - F.col("ended_at_midnight") + F.col("begun")).alias("rides"),
        (F.col("carried") + F.when(at_midnight, 0).otherwise(rise)).alias("peak_rides"),
        F.when(at_midnight, midnight).otherwise(F.col("top.at")).alias("peak_time"),
    )
    open_rides = F.col("carried") + F.col("net")
    between = F.sequence(F.date_add("date", 1), F.date_sub("next_date", 1))
    quiet = (
        days.where((open_rides > 0) & (F.datediff("next_date", "date") > 1))
        .select(F.explode(between).alias("date"), open_rides.alias("rides"), open_rides.alias("peak_rides"))
        .withColumn("peak_time", midnight)
    )
    return eventful.where(F.col("rides") > 0).unionByName(quiet)
