"""The six reports over the fact: revenue by day, week, hour and weekday, and
the two monthly audits.  No report leaves flagged trips out.

Sums stay exact: components are ``decimal(8,2)``, Spark sums them as
``decimal(18,2)`` and the result is widened to ``decimal(38,2)`` after the
partial and final aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions import iso_day_of_week, iso_year_week, mean_half_away, month_start, ratio_half_away
from meterlake.schemas import AUDIT_KEYS, SUMMED_COLUMNS


def money_sum(column: str, alias: str | None = None) -> Column:
    """Exact sum, nulls skipped, null when every value is null, as ``decimal(38,2)``."""
    return F.sum(column).cast("decimal(38,2)").alias(alias or f"total_{column}")


def twelve_sums(cbd_name: str = "total_cbd_congestion_fee") -> list[Column]:
    """The nine component sums, then reported total, calculated total and discrepancy."""
    out = []
    for c in SUMMED_COLUMNS:
        if c == "total_amount":
            out.append(money_sum(c, "total_amount"))
        elif c == "cbd_congestion_fee":
            out.append(money_sum(c, cbd_name))
        else:
            out.append(money_sum(c))
    return out


def with_report_month(fact: DataFrame) -> DataFrame:
    return fact.withColumn("report_year_month", month_start(F.col("meter_on")))


def daily_totals_by_pickup_zone(fact: DataFrame) -> DataFrame:
    """Trips and the twelve sums per pickup date, borough and zone."""
    return (
        with_report_month(fact)
        .withColumn("date", F.to_date("meter_on"))
        .groupBy("report_year_month", "date", "pickup_borough", "pickup_zone")
        .agg(F.count(F.lit(1)).alias("total_trips"), *twelve_sums("cbd_congestion_fee"))
    )


def weekly_totals_by_pickup_zone(fact: DataFrame) -> DataFrame:
    """Trips and the twelve sums per ISO week, pickup borough and zone."""
    return (
        fact.withColumn("year_week", iso_year_week(F.col("meter_on")))
        .groupBy("year_week", "pickup_borough", "pickup_zone")
        .agg(F.count(F.lit(1)).alias("total_trips"), *twelve_sums())
    )


def totals_by_hour(fact: DataFrame) -> DataFrame:
    """The twelve sums per month and hour of pickup (0-23)."""
    return (
        with_report_month(fact)
        .withColumn("hour", F.hour("meter_on").cast("bigint"))
        .groupBy("report_year_month", "hour")
        .agg(*twelve_sums())
    )


def totals_by_weekday(fact: DataFrame) -> DataFrame:
    """The twelve sums per month and ISO day of week (Monday 1 to Sunday 7)."""
    return (
        with_report_month(fact)
        .withColumn("day_of_week", iso_day_of_week(F.col("meter_on")))
        .groupBy("report_year_month", "day_of_week")
        .agg(*twelve_sums())
    )


def discrepancy_report(fact: DataFrame) -> DataFrame:
    """Monthly audit of reported totals against their parts, by vendor, rate
    code and payment type.

    A trip counts as a discrepancy unless ``total = calculated`` is true, so a
    null total counts; averages, minimum and maximum skip nulls.  Averages are
    exact means rounded half away from zero to two places.
    """
    agreed = F.coalesce(F.col("total_amount") == F.col("calculated_total_amount"), F.lit(False))
    grouped = (
        with_report_month(fact)
        .groupBy(*AUDIT_KEYS)
        .agg(
            F.count_if(~agreed).alias("total_trips_with_discrepancy"),
            F.count(F.lit(1)).alias("total_trips"),
            F.sum("total_amount").alias("_sum_total"),
            F.count("total_amount").alias("_n_total"),
            F.sum("calculated_total_amount").alias("_sum_calc"),
            F.count("calculated_total_amount").alias("_n_calc"),
            F.min("payment_discrepancy").alias("min_payment_discrepancy"),
            F.max("payment_discrepancy").alias("max_payment_discrepancy"),
            F.sum("payment_discrepancy").alias("_sum_disc"),
            F.count("payment_discrepancy").alias("_n_disc"),
        )
    )
    return grouped.select(
        *AUDIT_KEYS,
        "total_trips_with_discrepancy",
        "total_trips",
        ratio_half_away(F.col("total_trips_with_discrepancy"), F.col("total_trips"), 4).alias(
            "trips_with_discrepancy_share"
        ),
        mean_half_away(F.col("_sum_total"), F.col("_n_total")).alias("avg_total_amount"),
        mean_half_away(F.col("_sum_calc"), F.col("_n_calc")).alias("avg_calculated_total_amount"),
        "min_payment_discrepancy",
        "max_payment_discrepancy",
        mean_half_away(F.col("_sum_disc"), F.col("_n_disc")).alias("avg_payment_discrepancy"),
    )


def quality_flag_report(fact: DataFrame) -> DataFrame:
    """Monthly counts and shares of suspicious and returned trips, by vendor,
    rate code and payment type.  Shares run from 0 to 1, four places."""
    grouped = (
        with_report_month(fact)
        .groupBy(*AUDIT_KEYS)
        .agg(
            F.count(F.lit(1)).alias("total_trips"),
            F.count_if(F.col("is_suspicious")).alias("total_suspicious_trips"),
            F.count_if(F.col("is_returned")).alias("total_returned_trips"),
        )
    )
    return grouped.select(
        *AUDIT_KEYS,
        "total_trips",
        "total_suspicious_trips",
        ratio_half_away(F.col("total_suspicious_trips"), F.col("total_trips"), 4).alias(
            "suspicious_trips_share"
        ),
        "total_returned_trips",
        ratio_half_away(F.col("total_returned_trips"), F.col("total_trips"), 4).alias(
            "returned_trips_share"
        ),
    )


# Report name -> (builder, declared key columns) as the key checks see them.
REPORTS = {
    "daily_totals_by_pickup_zone": (
        daily_totals_by_pickup_zone,
        ["report_year_month", "date", "pickup_borough", "pickup_zone"],
    ),
    "weekly_totals_by_pickup_zone": (
        weekly_totals_by_pickup_zone,
        ["year_week", "pickup_borough", "pickup_zone"],
    ),
    "totals_by_hour": (totals_by_hour, ["report_year_month", "hour"]),
    "totals_by_weekday": (totals_by_weekday, ["report_year_month", "day_of_week"]),
    "discrepancy_report": (
        discrepancy_report,
        ["report_year_month", "vendor_id", "rate_code_id", "payment_type"],
    ),
    "quality_flag_report": (
        quality_flag_report,
        ["report_year_month", "vendor_id", "rate_code_id", "payment_type"],
    ),
}
