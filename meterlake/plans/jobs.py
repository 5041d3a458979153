"""Jobs over a folder of input tables: each takes ``(spark, data_dir)`` and
returns a DataFrame.

``data_dir`` holds ``yellow_trips``, ``taxi_zones`` and the four code tables as
Parquet.  Jobs that keep state (stored tables, streams) write under the
session's shared ``spark.checkpoint.dir`` in a folder of their own and return
what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.operators import arrivals, cleaning, file_gate, insights, marts, profiling, quality, rides, rollups
from meterlake.operators.flagging import flag_trips as _flag_trips
from meterlake.operators.flagging import may_be_reversed
from meterlake.operators.flagging import reversal_pairs as _reversal_pairs
from meterlake.operators.staging import reconciled_trips
from meterlake.operators.staging import stage_trips as _stage
from meterlake.plans import inputs as _in
from meterlake.plans.warehouse import recent_cleaned, recent_fact, stored_cleaned, stored_fact, stored_flagged
from meterlake.plans.reporting import log_failures, log_freshness, require_passed
from meterlake.schemas import RAW_SOURCE_COLUMNS
from meterlake.sources.lookups import code_dimensions
from meterlake.sources.storage import new_workspace
from meterlake.sources.trips import land_monthly_files


def stage_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw trip with its content key, renamed and typed."""
    return _stage(_in.read_inputs(spark, data_dir).raw)


def reconcile_trip_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged trips with the sum of the nine components and the discrepancy."""
    return _in.reconciled(_in.read_inputs(spark, data_dir))


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips, one row per key, the longest copy kept (the stored table)."""
    return stored_cleaned(spark, data_dir)


def flag_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips with the suspicious and returned flags."""
    return _flag_trips(stored_cleaned(spark, data_dir))


def reversal_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charge-and-reversal groups among the cleaned trips."""
    return _reversal_pairs(stored_cleaned(spark, data_dir))


def build_trip_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched fact over all raw rows, stored keyed by ``trip_id``."""
    return stored_fact(spark, data_dir)


def daily_totals_by_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trip counts and revenue sums by pickup borough and zone."""
    return marts.daily_totals_by_pickup_zone(stored_fact(spark, data_dir))


def weekly_totals_by_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """ISO-weekly trip counts and revenue sums by pickup borough and zone."""
    return marts.weekly_totals_by_pickup_zone(stored_fact(spark, data_dir))


def totals_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue sums per month and hour of pickup."""
    return marts.totals_by_hour(stored_fact(spark, data_dir))


def totals_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue sums per month and ISO day of week of pickup."""
    return marts.totals_by_weekday(stored_fact(spark, data_dir))


def discrepancy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly audit of reported totals by vendor, rate code and payment type."""
    return marts.discrepancy_report(stored_fact(spark, data_dir))


def quality_flag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly suspicious and returned trip counts and shares."""
    return marts.quality_flag_report(stored_fact(spark, data_dir))


# ------------------------------------------------------------------ roll-ups
def revenue_kpis_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trips, revenue and tips per pickup borough from the daily zone totals."""
    return rollups.revenue_kpis_by_borough(daily_totals_by_pickup_zone(spark, data_dir))


def discrepancy_rollup_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discrepancy share per vendor over all months, with extreme discrepancies."""
    return rollups.discrepancy_rollup(discrepancy_report(spark, data_dir))


def flag_rates_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suspicious and returned trip rates per vendor over all months."""
    return rollups.flag_rates(quality_flag_report(spark, data_dir))


def latest_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five raw rows with the latest pickup time."""
    return rollups.latest_raw_trips(_in.read_inputs(spark, data_dir).raw)


def top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest pickup zones over all trips, ties included."""
    return rollups.top_pickup_zones(daily_totals_by_pickup_zone(spark, data_dir))


# ------------------------------------------------------------------ insights
def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_fact(spark, data_dir)


def zone_pair_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly origin-destination matrix with revenue, duration and distance."""
    return insights.zone_pair_flows(_fact(spark, data_dir))


def airport_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trips to and from airport zones with fees and mean fare."""
    return insights.airport_trip_summary(_fact(spark, data_dir))


def suspicious_trips_by_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suspicious and returned trip counts and shares per pickup zone."""
    return insights.suspicious_trips_by_pickup_zone(_fact(spark, data_dir))


def tip_share_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly tips relative to fares per payment type."""
    return insights.tip_share_by_payment_type(_fact(spark, data_dir))


def hourly_pickups_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue per pickup zone, ISO weekday and hour."""
    return insights.hourly_pickups_by_zone(_fact(spark, data_dir))


def borough_revenue_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue per pickup borough with the previous month and the change."""
    return insights.borough_revenue_month_over_month(_fact(spark, data_dir))


def vendor_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trips and revenue per vendor with the previous month and the changes."""
    return insights.vendor_month_over_month(_fact(spark, data_dir))


def unmatched_label_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose code or zone got no label, per label column and code."""
    return insights.unmatched_label_trips(_fact(spark, data_dir))


def cbd_fee_by_zone_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly central-district fee counts and sums per pickup zone."""
    return insights.cbd_fee_by_zone_month(_fact(spark, data_dir))


def discrepancy_sources_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fare components that explain wrong totals, per vendor."""
    inputs = _in.read_inputs(spark, data_dir)
    return insights.discrepancy_sources_by_vendor(_in.reconciled(inputs), inputs.vendors)


# --------------------------------------------------------- rides and arrivals
def speed_outlier_share_by_zone_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of trips rejected as too fast per pair of zones."""
    return rides.speed_outlier_share_by_zone_pair(stage_trips(spark, data_dir))


def peak_trips_in_progress_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most rides under way at once on each day, and when."""
    return rides.peak_trips_in_progress_by_day(stage_trips(spark, data_dir))


def cab_surplus_by_zone_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cabs set free and taken per zone and hour, with their balance since midnight."""
    return rides.cab_surplus_by_zone_hour(stage_trips(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file, the rows that come too late for the lookback of its load."""
    return arrivals.late_arrival_report(_in.read_inputs(spark, data_dir).raw)


def reversal_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many files after the charge its reversal arrives."""
    pairs = stored_flagged(spark, data_dir).where(may_be_reversed())
    return arrivals.reversal_lag_report(pairs, _in.read_inputs(spark, data_dir).raw)


def corrected_trip_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides charged under several totals, with the revenue counted too much."""
    return arrivals.corrected_trip_overcount(_in.read_inputs(spark, data_dir).raw)


# ------------------------------------------------------- cleaning and profiles
def rejected_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw trips the outlier rules drop, with the first broken
    rule, in a stored quarantine table, and return that table."""
    rows = cleaning.rejected_trip_rows(_in.reconciled(_in.read_inputs(spark, data_dir)))
    target = f"{new_workspace(spark, 'quarantine')}/rejected_trip_rows"
    rows.write.mode("errorifexists").parquet(target)
    return spark.read.schema(rows.schema).parquet(target)


def duplicate_trip_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip keys carried by more than one valid raw row."""
    return cleaning.duplicate_trip_keys(_in.reconciled(_in.read_inputs(spark, data_dir)))


def file_batch_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: rows, repeats, rows outside the month, pickup range."""
    return profiling.file_batch_profile(_in.read_inputs(spark, data_dir).raw)


def approx_distinct_trips_by_zone_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct trip keys per pickup date and zone."""
    return profiling.approx_distinct_trips_by_zone_day(_stage(_in.read_inputs(spark, data_dir).raw))


def approx_fare_quantiles_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile fare per month."""
    return profiling.approx_fare_quantiles_by_month(_fact(spark, data_dir))


def approx_top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup zones with at least one percent of raw records, with shares."""
    return profiling.approx_top_pickup_zones(_in.read_inputs(spark, data_dir).raw)


# -------------------------------------------------------------------- checks
def _code_tables(inputs: _in.TripInputs) -> dict:
    return {
        "meter_vendors": (inputs.vendors, "id"),
        "rate_codes": (inputs.rate_codes, "id"),
        "payment_types": (inputs.payment_types, "id"),
        "store_flags": (inputs.store_flags, "flag"),
    }


def raw_trip_not_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw columns holding nulls where they must not (flex-fare rows exempt for five)."""
    return quality.raw_trip_not_null_check(_in.read_inputs(spark, data_dir).raw, RAW_SOURCE_COLUMNS)


def raw_trip_accepted_values_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw code values outside their accepted lists, with counts."""
    return quality.raw_trip_accepted_values_check(_in.read_inputs(spark, data_dir).raw)


def raw_trip_relationship_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw codes and zone ids with no row in their lookup, with counts."""
    inputs = _in.read_inputs(spark, data_dir)
    return quality.raw_trip_relationship_check(inputs.raw, _in.code_parents(inputs))


def code_usage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor, rate-code and store-flag codes no raw trip uses."""
    inputs = _in.read_inputs(spark, data_dir)
    return quality.code_usage_check(
        inputs.raw,
        {
            "meter_vendors": (inputs.vendors, "id", "VendorID"),
            "rate_codes": (inputs.rate_codes, "id", "RatecodeID"),
            "store_flags": (inputs.store_flags, "flag", "store_and_fwd_flag"),
        },
    )


def raw_trip_not_negative_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips with a negative passenger count or distance, per column."""
    return quality.raw_trip_not_negative_check(_in.read_inputs(spark, data_dir).raw)


def raw_trip_not_before_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips timed before 1970-01-01, per column."""
    return quality.raw_trip_not_before_check(_in.read_inputs(spark, data_dir).raw)


def monthly_file_gate(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Every declared raw check on each monthly file alone; in strict mode a failed
    check raises instead."""
    inputs = _in.read_inputs(spark, data_dir)
    report = file_gate.file_checks(inputs.raw, _in.code_parents(inputs))
    return require_passed(report) if strict else report


def zone_lookup_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven checks of the zone lookup and its enrichment."""
    return quality.zone_lookup_check(_in.read_inputs(spark, data_dir).raw_zones)


def code_table_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null and repeated keys per code table."""
    return quality.code_table_key_check(_code_tables(_in.read_inputs(spark, data_dir)))


def source_freshness(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Staleness of the raw trips: pass, warn after 40 days, error after 80.

    Without ``as_of`` the age is measured at the scheduled run that follows
    the newest landed file (midnight on the first of the next month), so the
    same tables always give the same row.  The status is logged; no load waits for it.
    """
    raw = _in.read_inputs(spark, data_dir).raw
    if as_of is None:
        as_of = F.add_months(raw.agg(F.max("file_month")).scalar(), 1).cast("timestamp_ntz")
    return log_freshness(quality.source_freshness(raw, as_of))


def fact_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eleven checks of the fact table."""
    return quality.fact_integrity_check(_fact(spark, data_dir))


def _reports(fact: DataFrame) -> dict:
    return {name: (builder(fact), keys) for name, (builder, keys) in marts.REPORTS.items()}


def mart_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per report: repeated keys and rows with a null key part."""
    return quality.mart_key_check(_reports(_fact(spark, data_dir)))


def mart_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hours within 0-23 and weekdays within 1-7."""
    f = _fact(spark, data_dir)
    return quality.mart_range_check(marts.totals_by_hour(f), marts.totals_by_weekday(f))


def recent_speed_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent fact trips faster than 100 mph or below 0."""
    return quality.check_recent_speed(recent_fact(spark, data_dir))


def recent_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent reconciled trips whose calculated total is not the sum of its parts."""
    return quality.check_recent_total(reconciled_trips(quality.recent_raw_trips(_in.read_inputs(spark, data_dir).raw)))


def recent_row_parity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned and flagged recent row counts when they differ."""
    cleaned = recent_cleaned(spark, data_dir)
    return quality.check_recent_row_parity(cleaned, _flag_trips(cleaned))


def recent_flags_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent flagged trips with a null flag."""
    return quality.check_recent_flags(_flag_trips(recent_cleaned(spark, data_dir)))


def recent_unique_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent cleaned trip keys held by more than one row."""
    return quality.check_recent_unique(recent_cleaned(spark, data_dir))


# ------------------------------------------------------------------- loading
def load_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone lookup, typed and with the unknown and outside zones marked.

    The lookup's own checks are run and logged; they do not stop the load.
    """
    inputs = _in.read_inputs(spark, data_dir)
    log_failures("zone lookup", quality.zone_lookup_check(inputs.raw_zones))
    return inputs.zones


def load_code_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four code tables as typed ``(dimension, code, description)`` rows.

    Key checks (not null, unique) are run and logged.
    """
    inputs = _in.read_inputs(spark, data_dir)
    log_failures("code tables", quality.code_table_key_check(_code_tables(inputs)))
    return code_dimensions(inputs.vendors, inputs.rate_codes, inputs.payment_types, inputs.store_flags)


def land_monthly_trip_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every monthly file, in month order, to a stored raw table and
    return that table."""
    raw = _in.read_inputs(spark, data_dir).raw
    target = f"{new_workspace(spark, 'raw')}/yellow_trips"
    return land_monthly_files(spark, raw, target)
