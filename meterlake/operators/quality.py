"""Data-quality checks.

Generic checks return their violations (no rows means a pass).  The check
reports count failures for a fixed list of checks in one pass per relation:
row-level checks become ``count_if`` aggregates of a single scan, key checks
a grouped count, relationship checks an anti-join of the few distinct codes
against their lookup.  Nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions import whole_seconds_between
from meterlake.operators.zones import ZONE_STATUSES, load_zone_lookup

RECENT_DAYS = 35
FRESHNESS_WARN_DAYS = 40
FRESHNESS_ERROR_DAYS = 80
NOT_BEFORE = "1970-01-01 00:00:00"

# Accepted raw codes.
ACCEPTED_VENDORS = [1, 2, 6, 7]
ACCEPTED_RATE_CODES = [1, 2, 3, 4, 5, 6, 99]
ACCEPTED_STORE_FLAGS = ["Y", "N"]
ACCEPTED_PAYMENT_TYPES = [0, 1, 2, 3, 4, 5, 6]

# Raw columns that may be null on flex-fare rows (payment type 0).
FLEX_NULLABLE = ["passenger_count", "RatecodeID", "store_and_fwd_flag", "congestion_surcharge", "Airport_fee"]


def _status(failures: Column) -> Column:
    return F.when(failures == 0, F.lit("pass")).otherwise(F.lit("fail"))


def _rows_per_check(counts: DataFrame, names: Sequence[str], label: str = "check_name") -> DataFrame:
    """Turn a one-row frame of counts into one row per check with a status."""
    return (
        counts.select(*[F.col(n).cast("bigint").alias(n) for n in names])
        .unpivot([], list(names), label, "failures")
        .withColumn("status", _status(F.col("failures")))
    )


def _where(df: DataFrame, where: Column | str | None) -> DataFrame:
    return df if where is None else df.where(where)


# ---------------------------------------------------------------- generic checks
def check_not_null(df: DataFrame, column: str, where: Column | str | None = None) -> DataFrame:
    """Rows where ``column`` is null."""
    return _where(df, where).where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values seen more than once, with their counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def check_accepted_values(
    df: DataFrame, column: str, values: Sequence, where: Column | str | None = None
) -> DataFrame:
    """Values outside ``values``, with counts; nulls pass."""
    return (
        _where(df, where)
        .where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def check_relationship(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Non-null child values with no parent row, with counts.

    The child is first reduced to its distinct values (a partial aggregate),
    so the anti-join only sees one row per code.
    """
    codes = child.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    keys = parent.select(F.col(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull()).distinct()
    return codes.join(keys, F.col(column) == F.col("_parent_key"), "left_anti")


def check_not_negative(df: DataFrame, column: str) -> DataFrame:
    """Rows below zero; zero and null pass."""
    return df.where(F.col(column) < 0)


def check_not_before(df: DataFrame, column: str, floor: str = NOT_BEFORE) -> DataFrame:
    """Rows strictly before ``floor`` (wall clock); null passes."""
    return df.where(F.col(column) < F.lit(floor).cast("timestamp_ntz"))


def check_accepted_range(df: DataFrame, column: str, low, high) -> DataFrame:
    """Rows outside ``[low, high]``; a null counts as outside."""
    return df.where(~F.coalesce(F.col(column).between(low, high), F.lit(False)))


def check_unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Key tuples (nulls as values) held by more than one row, with counts."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


# ------------------------------------------------------------- recent-row checks
def recent_rows(df: DataFrame, days: int = RECENT_DAYS, column: str = "meter_on") -> DataFrame:
    """Rows whose date is on or after the relation's own latest date minus ``days``.

    The latest date is a scalar subquery, computed once and used as a literal.
    """
    latest = df.agg(F.max(F.to_date(F.col(column)))).scalar()
    return df.where(F.to_date(F.col(column)) >= F.date_sub(latest, days))


def recent_raw_trips(raw: DataFrame, days: int = RECENT_DAYS) -> DataFrame:
    """Raw trips whose pickup date is at most ``days`` before the latest one.

    The bound is a plain timestamp, so the Parquet scan skips older row groups.
    """
    latest = raw.agg(F.max("tpep_pickup_datetime")).first()[0]
    if latest is None:
        return raw
    start = dt.datetime.combine(latest.date() - dt.timedelta(days=days), dt.time())
    return raw.where(F.col("tpep_pickup_datetime") >= F.lit(start).cast("timestamp_ntz"))


def check_recent_speed(fact: DataFrame, low: float = 0, high: float = 100) -> DataFrame:
    """Recent trips whose average speed is below ``low`` or above ``high``."""
    s = F.col("average_speed")
    return recent_rows(fact).where(s.isNotNull() & ((s < low) | (s > high))).select("trip_id", "average_speed")


def check_recent_total(reconciled: DataFrame) -> DataFrame:
    """Recent rows whose calculated total differs from a fresh sum of the parts."""
    from meterlake.operators.staging import calculated_total

    return (
        recent_rows(reconciled)
        .withColumn("expected_total_amount", calculated_total(reconciled))
        .where(~F.col("calculated_total_amount").eqNullSafe(F.col("expected_total_amount")))
        .select("trip_id", "calculated_total_amount", "expected_total_amount")
    )


def check_recent_row_parity(cleaned: DataFrame, flagged: DataFrame) -> DataFrame:
    """One row with both recent row counts when they differ, else no rows.

    Each relation uses its own latest date.  The two counts are tagged,
    unioned and folded into one row by a final aggregate.
    """
    c = recent_rows(cleaned).agg(F.lit("cleaned").alias("side"), F.count(F.lit(1)).alias("n"))
    f = recent_rows(flagged).agg(F.lit("flagged").alias("side"), F.count(F.lit(1)).alias("n"))
    both = c.unionByName(f).agg(
        F.sum(F.when(F.col("side") == "cleaned", F.col("n"))).cast("bigint").alias("cleaned_rows"),
        F.sum(F.when(F.col("side") == "flagged", F.col("n"))).cast("bigint").alias("flagged_rows"),
    )
    return both.where(F.col("cleaned_rows") != F.col("flagged_rows"))


def check_recent_flags(flagged: DataFrame) -> DataFrame:
    """Recent rows where either quality flag is null."""
    return (
        recent_rows(flagged)
        .where(F.col("is_suspicious").isNull() | F.col("is_returned").isNull())
        .select("trip_id", "is_suspicious", "is_returned")
    )


def check_recent_unique(cleaned: DataFrame) -> DataFrame:
    """Recent trip keys (null included) held by more than one row, with ``n``."""
    return recent_rows(cleaned).groupBy("trip_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def source_freshness(
    raw: DataFrame,
    as_of: dt.datetime | Column,
    warn_days: int = FRESHNESS_WARN_DAYS,
    error_days: int = FRESHNESS_ERROR_DAYS,
) -> DataFrame:
    """Age of the latest raw pickup at ``as_of``: pass, warn or error.

    Exactly one row.  It only reports; a load goes on whatever the status.
    """
    as_of_col = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp_ntz")
    latest = raw.agg(F.max("tpep_pickup_datetime").alias("latest_pickup"))
    age = whole_seconds_between(F.col("latest_pickup"), as_of_col)
    return latest.select(
        "latest_pickup",
        age.cast("bigint").alias("age_seconds"),
        F.when(age > error_days * 86400, F.lit("error"))
        .when(age > warn_days * 86400, F.lit("warn"))
        .otherwise(F.lit("pass"))
        .alias("status"),
    )


# ------------------------------------------------------------------ raw trip checks
def raw_trip_not_null_check(raw: DataFrame, source_columns: Sequence[str]) -> DataFrame:
    """Per raw column, rows holding a null where it must not; flex-fare rows are
    exempt for five columns.  Only columns with failures are listed."""
    charged = F.col("payment_type").isNotNull() & (F.col("payment_type") != 0)
    counts = raw.agg(
        *[
            F.count_if(F.col(c).isNull() & charged if c in FLEX_NULLABLE else F.col(c).isNull()).alias(c)
            for c in source_columns
        ]
    )
    return (
        counts.unpivot([], list(source_columns), "column_name", "failures")
        .where(F.col("failures") > 0)
        .select("column_name", F.col("failures").cast("bigint").alias("failures"))
    )


ZONE_COLUMNS = ["PULocationID", "DOLocationID"]


def code_counts(raw: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Rows per (column_name, value) of the listed code columns, value as text.

    Rows are first counted by their combination of codes, zones apart from the
    others, so that only these few combinations are taken apart and turned to text.
    """
    out = None
    for group in ([c for c in columns if c not in ZONE_COLUMNS], [c for c in columns if c in ZONE_COLUMNS]):
        if not group:
            continue
        entries = F.array(
            *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in group]
        )
        part = (
            raw.groupBy(*by, *group)
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(*by, F.explode(entries).alias("e"), "rows")
        )
        out = part if out is None else out.unionByName(part)
    return out.groupBy(*by, "e.column_name", "e.value").agg(F.sum("rows").alias("rows"))


RAW_ACCEPTED = {
    "VendorID": ACCEPTED_VENDORS,
    "RatecodeID": ACCEPTED_RATE_CODES,
    "store_and_fwd_flag": ACCEPTED_STORE_FLAGS,
    "payment_type": ACCEPTED_PAYMENT_TYPES,
}


def raw_trip_accepted_values_check(raw: DataFrame) -> DataFrame:
    """Raw code values outside their accepted lists, with counts; nulls pass."""
    failing = F.array(
        *[
            F.when(
                F.col(c).isNotNull() & ~F.col(c).isin(values),
                F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")),
            )
            for c, values in RAW_ACCEPTED.items()
        ]
    )
    return (
        raw.select(F.explode(F.filter(failing, lambda e: e.isNotNull())).alias("e"))
        .groupBy(F.col("e.column_name").alias("column_name"), F.col("e.value").alias("value"))
        .agg(F.count(F.lit(1)).alias("failures"))
    )


def parent_codes(parents: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Union of lookup keys as text, tagged by the raw column they serve."""
    out = None
    for column, (table, field) in parents.items():
        part = table.select(
            F.lit(column).alias("column_name"), F.col(field).cast("string").alias("value")
        ).where(F.col("value").isNotNull())
        out = part if out is None else out.unionByName(part)
    return out.distinct()


def raw_trip_relationship_check(raw: DataFrame, parents: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Raw codes and zone ids with no row in their lookup, with counts.

    ``parents`` maps a raw column to (lookup table, key column).  The raw rows
    are reduced to distinct (column, code) counts before the anti-join.
    """
    codes = (
        code_counts(raw, list(parents))
        .where(F.col("value").isNotNull())
        .withColumnRenamed("rows", "failures")
    )
    return codes.join(parent_codes(parents), ["column_name", "value"], "left_anti")


def code_usage_check(raw: DataFrame, tables: dict[str, tuple[DataFrame, str, str]]) -> DataFrame:
    """Codes in a lookup that no raw trip uses.

    ``tables`` maps a lookup name to (table, key column, raw column).
    """
    used = (
        code_counts(raw, [raw_col for _, _, raw_col in tables.values()])
        .where(F.col("value").isNotNull())
        .drop("rows")
    )
    out = None
    for name, (table, key, raw_col) in tables.items():
        part = table.select(
            F.lit(name).alias("table_name"),
            F.lit(raw_col).alias("column_name"),
            F.col(key).cast("string").alias("code"),
        ).where(F.col("code").isNotNull())
        out = part if out is None else out.unionByName(part)
    unused = out.join(
        used.withColumnRenamed("value", "code"), ["column_name", "code"], "left_anti"
    )
    return unused.select("table_name", "code")


def raw_trip_not_negative_check(raw: DataFrame, columns: Sequence[str] = ("passenger_count", "trip_distance")) -> DataFrame:
    """Per column, rows below zero; only columns with failures are listed."""
    counts = raw.agg(*[F.count_if(F.col(c) < 0).alias(c) for c in columns])
    return (
        counts.unpivot([], list(columns), "column_name", "failures")
        .where(F.col("failures") > 0)
        .select("column_name", F.col("failures").cast("bigint").alias("failures"))
    )


def raw_trip_not_before_check(
    raw: DataFrame,
    columns: Sequence[str] = ("tpep_pickup_datetime", "tpep_dropoff_datetime"),
    floor: str = NOT_BEFORE,
) -> DataFrame:
    """Per column, rows strictly before ``floor``; only columns with failures are listed."""
    f = F.lit(floor).cast("timestamp_ntz")
    counts = raw.agg(*[F.count_if(F.col(c) < f).alias(c) for c in columns])
    return (
        counts.unpivot([], list(columns), "column_name", "failures")
        .where(F.col("failures") > 0)
        .select("column_name", F.col("failures").cast("bigint").alias("failures"))
    )


# --------------------------------------------------------------- lookup checks
def _keyed_counts(
    df: DataFrame,
    keys: Sequence[str],
    row_checks: dict[str, Column],
    repeated_name: str,
    skip_null_keys: bool = False,
) -> DataFrame:
    """One row: ``repeated_name`` counts key tuples (nulls equal) held by more
    than one row (tuples with a null part left out if ``skip_null_keys``), and
    every row check is summed.

    Only the keys are shuffled, to count their rows; the row checks are one plain
    aggregate.
    """
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    repeated = F.col("_rows") > 1
    if skip_null_keys:
        for k in keys:
            repeated = repeated & F.col(k).isNotNull()
    counts = per_key.agg(F.count_if(repeated).alias(repeated_name))
    if row_checks:
        per_row = df.agg(*[F.count_if(cond).alias(name) for name, cond in row_checks.items()])
        counts = counts.unionByName(per_row, allowMissingColumns=True)
    return counts.agg(*[F.sum(name).alias(name) for name in (repeated_name, *row_checks)])


def zone_lookup_check(raw_zones: DataFrame) -> DataFrame:
    """Seven checks of the zone lookup and its enrichment, one row each."""
    columns = ["locationid", "borough", "zone", "service_zone"]
    raw_checks = {f"{c}_not_null": F.col(c).isNull() for c in columns}
    raw_counts = _keyed_counts(raw_zones, ["locationid"], raw_checks, "locationid_unique", skip_null_keys=True)
    status = F.col("zone_status")
    status_checks = {
        "zone_status_not_null": status.isNull(),
        "zone_status_accepted": ~F.coalesce(status.isin(ZONE_STATUSES), F.lit(False)),
    }
    status_counts = load_zone_lookup(raw_zones).agg(*[F.count_if(c).alias(n) for n, c in status_checks.items()])
    return _rows_per_check(raw_counts, ["locationid_unique", *raw_checks]).unionByName(
        _rows_per_check(status_counts, list(status_checks))
    )


def code_table_key_check(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per code table: null keys and repeated keys, and a status."""
    out = None
    for name, (table, key) in tables.items():
        counts = _keyed_counts(
            table, [key], {"null_keys": F.col(key).isNull()}, "repeated_keys", skip_null_keys=True
        )
        row = counts.select(
            F.lit(name).alias("table_name"),
            F.col("null_keys").cast("bigint").alias("null_keys"),
            F.col("repeated_keys").cast("bigint").alias("repeated_keys"),
        )
        out = row if out is None else out.unionByName(row)
    return out.withColumn("status", _status(F.col("null_keys") + F.col("repeated_keys")))


# ---------------------------------------------------------- fact and mart checks
ZONE_LABELS = [
    "pickup_borough",
    "pickup_zone",
    "pickup_service_zone",
    "pickup_zone_status",
    "dropoff_borough",
    "dropoff_zone",
    "dropoff_service_zone",
    "dropoff_zone_status",
]


def fact_integrity_check(fact: DataFrame) -> DataFrame:
    """Eleven checks of the fact: unique and present keys, zone labels, flex rate code."""
    checks = {
        "trip_id_not_null": F.col("trip_id").isNull(),
        **{f"{c}_not_null": F.col(c).isNull() for c in ZONE_LABELS},
        "flex_rate_code_is_99": (F.col("payment_type") == 0)
        & ~F.coalesce(F.col("rate_code_id") == 99, F.lit(False)),
    }
    counts = _keyed_counts(fact, ["trip_id"], checks, "trip_id_unique", skip_null_keys=True)
    return _rows_per_check(counts, ["trip_id_unique", *checks])


def mart_key_check(reports: dict[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Per report: repeated key tuples (nulls equal) and rows with a null key part."""
    out = None
    for name, (df, keys) in reports.items():
        any_null = F.lit(False)
        for k in keys:
            any_null = any_null | F.col(k).isNull()
        counts = _keyed_counts(df, keys, {"null_key_rows": any_null}, "repeated_keys")
        row = counts.select(
            F.lit(name).alias("mart_name"),
            F.col("repeated_keys").cast("bigint").alias("repeated_keys"),
            F.col("null_key_rows").cast("bigint").alias("null_key_rows"),
        )
        out = row if out is None else out.unionByName(row)
    return out.withColumn("status", _status(F.col("repeated_keys") + F.col("null_key_rows")))


def mart_range_check(hourly: DataFrame, weekday: DataFrame) -> DataFrame:
    """Hours in 0-23 and weekdays in 1-7; a null counts as outside."""
    h = hourly.agg(
        F.lit("hour_in_0_23").alias("check_name"),
        F.count_if(~F.coalesce(F.col("hour").between(0, 23), F.lit(False))).alias("failures"),
    )
    d = weekday.agg(
        F.lit("day_of_week_in_1_7").alias("check_name"),
        F.count_if(~F.coalesce(F.col("day_of_week").between(1, 7), F.lit(False))).alias("failures"),
    )
    return (
        h.unionByName(d)
        .select("check_name", F.col("failures").cast("bigint").alias("failures"))
        .withColumn("status", _status(F.col("failures")))
    )
