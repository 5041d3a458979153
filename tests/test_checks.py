"""Every kind of check fails on a damaged input and passes on a clean one."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from meterlake.operators import quality as q
from meterlake.operators.enrichment import build_fact
from meterlake.operators.flagging import flag_trips
from meterlake.operators.cleaning import clean_trips
from meterlake.operators.staging import reconciled_trips
from meterlake.operators.zones import load_zone_lookup
from meterlake.schemas import RAW_SOURCE_COLUMNS
from tests.rows import code_frames, raw_frame, trip, zones_frame


def _fact(spark, rows):
    return build_fact(
        flag_trips(clean_trips(reconciled_trips(raw_frame(spark, rows)))),
        load_zone_lookup(zones_frame(spark)),
        **code_frames(spark),
    )


def test_generic_checks(spark):
    df = spark.createDataFrame([(1, "a", -1.0), (1, None, 2.0), (2, "b", None)], "k int, s string, v double")
    assert q.check_not_null(df, "s").count() == 1
    assert q.check_not_null(df, "s", where=F.col("k") == 2).count() == 0
    assert q.check_unique(df, "k").collect()[0].n == 2
    assert q.check_accepted_values(df, "s", ["a"]).count() == 1
    assert q.check_not_negative(df, "v").count() == 1
    assert q.check_accepted_range(df, "v", 0, 5).count() == 2
    assert q.check_unique_combination(df, ["k"]).count() == 1
    parent = spark.createDataFrame([(1,)], "id int")
    assert [r.k for r in q.check_relationship(df, "k", parent, "id").collect()] == [2]
    ts = spark.createDataFrame([(dt.datetime(1969, 12, 31, 23, 59, 59),), (dt.datetime(1970, 1, 1),)], "t timestamp_ntz")
    assert q.check_not_before(ts, "t").count() == 1


def test_raw_checks_fail_on_damaged_rows(spark):
    # Deliberately damaged raw rows, made up for the test.
    damaged = raw_frame(
        spark,
        [
            trip(),
            trip(VendorID=None, payment_type=0, passenger_count=None),
            trip(VendorID=5, RatecodeID=7, store_and_fwd_flag="y", payment_type=9, PULocationID=999),
            trip(passenger_count=-1, trip_distance=-2.0, tpep_pickup_datetime=dt.datetime(1969, 1, 1)),
            trip(passenger_count=None, payment_type=1),
        ],
    )
    not_null = {r.column_name: r.failures for r in q.raw_trip_not_null_check(damaged, RAW_SOURCE_COLUMNS).collect()}
    assert not_null == {"VendorID": 1, "passenger_count": 1}
    accepted = {(r.column_name, r.value): r.failures for r in q.raw_trip_accepted_values_check(damaged).collect()}
    assert accepted == {("VendorID", "5"): 1, ("RatecodeID", "7"): 1, ("store_and_fwd_flag", "y"): 1, ("payment_type", "9"): 1}
    codes = code_frames(spark)
    parents = {
        "VendorID": (codes["vendors"], "id"),
        "RatecodeID": (codes["rate_codes"], "id"),
        "store_and_fwd_flag": (codes["store_flags"], "flag"),
        "payment_type": (codes["payment_types"], "id"),
        "PULocationID": (zones_frame(spark), "locationid"),
        "DOLocationID": (zones_frame(spark), "locationid"),
    }
    rel = {(r.column_name, r.value) for r in q.raw_trip_relationship_check(damaged, parents).collect()}
    assert rel == {("VendorID", "5"), ("RatecodeID", "7"), ("store_and_fwd_flag", "y"), ("payment_type", "9"), ("PULocationID", "999")}
    neg = {r.column_name: r.failures for r in q.raw_trip_not_negative_check(damaged).collect()}
    assert neg == {"passenger_count": 1, "trip_distance": 1}
    before = {r.column_name: r.failures for r in q.raw_trip_not_before_check(damaged).collect()}
    assert before == {"tpep_pickup_datetime": 1}
    usage = {
        (r.table_name, r.code)
        for r in q.code_usage_check(
            damaged,
            {
                "meter_vendors": (codes["vendors"], "id", "VendorID"),
                "rate_codes": (codes["rate_codes"], "id", "RatecodeID"),
                "store_flags": (codes["store_flags"], "flag", "store_and_fwd_flag"),
            },
        ).collect()
    }
    assert ("meter_vendors", "2") in usage and ("store_flags", "Y") in usage and ("rate_codes", "1") not in usage
    clean = raw_frame(spark, [trip()])
    assert q.raw_trip_not_null_check(clean, RAW_SOURCE_COLUMNS).count() == 0
    assert q.raw_trip_accepted_values_check(clean).count() == 0


def test_lookup_checks(spark):
    zones = zones_frame(spark).unionByName(
        spark.createDataFrame([(10, "X", None, "Core Zone"), (None, "Y", "Z", "Core Zone")], zones_frame(spark).schema)
    )
    got = {r.check_name: r.failures for r in q.zone_lookup_check(zones).collect()}
    assert got == {
        "locationid_unique": 1,
        "locationid_not_null": 1,
        "borough_not_null": 0,
        "zone_not_null": 1,
        "service_zone_not_null": 2,
        "zone_status_not_null": 0,
        "zone_status_accepted": 0,
    }
    codes = code_frames(spark)
    vendors = codes["vendors"].unionByName(spark.createDataFrame([(1, "again"), (None, "none")], codes["vendors"].schema))
    got = {
        r.table_name: (r.null_keys, r.repeated_keys, r.status)
        for r in q.code_table_key_check({"meter_vendors": (vendors, "id"), "store_flags": (codes["store_flags"], "flag")}).collect()
    }
    assert got == {"meter_vendors": (1, 1, "fail"), "store_flags": (0, 0, "pass")}


def test_fact_and_report_checks(spark):
    fact = _fact(spark, [trip(), trip(total_amount=1.0, PULocationID=999), trip(total_amount=2.0, payment_type=0)])
    got = {r.check_name: r.failures for r in q.fact_integrity_check(fact).collect()}
    assert len(got) == 11 and all(v == 0 for v in got.values())
    broken = fact.unionByName(fact.limit(1)).withColumn(
        "rate_code_id", F.when(F.col("payment_type") == 0, F.lit(None).cast("smallint")).otherwise(F.col("rate_code_id"))
    )
    got = {r.check_name: (r.failures, r.status) for r in q.fact_integrity_check(broken).collect()}
    assert got["trip_id_unique"] == (1, "fail") and got["flex_rate_code_is_99"] == (1, "fail")
    hourly = spark.createDataFrame([(0,), (23,), (24,), (None,)], "hour bigint")
    weekday = spark.createDataFrame([(1,), (7,), (0,)], "day_of_week bigint")
    got = {r.check_name: r.failures for r in q.mart_range_check(hourly, weekday).collect()}
    assert got == {"hour_in_0_23": 2, "day_of_week_in_1_7": 1}
    report = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b")], "k int, v string")
    got = q.mart_key_check({"r": (report, ["k"])}).first()
    assert (got.repeated_keys, got.null_key_rows, got.status) == (1, 1, "fail")


def test_recent_checks_use_each_relation_latest_date(spark):
    rows = [
        trip(tpep_pickup_datetime=dt.datetime(2025, 2, 28, 10), tpep_dropoff_datetime=dt.datetime(2025, 2, 28, 10, 30)),
        trip(tpep_pickup_datetime=dt.datetime(2025, 1, 24, 9), tpep_dropoff_datetime=dt.datetime(2025, 1, 24, 9, 30), total_amount=1.0),
        trip(tpep_pickup_datetime=dt.datetime(2025, 1, 23, 9), tpep_dropoff_datetime=dt.datetime(2025, 1, 23, 9, 30), total_amount=2.0),
    ]
    cleaned = clean_trips(reconciled_trips(raw_frame(spark, rows)))
    assert q.recent_rows(cleaned).count() == 2
    doubled = cleaned.unionByName(cleaned)
    assert {r.n for r in q.check_recent_unique(doubled).collect()} == {2}
    parity = q.check_recent_row_parity(doubled, flag_trips(cleaned)).first()
    assert (parity.cleaned_rows, parity.flagged_rows) == (4, 2)
    assert q.check_recent_row_parity(cleaned, flag_trips(cleaned)).count() == 0
    fast = _fact(spark, rows).withColumn("average_speed", F.lit(100.5))
    assert q.check_recent_speed(fast).count() == 2
    assert q.check_recent_speed(fast.withColumn("average_speed", F.lit(100.0))).count() == 0
    nulls = flag_trips(cleaned).withColumn("is_returned", F.lit(None).cast("boolean"))
    assert q.check_recent_flags(nulls).count() == 2
    wrong = reconciled_trips(raw_frame(spark, rows)).withColumn("calculated_total_amount", F.lit(0).cast("decimal(8,2)"))
    assert q.check_recent_total(wrong).count() == 2


def test_source_freshness(spark):
    raw = raw_frame(spark, [trip(tpep_pickup_datetime=dt.datetime(2025, 1, 1))])
    for days, status in ((39, "pass"), (40, "pass"), (41, "warn"), (80, "warn"), (81, "error")):
        row = q.source_freshness(raw, dt.datetime(2025, 1, 1) + dt.timedelta(days=days)).first()
        assert row.status == status and row.age_seconds == days * 86400
