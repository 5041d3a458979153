"""Staging, cleaning, flags and labels on hand-built trips."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from meterlake.operators.cleaning import clean_trips, duplicate_trip_keys, rejected_trip_rows
from meterlake.operators.enrichment import build_fact
from meterlake.operators.flagging import flag_trips, reversal_pairs
from meterlake.operators.staging import reconciled_trips, stage_trips
from meterlake.operators.zones import load_zone_lookup
from tests.rows import code_frames, negated, raw_frame, trip, zones_frame

T0 = dt.datetime(2025, 1, 15, 10, 0, 0)


def test_base_trip_key_totals_and_speed(spark):
    raw = raw_frame(spark, [trip()])
    row = reconciled_trips(raw).first()
    assert row.trip_id == "83f9aee1fd963faec90c40626873e7a4"
    assert row.calculated_total_amount == Decimal("29.75")
    assert row.payment_discrepancy == Decimal("0.00")
    codes = code_frames(spark)
    fact = build_fact(flag_trips(clean_trips(reconciled_trips(raw))), load_zone_lookup(zones_frame(spark)), **codes)
    f = fact.first()
    assert f.duration_time == dt.timedelta(minutes=30)
    assert f.average_speed == 10.0
    assert f.is_suspicious is False and f.is_returned is False
    assert f.vendor_name == "Alpha Meters, LLC"
    assert (f.pickup_zone, f.dropoff_zone) == ("Zone Ten", "Zone Twenty/Annex")


def test_key_keeps_position_of_nulls(spark):
    raw = raw_frame(spark, [trip(VendorID=None)])
    text = (
        stage_trips(raw)
        .select(
            F.concat_ws(
                "-",
                F.coalesce(F.col("vendor_id").cast("string"), F.lit("")),
                F.col("meter_on").cast("string"),
            ).alias("t")
        )
        .first()
        .t
    )
    assert text.startswith("-2025")
    assert stage_trips(raw).first().trip_id != stage_trips(raw_frame(spark, [trip()])).first().trip_id


def test_discrepancy_of_changed_and_missing_totals(spark):
    rows = reconciled_trips(raw_frame(spark, [trip(total_amount=32.25), trip(total_amount=None)])).collect()
    got = sorted((r.payment_discrepancy for r in rows), key=lambda v: (v is None, v))
    assert got == [Decimal("2.50"), None]
    assert all(r.calculated_total_amount == Decimal("29.75") for r in rows)


def test_cast_overflow_fails(spark):
    with pytest.raises(Exception):
        stage_trips(raw_frame(spark, [trip(trip_distance=1_000_000.0)])).collect()


@pytest.mark.parametrize(
    "changes, kept, reason",
    [
        ({}, True, None),
        ({"tpep_dropoff_datetime": T0}, False, "bad_times"),
        ({"tpep_dropoff_datetime": T0 - dt.timedelta(minutes=1)}, False, "bad_times"),
        ({"tpep_dropoff_datetime": None}, False, "bad_times"),
        ({"trip_distance": 0.0}, False, "bad_distance"),
        ({"trip_distance": 0.004}, False, "bad_distance"),
        ({"trip_distance": None}, False, "bad_distance"),
        ({"trip_distance": 499.99, "tpep_dropoff_datetime": T0 + dt.timedelta(hours=10)}, True, None),
        ({"trip_distance": 499.996, "tpep_dropoff_datetime": T0 + dt.timedelta(hours=10)}, False, "bad_distance"),
        ({"trip_distance": 500.0, "tpep_dropoff_datetime": T0 + dt.timedelta(hours=10)}, False, "bad_distance"),
        ({"trip_distance": 49.99}, True, None),
        ({"trip_distance": 50.0}, False, "too_fast"),
    ],
)
def test_outlier_rules(spark, changes, kept, reason):
    rec = reconciled_trips(raw_frame(spark, [trip(**changes)]))
    assert clean_trips(rec).count() == (1 if kept else 0)
    rejected = rejected_trip_rows(rec).collect()
    assert [r.reason for r in rejected] == ([] if kept else [reason])


def test_longest_valid_copy_wins(spark):
    rows = [trip(trip_distance=5.0), trip(trip_distance=6.0), trip(trip_distance=600.0), trip(trip_distance=6.0)]
    rec = reconciled_trips(raw_frame(spark, rows))
    out = clean_trips(rec).collect()
    assert len(out) == 1 and out[0].trip_distance == Decimal("6.00")
    dup = duplicate_trip_keys(rec).first()
    assert (dup.copies, dup.kept_distance, dup.min_distance, dup.distinct_distances) == (
        3,
        Decimal("6.00"),
        Decimal("5.00"),
        2,
    )


def _flags(spark, rows):
    flagged = flag_trips(clean_trips(reconciled_trips(raw_frame(spark, rows))))
    return sorted((r.total_amount, r.is_suspicious, r.is_returned) for r in flagged.collect())


def test_suspicious_rules(spark):
    cases = [
        ({"passenger_count": 0}, True),
        ({"passenger_count": None}, False),
        ({"fare_amount": 0.0, "payment_type": 1, "total_amount": 9.75}, True),
        ({"fare_amount": 0.0, "payment_type": 3, "total_amount": 9.75}, False),
        ({"fare_amount": 0.0, "payment_type": None, "total_amount": 9.75}, False),
        ({"fare_amount": None, "payment_type": 2, "total_amount": 9.75}, True),
        ({"fare_amount": -5.0, "payment_type": 2, "total_amount": 9.75}, False),
    ]
    for changes, expected in cases:
        assert _flags(spark, [trip(**changes)])[0][1] is expected, changes


def test_reversal_pairs_and_returned_flags(spark):
    base = trip()
    # A charge and its reversal: both kept, both returned, neither suspicious.
    assert [f[1:] for f in _flags(spark, [base, negated(base)])] == [(False, True), (False, True)]
    # The same pair with an unknown vendor is a group, but never flagged.
    pair = [trip(VendorID=None), negated(trip(VendorID=None))]
    assert [f[2] for f in _flags(spark, pair)] == [False, False]
    assert reversal_pairs(clean_trips(reconciled_trips(raw_frame(spark, pair)))).count() == 1
    # A third row with a zero fare breaks the pair.
    third_zero = trip(fare_amount=0.0, total_amount=9.75)
    assert [f[2] for f in _flags(spark, [base, negated(base), third_zero])] == [False, False, False]
    # A third row with no fare joins the pair.
    third_null = trip(fare_amount=None, total_amount=9.75)
    assert [f[2] for f in _flags(spark, [base, negated(base), third_null])] == [True, True, True]
    # Two zero fares with different totals also cancel out.
    zeros = [trip(fare_amount=0.0, total_amount=9.75), trip(fare_amount=0.0, total_amount=8.75)]
    assert [f[2] for f in _flags(spark, zeros)] == [True, True]
    pairs = reversal_pairs(clean_trips(reconciled_trips(raw_frame(spark, [base, negated(base)])))).first()
    assert (pairs.fare_sum, pairs.total_sum) == (Decimal("0.00"), Decimal("0.00"))


def test_rate_codes_and_labels(spark):
    rows = [
        trip(payment_type=0, RatecodeID=None, total_amount=1.0),
        trip(payment_type=0, RatecodeID=2, total_amount=2.0),
        trip(payment_type=1, RatecodeID=None, total_amount=3.0),
        trip(PULocationID=264, total_amount=4.0),
        trip(PULocationID=265, total_amount=5.0),
        trip(PULocationID=999, VendorID=5, store_and_fwd_flag="y", total_amount=6.0),
    ]
    codes = code_frames(spark)
    fact = build_fact(
        flag_trips(clean_trips(reconciled_trips(raw_frame(spark, rows)))),
        load_zone_lookup(zones_frame(spark)),
        **codes,
    )
    got = {float(r.total_amount): r for r in fact.collect()}
    assert (got[1.0].rate_code_id, got[1.0].rate_code_description) == (99, "Null/unknown")
    assert (got[2.0].rate_code_id, got[2.0].rate_code_description) == (99, "Null/unknown")
    assert (got[3.0].rate_code_id, got[3.0].rate_code_description) == (None, "No match")
    assert (got[4.0].pickup_borough, got[4.0].pickup_zone_status) == ("Unknown", "Zone unknown")
    assert (got[5.0].pickup_borough, got[5.0].pickup_zone_status) == (
        "Outside of service area",
        "Zone outside service area",
    )
    assert got[6.0].pickup_borough == "No zone match" and got[6.0].pickup_service_zone == "No zone match"
    assert got[6.0].vendor_name == "No match" and got[6.0].stored_flag_description == "No match"
    # A null label on a matched zone also becomes the default.
    assert got[4.0].pickup_service_zone == "Unknown"


def test_repeated_lookup_keys_do_not_multiply_trips(spark):
    codes = code_frames(spark)
    codes["vendors"] = codes["vendors"].unionByName(codes["vendors"])
    zones = zones_frame(spark).unionByName(zones_frame(spark))
    fact = build_fact(
        flag_trips(clean_trips(reconciled_trips(raw_frame(spark, [trip()])))), load_zone_lookup(zones), **codes
    )
    assert fact.count() == 1
