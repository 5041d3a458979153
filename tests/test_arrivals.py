"""Reports on when trips arrive, and the checks of single files; all rows are made up
for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from meterlake.operators.cleaning import clean_trips
from meterlake.operators.file_gate import file_checks
from meterlake.operators.flagging import flag_trips
from meterlake.operators.rides import peak_trips_in_progress_by_day
from meterlake.operators.staging import stage_trips
from meterlake.plans.inputs import TripInputs, code_parents
from meterlake.plans.reporting import FailedChecks, require_passed
from tests.rows import code_frames, raw_frame, trip, zones_frame

JAN, FEB, MAR = (dt.date(2025, m, 1) for m in (1, 2, 3))


def ride(day, hour=10, minutes=30, month=1, **changes):
    start = dt.datetime(2025, month, day, hour)
    return trip(tpep_pickup_datetime=start, tpep_dropoff_datetime=start + dt.timedelta(minutes=minutes), **changes)


def test_peaks_across_midnight_and_quiet_days(spark):
    rows = [
        ride(1, 23, 60), ride(1, 23, 120, PULocationID=11), ride(2, 1, 60),  # one ends at midnight, one at 1:00
        ride(5, 12, 3 * 1440),
    ]
    found = peak_trips_in_progress_by_day(stage_trips(raw_frame(spark, rows))).collect()

    def at(day, hour=0):
        return dt.datetime(2025, 1, day, hour)

    assert sorted((r.date.day, r.rides, r.peak_rides, r.peak_time) for r in found) == [
        (1, 2, 2, at(1, 23)), (2, 2, 1, at(2)), (5, 1, 1, at(5, 12)), (6, 1, 1, at(6)), (7, 1, 1, at(7)), (8, 1, 1, at(8)),
    ]


def test_each_file_is_checked_alone(spark):
    raw = raw_frame(
        spark,
        [
            ride(1),
            ride(1, file_month=FEB, VendorID=5, trip_distance=-1.0),
            ride(2, file_month=FEB, PULocationID=999, RatecodeID=None),
            ride(3, file_month=FEB, payment_type=0, RatecodeID=None),
        ],
    )
    inputs = TripInputs(raw, zones_frame(spark), **code_frames(spark))
    report = file_checks(raw, code_parents(inputs))
    rows = report.collect()
    assert len(rows) == 2 * 34
    assert {(r.file_month, r.check_name, r.column_name, r.failures) for r in rows if r.status == "fail"} == {
        (FEB, "accepted_values", "VendorID", 1),
        (FEB, "relationship", "VendorID", 1),
        (FEB, "not_negative", "trip_distance", 1),
        (FEB, "relationship", "PULocationID", 1),
        (FEB, "not_null", "RatecodeID", 1),
    }
    require_passed(report.where("file_month = '2025-01-01'"))
    with pytest.raises(FailedChecks, match="VendorID"):
        require_passed(report)
