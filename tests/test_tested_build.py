"""Builds that stop at bad data, on hand-built files; all rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterlake.operators import marts
from meterlake.plans import tested_build as build
from meterlake.plans.inputs import TripInputs
from tests.rows import code_frames, raw_frame, zones_frame
from tests.test_loading import FEB, at


def _sound(spark, days, **changes):
    """Inputs that pass every check: the code tables hold only what the trips use."""
    rows = [at(dt.datetime(2025, 2, day, 9), total_amount=29.75, file_month=FEB, **changes) for day in days]
    codes = code_frames(spark)
    return TripInputs(
        raw_frame(spark, rows),
        zones_frame(spark).fillna("N/A", ["service_zone"]),
        codes["vendors"].where("id = 1"),
        codes["rate_codes"].where("id = 1"),
        codes["payment_types"],
        codes["store_flags"].where("flag = 'N'"),
    )


def _report(rows):
    return {r.relation: (r.status, r.published_rows) for r in rows.collect()}


def test_bad_input_leaves_published_content_as_it_was(spark, monkeypatch, caplog):
    space = "tested_space"
    first = _report(build.tested_build(spark, _sound(spark, [3, 4]), space))
    assert len(first) == 9 and {status for status, _ in first.values()} == {"published"}
    assert first["trip_fact"] == first["cleaned_trips"] == ("published", 2)

    # A distance below zero: the trips fail, so only the zones are built.
    with caplog.at_level("INFO", logger="meterlake"), pytest.raises(build.FailedBuild) as failed:
        build.tested_build(spark, _sound(spark, [5, 6, 7], trip_distance=-1.0), space)
    second = _report(failed.value.report)
    assert {name for name, (status, _) in second.items() if status == "published"} == {"zones"}
    assert {name: n for name, (_, n) in second.items()} == {name: n for name, (_, n) in first.items()}
    messages = [r.getMessage() for r in caplog.records]
    assert "source freshness" in messages[0] and "not_negative:trip_distance=3" in messages[-1]

    # A report that breaks its own rule fails alone and keeps its earlier rows.
    builder, keys = marts.REPORTS["totals_by_hour"]
    broken = {**marts.REPORTS, "totals_by_hour": (lambda fact: builder(fact).withColumn("hour", F.lit(25)), keys)}
    monkeypatch.setattr(marts, "REPORTS", broken)
    with pytest.raises(build.FailedBuild) as failed:
        build.tested_build(spark, _sound(spark, [8, 9, 10]), space)
    third = _report(failed.value.report)
    assert third["totals_by_hour"] == ("failed", 1) and third["trip_fact"] == ("published", 3)
    assert spark.table(f"{space}.totals_by_hour").first().hour == 9


def test_a_first_build_without_sound_trips_publishes_no_trips(spark):
    with pytest.raises(build.FailedBuild) as failed:
        build.tested_build(spark, _sound(spark, [3], VendorID=5), "tested_empty")
    assert _report(failed.value.report)["trip_fact"] == ("skipped", 0)
