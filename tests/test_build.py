"""The monthly run and its check suite on hand-built files; all rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from meterlake.operators import marts
from meterlake.plans.build import check_inputs, model_relations, publish_views, run_month
from meterlake.plans.reporting import FailedChecks
from meterlake.plans.tables import load_incremental, new_store
from tests.test_loading import FEB, FEB_ROWS, MAR_ROWS, _inputs, as_rows, at

GOOD = [at(dt.datetime(2025, 2, day, 9), total_amount=29.75, file_month=FEB) for day in (3, 4)]


def _run(spark, rows, **options):
    store = new_store(spark, "build-test")
    summary = run_month(spark, FEB, _inputs(spark, rows), f"{store.root}/raw", store, **options)
    return store, {(r.relation, r.check_name): r.failures for r in summary.where("status = 'fail'").collect()}, summary


def test_each_check_reports_and_damage_fails_the_right_ones(spark):
    _, usual, summary = _run(spark, GOOD)
    assert summary.count() == summary.select("relation", "check_name").distinct().count() == 93
    # Deliberately damaged: an unknown vendor, and a distance below zero.
    damaged = [*GOOD, at(dt.datetime(2025, 2, 5, 9), VendorID=5, file_month=FEB), at(dt.datetime(2025, 2, 6, 9), trip_distance=-1.0, file_month=FEB)]
    _, failing, _ = _run(spark, damaged)
    assert set(failing) - set(usual) == {
        ("yellow_trips", "accepted_values:VendorID"),
        ("yellow_trips", "relationship:VendorID"),
        ("yellow_trips", "not_negative:trip_distance"),
    }


def test_a_strict_run_stops_before_it_loads_a_damaged_file(spark):
    damaged = [*GOOD, at(dt.datetime(2025, 2, 5, 9), VendorID=5, file_month=FEB)]
    store = new_store(spark, "strict-test")
    with pytest.raises(FailedChecks):
        run_month(spark, FEB, _inputs(spark, damaged), f"{store.root}/raw", store, strict=True)
    assert not store.cleaned.runs()


def test_a_strict_run_that_fails_its_checks_publishes_nothing(spark, caplog):
    # The code tables hold codes that no trip uses, which fails three checks after the load.
    store = new_store(spark, "strict-test")
    with caplog.at_level("INFO", logger="meterlake"), pytest.raises(FailedChecks):
        run_month(spark, FEB, _inputs(spark, GOOD), f"{store.root}/raw", store, namespace="strict_space", strict=True)
    assert store.fact.runs() and not spark.catalog.databaseExists("strict_space")
    messages = [r.getMessage() for r in caplog.records]
    assert "source freshness" in messages[0] and "checks failed" in messages[-1]


def test_published_reports_show_later_loads(spark):
    store = new_store(spark, "live-test")
    load_incremental(store, _inputs(spark, FEB_ROWS))
    publish_views(spark, model_relations(store), "live_space")
    load_incremental(store, _inputs(spark, FEB_ROWS + MAR_ROWS))
    fact = store.fact.read()
    for name, (builder, _) in marts.REPORTS.items():
        live, expected = spark.table(f"live_space.{name}"), builder(fact)
        assert [(f.name, f.dataType) for f in live.schema] == [(f.name, f.dataType) for f in expected.schema], name
        assert as_rows(live) == as_rows(expected), name


def test_suite_reads_recent_dates_for_recent_checks(spark):
    old = at(dt.datetime(2024, 6, 1, 9), file_month=FEB)
    inputs = _inputs(spark, [old, *GOOD])
    x = check_inputs(inputs, load_incremental(new_store(spark), inputs))
    for recent in (x.recent_cleaned, x.recent_flagged, x.recent_fact):
        assert "PartitionFilters: [isnotnull(_date" in recent._jdf.queryExecution().executedPlan().toString()
        assert recent.count() == 2
