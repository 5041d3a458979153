"""The physical plans are the ones intended: built-in expressions only,
broadcast lookups, top-1 pruning before the shuffle, and
filters and column pruning reaching the Parquet scan."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re

from pyspark.sql import functions as F

from meterlake.operators import marts
from meterlake.operators.cleaning import clean_trips
from meterlake.operators.flagging import flag_trips
from meterlake.operators.staging import reconciled_trips
from meterlake.plans import inputs as I
from meterlake.plans import tables
from meterlake.plans.tables import flagged_from


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan(spark, small_dir):
    inputs = I.read_inputs(spark, small_dir)
    plan = _plan(I.fact(inputs))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("BroadcastHashJoin") >= 6
    assert "WindowGroupLimit" in plan


def test_generated_methods_are_small_enough_to_be_compiled(spark, small_dir):
    inputs = I.read_inputs(spark, small_dir)
    text = io.StringIO()
    # An adaptive plan has no generated code before it runs.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        with contextlib.redirect_stdout(text):
            reconciled_trips(inputs.raw).explain("codegen")
            I.fact(inputs).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", text.getvalue())]
    # The JVM never compiles longer methods.
    assert sizes and max(sizes) <= 8000, sizes


def test_lookback_reaches_the_scan(spark, small_dir):
    raw = I.read_inputs(spark, small_dir).raw
    bound = dt.datetime(2025, 1, 25)
    batch = clean_trips(reconciled_trips(raw.where(F.col("tpep_pickup_datetime") >= F.lit(bound).cast("timestamp_ntz"))))
    plan = _plan(batch)
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime), GreaterThanOrEqual(tpep_pickup_datetime" in plan


def test_report_reads_only_needed_columns(spark, small_dir):
    fact = I.fact(I.read_inputs(spark, small_dir))
    plan = _plan(marts.totals_by_hour(fact))
    # The hourly report needs neither labels nor flags, so no join to the code tables remains.
    assert "payment_types" not in plan and "meter_vendors" not in plan
    assert "file_month" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_staging_lets_filters_through_and_reads_few_columns(spark, small_dir):
    staged = reconciled_trips(I.read_inputs(spark, small_dir).raw)
    late = staged.where(F.col("meter_on") >= F.lit(dt.datetime(2025, 1, 25)).cast("timestamp_ntz"))
    plan = _plan(late.select("meter_on", "fare_amount"))
    assert "GreaterThanOrEqual(tpep_pickup_datetime" in plan
    assert "tip_amount" not in plan and "Exchange" not in plan


def test_returned_flags_take_one_shuffle(spark, small_dir):
    cleaned = clean_trips(reconciled_trips(I.read_inputs(spark, small_dir).raw))
    plan = _plan(flag_trips(cleaned))
    assert plan.count("Exchange") == _plan(cleaned).count("Exchange") + 1 and "Join" not in plan


def test_trips_are_cleaned_and_flagged_in_one_shuffle(spark, small_dir):
    plan = _plan(flagged_from(I.read_inputs(spark, small_dir).raw))
    assert plan.count("Exchange") == plan.count("Exchange rangepartitioning(tpep_pickup_datetime") == 1


def test_a_repair_compares_with_trips_cleaned_in_one_shuffle(spark, small_dir, monkeypatch):
    plans = []
    monkeypatch.setattr(tables, "differing_dates", lambda stored, wanted: plans.append(_plan(wanted)) or [])
    tables.repair_drift(tables.new_store(spark), I.read_inputs(spark, small_dir))
    cleaned = plans[0]
    assert cleaned.count("Exchange") == cleaned.count("Exchange rangepartitioning(tpep_pickup_datetime") == 1
