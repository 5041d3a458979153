"""Exact rounding, key text and time buckets against brute-force Python."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from meterlake.functions import (
    double_key_text,
    hour_start,
    iso_day_of_week,
    iso_year_week,
    ratio_half_away,
    to_money,
    whole_seconds_between,
)


def exact_cents(x: float) -> Decimal:
    # Decimal(float) is the exact binary value; quantize rounds half away from zero.
    return Decimal(x).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def test_money_rounds_exact_double_half_away(spark):
    random.seed(7)
    values = [1.005, 1.115, 2.675, 0.285, -1.115, 0.005, 0.015, 499.996, 499.995, 1.125, -1.125, 0.0, -0.0]
    values += [round(random.uniform(-2000, 2000), 3) for _ in range(3000)]
    values += [random.uniform(-2000, 2000) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(to_money("x")).collect()]
    for v, g in zip(values, got):
        assert g == exact_cents(v), (v, g)


def test_money_fails_on_overflow_nan_and_infinity(spark):
    import pytest

    df = spark.createDataFrame([(1_000_000.0,)], "x double")
    with pytest.raises(Exception):
        df.select(to_money("x")).collect()
    for bad in (float("nan"), float("inf"), float("-inf")):
        df = spark.createDataFrame([(1.0, bad)], "x double, y double")
        with pytest.raises(Exception):
            df.select(to_money("x"), to_money("y")).collect()


def test_key_text_of_doubles(spark):
    values = [29.75, 10.0, -29.75, 0.0001, 0.0005, 12345678.5, 0.1 + 0.2, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(double_key_text(F.col("x"))).collect()]
    assert got == ["29.75", "10.0", "-29.75", "0.0001", "0.0005", "12345678.5", "0.30000000000000004", None]


def test_whole_seconds_ignore_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame(
            [(dt.datetime(2025, 3, 9, 1, 50), dt.datetime(2025, 3, 9, 3, 10)),
             (dt.datetime(2024, 11, 3, 0, 50), dt.datetime(2024, 11, 3, 3, 10))],
            "a timestamp_ntz, b timestamp_ntz",
        )
        got = [r[0] for r in df.select(whole_seconds_between(F.col("a"), F.col("b"))).collect()]
        assert got == [80 * 60, 140 * 60]
        hours = [r[0] for r in df.select(hour_start(F.col("a"))).collect()]
        assert hours == [dt.datetime(2025, 3, 9, 1, 0), dt.datetime(2024, 11, 3, 0, 0)]
    finally:
        spark.conf.unset("spark.sql.session.timeZone")


def test_iso_week_and_day(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 12, 30, 9),), (dt.datetime(2021, 1, 3, 9),)], "t timestamp_ntz"
    )
    got = [tuple(r) for r in df.select(iso_year_week(F.col("t")), iso_day_of_week(F.col("t"))).collect()]
    assert got == [(202501, 1), (202053, 7)]


def test_ratio_rounds_exact_ties_away_from_zero(spark):
    cases = [(1, 8, 4), (1, 32, 4), (1, 20000, 4), (-1, 20000, 4), (2, 3, 4), (5, 0, 4), (None, 3, 4), (1, 400, 2)]
    df = spark.createDataFrame([(a, b) for a, b, _ in cases], "a long, b long")
    got = [r[0] for r in df.select(ratio_half_away(F.col("a"), F.col("b"), 4)).collect()]
    expected = []
    for a, b, _ in cases:
        if a is None or b == 0:
            expected.append(None)
        else:
            q = (Decimal(a) / Decimal(b)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
            expected.append(float(q))
    assert got == expected
