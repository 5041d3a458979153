"""Approximate jobs stay within their promised error of the exact answer."""

from __future__ import annotations

from tests.compare import duck_rows

from meterlake.plans import jobs


def test_distinct_trips_within_five_percent(spark, medium_dir):
    got = {(r.date, r.meter_on_zone_id): r.approx_trips for r in jobs.approx_distinct_trips_by_zone_day(spark, medium_dir).collect()}
    _, exact = duck_rows(
        medium_dir,
        """
        WITH staged AS (
            SELECT CAST(tpep_pickup_datetime AS DATE) AS date, CAST(PULocationID AS SMALLINT) AS zone,
                   md5(concat_ws('-', coalesce(CAST(VendorID AS VARCHAR), ''), coalesce(CAST(tpep_pickup_datetime AS VARCHAR), ''),
                       coalesce(CAST(tpep_dropoff_datetime AS VARCHAR), ''), coalesce(CAST(PULocationID AS VARCHAR), ''),
                       coalesce(CAST(DOLocationID AS VARCHAR), ''), coalesce(CAST(total_amount AS VARCHAR), ''))) AS trip_id
            FROM yellow_trips WHERE tpep_pickup_datetime IS NOT NULL
        )
        SELECT date, zone, count(DISTINCT trip_id) FROM staged GROUP BY ALL
        """,
    )
    assert len(got) == len(exact)
    for date, zone, n in exact:
        assert abs(got[(date, zone)] - n) <= 0.05 * n, (date, zone, n, got[(date, zone)])


def test_fare_quantiles_within_two_percent(spark, medium_dir):
    fact = jobs.build_trip_fact(spark, medium_dir)
    got = {r.report_year_month: r for r in jobs.approx_fare_quantiles_by_month(spark, medium_dir).collect()}
    rows = fact.where("fare_amount IS NOT NULL").selectExpr(
        "cast(trunc(to_date(meter_on), 'month') as timestamp_ntz) m", "cast(fare_amount as double) f"
    ).collect()
    by_month: dict = {}
    for r in rows:
        by_month.setdefault(r.m, []).append(r.f)
    assert set(by_month) == set(got)
    import math

    for m, fares in by_month.items():
        fares.sort()
        for q, col in ((0.5, "fare_p50"), (0.9, "fare_p90"), (0.99, "fare_p99")):
            exact = fares[max(0, math.ceil(q * len(fares)) - 1)]
            assert abs(getattr(got[m], col) - exact) <= 0.02 * abs(exact), (m, q, exact, getattr(got[m], col))


def test_top_zones_shares(spark, medium_dir):
    got = {r.PULocationID: r.approx_share for r in jobs.approx_top_pickup_zones(spark, medium_dir).collect()}
    _, rows = duck_rows(
        medium_dir,
        "SELECT PULocationID, count(*) / (SELECT count(*) FROM yellow_trips) FROM yellow_trips "
        "WHERE PULocationID IS NOT NULL GROUP BY 1",
    )
    for zone, share in rows:
        if share >= 0.01:
            assert abs(got[zone] - share) <= 0.05 * share
        if share < 0.005:
            assert zone not in got
