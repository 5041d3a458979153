"""The reports over a few hand-built fact rows, with nulls, ties and the turn of
an ISO year.  All values are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from meterlake.operators import marts
from meterlake.schemas import SUMMED_COLUMNS
from tests.rows import fact_frame

DEC, JAN, FEB, APR = (dt.datetime(y, m, 1) for y, m in ((2024, 12), (2025, 1), (2025, 2), (2025, 4)))


def _keyed(report, keys: int, columns: list[str] | None = None) -> dict:
    """Rows by their first ``keys`` columns, or these against ``columns``."""
    rows = [tuple(r) for r in report.select(*report.columns[:keys], *(columns or report.columns[keys:])).collect()]
    found = {r[:keys]: r[keys:] for r in rows}
    assert len(found) == len(rows)
    return found


def _turn_of_year(spark):
    def row(on, borough, fare, total):
        return {"meter_on": on, "pickup_borough": borough, "pickup_zone": "z", "fare_amount": fare, "total_amount": total}

    return fact_frame(
        spark,
        [
            row(dt.datetime(2024, 12, 29, 23, 59, 59), "A", 10, 12),
            row(dt.datetime(2024, 12, 30, 0, 0), "A", 5, None),
            row(dt.datetime(2024, 12, 31, 23, 30), "A", None, 7),
            row(dt.datetime(2025, 1, 1, 0, 30), "A", "-5.25", 1),
            row(dt.datetime(2025, 1, 1, 0, 45), None, None, None),
        ],
    )


def test_revenue_by_day_week_hour_and_weekday(spark):
    fact = _turn_of_year(spark)
    sums = ["total_fare_amount", "total_amount"]
    refund = Decimal("-5.25")
    assert _keyed(marts.daily_totals_by_pickup_zone(fact), 4, ["total_trips", *sums]) == {
        (DEC, dt.date(2024, 12, 29), "A", "z"): (1, 10, 12),
        (DEC, dt.date(2024, 12, 30), "A", "z"): (1, 5, None),
        (DEC, dt.date(2024, 12, 31), "A", "z"): (1, None, 7),
        (JAN, dt.date(2025, 1, 1), "A", "z"): (1, refund, 1),
        (JAN, dt.date(2025, 1, 1), None, "z"): (1, None, None),
    }
    # Monday, 30 December 2024, begins the first ISO week of 2025.
    assert _keyed(marts.weekly_totals_by_pickup_zone(fact), 3, ["total_trips", *sums]) == {
        (202452, "A", "z"): (1, 10, 12),
        (202501, "A", "z"): (3, Decimal("-0.25"), 8),
        (202501, None, "z"): (1, None, None),
    }
    assert _keyed(marts.totals_by_hour(fact), 2, sums) == {
        (DEC, 23): (10, 19), (DEC, 0): (5, None), (JAN, 0): (refund, 1),
    }
    assert _keyed(marts.totals_by_weekday(fact), 2, sums) == {
        (DEC, 7): (10, 12), (DEC, 1): (5, None), (DEC, 2): (None, 7), (JAN, 3): (refund, 1),
    }


def test_every_sum_comes_from_its_own_column(spark):
    values = {c: k for k, c in enumerate(SUMMED_COLUMNS, 1)}
    fact = fact_frame(spark, [{"meter_on": JAN, **values}, {"meter_on": JAN, **values}])
    for builder in (
        marts.daily_totals_by_pickup_zone, marts.weekly_totals_by_pickup_zone, marts.totals_by_hour, marts.totals_by_weekday,
    ):
        row = builder(fact).first().asDict()
        found = {c: row.get(f"total_{c}", row.get(c)) for c in SUMMED_COLUMNS}
        assert found == {c: 2 * v for c, v in values.items()}, builder.__name__


def test_discrepancies_count_missing_totals(spark):
    def row(vendor, total, calculated, gap):
        return {
            "meter_on": JAN, "vendor_id": vendor, "total_amount": total, "calculated_total_amount": calculated,
            "payment_discrepancy": gap,
        }

    fact = fact_frame(
        spark,
        [row(1, 10, 10, 0), row(1, 11, 10, 1), row(1, None, 10, None), row(None, "-0.01", "-0.01", 0), row(None, "-0.02", "-0.02", 0)],
    )
    found = {r.vendor_id: tuple(r)[7:] for r in marts.discrepancy_report(fact).collect()}
    # Means that end in half a cent are rounded away from zero.
    assert {k: tuple(None if v is None else float(v) for v in row) for k, row in found.items()} == {
        1: (2, 3, 0.6667, 10.5, 10, 0, 1, 0.5),
        None: (0, 2, 0, -0.02, -0.02, 0, 0, 0),
    }


def test_flag_shares(spark):
    flags = [(1, True, True), (1, False, True), (1, False, False), (2, False, False)]
    fact = fact_frame(spark, [{"meter_on": JAN, "vendor_id": v, "is_suspicious": s, "is_returned": r} for v, s, r in flags])
    found = {r.vendor_id: tuple(r)[7:] for r in marts.quality_flag_report(fact).collect()}
    assert found == {1: (3, 1, 0.3333, 2, 0.6667), 2: (1, 0, 0, 0, 0)}
