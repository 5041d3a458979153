"""Incremental loads, full refresh and restart on hand-built monthly files."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from meterlake.plans.inputs import TripInputs
from meterlake.plans.tables import (
    full_refresh,
    load_incremental,
    lookback_bound,
    new_store,
    repair_drift,
    replace_reissued_file,
    update_from_file,
)
from meterlake.sources.storage import DatedTable
from meterlake.sources.trips import land_monthly_files
from tests.rows import code_frames, negated, raw_frame, trip, zones_frame

FEB = dt.date(2025, 2, 1)
MAR = dt.date(2025, 3, 1)


def at(day: dt.datetime, minutes: int = 30, **changes) -> dict:
    return trip(tpep_pickup_datetime=day, tpep_dropoff_datetime=day + dt.timedelta(minutes=minutes), **changes)


def _inputs(spark, rows):
    codes = code_frames(spark)
    return TripInputs(
        raw=raw_frame(spark, rows),
        raw_zones=zones_frame(spark),
        vendors=codes["vendors"],
        rate_codes=codes["rate_codes"],
        payment_types=codes["payment_types"],
        store_flags=codes["store_flags"],
    )


def test_lookback_bound():
    assert lookback_bound(None) is None
    assert lookback_bound(dt.datetime(2025, 2, 28, 10)) == dt.datetime(2025, 1, 25)
    assert lookback_bound(dt.datetime(2025, 2, 28, 0)) == dt.datetime(2025, 1, 24)


LATEST = at(dt.datetime(2025, 2, 28, 10), total_amount=50.0, file_month=FEB)
IN_WINDOW = at(dt.datetime(2025, 2, 10, 9), total_amount=40.0, file_month=FEB)
FEB_ROWS = [LATEST, IN_WINDOW]
MAR_ROWS = [
    at(dt.datetime(2025, 1, 25, 0), total_amount=11.0, file_month=MAR),
    at(dt.datetime(2025, 1, 24, 23, 59), total_amount=12.0, file_month=MAR),
    {**IN_WINDOW, "trip_distance": 7.0, "file_month": MAR},
    {**IN_WINDOW, "total_amount": 41.0, "file_month": MAR},
    {**negated(LATEST), "file_month": MAR},
]


def test_empty_target_loads_everything(spark):
    inputs = _inputs(spark, [at(dt.datetime(2024, 1, 1, 9), file_month=FEB), *FEB_ROWS])
    store = load_incremental(new_store(spark), inputs)
    assert store.cleaned.read().count() == 3


def test_restart_after_stop_equals_uninterrupted(spark, monkeypatch):
    inputs = _inputs(spark, FEB_ROWS + MAR_ROWS)
    expected = as_rows(load_incremental(new_store(spark), inputs).fact.read())
    replace, write = DatedTable._replace, DatedTable._write
    # Each table stops in the second month: before its rows are staged, and when some dates are already overwritten.
    for name in ("cleaned_trips", "trip_fact"):
        for method in ("_write", "_replace"):
            store = new_store(spark)

            def stop(table, *args):
                second = table.path.endswith(name) and len(table.runs()) == 1
                if second and method == "_replace":
                    replace(table, args[0], ["2025-02-10", "2025-02-28"])
                if second:
                    raise InterruptedError
                (replace if method == "_replace" else write)(table, *args)

            with monkeypatch.context() as patch:
                patch.setattr(DatedTable, method, stop)
                with pytest.raises(InterruptedError):
                    load_incremental(store, inputs)
            load_incremental(store, inputs)
            assert as_rows(store.fact.read()) == expected, (name, method)


def test_a_month_landed_again_is_loaded_again(spark):
    store = load_incremental(new_store(spark), _inputs(spark, FEB_ROWS))
    added = at(dt.datetime(2025, 2, 20, 9), total_amount=33.0, file_month=FEB)
    landed = _inputs(spark, [*FEB_ROWS, added])
    assert load_incremental(store, landed).fact.read().count() == 2
    assert load_incremental(store, landed, again=[FEB]).cleaned.read().count() == 3
    assert store.fact.read().count() == 3


def test_plain_monthly_files_get_their_month(spark, tmp_path):
    from meterlake.sources.trips import land_monthly_file, read_raw_table

    trips = raw_frame(spark, FEB_ROWS).drop("file_month")
    trips.write.parquet(f"{tmp_path}/new")
    trips.drop("cbd_congestion_fee").write.parquet(f"{tmp_path}/old")
    land_monthly_file(spark, f"{tmp_path}/old", dt.date(2024, 12, 15), f"{tmp_path}/raw")
    land_monthly_file(spark, f"{tmp_path}/new", FEB, f"{tmp_path}/raw")
    rows = read_raw_table(spark, f"{tmp_path}/raw").collect()
    assert sorted((r.file_month, r.cbd_congestion_fee) for r in rows if r.file_month == FEB) == [(FEB, 0.75)] * 2
    assert [r.cbd_congestion_fee for r in rows if r.file_month == dt.date(2024, 12, 1)] == [None, None]


def as_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_repair_equals_a_refresh_and_leaves_the_rest(spark):
    inputs = _inputs(spark, FEB_ROWS + MAR_ROWS)
    store = load_incremental(new_store(spark), inputs)
    untouched = set(store.fact.read().inputFiles())
    repair_drift(store, inputs)
    refreshed = full_refresh(new_store(spark), inputs)
    assert as_rows(store.fact.read()) == as_rows(refreshed.fact.read())
    assert as_rows(store.cleaned.read()) == as_rows(refreshed.cleaned.read())
    files = set(store.fact.read().inputFiles())
    assert any("2025-02-28" in f for f in files & untouched)

    repair_drift(store, inputs)
    assert set(store.fact.read().inputFiles()) == files


def test_lasting_tables_take_file_after_file(spark, tmp_path):
    # Made-up deliveries: one meter runs years ahead, and March comes twice.
    ahead = at(dt.datetime(2079, 5, 1, 9), total_amount=70.0)
    inputs = _inputs(spark, [])
    store = new_store(spark)

    def deliver(name, month, rows):
        raw_frame(spark, rows).drop("file_month").write.parquet(f"{tmp_path}/{name}")
        update_from_file(store, inputs, f"{tmp_path}/{name}", month, f"{tmp_path}/raw")
        return sorted(float(r.total_amount) for r in store.fact.read().collect())

    assert deliver("feb", FEB, [*FEB_ROWS, ahead]) == [40, 50, 70]
    march = at(dt.datetime(2025, 3, 9, 9), total_amount=60.0)
    assert deliver("mar", MAR, [march]) == [40, 50, 60, 70]
    added = at(dt.datetime(2025, 3, 2, 9), total_amount=61.0)
    assert deliver("mar-again", MAR, [march, added]) == [40, 50, 60, 61, 70]


def test_a_reissued_file_takes_the_old_ones_place(spark):
    inputs = _inputs(spark, FEB_ROWS + MAR_ROWS)
    raw_table = f"{new_store(spark).root}/raw"
    land_monthly_files(spark, inputs.raw, raw_table)
    store = full_refresh(new_store(spark), inputs)
    files = set(store.fact.read().inputFiles())
    # Made-up new delivery of February: the trip that March reverses is missing.
    reissued = _inputs(spark, [IN_WINDOW, *MAR_ROWS])
    february = raw_frame(spark, [IN_WINDOW])
    replace_reissued_file(store, inputs, february, FEB, raw_table)
    expected = full_refresh(new_store(spark), reissued)
    assert as_rows(store.fact.read()) == as_rows(expected.fact.read())
    assert as_rows(store.cleaned.read()) == as_rows(expected.cleaned.read())
    after = set(store.fact.read().inputFiles())
    assert any("2025-02-10" in f for f in files & after)
    replace_reissued_file(store, inputs, february, FEB, raw_table)
    assert set(store.fact.read().inputFiles()) == after


def test_a_load_after_a_refresh_takes_new_files_only(spark):
    store = full_refresh(new_store(spark), _inputs(spark, FEB_ROWS))
    load_incremental(store, _inputs(spark, FEB_ROWS + MAR_ROWS))
    for table in (store.cleaned, store.fact):
        windows = table.runs()
        assert windows["2025-02-01"] is None and windows["2025-03-01"] == dt.datetime(2025, 1, 24, 10)


def test_monthly_loads_write_each_date_once_from_raw_rows(spark, monkeypatch):
    written, write = [], DatedTable._write

    def noted(table, df, path, *args):
        written.append((path.removeprefix(table.path), {f.rsplit("/", 1)[0] for f in df.inputFiles() if table.path in f}))
        write(table, df, path, *args)

    monkeypatch.setattr(DatedTable, "_write", noted)
    load_incremental(new_store(spark), _inputs(spark, FEB_ROWS + MAR_ROWS))
    # Two months in two tables: nothing is staged, and no table reads its own rows.
    assert written == [("/rows", set())] * 4


def test_stored_trips_without_a_raw_file_stay(spark):
    store = load_incremental(new_store(spark), _inputs(spark, FEB_ROWS))
    load_incremental(store, _inputs(spark, MAR_ROWS))
    for table in (store.cleaned, store.fact):
        assert {40.0, 41.0, 50.0, -50.0} <= {float(r.total_amount) for r in table.read().collect()}


def test_a_stopped_load_must_be_repeated_before_others(spark, monkeypatch):
    inputs = _inputs(spark, FEB_ROWS + MAR_ROWS)
    store = load_incremental(new_store(spark), _inputs(spark, FEB_ROWS))

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(DatedTable, "_replace", stop)
        with pytest.raises(InterruptedError):
            load_incremental(store, inputs)
    with pytest.raises(RuntimeError, match="2025-03-01 .* run it again"):
        repair_drift(store, inputs)
    assert as_rows(load_incremental(store, inputs).fact.read()) == as_rows(load_incremental(new_store(spark), inputs).fact.read())
