"""Stored tables: upserts, preferred copies, replaced dates, and writes that stop part way."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlake.sources.storage import DatedTable, new_workspace

SCHEMA = T.StructType(
    [T.StructField("k", T.StringType()), T.StructField("ts", T.TimestampNTZType()), T.StructField("v", T.LongType())]
)
D1, D2 = dt.datetime(2025, 1, 1, 8), dt.datetime(2025, 1, 2, 8)


@pytest.fixture
def table(spark):
    return DatedTable(spark, new_workspace(spark, "table-test"), SCHEMA, "ts")


def _rows(table):
    return sorted((tuple(r) for r in table.read().collect()), key=str)


def _put(table, rows, run="run", **options):
    table.upsert(table.spark.createDataFrame(rows, SCHEMA), ["k", "ts"], run, **options)


def test_upsert_replaces_keys_and_keeps_the_rest(table):
    assert _rows(table) == [] and table.latest() is None
    _put(table, [("a", D1, 1), ("b", D2, 1)], "first")
    untouched = table.read(dates=[D1.date()]).inputFiles()
    _put(table, [("b", D2, 2), ("c", D2, 1)], "second", since=D2.date(), window_start=D2)
    assert _rows(table) == [("a", D1, 1), ("b", D2, 2), ("c", D2, 1)]
    assert set(untouched) & set(table.read().inputFiles())
    assert table.latest() == D2 and table.read(since=dt.date(2025, 1, 2)).count() == 2
    assert table.runs() == {"first": None, "second": D2}


def test_preferred_copy_survives_replays(table):
    for v in (5, 3, 7, 7):
        _put(table, [("a", D1, v)], dates=[D1.date()], prefer=[F.desc("v")])
    assert _rows(table) == [("a", D1, 7)]


def test_null_key_parts_are_replaced(table):
    _put(table, [(None, D1, 3), ("a", D1, 1)])
    _put(table, [(None, D1, 5)], dates=[D1.date()])
    assert _rows(table) == [("a", D1, 1), (None, D1, 5)]


def test_replaced_dates_and_whole_tables(table, spark):
    table.overwrite(spark.createDataFrame([("a", D1, 1), ("b", D2, 1)], SCHEMA))
    table.replace_dates(spark.createDataFrame([("c", D1, 2)], SCHEMA), [D1.date(), D2.date()], "repair")
    assert _rows(table) == [("c", D1, 2)] and table.latest_date() == D1.date()
    table.overwrite(spark.createDataFrame([("z", D2, 0)], SCHEMA))
    assert _rows(table) == [("z", D2, 0)]
    assert spark.read.parquet(table.rows).count() == 1


def test_a_write_that_stops_is_completed_by_the_next(table, spark, monkeypatch):
    _put(table, [("a", D1, 1), ("b", D2, 1)])

    def stop(self, staged, emptied):
        # The worst moment: a date has lost its old rows and has no new ones yet.
        spark.createDataFrame([], SCHEMA).write.mode("overwrite").parquet(f"{self.rows}/_date=2025-01-01")
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(DatedTable, "_replace", stop)
        with pytest.raises(InterruptedError):
            _put(table, [("c", D1, 9), ("b", D2, 9)], "stopped")
    assert "stopped" not in table.runs()
    _put(table, [("d", D2, 4)], "next", since=D2.date())
    assert _rows(table) == [("a", D1, 1), ("b", D2, 9), ("c", D1, 9), ("d", D2, 4)]
    assert list(table.runs()) == ["run", "stopped", "next"]


def test_a_refresh_that_stops_must_be_run_again(table, spark, monkeypatch):
    rows = spark.createDataFrame([("a", D1, 1)], SCHEMA)

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(DatedTable, "_write", stop)
        with pytest.raises(InterruptedError):
            table.overwrite(rows)
    with pytest.raises(RuntimeError, match="run it again"):
        _put(table, [("b", D1, 1)])
    table.overwrite(rows)
    assert _rows(table) == [("a", D1, 1)]


def test_rows_are_written_without_sorting_them_by_date(table, spark):
    rows = spark.createDataFrame([("a", D2, 1), ("b", D1, 1), ("c", D2, 1)], SCHEMA)
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    store = spark._jsparkSession.sharedState().statusStore()
    first = store.executionsCount()
    table.overwrite(rows.coalesce(1), together=True)
    table.replace_dates(rows.coalesce(1), [], "again", together=True)
    done = store.executionsList()
    plans = [done.apply(i).physicalPlanDescription() for i in range(first, done.size())]
    writes = [p for p in plans if "WriteFiles" in p and "_date" in p]
    assert len(writes) == 3 and not any("Sort" in p for p in writes)
    assert _rows(table) == [("a", D2, 1), ("b", D1, 1), ("c", D2, 1)]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before
