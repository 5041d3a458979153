"""Readers of lookup files and the publication of models by name."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import types as T

from meterlake.plans.build import publish_views
from meterlake.sources.lookups import code_dimensions, read_code_table_csv, read_zones_csv
from meterlake.sources.storage import DatedTable, new_workspace


def _write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_semicolon_code_files_keep_commas(spark):
    # Small code files made up for the test.
    folder = tempfile.mkdtemp(prefix="meterlake-codes-")
    vendors = read_code_table_csv(
        spark, _write(folder, "vendors.csv", "id;description\n1;Alpha Meters, LLC\n2;Beta, Inc.\n"), "meter_vendors"
    )
    rates = read_code_table_csv(spark, _write(folder, "rates.csv", "id;description\n99;Null/unknown\n"), "rate_codes")
    payments = read_code_table_csv(spark, _write(folder, "pay.csv", "id;description\n0;Flex fare trip\n"), "payment_types")
    flags = read_code_table_csv(spark, _write(folder, "flags.csv", "flag;description\nY;store and forward trip\n"), "store_flags")
    got = sorted(tuple(r) for r in code_dimensions(vendors, rates, payments, flags).collect())
    assert got == [
        ("payment_type", "0", "Flex fare trip"),
        ("rate_code", "99", "Null/unknown"),
        ("store_flag", "Y", "store and forward trip"),
        ("vendor", "1", "Alpha Meters, LLC"),
        ("vendor", "2", "Beta, Inc."),
    ]


def test_zone_csv_keeps_labels_exactly(spark):
    # A small zone file made up for the test.
    folder = tempfile.mkdtemp(prefix="meterlake-zones-")
    path = _write(
        folder,
        "zones.csv",
        'locationid,borough,zone,service_zone\n1,Isle,"North/South Ørsted Pier",Airports\n264,Unknown,NV,\n',
    )
    rows = sorted(tuple(r) for r in read_zones_csv(spark, path).collect())
    assert rows == [(1, "Isle", "North/South Ørsted Pier", "Airports"), (264, "Unknown", "NV", None)]


def test_publish_views_by_name(spark):
    query = "SELECT id AS x FROM range(1, 3)"
    for given, namespace in ((None, None), ("  test_space ", "test_space")):
        got = {(r.namespace, r.name): r.rows for r in publish_views(spark, {"sample_model": query}, given).collect()}
        assert got == {(namespace, "sample_model"): 2}
    assert spark.sql("SELECT sum(x) FROM sample_model").first()[0] == 3
    assert spark.sql("SELECT count(*) FROM test_space.sample_model").first()[0] == 2


def test_published_tables_show_later_writes(spark):
    schema = T.StructType([T.StructField("at", T.TimestampNTZType()), T.StructField("x", T.IntegerType())])
    table = DatedTable(spark, f"{new_workspace(spark, 'views')}/events", schema, "at")
    assert publish_views(spark, {"events": table.as_query()}).first().rows == 0
    table.overwrite(spark.createDataFrame([(dt.datetime(2025, 1, 1, 9), 1), (dt.datetime(2025, 1, 2, 9), 2)], schema))
    for namespace, name in ((None, "events"), ("view_space", "view_space.events")):
        publish_views(spark, {"events": table.as_query()}, namespace)
        assert spark.table(name).schema["at"].dataType == T.TimestampNTZType()
    day = dt.date(2025, 1, 2)
    table.replace_dates(spark.createDataFrame([(dt.datetime(2025, 1, 2, 9), 3)], schema), [day], "later")
    for name in ("events", "view_space.events"):
        assert sorted(r.x for r in spark.table(name).collect()) == [1, 3]
