"""Small hand-built trip rows for unit tests: one ordinary trip and variations.

All values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from meterlake.schemas import CODE_TABLE_SCHEMA, FACT_SCHEMA, FLAG_TABLE_SCHEMA, RAW_TRIP_COLUMNS, RAW_TRIP_SCHEMA, RAW_ZONE_SCHEMA

BASE = {
    "VendorID": 1,
    "tpep_pickup_datetime": dt.datetime(2025, 1, 15, 10, 0, 0),
    "tpep_dropoff_datetime": dt.datetime(2025, 1, 15, 10, 30, 0),
    "passenger_count": 1,
    "trip_distance": 5.0,
    "RatecodeID": 1,
    "store_and_fwd_flag": "N",
    "PULocationID": 10,
    "DOLocationID": 20,
    "payment_type": 1,
    "fare_amount": 20.0,
    "extra": 1.0,
    "mta_tax": 0.5,
    "tip_amount": 4.0,
    "tolls_amount": 0.0,
    "improvement_surcharge": 1.0,
    "congestion_surcharge": 2.5,
    "Airport_fee": 0.0,
    "cbd_congestion_fee": 0.75,
    "total_amount": 29.75,
    "file_month": dt.date(2025, 1, 1),
}

MONEY = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "Airport_fee",
    "cbd_congestion_fee",
    "total_amount",
]


def trip(**changes) -> dict:
    row = dict(BASE)
    row.update(changes)
    return row


def negated(row: dict) -> dict:
    """The same trip with all ten money columns negated (a reversal)."""
    out = dict(row)
    for c in MONEY:
        if out[c] is not None:
            out[c] = -out[c]
    return out


def raw_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame([tuple(r[c] for c in RAW_TRIP_COLUMNS) for r in rows], RAW_TRIP_SCHEMA)


def zones_frame(spark: SparkSession, rows: list[tuple] | None = None) -> DataFrame:
    rows = rows or [
        (10, "Borough A", "Zone Ten", "Core Zone"),
        (20, "Borough B", "Zone Twenty/Annex", "Outer Zone"),
        (132, "Borough C", "Big Airport", "Airports"),
        (264, "Unknown", "NV", None),
        (265, "N/A", "Outside", None),
    ]
    return spark.createDataFrame(rows, RAW_ZONE_SCHEMA)


def code_frames(spark: SparkSession) -> dict[str, DataFrame]:
    return {
        "vendors": spark.createDataFrame(
            [(1, "Alpha Meters, LLC"), (2, "Beta Fares, Inc."), (6, "Gamma Co."), (7, "Delta, Ltd.")],
            CODE_TABLE_SCHEMA,
        ),
        "rate_codes": spark.createDataFrame(
            [(1, "Standard rate"), (2, "Airport flat fare"), (3, "Other"), (4, "County"), (5, "Negotiated fare"),
             (6, "Group ride"), (99, "Null/unknown")],
            CODE_TABLE_SCHEMA,
        ),
        "payment_types": spark.createDataFrame(
            [(0, "Flex fare trip"), (1, "Credit card"), (2, "Cash"), (3, "No charge"), (4, "Dispute"),
             (5, "Unknown"), (6, "Voided trip")],
            CODE_TABLE_SCHEMA,
        ),
        "store_flags": spark.createDataFrame(
            [("Y", "store and forward trip"), ("N", "not a store and forward trip")], FLAG_TABLE_SCHEMA
        ),
    }


def fact_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Fact rows with the given columns; all others are null."""
    types = {f.name: f.dataType for f in FACT_SCHEMA}

    def value(row: dict, c: str):
        v = row.get(c)
        return Decimal(str(v)) if v is not None and isinstance(types[c], T.DecimalType) else v

    return spark.createDataFrame([tuple(value(r, c) for c in FACT_SCHEMA.fieldNames()) for r in rows], FACT_SCHEMA)
