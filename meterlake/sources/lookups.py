"""The zone lookup and the four code tables (vendor, rate code, payment type, store flag)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.schemas import CODE_TABLE_SCHEMA, FLAG_TABLE_SCHEMA, RAW_ZONE_SCHEMA

# Code table name -> (dimension label, key column).
CODE_TABLES = {
    "meter_vendors": ("vendor", "id"),
    "rate_codes": ("rate_code", "id"),
    "payment_types": ("payment_type", "id"),
    "store_flags": ("store_flag", "flag"),
}


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone lookup (Parquet) with its explicit schema."""
    return spark.read.schema(RAW_ZONE_SCHEMA).parquet(path)


def read_zones_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone lookup from a headed CSV file with its explicit schema."""
    return spark.read.schema(RAW_ZONE_SCHEMA).csv(path, header=True)


def read_code_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one code table (Parquet) with a typed key and its description."""
    schema = FLAG_TABLE_SCHEMA if CODE_TABLES[table][1] == "flag" else CODE_TABLE_SCHEMA
    return spark.read.schema(schema).parquet(path)


def read_code_table_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one code table from a ``;``-delimited headed file.

    The semicolon keeps vendor names such as ``..., LLC`` whole.
    """
    schema = FLAG_TABLE_SCHEMA if CODE_TABLES[table][1] == "flag" else CODE_TABLE_SCHEMA
    return spark.read.schema(schema).csv(path, header=True, sep=";")


def code_dimensions(
    vendors: DataFrame, rate_codes: DataFrame, payment_types: DataFrame, store_flags: DataFrame
) -> DataFrame:
    """All four code tables as one typed ``(dimension, code, description)`` relation.

    Numeric ids are checked to fit ``smallint`` (an overflow fails the job) and
    written in plain digits; flags stay as stored.
    """
    parts = []
    for df, name in (
        (vendors, "meter_vendors"),
        (rate_codes, "rate_codes"),
        (payment_types, "payment_types"),
        (store_flags, "store_flags"),
    ):
        label, key = CODE_TABLES[name]
        code = F.col(key) if key == "flag" else F.col(key).cast("smallint").cast("string")
        parts.append(df.select(F.lit(label).alias("dimension"), code.alias("code"), "description"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
