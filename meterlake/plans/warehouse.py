"""The stored tables for one snapshot of the input tables.

Reports are served from the stored fact, as a warehouse would: the cleaned
table and the fact are built once per snapshot of the inputs (a full refresh)
and every report job reads them instead of re-deriving them from raw rows.  A
snapshot is identified by the input files' paths, sizes and modification times
and by the version of the rules, so changed inputs or rules get tables of their
own.  The cleaned table depends on the raw trips alone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.operators.quality import RECENT_DAYS
from meterlake.plans.inputs import TripInputs, read_inputs
from meterlake.plans.tables import TripStore, refresh_cleaned, refresh_fact
from meterlake.sources.storage import DatedTable, shared_root

# Raise this whenever staging, cleaning, flagging or enrichment give other rows or columns.
RULES_VERSION = 3

LOOKUP_TABLES = ["taxi_zones", "meter_vendors", "rate_codes", "payment_types", "store_flags"]


def snapshot_id(spark: SparkSession, data_dir: str, tables: Sequence[str]) -> str:
    """Digest of every input file's path, size and modification time.

    Spark lists the files and hashes them; their contents are not read.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load([f"{data_dir.rstrip('/')}/{t}.parquet" for t in tables])
        .select(F.xxhash64("path", "length", "modificationTime").alias("file"))
    )
    n, mixed, total = files.agg(
        F.count("file"), F.hex(F.bit_xor("file")), F.hex(F.bit_xor(F.xxhash64("file")))
    ).first()
    return f"v{RULES_VERSION}-{n}-{mixed}{total}".lower()


def _built(table: DatedTable, build: Callable[[], None]) -> None:
    if not table.runs():
        build()


def _cleaned_root(spark: SparkSession, data_dir: str) -> str:
    return f"{shared_root(spark)}/meterlake/warehouse/{snapshot_id(spark, data_dir, ['yellow_trips'])}"


def _with_cleaned(spark: SparkSession, root: str, cleaned_root: str, inputs: TripInputs) -> TripStore:
    store = TripStore(spark, root, cleaned_root)
    _built(store.cleaned, lambda: refresh_cleaned(store, inputs))
    return store


def stored_tables(spark: SparkSession, data_dir: str, inputs: TripInputs | None = None) -> TripStore:
    """The cleaned and fact tables for the current input snapshot, built the first
    time they are asked for."""
    inputs = inputs or read_inputs(spark, data_dir)
    cleaned_root = _cleaned_root(spark, data_dir)
    root = f"{cleaned_root}/{snapshot_id(spark, data_dir, LOOKUP_TABLES)}"
    store = _with_cleaned(spark, root, cleaned_root, inputs)
    _built(store.fact, lambda: refresh_fact(store, inputs))
    return store


def _cleaned_store(spark: SparkSession, data_dir: str) -> TripStore:
    root = _cleaned_root(spark, data_dir)
    return _with_cleaned(spark, root, root, read_inputs(spark, data_dir))


def recent_partitions(table: DatedTable, days: int = RECENT_DAYS) -> DataFrame:
    """The rows of the latest ``days`` + 1 pickup dates; no other partition is read."""
    latest = table.latest_date()
    return table.read(since=None if latest is None else latest - dt.timedelta(days=days))


def stored_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored fact of the current input snapshot."""
    return stored_tables(spark, data_dir).fact.read()


def recent_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recent dates of the stored fact."""
    return recent_partitions(stored_tables(spark, data_dir).fact)


def stored_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored cleaned table of the current raw trips."""
    return _cleaned_store(spark, data_dir).cleaned.read()


def stored_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored cleaned table with its flags."""
    return _cleaned_store(spark, data_dir).flagged.read()


def recent_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recent dates of the stored cleaned table."""
    return recent_partitions(_cleaned_store(spark, data_dir).cleaned)
