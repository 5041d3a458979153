"""The pipeline's inputs, read from one folder of Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators.cleaning import clean_trips
from meterlake.operators.enrichment import build_fact
from meterlake.operators.flagging import flag_trips
from meterlake.operators.staging import reconciled_trips
from meterlake.operators.zones import load_zone_lookup
from meterlake.sources.lookups import read_code_table, read_zones
from meterlake.sources.trips import scan_raw_trips


@dataclass
class TripInputs:
    """Raw trips, the zone lookup and the four code tables."""

    raw: DataFrame
    raw_zones: DataFrame
    vendors: DataFrame
    rate_codes: DataFrame
    payment_types: DataFrame
    store_flags: DataFrame

    @property
    def zones(self) -> DataFrame:
        return load_zone_lookup(self.raw_zones)

    def fact_from(self, flagged: DataFrame) -> DataFrame:
        return build_fact(
            flagged, self.zones, self.vendors, self.rate_codes, self.payment_types, self.store_flags
        )

    def with_raw(self, raw: DataFrame) -> TripInputs:
        """The same lookups with other raw trips."""
        return TripInputs(raw, self.raw_zones, self.vendors, self.rate_codes, self.payment_types, self.store_flags)


class FolderInputs(TripInputs):
    """The tables of one folder, each opened when it is first used, so that a job
    needs only the tables it reads."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._folder = data_dir.rstrip("/")

    def _codes(self, name: str) -> DataFrame:
        return read_code_table(self._spark, f"{self._folder}/{name}.parquet", name)

    @cached_property
    def raw(self) -> DataFrame:
        return scan_raw_trips(self._spark, f"{self._folder}/yellow_trips.parquet")

    @cached_property
    def raw_zones(self) -> DataFrame:
        return read_zones(self._spark, f"{self._folder}/taxi_zones.parquet")

    @cached_property
    def vendors(self) -> DataFrame:
        return self._codes("meter_vendors")

    @cached_property
    def rate_codes(self) -> DataFrame:
        return self._codes("rate_codes")

    @cached_property
    def payment_types(self) -> DataFrame:
        return self._codes("payment_types")

    @cached_property
    def store_flags(self) -> DataFrame:
        return self._codes("store_flags")


def read_inputs(spark: SparkSession, data_dir: str) -> TripInputs:
    """``yellow_trips``, ``taxi_zones`` and the code tables of ``data_dir``."""
    return FolderInputs(spark, data_dir)


def code_parents(inputs: TripInputs) -> dict[str, tuple[DataFrame, str]]:
    """The lookup table and key column that each raw code column refers to."""
    return {
        "VendorID": (inputs.vendors, "id"),
        "RatecodeID": (inputs.rate_codes, "id"),
        "store_and_fwd_flag": (inputs.store_flags, "flag"),
        "payment_type": (inputs.payment_types, "id"),
        "PULocationID": (inputs.raw_zones, "locationid"),
        "DOLocationID": (inputs.raw_zones, "locationid"),
    }


def reconciled(inputs: TripInputs) -> DataFrame:
    return reconciled_trips(inputs.raw)


def cleaned(inputs: TripInputs) -> DataFrame:
    return clean_trips(reconciled(inputs))


def flagged(inputs: TripInputs) -> DataFrame:
    return flag_trips(cleaned(inputs))


def fact(inputs: TripInputs) -> DataFrame:
    """The whole fact as a plan over all raw rows (no stored state)."""
    return inputs.fact_from(flagged(inputs))
