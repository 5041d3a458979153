"""The stored trip tables (cleaned trips and the fact, keyed by ``trip_id``)
and the loads that keep them current.

Both tables are a :class:`~meterlake.sources.storage.DatedTable` under one folder.  The incremental load follows the monthly schedule: for each
landed file, the cleaned table takes the raw rows inside a 35-day lookback
from its own latest pickup and upserts them by key; then the fact takes the
cleaned rows inside a lookback from the fact's own latest pickup, flags and
labels them, and upserts them.  A full refresh rebuilds both tables from every
raw row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.operators.arrivals import LOOKBACK_DAYS
from meterlake.operators.cleaning import clean_trips, copy_preference, filter_outliers
from meterlake.operators.enrichment import build_fact
from meterlake.operators.flagging import flag_trips
from meterlake.operators.staging import reconciled_trips
from meterlake.plans.inputs import TripInputs
from meterlake.schemas import CLEANED_SCHEMA, FACT_SCHEMA, FLAGGED_SCHEMA
from meterlake.sources.storage import DatedTable, new_workspace
from meterlake.sources.trips import land_monthly_file, landed_months, read_raw_table, replace_month


def lookback_bound(latest: dt.datetime | None, days: int = LOOKBACK_DAYS) -> dt.datetime | None:
    """First pickup instant inside the lookback window.

    A row is taken when its pickup *date*, as midnight, is at or after
    ``latest - days`` (an instant, not truncated).  That is the same as a
    pickup at or after the next midnight on or after that instant, a plain
    timestamp bound that reaches the Parquet scan.
    """
    if latest is None:
        return None
    start = latest - dt.timedelta(days=days)
    midnight = dt.datetime.combine(start.date(), dt.time())
    return midnight if midnight == start else midnight + dt.timedelta(days=1)


@dataclass
class TripStore:
    """The cleaned and fact tables under one folder, or the cleaned table in
    another one, where it serves other facts too."""

    spark: SparkSession
    root: str
    cleaned_root: str | None = None

    @property
    def cleaned(self) -> DatedTable:
        return DatedTable(self.spark, f"{self.cleaned_root or self.root}/cleaned_trips", CLEANED_SCHEMA, "meter_on")

    @property
    def flagged(self) -> DatedTable:
        """The cleaned table with the flags that are stored beside its columns.

        Flags depend on rows with the same pickup time alone.  They are set whenever a
        date is written, while these rows lie together, so the fact needs no shuffle.
        """
        return DatedTable(self.spark, self.cleaned.path, FLAGGED_SCHEMA, "meter_on")

    def flagged_trips(self, since: dt.date | None = None, dates: Sequence[dt.date] | None = None) -> DataFrame:
        """Stored trips with their flags, those of a date side by side, as its files hold them."""
        unset = F.raise_error(F.lit(f"{self.cleaned.path} has trips without flags; run a full refresh"))
        return self.flagged.read(since, dates).withColumn("is_returned", F.coalesce("is_returned", unset))

    @property
    def fact(self) -> DatedTable:
        return DatedTable(self.spark, f"{self.root}/trip_fact", FACT_SCHEMA, "meter_on")


def new_store(spark: SparkSession, name: str = "trip-tables") -> TripStore:
    return TripStore(spark, new_workspace(spark, name))


def _fact_builder(inputs: TripInputs) -> Callable[[DataFrame], DataFrame]:
    return lambda flagged: build_fact(
        flagged,
        inputs.zones,
        inputs.vendors,
        inputs.rate_codes,
        inputs.payment_types,
        inputs.store_flags,
    )


def _window_start(table: DatedTable, run: str, lookback_days: int, not_after: dt.datetime | None) -> dt.datetime | None:
    """Where the lookback of ``run`` starts: ``lookback_days`` before the latest pickup in
    ``table``, or before ``not_after`` if that is earlier, since a meter whose clock runs
    years ahead must not move it past all real trips.  A run that stopped keeps its start."""
    if stopped := table.resume([run]):
        return stopped.window_start
    latest = table.latest()
    if latest is None:
        return None
    return (latest if not_after is None else min(latest, not_after)) - dt.timedelta(days=lookback_days)


def merge_trips(store: TripStore, raw: DataFrame, run: str, **options) -> None:
    """Clean raw trips and upsert them into the cleaned table by ``trip_id``, in one
    shuffle; ``options`` are those of :meth:`DatedTable.upsert`."""
    batch = filter_outliers(reconciled_trips(raw))
    store.flagged.upsert(batch, ["trip_id"], run, derive=flag_trips, **options)


def cleaned_from(raw: DataFrame) -> DataFrame:
    """Cleaned trips, from raw rows that are shuffled once, by pickup time, before staging makes them wide."""
    return clean_trips(reconciled_trips(raw.repartitionByRange("tpep_pickup_datetime")))


def flagged_from(raw: DataFrame) -> DataFrame:
    """The same trips with their flags, without another shuffle."""
    return flag_trips(cleaned_from(raw))


def load_cleaned_month(
    store: TripStore,
    raw: DataFrame,
    month: dt.date,
    lookback_days: int = LOOKBACK_DAYS,
    not_after: dt.datetime | None = None,
) -> dt.datetime | None:
    """One incremental run of the cleaned table for the file of ``month``.

    Sees every raw row landed up to that file.  An empty table takes
    them all; otherwise only rows inside the lookback from the table's latest
    pickup.  The batch is cleaned and deduplicated, then upserted by
    ``trip_id``: new rows take the place of stored ones.  Returns the window
    start used (None for a first load).

    While all that is stored comes from files among the raw rows, the batch holds every
    stored key of its dates.  It then replaces them, and no stored row is read or shuffled.
    """
    table, run = store.flagged, month.isoformat()
    rows = raw.where(F.col("file_month") <= F.lit(month))
    window_start = _window_start(table, run, lookback_days, not_after)
    bound = lookback_bound(window_start, 0)
    landed = {m.isoformat() for m in landed_months(rows)}
    if bound is not None:
        rows = rows.where(F.col("tpep_pickup_datetime") >= F.lit(bound).cast("timestamp_ntz"))
    if landed.issuperset(table.runs()):
        table.replace_derived(flagged_from(rows), run, window_start)
    else:
        merge_trips(store, rows, run, since=bound and bound.date(), window_start=window_start, copies=copy_preference())
    return window_start


def load_fact_month(
    store: TripStore,
    month: dt.date,
    fact_of: Callable[[DataFrame], DataFrame],
    lookback_days: int = LOOKBACK_DAYS,
    not_after: dt.datetime | None = None,
) -> None:
    """One incremental run of the fact after the cleaned run of ``month``.

    Takes the cleaned rows inside the lookback from the fact's own latest
    pickup (all of them for an empty fact) with their flags, labels them, and
    puts them in the place of the stored ones.  Loads never take a key out of the
    cleaned table, so its rows of a date hold every key that the fact has there.
    """
    run = month.isoformat()
    window_start = _window_start(store.fact, run, lookback_days, not_after)
    bound = lookback_bound(window_start, 0)
    store.fact.replace_derived(fact_of(store.flagged_trips(bound and bound.date())), run, window_start)


def load_incremental(
    store: TripStore,
    inputs: TripInputs,
    with_fact: bool = True,
    lookback_days: int = LOOKBACK_DAYS,
    again: Sequence[dt.date] = (),
) -> TripStore:
    """Run the monthly loads for every landed file not yet loaded, in order.

    Months that the tables record as loaded are skipped.  A run that stopped while
    it overwrote dates is repeated with its own window, so starting again after a
    stop ends with the tables of an uninterrupted load.  A month in ``again`` is
    loaded in any case: its file has been landed anew.
    """
    fact_of = _fact_builder(inputs) if with_fact else None
    months = landed_months(inputs.raw)
    to_clean = _months_to_load(store.flagged, months, again)
    to_fact = _months_to_load(store.fact, months, again) if with_fact else []
    for month in months:
        if month in to_clean:
            load_cleaned_month(store, inputs.raw, month, lookback_days)
        if month in to_fact:
            load_fact_month(store, month, fact_of, lookback_days)
    return store


def _months_to_load(table: DatedTable, months: Sequence[dt.date], again: Sequence[dt.date]) -> list[dt.date]:
    """Months that ``table`` has not loaded, those in ``again``, and one whose run stopped."""
    stopped = table.resume([m.isoformat() for m in months])
    loaded = table.runs()
    return [m for m in months if m in again or m.isoformat() not in loaded or (stopped and m.isoformat() == stopped.run)]


def refresh_cleaned(store: TripStore, inputs: TripInputs) -> None:
    """Replace the cleaned table by one built from every raw row."""
    months = [m.isoformat() for m in landed_months(inputs.raw)]
    store.flagged.overwrite(flagged_from(inputs.raw), covers=months, together=True)


def refresh_fact(store: TripStore, inputs: TripInputs) -> None:
    """Replace the fact by one built from the whole stored cleaned table."""
    months = [run for run in store.cleaned.runs() if run != "refresh"]
    store.fact.overwrite(_fact_builder(inputs)(store.flagged_trips()), covers=months, together=True)


def full_refresh(store: TripStore, inputs: TripInputs) -> TripStore:
    """Rebuild both tables from every raw row, with no lookback, replacing them.

    The fact is built from the stored cleaned table, which cuts the lineage
    between the two writes.
    """
    refresh_cleaned(store, inputs)
    refresh_fact(store, inputs)
    return store


def update_from_file(
    store: TripStore, lookups: TripInputs, path: str, month: dt.date, raw_table: str
) -> TripStore:
    """One monthly run on lasting tables: land the plain file at ``path`` as the
    batch of ``month`` and bring the cleaned table and the fact up to date.

    The raw table, the cleaned table and the fact stay between runs.  A month
    delivered again is loaded again, so rows added to it arrive; its repeated rows
    share their keys and change nothing.  Pickups dated after the month do not move
    the lookback.  A run that stopped can be run again as it is.
    """
    month = month.replace(day=1)
    spark = store.spark
    land_monthly_file(spark, path, month, raw_table)
    raw = read_raw_table(spark, raw_table)
    month_end = dt.datetime.combine((month + dt.timedelta(days=31)).replace(day=1), dt.time())
    load_cleaned_month(store, raw, month, not_after=month_end)
    load_fact_month(store, month, _fact_builder(lookups), not_after=month_end)
    return store


def _date_prints(df: DataFrame, suffix: str) -> DataFrame:
    """Per pickup date, how many rows there are and two combined hashes of them."""
    # A hash skips nulls; the flags tell which columns they stood in.
    row = F.xxhash64(*df.columns, *[F.col(c).isNull() for c in df.columns])
    return (
        df.select(F.to_date("meter_on").alias("date"), row.alias("row"))
        .groupBy("date")
        .agg(
            F.struct(
                F.count(F.lit(1)).alias("rows"),
                F.bit_xor("row").alias("mixed"),
                F.sum(F.col("row").cast("decimal(20,0)")).alias("total"),
            ).alias(f"print_{suffix}")
        )
    )


def differing_dates(stored: DataFrame, wanted: DataFrame) -> list[dt.date]:
    """The pickup dates on which two versions of a table hold different rows."""
    both = _date_prints(stored, "stored").join(_date_prints(wanted, "wanted"), "date", "full_outer")
    rows = both.where(~F.col("print_stored").eqNullSafe(F.col("print_wanted"))).select("date").collect()
    return sorted(r[0] for r in rows)


def repair_drift(store: TripStore, inputs: TripInputs) -> TripStore:
    """Bring incrementally loaded tables to what a full refresh would hold.

    Adds the trips that the lookback skipped, and renews values, flags and labels
    that are out of date.  Both versions are reduced to one fingerprint per pickup
    date, and only dates that differ are written; a second repair writes nothing.
    Copies and reversals of a trip share its pickup time, so a date can be rebuilt
    from its own rows.
    """
    dates = differing_dates(store.cleaned.read(), cleaned_from(inputs.raw))
    if dates:
        rows = inputs.raw.where(F.to_date("tpep_pickup_datetime").isin(dates))
        store.flagged.replace_dates(flagged_from(rows), dates, "repair", together=True)
    fact_of = _fact_builder(inputs)
    dates = differing_dates(store.fact.read(), fact_of(store.flagged_trips()))
    if dates:
        store.fact.replace_dates(fact_of(store.flagged_trips(dates=dates)), dates, "repair", together=True)
    return store


def replace_reissued_file(store: TripStore, lookups: TripInputs, batch: DataFrame, month: dt.date, raw_table: str) -> TripStore:
    """Take a file that its publisher has reissued: ``batch`` replaces the rows of ``month``.

    Afterwards both tables are what a full refresh would give, so trips that only
    the old file held are gone.  Only pickup dates on which something differs are
    written, and the same file again writes none.
    """
    replace_month(batch, month, raw_table)
    return repair_drift(store, lookups.with_raw(read_raw_table(store.spark, raw_table)))
