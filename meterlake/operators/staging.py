"""Staging: the content key, renamed and typed columns, and reconciled totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions import double_key_text, to_money
from meterlake.schemas import COMPONENTS, STAGED_COLUMNS, TRIP_KEY_SOURCE


def _key_text(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType.typeName()
    c = F.col(name)
    if dtype == "double":
        text = double_key_text(c)
    else:
        # Integers print plain digits; a zoneless timestamp prints its wall
        # clock as yyyy-MM-dd HH:mm:ss with no session time zone involved.
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))


def trip_key(df: DataFrame) -> Column:
    """MD5 of the raw vendor, pickup, drop-off, both zones and total, joined by '-'.

    The values are taken before any cast: integers in plain digits, times as
    ``yyyy-MM-dd HH:mm:ss``, the total as its shortest double text.  A null
    keeps its place as an empty string.  A reversal or a corrected total
    therefore gets a key of its own, while exact and longer copies share one.
    """
    return F.md5(F.concat_ws("-", *[_key_text(df, c) for c in TRIP_KEY_SOURCE]))


def stage_trips(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Add ``trip_id`` and rename and cast the twenty raw columns; further raw
    columns named in ``keep`` stay as they are.

    No row is dropped.  Codes become ``smallint`` and money and distance
    ``decimal(8,2)``, rounded half away from zero on the exact double; a value
    that does not fit fails the job (ANSI casts).
    """
    cols = [trip_key(raw).alias("trip_id")]
    for raw_name, staged, dtype in STAGED_COLUMNS:
        c = F.col(raw_name)
        if dtype == "decimal(8,2)":
            cols.append(to_money(raw_name).alias(staged))
        else:
            cols.append(c.cast(dtype).alias(staged))
    return raw.select(*cols, *keep)


def calculated_total(df: DataFrame) -> Column:
    """Exact sum of the nine components, a null counting as zero, as ``decimal(8,2)``."""
    total = None
    for c in COMPONENTS:
        term = F.coalesce(F.col(c), F.lit(0).cast("decimal(8,2)"))
        total = term if total is None else total + term
    return total.cast("decimal(8,2)")


def reconcile_totals(staged: DataFrame) -> DataFrame:
    """Add ``calculated_total_amount`` and ``payment_discrepancy`` (reported minus parts)."""
    calc = calculated_total(staged)
    return staged.select(
        "*",
        calc.alias("calculated_total_amount"),
        (F.col("total_amount") - calc).alias("payment_discrepancy"),
    )


def reconciled_trips(raw: DataFrame) -> DataFrame:
    """Raw rows staged and reconciled: one row per raw row, 23 columns."""
    return reconcile_totals(stage_trips(raw))
