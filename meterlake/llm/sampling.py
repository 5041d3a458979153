"""Bounded samples of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_HASHES = 2.0**64


def hashed_sample(rows: DataFrame, group: str, keys: Sequence[str], size: int) -> DataFrame:
    """The ``size`` rows of each ``group`` (there must be few) with the smallest hashes of ``keys``.

    Adds the hash as ``order`` and the row's place in its group as ``turn``, from 1.
    The groups' counts tell below which hash twice as many rows lie as are wanted; only
    these are gathered, however many rows and partitions there are.
    """
    hashed = rows.withColumn("order", F.xxhash64(*keys))
    bound = F.lit(None).cast("double")
    for name, n in rows.where(F.col(group).isNotNull()).groupBy(group).count().collect():
        if n > 2 * size:
            bound = F.when(F.col(group) == name, _HASHES * (2 * size / n) - _HASHES / 2).otherwise(bound)
    turn = Window.partitionBy(group).orderBy("order", *keys)
    return (
        hashed.where(bound.isNull() | (F.col("order") < bound))
        .withColumn("turn", F.row_number().over(turn))
        .where(F.col("turn") <= size)
    )
