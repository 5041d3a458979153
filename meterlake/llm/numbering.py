"""Gapless numbers within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task numbers together, on average.
ROWS_TOGETHER = 10_000


def numbered(df: DataFrame, group: str, keys: Sequence[str | Column], name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2 ... within each value of ``group``, in an order that looks random.

    A group is dealt into parts by the hash of ``keys``; each part is numbered
    by itself, from the count of the parts before it.  So a group that holds a
    third of all rows is numbered by many tasks.  Number and part depend on the
    rows' values alone, and a task that runs again gives the same numbers.
    ``keys`` should tell rows apart; rows equal in all of them may swap numbers.
    """
    parts = max(1, -(-df.count() // ROWS_TOGETHER))
    mark = F.xxhash64(*keys)
    dealt = df.withColumns({"_mark": mark, "_part": F.pmod(mark, F.lit(parts))})
    before = Window.partitionBy("_group").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        dealt.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_of"))
        .count()
        .withColumn("_before", F.coalesce(F.sum("count").over(before), F.lit(0)))
        .drop("count")
    )
    within = Window.partitionBy(group, "_part").orderBy("_mark", *keys)
    return (
        dealt.withColumn("_n", F.row_number().over(within))
        .join(offsets, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_of")))
        .withColumn(name, F.col("_before") + F.col("_n") - 1)
        .drop("_mark", "_part", "_n", "_group", "_of", "_before")
    )
