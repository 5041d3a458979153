"""The declared checks of raw trips, taken file by file before a load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.operators import quality as q
from meterlake.schemas import RAW_SOURCE_COLUMNS


def row_failures() -> dict[tuple[str, str], Column]:
    """For each check of single rows and its column, whether a raw row fails it (null counts as no)."""
    charged = F.col("payment_type").isNotNull() & (F.col("payment_type") != 0)
    floor = F.lit(q.NOT_BEFORE).cast("timestamp_ntz")
    failing = {
        ("not_null", c): F.col(c).isNull() & (charged if c in q.FLEX_NULLABLE else F.lit(True))
        for c in RAW_SOURCE_COLUMNS
    }
    failing |= {("accepted_values", c): ~F.col(c).isin(values) for c, values in q.RAW_ACCEPTED.items()}
    failing |= {("not_negative", c): F.col(c) < 0 for c in ("passenger_count", "trip_distance")}
    failing |= {("not_before", c): F.col(c) < floor for c in ("tpep_pickup_datetime", "tpep_dropoff_datetime")}
    return failing


def file_checks(raw: DataFrame, parents: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """One row per file, check and column with the number of failing rows.

    ``parents`` maps a raw column to (lookup table, key column).  The checks on
    single rows are counters of one aggregate per file; codes are counted per file
    before they meet their lookups.
    """
    failing = row_failures()
    counters = raw.groupBy("file_month").agg(
        *[F.count_if(condition).alias(f"{check}:{c}") for (check, c), condition in failing.items()]
    )
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(check).alias("check_name"),
                    F.lit(c).alias("column_name"),
                    F.col(f"{check}:{c}").alias("failures"),
                )
                for check, c in failing
            ]
        )
    )
    by_row = counters.select("file_month", rows.alias("r")).select("file_month", "r.*")

    known = q.parent_codes(parents).withColumn("known", F.lit(True))
    unknown = F.col("value").isNotNull() & F.col("known").isNull()
    by_code = (
        q.code_counts(raw, list(parents), by=["file_month"])
        .join(known, ["column_name", "value"], "left")
        .groupBy("file_month", F.lit("relationship").alias("check_name"), "column_name")
        .agg(F.sum(F.when(unknown, F.col("rows")).otherwise(0)).alias("failures"))
    )
    return by_row.unionByName(by_code).withColumn(
        "status", F.when(F.col("failures") == 0, "pass").otherwise("fail")
    )
