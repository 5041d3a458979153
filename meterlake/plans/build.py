"""The monthly build: land the new file, load code tables and zones, load the
cleaned and fact tables, publish the reports and run every check."""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlake.operators import marts
from meterlake.operators.file_gate import file_checks
from meterlake.operators.flagging import flag_trips
from meterlake.operators.quality import recent_raw_trips, source_freshness
from meterlake.operators.report_views import report_view
from meterlake.operators.staging import reconciled_trips, stage_trips
from meterlake.plans.checks import CheckInputs, check_suite
from meterlake.plans.inputs import TripInputs, code_parents, read_inputs
from meterlake.plans.reporting import FailedChecks, log_freshness, require_passed
from meterlake.plans.tables import TripStore, load_incremental, new_store
from meterlake.plans.warehouse import recent_partitions, stored_tables
from meterlake.sources.storage import new_workspace, shared_root
from meterlake.sources.trips import append_month, landed_months, month_batch, read_raw_table

log = logging.getLogger("meterlake")


def model_relations(store: TripStore) -> dict[str, str]:
    """Queries of the cleaned table, the fact and the six reports over it, as the tables are when they run."""
    fact = store.fact.as_query()
    reports = {name: report_view(name, fact) for name in marts.REPORTS}
    return {"clean_trips": store.cleaned.as_query(), "trip_fact": fact} | reports


def publish_views(spark: SparkSession, relations: dict[str, str], namespace: str | None = None) -> DataFrame:
    """Make queries readable by name in SQL, as views.

    Without a namespace they are temporary views of the session.  With one, the
    namespace is used as given (trimmed) and created with its location in the
    shared folder.  A view runs its query whenever it is read, so later loads show
    under all names without publishing again; only a table that had no rows yet is
    published anew once it has some.  Returns one row per name with its row count.
    """
    ns = (namespace or "").strip()
    if ns:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{ns}` LOCATION '{shared_root(spark)}/meterlake/catalog/{ns}.db'")
    counts = []
    for name, query in relations.items():
        qualified = f"`{ns}`.`{name}`" if ns else f"`{name}`"
        spark.sql(f"CREATE OR REPLACE {'' if ns else 'TEMPORARY '}VIEW {qualified} AS {query}")
        counts.append(
            spark.table(qualified).agg(
                F.lit(ns or None).cast("string").alias("namespace"), F.lit(name).alias("name"), F.count(F.lit(1)).alias("rows")
            )
        )
    return reduce(DataFrame.unionByName, counts)


def check_inputs(inputs: TripInputs, store: TripStore, raw: DataFrame | None = None) -> CheckInputs:
    """The relations that the check suite reads; of the four whose recent rows are checked, only recent dates."""
    raw = raw if raw is not None else inputs.raw
    fact = store.fact.read()
    recent_cleaned = recent_partitions(store.cleaned)
    return CheckInputs(
        raw=raw,
        raw_zones=inputs.raw_zones,
        zones=inputs.zones,
        vendors=inputs.vendors,
        rate_codes=inputs.rate_codes,
        payment_types=inputs.payment_types,
        store_flags=inputs.store_flags,
        staged=stage_trips(raw),
        fact=fact,
        recent_reconciled=reconciled_trips(recent_raw_trips(raw)),
        recent_cleaned=recent_cleaned,
        recent_flagged=flag_trips(recent_cleaned),
        recent_fact=recent_partitions(store.fact),
        reports={name: builder(fact) for name, (builder, _) in marts.REPORTS.items()},
    )


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every declared check over the current input snapshot and its stored
    tables: relation, check name, failure count and status."""
    inputs = read_inputs(spark, data_dir)
    return check_suite(check_inputs(inputs, stored_tables(spark, data_dir, inputs)))


def run_month(
    spark: SparkSession,
    month: dt.date,
    source: TripInputs,
    raw_table: str,
    store: TripStore,
    namespace: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """One scheduled run for the file of ``month``.

    Lands the file and logs how fresh the raw trips are, reads the code tables and
    zones, loads the cleaned table and the fact, runs the check suite and then
    publishes the models.  Failing checks are logged and the run goes on; a ``strict``
    run ends with an error instead and publishes nothing, and if the file itself
    fails, it ends before the load.
    """
    batch = month_batch(source.raw, month)
    if strict:
        require_passed(file_checks(batch, code_parents(source)))
    append_month(batch, raw_table)
    raw = read_raw_table(spark, raw_table)
    inputs = source.with_raw(raw)
    next_month = (month.replace(day=1) + dt.timedelta(days=31)).replace(day=1)
    log_freshness(source_freshness(raw, dt.datetime.combine(next_month, dt.time())))
    load_incremental(store, inputs, again=[month])
    summary = check_suite(check_inputs(inputs, store, raw)).withColumn(
        "file_month", F.lit(month).cast(T.DateType())
    )
    failing = summary.where(F.col("status") == "fail").select("relation", "check_name", "failures").collect()
    if failing:
        log.warning(
            "run %s: %d checks failed: %s",
            month,
            len(failing),
            ", ".join(f"{r.relation}.{r.check_name}={r.failures}" for r in failing),
        )
        if strict:
            raise FailedChecks(f"run {month}: {len(failing)} checks failed")
    publish_views(spark, model_relations(store), namespace)
    return summary


def monthly_build_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly build for every landed file in order, as the schedule
    would, and return the check summary of the last run."""
    source = read_inputs(spark, data_dir)
    work = new_workspace(spark, "monthly-build")
    store = TripStore(spark, f"{work}/tables")
    summary = None
    for month in landed_months(source.raw):
        summary = run_month(spark, month, source, f"{work}/raw/yellow_trips", store)
    if summary is None:
        return spark.createDataFrame([], "relation string, check_name string, failures bigint, status string, file_month date")
    return summary


def publish_model_views(spark: SparkSession, data_dir: str, namespace: str | None = None) -> DataFrame:
    """Publish the cleaned table, the fact and the six reports of the current
    input snapshot by name, in ``namespace`` or as session views."""
    return publish_views(spark, model_relations(stored_tables(spark, data_dir)), namespace)


__all__ = ["monthly_build_run", "new_store", "publish_model_views", "publish_views", "quality_summary", "run_month"]
