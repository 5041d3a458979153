"""A build in which bad data stops where it is found.

Every relation is tested before anything is built from it.  What fails its checks,
and all that would be built from it, is left out, and readers keep the content
that was published before.

Tables and reports are built in a folder of the run's own.  Publishing a relation
points its name at that folder, so a reader sees the old content or the new, never
a mixture, and a run that stops half way has changed nothing that it had not tested.
Folders of earlier runs stay until the operator of the store removes them.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.operators import marts
from meterlake.operators.flagging import flag_trips
from meterlake.operators.quality import recent_raw_trips, source_freshness
from meterlake.operators.staging import reconciled_trips, stage_trips
from meterlake.plans import checks as c
from meterlake.plans.inputs import TripInputs
from meterlake.plans.reporting import FailedChecks, log_freshness
from meterlake.plans.tables import new_store, refresh_cleaned, refresh_fact
from meterlake.plans.warehouse import recent_partitions
from meterlake.sources.storage import shared_root

log = logging.getLogger("meterlake")

CODE_TABLES = ("meter_vendors", "rate_codes", "payment_types", "store_flags")
SOURCES = ("yellow_trips", "taxi_zones", *CODE_TABLES)


@dataclass(frozen=True)
class Step:
    """A relation, what it is built from, how it is built and its checks.

    ``build`` returns the query to publish; without it, the relation is only a step
    between others and is tested as a plan.
    """

    name: str
    needs: tuple[str, ...]
    checks: Callable[[], DataFrame]
    build: Callable[[], str] | None = None


class FailedBuild(FailedChecks):
    """A build in which checks failed; ``report`` tells what became of each relation."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


def _failing(checks: DataFrame) -> list[tuple[str, str, int]]:
    """Relation, name and failures of the checks that fail; at most one row for each declared check."""
    return [tuple(r) for r in checks.where("failures > 0").select("relation", "check_name", "failures").collect()]


def _steps(spark: SparkSession, inputs: TripInputs) -> list[Step]:
    """All relations in the order in which they can be built."""
    store = new_store(spark, "tested-build")

    def cleaned() -> str:
        refresh_cleaned(store, inputs)
        return store.cleaned.as_query()

    def fact() -> str:
        refresh_fact(store, inputs)
        return store.fact.as_query()

    def written(name: str, rows: Callable[[], DataFrame]) -> Callable[[], str]:
        def build() -> str:
            rows().write.parquet(f"{store.root}/{name}")
            return f"SELECT * FROM parquet.`{store.root}/{name}`"

        return build

    def read(name: str) -> DataFrame:
        return spark.read.parquet(f"{store.root}/{name}")

    def flags() -> DataFrame:
        recent = recent_partitions(store.cleaned)
        return c.flag_checks(recent, flag_trips(recent))

    return [
        Step("stage_trips", ("yellow_trips",), lambda: c.staged_checks(stage_trips(inputs.raw))),
        Step("reconcile_trip_totals", ("stage_trips",), lambda: c.total_checks(reconciled_trips(recent_raw_trips(inputs.raw)))),
        Step("cleaned_trips", ("reconcile_trip_totals",), lambda: c.cleaned_checks(recent_partitions(store.cleaned)), cleaned),
        Step("zones", ("taxi_zones",), lambda: c.zone_checks(read("zones")), written("zones", lambda: inputs.zones)),
        Step("flag_trips", ("cleaned_trips",), flags),
        Step(
            "trip_fact",
            ("flag_trips", "zones", *CODE_TABLES),
            lambda: c.fact_checks(store.fact.read(), recent_partitions(store.fact)),
            fact,
        ),
        *[
            Step(
                name,
                ("trip_fact",),
                lambda name=name: c.report_checks(name, read(name)),
                written(name, lambda builder=builder: builder(store.fact.read())),
            )
            for name, (builder, _) in marts.REPORTS.items()
        ],
    ]


def tested_build(spark: SparkSession, inputs: TripInputs, namespace: str) -> DataFrame:
    """Build, test and publish every relation in ``namespace``, from the sources on.

    Returns one row per published name: ``relation``, ``status`` and
    ``published_rows``, the rows now read under that name.  The status is
    ``published``, ``failed`` if the relation's own checks fail, or ``skipped`` if
    those of anything it is built from do.  If any check failed, the whole run ends
    with :class:`FailedBuild`, after everything that sound data allows is published.
    How fresh the trips are is logged first and stops nothing.
    """
    run_after = F.add_months(inputs.raw.agg(F.max("file_month")).scalar(), 1).cast("timestamp_ntz")
    log_freshness(source_freshness(inputs.raw, run_after))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{shared_root(spark)}/meterlake/catalog/{namespace}.db'")

    failing = _failing(c.source_checks(inputs))
    sound = set(SOURCES) - {relation for relation, _, _ in failing}
    report = []
    for step in _steps(spark, inputs):
        status = "skipped"
        if sound.issuperset(step.needs):
            query = step.build() if step.build else None
            found = _failing(step.checks())
            failing += found
            status = "failed" if found else "published"
            if not found:
                sound.add(step.name)
                if query:
                    spark.sql(f"CREATE OR REPLACE VIEW `{namespace}`.`{step.name}` AS {query}")
        if step.build:
            name = f"`{namespace}`.`{step.name}`"
            report.append((step.name, status, spark.table(name).count() if spark.catalog.tableExists(name) else 0))
    rows = spark.createDataFrame(report, "relation string, status string, published_rows bigint")
    if failing:
        message = "; ".join(f"{relation}.{check}={n}" for relation, check, n in sorted(failing))
        log.error("build of %s: %d checks failed: %s", namespace, len(failing), message)
        raise FailedBuild(message, rows)
    return rows
