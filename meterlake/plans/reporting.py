"""What loads do with check results: log them, or stop."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger("meterlake")


def log_failures(what: str, checks: DataFrame) -> int:
    """Log the failing rows of a check report (a few rows at most) and return
    how many checks failed.  Loading goes on either way."""
    failing = checks.where(F.col("status") != "pass").collect()
    for row in failing:
        log.warning("%s check failed: %s", what, row.asDict())
    return len(failing)


def log_freshness(freshness: DataFrame) -> DataFrame:
    """Log the status of a one-row freshness report and return the report."""
    rows = freshness.collect()
    for row in rows:
        log.log(logging.INFO if row.status == "pass" else logging.WARNING, "source freshness: %s", row.asDict())
    return freshness.sparkSession.createDataFrame(rows, freshness.schema)


class FailedChecks(RuntimeError):
    """Checks failed in a run that must not go on with bad data."""


def require_passed(checks: DataFrame) -> DataFrame:
    """Return ``checks``, or raise :class:`FailedChecks` naming those that failed."""
    failing = checks.where(F.col("status") == "fail").collect()
    if failing:
        raise FailedChecks("; ".join(str(row.asDict()) for row in failing))
    return checks
