"""Reference SQL (DuckDB dialect) that states what a query returns.

Each ``sql/<query>.sql`` file is a plain SELECT over the relations defined in
``sql/trip_relations.sql`` (staged, reconciled, cleaned, flagged, zones,
fact, ...), which read the raw tables by name.  The tests run these
statements with DuckDB over the same Parquet tables and compare the rows
with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files("meterlake.operators").joinpath("sql", f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    folder = resources.files("meterlake.operators").joinpath("sql")
    return sorted(
        p.name[:-4]
        for p in folder.iterdir()
        if p.name.endswith(".sql") and p.name != "trip_relations.sql"
    )


def reference_sql(name: str) -> str:
    """The complete statement for ``name``: the shared relations, then its SELECT."""
    return "WITH\n" + _read("trip_relations") + "\n" + _read(name)
