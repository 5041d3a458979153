"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = [
    "yellow_trips",
    "taxi_zones",
    "meter_vendors",
    "rate_codes",
    "payment_types",
    "store_flags",
]


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v != 0 else decimal.Decimal(0)
    if isinstance(v, dt.timedelta):
        return v
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((1, ""))
        elif isinstance(v, float):
            out.append((0, f"{v:.6e}"))
        else:
            out.append((0, str(v)))
    return out


def _same(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12)
    return a == b


def assert_same_rows(spark_df, data_dir: str, sql: str, rel: float = 1e-9) -> int:
    """Assert the Spark DataFrame and the SQL give the same multiset of rows
    with the same column names.  Returns the row count."""
    names, drows = duck_rows(data_dir, sql)
    assert spark_df.columns == names, (spark_df.columns, names)
    srows = [tuple(_canon(v) for v in r) for r in spark_df.collect()]
    drows = [tuple(_canon(v) for v in r) for r in drows]
    assert len(srows) == len(drows), (len(srows), len(drows))
    srows.sort(key=_sort_key)
    drows.sort(key=_sort_key)
    for i, (s, d) in enumerate(zip(srows, drows)):
        for name, a, b in zip(names, s, d):
            assert _same(a, b, rel), f"row {i} column {name}: spark={a!r} duckdb={b!r}\n{s}\n{d}"
    return len(srows)
