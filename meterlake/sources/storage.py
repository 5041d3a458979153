"""Stored tables: plain Parquet, partitioned by date, in a folder all executors share.

Parquet has no row-level delete, so rows are replaced date by date with Spark's
dynamic partition overwrite:

* the new rows of all dates that a run touches are merged with the stored ones
  and written to a staging folder;
* one row about the run (its name, where it staged its rows, where its window
  starts) is appended to the table's run record;
* the dates are overwritten from the staging folder, and the record says so.

A run may stop at any point.  Before the record it has changed nothing, and after it
the staged rows are complete: the next write first overwrites the same dates from
there once more.  Any Spark session can read ``rows`` below the table's path as
ordinary Parquet.

Rows that a caller can derive anew without this table need no staged copy.  They are
written once, after the run is recorded as begun, and a run that stops is repeated.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_DATE = "_date"

# Dates that a task writes side by side; only rows of further dates are sorted first.
_OPEN_DATES = 64

_RUNS = "run string, window_start timestamp_ntz, staged string, emptied array<string>, done boolean, at timestamp"


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster the setting is required.  A local session (driver and
    executors in one process) without it gets a fresh scratch folder, since
    there every folder is shared.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root and sc.master.startswith("local") and not sc.master.startswith("local-cluster"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="meterlake-checkpoints-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: stored tables need a folder every executor can reach"
        )
    return root.rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job run inside the shared root."""
    return f"{shared_root(spark)}/meterlake/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def _dates_side_by_side(spark: SparkSession) -> Iterator[None]:
    """Write rows as they come, with a file open for each date that a task meets.

    Spark otherwise sorts the whole rows of a task by date, and spills them all once
    they outgrow its memory.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(_OPEN_DATES))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


class DatedTable:
    """A Parquet table partitioned by the calendar date of its column ``date_of``.

    Keys determine that column, so a row never changes its partition.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, date_of: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.rows = f"{self.path}/rows"
        self.schema = schema
        self.date_of = date_of

    def read(self, since: dt.date | None = None, dates: Sequence[dt.date] | None = None) -> DataFrame:
        """Current rows, optionally only those of dates from ``since`` on, or of ``dates``; no other partition is read."""
        found = self._scan(self.rows)
        if since is not None:
            found = found.where(F.col(_DATE) >= since.isoformat())
        if dates is not None:
            found = found.where(F.col(_DATE).isin([d.isoformat() for d in dates]))
        return found.drop(_DATE)

    def _scan(self, path: str) -> DataFrame:
        schema = T.StructType([*self.schema, T.StructField(_DATE, T.StringType())])
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def latest_date(self) -> dt.date | None:
        """The latest date with rows."""
        latest = self._scan(self.rows).agg(F.max(_DATE)).first()[0]
        return None if latest is None else dt.date.fromisoformat(latest)

    def latest(self) -> dt.datetime | None:
        """The greatest value of ``date_of``; only the latest partition is read for it."""
        last = self.latest_date()
        return None if last is None else self.read(dates=[last]).agg(F.max(self.date_of)).first()[0]

    def _recorded(self) -> list:
        """The run record, a row or two for each run, oldest first."""
        try:
            return self.spark.read.schema(_RUNS).parquet(f"{self.path}/runs").orderBy("at").collect()
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    def _record(self, run: str, window_start: dt.datetime | None, staged: str | None, emptied: list[str], done: bool, covers: Sequence[str] = ()) -> None:
        # Literals need no Python worker, unlike rows handed over by createDataFrame.
        self.spark.range(0, 1, 1, 1).select(
            F.explode(F.array(*[F.lit(name) for name in (run, *covers)])).alias("run"),
            F.lit(window_start and window_start.isoformat()).cast("timestamp_ntz").alias("window_start"),
            F.lit(staged).cast("string").alias("staged"),
            F.array(*[F.lit(d) for d in emptied]).cast("array<string>").alias("emptied"),
            F.lit(done).alias("done"),
            F.current_timestamp().alias("at"),
        ).write.mode("append").parquet(f"{self.path}/runs")

    def runs(self) -> dict[str, dt.datetime | None]:
        """Names of all completed runs, with the start of each one's window."""
        return {r.run: r.window_start for r in self._recorded() if r.done}

    def resume(self, repeated: Collection[str] = ()) -> Row | None:
        """Complete a run that stopped while it overwrote dates.

        One that staged no rows has to be run again.  If the caller is about to do so,
        with a run named in ``repeated``, its record is returned.
        """
        recorded = self._recorded()
        if not recorded or (last := recorded[-1]).done:
            return None
        if last.staged is None:
            if last.run not in repeated:
                raise RuntimeError(f"{last.run} of {self.path} stopped while it wrote its rows; run it again")
            return last
        self._replace(self._scan(last.staged), last.emptied)
        self._record(last.run, last.window_start, last.staged, [], True)
        return None

    def overwrite(self, df: DataFrame, run: str = "refresh", covers: Sequence[str] = (), together: bool = False) -> None:
        """Replace the whole table by ``df``; dates that do not occur any more are gone.

        Runs named in ``covers`` count as completed, too, since ``df`` holds their rows.
        With ``together``, the rows of a date already lie in few partitions of ``df``
        and are written from there, without another shuffle.
        """
        self._record(run, None, None, [], False)
        self._write(df, self.rows, "static", together)
        self._record(run, None, None, [], True, covers)

    def upsert(
        self,
        batch: DataFrame,
        keys: Sequence[str],
        run: str,
        since: dt.date | None = None,
        dates: Sequence[dt.date] | None = None,
        prefer: Sequence[Column] | None = None,
        window_start: dt.datetime | None = None,
        copies: Sequence[Column] = (),
        derive: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Merge ``batch`` into the table by ``keys``; a null key part equals another null.

        ``since`` or ``dates`` name the dates that ``batch`` may hold.  Of a stored and
        a new row with equal keys the new one stays or, with ``prefer`` (an ordering,
        best first), the best one, which makes replaying a batch harmless.  Of several
        new rows with equal keys the first in the order of ``copies`` stays.  ``derive``
        adds the columns that ``batch`` lacks to the merged rows; it may compare rows
        with equal values of ``date_of``, which lie in one partition.
        """
        self.resume()
        stored = self.read(since, dates).select(*batch.columns)
        both = stored.withColumn("_new", F.lit(0)).unionByName(batch.withColumn("_new", F.lit(1)))
        best = Window.partitionBy(*{self.date_of: 0} | dict.fromkeys(keys)).orderBy(*(prefer or []), F.desc("_new"), *copies)
        ranked = both.repartitionByRange(self.date_of).withColumn("_rank", F.row_number().over(best))
        merged = ranked.where("_rank = 1").select(*batch.columns)
        self._stage_and_replace(derive(merged) if derive else merged, [], run, window_start, True)

    def replace_dates(
        self, df: DataFrame, dates: Sequence[dt.date], run: str, window_start: dt.datetime | None = None, together: bool = False
    ) -> None:
        """Replace all rows of ``dates``, and of every other date in ``df``, by those of ``df``.

        ``together``: see :meth:`overwrite`.
        """
        self.resume()
        self._stage_and_replace(df, [d.isoformat() for d in dates], run, window_start, together)

    def replace_derived(self, df: DataFrame, run: str, window_start: dt.datetime | None = None) -> None:
        """Replace every date in ``df``, whose rows lie together as in :meth:`overwrite`, and write it only once.

        ``df`` must not read this table: after a stop, the same run with the same rows
        has to be repeated before any other, since dates may have lost their old rows.
        """
        self.resume([run])
        self._record(run, window_start, None, [], False)
        self._replace(df, [])
        self._record(run, window_start, None, [], True)

    def _stage_and_replace(
        self, df: DataFrame, dates: list[str], run: str, window_start: dt.datetime | None, together: bool
    ) -> None:
        staged = f"{self.path}/staged/{uuid.uuid4().hex}"
        self._write(df, staged, "static", together)
        emptied = []
        if dates:
            filled = {r[0] for r in self._scan(staged).select(_DATE).distinct().collect()}
            emptied = [d for d in dates if d not in filled]
        self._record(run, window_start, staged, emptied, False)
        self._replace(self._scan(staged), emptied)
        self._record(run, window_start, staged, [], True)
        _remove(self.spark, staged)

    def _replace(self, df: DataFrame, emptied: Sequence[str]) -> None:
        """Overwrite the dates of ``df``, and leave ``emptied`` without rows."""
        self._write(df, self.rows, "dynamic", True)
        for date in emptied:
            self.spark.createDataFrame([], self.schema).write.mode("overwrite").parquet(f"{self.rows}/{_DATE}={date}")

    def _write(self, df: DataFrame, path: str, overwrite: str, together: bool = False) -> None:
        rows = df.select(*self.schema.fieldNames(), F.to_date(self.date_of).cast("string").alias(_DATE))
        self._write_dates(rows if together else rows.hint("rebalance", _DATE), path, overwrite)

    def _write_dates(self, rows: DataFrame, path: str, overwrite: str) -> None:
        with _dates_side_by_side(rows.sparkSession):
            (
                rows.write.mode("overwrite")
                .option("partitionOverwriteMode", overwrite)
                .option("compression", "zstd")
                .partitionBy(_DATE)
                .parquet(path)
            )

    def as_query(self) -> str:
        """SQL that reads the rows as they are whenever it runs."""
        if self.latest_date() is None:
            nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in self.schema)
            return f"SELECT {nothing} WHERE false"
        columns = ", ".join(f"`{c}`" for c in self.schema.fieldNames())
        return f"SELECT {columns} FROM parquet.`{self.rows}`"


def _remove(spark: SparkSession, made: str) -> None:
    """Remove a folder that the calling run has made."""
    path = spark._jvm.org.apache.hadoop.fs.Path(made)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
