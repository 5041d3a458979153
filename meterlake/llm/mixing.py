"""Interleaving sources by target weights with proportionate-fair scheduling.

Each source's documents are cut into blocks.  A source with weight ``w`` should
have had ``w * t`` of the first ``t`` blocks, so its ``i``-th block (from 0) is
released at place ``floor(i / w)`` and due before place ``ceil((i + 1) / w)``.
At every place the released block with the earliest deadline goes next.  Every
block then meets its deadline, and no source is ever a whole block away from its
target, however long the run and however small the weight: weights count exactly
as written, as fractions of their sum.

The order of the blocks follows from the sources' sizes alone.  It is worked out
once, piece by piece, and stored; the documents take their places from it.

Every document is placed exactly once: when a source runs out, its places close
up and the others go on in proportion.  ``balanced`` is true for blocks before
that point.  Sources of weight 0 follow after all others, without release and
deadline.  A null source is a source of its own.  Without weights, a source
weighs the square root of its number of documents; sources that given weights
leave out get the smallest of them.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from heapq import heappop, heappush
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm.numbering import numbered
from meterlake.sources.storage import new_workspace

BLOCK = 32
#: Blocks that are written together while the order is worked out.
PIECE = 200_000
#: Blocks whose order is sent to every executor at most; longer orders are joined by shuffling.
BROADCAST_BLOCKS = 250_000

_LAST = 2**63 - 1
_ORDER = pa.schema(
    [("_next", pa.int32()), ("_nth", pa.int64()), ("_first", pa.int64()), ("release", pa.int64()), ("deadline", pa.int64()), ("balanced", pa.bool_())]
)


def fair_blocks(weights: Sequence[float], rows: Sequence[int], block: int = BLOCK) -> Iterator[tuple]:
    """All blocks of sources with so many ``rows``, in order: source, number in it, position of
    the first row, release, deadline, and whether every source still had rows."""
    exact = [Fraction(repr(float(w))) for w in weights]
    total = sum(exact)
    # A block takes span / part places on average.
    shares = [((total / w).as_integer_ratio() if w else None) for w in exact]
    had = [0] * len(rows)
    waiting = [(0, s) for s, n in enumerate(rows) if n and shares[s]]
    ready: list[tuple[int, int]] = []
    place = position = 0
    balanced = True
    while waiting or ready:
        if not ready:
            place = max(place, waiting[0][0])
        while waiting and waiting[0][0] <= place:
            _, s = heappop(waiting)
            span, part = shares[s]
            heappush(ready, (-(-(had[s] + 1) * span // part), s))
        deadline, s = heappop(ready)
        span, part = shares[s]
        nth = had[s]
        yield s, nth, position, min(nth * span // part, _LAST), min(deadline, _LAST), balanced
        position += min(block, rows[s] - nth * block)
        place += 1
        had[s] += 1
        if had[s] * block < rows[s]:
            heappush(waiting, (had[s] * span // part, s))
        else:
            balanced = False
    for s, n in enumerate(rows):
        if not shares[s]:
            for nth in range(-(-n // block)):
                yield s, nth, position, None, None, False
                position += min(block, n - nth * block)


def _stored_order(spark: SparkSession, blocks: Iterator[tuple]) -> DataFrame:
    """The blocks' order as a table in the shared folder."""
    path = new_workspace(spark, "mixed-blocks")
    while True:
        piece = list(islice(blocks, PIECE))
        columns = zip(*piece) if piece else [[]] * len(_ORDER)
        table = spark.createDataFrame(pa.table([pa.array(c, f.type) for c, f in zip(columns, _ORDER)], schema=_ORDER))
        table.write.mode("append").parquet(path)
        if len(piece) < PIECE:
            return spark.read.schema(table.schema).parquet(path)


def mixed_order(docs: DataFrame, weights: Mapping[str | None, float] | None = None, block: int = BLOCK) -> DataFrame:
    """``docs`` with ``position`` (0, 1, 2 ... over all), ``block`` (of its source), ``release`` and
    ``deadline`` (in places of blocks) and ``balanced``; columns with these names are replaced.

    ``docs`` needs ``doc_id``, ``text`` and ``source``.
    """
    spark = docs.sparkSession
    docs = docs.drop("position", "block", "release", "deadline", "balanced")
    counts = {r["source"]: r["count"] for r in docs.groupBy("source").count().collect()}
    names = sorted(counts, key=lambda s: (s is not None, s or ""))
    own = [weights.get(s, min(weights.values())) if weights else counts[s] ** 0.5 for s in names]
    rows = [counts[s] for s in names]
    table = spark.createDataFrame(list(zip(names, range(len(names)))), "_name string, _source int")
    order = _stored_order(spark, fair_blocks(own, rows, block))
    few = sum(-(-n // block) for n in rows) <= BROADCAST_BLOCKS
    numbers = numbered(docs, "source", ["doc_id", F.crc32(F.col("text").cast("binary"))], "_number")
    return (
        numbers.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("_name")))
        .withColumn("block", F.floor(F.col("_number") / block))
        .join(F.broadcast(order) if few else order, (F.col("_source") == F.col("_next")) & (F.col("block") == F.col("_nth")))
        .withColumn("position", F.col("_first") + F.col("_number") % block)
        .select(*docs.columns, "position", "block", "release", "deadline", "balanced")
    )


def mixed_documents(docs: DataFrame, weights: Mapping[str | None, float] | None = None) -> DataFrame:
    """All ``docs`` sorted in their mixed order, with their ``position`` in it beside the columns they came with."""
    return mixed_order(docs, weights).drop("block", "release", "deadline", "balanced").orderBy("position")
