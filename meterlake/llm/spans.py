"""Spans of text as columns: kind, start and end in characters, end exclusive."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Span = tuple[str, int, int]

SPANS = "array<struct<kind:string,start:long,end:long>>"
ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def span_rows(spans: list[Span]) -> list[dict]:
    return [{"kind": k, "start": a, "end": b} for k, a, b in spans]


def meeting(spans: list[Span]) -> Callable[[int, int], bool]:
    """A test whether a range has a character in common with any of ``spans``."""
    starts: list[int] = []
    ends: list[int] = []
    for a, b in sorted((a, b) for _, a, b in spans):
        if ends and a <= ends[-1]:
            ends[-1] = max(ends[-1], b)
        else:
            starts.append(a)
            ends.append(b)

    def meets(a: int, b: int) -> bool:
        next_span = bisect_right(ends, a)
        return next_span < len(starts) and starts[next_span] < b

    return meets


def per_text(docs: DataFrame, find: Callable[[str], tuple], columns: str, types: Sequence[pa.DataType]) -> DataFrame:
    """``doc_id`` and what ``find`` returns for each whole text (null as empty), one column for each item."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A few texts at a time as Python strings, so that long ones do not add up.
            for low in range(0, len(batch), 256):
                part = batch.slice(low, 256)
                found = zip(*[find(text or "") for text in part.column(1).to_pylist()])
                arrays = [pa.array(list(values), kind) for values, kind in zip(found, types)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).cast(pa.int64()), *arrays], [str(i) for i in range(len(arrays) + 1)]
                )

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", *(c.strip().split()[0] for c in columns.split(";"))]
        for batch in scan(batches):
            yield batch.rename_columns(names)

    return docs.select("doc_id", "text").mapInArrow(named, "doc_id long, " + columns.replace(";", ","))


def count_of(kind: str, spans: str = "base") -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def listed(spans: Column, kinds: Sequence[str]) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas, by start and then in the order of ``kinds``."""
    order = F.array(*[F.lit(k) for k in kinds])
    ranked = F.transform(
        spans, lambda s: F.struct(s["start"], F.array_position(order, s["kind"]), s["end"], s["kind"].alias("kind"))
    )
    return F.array_join(
        F.transform(
            F.array_sort(ranked), lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
        ),
        ",",
    )
