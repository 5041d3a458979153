"""Removing lines that repeat across documents.

A line's key is the line without white space at its ends and with A-Z as a-z.
Keys of at least ``shortest`` characters that occur in several documents keep
their lines in the document with the smallest id alone.

Most lines occur once, and these never leave their task.  A first pass over all
texts fills two Bloom filters, one of keys seen in a document and one of keys seen
in a second one.  The second pass looks every key up: only those in the second
filter, suspected repeats, are shuffled as digests of 16 bytes, which confirm the
repeats exactly and tell the first document.  The filters' size is fixed
(``bits``); over more keys than they can tell apart, more are suspected and
shuffled, and the result is the same.

A null or empty text is one empty line.  A text that loses all lines becomes
empty.  Documents without an id keep all their lines, and nobody loses a line
because of them.  Rows that repeat an id count as one document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.filters import BITS, filled_filter
from meterlake.llm.stored import stored

SHORTEST = 10

_SPACE = b" \t\n\v\f\r"


def line_digest(line: bytes, shortest: int) -> bytes | None:
    """Digest of a line's key; none for keys of less than ``shortest`` characters."""
    key = line.strip(_SPACE)
    if len(key) < shortest or len(key) < 4 * shortest and len(key.decode()) < shortest:
        return None
    return hashlib.blake2b(key.lower(), digest_size=16).digest()


def _digests(batches: Iterator[pa.RecordBatch], shortest: int) -> Iterator[tuple[list[int], list[bytes]]]:
    """Ids and distinct digests of the documents' lines, some hundred documents at a time."""
    for batch in batches:
        for low in range(0, len(batch), 256):
            part = batch.slice(low, 256)
            ids, digests = [], []
            for doc, text in zip(part.column(0).to_pylist(), part.column(1).cast(pa.binary()).to_pylist()):
                own = {line_digest(line, shortest) for line in (text or b"").split(b"\n")} - {None}
                ids += [doc] * len(own)
                digests += own
            yield ids, digests


def _short(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.uint64)[::2]


def repeated_lines(docs: DataFrame, shortest: int = SHORTEST, bits: int = BITS) -> DataFrame:
    """``doc_id`` and ``lines``, the digests of all its lines that a document with a smaller id holds."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null and text is not null")
    seen_twice = filled_filter(texts, lambda batches: (_short(d) for _, d in _digests(batches, shortest)), twice=True, bits=bits)
    shared = docs.sparkSession.sparkContext.broadcast(seen_twice)

    def suspected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, digests in _digests(batches, shortest):
            rows = pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(digests, pa.binary())], ["doc_id", "line"])
            yield rows.filter(pa.array(shared.value.has(_short(digests))))

    suspects = stored(texts.mapInArrow(suspected, "doc_id long, line binary"), "suspected-lines")
    repeats = suspects.groupBy("line").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return (
        suspects.join(repeats.drop("last"), "line")
        .where("doc_id > first")
        .groupBy("doc_id")
        .agg(F.collect_set("line").alias("lines"))
    )


def without_repeated_lines(docs: DataFrame, shortest: int = SHORTEST, bits: int = BITS) -> DataFrame:
    """Every document with its ``text`` less repeated lines.

    Returns ``doc_id``, ``text``, ``n_lines`` (before) and ``n_dropped``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, n_lines, n_dropped = [], [], []
            for text, drop in zip(batch.column(1).cast(pa.binary()), batch.column(2)):
                text = text.as_py()
                lines = (text or b"").split(b"\n")
                n_lines.append(len(lines))
                if drop.is_valid:
                    gone = set(drop.as_py())
                    left = [line for line in lines if line_digest(line, shortest) not in gone]
                    n_dropped.append(len(lines) - len(left))
                    text = b"\n".join(left)
                else:
                    n_dropped.append(0)
                kept.append(text)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
                ["doc_id", "text", "n_lines", "n_dropped"],
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.join(repeated_lines(docs, shortest, bits), "doc_id", "left").mapInArrow(
        cut, "doc_id long, text string, n_lines long, n_dropped long"
    )


def line_report(docs: DataFrame) -> DataFrame:
    """For each document: its lines, those dropped, and a digest of the text that is left."""
    return without_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )
