"""Removing passages that repeat across documents.

A text is cut into sentences, and sentences at their commas.  Stretches of more
than ``LONGEST`` words without a mark are cut where a word's hash is the smallest
around, so that a repeated passage falls into the same pieces wherever it stands,
but for some words at its ends.  From every piece on, the
shortest run of at least ``PIECES`` pieces and ``WORDS`` words is hashed.  All
runs of all documents are joined by hash; the run in the document with the
smallest id, and there the foremost, is the original.  Pieces covered by any
other copy of a run are removed.

Capital ASCII letters count as small ones and white space does not matter.
Chinese characters and Japanese syllables count as words.
Texts shorter than a run have none and stay as they are, as do null and empty
texts and documents without an id.  Repeats within a document count too.  Rows
that repeat an id lose what any of them repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.stored import stored
from meterlake.llm.words import NOT_SPACE, mixed, text_blocks, text_bytes, word_hashes

PIECES = 3
WORDS = 20
#: Words up to which a piece without a mark stays whole.
LONGEST = 16

_END = np.zeros(256, bool)
_END[[ord(c) for c in ".!?,;:\n"]] = True
#: Sentence marks and commas of other scripts, as numbers of their first three bytes (the third 0 where there are two).
_OTHER_ENDS = np.array([int.from_bytes(c.encode().ljust(3, b"\0"), "big") for c in "。、．！？，；：｡।॥؟،؛۔։።፣၊။។"])
_OTHER_LEADS = np.zeros(256, bool)
_OTHER_LEADS[_OTHER_ENDS >> 16] = True


def _mark_bytes(data: np.ndarray) -> np.ndarray:
    """Whether a sentence mark or comma begins at each byte."""
    marks = _END[data]
    at = np.flatnonzero(_OTHER_LEADS[data])
    if len(at):
        padded = np.append(data, np.zeros(2, np.uint8)).astype(np.int64)
        third = np.where(data[at] < 0xE0, 0, padded[at + 2])
        marks[at] = np.isin((padded[at] << 16) | (padded[at + 1] << 8) | third, _OTHER_ENDS)
    return marks


def _characters(data: np.ndarray) -> np.ndarray:
    """First bytes of the characters that count as words: ideographs and kana."""
    at = np.flatnonzero((data >= 0xE3) & (data <= 0xE9))
    return at[(data[at] > 0xE3) | (data[np.minimum(at + 1, len(data) - 1)] > 0x80)]


def _content_ends(hashes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Words that end a piece within stretches of over ``LONGEST`` words, which begin at ``begins``.

    These are the smallest of some ``LONGEST`` + 1 words in a row by the hash of
    the word and the one before it.
    """
    n = len(hashes)
    value = mixed(hashes + np.uint64(3) * np.where(begins == np.arange(n), np.uint64(0), np.roll(hashes, 1)))
    around = np.ones(n, np.int64)
    left, right = np.ones(n, bool), np.ones(n, bool)
    for d in range(1, min(LONGEST + 1, n)):
        near = begins[d:] == begins[:-d]
        left[:d] = right[n - d :] = False
        left[d:] &= near & (value[:-d] >= value[d:])
        right[:-d] &= near & (value[d:] > value[:-d])
        around += left
        around += right
    ends = np.flatnonzero(around > LONGEST)
    # Words that go round in a circle have such a place in every round; few of these are enough.
    gap = np.diff(ends, prepend=-n)
    again = (gap <= LONGEST) & (value[ends] == np.roll(value[ends], 1)) & (begins[ends] == np.roll(begins[ends], 1))
    k = np.arange(len(ends))
    turn = k - np.maximum.accumulate(np.where(again, 0, k)) if len(ends) else k
    return ends[turn % np.maximum(1, LONGEST // gap) == 0]


def sentence_runs(
    data: np.ndarray, offsets: np.ndarray, pieces: int = PIECES, words: int = WORDS
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text number, first byte and end byte (exclusive) of every run of sentences."""
    hashes, start, _ = word_hashes(data, np.union1d(offsets, _characters(data)), NOT_SPACE)
    text = np.searchsorted(offsets, start, "right") - 1
    n = len(hashes)
    empty = np.zeros(0, np.int64)
    if not n:
        return hashes, empty, empty, empty
    after = np.append(start[1:], len(data))
    last = text != np.append(text[1:], -1)
    after[last] = offsets[text[last] + 1]
    # A piece ends with a word before whose successor a sentence mark or comma stands.
    marks = np.concatenate([[0], np.cumsum(_mark_bytes(data))])
    ends = last | (marks[after] > marks[start])
    begins = np.maximum.accumulate(np.where(np.append(True, ends[:-1]), np.arange(n), 0))
    ends[_content_ends(hashes, begins)] = True
    piece_end = np.flatnonzero(ends) + 1
    piece_first = np.append(0, piece_end[:-1])
    owner = text[piece_first]
    # The run from each piece on: far enough for both the pieces and the words, within the text.
    k = np.arange(len(piece_end))
    until = np.maximum(k + pieces - 1, np.searchsorted(piece_end, piece_first + words))
    whole = until < len(piece_end)
    whole[whole] = owner[until[whole]] == owner[whole]
    first, end = piece_first[whole], piece_end[until[whole]]
    # Words are folded from the back, so that a run's hash comes from two running sums.
    power = np.cumprod(np.full(n + 1, np.uint64(0x9E3779B97F4A7C15), np.uint64))
    inverse = np.cumprod(np.full(n + 1, np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64)), np.uint64))
    total = np.concatenate([[np.uint64(0)], np.cumsum(hashes * power[:n])])
    return mixed((total[end] - total[first]) * inverse[first]), owner[whole], start[first], after[end - 1]


def _run_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, data_offsets = batch.column(0).to_numpy(zero_copy_only=False), text_bytes(batch.column(1))
        data, offsets = data_offsets
        for low, high in text_blocks(offsets):
            at = offsets[low : high + 1]
            run, text, first, end = sentence_runs(data[at[0] : at[-1]], at - at[0])
            base = at[text] - at[0]
            yield pa.RecordBatch.from_arrays(
                [pa.array(run.view(np.int64)), pa.array(ids[low + text]), pa.array((first - base).astype(np.int32)), pa.array((end - base).astype(np.int32))],
                ["run", "row", "first", "end"],
            )


def repeated_spans(docs: DataFrame, row: str = "doc_id") -> DataFrame:
    """``row`` and ``spans`` (bytes of the text, end exclusive, with ``original`` row) of all repeated runs but the originals.

    ``docs`` needs ``text`` and a whole number ``row`` that tells its rows apart
    and orders them.
    """
    runs = stored(
        docs.where("text is not null").select(F.col(row).alias("row"), "text").mapInArrow(_run_batches, "run long, row long, first int, end int"),
        "sentence-runs",
    )
    repeated = (
        runs.groupBy("run")
        .agg(F.count("*").alias("copies"), F.min(F.struct("row", "first")).alias("original"))
        .where("copies > 1")
        .select("run", "original")
    )
    copies = runs.join(repeated, "run").where("not (row = original.row and first = original.first)")
    return copies.groupBy("row").agg(
        F.collect_list(F.struct("first", "end", F.col("original.row").alias("original"))).alias("spans")
    ).withColumnRenamed("row", row)


def _cut_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without their spans; adds the removed bytes and the rows that hold the originals."""
    for batch in batches:
        kept, removed, originals = [], [], []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            if not spans.is_valid:
                kept.append(text.as_py())
                removed.append(0)
                originals.append([])
                continue
            raw = (text.as_py() or "").encode()
            own = spans.as_py()
            pieces, done, cut = [], 0, 0
            for first, end in sorted((s["first"], s["end"]) for s in own):
                if end > done:
                    pieces.append(raw[done : max(done, first)])
                    cut += end - max(done, first)
                    done = end
            kept.append(b"".join([*pieces, raw[done:]]).decode())
            removed.append(cut)
            originals.append(sorted({s["original"] for s in own}))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), pa.array(kept, pa.string()), pa.array(removed, pa.int64()), pa.array(originals, pa.list_(pa.int64()))],
            ["doc_id", "text", "removed_bytes", "original_doc_ids"],
        )


def without_repeats(docs: DataFrame) -> DataFrame:
    """Every document with its text less repeated passages.

    Returns ``doc_id``, ``text``, ``removed_bytes`` (0 where nothing repeats) and
    ``original_doc_ids`` (the documents that keep the passages).
    """
    texts = docs.select("doc_id", "text")
    spans = repeated_spans(texts.where("doc_id is not null"))
    return texts.join(spans, "doc_id", "left").mapInArrow(
        _cut_batches, "doc_id long, text string, removed_bytes long, original_doc_ids array<long>"
    )
