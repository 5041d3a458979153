"""Bloom filters over 64-bit hashes, filled by all tasks and merged slice by slice."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meterlake.llm.stored import small_batches

#: Bits of a filter; a filter of this size is sent to every executor, whatever the input.
BITS = 1 << 26
#: Bytes that are merged as one row.
SLICE = 1 << 14


class BloomFilter:
    """Two bits for each hash.  What was added is always found; other hashes are found by chance,
    more often the fuller the filter is."""

    def __init__(self, bits: int = BITS, data: np.ndarray | None = None):
        self.bits = bits
        self.data = np.zeros(bits // 8, np.uint8) if data is None else data

    def _places(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for shift in (0, 32):
            place = (hashes >> np.uint64(shift)) & np.uint64(self.bits - 1)
            yield (place >> np.uint64(3)).astype(np.int64), np.left_shift(np.uint8(1), (place & np.uint64(7)).astype(np.uint8))

    def add(self, hashes: np.ndarray) -> None:
        for byte, bit in self._places(hashes):
            np.bitwise_or.at(self.data, byte, bit)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), bool)
        for byte, bit in self._places(hashes):
            found &= (self.data[byte] & bit) != 0
        return found

    def __or__(self, other: BloomFilter) -> BloomFilter:
        return BloomFilter(self.bits, self.data | other.data)


def filled_filter(
    rows: DataFrame, hashes: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]], twice: bool = False, bits: int = BITS
) -> BloomFilter:
    """A filter of all hashes that ``hashes`` yields over ``rows`` or, with ``twice``, of those yielded at least twice.

    Each task fills two filters: what it has seen once, and what it has seen
    again.  Two tasks' filters are merged bit by bit; what both have seen once
    counts as seen again.
    """

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, again = BloomFilter(bits), BloomFilter(bits if twice else 8)
        for found in hashes(batches):
            if twice:
                found, count = np.unique(found, return_counts=True)
                again.add(found[(count > 1) | once.has(found)])
            once.add(found)
        size = min(SLICE, len(once.data))
        kept = {k: (once.data[at : at + size], again.data[at : at + size]) for k, at in enumerate(range(0, len(once.data), size)) if once.data[at : at + size].any()}
        yield _packed(kept)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for k, *packed in zip(*(c.to_pylist() for c in batch.columns)):
                once, again = (np.frombuffer(zlib.decompress(p), np.uint8) for p in packed)
                if k in total:
                    had, had_again = total[k]
                    again = again | had_again | (once & had) if twice else again
                    once = once | had
                total[k] = once, again
        yield _packed({k: (again if twice else once, once[:0]) for k, (once, again) in total.items()})

    schema = "slice int, once binary, again binary"
    merged = BloomFilter(bits)
    size = min(SLICE, len(merged.data))
    with small_batches(rows.sparkSession):
        slices = rows.mapInArrow(fill, schema).repartition("slice").mapInArrow(merge, schema).collect()
    for k, packed, _ in slices:
        merged.data[k * size : (k + 1) * size] = np.frombuffer(zlib.decompress(packed), np.uint8)
    return merged


def _packed(slices: dict[int, tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    columns = [[zlib.compress(pair[i].tobytes(), 1) for pair in slices.values()] for i in (0, 1)]
    return pa.RecordBatch.from_arrays([pa.array(list(slices), pa.int32()), *(pa.array(c, pa.binary()) for c in columns)], ["slice", "once", "again"])
