"""Hashes of the words of whole Arrow text columns.

Words are found and hashed with numpy over the bytes of all texts of a batch,
without a Python object for each word.  A word's hash depends only on its bytes
(after folding), so equal words have equal hashes in every task and every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes handled at once; bounds the memory that the hashing needs.
BLOCK_BYTES = 1 << 18

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n - 1 of an odd number and of its inverse modulo 2**64."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, BLOCK_BYTES + 4096)
        _powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, _ODD, np.uint64)]), dtype=np.uint64)
        _inverses = np.cumprod(
            np.concatenate([[np.uint64(1)], np.full(size - 1, _ODD_INVERSE, np.uint64)]), dtype=np.uint64
        )
    return _powers, _inverses


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


#: A 64-bit value for each byte, and the same with A-Z as a-z.
_EXACT = mixed(np.arange(1, 257, dtype=np.uint64) * _ODD)
_FOLDED = _EXACT.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _EXACT[ord("a") : ord("z") + 1]

#: Word bytes: anything but ASCII white space; ASCII letters and digits or any non-ASCII character.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
ALPHANUMERIC = np.zeros(256, bool)
for _first, _last in (("0", "9"), ("A", "Z"), ("a", "z")):
    ALPHANUMERIC[ord(_first) : ord(_last) + 1] = True
ALPHANUMERIC[0x80:] = True


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts one after another, and where each begins (one more
    than there are texts).  Null is taken as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def _cut(data: np.ndarray, at: int, word: np.ndarray) -> int:
    """The first place from ``at`` on that no word crosses."""
    while at < len(data):
        outside = np.flatnonzero(~word[data[at : at + 4096]])
        if len(outside):
            return at + int(outside[0])
        at += 4096
    return len(data)


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, word: np.ndarray, fold: bool = True
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and text number of every maximal run of ``word`` bytes.

    No word spans two texts.  With ``fold``, A-Z count as a-z.
    """
    values = _FOLDED if fold else _EXACT
    hashes, starts = [], []
    low = 0
    while low < len(data):
        high = _cut(data, min(low + BLOCK_BYTES, len(data)), word)
        high = max(high, low + 1)
        part = data[low:high]
        inside = np.zeros(len(part) + 2, bool)
        inside[1:-1] = word[part]
        edge = np.zeros(len(part) + 1, bool)
        edge[offsets[np.searchsorted(offsets, low) : np.searchsorted(offsets, high, "right")] - low] = True
        first = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
        end = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
        power, inverse = _powers_to(len(part) + 1)
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(values[part] * power[: len(part)], out=total[1:])
        hashes.append(mixed((total[end] - total[first]) * inverse[first]))
        starts.append(first + low)
        low = high
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    start = np.concatenate(starts)
    return np.concatenate(hashes), start, np.searchsorted(offsets, start, "right") - 1


def _seed(length: int) -> np.uint64:
    return np.uint64(length * int(_ODD) % 2**64)


def run_hashes(words: np.ndarray, text: np.ndarray, n_texts: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``length`` consecutive words of a text, with text numbers.

    A text of fewer words, but not none, gives one hash of its whole sequence.
    """
    count = np.bincount(text, minlength=n_texts)
    first = np.cumsum(count) - count
    found, of = [], []
    if len(words) >= length:
        h = np.full(len(words) - length + 1, _seed(length))
        for j in range(length):
            h = mixed(h + words[j : len(words) - length + 1 + j])
        whole = text[: len(h)] == text[length - 1 :]
        found.append(h[whole])
        of.append(text[: len(h)][whole])
    for n in range(1, length):
        short = np.flatnonzero(count == n)
        h = np.full(len(short), _seed(n))
        for j in range(n):
            h = mixed(h + words[first[short] + j])
        found.append(h)
        of.append(short)
    h, of = np.concatenate(found), np.concatenate(of)
    order = np.argsort(of, kind="stable")
    return h[order], of[order]


def text_blocks(offsets: np.ndarray, most: int = 10_000) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts: at most ``most``, and about ``BLOCK_BYTES`` together unless one alone is longer."""
    low, n = 0, len(offsets) - 1
    while low < n:
        high = int(np.searchsorted(offsets, offsets[low] + BLOCK_BYTES, "right")) - 1
        high = min(max(low + 1, high), low + most, n)
        yield low, high
        low = high
