"""Finding words that repeat periodically, as generators stuck in a loop write them.

A run is a stretch of words with smallest period ``q`` (words ``q`` apart are
equal) that is at least ``shortest`` words and two periods long, and that no
neighbouring word extends.  All runs of a text are found:

* A suffix tree of the words and one of their reversal are built by Ukkonen's
  method.  Sparse tables over the branching depths of their tours tell in
  constant time how far the texts from two places on, or back, are equal.
* Every run repeats a Lyndon word, which is the longest one from some place on in
  the order of the words or in the opposite order.  Each place gives these two
  candidates; both are extended in both directions.

Every word of a run lies in a stretch of ``shortest // 2`` words that occurs
again in its text, so only such stretches enter the trees, those of several
documents together, parted by words of their own.

Words are separated by ASCII white space and compared exactly.  Null and empty
texts have no runs, and null stays null.  Every row is treated by itself, so
repeated or missing ids do not matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.words import NOT_SPACE, run_hashes, text_blocks, text_bytes, word_hashes

SHORTEST = 12
#: Words whose stretches share a pair of trees; a longer text has a pair of its own.
TREE_WORDS = 50_000


def suffix_tree(word: list[int]) -> tuple[dict[int, int], list[int], list[int], int]:
    """Ukkonen's suffix tree of numbers, the last of which occurs once.

    Returns the edges (node times the number of letters, plus the first letter, to
    the node below), the length of the edge above each node, where the suffix of
    each leaf begins (-1 for other nodes), and the number of letters.
    """
    letters = max(word) + 1
    edges: dict[int, int] = {}
    start, end, link, suffix = [0], [0], [0], [-1]
    node = edge = length = waiting = 0
    last_place = len(word)
    for i, letter in enumerate(word):
        waiting += 1
        unlinked = 0
        while waiting:
            if not length:
                edge = i
            key = node * letters + word[edge]
            below = edges.get(key)
            if below is None:
                edges[key] = len(start)
                start.append(i)
                end.append(last_place)
                link.append(0)
                suffix.append(i - waiting + 1)
                if unlinked:
                    link[unlinked] = node
                    unlinked = 0
            else:
                first = start[below]
                size = end[below] - first
                if length >= size:
                    edge += size
                    length -= size
                    node = below
                    continue
                if word[first + length] == letter:
                    length += 1
                    if unlinked:
                        link[unlinked] = node
                    break
                # The edge is parted, and the rest of the text hangs below the new node.
                parted = len(start)
                edges[key] = parted
                edges[parted * letters + word[first + length]] = below
                edges[parted * letters + letter] = parted + 1
                start += (first, i)
                end += (first + length, last_place)
                link += (0, 0)
                suffix += (-1, i - waiting + 1)
                start[below] = first + length
                if unlinked:
                    link[unlinked] = parted
                unlinked = parted
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = i - waiting + 1
    sizes = [b - a for a, b in zip(start, end)]
    return edges, sizes, suffix, letters


class Extensions:
    """How far the texts from two places on are equal, in constant time."""

    def __init__(self, word: np.ndarray):
        edges, sizes, suffix, letters = suffix_tree(word.tolist())
        keys = np.fromiter(edges, np.int64, len(edges))
        below = np.fromiter(edges.values(), np.int64, len(edges))
        # Children by falling letter, so that the smallest comes off the stack first.
        order = np.argsort(-keys)
        parents = keys[order] // letters
        children = below[order].tolist()
        until = np.searchsorted(-parents, -np.arange(len(sizes)), "right").tolist()
        since = np.searchsorted(-parents, -np.arange(len(sizes)), "left").tolist()
        # A tour that notes each leaf and the depth at which the way to it left that to the leaf before.
        leaves, branches = [], []
        depth = [0] * len(sizes)
        stack = [0]
        branch = 0
        while stack:
            node = stack.pop()
            if node < 0:
                branch = depth[~node]
                continue
            if suffix[node] >= 0:
                leaves.append(suffix[node])
                branches.append(branch)
                continue
            at = depth[node]
            first = since[node]
            for k in range(first, until[node]):
                child = children[k]
                depth[child] = at + sizes[child]
                if k > first:
                    stack.append(~node)
                stack.append(child)
        self.rank = np.empty(len(word), np.int64)
        self.rank[leaves] = np.arange(len(word))
        self.table = [np.array(branches, np.int32)]
        while 2 << len(self.table) - 1 <= len(word):
            half = 1 << len(self.table) - 1
            self.table.append(np.minimum(self.table[-1][:-half], self.table[-1][half:]))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the longest common start of the texts from ``a`` and from ``b`` (other places) on."""
        low, high = np.sort([self.rank[a], self.rank[b]], axis=0)
        low = low + 1
        level = np.frexp((high - low + 1).astype(float))[1] - 1
        found = np.zeros(len(low), np.int64)
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self.table[k][low[at]], self.table[k][high[at] + 1 - (1 << k)])
        return found


def _next_smaller(rank: list[int]) -> list[int]:
    """For each place, the next one with a smaller rank, or the end."""
    found = [len(rank)] * len(rank)
    waiting: list[int] = []
    for i, r in enumerate(rank):
        while waiting and rank[waiting[-1]] > r:
            found[waiting.pop()] = i
        waiting.append(i)
    return found


def runs_of(word: np.ndarray, shortest: int = SHORTEST) -> np.ndarray:
    """Start, length and period of every run in ``word`` (numbers from 1 on), sorted."""
    n = len(word)
    if n < 2:
        return np.zeros((0, 3), np.int64)
    on = Extensions(np.append(word, 0))
    back = Extensions(np.append(word[::-1], 0))
    found = []
    for rank in (on.rank, -on.rank):
        place = np.arange(n)
        after = np.array(_next_smaller(rank.tolist())[:n])
        inside = after <= n
        place, after = place[inside], after[inside]
        period = after - place
        right = on.common(place, after)
        left = np.zeros(len(place), np.int64)
        inner = place > 0
        left[inner] = back.common(n - place[inner], n - after[inner])
        length = left + period + right
        whole = length >= np.maximum(shortest, 2 * period)
        found.append(np.stack([place - left, length, period], axis=1)[whole])
    runs = np.unique(np.concatenate(found), axis=0)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _recurring(hashes: np.ndarray, text: np.ndarray, n_texts: int, length: int) -> np.ndarray:
    """Words that lie in a stretch of ``length`` words which occurs again in the same text."""
    covered = np.zeros(len(hashes) + 1, np.int64)
    if len(hashes) < length:
        return covered[:-1] > 0
    first = np.flatnonzero(text[: len(hashes) - length + 1] == text[length - 1 :])
    stretch, of = run_hashes(hashes, text, n_texts, length)
    long_enough = np.bincount(text, minlength=n_texts)[of] >= length
    marks = stretch[long_enough] + of[long_enough].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(marks)
    same = marks[order[1:]] == marks[order[:-1]]
    again = np.zeros(len(marks), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    np.add.at(covered, first[again], 1)
    np.add.at(covered, first[again] + length, -1)
    return np.cumsum(covered[:-1]) > 0


def runs_in_texts(hashes: np.ndarray, text: np.ndarray, n_texts: int, shortest: int = SHORTEST) -> np.ndarray:
    """Start (from the first word of all texts), length and period of every run within a text, sorted."""
    inside = np.concatenate([[False], _recurring(hashes, text, n_texts, shortest // 2), [False]])
    # Stretches end with their text, too.
    new_text = np.concatenate([[True], text[1:] != text[:-1], [True]])
    first = np.flatnonzero(inside[1:] & (~inside[:-1] | new_text))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | new_text))
    long_enough = end - first >= shortest
    first, end = first[long_enough], end[long_enough]
    found = [np.zeros((0, 3), np.int64)]
    low = 0
    size = np.cumsum(end - first)
    while low < len(first):
        high = max(low + 1, int(np.searchsorted(size, size[low] + TREE_WORDS)))
        parts = [np.arange(a, b) for a, b in zip(first[low:high], end[low:high])]
        at = np.concatenate([np.append(p, -1) for p in parts])
        word = np.empty(len(at), np.int64)
        parting = at < 0
        word[~parting] = np.unique(hashes[at[~parting]], return_inverse=True)[1] + 1
        word[parting] = word[~parting].max() + 1 + np.arange(parting.sum())
        runs = runs_of(word, shortest)
        runs[:, 0] = at[runs[:, 0]]
        found.append(runs)
        low = high
    return np.concatenate(found)


def _find_runs(shortest: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for low, high in text_blocks(offsets):
                at = offsets[low : high + 1]
                hashes, _, text = word_hashes(data[at[0] : at[-1]], at - at[0], NOT_SPACE, fold=False)
                runs = runs_in_texts(hashes, text, high - low, shortest)
                words_before = np.searchsorted(text, np.arange(high - low))
                own: dict[int, list[dict]] = {}
                for start, length, period in runs.tolist():
                    of = int(text[start])
                    own.setdefault(of, []).append({"start": start - int(words_before[of]), "length": length, "period": period})
                texts = batch.column(1).slice(low, high - low)
                changed = texts
                if own:
                    changed = texts.cast(pa.binary()).to_pylist()
                    for of, found in own.items():
                        words = changed[of].split()
                        keep = np.ones(len(words), bool)
                        for run in found:
                            keep[run["start"] + run["period"] : run["start"] + run["length"]] = False
                        changed[of] = b" ".join([words[k] for k in np.flatnonzero(keep)])
                    changed = pa.array(changed, pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low).cast(pa.int64()), changed.cast(pa.string()), pa.array([own.get(i, []) for i in range(high - low)], kind)],
                    ["doc_id", "text", "runs"],
                )

    return find


def without_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Every document with only the first period of each run.

    Returns ``doc_id``, ``text`` (unchanged without a run, else its remaining words
    joined by a space each) and ``runs`` (``start``, ``length`` and ``period`` in
    words, by start and then period).
    """
    return docs.select("doc_id", "text").mapInArrow(
        _find_runs(shortest), "doc_id long, text string, runs array<struct<start:long,length:long,period:long>>"
    )


def run_report(docs: DataFrame) -> DataFrame:
    """For each document: its runs, the longest of them, and digests of all runs and of the words that are left."""
    longest = F.expr("array_max(transform(runs, r -> struct(r.length as length, -r.start as start, -r.period as period)))")
    listed = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    words = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return (
        without_runs(docs)
        .withColumn("longest", longest)
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            (-F.col("longest.start")).alias("start"),
            "longest.length",
            (-F.col("longest.period")).alias("period"),
            F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
            F.sha2(listed, 256).alias("runs_sha256"),
            F.sha2(F.coalesce(words, F.lit("")), 256).alias("collapsed_sha256"),
        )
    )
