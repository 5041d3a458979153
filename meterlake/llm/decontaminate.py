"""Finding and removing benchmark passages in documents.

The words of all benchmark items are put into one generalised suffix automaton.
The words of each document run through it, and at every word the automaton
knows the longest stretch ending there that also occurs in an item.  Where that
stretch reaches ``window`` words, or covers a whole shorter item, its words are
*hit*.

Words are runs of ASCII letters, digits and non-ASCII characters; A-Z count as
a-z.  Null and empty texts have no words and are never contaminated.  Repeated
items share their windows and are all reported; an item without an id can hit
words but is not reported.  Benchmarks of more words than ``automaton_words``
are dealt into blocks with an automaton each, so that each stays small enough
to be built by one task and sent to all executors, whatever the size of the
benchmark.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.stored import stored
from meterlake.llm.words import ALPHANUMERIC, text_blocks, text_bytes, word_hashes

WINDOW = 10
AUTOMATON_WORDS = 250_000

#: What :data:`ALPHANUMERIC` bytes are in characters.
_WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"

_HITS = "doc_id long, n_words long, spans array<struct<first:long,last:long>>, items array<string>"


class ItemAutomaton:
    """Generalised suffix automaton over word numbers.

    ``longest[s]`` and ``link[s]`` are the usual length and suffix link of state
    ``s``; ``items[s]`` holds the items in which the window that ends in ``s``
    occurs, for the states that stand for exactly one window's length.
    """

    def __init__(self, texts: list[tuple[str | None, np.ndarray]], window: int):
        self.window = window
        self.vocabulary = np.unique(np.concatenate([h for _, h in texts] or [np.zeros(0, np.uint64)]))
        self.next: list[dict[int, int]] = [{}]
        self.link, self.longest = [-1], [0]
        numbered = [(item, np.searchsorted(self.vocabulary, h).tolist()) for item, h in texts if len(h)]
        for _, words in numbered:
            last = 0
            for w in words:
                last = self._extend(last, w)
        self.shortest = min([window, *(len(words) for _, words in numbered)])
        #: For each state, the windows that end where it ends: (length, item ids).
        self.items: dict[int, dict[int, set]] = {}
        for item, words in numbered:
            length = min(window, len(words))
            state = matched = 0
            for w in words:
                state, matched = self.step(state, matched, w)
                if matched >= length:
                    at = state
                    while self.longest[self.link[at]] >= length:
                        at = self.link[at]
                    self.items.setdefault(at, {}).setdefault(length, set()).add(item)
        #: For each state, the nearest one on its way along the suffix links that ends a window; 0 without any.
        self.window_end = [0] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.longest.__getitem__):
            self.window_end[state] = state if state in self.items else self.window_end[self.link[state]]

    def _extend(self, last: int, w: int) -> int:
        known = self.next[last].get(w)
        if known is not None and self.longest[known] == self.longest[last] + 1:
            return known
        if known is not None:
            return self._split(last, w, known)
        new = self._state({}, self.longest[last] + 1, 0)
        at = last
        while at >= 0 and w not in self.next[at]:
            self.next[at][w] = new
            at = self.link[at]
        if at >= 0:
            known = self.next[at][w]
            self.link[new] = known if self.longest[known] == self.longest[at] + 1 else self._split(at, w, known)
        return new

    def _split(self, at: int, w: int, known: int) -> int:
        """Give the shorter strings of state ``known`` a state of their own."""
        copy = self._state(dict(self.next[known]), self.longest[at] + 1, self.link[known])
        self.link[known] = copy
        while at >= 0 and self.next[at].get(w) == known:
            self.next[at][w] = copy
            at = self.link[at]
        return copy

    def _state(self, following: dict[int, int], longest: int, link: int) -> int:
        self.next.append(following)
        self.longest.append(longest)
        self.link.append(link)
        return len(self.next) - 1

    def step(self, state: int, matched: int, w: int) -> tuple[int, int]:
        """The state and match length after one more word."""
        while state and w not in self.next[state]:
            state = self.link[state]
            matched = self.longest[state]
        if w in self.next[state]:
            return self.next[state][w], matched + 1
        return 0, 0

    def windows_at(self, state: int, matched: int) -> Iterator[tuple[int, set]]:
        """All windows that end at a state reached with a match of that length."""
        while state := self.window_end[state]:
            for length, items in self.items[state].items():
                if length <= matched:
                    yield length, items
            state = self.link[state]

    def search(self, hashes: np.ndarray) -> tuple[list[tuple[int, int]], set]:
        """Hit ranges of words (last included) and the items found in one text."""
        number = np.searchsorted(self.vocabulary, hashes)
        known = self.vocabulary[np.minimum(number, len(self.vocabulary) - 1)] == hashes
        spans: list[tuple[int, int]] = []
        found: set = set()
        # Only stretches of known words can hold a window.
        change = np.flatnonzero(np.diff(np.concatenate([[False], known, [False]]).astype(np.int8)))
        for first, end in zip(change[::2].tolist(), change[1::2].tolist()):
            if end - first < self.shortest:
                continue
            state = matched = 0
            for at, w in enumerate(number[first:end].tolist(), first):
                state, matched = self.step(state, matched, w)
                if matched < self.shortest:
                    continue
                longest = 0
                for length, items in self.windows_at(state, matched):
                    longest = max(longest, length)
                    found |= items
                if longest:
                    low = at - longest + 1
                    while spans and low <= spans[-1][1] + 1:
                        low = min(low, spans.pop()[0])
                    spans.append((low, at))
        return spans, found


def _automata(benchmark: DataFrame, window: int, automaton_words: int) -> Iterator[ItemAutomaton]:
    """Automata over blocks of about ``automaton_words`` words of items, each built in a task of its own."""

    def build(items: pa.Table) -> pa.Table:
        data, offsets = text_bytes(items.column("text").combine_chunks())
        hashes, _, text = word_hashes(data, offsets, ALPHANUMERIC)
        words = np.split(hashes, np.searchsorted(text, np.arange(1, len(items))))
        automaton = ItemAutomaton(list(zip(items.column("item_id").to_pylist(), words)), window)
        return pa.table({"automaton": pa.array([pickle.dumps(automaton)], pa.binary())})

    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    n_words = items.agg(F.sum(F.regexp_count("text", F.lit(_WORD)))).first()[0] or 0
    blocks = max(1, -(-n_words // automaton_words))
    # Equal texts meet in one block, where they share their states.
    dealt = items.withColumn("block", F.pmod(F.xxhash64("text"), F.lit(blocks)))
    built = stored(dealt.groupBy("block").applyInArrow(build, "automaton binary"), "item-automata")
    found = False
    for row in built.toLocalIterator():
        found = True
        yield pickle.loads(row.automaton)
    if not found:
        yield ItemAutomaton([], window)


def _search_batches(shared: Broadcast):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton: ItemAutomaton = shared.value
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            counts, spans, items = [], [], []
            for low, high in text_blocks(offsets):
                at = offsets[low : high + 1]
                hashes, _, text = word_hashes(data[at[0] : at[-1]], at - at[0], ALPHANUMERIC)
                ends = np.searchsorted(text, np.arange(high - low + 1))
                for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
                    hit, found = automaton.search(hashes[a:b]) if len(automaton.vocabulary) else ([], set())
                    counts.append(b - a)
                    spans.append([{"first": x, "last": y} for x, y in hit])
                    items.append([x for x in found if x is not None])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).cast(pa.int64()),
                    pa.array(counts, pa.int64()),
                    pa.array(spans, pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
                    pa.array(items, pa.list_(pa.string())),
                ],
                ["doc_id", "n_words", "spans", "items"],
            )

    return search


def _cut_batches(shared: Broadcast | None, most: float, text_at: int, chars_at: int | None):
    """Cuts what the automaton finds or, without one, the spans in the last column, which goes."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton: ItemAutomaton | None = shared.value if shared else None
        for batch in batches:
            known = None
            if automaton is None:
                known = batch.column(batch.num_columns - 1)
                batch = batch.select(list(range(batch.num_columns - 1)))
            column = batch.column(text_at)
            changed: dict[int, str | None] = {}
            for i, text in enumerate(column):
                if known is not None and not known[i].is_valid:
                    continue
                data, offsets = text_bytes(pa.array([text.as_py()], pa.string()))
                hashes, start, _ = word_hashes(data, offsets, ALPHANUMERIC)
                if known is not None:
                    spans = [(s["first"], s["last"]) for s in known[i].as_py()]
                else:
                    spans, _ = automaton.search(hashes) if len(automaton.vocabulary) else ([], set())
                if not spans:
                    continue
                if sum(b - a + 1 for a, b in spans) > most * len(hashes):
                    changed[i] = None
                    continue
                ends = [*start.tolist(), len(data)]
                pieces, done = [], 0
                for a, b in spans:
                    pieces.append(data[done : ends[a]].tobytes())
                    done = ends[b + 1]
                changed[i] = b"".join([*pieces, data[done:].tobytes()]).decode()
            if changed:
                texts = column.to_pylist()
                for i, text in changed.items():
                    texts[i] = text
                new = pa.array(texts, column.type)
                batch = batch.set_column(text_at, batch.schema.field(text_at), new)
                if chars_at is not None:
                    kind = batch.schema.field(chars_at)
                    chars = batch.column(chars_at).to_pylist()
                    for i, text in changed.items():
                        chars[i] = len(text or "")
                    batch = batch.set_column(chars_at, kind, pa.array(chars, kind.type))
                keep = np.ones(len(batch), bool)
                keep[[i for i, text in changed.items() if text is None]] = False
                batch = batch.filter(pa.array(keep))
            yield batch

    return cut


def without_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    most: float = 0.5,
    automaton_words: int = AUTOMATON_WORDS,
) -> DataFrame:
    """``docs`` without benchmark passages, all columns kept.

    A document with more than the share ``most`` of its words in passages is
    dropped; from others the passages are cut, each with the separators that
    follow it, and ``n_chars``, if there is such a column, is counted anew.
    Passages of all automata are found in the uncut text and judged together.
    """
    spark = docs.sparkSession
    names = docs.columns
    chars_at = names.index("n_chars") if "n_chars" in names else None
    automata = [spark.sparkContext.broadcast(a) for a in _automata(benchmark, window, automaton_words)]
    if len(automata) == 1:
        return docs.mapInArrow(_cut_batches(automata[0], most, names.index("text"), chars_at), docs.schema)
    # Ids may be missing or repeat, so rows get numbers of their own, stored to stay the same.
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    texts = rows.select(F.col("_row").alias("doc_id"), "text")
    found = [texts.mapInArrow(_search_batches(a), _HITS).where("size(spans) > 0").select("doc_id", "spans") for a in automata]
    spans = (
        stored(reduce(DataFrame.unionAll, found), "benchmark-spans")
        .groupBy(F.col("doc_id").alias("_row"))
        .agg(F.collect_list("spans").alias("lists"))
        .select("_row", F.expr(_joined_spans("lists")).alias("_spans"))
    )
    return (
        rows.join(spans, "_row", "left")
        .select(*names, "_spans")
        .mapInArrow(_cut_batches(None, most, names.index("text"), chars_at), docs.schema)
    )


def _joined_spans(lists: str) -> str:
    """SQL that merges lists of word ranges into disjoint ascending ranges."""
    return f"""aggregate(array_sort(flatten({lists})), cast(array() as array<struct<first:long,last:long>>),
        (done, s) -> if(size(done) > 0 and s.first <= element_at(done, -1).last + 1,
            concat(slice(done, 1, size(done) - 1), array(named_struct('first', element_at(done, -1).first,
                'last', greatest(element_at(done, -1).last, s.last)))),
            concat(done, array(s))))"""


def benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, automaton_words: int = AUTOMATON_WORDS
) -> DataFrame:
    """Benchmark passages in each document.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``.  Returns ``doc_id``, ``n_words``, ``spans`` (disjoint ranges of hit
    words, counted from 0, last included) and ``items`` (ids, sorted as text).
    """
    spark = docs.sparkSession
    automata = [spark.sparkContext.broadcast(a) for a in _automata(benchmark, window, automaton_words)]
    texts = docs.select("doc_id", "text")
    if len(automata) == 1:
        return texts.mapInArrow(_search_batches(automata[0]), _HITS).withColumn("items", F.array_sort("items"))
    # Ids may be missing or repeat, so rows get numbers of their own, stored to stay the same.
    rows = stored(texts.withColumn("row", F.monotonically_increasing_id()), "numbered-documents")
    numbered = rows.select(F.col("row").alias("doc_id"), "text")
    every = stored(reduce(DataFrame.unionAll, [numbered.mapInArrow(_search_batches(a), _HITS) for a in automata]), "benchmark-hits")
    hits = (
        every.groupBy(F.col("doc_id").alias("row"), "n_words")
        .agg(F.collect_list("spans").alias("lists"), F.collect_list("items").alias("found"))
        .select(
            "row",
            "n_words",
            F.expr(_joined_spans("lists")).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten("found"))).alias("items"),
        )
    )
    return rows.select("row", "doc_id").join(hits, "row").drop("row")


def contamination_report(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """For each document: its words, those inside benchmark passages, and a digest of the items found."""
    hits = benchmark_hits(docs, benchmark, window)
    return hits.select(
        "doc_id",
        "n_words",
        F.expr("aggregate(spans, 0L, (n, s) -> n + s.last - s.first + 1)").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )
