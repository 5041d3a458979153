"""Mining phrases whose words stand together more often than chance would have it.

A phrase of 2 to ``longest`` words is a candidate where it occurs at least ``least``
times in a language.  Cut in two, it would occur by chance as often as its parts'
frequencies say; its score is how many thousandths of that it reaches, at the cut
where this is least.

*Counting* follows Toivonen.  A sample of the documents proposes phrases.  A full
pass counts these and their negative border: all phrases that are not proposed,
but whose parts one word shorter are.  Where a phrase of the border turns out
frequent, longer ones may have been overlooked, so it is added to the proposals
and a further pass counts all longer phrases that it allows, step by step up to the
longest.  Then nothing is overlooked.  Phrases are counted by hashes of 64 bits.  A
last pass spells the frequent ones out; each is looked for only in texts of one
``home``, a number drawn from the whole text, so that a phrase that is everywhere is
not spelt by every task.

What is proposed is kept in a Bloom filter of fixed size (``bits``).  Phrases found
in it by chance are counted, too, and change nothing.  The sample decides only what
the further pass has to do.

Texts are cut into pieces at ``.,;:!?`` and line breaks, and pieces at spaces and tabs
into words; A-Z count as a-z.  Every occurrence counts, overlapping ones and
those in repeated rows, too.  A null language counts as ``und``, null and empty texts have no
words, and ids do not matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.llm.filters import BITS, BloomFilter, filled_filter
from meterlake.llm.stored import stored
from meterlake.llm.words import mixed, text_blocks, text_bytes, word_hashes

LONGEST = 5
LEAST = 100
TOP = 2000
#: Share of the documents that proposes phrases, and the share of the expected count that suffices there.
SAMPLE, LENIENCE = 0.1, 0.5
#: Different phrases that a task counts before it hands them on.
HELD = 1_000_000

_MARKS = b".,;:!?\n\v\f\r"
_MARK = np.zeros(256, bool)
_MARK[list(_MARKS)] = True
_WORD = ~_MARK
_WORD[list(b" \t")] = False

class _Block(NamedTuple):
    """Some texts of a batch; arrays have an entry for each word."""

    data: np.ndarray
    start: np.ndarray
    #: Number of the text in the batch, and its home.
    text: np.ndarray
    home: np.ndarray
    #: Hashes of the phrases of 1, 2 ... words that begin with each word, and how many words its piece has from there.
    phrases: list[np.ndarray]
    left: np.ndarray


def _blocks(batch: pa.RecordBatch, longest: int) -> Iterator[_Block]:
    data, offsets = text_bytes(batch.column("text"))
    lang = batch.column("lang").dictionary_encode()
    names = pa.array([name or "" for name in lang.dictionary.to_pylist()])
    seeds = word_hashes(*text_bytes(names), np.ones(256, bool))[0] if len(names) else np.zeros(0, np.uint64)
    # Mixed once more, so that a word and a language may change places and still differ.
    seeds = mixed(~seeds)[lang.indices.to_numpy(zero_copy_only=False)]
    for low, high in text_blocks(offsets):
        at = offsets[low : high + 1]
        part = data[at[0] : at[-1]]
        words, start, text = word_hashes(part, at - at[0], _WORD)
        if not len(words):
            continue
        marks = np.cumsum(_MARK[part])[start]
        ends = np.flatnonzero(np.append((marks[1:] != marks[:-1]) | (text[1:] != text[:-1]), True))
        left = ends[np.searchsorted(ends, np.arange(len(words)))] - np.arange(len(words)) + 1
        phrase = mixed(words + seeds[low + text])
        phrases = [phrase]
        for n in range(1, longest):
            phrase = mixed(phrase[:-1] * np.uint64(3) + words[n:]) if len(phrase) > 1 else phrase[:0]
            phrases.append(phrase)
        first = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
        home = (mixed(np.add.reduceat(words, first)) >> np.uint64(48)).astype(np.int32)
        yield _Block(part, start, low + text, np.repeat(home, np.diff(np.append(first, len(words)))), phrases, left)


def _to_count(block: _Block, proposed: BloomFilter | None, before: BloomFilter | None) -> Iterator[np.ndarray]:
    """For 1, 2 ... words: which phrases are proposed or of the border, and were not when ``before`` was proposed.

    Without ``proposed``, all are.  In a further pass, what is counted anew allows
    longer phrases at once, so that no frequent phrase needs a third one.
    """
    known = known_before = np.ones(len(block.left), bool)
    for n, phrase in enumerate(block.phrases, 1):
        allowed = allowed_before = block.left[: len(phrase)] >= n
        if n > 1:
            allowed = allowed & known[: len(phrase)] & known[1 : len(phrase) + 1]
            allowed_before = allowed_before & known_before[: len(phrase)] & known_before[1 : len(phrase) + 1]
        yield allowed & ~allowed_before if before else allowed
        known = allowed.copy()
        if before:
            known[allowed_before] = proposed.has(phrase[allowed_before])
            known_before = allowed_before.copy()
            known_before[allowed_before] = before.has(phrase[allowed_before])
        elif proposed:
            known[allowed] = proposed.has(phrase[allowed])


class _Counts:
    """Counts and smallest homes of phrases by hash, handed on as rows when there are many."""

    def __init__(self) -> None:
        self.waiting: list[tuple[np.ndarray, ...]] = []
        self.size = 0

    def add(self, phrase: np.ndarray, words: int, home: np.ndarray) -> None:
        if len(phrase):
            self.waiting.append(self._summed(phrase, np.full(len(phrase), words, np.int8), home, np.ones(len(phrase), np.int32)))
            self.size += len(self.waiting[-1][0])

    @staticmethod
    def _summed(phrase: np.ndarray, words: np.ndarray, home: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, ...]:
        order = np.argsort(phrase)
        phrase = phrase[order]
        first = np.flatnonzero(np.append(True, phrase[1:] != phrase[:-1]))
        return phrase[first], words[order[first]], np.minimum.reduceat(home[order], first), np.add.reduceat(n[order], first)

    def rows(self) -> Iterator[pa.RecordBatch]:
        if self.waiting:
            phrase, words, home, n = self._summed(*(np.concatenate(c) for c in zip(*self.waiting)))
            yield pa.RecordBatch.from_arrays([pa.array(phrase.view(np.int64)), pa.array(words), pa.array(home), pa.array(n.astype(np.int64))], ["phrase", "words", "home", "n"])
        self.waiting, self.size = [], 0


def _frequent(texts: DataFrame, proposed: BloomFilter | None, before: BloomFilter | None, longest: int, least: int, name: str) -> DataFrame:
    """Hash, words, home and count of the phrases that occur ``least`` times, of those that ``proposed`` allows and ``before`` did not."""
    shared = texts.sparkSession.sparkContext.broadcast((proposed, before))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        proposed, before = shared.value
        counts = _Counts()
        for batch in batches:
            for block in _blocks(batch, longest):
                for n, (phrase, new) in enumerate(zip(block.phrases, _to_count(block, proposed, before)), 1):
                    counts.add(phrase[new], n, block.home[: len(phrase)][new])
                if counts.size > HELD:
                    yield from counts.rows()
        yield from counts.rows()

    rows = texts.mapInArrow(count, "phrase long, words tinyint, home int, n long")
    total = rows.groupBy("phrase").agg(F.min("words").alias("words"), F.min("home").alias("home"), F.sum("n").alias("n"))
    return stored(total.where(F.col("n") >= least), name)


def _hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (batch.column(0).to_numpy().view(np.uint64) for batch in batches)


def _overlooked(frequent: DataFrame, proposed: BloomFilter, longest: int) -> DataFrame:
    """Frequent phrases of the border: those that were not proposed and that longer ones may hold."""
    shared = frequent.sparkSession.sparkContext.broadcast(proposed)

    def new(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(~shared.value.has(batch.column(0).to_numpy().view(np.uint64))))

    return stored(frequent.where(F.col("words") < longest).select("phrase").mapInArrow(new, "phrase long"), "border-phrases")


def _at_home(phrase: np.ndarray, home: np.ndarray) -> np.ndarray:
    return mixed(phrase + home.astype(np.uint64))


def _spelt(texts: DataFrame, frequent: DataFrame, longest: int, bits: int) -> DataFrame:
    """``lang``, ``phrase`` and count ``n`` of the frequent phrases; the empty phrase stands for all words."""

    def homes(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (_at_home(batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy()) for batch in batches)

    shared = texts.sparkSession.sparkContext.broadcast(filled_filter(frequent.select("phrase", "home"), homes, bits=bits))

    def rows(hashes: list[int | None], lang: list[str], spelling: list[str], n: list[int]) -> pa.RecordBatch:
        columns = [pa.array(hashes, pa.uint64()).view(pa.int64()), pa.array(lang, pa.string()), pa.array(spelling, pa.string()), pa.array(n, pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["phrase", "lang", "spelling", "all_words"])

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, int] = {}
        for batch in batches:
            lang = batch.column("lang").to_pylist()
            for data, start, text, home, phrases, left in _blocks(batch, longest):
                for of, n in zip(*(a.tolist() for a in np.unique(text, return_counts=True))):
                    totals[lang[of]] = totals.get(lang[of], 0) + n
                end = np.append(start[1:], len(data))
                for n, phrase in enumerate(phrases, 1):
                    at = np.flatnonzero(left[: len(phrase)] >= n)
                    at = at[shared.value.has(_at_home(phrase[at], home[at]))]
                    hashes, first = np.unique(phrase[at], return_index=True)
                    at = at[first].tolist()
                    words = [data[start[k] : end[k + n - 1]].tobytes().rstrip(_MARKS + b" \t").lower().split() for k in at]
                    yield rows(hashes.tolist(), [lang[text[k]] for k in at], [b" ".join(w).decode() for w in words], [0] * len(at))
        yield rows([None] * len(totals), list(totals), [""] * len(totals), list(totals.values()))

    found = stored(texts.mapInArrow(spell, "phrase long, lang string, spelling string, all_words long"), "spelt-phrases")
    once = found.where("phrase is not null").groupBy("phrase").agg(F.min("lang").alias("lang"), F.min("spelling").alias("spelling"))
    totals = found.where("phrase is null").groupBy("lang").agg(F.lit("").alias("phrase"), F.sum("all_words").alias("n"))
    spelt = frequent.select("phrase", "n").join(once, "phrase").select("lang", F.col("spelling").alias("phrase"), "n")
    return stored(spelt.union(totals), "frequent-phrases")


def frequent_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, sample: float = SAMPLE, bits: int = BITS) -> DataFrame:
    """``lang``, ``phrase`` (words joined by a space) and count ``n`` of all phrases of 1 to ``longest``
    words that occur at least ``least`` times.

    The empty phrase has the number of all words of its language.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text is not null")
    in_sample = max(1, int(least * sample * LENIENCE))
    proposals = _frequent(texts.sample(sample, seed=1), None, None, longest, in_sample, "proposed-phrases")
    proposed = filled_filter(proposals.select("phrase"), _hashes, bits=bits)
    every = _frequent(texts, proposed, None, longest, least, "counted-phrases")
    border = _overlooked(every, proposed, longest)
    if not border.isEmpty():
        further = proposed | filled_filter(border, _hashes, bits=bits)
        every = every.union(_frequent(texts, further, proposed, longest, least, "further-phrases"))
    return _spelt(texts, every, longest, bits)


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, top: int = TOP, sample: float = SAMPLE, bits: int = BITS) -> DataFrame:
    """The ``top`` phrases of each language by score.

    Returns ``lang``, ``rank`` (from 1), ``phrase``, ``a`` (its count), ``l`` and ``r`` (those of
    its parts at the deciding cut, the first one among equals), ``n`` (words of the language) and
    ``score`` = floor(1000 * a * n / (l * r)).  Phrases that only occur inside one longer
    candidate are left out.
    """
    counts = frequent_phrases(docs, longest, least, sample, bits)
    phrases = counts.where("phrase <> ''").withColumn("words", F.split("phrase", " "))
    candidates = phrases.where("size(words) > 1")
    part = "array_join(slice(words, {}, {}), ' ')"
    inner = F.explode(F.array(F.expr(part.format(1, "size(words) - 1")), F.expr(part.format(2, "size(words) - 1"))))
    covered = candidates.where("size(words) > 2").select("lang", inner.alias("phrase"), "n").distinct()
    cuts = (
        candidates.join(covered, ["lang", "phrase", "n"], "left_anti")
        .select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
        .select("lang", "phrase", "a", "k", F.expr(part.format(1, "k")).alias("first"), F.expr(part.format("k + 1", "size(words) - k")).alias("rest"))
    )
    frequencies = phrases.select("lang", "phrase", "n")
    totals = counts.where("phrase = ''").select("lang", "n")
    score = F.expr("cast(1000 * cast(a as decimal(19, 0)) * n as decimal(38, 0)) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    best = (
        cuts.join(frequencies.toDF("lang", "first", "l"), ["lang", "first"])
        .join(frequencies.toDF("lang", "rest", "r"), ["lang", "rest"])
        .join(F.broadcast(totals), "lang")
        .withColumn("score", score)
        .groupBy("lang", "phrase", "a", "n")
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        best.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
    )
