"""Finding near-duplicate documents by the Jaccard similarity of their shingles.

A document's set holds the hashes of its runs of ``words`` consecutive words.
Two documents are linked when their sets' intersection is at least ``percent``
per cent of their union.  All such links count; the result is exact.

*Order.*  Shingles are ordered from rare to frequent.  Their frequencies come from
a table of ``COUNTERS`` counters over all documents, whose size does not grow.

*Prefixes.*  With a set of ``n`` shingles, of which a partner must have ``m``, two
linked sets share at least ``l`` of the first ``n - m + l``.  Candidates are pairs
that share ``MATCHES`` shingles at the very start, where their sizes demand it.
Each document's prefix is then lengthened by the work that its candidates
promise, and the longer it is, the more of it a pair must share before the whole
sets are compared.

*Large groups.*  Documents with equal sets are one.  Then each prefix shingle's
documents are compared with one of them, its hub, and linked ones are joined to
components.  Only documents outside their hub's component then meet the others,
and only those of other components: a group of many copies needs about one
comparison for each, not one for each pair.

Words are separated by ASCII white space, and A-Z count as a-z.  A text with
fewer words than a shingle has its whole sequence as one; null and empty texts
have no shingles and are linked with nothing.  Documents without an id are
linked with nothing.  Ids are expected to be unique.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm.components import connected_components
from meterlake.llm.stored import small_batches, stored
from meterlake.llm.words import NOT_SPACE, run_hashes, text_blocks, text_bytes, word_hashes

WORDS = 5
PERCENT = 80
COUNTERS = 1 << 21
#: Shingles that a pair must share at the start of both sets to become a candidate.
MATCHES = 2
#: Ids that are sent to every executor at most; more are joined by shuffling.
BROADCAST_IDS = 1_000_000

_SLICES = 256


def shingles(column: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For blocks of texts: the first text's number, the number of texts, sorted distinct
    shingle hashes by text, and their text numbers within the block."""
    data, offsets = text_bytes(column)
    for low, high in text_blocks(offsets):
        at = offsets[low : high + 1]
        hashes, _, text = word_hashes(data[at[0] : at[-1]], at - at[0], NOT_SPACE)
        runs, of = run_hashes(hashes, text, high - low, words)
        order = np.lexsort((runs, of))
        runs, of = runs[order], of[order]
        new = np.ones(len(runs), bool)
        new[1:] = (runs[1:] != runs[:-1]) | (of[1:] != of[:-1])
        yield low, high - low, runs[new], of[new]


def _frequencies(docs: DataFrame, words: int) -> np.ndarray:
    """Counters of all documents' shingles, by hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for _, _, runs, _ in shingles(batch.column(0), words):
                # Few of the counters occur in a block; only these are touched.
                occurring, n = np.unique(runs & np.uint64(COUNTERS - 1), return_counts=True)
                total[occurring.astype(np.int64)] += n
        yield _slices(dict(enumerate(np.split(total, _SLICES))))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                total[k] = total.get(k, 0) + np.frombuffer(zlib.decompress(packed), np.int64)
        yield _slices(total)

    schema = "slice int, counts binary"
    with small_batches(docs.sparkSession):
        rows = docs.select("text").mapInArrow(count, schema).repartition("slice").mapInArrow(add, schema).collect()
    counts = np.zeros(COUNTERS, np.int64)
    for k, packed in rows:
        counts.reshape(_SLICES, -1)[k] = np.frombuffer(zlib.decompress(packed), np.int64)
    return np.minimum(counts, 2**31 - 1).astype(np.int32)


def _slices(counts: dict[int, np.ndarray]) -> pa.RecordBatch:
    packed = [zlib.compress(c.tobytes(), 1) for c in counts.values()]
    return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.int32()), pa.array(packed, pa.binary())], ["slice", "counts"])


def prefix_lengths(n: np.ndarray, frequency: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """For sets of ``n`` shingles from rare to frequent: the length of the start in which
    candidates are sought, and that of the whole prefix."""
    spare = n - -(-n * percent // 100)
    start = np.minimum(spare + MATCHES, n)
    total = np.concatenate([[0], np.cumsum(frequency)])
    # Carrying l more shingles costs l; comparing whole sets costs n for each candidate,
    # of which about one in l is left.  The sum is least where l * l is n times the candidates.
    candidates = 1 + total[first + start] - total[first]
    further = np.sqrt(n * candidates.astype(float)).astype(np.int64)
    return start, np.minimum(spare + np.maximum(further, MATCHES), n)


def _prefixes(docs: DataFrame, counts: np.ndarray, words: int, percent: int) -> DataFrame:
    """A row for each document: size and two hashes of its set, and its prefix."""
    shared_counts = docs.sparkSession.sparkContext.broadcast(counts)

    def prefix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = shared_counts.value
        usual = int(np.median(counts))
        for batch in batches:
            for low, n_texts, runs, of in shingles(batch.column(1), words):
                n = np.bincount(of, minlength=n_texts)
                first = np.cumsum(n) - n
                ends = np.concatenate([[np.uint64(0)], np.cumsum(runs)]), np.concatenate([[np.uint64(0)], np.cumsum(runs * (runs | np.uint64(1)))])
                digests = [(e[first + n] - e[first]).view(np.int64) for e in ends]
                frequency = np.maximum(counts[(runs % np.uint64(COUNTERS)).astype(np.int64)] - usual, 0)
                order = np.lexsort((runs, frequency, of))
                runs, frequency = runs[order], frequency[order]
                start, length = prefix_lengths(n, frequency, first, percent)
                place = np.arange(len(runs)) - first[of]
                inside, early = place < length[of], place < start[of]
                heat = np.bincount(of[early], frequency[early], minlength=n_texts).astype(np.int64)
                ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
                tokens = pa.ListArray.from_arrays(pa.array(ends), pa.array(runs[inside].view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, n_texts).cast(pa.int64()), pa.array(n), *map(pa.array, digests), pa.array(start), pa.array(heat), tokens],
                    ["doc_id", "n", "digest", "digest2", "start", "heat", "tokens"],
                )

    schema = "doc_id long, n long, digest long, digest2 long, start long, heat long, tokens array<long>"
    return stored(docs.select("doc_id", "text").mapInArrow(prefix, schema), "shingle-prefixes")


def by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """``docs`` with (``left_semi``) or without (``left_anti``) the ids; few ids go to every executor."""
    few = ids.count() <= BROADCAST_IDS
    return docs.join(F.broadcast(ids) if few else ids, "doc_id", how)


def _needed(n: Column, m: Column, percent: int) -> Column:
    """Shingles that linked sets of ``n`` and ``m`` must share."""
    return F.ceil((n + m) * percent / (100 + percent))


def _alike(pairs: DataFrame, prefixes: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose whole sets are similar enough."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, n_texts, runs, of in shingles(batch.column(1), words):
                ends = np.concatenate([[0], np.cumsum(np.bincount(of, minlength=n_texts))]).astype(np.int32)
                own = pa.ListArray.from_arrays(pa.array(ends), pa.array(runs.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(low, n_texts).cast(pa.int64()), own], ["doc_id", "own"])

    known = prefixes.select("doc_id", "n", "tokens")
    sized = pairs.join(known.toDF("a", "n_a", "tokens_a"), "a").join(known.toDF("b", "n_b", "tokens_b"), "b")
    # What lies behind the prefix that ends first can at most be shared as a whole.
    behind = F.greatest(F.col("n_a") - F.size("tokens_a"), F.col("n_b") - F.size("tokens_b"))
    in_both = F.size(F.array_intersect("tokens_a", "tokens_b"))
    likely = sized.where(in_both + behind >= _needed(F.col("n_a"), F.col("n_b"), percent))
    pairs = stored(likely.select("a", "b"), "candidate-pairs")
    few = pairs.count() <= BROADCAST_IDS

    def own_sets(side: str) -> DataFrame:
        ids = stored(pairs.select(F.col(side).alias("doc_id")).distinct(), "candidate-ids")
        texts = by_ids(docs.select("doc_id", "text"), ids, "left_semi")
        return texts.mapInArrow(sets, "doc_id long, own array<long>").toDF(side, f"set_{side}")

    # Only one of the two sets travels with each pair, and that once.
    both = own_sets("a").join(F.broadcast(pairs) if few else pairs, "a").join(own_sets("b"), "b")
    common = F.size(F.array_intersect("set_a", "set_b"))
    return (
        both.select("a", "b", common.alias("common"), (F.size("set_a") + F.size("set_b")).alias("sizes"))
        .where(F.col("common") * 100 >= percent * (F.col("sizes") - F.col("common")))
        .select("a", "b")
    )


def near_duplicate_groups(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links lead to, of every document.

    ``percent`` must be above 50: different sets that are linked then share two shingles at least.
    """
    if percent <= 50:
        raise ValueError("percent must be above 50")
    every = _prefixes(docs, _frequencies(docs, words), words, percent)
    same = every.where("n > 0 and doc_id is not null").groupBy("digest", "digest2", "n").agg(F.min("doc_id").alias("first_id"))
    same = stored(same, "equal-sets")

    # No other set can be close enough to the smallest ones.
    n = F.col("n")
    alone = (F.floor(n * 100 / percent) == n) & (F.ceil(n * percent / 100) == n)
    postings = (
        every.join(same.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
        .where(~alone)
        .select("doc_id", "n", "heat", F.posexplode(F.slice("tokens", 1, F.col("start").cast("int"))).alias("place", "token"))
    )
    several = postings.groupBy("token").agg(F.count("*").alias("met")).where("met > 1").select("token")
    met = stored(postings.join(several, "token"), "shared-shingles")
    hubs = (
        met.groupBy("token")
        .agg(F.max(F.struct("heat", -F.col("doc_id"), "n", "doc_id")).alias("hub"))
        .select("token", F.col("hub.doc_id").alias("hub"), F.col("hub.n").alias("hub_n"))
    )
    met = stored(met.drop("heat").join(hubs, "token"), "shingles-with-hubs")
    # Each document first meets the hub that it shares most with.
    close = F.least("n", "hub_n") * 100 >= F.greatest("n", "hub_n") * percent
    with_hub = (
        met.where((F.col("doc_id") != F.col("hub")) & close)
        .groupBy("doc_id", "hub")
        .agg(F.count("*").alias("common"))
        .where(F.col("common") >= MATCHES)
        .groupBy(F.col("doc_id").alias("a"))
        .agg(F.max(F.struct("common", -F.col("hub"), "hub"))["hub"].alias("b"))
    )
    links = stored(_alike(with_hub, every, docs, words, percent), "hub-links")
    joined = stored(connected_components(links), "hub-components")

    def component(id_column: str, name: str) -> tuple[DataFrame, Column]:
        return joined.toDF(id_column, name), F.coalesce(F.col(name), F.col(id_column)).alias(name)

    own, own_name = component("doc_id", "own")
    hub, hub_name = component("hub", "hubs")
    placed = stored(
        met.join(own, "doc_id", "left").join(hub, "hub", "left").select("token", "place", "doc_id", "n", own_name, hub_name),
        "placed-shingles",
    )
    outside = placed.where("own <> hubs").select(*[F.col(c).alias(f"a_{c}") for c in ("token", "place", "doc_id", "n", "own")])
    # Shared shingles count where a pair of these sizes must have its first ones.
    # A pair of two outsiders is met once, from its smaller id.
    needed = _needed(F.col("n"), F.col("a_n"), percent)
    rest = (
        outside.join(
            placed,
            (F.col("a_token") == F.col("token"))
            & (F.col("a_own") != F.col("own"))
            & ((F.col("own") == F.col("hubs")) | (F.col("a_doc_id") < F.col("doc_id")))
            & (F.col("place") < F.col("n") - needed + MATCHES)
            & (F.col("a_place") < F.col("a_n") - needed + MATCHES),
        )
        .groupBy(F.least("a_doc_id", "doc_id").alias("a"), F.greatest("a_doc_id", "doc_id").alias("b"))
        .agg(F.count("*").alias("common"))
        .where(F.col("common") >= MATCHES)
        .select("a", "b")
    )
    more = stored(_alike(rest, every, docs, words, percent), "further-links")
    groups = connected_components(joined.toDF("a", "b").union(more)).toDF("first_id", "component")
    return (
        every.join(same, ["digest", "digest2", "n"], "left")
        .join(groups, "first_id", "left")
        .select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first_id", "doc_id")).alias("component_id"))
    )


def one_of_each_group(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` with all columns, but only the document with the smallest id of each group."""
    groups = near_duplicate_groups(docs, words, percent)
    return by_ids(docs, stored(groups.where("doc_id <> component_id").select("doc_id"), "near-duplicates"), "left_anti")
