"""Quality of documents: logistic regression over hashed word n-grams.

The features of a text are its words, its runs of punctuation and its pairs of
neighbours, hashed to a fixed number of weights.  A pair of equal neighbours
counts as one and the same feature whatever the word, so that stuttering text
is seen in any vocabulary.  Training follows the regularised leader
(FTRL-proximal): each of ``SHARDS`` tasks makes ``PASSES`` passes over its share
of the labelled sample, and the models are averaged.  A score is the logistic
function of the sparse dot product of weights and features.

At most ``sample`` labelled rows are learnt from, those with the smallest hashes
of their ids; every document is scored over its whole text.  Null and empty
texts have no features and get the score of the bias alone.  Labels that are
null, or belong to no document, teach nothing; without any label every score is
0.5.  Repeated rows are scored each by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm.words import ALPHANUMERIC, NOT_SPACE, mixed, text_blocks, text_bytes, word_hashes

WEIGHTS = 1 << 18
SAMPLE = 20_000
SHARDS = 8
PASSES = 3

#: Learning rate, its smoothing, and the L1 and L2 penalties.
ALPHA, BETA, L1, L2 = 0.3, 1.0, 0.02, 0.1

_PUNCTUATION = NOT_SPACE & ~ALPHANUMERIC
_REPEAT = np.uint64(0x5851F42D4C957F2D)


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weight number and text number of every feature; weight 0 is left to the bias."""
    words, at, text = word_hashes(data, offsets, ALPHANUMERIC, fold=False)
    marks, marks_at, marks_text = word_hashes(data, offsets, _PUNCTUATION, fold=False)
    order = np.argsort(np.concatenate([at, marks_at]), kind="stable")
    token = np.concatenate([words, marks])[order]
    of = np.concatenate([text, marks_text])[order]
    pair = np.where(words[:-1] == words[1:], _REPEAT, mixed(words[:-1] * np.uint64(3) + words[1:]))
    same = text[:-1] == text[1:]
    number = np.concatenate([token, pair[same]]) % np.uint64(WEIGHTS - 1) + np.uint64(1)
    return number.astype(np.int64), np.concatenate([of, text[:-1][same]])


def train_ftrl(examples: list[tuple[np.ndarray, np.ndarray, int]]) -> np.ndarray:
    """Weights after ``PASSES`` passes over (weight numbers, values, label)."""
    z, n = np.zeros(WEIGHTS), np.zeros(WEIGHTS)

    def weights(zi: np.ndarray, ni: np.ndarray) -> np.ndarray:
        return -np.sign(zi) * np.maximum(np.abs(zi) - L1, 0) / ((BETA + np.sqrt(ni)) / ALPHA + L2)

    for _ in range(PASSES):
        for i, x, label in examples:
            w = weights(z[i], n[i])
            g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / ALPHA * w
            n[i] += g * g
    return weights(z, n)


def _train_shard(table: pa.Table) -> pa.Table:
    table = table.sort_by("order")
    examples = []
    for text, label in zip(table["text"], table["label"].to_pylist()):
        number, _ = features(*text_bytes(pa.array([text.as_py()], pa.string())))
        i, count = np.unique(number, return_counts=True)
        x = count / np.sqrt(max(1, len(number)))
        examples.append((np.concatenate([[0], i]), np.concatenate([[1.0], x]), label))
    weights = train_ftrl(examples).astype(np.float32)
    return pa.table({"weights": pa.array([weights.tobytes()], pa.binary())})


def train_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> np.ndarray:
    """Averaged weights learnt from ``labels`` (``doc_id``, ``quality`` 0 or 1)."""
    chosen = (
        labels.select("doc_id", F.col("quality").cast("int").alias("label"))
        .where("doc_id is not null and label in (0, 1)")
        .withColumn("order", F.xxhash64("doc_id"))
        .orderBy("order", "doc_id", "label")
        .limit(sample)
    )
    # The sample is bounded, so it can be sent to every executor.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    models = (
        rows.withColumn("shard", F.pmod(F.xxhash64("order"), F.lit(SHARDS)))
        .groupBy("shard")
        .applyInArrow(_train_shard, "weights binary")
        .collect()
    )
    if not models:
        return np.zeros(WEIGHTS, np.float32)
    return np.mean([np.frombuffer(m[0], np.float32) for m in models], axis=0)


def _scores(weights: np.ndarray, column: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(column)
    out = []
    for low, high in text_blocks(offsets):
        at = offsets[low : high + 1]
        number, text = features(data[at[0] : at[-1]], at - at[0])
        total = np.bincount(text, weights[number], minlength=high - low)
        count = np.bincount(text, minlength=high - low)
        out.append(1 / (1 + np.exp(-np.clip(weights[0] + total / np.sqrt(np.maximum(count, 1)), -30, 30))))
    return np.concatenate(out) if out else np.zeros(0)


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(_scores(shared.value, batch.column(1)))], ["doc_id", "score"]
            )

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def keep_quality(docs: DataFrame, weights: np.ndarray, threshold: float = 0.5) -> DataFrame:
    """The documents that score ``threshold`` or more, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(shared.value, batch.column(at)) >= threshold))

    return docs.mapInArrow(keep, docs.schema)


def in_fold(column: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to one of ``folds`` parts, by the CRC-32 of its id as text."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds == fold


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score and predicted label of every document, learnt without the third of rows held out."""
    weights = train_quality(docs, labels.where(~in_fold("doc_id", 3, 1)))
    return score_quality(docs, weights).select(
        "doc_id",
        F.coalesce(in_fold("doc_id", 3, 1), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
