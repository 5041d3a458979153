"""Language of documents by error-correcting output codes.

Each language gets a codeword of +1 and -1 bits, far from every other.  One
linear classifier over hashed byte trigrams of the letters learns each bit, in a
task of its own.  A text gets the language whose codeword loses least against
the classifiers' margins, each bit weighted by how well it was learnt; a text
whose second-best language loses hardly more is flagged ambiguous.

At most ``sample`` labelled rows are learnt from, taken in turn from every
language by the hash of their ids; every text is classified as a whole.  Null
texts and texts without a letter are ``und`` with score 0, as is everything when
no row has a language.  Rows without a language teach nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.quality import in_fold
from meterlake.llm.sampling import hashed_sample
from meterlake.llm.words import text_blocks, text_bytes

FEATURES = 1 << 12
#: Rows that are learnt from at most, dealt evenly over the languages.
SAMPLE = 1_000
UNDETERMINED = "und"
#: A second language within this share of the loss range makes a text ambiguous.
AMBIGUOUS = 0.1

#: Letters as themselves in lower case, bytes of non-ASCII characters as they are, all else a space.
_LETTERS = np.full(256, 0x20, np.uint32)
_LETTERS[0x80:] = np.arange(0x80, 0x100)
for _first in (ord("a"), ord("A")):
    _LETTERS[_first : _first + 26] = np.arange(ord("a"), ord("a") + 26)


def codewords(n: int) -> np.ndarray:
    """A row of +1 and -1 for each of ``n`` classes: all splits of up to six classes, else random ones kept far apart."""
    if n <= 6:
        bits = [[1 if (split >> k) & 1 else -1 for k in range(n - 1)] + [1] for split in range(2 ** (n - 1) - 1)]
        return np.array(bits or [[1]] * 1, np.int8).T.reshape(n, -1)
    random = np.random.default_rng(n)
    length = 16 * int(np.ceil(np.log2(n)))
    tried = [random.choice(np.array([-1, 1], np.int8), (n, length)) for _ in range(50)]
    overlap = [np.max(c.astype(int) @ c.T - 2 * length * np.eye(n, dtype=int)) for c in tried]
    return tried[int(np.argmin(overlap))]


def trigram_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of unit length for each text: square roots of its hashed trigram counts."""
    n = len(offsets) - 1
    if len(data) < 3:
        return np.zeros((n, FEATURES), np.float32)
    text = np.repeat(np.arange(n), np.diff(offsets))
    letter = _LETTERS[data]
    code = (letter[:-2] << np.uint32(16)) | (letter[1:-1] << np.uint32(8)) | letter[2:]
    slot = (code * np.uint32(2654435761)) >> np.uint32(20)
    use = (text[:-2] == text[2:]) & (letter[1:-1] != 0x20)
    counts = np.bincount(text[:-2][use] * FEATURES + slot[use], minlength=n * FEATURES)
    x = np.sqrt(counts.reshape(n, FEATURES).astype(np.float32))
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray  # a column for each bit; the last row is the bias
    trust: np.ndarray  # weight of each bit's loss

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number of the nearest language, score, and whether another is about as near."""
        margin = x @ self.weights[:-1] + self.weights[-1]
        loss = np.stack([np.logaddexp(0, -margin * code) @ self.trust for code in self.codes], axis=1)
        share = np.exp(-(loss - loss.min(axis=1, keepdims=True)))
        best = loss.argmin(axis=1)
        ranked = np.sort(loss, axis=1)
        near = ranked[:, 1] - ranked[:, 0] < AMBIGUOUS if loss.shape[1] > 1 else np.zeros(len(x), bool)
        return best, 1 / share.sum(axis=1), near


def _train_bit(x: np.ndarray, y: np.ndarray, steps: int = 150) -> tuple[np.ndarray, float]:
    """Logistic regression by gradient steps of adapted size; the weights (bias last) and the training accuracy."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    w, seen = np.zeros(x.shape[1], np.float32), np.full(x.shape[1], 1e-8, np.float32)
    for _ in range(steps):
        g = x.T @ (-y / (1 + np.exp(np.clip(y * (x @ w), -30, 30)))) / len(y) + 1e-5 * w
        seen += g * g
        w -= 0.5 * g / np.sqrt(seen)
    return w, float(np.mean((x @ w > 0) == (y > 0)))


def train_language(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel | None:
    """Learn from the ``text`` and ``lang`` of ``docs``; None if no row has both."""
    spark = docs.sparkSession
    known = docs.where("text is not null and lang is not null and doc_id is not null").select("doc_id", "lang")
    chosen = (
        hashed_sample(known, "lang", ["doc_id"], sample)
        .orderBy("turn", "order", "lang", "doc_id")
        .limit(sample)
        .select("doc_id", "order")
        .distinct()
    )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for low, high in text_blocks(offsets, most=256):
                at = offsets[low : high + 1]
                x = trigram_features(data[at[0] : at[-1]], at - at[0]).astype(np.float16)
                part = batch.slice(low, high - low)
                rows = pa.array([row.tobytes() for row in x], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("order"), part.column("lang"), rows], ["order", "lang", "x"])

    rows = (
        docs.where("text is not null and lang is not null")
        .select("doc_id", "lang", "text")
        .join(F.broadcast(chosen), "doc_id")
        .mapInArrow(extract, "order long, lang string, x binary")
        .collect()
    )
    if not rows:
        return None
    rows.sort()
    languages = sorted({r["lang"] for r in rows})
    codes = codewords(len(languages))
    x = np.stack([np.frombuffer(r["x"], np.float16) for r in rows])
    shared = spark.sparkContext.broadcast((x, np.array([languages.index(r["lang"]) for r in rows]), codes))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bit in batch.column(0).to_pylist():
                x, language, codes = shared.value
                w, right = _train_bit(x.astype(np.float32), codes[language, bit].astype(np.float32))
                yield pa.RecordBatch.from_pydict({"bit": [bit], "w": [w.tobytes()], "right": [right]})

    n_bits = codes.shape[1]
    bits = spark.range(0, n_bits, 1, n_bits).mapInArrow(train, "bit long, w binary, right double").collect()
    bits.sort()
    trust = np.array([max(b["right"] - 0.5, 0.01) for b in bits])
    weights = np.stack([np.frombuffer(b["w"], np.float32) for b in bits], axis=1)
    return LanguageModel(languages, codes, weights, trust / trust.sum() * np.sqrt(n_bits))


def _has_letter(texts: pa.Array, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    ascii_letter = (_LETTERS[data] != 0x20) & (data < 0x80)
    found = np.concatenate([[0], np.cumsum(ascii_letter)])
    letter = found[offsets[1:]] > found[offsets[:-1]]
    for i in np.flatnonzero(~letter & (np.diff(offsets) > 0)).tolist():
        letter[i] = any(c.isalpha() for c in texts[i].as_py() or "")
    return letter


def identify_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` for every document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for low, high in text_blocks(offsets, most=256):
                at = offsets[low : high + 1]
                own, at = data[at[0] : at[-1]], at - at[0]
                texts = batch.column(1).slice(low, high - low)
                names, score, near = [UNDETERMINED] * (high - low), np.zeros(high - low), np.zeros(high - low, bool)
                if model is not None:
                    best, score, near = model.predict(trigram_features(own, at))
                    letter = _has_letter(texts, own, at)
                    names = [model.languages[k] if ok else UNDETERMINED for k, ok in zip(best, letter)]
                    score, near = np.where(letter, score, 0.0), near & letter
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low).cast(pa.int64()), pa.array(names), pa.array(score), pa.array(near)],
                    ["doc_id", "lang_pred", "score", "ambiguous"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        identify, "doc_id long, lang_pred string, score double, ambiguous boolean"
    )


def language_report(docs: DataFrame) -> DataFrame:
    """Language of every document, learnt without the fifth of rows held out."""
    held_out = in_fold("doc_id", 5, 0)
    found = identify_language(docs, train_language(docs.where(~held_out)))
    return found.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score", "ambiguous"
    )
