"""Finding personal data in documents with boosted trees over candidate spans.

Fixed rules find e-mail addresses, IP addresses, payment cards and international
phone numbers.  Beside them, loose patterns propose many more spans, which may
overlap: spelt-out addresses and any grouping of digits.  Gradient-boosted trees
judge these by their format and by the words around them.  What the fixed rules
find are the positive examples; candidates that no format could make personal,
such as "at noon dot then", are the negative ones, and those in between are left
to the trees.  A spelt-out address is judged in its usual form, so that addresses
written with an ``@`` teach it.  A quarter of the examples is kept aside to choose, for
each kind, the lowest probability at which ``PRECISION`` of the spans above it are
right; candidates above it are reported.

The trees and these levels come from the examples of all texts, and every text is
scanned whole.  Null texts count as empty.  Without examples of both classes, the fixed
rules stand alone.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.llm.spans import ARROW_SPANS, SPANS, Span, count_of, listed, meeting, per_text, span_rows
from meterlake.llm.stored import stored

KINDS = ("email", "ip", "card", "phone")
PROPOSED = ("address", "digits")
PRECISION = 0.99
TREES = 8
DEPTH = 3
#: Characters before a candidate that count as its context.
CONTEXT = 24

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match begins where a run of digits does, so that long runs are read once.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

_SPELT = re.compile(
    r"[A-Za-z0-9._%+-]{1,64}"
    r"(?:(?:@|\x20?[(\[]at[)\]]\x20?)[A-Za-z0-9-]{1,63}(?:\.|\x20?[(\[]dot[)\]]\x20?)|\x20at\x20[A-Za-z0-9-]{1,63}\x20dot\x20)"
    r"[A-Za-z]{2,24}"
)
_AT = re.compile(r"\x20?[(\[]at[)\]]\x20?|\x20at\x20")
_DOT = re.compile(r"\x20?[(\[]dot[)\]]\x20?|\x20dot\x20")
#: Common endings of mail domains besides the two letters of a country.
ENDINGS = frozenset(["app", "biz", "com", "dev", "edu", "gov", "info", "int", "mil", "name", "net", "org", "pro"])
_DIGITS = re.compile(r"[+(]?[0-9](?:[\x20()./-]{0,2}[0-9]){6,}")
_WORDS = re.compile(r"phone|tel|call|fax|mobile|mail|contact|card|visa|account", re.IGNORECASE)


def luhn(digits: str) -> bool:
    """Whether a number's check digit is right."""
    odd, even = digits[::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> list[Span]:
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append(("email", start, domain.end()))
            done = domain.end()
        at = text.find("@", max(at + 1, done))
    return found


def rule_spans(text: str) -> list[Span]:
    """Spans that the fixed rules find."""
    found = _emails(text)
    if not _DIGIT.search(text):
        return found
    for m in _IP.finditer(text):
        if all(len(p) <= 3 and int(p) <= 255 for p in (p.lstrip("0") or "0" for p in m[0].split("."))):
            found.append(("ip", m.start(), m.end()))
    for kind, pattern, least, most in (("card", _CARD, 12, 19), ("phone", _PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind != "card" or luhn(digits)):
                found.append((kind, m.start(), m.end()))
    return found


def proposals(text: str, known: list[Span]) -> list[dict]:
    """Candidate spans with their features and, where it is plain, their label."""
    found = []
    if "@" in text or " at " in text or "(at)" in text or "[at]" in text:
        found = [("address", m) for m in _SPELT.finditer(text)]
    if _DIGIT.search(text):
        found += [("digits", m) for m in _DIGITS.finditer(text)]
    rows = []
    meets = meeting(known)
    for kind, m in found:
        own, (a, b) = m[0], m.span()
        inside = meets(a, b)
        ending = ""
        if kind == "address":
            own = _DOT.sub(".", _AT.sub("@", own))
            ending = own.rpartition(".")[2].lower()
        usual = len(ending) == 2 or ending in ENDINGS
        runs = [len(r) for r in re.findall("[0-9]+", own)]
        digits = re.sub("[^0-9]", "", own)
        plausible = usual if kind == "address" else (7 <= len(digits) <= 15 and len(runs) >= 3 and max(runs) <= 4)
        rows.append(
            {
                "kind": kind,
                "start": a,
                "end": b,
                "features": [
                    float(x)
                    for x in (
                        kind == "address", len(own), len(digits), len(runs), max(runs, default=0), runs[0] if runs else 0,
                        own[0] == "+", "(" in own, usual, own.count("."), own.count("-"), own.count(" "), "/" in own,
                        len(digits) >= 12 and luhn(digits[:32]), bool(_WORDS.search(text, max(0, a - CONTEXT), a)),
                        a > 0 and text[a - 1].isalnum(), b < len(text) and text[b].isalnum(),
                    )
                ],
                "label": 1.0 if inside else None if plausible else 0.0,
            }
        )
    return rows


def _scan(text: str) -> tuple:
    known = rule_spans(text)
    return span_rows(known), proposals(text, known)


def _judged(candidates: DataFrame) -> DataFrame | None:
    """Candidates that the trees take for personal data, or None without examples to learn from."""
    vectors = candidates.withColumn("features", array_to_vector("features"))
    aside = F.pmod(F.xxhash64("row", "start", "end"), F.lit(4)) == 0
    examples = vectors.where("label is not null")
    if examples.where(~aside).agg(F.count_distinct("label")).first()[0] < 2:
        return None
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=1, cacheNodeIds=False)
    model = trees.fit(examples.where(~aside).select("label", "features"))
    chance = F.round(vector_to_array("probability")[1], 6)
    # Counted by probability first: the trees give few different ones, however many examples there are.
    above = Window.partitionBy("kind").orderBy(F.desc("chance"))
    levels = (
        model.transform(examples.where(aside))
        .groupBy("kind", chance.alias("chance"))
        .agg(F.sum("label").alias("right"), F.count("label").alias("all"))
        .withColumn("precision", F.sum("right").over(above) / F.sum("all").over(above))
        .where(F.col("precision") >= PRECISION)
        .groupBy("kind")
        .agg(F.greatest(F.min("chance"), F.lit(0.5)).alias("level"))
    )
    # What meets a span of the fixed rules is reported with it already.
    judged = model.transform(vectors.where("label is null or label = 0"))
    return judged.join(F.broadcast(levels), "kind").where(chance >= F.col("level")).select("row", "kind", "start", "end")


def personal_data_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` (spans of the fixed rules) and ``proposed`` (further spans outside these)."""
    proposed = pa.struct(
        [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("features", pa.list_(pa.float64())), ("label", pa.float64())]
    )
    found = stored(
        per_text(
            docs,
            _scan,
            f"base {SPANS}; candidates array<struct<kind:string,start:long,end:long,features:array<double>,label:double>>",
            [ARROW_SPANS, pa.list_(proposed)],
        ).withColumn("row", F.monotonically_increasing_id()),
        "personal-data-candidates",
    )
    judged = _judged(found.select("row", F.inline("candidates")))
    if judged is None:
        return found.select("doc_id", "base", F.expr(f"cast(array() as {SPANS})").alias("proposed"))
    chosen = judged.groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("chosen"))
    return found.select("row", "doc_id", "base").join(chosen, "row", "left").select(
        "doc_id", "base", F.coalesce("chosen", F.expr(f"cast(array() as {SPANS})")).alias("proposed")
    )


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts of each rule's spans in every document, a digest of them, and all spans as text."""
    return personal_data_spans(docs).select(
        "doc_id",
        *[count_of(k) for k in KINDS],
        F.sha2(listed(F.col("base"), KINDS), 256).alias("base_sha256"),
        listed(F.concat("base", "proposed"), [*KINDS, *PROPOSED]).alias("spans"),
    )
