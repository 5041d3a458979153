"""Finding credentials in documents by inferred grammars.

Fixed rules find assigned secrets, access keys and long hexadecimal runs.  The
credentials that they find, labelled with the rule that found them, teach the
formats: for each kind, a prefix tree over character classes is built and its
states are merged while their continuations are statistically compatible, which
leaves a small probabilistic automaton.  Ordinary long tokens teach one more
automaton as background.  Every other long token with a digit is then scored by
how much better a credential's automaton explains it than the background does,
and the tokens above the level of nearly all known credentials are reported too.

At most ``SAMPLE`` credentials of a kind are learnt from, those with the smallest
hashes; every text is scanned whole.  Null texts count as empty.  Without
credentials to learn from, the fixed rules stand alone.
"""

from __future__ import annotations

import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.sampling import hashed_sample
from meterlake.llm.spans import ARROW_SPANS, SPANS, Span, count_of, listed, meeting, per_text, span_rows
from meterlake.llm.stored import stored

KINDS = ("assign", "access", "hex")
INFERRED = "format"
BACKGROUND = "background"
SAMPLE = 400
#: Longest example that is learnt from; longer ones are found all the same.
LONGEST_EXAMPLE = 128
#: Chance of keeping two states apart that behave alike.
MERGE_LEVEL = 0.05
#: Share of known credentials that score below the level from which other tokens are reported.
BELOW = 0.1

_KEYWORD = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in w) for w in ("password", "passwd", "secret", "token", "api_?key"))
_ASSIGN = re.compile(rf"(?:{_KEYWORD})[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_DIGIT = re.compile(r"[0-9]")
_TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")


def rule_spans(text: str) -> list[tuple[Span, str]]:
    """Spans that the fixed rules find, each with its credential."""
    found = []
    if ":" in text or "=" in text:
        found = [
            (("assign", m.start(), m.end()), m[1]) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6
        ]
    found += [(("access", m.start(), m.end()), m[0]) for m in _ACCESS.finditer(text)]
    found += [(("hex", m.start(), m.end()), m[0]) for m in _HEX.finditer(text)]
    return found


def other_tokens(text: str, taken: list[Span]) -> list[tuple[int, int, str]]:
    """Long tokens with a digit and a letter outside the spans already found."""
    if not _DIGIT.search(text):
        return []
    meets = meeting(taken)
    return [
        (m.start(), m.end(), m[0])
        for m in _TOKEN.finditer(text)
        if _DIGIT.search(m[0]) and not m[0].isdigit() and not meets(*m.span())
    ]


def character_classes(token: str) -> str:
    """The token with each character replaced by its class."""
    return re.sub("[G-Z]", "U", re.sub("[A-F]", "H", re.sub("[g-z]", "l", re.sub("[a-f]", "h", re.sub("[0-9]", "0", token)))))


class Automaton:
    """A probabilistic automaton inferred from examples by merging prefix-tree states."""

    END = ""

    def __init__(self, examples: list[str]):
        self.next: list[dict[str, int]] = [{}]
        self.count: list[dict[str, int]] = [{}]
        for example in examples:
            state = 0
            for c in example:
                self.count[state][c] = self.count[state].get(c, 0) + 1
                if c not in self.next[state]:
                    self.next[state][c] = len(self.next)
                    self.next.append({})
                    self.count.append({})
                state = self.next[state][c]
            self.count[state][self.END] = self.count[state].get(self.END, 0) + 1
        kept = [0]
        for state in kept:
            for c in sorted(self.next[state]):
                child = self.next[state][c]
                if child in kept:
                    continue
                same = next((k for k in kept if self._compatible(k, child)), None)
                if same is None:
                    kept.append(child)
                else:
                    self.next[state][c] = same
                    self._fold(same, child)

    def _compatible(self, a: int, b: int) -> bool:
        """Whether two states, and all that follows them, may have the same chances (Hoeffding's bound)."""
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            n, m = sum(self.count[a].values()), sum(self.count[b].values())
            if not n or not m:
                continue
            bound = math.sqrt(0.5 * math.log(2 / MERGE_LEVEL)) * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            for c in {*self.count[a], *self.count[b]}:
                if abs(self.count[a].get(c, 0) / n - self.count[b].get(c, 0) / m) > bound:
                    return False
            todo += [(self.next[a][c], self.next[b][c]) for c in self.next[b] if c in self.next[a] and self.next[a][c] != a]
        return True

    def _fold(self, into: int, tree: int) -> None:
        """Add the counts of a subtree to the states that it runs through from ``into``."""
        todo = [(into, tree)]
        while todo:
            into, tree = todo.pop()
            for c, n in self.count[tree].items():
                self.count[into][c] = self.count[into].get(c, 0) + n
            for c, child in self.next[tree].items():
                if c in self.next[into]:
                    todo.append((self.next[into][c], child))
                else:
                    self.next[into][c] = child

    def likelihood(self, classes: str) -> float:
        """Mean log-probability of a character; unseen ones get a small chance."""
        state, total = 0, 0.0
        for c in [*classes, self.END]:
            counts = self.count[state] if state >= 0 else {}
            total += math.log((counts.get(c, 0) + 0.1) / (sum(counts.values()) + 1))
            state = self.next[state].get(c, -1) if state >= 0 else -1
        return total / (len(classes) + 1)


class FormatModel:
    """Automata of the credential kinds against that of ordinary tokens."""

    def __init__(self, examples: dict[str, list[str]]):
        background = examples.pop(BACKGROUND, [])
        self.automata = [Automaton(e) for _, e in sorted(examples.items())]
        self.background = Automaton(background)
        known = sorted(self.score(e) for own in examples.values() for e in own)
        self.level = max(0.0, known[int(BELOW * len(known))]) if known else math.inf

    def score(self, classes: str) -> float:
        return max(a.likelihood(classes) for a in self.automata) - self.background.likelihood(classes)


def _scan(text: str) -> tuple:
    rules = rule_spans(text)
    others = other_tokens(text, [s for s, _ in rules])
    return span_rows([s for s, _ in rules]), [v for _, v in rules], [{"start": a, "end": b, "token": t} for a, b, t in others]


def secret_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` (spans of the fixed rules) and ``inferred`` (other tokens in a credential's format)."""
    others = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("token", pa.string())]))
    found = stored(
        per_text(
            docs,
            _scan,
            f"base {SPANS}; credentials array<string>; others array<struct<start:long,end:long,token:string>>",
            [ARROW_SPANS, pa.list_(pa.string()), others],
        ),
        "secret-candidates",
    )
    known = found.select("doc_id", F.explode(F.arrays_zip("base.kind", "credentials")).alias("c")).select("doc_id", "c.*").toDF("doc_id", "kind", "token")
    plain = found.select("doc_id", F.explode("others.token").alias("token")).withColumn("kind", F.lit(BACKGROUND))
    tokens = known.unionByName(plain).where(F.length("token") <= LONGEST_EXAMPLE)
    # Hashed with its document, so that a token that many documents hold is not drawn as a whole.
    sample = hashed_sample(tokens, "kind", ["token", "doc_id"], SAMPLE).select("kind", "token").collect()
    examples: dict[str, list[str]] = {}
    for row in sample:
        examples.setdefault(row["kind"], []).append(character_classes(row["token"]))
    model = FormatModel(examples) if set(examples) - {BACKGROUND} else None
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches):
        for batch in batches:
            inferred = []
            for tokens in batch.column("others").to_pylist():
                own = [t for t in tokens if shared.value and shared.value.score(character_classes(t["token"])) >= shared.value.level]
                inferred.append(span_rows([(INFERRED, t["start"], t["end"]) for t in own]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("base"), pa.array(inferred, ARROW_SPANS)], ["doc_id", "base", "inferred"]
            )

    return found.select("doc_id", "base", "others").mapInArrow(judge, f"doc_id long, base {SPANS}, inferred {SPANS}")


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts of each rule's spans in every document, a digest of them, and all spans as text."""
    return secret_spans(docs).select(
        "doc_id",
        *[count_of(k) for k in KINDS],
        F.sha2(listed(F.col("base"), KINDS), 256).alias("base_sha256"),
        listed(F.concat("base", "inferred"), [*KINDS, INFERRED]).alias("spans"),
    )
