"""Repeated lines, collocations and periodic runs against brute force.  All texts are made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from meterlake.llm import collocations, filters, lines, periods

DOCS = "doc_id long, text string, lang string, line string, phrase string, n long"
SPACE = " \t\n\v\f\r"


def frame(spark, rows):
    """Documents (id, text, lang) with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, "x", "y", 7) for r in rows], DOCS)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.mark.parametrize("bits", [8, 1 << 16])
def test_repeated_lines_match_brute_force(spark, bits):
    r = random.Random(1)
    shared = ["Copyright of nobody ", "\tcopyright OF nobody", "ÄÖ only ten", "äö only ten", "short one", "éééééééééé", "", " \v "]
    rows = [(i, "\n".join(r.choice([*shared, f"line number {r.randrange(60)}"]) for _ in range(r.randrange(1, 9))), None) for i in range(60)]
    rows += [(100, None, None), (101, "", None), (102, "x" * 300_000, None), (103, "x" * 300_000 + "\n", None), (103, "X" * 300_000, None)]
    found = lines.line_report(frame(spark, rows).repartition(5)).collect()
    first = {}
    for i, text, _ in rows:
        for line in (text or "").split("\n"):
            key = lower(line.strip(SPACE))
            first[key] = min(first.get(key, i), i)
    expected = []
    for i, text, _ in rows:
        own = (text or "").split("\n")
        kept = [x for x in own if len(lower(x.strip(SPACE))) < 10 or first[lower(x.strip(SPACE))] == i]
        expected.append((i, len(own), len(own) - len(kept), sha("\n".join(kept))))
    assert sorted(map(tuple, found)) == sorted(expected)
    # A filter that is full suspects every line and changes nothing.
    again = lines.without_repeated_lines(frame(spark, rows), bits=bits).collect()
    assert sorted((x.doc_id, x.n_lines, x.n_dropped, sha(x.text or "")) for x in again) == sorted(expected)


def test_documents_without_an_id_keep_their_lines(spark):
    docs = frame(spark, [(None, "the same line", None), (None, "the same line", None), (5, "the same line", None)])
    assert [x.n_dropped for x in lines.without_repeated_lines(docs).collect()] == [0, 0, 0]
    assert lines.line_report(docs.limit(0)).collect() == []


def test_filter_holds_what_two_tasks_have_seen(spark):
    def hashes(batches):
        return (b.column(0).to_numpy().view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) for b in batches)

    rows = spark.range(0, 1000, 1, 4).union(spark.range(900, 1100, 1, 3))
    again = filters.filled_filter(rows, hashes, twice=True, bits=1 << 16)
    every = np.arange(1100, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    assert again.has(every[900:1000]).all() and again.has(every[:900]).mean() < 0.1
    assert filters.filled_filter(rows, hashes, bits=1 << 16).has(every).all()


def brute_collocations(rows, longest, least, top):
    counts, n = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n\v\f\r]", lower(text or "")):
            words = [w for w in re.split("[ \t]+", piece) if w]
            n[lang] += len(words)
            for k in range(1, longest + 1):
                for i in range(len(words) - k + 1):
                    counts[lang][tuple(words[i : i + k])] += 1
    expected = []
    for lang, all_phrases in counts.items():
        f = {p: a for p, a in all_phrases.items() if a >= least}
        inside = {p[i:j] for p, a in f.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= f[p[i:j]]}
        scored = []
        for p, a in f.items():
            if len(p) > 1 and p not in inside:
                score, k = min((1000 * a * n[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        expected += [(lang, i, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(expected)


# With a tiny sample nearly all frequent phrases are overlooked at first; a full filter holds every phrase.
@pytest.mark.parametrize(("sample", "bits"), [(0.5, 1 << 20), (0.02, 1 << 20), (0.5, 8)])
def test_collocations_match_brute_force(spark, sample, bits):
    r = random.Random(2)
    # A word that is the name of another language must not be taken for that language's own.
    words = ["en", "de", "Ähre", "new", "York", "city", "a", "b"]
    rows = []
    for i in range(150):
        text = "".join(r.choice([*words, "new york city", "a b a b a"]) + r.choice([" ", " ", " ", " \t", ". ", ",", "\n"]) for _ in range(40))
        rows.append((i % 50, text, r.choice(["en", "de", None])))
    rows += [(1, None, "en"), (2, "", "de"), (None, " .,\t", "en")]
    found = collocations.collocations(frame(spark, rows).repartition(3), least=12, top=40, sample=sample, bits=bits).collect()
    assert sorted(map(tuple, found)) == brute_collocations(rows, 5, 12, 40)


def test_collocations_of_nothing(spark):
    docs = frame(spark, [(1, None, "en")])
    assert collocations.collocations(docs).collect() == collocations.collocations(docs.limit(0)).collect() == []


def brute_runs(words, shortest=12):
    found, n = [], len(words)
    for period in range(1, n // 2 + 1):
        i = 0
        while i < n - period:
            end = i
            while end < n - period and words[end] == words[end + period]:
                end += 1
            length = end - i + period
            run = words[i : i + length]
            if end > i and length >= max(shortest, 2 * period) and not any(run[q:] == run[:-q] for q in range(1, period)):
                found.append((i, length, period))
            i = end + 1
    return sorted(found, key=lambda x: (x[0], x[2]))


def test_periodic_runs_match_brute_force(spark):
    r = random.Random(3)
    rows = [(1, None, None), (2, "", None), (3, " \n", None), (None, "one", None), (5, "a " * 40, None), (5, "a " * 40, None)]
    for i in range(150):
        words = [r.choice("abcde"[: r.randrange(1, 6)]) for _ in range(r.randrange(1, 90))]
        begin = r.randrange(len(words))
        period = r.randrange(1, len(words) - begin + 1)
        looped = [w if k < begin else words[begin + (k - begin) % period] for k, w in enumerate(words)]
        rows.append((10 + i, r.choice([" ", "\n", "\t "]).join(looped), None))
    rows.append((900, " ".join(f"w{i % 7000}" for i in range(30_000)), None))
    expected = []
    for i, text, _ in rows:
        words = (text or "").split()
        runs = brute_runs(words) if i != 900 else [(0, 30_000, 7000)]
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        best = max(runs, key=lambda x: (x[1], -x[0], -x[2]), default=None)
        expected.append(
            (i, len(runs), *((*best, 1000 * best[1] // best[2]) if best else [None] * 4))
            + (sha("".join(f"{a},{b},{c}\n" for a, b, c in runs)), sha(" ".join(w for k, w in enumerate(words) if k not in dropped)))
        )
    key = lambda x: (x[0] or 0, x[-1])
    assert sorted(map(tuple, periods.run_report(frame(spark, rows)).collect()), key=key) == sorted(expected, key=key)
    assert periods.run_report(frame(spark, rows).limit(0)).collect() == []


def test_all_runs_of_small_words():
    r = random.Random(4)
    for _ in range(1500):
        words = [r.randrange(1, r.choice([2, 3, 5])) for _ in range(r.randrange(40))]
        assert [tuple(x) for x in periods.runs_of(np.array(words, np.int64), 2).tolist()] == brute_runs(words, 2)
