"""The corpus operators against brute force and on odd rows.  All texts are made up for these tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
import time

import numpy as np
import pytest

import corpus_pipeline
from pyspark.sql import functions as F

from meterlake.llm import (
    decontaminate,
    language,
    mixing,
    near_duplicates,
    personal_data,
    quality,
    repeats,
    sampling,
    secret_scan,
    sharding,
    topk,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string, token string"


def frame(spark, texts, start=0, **columns):
    """Documents with null ids left out, and two columns whose names operators use themselves."""
    rows = [
        (i + start, t, columns.get("lang", {}).get(i), columns.get("source", {}).get(i), len(t or ""), "x", "y")
        for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCS)


def prose(random_words, n, vocabulary=300):
    return " ".join(f"w{random_words.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    return frame(spark, [None, "", " ", "one", "one", "é", "a b " * 3000, "same text here", "same text here"])


def test_near_duplicates_match_brute_force(spark):
    r = random.Random(3)
    texts = [None, "", "one", "One", "one two"]
    for _ in range(12):
        words = prose(r, r.choice([12, 40, 90])).split()
        for _ in range(12):
            copy = list(words)
            for _ in range(r.randrange(4)):
                copy[r.randrange(len(copy))] = "edited"
            texts.append(" ".join(copy))
    for words, percent in ((3, 90), (2, 60)):
        sets = []
        for t in texts:
            w = (t or "").lower().split()
            runs = {tuple(w[i : i + words]) for i in range(len(w) - words + 1)}
            sets.append(runs or ({tuple(w)} if w else set()))
        group = list(range(len(texts)))
        for a, b in itertools.combinations(range(len(texts)), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
        found = near_duplicates.near_duplicate_groups(frame(spark, texts), words, percent).collect()
        assert sorted(map(tuple, found)) == [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))]


def test_benchmark_passages_match_brute_force(spark):
    r = random.Random(5)
    items = [prose(r, 14, 6), prose(r, 30, 6), "w1 w2 w3", None, "", prose(r, 14, 6)]
    texts = [prose(r, r.randrange(60), 6) for _ in range(60)] + [None, "", items[1] + "!"]
    benchmark = spark.createDataFrame([(i % 5, t, 1) for i, t in enumerate(items)], "item_id long, text string, doc_id int")
    windows = {}
    for i, t in enumerate(items):
        w = (t or "").split()
        n = min(5, len(w))
        for k in range(len(w) - n + 1 if n else 0):
            windows.setdefault(tuple(w[k : k + n]), set()).add(str(i % 5))
    expected = []
    for i, t in enumerate(texts):
        w, hit, ids = re.findall(r"\w+", t or ""), set(), set()
        for n in (3, 5):
            for k in range(len(w) - n + 1):
                if tuple(w[k : k + n]) in windows:
                    hit |= set(range(k, k + n))
                    ids |= windows[tuple(w[k : k + n])]
        digest = hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest()
        expected.append((i, len(w), len(hit), len(ids), digest, bool(hit)))
    docs = frame(spark, texts)
    assert sorted(map(tuple, decontaminate.contamination_report(docs, benchmark, 5).collect())) == expected
    # The same with an automaton for every few items.
    parts = decontaminate.benchmark_hits(docs, benchmark, 5, automaton_words=20).collect()
    assert sorted((p.doc_id, sum(s.last - s.first + 1 for s in p.spans), len(p["items"])) for p in parts) == [
        (e[0], e[2], e[3]) for e in expected
    ]


def test_hits_do_not_depend_on_the_number_of_automata(spark):
    texts = ["a b c d e", "v w x y z", None, "a b c d e"]
    docs = frame(spark, texts).selectExpr("if(doc_id = 3, null, 7L) as doc_id", "text")
    benchmark = spark.createDataFrame([(1, "a b c d e"), (2, "v w x y z")], "item_id long, text string")
    found = [
        sorted((r.doc_id or 0, r.n_words, r["items"]) for r in decontaminate.benchmark_hits(docs, benchmark, automaton_words=n).collect())
        for n in (100, 5)
    ]
    assert found[0] == found[1] == [(0, 5, ["1"]), (7, 0, []), (7, 5, ["1"]), (7, 5, ["2"])]


def test_repetitive_texts_are_searched_in_linear_time():
    word = np.ones(20_000, np.uint64)
    automaton = decontaminate.ItemAutomaton([("x", word[:5_000])], 10)
    assert len(list(automaton.windows_at(*automaton.step(0, 0, 0)))) == 0
    spans, items = automaton.search(word)
    assert spans == [(0, 19_999)] and items == {"x"}
    assert max(sum(1 for _ in automaton.windows_at(s, 5_000)) for s in range(len(automaton.next))) == 1


def test_documents_without_an_id_are_in_no_group(spark):
    docs = frame(spark, ["one two three"] * 3).selectExpr("nullif(doc_id, 0) as doc_id", "text")
    assert sorted((r.doc_id or 0, r.component_id) for r in near_duplicates.near_duplicate_groups(docs).collect()) == [(0, None), (1, 1), (2, 1)]
    with pytest.raises(ValueError):
        near_duplicates.near_duplicate_groups(docs, 1, 50)


def test_benchmark_passages_are_cut(spark):
    item = " ".join(f"Item{i}" for i in range(12))
    docs = frame(spark, [f"Before it. {item}. After it, and a good deal more than the passage that stood here a moment ago.", item, "clean", None])
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    kept = {r.doc_id: r for r in decontaminate.without_benchmark(docs, benchmark).collect()}
    assert sorted(kept) == [0, 2, 3]
    assert kept[0].text.startswith("Before it. After it, and") and kept[0].n_chars == len(kept[0].text)
    assert kept[2].text == "clean" and kept[3].text is None


def test_benchmark_cuts_do_not_depend_on_the_number_of_automata(spark):
    a, b = (" ".join(f"{c}{i}" for i in range(12)) for c in "ab")
    joint = " ".join([*a.split()[-6:], *b.split()[:6]])
    rest = " ".join(f"own{i}" for i in range(16))
    # Two items with 30 per cent of the words each; overlapping items; rows that share an id or have none.
    texts = [f"{a} {rest} {b}", f"{rest} {rest} {a} {b} {rest}", "clean", f"{rest} {a}", None]
    docs = frame(spark, texts).selectExpr("if(doc_id < 3, 7L, null) as doc_id", "text", "n_chars")
    benchmark = spark.createDataFrame(list(enumerate([a, joint, b])), "item_id long, text string")
    found = [
        sorted((r.doc_id or 0, r.text or "", r.n_chars) for r in decontaminate.without_benchmark(docs, benchmark, automaton_words=n).collect())
        for n in (1000, 12)
    ]
    assert found[0] == found[1] and len(found[0]) == 4


def test_repeated_passages_are_removed_once(spark):
    r = random.Random(7)
    passage = ". ".join(prose(r, 9, 5000) for _ in range(7)) + ". "
    own = [". ".join(prose(r, 8, 5000) for _ in range(6)) + ". " for _ in range(4)]
    docs = frame(spark, [own[0] + passage, passage + own[1], own[2] + passage + own[3], own[0][:40], None, ""])
    found = {x.doc_id: x for x in repeats.without_repeats(docs).collect()}
    assert found[0].text == own[0] + passage and found[0].removed_bytes == 0
    assert found[1].text == own[1] and found[2].text == own[2] + own[3]
    assert found[1].original_doc_ids == [0]
    assert found[3].text == own[0][:40] and not found[4].text and found[5].text == ""


def test_passages_without_ascii_marks_are_found_at_any_offset():
    r = random.Random(19)

    def runs(text):
        data = np.frombuffer(text.encode(), np.uint8)
        return set(repeats.sentence_runs(data, np.array([0, len(data)]))[0].tolist())

    chinese = "。".join("".join(chr(r.randrange(0x4E00, 0x9000)) for _ in range(9)) for _ in range(8)) + "。"
    hindi = "। ".join(" ".join(f"क{r.randrange(5000)}" for _ in range(7)) for _ in range(6)) + "। "
    for passage in (prose(r, 200, 5000), prose(r, 80, 5000), chinese, hindi):
        for offset in range(64):
            assert runs(passage) & runs(f"{prose(r, offset, 5000)} {passage} {prose(r, 30, 5000)}")
    # Words that go round in a circle give no run for each word.
    assert len(runs("a " * 600)) <= 60 and not runs("") and not runs("one")
    data = np.frombuffer(b"a b " * 3000, np.uint8)
    assert len(repeats.sentence_runs(data, np.array([0, len(data)]))[0]) < 500


def test_nearest_vectors_match_brute_force(spark):
    random_rows = np.random.default_rng(1)
    x = np.round(random_rows.normal(size=(300, 6)), 1)
    rows = [(i, [float(v) for v in row]) for i, row in enumerate(x)]
    rows += [(1000, None), (1010, [float("nan")] * 6), (1020, [None] * 6), (1030, [1.0, 2.0]), (1031, [0.5, 0.5])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in topk.nearest_vectors(vectors, F.col("vec_id") % 10 == 0, 5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = np.floor(256 * x).astype(int)
    for q in range(0, 300, 10):
        best = sorted(((-int(whole[q] @ whole[i]), i) for i in range(300) if i != q))[:5]
        assert found[q] == [(i, -s) for s, i in best]
    assert found[1030] == [(1031, 256 * 128 + 512 * 128)] and not {1000, 1010, 1020} & set(found)
    # Repeated rows, queries among them, change nothing.
    again = topk.nearest_vectors(vectors.union(vectors.where("vec_id < 50")), F.col("vec_id") % 10 == 0, 5)
    assert {(r.query_id, r["rank"], r.vec_id) for r in again.collect()} == {
        (q, n, i) for q, best in found.items() for n, (i, _) in enumerate(best, 1)
    }


def test_threshold_algorithm_stops_early():
    x = np.zeros((1000, 2))
    x[:, 0] = np.arange(1000)
    lists = topk.SortedLists(np.arange(1000), x)
    assert lists.top(-1, np.array([1.0, 0.0]), 2) == [(999, 999), (998, 998)]


def test_shards(spark, odd):
    docs = odd.unionByName(frame(spark, [f"text {i}" for i in range(800)], start=100))
    rows = sharding.shard_listing(docs).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
        assert r.grown_shard in (r.shard, 16)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows}[0] == (1, 0)
    weighted = sharding.with_shard(docs, [1.0, 3.0]).groupBy("shard").count().collect()
    assert 0.65 < {r["shard"]: r["count"] for r in weighted}[1] / len(rows) < 0.85


def test_corpus_shards_hold_the_mix(spark):
    docs = frame(spark, [f"text {i}" for i in range(300)], source={i: "ab"[i % 2] for i in range(300)})
    mixed = corpus_pipeline.mixing(spark, docs, "")
    place = {r.doc_id: k for k, r in enumerate(mixed.collect())}
    rows = corpus_pipeline.sharding(spark, mixed, "").collect()
    assert [(r.shard, place[r.doc_id]) for r in rows] == sorted((r.shard, place[r.doc_id]) for r in rows)


def test_sources_keep_to_their_weights(spark):
    texts = ["t"] * 900
    source = {i: None if i % 9 == 0 else "big" if i % 3 else "small" for i in range(900)}
    weights = {"big": 0.5, "small": 0.3, None: 0.2}
    rows = mixing.mixed_order(frame(spark, texts, source=source), weights, block=4).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(900))
    had = dict.fromkeys(weights, 0)
    for place, r in enumerate([r for r in rows if r.balanced][::4]):
        assert r.release <= place < r.deadline
        had[r.source] += 1
        assert all(abs(had[s] - w * (place + 1)) < 1 for s, w in weights.items())
    assert sum(had.values()) > 100


def test_long_runs_and_small_weights_stay_below_one_block():
    for weights in ([2 / 3, 1 / 3], [0.0001, 0.5999, 0.4], [0.07, 0.31, 0.0, 0.62]):
        rows = [int(w * 60_000) for w in weights]
        rows[weights.index(0.0) if 0.0 in weights else 0] += 3
        had = [0] * len(weights)
        for place, (s, nth, position, release, deadline, balanced) in enumerate(mixing.fair_blocks(weights, rows, 1)):
            assert position == place and nth == had[s]
            had[s] += 1
            if balanced:
                assert release <= place < deadline
                assert all(abs(n - w * (place + 1)) < 1 + 1e-9 for n, w in zip(had, weights))
        assert had == rows


def test_quality_and_language_on_held_out_rows(spark):
    r = random.Random(11)
    good = [prose(r, 60) for _ in range(120)]
    bad = [re.sub(" ", " ### ", prose(r, 60)) for _ in range(60)]
    docs = frame(spark, [*good, *bad, None, ""])
    labels = spark.createDataFrame([(i, int(i < 120), 0) for i in range(180)] + [(181, None, 0)], "doc_id long, quality int, toxic int")
    rows = quality.quality_report(docs, labels).collect()
    assert all(0 <= x.score <= 1 for x in rows)
    assert all(x.predicted == int(x.doc_id < 120) for x in rows if x.held_out and x.doc_id < 180)
    assert {x.score for x in quality.quality_report(docs, labels.limit(0)).collect()} == {0.5}

    syllables = {"aa": ["ka", "to", "mi"], "bb": ["schr", "ung", "ei"], "cc": ["ção", "nh", "ou"]}
    texts, lang = [], {}
    for i in range(300):
        lang[i] = r.choice(sorted(syllables))
        texts.append(" ".join("".join(r.choices(syllables[lang[i]], k=3)) for _ in range(20)))
    texts += [None, "", "12 !?", texts[0]]
    found = {x.doc_id: x for x in language.language_report(frame(spark, texts, lang=lang)).collect()}
    assert all(found[i].lang_pred == lang[i] for i in range(300))
    assert [found[i].lang_pred for i in (300, 301, 302)] == ["und"] * 3 and found[303].lang_pred == lang[0]


def test_codewords_differ():
    for n in (1, 2, 3, 5, 6, 7, 40):
        assert len({tuple(c) for c in language.codewords(n)}) == n


def test_secrets(spark):
    r = random.Random(13)
    key = ["".join(r.choices("0123456789abcdef", k=32)) for _ in range(40)]
    texts = [f"é token = '{k}' and" for k in key] + ["AKIA" + "Z9" * 8 + " Password:abc", None, "", "plain words only"]
    found = {x.doc_id: x for x in secret_scan.secret_report(frame(spark, texts)).collect()}
    assert found[0].spans == "assign:2:43,hex:11:43" and found[0].n_assign == found[0].n_hex == 1
    assert found[0].base_sha256 == hashlib.sha256(b"assign:2:43,hex:11:43").hexdigest()
    assert (found[40].n_access, found[40].n_assign) == (1, 0)
    assert all(found[i].spans == "" for i in (41, 42, 43))


def test_inferred_format_tells_credentials_from_words():
    r = random.Random(17)

    def tokens(letters):
        return [secret_scan.character_classes("".join(r.choices(letters, k=24))) for _ in range(60)]

    model = secret_scan.FormatModel({"hex": tokens("0123456789abcdef"), secret_scan.BACKGROUND: tokens("ghijklmnop0")})
    assert sum(model.score(t) >= model.level for t in tokens("0123456789abcdef")) > 45
    assert not any(model.score(t) >= model.level for t in tokens("ghijklmnop0"))


def test_personal_data(spark):
    texts = [
        "mail a.b@example.org. or x@y",
        "at 10.0.0.256 and 10.0.0.25",
        "card 4111 1111 1111 1111, not 4111 1111 1111 1112",
        "call +44 (20) 7946-0958 now",
        None,
        "",
    ]
    found = {x.doc_id: x for x in personal_data.personal_data_report(frame(spark, texts * 5)).collect()}
    assert [(x.n_email, x.n_ip, x.n_card, x.n_phone) for x in map(found.get, range(6))] == [
        (1, 0, 0, 0), (0, 1, 0, 0), (0, 0, 1, 0), (0, 0, 0, 1), (0, 0, 0, 0), (0, 0, 0, 0)
    ]
    assert found[0].spans == "email:5:20"


def test_rule_spans_equal_the_plain_patterns():
    """Random texts of the characters that matter, against the patterns as they are defined."""
    r = random.Random(23)
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    token = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
    for _ in range(20_000):
        text = "".join(r.choices("0123456789. a@-", [3, 3, 3, 1, 1, 3, 1, 1, 1, 1, 9, 1, 1, 1, 1], k=40))
        expected = [("ip", *m.span()) for m in ip.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
        assert [s for s in personal_data.rule_spans(text) if s[0] == "ip"] == expected
        secret = "".join(r.choices(["token=", "a1b2c3d4", "0" * 12, " ", "AKIA", "Z9" * 8, '"', "key"], k=12))
        rules = [s for s, _ in secret_scan.rule_spans(secret)]
        free = [
            m.span()
            for m in token.finditer(secret)
            if re.search("[0-9]", m[0]) and not m[0].isdigit() and not any(a < m.end() and m.start() < b for _, a, b in rules)
        ]
        assert [(a, b) for a, b, _ in secret_scan.other_tokens(secret, rules)] == free


def test_long_runs_and_many_finds_are_scanned_in_linear_time():
    # Would take minutes if each digit or each find were compared with all others.
    start = time.process_time()
    personal_data.proposals("7" * 1_000_000, personal_data.rule_spans("7" * 1_000_000))
    text = "token=abc123def " "x1y2z3x1y2z3x1y2z3 a.b@example.org " * 20_000
    secret_scan.other_tokens(text, [s for s, _ in secret_scan.rule_spans(text)])
    personal_data.proposals(text, personal_data.rule_spans(text))
    assert time.process_time() - start < 20


def test_rare_examples_of_personal_data_are_learnt_from(spark):
    # Made-up candidates: a few wrong ones among 40,000 that are right, and two to be judged.
    order = F.xxhash64("row", "start", "end")
    examples = spark.range(40_000).select(F.col("id").alias("row"), F.lit("digits").alias("kind"), F.lit(0).alias("start"), F.lit(9).alias("end"))
    wrong = order > 2**63 - 2**63 // 500
    candidates = examples.select("*", F.when(wrong, 0.0).otherwise(1.0).alias("label")).withColumn("features", F.array("label"))
    columns = "row long, kind string, start int, end int, label double, features array<double>"
    judged = spark.createDataFrame([(-1, "digits", 0, 9, None, [1.0]), (-2, "digits", 0, 9, None, [0.0])], columns)
    found = personal_data._judged(candidates.unionByName(judged))
    assert found is not None and [r.row for r in found.collect()] == [-1]


def test_spelt_out_addresses_are_told_from_prose(spark):
    # Made-up people and sentences.
    r = random.Random(29)
    texts = []
    for _ in range(400):
        name = "".join(r.choices("abcdefgh", k=r.randrange(3, 9)))
        texts += [f"mail {name}@{name[::-1]}.{r.choice(['org', 'com', 'net'])} today", f"we meet at {name} dot then"]
    texts += ["write to jane (at) sample (dot) org soon", "look at figure dot below", "jane.doe@sample.org"]
    found = {x.doc_id: x.spans for x in personal_data.personal_data_report(frame(spark, texts)).collect()}
    assert found[800] == f"address:9:{9 + len('jane (at) sample (dot) org')}" and found[801] == "" and found[802] == "email:0:19"
    assert not any(found[i] for i in range(1, 800, 2))


def test_samples_are_bounded_and_whole_for_small_groups(spark):
    rows = spark.range(50_000).selectExpr("id", "if(id < 30, 'few', 'many') as kind")
    found = [(x.kind, x.turn) for x in sampling.hashed_sample(rows, "kind", ["id"], 200).collect()]
    assert sorted(found) == [("few", n) for n in range(1, 31)] + [("many", n) for n in range(1, 201)]


def test_empty_tables_and_odd_rows(spark, odd):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    jobs = [
        lambda d: quality.quality_report(d, labels),
        secret_scan.secret_report,
        personal_data.personal_data_report,
        near_duplicates.near_duplicate_groups,
        repeats.without_repeats,
        language.language_report,
        lambda d: decontaminate.contamination_report(d, benchmark),
        sharding.shard_listing,
        mixing.mixed_order,
        near_duplicates.one_of_each_group,
        mixing.mixed_documents,
    ]
    kept = [9] * 9 + [7, 9]
    for job, n in zip(jobs, kept):
        assert len(job(odd).collect()) == n
        assert job(odd.limit(0)).collect() == []
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert topk.nearest_vectors(vectors, vectors["vec_id"] % 2 == 0, 5).collect() == []
