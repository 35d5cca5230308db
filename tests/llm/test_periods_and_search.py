"""Periodic runs, fingerprint groups and ranked search, against brute-force versions on small and odd rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from strata.llm import fingerprint_groups, ranked_search
from strata.llm.fingerprint_groups import close_pairs
from strata.llm.periodic_runs import MIN_WORDS, find_runs, periodic_runs
from strata.llm.queries import periodic_passages
from strata.llm.ranked_search import ranked_documents, sharing_plan


def _frame(spark, texts):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, 7, "x", -1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, fingerprint int, runs string, score int")


def _runs(words):
    """All runs by definition: every lag, every stretch that matches itself, the smallest period only."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(MIN_WORDS, 2 * q):
                found.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted((start, q, length) for (start, length), q in found.items())


def test_runs_match_every_lag():
    rng = random.Random(1)
    for _ in range(150):
        texts = []
        for _ in range(rng.randrange(1, 7)):
            kinds = rng.choice([1, 2, 3, 50])
            words = [b"%d" % rng.randrange(kinds) for _ in range(rng.choice([0, 1, 5, 12, 13, 40, 90]))]
            at, period = rng.randrange(len(words) + 1), rng.randrange(1, 20)
            texts.append(words[:at] + words[at:at + period] * rng.randrange(1, 6) + words[at + period:])
        found = find_runs(texts)
        for i, words in enumerate(texts):
            own = found[found["text"] == i]
            assert list(zip(own["start"], own["period"], own["length"])) == _runs(words)


def test_runs_of_long_texts_are_found_in_linear_space():
    found = find_runs([[b"a"] * 100_000, [b"a", b"b"] * 50_000, []])
    assert found[["start", "length", "period"]].to_numpy().tolist() == [[0, 100_000, 1], [0, 100_000, 2]]


def test_periodic_runs_of_odd_rows(spark):
    texts = [None, "", " \n ", "a b c " * 5 + "d", "one two", "x y " * 12]
    rows = [r["t"] for r in _frame(spark, texts).select("doc_id", periodic_runs(F.col("text")).alias("t")).orderBy("doc_id").collect()]
    assert [[tuple(run) for run in r["runs"]] for r in rows] == [[], [], [], [(0, 15, 3)], [], [(0, 12, 1)]]
    assert [r["collapsed"] for r in rows] == ["", "", "", "a b c d", "one two", "x y"]
    report = periodic_passages(_frame(spark, texts)).orderBy("doc_id").collect()
    assert tuple(report[0])[1:6] == (0, None, None, None, None)
    assert tuple(report[3])[1:6] == (1, 0, 15, 3, 5000)
    assert periodic_passages(_frame(spark, [""]).limit(0)).count() == 0


def test_close_pairs_match_all_pairs():
    rng = np.random.default_rng(4)
    centres = rng.integers(0, 1 << 63, 6).astype(np.uint64)
    codes = np.unique([c ^ np.uint64(sum(1 << int(b) for b in rng.integers(0, 64, rng.integers(0, 3)))) for c in centres for _ in range(60)])
    node = np.sort(rng.integers(0, 3, len(codes)))
    found = set(zip(*(p.tolist() for p in close_pairs(codes, node))))
    assert found == {(i, j) for i in range(len(codes)) for j in range(i + 1, len(codes))
                     if node[i] == node[j] and np.bitwise_count(codes[i] ^ codes[j]) <= 2}


@pytest.mark.parametrize("node_size", [512, 32])
def test_fingerprint_groups_match_all_pairs(spark, monkeypatch, node_size):
    # Small nodes split down to masks that leave only 5 bits, so no limit on nodes is ever exceeded for good.
    monkeypatch.setattr(fingerprint_groups, "NODE", node_size)
    rng = random.Random(9)
    base = [f"w{rng.randrange(500)}" for _ in range(400)]
    texts = [None, "", "  ", "One", "one", "one two", "ONE TWO"]
    for i in range(60):
        words = list(base)
        words[rng.randrange(400)] = f"other{i}"
        texts += [" ".join(words), " ".join(f"v{rng.randrange(50)}" for _ in range(rng.randrange(1, 30)))]
    codes = []
    for t in texts:
        words = (t or "").lower().split()
        shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        codes.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    root, changed = list(range(len(texts))), True
    while changed:
        changed = False
        for i, a in enumerate(codes):
            for j, b in enumerate(codes):
                if (a ^ b).bit_count() <= 2 and root[i] < root[j]:
                    root[j], changed = root[i], True
    docs = _frame(spark, texts).unionByName(spark.createDataFrame([(None, "one", 7, "x", -1)], _frame(spark, []).schema))
    rows = {r["doc_id"]: r for r in fingerprint_groups.fingerprint_groups(docs).collect()}
    assert [rows[i]["fingerprint"] % (1 << 64) for i in range(len(texts))] == codes
    assert [rows[i]["component_id"] for i in range(len(texts))] == root
    assert rows[None]["component_id"] is None
    assert fingerprint_groups.fingerprint_groups(docs.limit(0)).count() == 0


@pytest.mark.parametrize(("block", "min_shared"), [(500, 4), (7, 2)])
def test_ranked_documents_match_plain_scores(spark, monkeypatch, block, min_shared):
    monkeypatch.setattr(ranked_search, "BLOCK_QUERIES", block)
    monkeypatch.setattr(ranked_search, "MIN_SHARED", min_shared)
    rng = random.Random(2)

    def text(n):
        return rng.choice([" ", "-", "\n"]).join(rng.choice(["Ab", "ab", "Äb", "c3"]) + str(rng.randrange(12)) for _ in range(n))

    texts = [None, "", "...", *(text(rng.randrange(1, 60)) for _ in range(80))]
    texts += texts[-20:]
    queries = [None, "?", "nowhere", *(text(rng.randrange(1, 25)) for _ in range(20))]

    def terms(t):
        return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))

    docs = {i: c for i, t in enumerate(texts) if (c := terms(t))}
    total, df = sum(c.total() for c in docs.values()), Counter(t for c in docs.values() for t in c)
    expected = []
    for q, t in enumerate(queries):
        scores = []
        for i, c in docs.items():
            m = 25 + 75 * c.total() * len(docs) // total
            score = sum(k * math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m))
                        for w, k in terms(t).items() if c[w])
            scores += [(-score, i)] if score else []
        expected += [(q, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:10])]
    items = spark.createDataFrame(list(enumerate(queries)), "item_id long, text string").withColumn("score", F.lit("x"))
    assert sorted(map(tuple, ranked_documents(_frame(spark, texts), items).collect())) == expected
    assert ranked_documents(_frame(spark, texts), items.limit(0)).count() == 0
    assert ranked_documents(_frame(spark, texts).limit(0), items).count() == 0


def test_shared_sets_are_added_up_once():
    plan = sharing_plan([Counter([0, 1, 2, 3, n]) for n in range(4, 12)] + [Counter([0, 1])] * 8)
    # Terms 0 and 1 form one set, 2 and 3 another, and both together a third.
    assert plan.n_sets == 2 + 8 + 1 and len(plan.rounds) == 1
    assert np.diff(np.append(plan.first, len(plan.parts))).tolist() == [2] * 8 + [1] * 8
