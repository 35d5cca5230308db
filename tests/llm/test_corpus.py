"""Operators that compare texts with each other, against brute-force versions."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from strata.llm.decontamination import benchmark_matches
from strata.llm.line_dedup import MIN_WORDS, remove_repeated_lines
from strata.llm.near_duplicates import near_duplicates, sketches
from strata.llm.substring_dedup import WINDOW, remove_repeated_passages
from strata.operators.joins import BUDGET_SETTING


@pytest.fixture(scope="module")
def texts():
    """Invented texts with exact copies, near copies, shared passages, and odd rows."""
    rng = random.Random(3)

    def words(n):
        return [f"w{rng.randrange(5000)}" for _ in range(n)]

    shared, base = words(20), words(120)
    found = [None, "", "  ", "one", "one", "one two three"]
    for i in range(30):
        near = list(base)
        near[rng.randrange(120)] = f"changed{i}"
        found += [" ".join(near), " ".join(words(15) + shared[i % 5:] + words(15)), "\n".join(" ".join(words(4)) for _ in range(5))]
    return found + found[-6:]


def _frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_near_duplicates_match_all_pairs(spark, texts):
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + 2]) for i in range(len(w) - 1)} or ({tuple(w)} if w else set()))
    root = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b) and root[i] < root[j]:
                    root[j], changed = root[i], True
    rows = {r["doc_id"]: r for r in near_duplicates(_frame(spark, texts), shingle_words=2).collect()}
    assert [rows[i]["component_id"] for i in range(len(texts))] == root
    assert [rows[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]


def test_sketches_never_overstate_a_difference():
    rng = np.random.default_rng(5)
    pool = rng.integers(0, 1 << 63, 3000).astype(np.uint64)
    sets = [np.unique(rng.choice(pool, n)) for n in (1, 5, 80, 900, 2500)] * 2
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    bits = sketches(np.concatenate(sets), owner, len(sets))
    for a, one in zip(sets, bits):
        for b, other in zip(sets, bits):
            assert np.bitwise_count(one ^ other).sum() <= len(np.setxor1d(a, b))


def test_repeated_passages_match_window_lookup(spark, texts):
    seen, expected = {}, []
    for i, t in enumerate(texts):
        w = (t or "").split()
        keep = [True] * len(w)
        for a in range(len(w) - WINDOW + 1):
            if seen.setdefault(tuple(w[a:a + WINDOW]), i) < i:
                keep[a:a + WINDOW] = [False] * WINDOW
        expected.append(" ".join(x for x, k in zip(w, keep) if k))
    rows = {r["doc_id"]: r["kept"] for r in remove_repeated_passages(_frame(spark, texts)).collect()}
    assert [rows[i] for i in range(len(texts))] == expected


def test_repeated_lines(spark):
    docs = spark.createDataFrame([
        (1, "a\nb\nc\nd", "x"), (2, "z\nb\n\nc\nd\ny", "x"), (3, "a\nb", "x"), (4, "q\nq\nq\nq\nq\nq", "x"),
        (5, None, "x"), (5, "", "x"), (None, "a\nb\nc", "x"), (6, "a\nb\nc", "x")], "doc_id long, text string, ranges string")
    rows = {(r["doc_id"], r["text"], r["n_removed_lines"], r["ranges"]) for r in remove_repeated_lines(docs).collect()}
    assert rows == {(1, "a\nb\nc\nd", 0, "x"), (2, "z\n\ny", 3, "x"), (3, "a\nb", 0, "x"), (4, "q\nq\nq", 3, "x"),
                    (5, None, 0, "x"), (5, "", 0, "x"), (None, "a\nb\nc", 0, "x"), (6, "", 3, "x")}


def test_repeated_lines_match_all_runs(spark):
    rng = random.Random(8)
    lines = [" ".join(f"w{i}" for _ in range(n)) for i, n in enumerate((1, 2, 8, 11, 12, 19, 20, 45))] + ["", "  ", "\u6f22\u5b57" * 12]
    texts = ["\n".join(rng.choice(lines) for _ in range(rng.randrange(1, 9))) for _ in range(12)]
    texts += [lines[7], f"{lines[7]}\n{lines[0]}", lines[-1], lines[5]]
    seen, expected = {}, []
    for doc, t in enumerate(texts):
        full = [(no, line) for no, line in enumerate(t.split("\n")) if line.strip()]
        gone = set()
        for a in range(len(full)):
            for b in range(a + 1, len(full) + 1):
                run = tuple(line for _, line in full[a:b])
                n_words = sum(len(line) if line == lines[-1] else len(line.split()) for line in run)
                if b - a >= 3 or n_words >= MIN_WORDS:
                    first = seen.setdefault(run, (doc, a))
                    if first[0] < doc or first[1] + b - a <= a:
                        gone |= {no for no, _ in full[a:b]}
        expected.append("\n".join(line for no, line in enumerate(t.split("\n")) if no not in gone))
    rows = {r["doc_id"]: r["text"] for r in remove_repeated_lines(_frame(spark, texts)).collect()}
    assert [rows[i] for i in range(len(texts))] == expected
    assert expected[-4:] == ["", lines[0], "", lines[5]]


def test_benchmark_items_are_found_with_small_changes(spark):
    item = [f"term{i}" for i in range(50)]
    near = [*item[:49], "other"]
    docs = _frame(spark, ["some words before " + " ".join(item).upper() + " and after", " ".join(near), " ".join(item[:20]), None, "", "a b c"])
    items = spark.createDataFrame([(9, " ".join(item)), (8, "too short"), (7, None)], "item_id long, text string")
    rows = {(r["doc_id"], r["item_id"], r["first_word"]): r["similarity"] for r in benchmark_matches(docs, items).collect()}
    assert set(rows) == {(0, 9, 3), (1, 9, 0)} and rows[0, 9, 3] == 1.0
    assert benchmark_matches(docs, items.limit(0)).count() == 0


def test_benchmark_items_are_found_at_the_least_similarity(spark):
    items = [[f"term{i}x{k}" for k in range(49)] for i in range(100)]
    docs = _frame(spark, [" ".join([*item[:44], *(f"other{i}x{k}" for k in range(5))]) for i, item in enumerate(items)])
    found = benchmark_matches(docs, _frame(spark, [" ".join(i) for i in items]).withColumnRenamed("doc_id", "item_id")).collect()
    assert sorted((r["doc_id"], r["item_id"], r["similarity"]) for r in found) == [(i, i, 0.8) for i in range(100)]


@pytest.mark.parametrize("broadcast_bytes", [None, "1"])
def test_benchmark_items_match_all_windows(spark, broadcast_bytes):
    rng = random.Random(6)
    items = [[f"w{rng.randrange(300)}" for _ in range(rng.choice([12, 30, 30]))] for _ in range(12)] + [["short", "item"]]
    items.append(items[0][:])  # the same text under another id
    texts = [None, "", " ".join(items[1] * 3)]
    for _ in range(40):
        passage = list(rng.choice(items))
        passage[-1] = rng.choice([passage[-1], "Changed"])
        texts.append(" ".join([f"v{rng.randrange(99)}" for _ in range(rng.randrange(9))] + passage + ["end"] * rng.randrange(3)))

    def shingles(words):
        return Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))

    expected = {}
    for d, text in enumerate(texts):
        words = (text or "").lower().split()
        for i, item in enumerate(items):
            mine = shingles(item)
            best = max(((a & mine).total() / (a | mine).total() for at in range(len(words)) if (a := shingles(words[at:at + len(item)])) & mine), default=0)
            if best >= 0.8:
                expected[d, i] = round(best, 9)
    if broadcast_bytes:
        spark.conf.set(BUDGET_SETTING, broadcast_bytes)
    try:
        table = _frame(spark, [" ".join(i) for i in items]).withColumnRenamed("doc_id", "item_id").withColumn("words", F.lit(1))
        rows = benchmark_matches(_frame(spark, texts).withColumn("version", F.lit("x")), table).collect()
    finally:
        spark.conf.unset(BUDGET_SETTING)
    assert {(r["doc_id"], r["item_id"]): round(r["similarity"], 9) for r in rows} == expected
    assert len(expected) > 20


def test_empty_tables(spark):
    none = _frame(spark, [""]).limit(0)
    assert near_duplicates(none).count() == remove_repeated_passages(none).count() == remove_repeated_lines(none).count() == 0


def test_pipeline_keeps_the_columns_of_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[1:4]:
        docs = stage(spark, docs, small_dir)
        assert docs.columns == columns
    assert 0 < docs.count() < before
