"""Differences between two states of a table, against a count of rows and values in plain Python."""

from __future__ import annotations

import random
from collections import Counter

from strata.plans.changes import table_changes


def _expected(old, new):
    for key in {r[0] for r in old + new}:
        before, after = ([r[1:] for r in rows if r[0] == key] for rows in (old, new))
        if Counter(before) == Counter(after):
            continue
        change = "added" if not before else "removed" if not after else "changed"
        names = [n for i, n in enumerate("ab") if Counter(r[i] for r in before) != Counter(r[i] for r in after)]
        yield None if key is None else str(key), change, ",".join(names) if change == "changed" else None


def test_changes_match_a_plain_count(spark):
    rng = random.Random(5)

    def state():
        return [(rng.choice([None, *range(40)]), rng.choice([None, 1, 2]), rng.choice([None, "x", ""])) for _ in range(70)]

    old = state()
    new = old[:50] + state()[:20]
    # The same values of both columns in other pairs; only a surrogate key differs.
    old += [(90, 1, "x"), (90, 2, "y"), (91, 1, "x")]
    new += [(90, 1, "y"), (90, 2, "x"), (91, 1, "x")]
    schema = "k int, a int, b string, n int"
    frames = [spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], schema) for rows in (old, new[::-1])]
    found = [tuple(r) for r in table_changes(*frames, "k", ("n",)).collect()]
    expected = list(_expected(old, new))
    assert ("90", "changed", "") in expected and Counter(found) == Counter(expected)


def test_equal_and_empty_tables(spark):
    none = spark.createDataFrame([], "k int, a int")
    one = spark.createDataFrame([(1, None)], "k int, a int")
    assert table_changes(none, none, "k").count() == table_changes(one, one, "k").count() == 0
    assert [tuple(r) for r in table_changes(none, one, "k").collect()] == [("1", "added", None)]


def test_cells_are_compared_for_kept_keys_only(spark, capsys):
    states = [spark.createDataFrame([(k, 1)], "k int, a int") for k in (1, 2)]
    table_changes(*states, "k").explain(True)
    optimized = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert "LeftSemi" in optimized.split("posexplode", 1)[1]
