from __future__ import annotations

import random

import pytest

from roamlens.llm.similar import keep_one_per_class, near_duplicates, plan_bands

SCHEMA = "doc_id long, text string, grams string"


def brute_force(rows, size=5, threshold=0.8):
    """Links and classes from all pairs of n-gram sets."""
    sets = {}
    for doc_id, text, *_ in rows:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets[doc_id] = frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))) if words else None
    near = {
        a: {b for b in sets if b != a and sets[a] and sets[b] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]) - 1e-9}
        for a in sets
    }
    out = {}
    for a in sets:
        seen, todo = {a}, [a]
        while todo:
            todo += (new := near[todo.pop()] - seen)
            seen |= new
        out[a] = (min(seen), len({sets[b] for b in near[a]} - {sets[a]}))
    return out


def made_up_rows(seed=5):
    """Random texts with exact copies, edited copies, chains of edits and odd rows, made up for the test."""
    pick = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = []
    for _ in range(12):
        base = [pick.choice(vocabulary) for _ in range(pick.choice([6, 60, 200]))]
        for _ in range(pick.choice([1, 3, 9])):
            rows.append(" ".join(base))
            if pick.random() < 0.7:
                base[pick.randrange(len(base))] = pick.choice(vocabulary)
    rows += [None, "", " \n\t", "one two", "ONE two", "one", "é É", "w1 " * 30_000]
    pick.shuffle(rows)
    return [(3 * i + 1, text, "x") for i, text in enumerate(rows)]


def test_equals_all_pairs(spark, monkeypatch):
    rows = made_up_rows()
    want = brute_force(rows)
    docs = spark.createDataFrame(rows, SCHEMA)
    for block_docs in (3000, 3):  # small blocks: a group is verified in many cells
        monkeypatch.setattr("roamlens.llm.similar.BLOCK_DOCS", block_docs)
        got = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates(docs).collect()}
        assert got == want
    kept = keep_one_per_class(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {a for a, (c, _) in want.items() if a == c}


def test_repeated_rows_are_one_document(spark):
    words = [f"w{i}" for i in range(100)]
    rows = [(1, " ".join(words), "x"), (2, " ".join(words[:-1]), "x")]
    got = near_duplicates(spark.createDataFrame([*rows, rows[0], rows[1]], SCHEMA)).collect()
    assert sorted((r.doc_id, r.class_id, r.n_links) for r in got) == [(1, 1, 1), (1, 1, 1), (2, 1, 1), (2, 1, 1)]


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95])
def test_planned_recall(threshold):
    bands, rows = plan_bands(threshold, 0.999)
    assert 1 - (1 - threshold**rows) ** bands >= 0.999
    assert bands * rows <= 128
