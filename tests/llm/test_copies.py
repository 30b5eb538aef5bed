from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from roamlens.llm.copies import drop_copies, find_copies

SCHEMA = "doc_id long, text string, content string, run long"


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[lowered(text)].append(doc_id)
    out = []
    for text, ids in groups.items():
        ids.sort(key=lambda i: (i is not None, i), reverse=True)
        digest = hashlib.sha256(text.encode()).hexdigest()
        out += [(i, ids[0], len(ids), place == 0, digest) for place, i in enumerate(ids)]
    return sorted(out, key=repr)


def made_up_rows():
    """Texts with copies, some in other cases, repeated ids and a text that a third of the rows hold; made up for the test."""
    pick = random.Random(3)
    texts = [None, "", "A", "a", "É", "é", "a ", "İ", "Straße", "STRASSE", "word " * 30_000, "Word " * 30_000]
    texts += [f"text {i % 40}" if i % 3 else "The common text" for i in range(300)]
    pick.shuffle(texts)
    rows = [(i, t, "clash", i) for i, t in enumerate(texts)]
    return [*rows, rows[5], rows[5], (None, "a", None, None), (None, "only here", None, None), (7, "Another text of document 7", None, 7)]


@pytest.mark.parametrize("run_rows", [1_000, 7])
def test_equals_brute_force(spark, run_rows):
    rows = made_up_rows()
    found = find_copies(spark.createDataFrame(rows, SCHEMA).repartition(5), run_rows)
    assert sorted(map(tuple, found.collect()), key=repr) == brute_force(rows)


def test_drops_all_but_one_row_of_each_text(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    left = drop_copies(docs, run_rows=7)
    assert left.columns == docs.columns
    kept = {(i, digest) for i, _, _, kept, digest in brute_force(rows) if kept}
    assert sorted(((r.doc_id, hashlib.sha256(lowered(r.text).encode()).hexdigest()) for r in left.collect()), key=repr) == sorted(kept, key=repr)


def test_empty_table(spark):
    assert find_copies(spark.createDataFrame([], SCHEMA)).count() == 0
