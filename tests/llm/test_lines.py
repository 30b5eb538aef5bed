from __future__ import annotations

import random
from collections import Counter

from roamlens.llm.lines import SPACE, LineRuns, remove_repeated_lines

SCHEMA = "doc_id long, text string, n_lines string"


def ascii_lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text)


def brute_force(rows):
    keys = {d: [ascii_lower(line.strip(SPACE)) for line in (t or "").split("\n")] for d, t, _ in rows}
    held = Counter(k for own in keys.values() for k in set(own) if len(k) >= 40)
    last = {k: max(d for d in keys if k in keys[d]) for k, n in held.items() if n >= 5}
    out = {}
    for d, t, _ in rows:
        lines = (t or "").split("\n")
        kept = [line for line, k in zip(lines, keys[d], strict=True) if last.get(k, d) == d]
        out[d] = ("\n".join(kept) if len(kept) < len(lines) else t, len(lines), len(lines) - len(kept))
    return out


def made_up_rows():
    """Texts of lines drawn from a small set, with odd lines and texts, made up for the test."""
    pick = random.Random(1)
    long = [f"{'Line Étage' * 4} {i}" for i in range(12)] + ["x" * 39, "É" * 40, "é" * 40, "x" * 40]
    texts = [None, "", "\n", "\n\n ", long[0], long[0] + "\n" + long[0]]
    for _ in range(60):
        lines = [pick.choice(long) for _ in range(pick.randrange(1, 6))]
        texts.append("\n".join(pick.choice(["", " \t", "\r"]) + (line.upper() if line.isascii() and pick.random() < 0.3 else line) + pick.choice(["", " ", "\x0b"]) for line in lines))
    pick.shuffle(texts)
    return [(7 * i, t, "clash") for i, t in enumerate(texts)]


def test_equals_brute_force(spark):
    rows = made_up_rows()
    got = remove_repeated_lines(spark.createDataFrame(rows, SCHEMA))
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in got.collect()} == brute_force(rows)


def test_levels_merge_and_keep_every_count(spark):
    runs = LineRuns(spark, min_chars=1, fanout=2)
    for k in range(5):
        runs.add(spark.createDataFrame([(k, "a\nb" if k % 2 else "a", None)], SCHEMA))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    assert sorted(r.last_doc for r in runs.frequent(2).collect()) == [3, 4]
    assert runs.frequent(6).count() == 0


def test_frequent_lines_are_not_written_again(spark):
    runs = LineRuns(spark, min_chars=1, fanout=9, enough=2)
    for ids in ((8, 9), (6, 7), (10, 11)):
        runs.add(spark.createDataFrame([(i, f"a\nb{i % 2}\n{i}", None) for i in ids], SCHEMA))
    keys = [spark.read.parquet(path).count() for path in runs.levels[0]]
    # The second batch lacks "a". The third has it again, since it holds a larger id; "b0" and "b1" are then known twice.
    assert keys == [5, 4, 5]
    assert sorted(r.last_doc for r in runs.frequent(2).collect()) == [10, 11, 11]


def test_empty_table(spark):
    assert remove_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0
