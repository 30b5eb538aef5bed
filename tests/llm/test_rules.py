from __future__ import annotations

import random
import re

from roamlens.llm.rules import apply_rules

SCHEMA = "doc_id long, text string, n_words string, kept string"


def brute_force(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


def test_counts_equal_brute_force(spark):
    """Texts made up for the test, from a few words so that runs and lines repeat."""
    pick = random.Random(8)
    texts = [None, "", " \n", "a", "a a a", "a a a a", "a b c a b c", "\n\na\n a\na \n", "é x\x1cy ü\x85", "#*$%&|<> <"]
    for _ in range(80):
        words = pick.choice([["a", "b"], ["one", "two", "three", "ñ", "*5", "Ü|"], [f"w{i}" for i in range(60)]])
        texts.append("".join(pick.choice(words) + pick.choice(["\n", " ", "  ", "\t", "\x0b"]) for _ in range(pick.randrange(120))))
    rows = spark.createDataFrame([(i, t, "x", "x") for i, t in enumerate(texts)], SCHEMA)
    for r in apply_rules(rows).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == brute_force(texts[r.doc_id]), texts[r.doc_id]
        assert not (r.kept and r.base_failed)
    assert apply_rules(rows.limit(0)).count() == 0


def test_long_text_and_verdicts(spark):
    running = " ".join(f"the {i} of word{i}" for i in range(40_000))
    texts = {1: running, 2: running.replace("word", "#$"), 3: running.upper(), 4: "the same words again and\n" * 40}
    rows = spark.createDataFrame([(i, t, "x", "x") for i, t in texts.items()], SCHEMA)
    assert {r.doc_id: r.kept for r in apply_rules(rows).select("doc_id", "kept").collect()} == {1: True, 2: False, 3: False, 4: False}
