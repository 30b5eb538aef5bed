"""Repeated passages against a brute-force model, on small made-up texts."""

import random

import pytest

from roamlens.llm.passages import remove_repeated_passages

SCHEMA = "doc_id long, text string, n_bytes string"


def expected(rows, size):
    """Per row: remaining bytes, removed bytes and removed stretches."""
    data = [(2**63 if i is None else i, (t or "").encode()) for i, t in rows]
    first = {}
    for i, text in data:
        for k in range(len(text) - size + 1):
            run = text[k : k + size]
            first[run] = min(first.get(run, i), i)
    out = []
    for i, text in data:
        gone = [False] * len(text)
        for k in range(len(text) - size + 1):
            if first[text[k : k + size]] < i:
                gone[k : k + size] = [True] * size
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((bytes(b for b, g in zip(text, gone, strict=True) if not g), len(text), sum(gone), spans))
    return out


def made_up_texts(seed):
    """Texts that share passages of about the length of interest, with periodic stretches and copies."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcé ") for _ in range(rng.randint(1, 9)))
    passages = [" ".join(word() for _ in range(rng.randint(3, 40))) for _ in range(12)] + ["ab" * 60, "x" * 90]
    texts = []
    for _ in range(60):
        parts = [rng.choice(passages) if rng.random() < 0.5 else word() for _ in range(rng.randint(0, 8))]
        text = "".join(parts)
        texts.append(text[rng.randint(0, 9) :] if rng.random() < 0.5 else text)
    return texts + texts[:10] + [None, "", "short"]


@pytest.mark.parametrize(("seed", "group_bytes"), [(1, 1 << 20), (2, 300)])
def test_matches_brute_force(spark, seed, group_bytes, monkeypatch):
    monkeypatch.setattr("roamlens.llm.shards.GROUP_BYTES", group_bytes)
    texts = made_up_texts(seed)
    ids = random.Random(seed).sample(range(-50, 500), len(texts))
    ids[3], ids[4] = None, ids[5]
    rows = list(zip(ids, texts, strict=True))
    frame = spark.createDataFrame([(i, t, "clash") for i, t in rows], SCHEMA).repartition(5)
    found = remove_repeated_passages(frame, 50).collect()
    want = sorted((i is None, i or 0, t or "", *e) for (i, t), e in zip(rows, expected(rows, 50), strict=True))
    got = sorted((r.doc_id is None, r.doc_id or 0, r.text or "", bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in found)
    assert got == want
    assert sum(r.n_removed for r in found) > 1000


def test_no_rows(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []


def test_size_must_be_supported(spark):
    with pytest.raises(ValueError):
        remove_repeated_passages(spark.createDataFrame([], SCHEMA), 20)
