from __future__ import annotations

import os
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from roamlens.llm.packing import WordTokens, best_fit, pack


@pytest.fixture(scope="module")
def tokenizer_json():
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()


#: Odd texts, made up for the test: contractions, digits, marks beside letters, rare white space, combining marks.
ODD = [
    None, "", " \n", "Don't they'll we've 's", "a,b.c d... e!!", "12km 3.5% £40", "ÉTUDE Größe niño, Œuvre", "é Å K Å İ ΑΣ ΣΑΣ",
    "x y z\x1cq\x1f.", "“quoted”. … — –", "日本語 текст", "́a ﬁn ²", "<|endoftext|> a<|startoftext|>b", "ß ẞ ſ µ ª º × ÷",
]


def test_words_equal_the_tokenizer(tokenizer_json, sf001):
    import pyarrow.parquet as pq

    whole, words = Tokenizer.from_str(tokenizer_json), WordTokens(Tokenizer.from_str(tokenizer_json))
    assert words.fast
    for text in ODD + pq.read_table(f"{sf001}/documents.parquet").column("text").to_pylist()[:300]:
        assert words.text(text).tolist() == whole.encode(text or "", add_special_tokens=False).ids


def test_pieces_fill_sequences_and_restore_the_tokens(spark, tokenizer_json):
    pick = random.Random(2)
    texts = ODD + [" ".join(pick.choice(["red", "green", "blueish"]) for _ in range(pick.choice([1, 20, 63, 64, 300]))) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(0, None, "x")], "doc_id long, text string, length string").repartition(3)
    rows = pack(docs, tokenizer_json, size=64).collect()
    whole = Tokenizer.from_str(tokenizer_json)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.length == len(r.ids) / 4
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    assert len(by_doc.pop(0)) == 2  # the repeated row
    for doc_id, own in by_doc.items():
        own.sort(key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()
        assert ids == [*whole.encode(texts[doc_id] or "", add_special_tokens=False).ids, 0]
        assert [(r.piece, r.start) for r in own] == [(k, 64 * k) for k in range(len(own))]
    for own in by_sequence.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == np.cumsum([0, *(r.length for r in own[:-1])]).tolist()
        assert own[-1].offset + own[-1].length <= 64
    assert len(by_sequence) <= sum(r.length for r in rows) / 64 * 1.02 + 3
    assert pack(docs.limit(0), tokenizer_json).count() == 0


def test_every_capacity_holds():
    rng = np.random.default_rng(4)
    lengths = rng.integers(1, 101, 3000)
    bins, offsets = best_fit(lengths, 100, 3, 10_000, (1, 0.1, 0.1))
    assert np.bincount(bins).max() == 3
    assert np.bincount(bins, lengths).max() <= 100
    for b in range(50):
        own = np.flatnonzero(bins == b)[np.argsort(offsets[bins == b])]
        assert offsets[own].tolist() == np.cumsum([0, *lengths[own][:-1]]).tolist()
