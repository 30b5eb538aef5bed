"""Language-model scores against plain word counts and the rules of probability, on made-up texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from roamlens.llm import entropy
from roamlens.llm.entropy import score_texts, tokenize

SCHEMA = "doc_id long, text string, held_out boolean, score string"


def made_up_rows():
    """Texts in two invented languages in which some words follow others."""
    rng = random.Random(3)
    rows = []
    for i in range(400):
        language = "aeiou"[i % 2 : i % 2 + 2]
        vocabulary = [a + b + language[k % 2] for k, a in enumerate("bcdfg") for b in ("la", "Mo", "ré")]
        word, out = rng.choice(vocabulary), []
        for _ in range(rng.randint(1, 80)):
            out.append(word)
            word = vocabulary[(vocabulary.index(word) + 1) % 15] if rng.random() < 0.6 else rng.choice(vocabulary)
        rows.append((i, " ".join(out), i % 5 == 0, "clash"))
    return rows + [(900, None, False, None), (901, "", True, None), (902, "unseen\x0bwörd\n\n", True, None), (903, "x " * 50_000, None, None), (5, "bla bla", False, None)]


def expected_base(rows):
    words = lambda text: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")] + [None]
    counts = Counter(w for _, text, held_out, _ in rows if not held_out for w in words(text))
    n, v = sum(counts.values()), len(counts)
    return sorted((i, len(words(t)), sum(counts[w] > 0 for w in words(t)), n, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words(t))) for i, t, *_ in rows)


@pytest.mark.parametrize("group_bytes", [1 << 20, 9_000])
def test_base_is_exact_and_model_is_better_on_held_out_texts(spark, monkeypatch, group_bytes):
    monkeypatch.setattr("roamlens.llm.shards.GROUP_BYTES", group_bytes)
    rows = made_up_rows()
    found = score_texts(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    got = sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in found)
    for g, w in zip(got, expected_base(rows), strict=True):
        assert g[:4] == w[:4]
        assert g[4] == pytest.approx(w[4], rel=1e-9)
    held_out = [r for r in found if r.held_out and r.doc_id < 900]
    assert sum(r.score for r in held_out) > 0.6 * sum(r.base_score for r in held_out)
    assert all(r.score < 0 for r in found)


def test_one_word_texts_are_not_all_texts(spark):
    rows = [(i, "aa bb cc aa", False, "") for i in range(50)] + [(99, "aa bb", False, "")]
    every = [(100 + i, w, True, "") for i, w in enumerate(["aa", "bb", "cc"])]
    found = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(rows + every, SCHEMA)).collect()}
    assert sum(10 ** found[100 + i] for i in range(3)) < 1


def test_probabilities_of_next_words_sum_to_one():
    """Over all words of a small made-up corpus, the end, and one unseen word for each class, after several contexts."""
    rng = np.random.default_rng(7)
    words = ["".join(rng.choice(list("abcdefgh"), 4)) for _ in range(80)]
    read = lambda *texts: entropy.tokenize(pa.RecordBatch.from_pydict({"text": pa.array(texts)}))
    corpus = read(*(" ".join(rng.choice(words, 50)) for _ in range(20)))
    counted = dict(zip(*np.unique(corpus.hashes[corpus.word], return_counts=True), strict=True))
    codes = dict(zip(*np.unique(entropy.pair_features(corpus, 3), return_counts=True), strict=True))

    frequent = pd.DataFrame({"hash": corpus.hashes.view(np.int64), "class": corpus.classes, "n": [counted[h] for h in corpus.hashes]}).nlargest(40, "n")
    vocabulary = entropy.choose_vocabulary(frequent)
    other = ~np.isin(corpus.hashes, vocabulary.hashes)
    sums = [np.bincount(corpus.classes[other], w, entropy.CLASSES) for w in (np.array([counted[h] for h in corpus.hashes])[other], np.ones(other.sum()))]
    weights = rng.normal(size=(entropy.CLASS_ROWS, entropy.CLASSES)), rng.normal(size=(entropy.WORD_ROWS, entropy.SLOTS))
    for kind in range(entropy.CLASSES):  # training finds that places without a word are never used; the end is alone in class 0
        used = {0} if kind else set()
        used |= set(vocabulary.outputs[vocabulary.outputs // entropy.SLOTS == kind] % entropy.SLOTS)
        row = entropy._word_features(np.array([0]), np.array([kind]))[0, 0]
        weights[1][row, [slot for slot in range(entropy.SLOTS) if slot not in used]] = -1e4
    model = entropy.Model(vocabulary, *weights, *sums)
    tables = model.tables()

    unseen = {}
    while len(unseen) < entropy.CLASSES - 1:
        word = "unseen" + "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz0123456789"), 2))
        unseen.setdefault(int(read(word).classes[read(word).hashes != entropy.END][0]), word)
    for context in ("", words[0], words[1] + " " + words[2], "never seen"):
        total = 0
        for word in [*set(words), *unseen.values(), ""]:
            tokens = read(f"{context} {word}")
            pairs = np.vectorize(lambda code: codes.get(code, 0))(entropy.pair_features(tokens, 3))
            score = model.score(tokens, np.array([counted.get(h, 0) for h in tokens.hashes]), pairs, tables)
            total += np.exp(score[-1 if word == "" else -2])
        assert total == pytest.approx(1), context


def test_every_word_is_predicted_from_the_word_before_it(spark):
    """5,000 made-up pairs of words, each seen a few times: far more than the softmaxes have places for."""
    pick = random.Random(2)
    pairs = [f"first{i} then{i}" for i in range(5_000)]
    rows = [(i, " ".join(pick.sample(pairs, 100)), i % 7 == 0, "") for i in range(300)]
    held_out = [r for r in score_texts(spark.createDataFrame(rows, SCHEMA)).collect() if r.held_out]
    by_count, by_model = (-sum(r[c] for r in held_out) / sum(r.n_tokens for r in held_out) for c in ("base_score", "score"))
    assert by_count > 3.9
    assert by_model < by_count - 0.4


def test_tokens_have_one_end_each():
    rows = pa.RecordBatch.from_pydict({"text": pa.array(["One one", None, " \t", "a"])})
    tokens = tokenize(rows)
    assert np.diff(tokens.first).tolist() == [3, 1, 1, 2]
    assert tokens.word[0] == tokens.word[1]


def test_no_rows(spark):
    assert score_texts(spark.createDataFrame([], SCHEMA)).collect() == []
