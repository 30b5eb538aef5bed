"""Language-model scores from a hashed maximum-entropy model with a class-factored softmax.

A text's probability is the product over its tokens of

* P(class | context), a softmax over classes of words with features for the word before (n-gram), the
  word before that (skip) and both together (n-gram), hashed into a table of weights;
* P(word | class, context), a softmax over the frequent words of the class and one slot for all others,
  with features for the word before;
* for a word in that slot, its share in the corpus among the others of its class.

These softmaxes have a fixed size. On top of them, every pair of words that occurs in the corpus is an n-gram
feature of its own: a word is predicted from how often it followed the very word before it, with the softmaxes
as prior. So what the model knows of contexts grows with the corpus. These
counts stay spread over groups (see :mod:`roamlens.llm.shards`), which tell each block those it needs.

Words belong to a class by their last two bytes, which tell languages and kinds of words apart. A context
is made of symbols: one for each very frequent word, one for each class of other words.

All learning documents count: one pass adds up how often each word follows each context, and every
gradient step is the exact gradient over the whole corpus, computed from these counts in parallel.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roamlens.config import materialize
from roamlens.llm.shards import group_codes, group_parts, make_blocks, unpack_rows
from roamlens.llm.text import blocks, mix, words

CLASSES, SLOTS, SYMBOLS = 64, 32, 256
#: Rows of the weight tables that features are hashed into.
CLASS_ROWS, WORD_ROWS = 1 << 13, 1 << 13
#: Parts that the context counts are split into; each is one task of a gradient step.
PARTS = 16
STEPS = 15
#: Steps of the class and word weights: 2 over the number of active features, so that they never overshoot together.
RATES = 0.5, 1.0

#: Observations of a context that the probability of the softmaxes counts as.
PRIOR = 300.0

END = np.uint64(0x656E64)  # the token after the last word of a text

_FOLD = np.arange(256, dtype=np.uint64)
_FOLD[65:91] += np.uint64(32)


@dataclass
class Tokens:
    """The tokens of a block: its distinct words (hash, class), the word of each token, and where documents begin."""

    hashes: np.ndarray
    classes: np.ndarray
    word: np.ndarray
    first: np.ndarray


def tokenize(rows: pa.RecordBatch) -> Tokens:
    """Words with A-Z in lower case, and an end after each text's last one."""
    hashes, kinds, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], []
    for block in blocks([rows]):
        found = words(block)
        last = _FOLD[block.data[found.ends - 1]]
        before = np.where(found.ends - found.starts > 1, _FOLD[block.data[found.ends - 2]], np.uint64(0)) if len(last) else last
        kind = 1 + (mix(last + np.uint64(256) * before) % np.uint64(CLASSES - 1)).astype(np.int64)
        hashes.append(np.insert(found.hashes, found.first[1:], END))
        kinds.append(np.insert(kind, found.first[1:], 0))
        sizes.append(np.diff(found.first) + 1)
    unique, at, word = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
    return Tokens(unique, np.concatenate(kinds)[at], word, np.concatenate([[0], *sizes]).cumsum())


@dataclass
class Vocabulary:
    """The frequent words by sorted hash: their output (class and slot) and, of the most frequent, their symbol."""

    hashes: np.ndarray
    outputs: np.ndarray
    symbols: np.ndarray

    def lookup(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Output and context symbol of each distinct word; slot 0 of a class is for all its other words."""
        outputs, symbols = tokens.classes * SLOTS, SYMBOLS - CLASSES + tokens.classes
        if len(self.hashes):
            at = np.minimum(np.searchsorted(self.hashes, tokens.hashes), len(self.hashes) - 1)
            known = self.hashes[at] == tokens.hashes
            outputs = np.where(known, self.outputs[at], outputs)
            symbols = np.where(known & (self.symbols[at] >= 0), self.symbols[at], symbols)
        return outputs, symbols


def choose_vocabulary(frequent: pd.DataFrame) -> Vocabulary:
    """Slots and symbols for words (``hash``, ``class``, ``n``), the most frequent first."""
    frequent = frequent.sort_values(["n", "hash"], ascending=[False, True])
    slot = frequent.groupby("class").cumcount().to_numpy() + 1
    symbol = np.where(np.arange(len(frequent)) < SYMBOLS - CLASSES, np.arange(len(frequent)), -1)
    fits = slot < SLOTS
    hashes = frequent["hash"].to_numpy().view(np.uint64)[fits]
    order = np.argsort(hashes)
    outputs = frequent["class"].to_numpy()[fits] * SLOTS + slot[fits]
    return Vocabulary(hashes[order], outputs[order], symbol[fits][order])


def contexts(symbols: np.ndarray, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of the first and second token before each one; ends stand before a text."""
    start = symbols[np.searchsorted(tokens.hashes, END)] if len(tokens.word) else 0
    own = symbols[tokens.word]
    one, two = np.roll(own, 1), np.roll(own, 2)
    heads = tokens.first[:-1]
    one[heads] = two[heads] = start
    two[np.minimum(heads + 1, len(own) - 1)[np.diff(tokens.first) > 1]] = start
    return one, two


def word_before(tokens: Tokens) -> np.ndarray:
    """For each token the number of the distinct word before it; the end stands before a text."""
    before = np.roll(tokens.word, 1)
    before[tokens.first[:-1]] = np.searchsorted(tokens.hashes, END)
    return before


def pair_features(tokens: Tokens, groups: int) -> np.ndarray:
    """For each token, a code of the pair that it forms with the word before it."""
    before = tokens.hashes[word_before(tokens)]
    return group_codes(mix(mix(before * np.uint64(0x9E3779B97F4A7C15)) + tokens.hashes[tokens.word]), groups)


def _rows(kind: int, value: np.ndarray, size: int) -> np.ndarray:
    """The row of the weight table that a feature is hashed to; row 0 is for the prior."""
    return 1 + (mix(value.astype(np.uint64) + np.uint64(kind << 40)) % np.uint64(size - 1)).astype(np.int64)


def _class_features(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    return np.stack([np.zeros_like(one), _rows(1, one, CLASS_ROWS), _rows(2, two, CLASS_ROWS), _rows(3, one * SYMBOLS + two, CLASS_ROWS)])


def _word_features(one: np.ndarray, kind: np.ndarray) -> np.ndarray:
    return np.stack([_rows(4, kind, WORD_ROWS), _rows(5, one * CLASSES + kind, WORD_ROWS)])


def log_softmax(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Log probabilities of all outcomes for each column of active features."""
    raw = weights[features[0]]
    for rows in features[1:]:
        raw = raw + weights[rows]
    raw -= raw.max(axis=1, keepdims=True)
    return raw - np.log(np.exp(raw).sum(axis=1, keepdims=True))


def _slope(weights: np.ndarray, features: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Seen and expected counts of each feature and outcome; their difference is the gradient."""
    seen, expected = np.zeros_like(weights, np.float64), np.zeros_like(weights, np.float64)
    some = counts.sum(axis=1) > 0
    features, counts = features[:, some], counts[some]
    model = np.exp(log_softmax(weights, features)) * counts.sum(axis=1, keepdims=True)
    for rows in features:
        order = np.argsort(rows, kind="stable")
        used, at = np.unique(rows[order], return_index=True)
        if len(used):
            seen[used] += np.add.reduceat(counts[order], at)
            expected[used] += np.add.reduceat(model[order], at)
    return seen, expected


def _part_features(part: int) -> tuple[np.ndarray, np.ndarray]:
    """Features of all contexts of a part, for classes and for words."""
    one = np.arange(part, SYMBOLS, PARTS)
    pair = np.repeat(one, SYMBOLS), np.tile(np.arange(SYMBOLS), len(one))
    kind = np.repeat(one, CLASSES), np.tile(np.arange(CLASSES), len(one))
    return _class_features(*pair), _word_features(*kind)


@dataclass
class Model:
    """Weights of both softmaxes, and the shares of the words without a slot, by class."""

    vocabulary: Vocabulary
    class_weights: np.ndarray
    word_weights: np.ndarray
    other_tokens: np.ndarray
    other_words: np.ndarray

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Log probabilities of classes by both context symbols, and of slots by symbol and class."""
        one, two = np.divmod(np.arange(SYMBOLS * SYMBOLS), SYMBOLS)
        before, kind = np.divmod(np.arange(SYMBOLS * CLASSES), CLASSES)
        return log_softmax(self.class_weights, _class_features(one, two)), log_softmax(self.word_weights, _word_features(before, kind))

    def score(self, tokens: Tokens, counts: np.ndarray, pairs: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """Natural log probability of each token.

        ``counts`` has each distinct word's count in the learning documents, and ``pairs`` that of each token's pair.
        """
        outputs, symbols = self.vocabulary.lookup(tokens)
        kind, slot = np.divmod(outputs, SLOTS)
        share = np.log((counts + 1) / (self.other_tokens + self.other_words + 1)[kind])
        one, two = contexts(symbols, tokens)
        by_class, by_word = tables
        prior = np.exp(by_class[one * SYMBOLS + two, kind[tokens.word]] + by_word[one * CLASSES + kind[tokens.word], slot[tokens.word]] + np.where(slot == 0, share, 0)[tokens.word])
        return np.log((pairs + PRIOR * prior) / (counts[word_before(tokens)] + PRIOR))


def _learns(rows: pa.RecordBatch, tokens: Tokens) -> np.ndarray:
    """Whether each token belongs to a document that is learnt from."""
    held_out = rows.column("held_out").fill_null(False).to_numpy(zero_copy_only=False)
    return np.repeat(~held_out.astype(bool), np.diff(tokens.first))


def _ask(table: DataFrame, groups: int) -> DataFrame:
    """For each block and group: the block's distinct words, their classes and counts in learning documents."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, packed in zip(batch["block"].to_pylist(), batch["rows"], strict=True):
                rows = unpack_rows(packed.as_py())
                tokens = tokenize(rows)
                n = np.bincount(tokens.word, _learns(rows, tokens), len(tokens.hashes)).astype(np.uint32)
                order = np.argsort(tokens.hashes % np.uint64(groups), kind="stable")
                parts = list(group_parts((tokens.hashes[order] % np.uint64(groups)) << np.uint64(32)))
                pack = lambda x, order=order, parts=parts: pa.array([x[order[part]].tobytes() for _, part in parts], pa.binary())
                columns = [pa.array([g for g, _ in parts], pa.int64()), pa.array([number] * len(parts), pa.int64())]
                yield pa.RecordBatch.from_arrays([*columns, pack(tokens.hashes), pack(tokens.classes.astype(np.uint8)), pack(n)], ["group", "block", "words", "classes", "counts"])

    return table.mapInArrow(run, "group long, block long, words binary, classes binary, counts binary")


def _pack(counts: np.ndarray) -> bytes:
    """Mostly small counts in few bytes."""
    return pa.compress(counts.tobytes(), "zstd", asbytes=True)


def _unpack(packed: bytes, n: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, 4 * n, "zstd"), np.uint32)


def _count_pairs(table: DataFrame, groups: int) -> DataFrame:
    """For each block and group, how often the block's distinct pairs of words occur in all learning documents."""

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, packed in zip(batch["block"].to_pylist(), batch["rows"], strict=True):
                rows = unpack_rows(packed.as_py())
                tokens = tokenize(rows)
                codes, which = np.unique(pair_features(tokens, groups), return_inverse=True)
                n = np.bincount(which, _learns(rows, tokens), len(codes)).astype(np.uint32)
                parts = list(group_parts(codes))
                columns = [pa.array([g for g, _ in parts], pa.int64()), pa.array([number] * len(parts), pa.int64())]
                sent = codes.astype(np.uint32)
                columns += [pa.array([sent[part].tobytes() for _, part in parts], pa.binary()), pa.array([_pack(n[part]) for _, part in parts], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["group", "block", "codes", "counts"])

    def answer(asked: pa.Table) -> pa.Table:
        own = [np.frombuffer(x, np.uint32) for x in asked["codes"].to_pylist()]
        found, which = np.unique(np.concatenate(own), return_inverse=True)
        told = [_unpack(x, len(codes)) for x, codes in zip(asked["counts"].to_pylist(), own, strict=True)]
        total = np.minimum(np.bincount(which, np.concatenate(told), len(found)), 2**32 - 1).astype(np.uint32)
        counts = [_pack(x) for x in np.split(total[which], np.cumsum([len(x) for x in own])[:-1])]
        return pa.table({"group": asked["group"], "block": asked["block"], "counts": pa.array(counts, pa.binary())})

    asked = table.mapInArrow(ask, "group long, block long, codes binary, counts binary")
    return asked.groupBy("group").applyInArrow(answer, "group long, block long, counts binary")


_ANSWERS = "group long, block long, counts binary, frequent array<struct<hash: long, class: int, n: long>>, sums array<struct<tokens: long, words: long>>"


def _answer(asked: pa.Table) -> pa.Table:
    """Total counts for each block that asked, and once the group's most frequent words and its sums by class."""
    read = lambda name, kind: [np.frombuffer(x, kind) for x in asked[name].to_pylist()]
    own = read("words", np.uint64)
    found, at, which = np.unique(np.concatenate(own), return_index=True, return_inverse=True)
    total = np.bincount(which, np.concatenate(read("counts", np.uint32)), len(found)).astype(np.int64)
    kind = np.concatenate(read("classes", np.uint8))[at]
    top = np.argsort(-total, kind="stable")[: CLASSES * SLOTS]
    top = top[total[top] > 0]
    frequent = [{"hash": h, "class": c, "n": n} for h, c, n in zip(found.view(np.int64)[top].tolist(), kind[top].tolist(), total[top].tolist(), strict=True)]
    counts = [x.tobytes() for x in np.split(total[which], np.cumsum([len(x) for x in own])[:-1])]
    columns = {"group": asked["group"], "block": asked["block"], "counts": pa.array(counts, pa.binary())}
    shape = pa.list_(pa.struct([("hash", pa.int64()), ("class", pa.int32()), ("n", pa.int64())]))
    by_class = zip(np.bincount(kind, total, CLASSES).astype(np.int64).tolist(), np.bincount(kind, total > 0, CLASSES).astype(np.int64).tolist(), strict=True)
    sums = [{"tokens": n, "words": v} for n, v in by_class]
    once = lambda value, kind: pa.array([value] + [None] * (len(own) - 1), kind)
    return pa.table(columns | {"frequent": once(frequent, shape), "sums": once(sums, pa.list_(pa.struct([("tokens", pa.int64()), ("words", pa.int64())])))})


def _context_counts(table: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """How often each class follows each pair of symbols, and each word each symbol, in ``PARTS`` parts."""
    sent = table.sparkSession.sparkContext.broadcast(vocabulary)
    shapes = (SYMBOLS * SYMBOLS, CLASSES), (SYMBOLS * CLASSES, SLOTS)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros(a * b, np.int64) for a, b in shapes]
        for batch in batches:
            for packed in batch["rows"]:
                rows = unpack_rows(packed.as_py())
                tokens = tokenize(rows)
                outputs, symbols = sent.value.lookup(tokens)
                learn = _learns(rows, tokens)
                one, two = (x[learn] for x in contexts(symbols, tokens))
                kind, slot = np.divmod(outputs[tokens.word[learn]], SLOTS)
                for total, cell in zip(sums, ((one * SYMBOLS + two) * CLASSES + kind, (one * CLASSES + kind) * SLOTS + slot), strict=True):
                    total += np.bincount(cell, minlength=len(total))
        for table_number, total in enumerate(sums):
            cells = np.flatnonzero(total)
            part = cells // (len(total) // SYMBOLS) % PARTS
            order = np.argsort(part, kind="stable")
            cuts = np.searchsorted(part[order], np.arange(PARTS + 1))
            own = [cells[order[a:b]] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            packed = [pa.array([x.tobytes() for x in xs], pa.binary()) for xs in ([x.astype(np.uint32) for x in own], [total[x] for x in own])]
            yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()), pa.array([table_number] * PARTS, pa.int32()), *packed], ["part", "kind", "cells", "counts"])

    def add(rows: pa.Table) -> pa.Table:
        out = {}
        for number, (a, b) in enumerate(shapes):
            total = np.zeros(a * b)
            for kind, cells, counts in zip(*(rows[name].to_pylist() for name in ("kind", "cells", "counts")), strict=True):
                if kind == number:
                    total[np.frombuffer(cells, np.uint32)] += np.frombuffer(counts, np.int64)
            own = total.reshape(SYMBOLS, -1)[rows["part"][0].as_py() :: PARTS]
            out["classes" if number == 0 else "slots"] = pa.array([own.tobytes()], pa.binary())
        return pa.table({"part": rows["part"].slice(0, 1)} | out)

    counted = table.select("rows").mapInArrow(run, "part int, kind int, cells binary, counts binary")
    return counted.groupBy("part").applyInArrow(add, "part int, classes binary, slots binary")


def train(counts: DataFrame, steps: int = STEPS) -> tuple[np.ndarray, np.ndarray]:
    """Fit both softmaxes to the context counts by ``steps`` gradient updates, each over all parts in parallel.

    A weight moves by its gradient over the sum of seen and expected counts, so that rare and frequent
    features learn at the same pace.
    """
    context = counts.sparkSession.sparkContext
    weights = [np.zeros((CLASS_ROWS, CLASSES)), np.zeros((WORD_ROWS, SLOTS))]
    for _ in range(steps):
        sent = context.broadcast([w.astype(np.float32) for w in weights])

        def slopes(batches: Iterable[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            sums = None
            for batch in batches:
                for part, classes, slots in zip(*(batch[name].to_pylist() for name in ("part", "classes", "slots")), strict=True):
                    own = [
                        _slope(w, features, np.frombuffer(x).reshape(-1, w.shape[1]))
                        for w, features, x in zip(sent.value, _part_features(part), (classes, slots), strict=True)
                    ]
                    own = [x.astype(np.float32) for pair in own for x in pair]
                    sums = own if sums is None else [a + b for a, b in zip(sums, own, strict=True)]
            if sums is not None:
                yield pa.RecordBatch.from_arrays([pa.array([pa.compress(x.tobytes(), "zstd", asbytes=True)], pa.binary()) for x in sums], list("abcd"))

        total = [np.zeros(w.shape) for w in weights for _ in range(2)]
        for row in counts.mapInArrow(slopes, "a binary, b binary, c binary, d binary").collect():
            for x, packed in zip(total, row, strict=True):
                x += np.frombuffer(pa.decompress(packed, 4 * x.size, "zstd"), np.float32).reshape(x.shape)
        for k, w in enumerate(weights):
            seen, expected = total[2 * k], total[2 * k + 1]
            w += RATES[k] * (seen - expected) / (seen + expected + 2)
        sent.unpersist()
    return weights[0].astype(np.float32), weights[1].astype(np.float32)


def _score(block: pa.Table, answers: pa.Table, model: Model, tables: tuple, n_tokens: int, n_words: int, groups: int) -> pa.Table:
    """Scores of a block's documents, whose words' counts the groups have told."""
    rows = unpack_rows(block["rows"][0].as_py())
    tokens = tokenize(rows)
    order = np.argsort(tokens.hashes % np.uint64(groups), kind="stable")
    told = sorted(zip(answers["pairs"].to_pylist(), answers["group"].to_pylist(), answers["counts"].to_pylist(), strict=True))
    counts = np.empty(len(order), np.int64)
    counts[order] = np.frombuffer(b"".join(x for about, _, x in told if not about), np.int64)
    codes, which = np.unique(pair_features(tokens, groups), return_inverse=True)
    sizes = [part.stop - part.start for _, part in group_parts(codes)]
    pairs = np.concatenate([_unpack(x, n) for n, x in zip(sizes, (x for about, _, x in told if about), strict=True)])[which]
    add = lambda values: np.add.reduceat(values[tokens.word], tokens.first[:-1])
    base = add(np.log10((counts + 1) / (n_tokens + n_words + 1)))
    score = np.add.reduceat(model.score(tokens, counts, pairs, tables), tokens.first[:-1]) / np.log(10)
    new = {"n_tokens": np.diff(tokens.first), "n_known": add((counts > 0).astype(np.int64)), "train_tokens": np.full(len(rows), n_tokens), "base_score": base, "score": score.astype(np.float64)}
    return pa.table({name: rows.column(name) for name in rows.schema.names if name not in new} | {name: pa.array(x) for name, x in new.items()})


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every text of ``docs`` (``text``, and ``held_out``: whether not to learn from it).

    Tokens are words, parted by space and 0x09-0x0D, with A-Z in lower case, and one end a text. A missing
    text is empty and a missing ``held_out`` false. With nothing to learn from, all words are unknown.

    Returns ``docs`` with ``n_tokens``; ``n_known``, those found in learning documents; ``train_tokens``, the
    number of tokens there; ``base_score``, the text's log10 probability by add-one smoothed word counts; and
    ``score``, that by the model. They replace columns of those names.
    """
    new = [*(T.StructField(name, T.LongType()) for name in ("n_tokens", "n_known", "train_tokens")), *(T.StructField(name, T.DoubleType()) for name in ("base_score", "score"))]
    schema = T.StructType([*(f for f in docs.schema if f.name not in {x.name for x in new}), *new])
    table, groups = make_blocks(docs)
    answers = materialize(_ask(table, groups).groupBy("group").applyInArrow(_answer, _ANSWERS), "word-counts")
    sums = np.zeros((CLASSES, 2), np.int64)
    for kind, *own in answers.select(F.posexplode("sums").alias("class", "s")).groupBy("class").agg(F.sum("s.tokens"), F.sum("s.words")).collect():
        sums[kind] = own

    frequent = answers.select(F.explode("frequent").alias("w")).select("w.*").orderBy(F.desc("n"), "hash").limit(CLASSES * SLOTS).toPandas().astype(np.int64)
    vocabulary = choose_vocabulary(frequent)
    placed = frequent[np.isin(frequent["hash"].to_numpy().view(np.uint64), vocabulary.hashes)]
    others = sums - np.stack([np.bincount(placed["class"], placed["n"], CLASSES), np.bincount(placed["class"], minlength=CLASSES)], axis=1).astype(np.int64)
    model = Model(vocabulary, *train(materialize(_context_counts(table, vocabulary), "context-counts")), others[:, 0], others[:, 1])
    n_tokens, n_words = (int(x) for x in sums.sum(axis=0))

    sent = docs.sparkSession.sparkContext.broadcast((model, model.tables()))
    told = answers.select("group", "block", "counts", F.lit(False).alias("pairs")).unionByName(_count_pairs(table, groups).withColumn("pairs", F.lit(True)))
    run = lambda block, found: _score(block, found, *sent.value, n_tokens, n_words, groups)
    return table.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(run, schema)
