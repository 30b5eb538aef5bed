"""Token sequences of a fixed length by vector best-fit packing.

Every document is tokenised, ended with a separator and, if it is longer than a sequence, cut. Each
task packs its own pieces, so that neither texts nor tokens are shuffled; a task leaves at most one
badly filled sequence per ``PACK_TOKENS`` tokens.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

#: Tokens that a task holds and packs at a time.
PACK_TOKENS = 5_000_000
#: Words whose tokens are remembered at a time.
CACHE_WORDS = 300_000


class WordTokens(dict):
    """Token ids (little-endian, 32 bits) of words, by their UTF-8 bytes, made when first asked for.

    Suits tokenizers that never join characters across white space. Words of plain Latin letters and
    an optional end mark skip the tokenizer's general text handling; the first use checks that both
    ways agree, and if they don't, every word takes the general way.
    """

    plain = re.compile("([a-zß-öø-ÿ]+)([.,]?)")

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.parts = tokenizer, {}
        self.shown = {c: self._shown(c) for c in "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"}
        probes = ["train", "Étude", "größe,", "Niño.", "the", "a,"]
        self.fast = all(self.shown.values())
        self.fast = self.fast and all(self._plain(p) == self._general(p) for p in probes)

    def _shown(self, letter: str) -> str:
        """How the tokenizer's vocabulary writes a letter."""
        found = self.tokenizer.pre_tokenizer.pre_tokenize_str(letter) if self.tokenizer.pre_tokenizer else []
        return found[0][0] if len(found) == 1 else ""

    def _general(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def _part(self, part: str) -> bytes:
        known = self.parts.get(part)
        if known is None:
            if len(self.parts) >= CACHE_WORDS:
                self.parts.clear()
            shown = part if part.isascii() else "".join(map(self.shown.__getitem__, part))
            known = self.parts[part] = np.array([t.id for t in self.tokenizer.model.tokenize(shown)], "<u4").tobytes()
        return known

    def _plain(self, word: str) -> bytes | None:
        found = self.plain.fullmatch(word.lower())
        if not found:
            return None
        return self._part(found[1]) + (self._part(found[2]) if found[2] else b"")

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        ids = self._plain(text) if self.fast else None
        if ids is None:
            ids = self._general(text)
        if len(self) >= CACHE_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def text(self, text: str | None) -> np.ndarray:
        """Token ids of a whole text."""
        return np.frombuffer(b"".join(map(self.__getitem__, (text or "").encode().split())), "<u4")


def best_fit(lengths: np.ndarray, size: int, max_docs: int, max_attention: float, weights: tuple[float, float, float]) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset of each piece.

    Pieces go from long to short. Of the bins that can take a piece under every capacity (tokens,
    documents, attention cost, the sum of squared lengths), it goes to the one whose weighted
    residual capacities then have the smallest norm, and to a new bin if there is none.
    """
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    full = int((lengths == size).sum())
    bins[order[:full]] = np.arange(full)
    # Residual capacities of the open bins as shares, one row a capacity.
    room, ids, used = np.empty((3, 1024)), np.empty(1024, np.int64), np.empty(1024, np.int64)
    n_open, made = 0, full
    weight = np.array(weights)[:, None]
    shortest = lengths.min(initial=size)
    for i in order[full:]:
        length = lengths[i]
        need = np.array([length / size, 1 / max_docs, length * length / max_attention])
        at = -1
        if n_open:
            rest = room[:, :n_open] - need[:, None]
            fits = (rest > -1e-9).all(axis=0)
            norm = np.where(fits, ((weight * rest) ** 2).sum(axis=0), np.inf)
            at = int(norm.argmin())
            at = at if fits[at] else -1
        if at < 0:
            if n_open == room.shape[1]:
                room, ids, used = np.concatenate([room, np.empty_like(room)], axis=1), np.resize(ids, 2 * n_open), np.resize(used, 2 * n_open)
            at, n_open = n_open, n_open + 1
            room[:, at], ids[at], used[at] = 1, made, 0
            made += 1
        bins[i], offsets[i] = ids[at], used[at]
        room[:, at] -= need
        used[at] += length
        if size - used[at] < shortest or room[1, at] < 0.5 / max_docs:  # nothing more fits: close it
            n_open -= 1
            room[:, at], ids[at], used[at] = room[:, n_open], ids[n_open], used[n_open]
    return bins, offsets


def pack(
    docs: DataFrame,
    tokenizer_json: str,
    size: int = 2048,
    separator: int = 0,
    max_docs: int | None = None,
    max_attention: float | None = None,
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01),
) -> DataFrame:
    """Pack the tokens of ``docs`` (``doc_id``, ``text``) into as few sequences of ``size`` tokens as it can.

    ``tokenizer_json`` is the content of a tokenizer file whose tokens never cross white space. Every
    document ends with ``separator``; a missing or empty text is the separator alone. By default only
    tokens limit a sequence; ``max_docs`` and ``max_attention`` (sum of squared lengths) limit it further.
    A single piece always fits, so ``max_attention`` must be at least ``size`` squared.

    Returns a row per piece: ``doc_id``; ``piece``, from 0; ``start``, the document's tokens before it;
    ``length``; ``ids``, its tokens as little-endian unsigned 32-bit integers; ``sequence_id``; and
    ``offset``, its place there.
    """
    max_docs, max_attention = max_docs or size, max_attention or float(size * size)
    if max_attention < size * size:
        raise ValueError("max_attention must be at least size squared")
    sent = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = WordTokens(Tokenizer.from_str(sent.value))
        sequence = TaskContext.get().partitionId() << 33
        ids, rows, held = [], [], 0

        def packed():
            nonlocal ids, rows, held, sequence
            doc, piece, start, length = (np.array(x) for x in zip(*rows, strict=True))
            bins, offsets = best_fit(length, size, max_docs, max_attention, weights)
            order = np.lexsort((offsets, bins))
            for part in np.array_split(order, -(-len(order) // 10_000)):
                columns = {"doc_id": pa.array([doc[i] for i in part], pa.int64()), "piece": pa.array(piece[part], pa.int32())}
                columns |= {"start": pa.array(start[part], pa.int64()), "length": pa.array(length[part], pa.int64())}
                columns["ids"] = pa.array([ids[i] for i in part], pa.binary())
                columns |= {"sequence_id": pa.array(sequence + bins[part]), "offset": pa.array(offsets[part])}
                yield pa.RecordBatch.from_pydict(columns)
            sequence += int(bins.max()) + 1
            ids, rows, held = [], [], 0

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                whole = np.append(tokens.text(text.as_py()), np.array([separator], "<u4"))
                for piece, start in enumerate(range(0, len(whole), size)):
                    part = whole[start : start + size]
                    ids.append(part.tobytes())
                    rows.append((doc_id, piece, start, len(part)))
                held += len(whole)
                if held >= PACK_TOKENS:
                    yield from packed()
        if rows:
            yield from packed()

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long")
