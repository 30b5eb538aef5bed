"""Removal of passages that earlier documents hold, by prefix-free parsing.

1. **Parse.** A rolling hash over each text sets triggers: in every run of ``size`` bytes, the position with
   the smallest hash. A phrase holds all runs that share a trigger, so neighbouring phrases overlap by
   ``size - 1`` bytes, no run is lost between phrases, and equal runs have equal triggers in any text.
2. **Filter.** Blocks of documents ask for each of their distinct triggers whether another block has it.
   Most of a corpus ends here, at four bytes a phrase.
3. **Dictionary.** Of the phrases with a shared trigger, each block sends its distinct ones with the smallest
   document. Where a trigger has several phrases, their suffixes are sorted by their first ``size`` bytes.
   Equal neighbours in that suffix array are one passage, and the smallest document holds its first copy.
4. **Rewrite.** Each block learns which runs are found earlier elsewhere and removes the bytes they cover.

A block asks about a phrase once, however many of its documents hold it, so that a passage found in a large
part of the corpus costs as many rows as there are blocks, not documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from roamlens.config import materialize
from roamlens.llm.shards import group_codes, group_parts, make_blocks, unpack_rows
from roamlens.llm.text import BLOCK_BYTES, RollingHash, mix, text_buffers

#: Bytes under the rolling hash of a trigger.
TRIGGER_BYTES = 16

_LOW = np.uint64(0xFFFFFFFF)
_LAST = np.iinfo(np.int64).max
_ZSTD = pa.Codec("zstd", 3)


@dataclass
class Phrases:
    """The phrases of a block: hash of the trigger, hash of the phrase, its byte range and row of its document."""

    trigger: np.ndarray
    hash: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    doc: np.ndarray


def _parse_few(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    hashes = RollingHash(data)
    value = hashes.every(TRIGGER_BYTES)
    # The smallest hash of each window and, of equal ones, the first: hash above, position below.
    least, span, window = (value & ~_LOW) | np.arange(len(value), dtype=np.uint64), 1, size - TRIGGER_BYTES + 1
    while 2 * span <= window:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    if span < window:
        least = np.minimum(least[: span - window], least[window - span :])
    # A phrase ends where the trigger changes, and where runs would leave their text.
    holds = np.flatnonzero(np.diff(offsets) >= size)
    edge = np.zeros(len(least) + 1, bool)
    edge[1:-1] = least[1:] != least[:-1]
    edge[offsets[holds]] = edge[offsets[holds + 1] - size + 1] = True
    cuts = np.flatnonzero(edge)
    starts, ends = cuts[:-1], cuts[1:] + size - 1
    doc = np.searchsorted(offsets, starts, "right") - 1
    inside = ends <= offsets[doc + 1]
    starts, ends = starts[inside], ends[inside]
    return value[(least[starts] & _LOW).astype(np.int64)], hashes(starts, ends), starts, ends, doc[inside]


def parse(data: np.ndarray, offsets: np.ndarray, size: int) -> Phrases:
    """Cut texts into phrases; every run of ``size`` bytes inside a text lies in exactly one phrase with its trigger."""
    found, at = [], 0
    while at < len(offsets) - 1:  # few texts at a time, so that the arrays stay small
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + BLOCK_BYTES, "right")) - 1)
        a, b = offsets[at], offsets[to]
        if b - a >= size:
            trigger, value, starts, ends, doc = _parse_few(data[a:b], offsets[at : to + 1] - a, size)
            found.append((trigger, value, starts + a, ends + a, doc + at))
        at = to
    none = np.zeros(0, np.int64)
    return Phrases(*(map(np.concatenate, zip(*found, strict=True)) if found else (none.view(np.uint64), none.view(np.uint64), none, none, none)))


def _unpack(block: pa.Table, size: int) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray, Phrases, np.ndarray]:
    """Rows, bytes, offsets and phrases of a block, and the document id of each phrase; missing ids come last."""
    rows = unpack_rows(block["rows"][0].as_py())
    data, offsets = text_buffers(rows.column("text"))
    found = parse(data, offsets, size)
    ids = rows.column("doc_id").cast(pa.int64()).fill_null(_LAST).to_numpy(zero_copy_only=False)
    return rows, data, offsets, found, ids[found.doc]


def _ask(table: DataFrame, size: int, groups: int) -> DataFrame:
    """For each block and group, the block's distinct triggers."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                codes = np.unique(group_codes(_unpack(pa.Table.from_batches([batch.slice(row, 1)]), size)[3].trigger, groups))
                parts = list(group_parts(codes))
                keys = pa.array([codes[part].astype(np.uint32).tobytes() for _, part in parts], pa.binary())
                block = pa.array([batch["block"][row].as_py()] * len(parts), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array([g for g, _ in parts], pa.int64()), block, keys], ["group", "block", "keys"])

    return table.select("block", "rows").mapInArrow(run, "group long, block long, keys binary")


def _shared(asked: pa.Table) -> pa.Table:
    """A bit for each trigger that was asked for: whether several blocks have it."""
    keys = [np.frombuffer(x, np.uint32) for x in asked["keys"].to_pylist()]
    _, which, count = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
    bits = np.split(count[which] > 1, np.cumsum([len(x) for x in keys])[:-1])
    return pa.table({"group": asked["group"], "block": asked["block"], "bits": pa.array([np.packbits(x).tobytes() for x in bits], pa.binary())})


_SENT = "group long, block long, keys binary, docs binary, sizes binary, phrases binary"


def _send(block: pa.Table, answers: pa.Table, size: int, groups: int) -> pa.Table:
    """The block's distinct phrases whose trigger other blocks or several of its own documents have."""
    _, data, _, found, ids = _unpack(block, size)
    codes, which = np.unique(group_codes(found.trigger, groups), return_inverse=True)
    shared = np.zeros(len(codes), bool)
    bits = dict(zip(answers["group"].to_pylist(), answers["bits"].to_pylist(), strict=True))
    for group, part in group_parts(codes):
        shared[part] = np.unpackbits(np.frombuffer(bits[group], np.uint8), count=part.stop - part.start)
    smallest, largest = np.full(len(codes), _LAST), np.full(len(codes), np.iinfo(np.int64).min)
    np.minimum.at(smallest, which, ids)
    np.maximum.at(largest, which, ids)
    some = np.flatnonzero((shared | (smallest < largest))[which])
    hashes = found.hash[some]
    order = np.lexsort((ids[some], hashes, codes[which[some]]))
    some, hashes = some[order], hashes[order]
    new = np.ones(len(some), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    some = some[new]
    keys, starts, sizes = codes[which[some]], found.starts[some], found.ends[some] - found.starts[some]
    out = {name: [] for name in ("group", "keys", "docs", "sizes", "phrases")}
    for group, part in group_parts(keys):
        n = sizes[part]
        text = data[np.repeat(starts[part] - (np.cumsum(n) - n), n) + np.arange(n.sum())]
        row = (group, keys[part].astype(np.uint32), ids[some[part]], n.astype(np.uint16), None)
        for name, value in zip(out, row, strict=True):
            out[name].append(group if name == "group" else _ZSTD.compress(text.tobytes(), asbytes=True) if value is None else value.tobytes())
    return pa.table({"group": pa.array(out.pop("group"), pa.int64()), "block": pa.array([block["block"][0].as_py()] * len(out["keys"]), pa.int64())} | {name: pa.array(x, pa.binary()) for name, x in out.items()})


def first_holders(text: np.ndarray, starts: np.ndarray, docs: np.ndarray, size: int) -> np.ndarray:
    """The smallest document with the same ``size`` bytes as each suffix.

    The suffixes are sorted by their first two bytes and then by a hash of all ``size``, which puts equal
    ones next to each other.
    """
    words = np.zeros(max(len(text) - 7, 0), np.uint64)
    for k in range(8):
        words = (words << np.uint64(8)) | text[k : k + len(words)]
    head = whole = words[starts]
    for k in (*range(8, size - 8, 8), size - 8):
        whole = mix(whole + words[starts + k])
    order = np.argsort((head & ~(_LOW << np.uint64(16) | _LOW)) | (whole >> np.uint64(16)))
    head, whole = head[order], whole[order]
    new = np.ones(len(order), bool)
    new[1:] = (head[1:] != head[:-1]) | (whole[1:] != whole[:-1])
    out = np.empty(len(order), np.int64)
    out[order] = np.minimum.reduceat(docs[order], np.flatnonzero(new))[np.cumsum(new) - 1] if len(order) else 0
    return out


def _hash_phrases(text: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of phrases that follow each other, as ``parse`` makes them."""
    out = [np.zeros(0, np.uint64)]
    for part in np.split(ends, np.searchsorted(ends, np.arange(BLOCK_BYTES, len(text), BLOCK_BYTES))):
        if len(part):
            before = ends[np.searchsorted(ends, part[0]) - 1] if part[0] > ends[0] else 0
            edges = np.concatenate([[before], part]) - before
            out.append(RollingHash(text[before : part[-1]])(edges[:-1], edges[1:]))
    return np.concatenate(out)


def _earlier(sent: pa.Table, size: int) -> pa.Table:
    """For each block, the runs in its phrases that a smaller document outside its own copy of the phrase holds."""
    read = lambda name, kind: [np.frombuffer(x, kind) for x in sent[name].to_pylist()]
    rows = read("keys", np.uint32)
    sender = np.repeat(np.arange(len(rows)), [len(x) for x in rows])
    keys, docs, sizes = np.concatenate(rows), np.concatenate(read("docs", np.int64)), np.concatenate(read("sizes", np.uint16))
    lengths = [int(x.sum(dtype=np.int64)) for x in read("sizes", np.uint16)]
    text = np.concatenate([np.frombuffer(pa.decompress(x, n, "zstd"), np.uint8) for x, n in zip(sent["phrases"].to_pylist(), lengths, strict=True)])
    starts = np.cumsum(sizes, dtype=np.int64) - sizes
    hashes = _hash_phrases(text, starts + sizes)

    # The dictionary: distinct phrases by trigger, each with its smallest document.
    order = np.lexsort((docs, hashes, keys))
    new = np.ones(len(order), bool)
    new[1:] = (hashes[order[1:]] != hashes[order[:-1]]) | (keys[order[1:]] != keys[order[:-1]])
    entry = np.empty(len(order), np.int64)
    entry[order] = np.cumsum(new) - 1
    phrase = order[new]
    runs = sizes[phrase].astype(np.int64) - size + 1
    base = np.cumsum(runs) - runs
    holder = np.repeat(docs[phrase], runs)
    _, which, count = np.unique(keys[phrase], return_inverse=True, return_counts=True)
    several = np.repeat(count[which] > 1, runs)
    suffixes = np.arange(len(holder)) + np.repeat(starts[phrase] - base, runs)
    holder[several] = first_holders(text, suffixes[several], holder[several], size)

    # Answer with the stretches of runs whose first holder comes before the sender's own document.
    asked = np.flatnonzero(np.minimum.reduceat(holder, base)[entry] < docs) if len(base) else np.zeros(0, np.int64)
    n = runs[entry[asked]]
    at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    owner = np.repeat(asked, n)
    hit = holder[np.repeat(base[entry[asked]], n) + at] < docs[owner]
    before = np.concatenate([[False], hit[:-1]]) & (at > 0)
    after = np.concatenate([hit[1:], [False]]) & np.concatenate([at[1:] > 0, [False]])
    first, last = np.flatnonzero(hit & ~before), np.flatnonzero(hit & ~after)
    out = np.stack([hashes[owner[first]], at[first].astype(np.uint64), (at[last] + 1).astype(np.uint64)], axis=1)
    whose = sender[owner[first]]
    order = np.argsort(whose, kind="stable")
    cuts = np.searchsorted(whose[order], np.arange(len(rows) + 1))
    return pa.table({"block": sent["block"], "stretches": pa.array([out[order[a:b]].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())})


def _rewrite(block: pa.Table, answers: pa.Table, size: int) -> pa.Table:
    """The block's rows with the remaining bytes of each text and what was removed."""
    rows, data, offsets, found, ids = _unpack(block, size)
    change = np.zeros(len(data) + 1, np.int64)

    def cover(starts: np.ndarray, ends: np.ndarray) -> None:
        np.add.at(change, starts, 1)
        np.add.at(change, ends, -1)

    # Copies of a phrase in the block's own later documents go whole.
    _, which = np.unique(found.hash, return_inverse=True)
    own = np.full(which.max(initial=-1) + 1, _LAST)
    np.minimum.at(own, which, ids)
    later = own[which] < ids
    cover(found.starts[later], found.ends[later])

    told = np.frombuffer(b"".join(answers["stretches"].to_pylist()), np.uint64).reshape(-1, 3)
    told = told[np.argsort(told[:, 0], kind="stable")]
    low = np.searchsorted(told[:, 0], found.hash)
    n = np.searchsorted(told[:, 0], found.hash, "right") - low
    phrase = np.repeat(np.arange(len(n)), n)
    answer = told[np.repeat(low - (np.cumsum(n) - n), n) + np.arange(n.sum())].astype(np.int64)
    cover(found.starts[phrase] + answer[:, 1], found.starts[phrase] + answer[:, 2] + size - 1)

    gone = np.cumsum(change[:-1]) > 0
    opens = gone.copy()
    opens[1:] &= ~gone[:-1]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    opens[edges] = gone[edges]
    total = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])
    n_removed = total(gone)
    ends = np.concatenate([[0], np.cumsum(np.diff(offsets) - n_removed)])
    kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data[~gone])]).cast(pa.binary())
    new = {"kept": kept, "n_bytes": pa.array(np.diff(offsets)), "n_removed": pa.array(n_removed), "n_spans": pa.array(total(opens))}
    return pa.table({name: rows.column(name) for name in rows.schema.names if name not in new} | new)


def remove_repeated_passages(docs: DataFrame, size: int = 50) -> DataFrame:
    """Remove from every text the bytes of passages that a document with a smaller ``doc_id`` holds too.

    ``docs`` needs ``doc_id`` (bigint) and ``text``. Each byte covered by a string of ``size`` bytes (32 to
    32,000) that also starts in a text with a smaller id is removed; strings are compared in the texts as given, as
    UTF-8 bytes, and never cross texts. Rows with the same id do not remove each other's text, and rows
    without an id come after all others. A missing text counts as empty.

    Returns ``docs`` with ``kept`` (binary, since a cut can split a character), ``n_bytes`` (before),
    ``n_removed`` and ``n_spans`` (maximal removed stretches), which replace columns of those names.
    """
    if not 2 * TRIGGER_BYTES <= size <= 32_000:
        raise ValueError("size must lie between 32 and 32,000")
    new = [T.StructField("kept", T.BinaryType()), *(T.StructField(name, T.LongType()) for name in ("n_bytes", "n_removed", "n_spans"))]
    schema = T.StructType([*(f for f in docs.schema if f.name not in {x.name for x in new}), *new])
    table, groups = make_blocks(docs)
    groups *= 3  # phrases need more memory than their text
    asked = _ask(table, size, groups).groupBy("group").applyInArrow(_shared, "group long, block long, bits binary")
    sent = table.groupBy("block").cogroup(asked.groupBy("block")).applyInArrow(lambda block, answers: _send(block, answers, size, groups), _SENT)
    found = sent.groupBy("group").applyInArrow(lambda rows: _earlier(rows, size), "block long, stretches binary")
    found = materialize(found, "passage-stretches")
    return table.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(lambda block, answers: _rewrite(block, answers, size), schema)
