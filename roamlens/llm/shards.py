"""Blocks of documents that are kept whole, and groups that answer the questions of many blocks.

Counts over a whole corpus often matter to every document. Instead of a row per document and value, a
block asks once for each of its distinct values, and the group that a value belongs to answers for all
blocks. Blocks have a bounded amount of text (a longer document is a block of its own), and so have groups.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamlens.config import materialize
from roamlens.llm.text import blocks

#: Bytes of text in a block, and text that a group answers for.
BLOCK_BYTES, GROUP_BYTES = 4 << 20, 16 << 20


def _pack_rows(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))) as out:
        out.write_batch(rows)
    return sink.getvalue().to_pybytes()


def unpack_rows(packed: bytes) -> pa.RecordBatch:
    """The documents of a block, with all their columns."""
    return pa.ipc.open_stream(packed).read_next_batch()


def make_blocks(docs: DataFrame) -> tuple[DataFrame, int]:
    """A table with a row for each block (``block``, ``rows``), and the number of groups for its text."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for block in blocks(batches, limit=BLOCK_BYTES):
            yield pa.RecordBatch.from_pydict({"block": [number], "n_bytes": [len(block.data)], "rows": pa.array([_pack_rows(block.rows)], pa.binary())})
            number += 1

    table = materialize(docs.mapInArrow(run, "block long, n_bytes long, rows binary"), "text-blocks")
    return table.select("block", "rows"), 1 + (table.agg(F.sum("n_bytes")).first()[0] or 0) // GROUP_BYTES


def group_codes(hashes: np.ndarray, groups: int) -> np.ndarray:
    """The group that answers for a hash above, and 32 more bits of the hash below."""
    return ((hashes % np.uint64(groups)) << np.uint64(32)) | (hashes >> np.uint64(32))


def group_parts(codes: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each group in sorted codes, and where its codes are."""
    groups, starts = np.unique(codes >> np.uint64(32), return_index=True)
    for group, a, b in zip(groups.tolist(), starts.tolist(), [*starts[1:].tolist(), len(codes)], strict=True):
        yield group, slice(a, b)
