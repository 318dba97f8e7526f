"""Packing of token sequences by Karmarkar-Karp multiway differencing.

Documents are cut into pieces; the pieces of a group of documents are spread
over as few windows as hold them.  Every piece starts as a partition of its
own, with all its weight in one window.  The two partitions with the largest
spread are merged again and again, the fullest windows of one onto the emptiest
of the other, until one partition with nearly equal windows is left.  If a
window exceeds the capacity, the group is packed anew into one more window.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from petroledger.llm.batches import text_chunks
from petroledger.llm.tokenizer import worker_encoder

WINDOW_TOKENS = 2048
PIECE_TOKENS = 512
WINDOWS_PER_GROUP = 64


def equal_windows(sizes: list[int], windows: int) -> list[list[int]]:
    """Spread the items over ``windows`` lists of item numbers with nearly equal sums."""
    heap = []
    for i, size in enumerate(sizes):
        sums = np.zeros(windows, dtype=np.int64)
        sums[0] = size
        heap.append((-size, i, sums, [[i], *([] for _ in range(windows - 1))]))
    heapq.heapify(heap)
    order = len(sizes)
    while len(heap) > 1:
        _, _, a, in_a = heapq.heappop(heap)
        _, _, b, in_b = heapq.heappop(heap)
        sums = a + b[::-1]
        by_size = np.argsort(-sums, kind="stable")
        joined = [x + y for x, y in zip(in_a, reversed(in_b))]
        sums = sums[by_size]
        heapq.heappush(heap, (int(sums[-1] - sums[0]), order, sums, [joined[k] for k in by_size]))
        order += 1
    return heap[0][3] if heap else []


def pack_sizes(sizes: list[int], capacity: int = WINDOW_TOKENS) -> list[list[int]]:
    """Item numbers by window, no window above ``capacity``; no item may exceed it."""
    windows = -(-sum(sizes) // capacity)
    while True:
        packed = equal_windows(sizes, windows)
        if all(sum(sizes[i] for i in window) <= capacity for window in packed):
            return [w for w in packed if w]
        windows += 1


def cut(n_tokens: int, capacity: int, piece: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: full windows first, then shorter ones."""
    full = n_tokens // capacity * capacity
    pieces = [(at, capacity) for at in range(0, full, capacity)]
    return pieces + [(at, min(piece, n_tokens - at)) for at in range(full, n_tokens, piece)]


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    end_id: int,
    capacity: int = WINDOW_TOKENS,
    piece: int = PIECE_TOKENS,
    windows_per_group: int = WINDOWS_PER_GROUP,
) -> DataFrame:
    """Pack whole documents, each followed by ``end_id``, into sequences.

    Returns one row per piece: ``doc_id, start`` (tokens of the document before
    it), ``length, ids`` (unsigned 32-bit little-endian), ``doc_tokens,
    sequence_id, offset`` (its place in the sequence).  Null and empty texts
    consist of the end id only.  Sequences hold at most ``capacity`` tokens;
    each is packed within one task from a bounded buffer, so nothing is
    shuffled and a repeated task yields complete sequences again.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    end = np.array([end_id], dtype="<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_json)
        next_sequence = TaskContext.get().partitionId() << 33
        full: list[tuple] = []
        loose: list[tuple] = []
        loose_tokens = full_tokens = 0
        id_arrow = None

        def emit() -> pa.RecordBatch:
            nonlocal next_sequence, loose_tokens, full_tokens
            rows = []
            for piece_row in full:
                rows.append((*piece_row, next_sequence, 0))
                next_sequence += 1
            for window in pack_sizes([p[2] for p in loose], capacity):
                offset = 0
                for i in sorted(window):
                    rows.append((*loose[i], next_sequence, offset))
                    offset += loose[i][2]
                next_sequence += 1
            full.clear()
            loose.clear()
            loose_tokens = full_tokens = 0
            types = [id_arrow, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for ids, texts in text_chunks(batches):
            id_arrow = ids.type
            for doc_id, text in zip(ids.to_pylist(), texts):
                raw = encoder.encode(text) + end
                n_tokens = len(raw) // 4
                for start, length in cut(n_tokens, capacity, piece):
                    row = (doc_id, start, length, raw[4 * start : 4 * (start + length)], n_tokens)
                    if length == capacity:
                        full.append(row)
                        full_tokens += length
                    else:
                        loose.append(row)
                        loose_tokens += length
                if loose_tokens >= windows_per_group * capacity or full_tokens >= 8 * windows_per_group * capacity:
                    yield emit()
        if full or loose:
            yield emit()

    schema = f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return docs.select("doc_id", "text").mapInArrow(pack, schema)
