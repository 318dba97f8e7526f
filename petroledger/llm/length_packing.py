"""Best-fit packing planned on the histogram of lengths.

Documents are cut only where they exceed a sequence.  Which lengths share a
sequence is decided once, by best fit in falling order, on the number of pieces
of each length: a plan as small as the sequence is long, however many documents
there are.  Every piece then takes the planned slot that belongs to its rank
among the pieces of its length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from petroledger.llm.batches import text_chunks
from petroledger.llm.common import stored
from petroledger.llm.word_tokenizer import worker_word_encoder

SEQUENCE_TOKENS = 4096


class Slots(NamedTuple):
    """Places for the pieces of one length from ``rank`` on: ``each`` of them in
    every sequence from ``sequence`` on, starting at ``offset``."""

    length: int
    rank: int
    each: int
    sequence: int
    offset: int


def plan_slots(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[Slots]:
    """Best-fit decreasing over ``counts`` (pieces by length, 1 to ``capacity``).

    Sequences with equal room are handled together, so the work depends on the
    number of lengths, not on the number of pieces.
    """
    runs: dict[int, list[tuple[int, int]]] = {}  # room left: (first sequence, how many)
    rooms: list[int] = []
    slots: list[Slots] = []
    sequences = 0

    def leave(room: int, first: int, n: int) -> None:
        if room and n:
            if room not in runs:
                runs[room] = []
                insort(rooms, room)
            runs[room].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, n = runs[room].pop()
                if not runs[room]:
                    del runs[room], rooms[at]
            else:
                room, first, n = capacity, sequences, -(-left // (capacity // length))
                sequences += n
            each = room // length
            full = min(n, left // each)
            some = left - full * each if full < n else 0  # fewer than ``each``, into one more sequence
            slots.append(Slots(length, rank, each, first, capacity - room))
            leave(room - each * length, first, full)
            if some:
                leave(room - some * length, first + full, 1)
            leave(room, first + full + (some > 0), n - full - (some > 0))
            rank += full * each + some
            left -= full * each + some
    return slots


def encoded_pieces(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int) -> DataFrame:
    """Token ids of every document and its end id, cut into pieces of ``capacity``.

    ``block`` is the task that encoded the piece and ``nth`` the number of
    pieces of the same length before it in that block.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_word_encoder(tokenizer_json)
        block = TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        for ids, texts in text_chunks(batches):
            rows, source = [], []
            for row, text in enumerate(texts):
                raw = encoder.encode(text) + end
                tokens = len(raw) // 4
                for piece, start in enumerate(range(0, tokens, capacity)):
                    length = min(capacity, tokens - start)
                    rows.append((piece, start, length, raw[4 * start : 4 * (start + length)], seen[length]))
                    source.append(row)
                    seen[length] += 1
            types = [pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(source)), *columns, pa.array([block] * len(rows), pa.int32())],
                ["doc_id", "piece", "start", "length", "ids", "nth", "block"],
            )

    schema = f"doc_id {id_type}, piece int, start long, length long, ids binary, nth long, block int"
    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def best_fit_pack(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack whole documents, each followed by ``end_id``, into few sequences.

    Returns one row per piece: ``doc_id, piece`` (from 0), ``start`` (tokens of
    the document before it), ``length, ids`` (unsigned 32-bit little-endian),
    ``sequence_id, offset`` (its place there).  Only documents longer than
    ``capacity`` are cut.  Null and empty texts consist of the end id only;
    repeated rows and ids are packed like any others; no documents give no rows.

    The encoded pieces are stored once, so ranks stay the same if a task runs
    again.  Pieces of one length are never gathered: their ranks come from
    counts per block.
    """
    pieces = stored(encoded_pieces(docs, tokenizer_json, end_id, capacity), "pieces")
    counts = stored(pieces.groupBy("length", "block").agg(F.count(F.lit(1)).alias("n")), "piece-counts")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = np.array(plan_slots(histogram, capacity), dtype=np.int64).reshape(-1, len(Slots._fields))
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]

    earlier = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["length", "block"]).select(
        "doc_id", "piece", "start", "length", "ids", (F.col("before") + F.col("nth")).alias("rank")
    )

    def take_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Length and rank as one ascending number; ranks stay far below 2 ** 48.
        keys = (plan[:, 0] << 48) + plan[:, 1]
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            slot = plan[np.searchsorted(keys, (length << 48) + rank, side="right") - 1]
            nth, each = rank - slot[:, 1], slot[:, 2]
            columns = [*batch.columns[:5], pa.array(slot[:, 3] + nth // each), pa.array(slot[:, 4] + nth % each * length)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:5], "sequence_id", "offset"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids binary, sequence_id long, offset long"
    return ranked.mapInArrow(take_slots, schema)
