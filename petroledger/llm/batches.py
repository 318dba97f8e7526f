"""Helpers for operators that process texts inside Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_CHARS = 1_500_000
_KEPT: dict[Hashable, Any] = {}


def kept_in_worker(key: Hashable, build: Callable[[], Any]) -> Any:
    """The result of ``build()``, which this Python worker keeps for its next tasks.

    Spark hands workers on from stage to stage, so a worker keeps one such result at a time.
    """
    if key not in _KEPT:
        _KEPT.clear()
        _KEPT[key] = build()
    return _KEPT[key]


def forget_kept() -> None:
    """Free what an earlier stage has left in this Python worker."""
    _KEPT.clear()


def text_chunks(batches: Iterator[pa.RecordBatch], max_chars: int = CHUNK_CHARS) -> Iterator[tuple[pa.Array, list[str]]]:
    """(ids, texts) in slices of about ``max_chars`` characters; null texts become empty.

    The first column holds the ids, the second the texts.  A longer text is a
    slice of its own.
    """
    for batch in batches:
        ids, column = batch.column(0), batch.column(1)
        start, size, texts = 0, 0, []
        for row in range(batch.num_rows):
            text = column[row].as_py() or ""
            if texts and size + len(text) > max_chars:
                yield ids.slice(start, row - start), texts
                start, size, texts = row, 0, []
            texts.append(text)
            size += len(text)
        if texts:
            yield ids.slice(start), texts


def labelled_sample(rows: DataFrame, label_col: str, id_col: str, per_label: int) -> list:
    """At most ``per_label`` rows of each label, chosen by a hash of the id.

    One count per label sets how thin a hash slice to read, so no label, however
    frequent, is gathered or sorted as a whole.
    """
    key = F.pmod(F.xxhash64(F.lit("sample"), F.col(id_col)), F.lit(1 << 30))
    counts = rows.groupBy(label_col).count().collect()
    slices = [
        (F.col(label_col) == r[label_col]) & (key < min(1 << 30, int((1 << 30) * 2.0 * (per_label + 20) / r["count"])))
        for r in counts
        if r[label_col] is not None
    ]
    if not slices:
        return []
    wanted = slices[0]
    for s in slices[1:]:
        wanted = wanted | s
    taken: dict = {}
    for row in sorted(rows.where(wanted).withColumn("_key", key).collect(), key=lambda r: (r["_key"], str(r[id_col]))):
        taken.setdefault(row[label_col], []).append(row)
    return [row for group in taken.values() for row in group[:per_label]]
