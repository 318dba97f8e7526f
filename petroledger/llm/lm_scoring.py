"""Log-probability of whole texts under a unigram model and a context-mixing byte model."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petroledger.llm.batches import text_chunks
from petroledger.llm.common import stored
from petroledger.llm.context_mixing import (
    ORDERS,
    PREFIXES,
    ContextMixer,
    ShortContexts,
    counts_by_order,
    grams_of,
    last_bytes,
)

BLOCK_BYTES = 16 << 20
GRAMS_PER_TASK = 250_000
# A block has about a million distinct grams to look up.
TASKS_PER_BLOCK = 4
ROWS_PER_BATCH = 20_000
# Grams that a task learns from at a time, however many it is given.
GRAMS_LEARNED_AT_ONCE = 300_000
# Distinct grams a task holds before it passes them on; a gram passed on twice is only looked up twice.
GRAMS_HELD = 16_000_000
CONTEXTS = pa.schema([("gram", pa.int64()), ("n", pa.int64()), ("seen", pa.binary())])
# The end of a text, counted as a token of its own; no word contains a space.
END = b" "


def tokens_of(text: str) -> list[bytes]:
    """Words between ASCII white space, A to Z lower-cased, as UTF-8."""
    return text.encode("utf-8", "replace").lower().split()


def token_counts(docs: DataFrame) -> DataFrame:
    """``token`` (binary) and ``n``: how often it occurs in all texts; every text has one end token."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for _, texts in text_chunks(batches):
            for text in texts:
                counts.update(tokens_of(text))
            counts[END] += len(texts)
            if len(counts) > 500_000:
                yield _counted(counts)
                counts = Counter()
        if counts:
            yield _counted(counts)

    partial = docs.select("doc_id", "text").mapInArrow(count, "token binary, n long")
    return partial.groupBy("token").agg(F.sum("n").alias("n"))


def _counted(counts: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["token", "n"]
    )


def gram_counts(docs: DataFrame) -> DataFrame:
    """``gram, n``: how often each six-byte string occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_chunks(batches):
            found = pa.array(grams_of([t.encode("utf-8", "replace") for t in texts]).astype(np.int64)).value_counts()
            yield pa.RecordBatch.from_arrays([found.field(0), found.field(1)], ["gram", "n"])

    partial = docs.select("doc_id", "text").mapInArrow(count, "gram long, n long")
    return partial.groupBy("gram").agg(F.sum("n").alias("n"))


def _packed(seen: np.ndarray) -> pa.Array:
    """One binary value per row of counts, low bytes first, so that the many zero bytes lie together and compress."""
    rows = len(seen)
    if not rows:
        return pa.array([], pa.binary())
    planes = np.ascontiguousarray(seen.reshape(rows, -1), "<i8").view(np.uint8).reshape(rows, -1, 8).transpose(0, 2, 1)
    data = np.ascontiguousarray(planes)
    offsets = np.arange(rows + 1, dtype=np.int32) * (data.size // rows)
    return pa.Array.from_buffers(pa.binary(), rows, [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _packed_rows(column: pa.Array | pa.ChunkedArray, orders: int) -> np.ndarray:
    """The bytes of a column of packed counts without nulls, one row each; not copied if they lie together."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    width = 8 * orders * PREFIXES
    if not len(column):
        return np.zeros((0, width), np.uint8)
    _, offsets, data = column.buffers()
    start = np.frombuffer(offsets, np.int32)[column.offset]
    return np.frombuffer(data, np.uint8)[start : start + len(column) * width].reshape(-1, width)


def _counts_of(packed: np.ndarray, orders: int) -> np.ndarray:
    """Counts by row, order and prefix."""
    planes = packed.reshape(-1, 8, orders * PREFIXES)
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view("<i8").reshape(-1, orders, PREFIXES)


def _unpacked(column: pa.Array | pa.ChunkedArray, orders: int) -> np.ndarray:
    return _counts_of(_packed_rows(column, orders), orders)


def _portions(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The batches as tables of ``rows`` rows or little more."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= rows:
            yield _joined(held)
    if sum(map(len, held)):
        yield _joined(held)


def _joined(batches: list[pa.RecordBatch]) -> pa.Table:
    """One table of the batches, which are let go of."""
    table = pa.Table.from_batches(batches).combine_chunks()
    batches.clear()
    return table


def _meeting(gram: Column) -> Column:
    """The context bytes that grams share if one task is to count their contexts."""
    return F.shiftright(gram, 8).bitwiseAND(F.lit(last_bytes(ORDERS[1] - 1)))


def short_contexts(grams: DataFrame) -> ShortContexts:
    """Counts of all three-byte strings: a small table, whatever the size of the corpus."""
    string = F.col("gram").bitwiseAND(F.lit(last_bytes(ORDERS[0])))
    rows = grams.groupBy(string.alias("string")).agg(F.sum("n").alias("n")).toArrow()
    return ShortContexts(rows["string"].to_numpy(), rows["n"].to_numpy())


def _seen(grams: np.ndarray, counts: np.ndarray, short: ShortContexts) -> Iterator[tuple[slice, np.ndarray]]:
    """Counts by gram, order and prefix, a few grams at a time."""
    by_order = counts_by_order(grams, counts, short)
    for start in range(0, len(grams), ROWS_PER_BATCH):
        part = slice(start, start + ROWS_PER_BATCH)
        yield part, np.stack([found[row[part]] for found, row in by_order], axis=1)


def _dealt(grams: DataFrame) -> DataFrame:
    """Distinct ``gram, n``, those with the same last three context bytes in one task."""
    return grams.select("gram", "n").repartition(-(-grams.count() // GRAMS_PER_TASK) or 1, _meeting(F.col("gram")))


def _counter(short: ShortContexts) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds ``seen`` to the grams of a task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = list(batches)
        if not found:
            return
        table = pa.Table.from_batches(found).sort_by("gram")
        del found
        grams, counts = table["gram"].to_numpy().astype(np.uint64), table["n"].to_numpy()
        del table
        for part, seen in _seen(grams, counts, short):
            yield pa.RecordBatch.from_arrays(
                [pa.array(grams[part].astype(np.int64)), pa.array(counts[part]), _packed(seen)], schema=CONTEXTS
            )

    return count


def context_counts(grams: DataFrame) -> DataFrame:
    """``gram, n, seen``: exact counts of the gram's contexts of every order, for distinct ``gram, n``.

    Grams that share three context bytes meet in one task and hold all that
    follows their longer contexts; the shortest have a small table of their own.
    """
    return _dealt(grams).mapInArrow(_counter(short_contexts(grams)), "gram long, n long, seen binary")


def fit_mixer(contexts: DataFrame, counted: Callable = iter) -> ContextMixer:
    """Learn weights and refinement records from the ``context_counts`` of the training grams.

    ``counted`` may add the counts to the rows of a task, which then need not have them.
    Both are gathered in parallel; weights are learned per task, from one
    portion of its grams after the other, and averaged.
    """

    def gathered(start: ContextMixer, what: str) -> np.ndarray:
        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rng, own, learned, outcomes = np.random.default_rng(1), ContextMixer(), 0, 0
            for table in _portions(counted(batches), GRAMS_LEARNED_AT_ONCE):
                order = rng.permutation(table.num_rows)
                grams = table["gram"].to_numpy().astype(np.uint64)[order]
                counts = table["n"].to_numpy().astype(np.float64)[order]
                packed, seen = _packed_rows(table["seen"], len(ORDERS)), np.empty((len(order), len(ORDERS), PREFIXES), np.int64)
                for at in range(0, len(order), ROWS_PER_BATCH):
                    seen[at : at + ROWS_PER_BATCH] = _counts_of(packed[order[at : at + ROWS_PER_BATCH]], len(ORDERS))
                del table, packed
                learned += len(grams)
                if what == "weights":
                    own.learn_weights(grams, seen, counts)
                else:
                    outcomes += start.outcomes(grams, seen, counts).ravel()
            if learned:
                found = np.append(own.weights.ravel(), 1.0) * learned if what == "weights" else outcomes
                yield pa.RecordBatch.from_arrays([pa.array([found.tolist()])], ["found"])

        # One short vector per task.
        rows = contexts.where("n > 0").mapInArrow(learn, "found array<double>").collect()
        return np.array([r["found"] for r in rows])

    mixer = ContextMixer()
    learned = gathered(mixer, "weights")
    if len(learned):
        total = learned.sum(axis=0)
        mixer.weights = (total[:-1] / total[-1]).reshape(mixer.weights.shape)
        mixer.refined = gathered(mixer, "outcomes").sum(axis=0).reshape(mixer.refined.shape)
    return mixer


def gram_costs(trained: DataFrame, used: DataFrame, parts: int, tasks: int) -> DataFrame:
    """``block, grams, costs``: log10 probability of the last byte of each gram in ``used``.

    ``trained`` has the stored counts ``gram, n`` of the training texts; ``used``
    has ``part, block, grams``, the grams of a row being of one ``part``.
    The counts of a gram's contexts are made anew where they are needed: they
    would take many times the room of the grams.
    """
    short = short_contexts(trained)
    mixer = fit_mixer(_dealt(trained), _counter(short))

    def cost(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, known, counts = [], [], []
        for batch in batches:
            asked = batch.filter(batch["block"].is_valid())
            wanted += zip(asked["block"].to_pylist(), asked["grams"].to_pylist())
            learned = batch.filter(batch["n"].is_valid())
            known.append(learned["gram"].to_numpy())
            counts.append(learned["n"].to_numpy())
        if not wanted:
            return
        known, counts = np.concatenate(known), np.concatenate(counts)
        asked = np.frombuffer(b"".join(g for _, g in wanted), np.int64)
        grams = np.sort(pa.chunked_array([pa.array(known), pa.array(asked)]).unique().to_numpy())
        n = np.zeros(len(grams), np.int64)
        n[np.searchsorted(grams, known)] = counts
        numbers, costs = grams.astype(np.uint64), np.empty(len(grams))
        for part, seen in _seen(numbers, n, short):
            costs[part] = mixer.log10_costs(numbers[part], seen)
        for block, own in wanted:
            found = costs[np.searchsorted(grams, np.frombuffer(own, np.int64))]
            yield pa.RecordBatch.from_pylist([{"block": block, "grams": own, "costs": found.tobytes()}])

    learned = trained.select((_meeting(F.col("gram")) % parts).alias("part"), "gram", "n")
    rows = learned.unionByName(used, allowMissingColumns=True).repartition(tasks, "part")
    return rows.mapInArrow(cost, "block long, grams binary, costs binary")


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score every text of ``docs`` by models learned from all texts of ``training``.

    Returns per row ``doc_id, n_tokens, n_known`` (tokens that occur in the
    training texts), ``train_tokens, base_score`` (log10 probability under
    smoothed token frequencies), ``score`` (log10 probability of the bytes
    under the context-mixing model) and ``bits_per_byte``.  Null texts count
    as empty: one end token, byte score 0.  Without training texts every token
    is unknown and every bit costs the same.

    Documents are dealt into blocks of bounded size; each block looks up its own
    distinct tokens and grams, so neither of these tables is held as a whole.
    """
    counts = stored(token_counts(training), "token-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    base = total + 0.5 * (distinct + 1)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    dealt = docs.select(
        F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block"), "text", "doc_id"
    ).repartition(blocks, "block")

    def distinct_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, set[bytes]] = {}
        for batch in batches:
            for number, text in zip(batch["block"].to_pylist(), batch["text"]):
                found.setdefault(number, {END}).update(tokens_of(text.as_py() or ""))
        for number, tokens in found.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([number] * len(tokens), pa.int64()), pa.array(list(tokens), pa.binary())], ["block", "token"]
            )

    def distinct_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list[pa.Array]] = {}
        held = 0
        for numbers, texts in text_chunks(batches):
            numbers = numbers.to_numpy()
            for number in np.unique(numbers):
                own = grams_of([texts[i].encode("utf-8", "replace") for i in np.flatnonzero(numbers == number)])
                found.setdefault(number, []).append(pa.array(own.astype(np.int64)).unique())
                held += len(found[number][-1])
            if held > GRAMS_HELD:
                yield from dealt_grams(found)
                found, held = {}, 0
        yield from dealt_grams(found)

    def dealt_grams(found: dict[int, list[pa.Array]]) -> Iterator[pa.RecordBatch]:
        for number, arrays in found.items():
            # Sorted, they take less room on disk.
            grams = np.sort(pa.chunked_array(arrays).unique().to_numpy())
            part = (grams >> 8 & last_bytes(ORDERS[1] - 1)) % parts
            order = np.argsort(part, kind="stable")
            numbers, starts = np.unique(part[order], return_index=True)
            rows = [g.tobytes() for g in np.split(grams[order], starts)[1:]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(numbers), pa.array([number] * len(rows), pa.int64()), pa.array(rows, pa.binary())],
                ["part", "block", "grams"],
            )

    tokens = dealt.mapInArrow(distinct_tokens, "block long, token binary").join(counts, "token")
    trained = stored(gram_counts(training), "grams")
    tasks = -(-trained.count() // GRAMS_PER_TASK) + TASKS_PER_BLOCK * blocks
    # An odd number spreads the contexts evenly, whatever byte they end in.
    parts = 4 * tasks + 1
    used = dealt.mapInArrow(distinct_grams, "part long, block long, grams binary")
    costs = gram_costs(trained, used, parts, tasks)
    known = tokens.select("block", "token", "n").unionByName(costs, allowMissingColumns=True)

    def score(texts: pa.Table, known: pa.Table) -> pa.Table:
        priced = known.filter(known["grams"].is_valid())
        known_grams = np.frombuffer(b"".join(priced["grams"].to_pylist()), np.uint64)
        order = np.argsort(known_grams)
        known_grams = known_grams[order]
        gram_cost = np.frombuffer(b"".join(priced["costs"].to_pylist()), np.float64)[order]
        del priced, order
        known = known.filter(known["token"].is_valid())
        unseen = np.log10(0.5 / base)
        cost_of = dict(zip(known["token"].to_pylist(), np.log10((known["n"].to_numpy() + 0.5) / base).tolist()))
        end = cost_of.get(END, unseen)
        rows = []
        for _, part in text_chunks(iter(texts.select(["doc_id", "text"]).to_batches())):
            raw = [t.encode("utf-8", "replace") for t in part]
            coded = pa.array(grams_of(raw)).dictionary_encode()
            own_grams = coded.dictionary.to_numpy()
            order = np.argsort(own_grams)
            distinct_cost = np.empty(len(order))
            # Neighbours are looked up one after the other, which is several times faster.
            distinct_cost[order] = gram_cost[np.searchsorted(known_grams, own_grams[order])]
            cost = distinct_cost[coded.indices.to_numpy()]
            ends = np.cumsum([0, *map(len, raw)])
            summed = np.concatenate([[0.0], np.cumsum(cost)])[ends]
            for at, text in enumerate(raw):
                costs = list(map(cost_of.get, text.lower().split()))
                seen = [c for c in costs if c is not None]
                rows.append((
                    len(costs) + 1,
                    len(seen) + (END in cost_of),
                    sum(seen) + unseen * (len(costs) - len(seen)) + end,
                    summed[at + 1] - summed[at],
                    len(text),
                ))
        tokens, n_known, base_score, byte_score, n_bytes = map(np.array, zip(*rows)) if rows else [np.zeros(0)] * 5
        return pa.table({
            "doc_id": texts["doc_id"],
            "n_tokens": pa.array(tokens, pa.int64()),
            "n_known": pa.array(n_known, pa.int64()),
            "train_tokens": pa.array([total] * len(tokens), pa.int64()),
            "base_score": pa.array(base_score, pa.float64()),
            "score": pa.array(byte_score, pa.float64()),
            "bits_per_byte": pa.array(-byte_score / np.log10(2) / np.maximum(n_bytes, 1), pa.float64()),
        })

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return dealt.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        score,
        f"doc_id {id_type}, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double, bits_per_byte double",
    )
