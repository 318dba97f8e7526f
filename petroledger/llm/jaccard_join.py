"""Jaccard self-join of documents on word shingles, by token-combination prefixes.

Shingles are ordered by how many documents hold them, rare ones first.  Two
sets with a Jaccard similarity of t or more must share a shingle within the
first n - ceil(t n) + 1 of each.  Rare shingles of that prefix are indexed one
by one.  Frequent ones are dealt into m classes, and only combinations of two
from one class are indexed: with m more shingles in the prefix, two similar
sets share a rare shingle or two frequent ones of a class.  Candidates are
verified on their full sets.

Each index entry has an anchor, the set with the fewest shingles of its own; all
other sets of the entry are compared with it first, which links groups of near
copies.  Two sets of different groups are compared afterwards only if they can be
similar at all: they differ at least by the shingles that nobody else has, by the
difference in how many of the anchor's shingles each lacks, and by that in how many
others each has that the anchor is without.  They also differ by a shingle at least in
every bin of a hash where one has an odd number of shingles and the other an even one,
which tells almost all members of a large group apart that are not similar.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petroledger.llm.batches import text_chunks
from petroledger.llm.common import small, stored
from petroledger.llm.components import connected_components

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
FREQUENT = 100
# Shingles in more than this share of all documents travel with their document
# instead of being brought together in one task.
HOT_SHARE = 0.001
HOT_LEAST = 200
PARITY_WORDS = 8
_ODD = np.uint64(0x9E3779B97F4A7C15)
_BYTE_CODES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
_SPACE = np.isin(np.arange(256), [0x20, 9, 10, 11, 12, 13])


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _ODD
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def shingle_sets(texts: list[str], words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """(shingle hashes, where each text's begin): sorted and distinct within a text.

    Words lie between ASCII white space, A to Z count as a to z.  A text of
    fewer words has one shingle of all of them, one without words has none.
    """
    raw = [t.encode("utf-8", "replace").lower() + b" " for t in texts]
    data = np.frombuffer(b"".join(raw), np.uint8)
    space = _SPACE[data]
    first = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
    last = np.flatnonzero(space & np.concatenate([[False], ~space[:-1]]))
    # A word's hash: its bytes' codes times powers of an odd number, counted from the word's start.
    powers = np.cumprod(np.full(int((last - first).max(initial=0)) + 1, _ODD, dtype=np.uint64))
    within = np.arange(len(data)) - np.repeat(first, np.diff(np.append(first, len(data)))) if len(first) and first[0] == 0 else None
    if within is None:
        offset = np.zeros(len(data), dtype=np.int64)
        offset[first] = first
        within = np.arange(len(data)) - np.maximum.accumulate(offset)
    codes = np.where(space, np.uint64(0), _BYTE_CODES[data] * powers[np.minimum(within, len(powers) - 1)])
    word = _mix(np.add.reduceat(codes, first)) if len(first) else np.zeros(0, np.uint64)
    text_ends = np.cumsum([len(r) for r in raw])
    counts = np.diff(np.concatenate([[0], np.searchsorted(first, text_ends)]))
    starts = np.cumsum(counts) - counts
    owner = np.repeat(np.arange(len(texts)), counts)
    size = np.minimum(counts, words)[owner]
    shingle = np.zeros(len(word), dtype=np.uint64)
    for ahead in range(words):
        inside = ahead < size
        follow = np.minimum(np.arange(len(word)) + ahead, len(word) - 1)
        shingle = np.where(inside, (shingle + word[follow]) * _ODD ^ (shingle >> np.uint64(17)), shingle)
    nth = np.arange(len(word)) - starts[owner]
    whole = nth <= counts[owner] - size
    shingle, owner = _mix(shingle[whole]), owner[whole]
    ends = np.searchsorted(owner, np.arange(len(texts) + 1))
    for start, end in zip(ends[:-1].tolist(), ends[1:].tolist()):
        shingle[start:end].sort()
    new = np.ones(len(shingle), dtype=bool)
    new[1:] = (shingle[1:] != shingle[:-1]) | (owner[1:] != owner[:-1])
    return shingle[new].astype(np.int64), np.searchsorted(owner[new], np.arange(len(texts) + 1))


def _set_hashes(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One hash per set; empty sets get 0."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_mix(shingles.astype(np.uint64) ^ _ODD), dtype=np.uint64)])
    return _mix(sums[bounds[1:]] - sums[bounds[:-1]]).astype(np.int64)


def index_keys(shingles: np.ndarray, counts: np.ndarray, n: int, percent: int, frequent: int = FREQUENT) -> np.ndarray:
    """Index entries of a set of ``n`` shingles.

    ``shingles`` are those that other documents share, rare ones first, with
    the number of documents that hold them; all others come before them.
    """
    unshared = n - len(shingles)
    keys = []
    # A partner may be larger, which decides the number of classes: index for both sizes.
    for size in {int(np.log2(n)), int(np.log2(n * 100 / percent))}:
        classes = max(1, (1 << size) // 16)
        prefix = n - -(-n * percent // 100) + 1 + classes
        ahead = slice(0, max(0, prefix - unshared))
        own, rare = shingles[ahead].astype(np.uint64), counts[ahead] <= frequent
        keys.append(own[rare])
        often = own[~rare]
        group = _mix(often) % np.uint64(classes)
        order = np.lexsort((often, group))
        often, group = often[order], group[order]
        for apart in range(1, len(often)):
            same = group[apart:] == group[:-apart]
            if not same.any():
                break
            keys.append(_mix(often[:-apart][same] * _ODD + often[apart:][same] + np.uint64(size)))
    return np.unique(np.concatenate(keys)).astype(np.int64)


def bin_parities(shingles: np.ndarray, bounds: np.ndarray, rows_at_once: int = 1000) -> np.ndarray:
    """One row of ``PARITY_WORDS`` 64-bit words per set: whether each bin of a hash holds an odd number of its shingles.

    Two sets differ by at least as many shingles as their rows differ in bits.
    """
    bins = 64 * PARITY_WORDS
    found = np.zeros((len(bounds) - 1, PARITY_WORDS), dtype=np.int64)
    for at in range(0, len(found), rows_at_once):
        ends = bounds[at : at + rows_at_once + 1]
        rows = len(ends) - 1
        place = np.repeat(np.arange(rows) * bins, np.diff(ends))
        place += (_mix(shingles[ends[0] : ends[-1]].astype(np.uint64)) % np.uint64(bins)).astype(np.int64)
        odd = (np.bincount(place, minlength=rows * bins) & 1).astype(np.uint8)
        found[at : at + rows] = np.packbits(odd).view(np.int64).reshape(rows, PARITY_WORDS)
    return found


def _parities(sets: DataFrame) -> DataFrame:
    """``node, parity``: the ``bin_parities`` of every set."""

    def parities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch["shingles"]
            found = bin_parities(column.values.to_numpy(), column.offsets.to_numpy())
            ends = np.arange(len(found) + 1, dtype=np.int32) * PARITY_WORDS
            yield pa.RecordBatch.from_arrays(
                [batch["node"], pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()))], ["node", "parity"]
            )

    return sets.select("node", "shingles").mapInArrow(parities, "node long, parity array<long>")


def _overlaps(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``a, b, n_a, n_b, common`` for the pairs (a, b): set sizes and shingles in common."""
    left = sets.select(F.col("node").alias("a"), F.col("n").alias("n_a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("node").alias("b"), F.col("n").alias("n_b"), F.col("shingles").alias("set_b"))
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .select("a", "b", "n_a", "n_b", F.size(F.array_intersect("set_a", "set_b")).alias("common"))
    )


def _similar(overlaps: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets reach the similarity."""
    return overlaps.where(100 * F.col("common") >= percent * (F.col("n_a") + F.col("n_b") - F.col("common"))).select("a", "b")


def _difference_allows(least_difference: Column, both_sizes: Column, percent: int) -> Column:
    """Whether two sets that differ by so many shingles or more can reach the similarity."""
    return (100 + percent) * least_difference <= (100 - percent) * both_sizes


def _open_entries(entries: DataFrame, percent: int) -> DataFrame:
    """The rows of ``entries`` that may have a similar set in another group under their key.

    ``entries`` holds ``key, node, n, own, shares, lacks, group``: ``own`` shingles
    are in no other set, ``shares`` are in others but not in the anchor, and ``lacks``
    counts the anchor's shingles that the set is without.
    Two sets of a key differ by own + own + |lacks - lacks| shingles at least; the
    key's extremes bound that for all partners of a row at once.
    """
    extremes = entries.groupBy("key").agg(
        F.min(F.col("own") - F.col("lacks")).alias("least_surplus"),
        F.min(F.col("own") + F.col("lacks")).alias("least_sum"),
        F.max("n").alias("most"),
        F.min("group").alias("low"),
        F.max("group").alias("high"),
    )
    least = F.col("own") + F.greatest(F.col("lacks") + F.col("least_surplus"), F.col("least_sum") - F.col("lacks"), F.lit(0))
    partner = F.least("most", F.floor(F.col("n") * 100 / percent))
    return (
        entries.join(extremes.where("low <> high"), "key")
        .where(_difference_allows(least, F.col("n") + partner, percent))
        .select(*entries.columns)
    )


def _sizes_allow(x: str, y: str, percent: int) -> Column:
    return (100 * F.col(x) >= percent * F.col(y)) & (100 * F.col(y) >= percent * F.col(x))


def near_duplicate_classes(
    docs: DataFrame, percent: int = SIMILARITY_PERCENT, words: int = SHINGLE_WORDS
) -> DataFrame:
    """Per row of ``docs``: ``doc_id, n_shingles, component_id``.

    Two documents are linked when their shingle sets share ``percent`` per cent
    of their union; ``component_id`` is the smallest id reachable over links.
    Texts without words, null ones included, are linked with nothing and keep
    their own id.  Rows without an id take part and get the id of their class,
    or null.  An empty table gives no rows.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text")

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, part in text_chunks(batches):
            shingles, bounds = shingle_sets(part, words)
            values, counts = np.unique(shingles, return_counts=True)
            often = counts > 1
            yield pa.RecordBatch.from_arrays(
                [
                    ids,
                    pa.array(np.diff(bounds)),
                    pa.array(_set_hashes(shingles, bounds)),
                    pa.array([list(zip(values[often].tolist(), counts[often].tolist()))] + [None] * (len(part) - 1),
                             pa.list_(pa.struct([("shingle", pa.int64()), ("n", pa.int64())]))),
                ],
                ["doc_id", "n", "node", "often"],
            )

    outlines = stored(
        texts.mapInArrow(outline, f"doc_id {id_type}, n long, node long, often array<struct<shingle:long,n:long>>"),
        "shingle-outlines",
    )
    # At most 1 / HOT_SHARE times the mean set size.
    hot_from = max(HOT_LEAST, int(outlines.count() * HOT_SHARE))
    hot = outlines.select(F.inline("often")).groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= hot_from)
    hot_shingles = np.sort(np.array([r["shingle"] for r in hot.select("shingle").toLocalIterator()], dtype=np.int64))
    shared_hot = docs.sparkSession.sparkContext.broadcast(hot_shingles)

    firsts = outlines.where("n > 0").groupBy("node").agg(F.min("doc_id").alias("first"), F.min("n").alias("n"))
    copies = small(stored(
        outlines.where("n > 0").join(firsts.drop("n"), "node").where("doc_id > first").select("doc_id", "node"), "shingle-copies"
    ))

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, part in text_chunks(batches):
            shingles, bounds = shingle_sets(part, words)
            found = shared_hot.value
            is_hot = found[np.minimum(np.searchsorted(found, shingles), len(found) - 1)] == shingles if len(found) else np.zeros(len(shingles), bool)
            hot_before = np.concatenate([[0], np.cumsum(is_hot)])[bounds]
            yield pa.RecordBatch.from_arrays(
                [
                    ids,
                    pa.array(_set_hashes(shingles, bounds)),
                    pa.array(np.diff(bounds)),
                    pa.ListArray.from_arrays(pa.array(bounds - hot_before, pa.int32()), pa.array(shingles[~is_hot])),
                    pa.ListArray.from_arrays(pa.array(hot_before, pa.int32()), pa.array(shingles[is_hot])),
                ],
                ["doc_id", "node", "n", "shingles", "hot"],
            )

    schema = f"doc_id {id_type}, node long, n long, shingles array<long>, hot array<long>"
    distinct = texts.mapInArrow(sets_of, schema).where("n > 0 and node is not null").join(copies, ["doc_id", "node"], "left_anti")
    # Counting and looking up the counts read the same shuffled rows: both need
    # exactly these two columns.  A shingle is shared if it has two nodes.
    single = distinct.select("node", F.explode("shingles").alias("shingle")).repartition("shingle")
    counts = (
        single.groupBy("shingle")
        .agg(F.count("*").alias("df"), F.min("node").alias("low"), F.max("node").alias("high"))
        .where("low <> high")
        .select("shingle", "df")
    )
    shared = single.join(counts, "shingle").select("node", F.struct("df", "shingle").alias("entry"))
    always = distinct.select("node", F.explode("hot").alias("shingle")).select(
        "node", F.struct(F.lit(1 << 40).alias("df"), "shingle").alias("entry")
    )
    # Sets whose prefix holds only unshared shingles have no partner.
    prefix = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    sets = (
        shared.union(always)
        .groupBy("node")
        .agg(F.sort_array(F.collect_set("entry")).alias("entries"))
        .join(firsts.select("node", "n"), "node")
        .where(prefix > F.col("n") - F.size("entries"))
        .select("node", "n", F.col("entries.shingle").alias("shingles"), F.col("entries.df").alias("df"))
    )
    sets = stored(sets, "shared-shingles")

    def keys_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [
                index_keys(s.values.to_numpy(), d.values.to_numpy(), n, percent)
                for s, d, n in zip(batch["shingles"], batch["df"], batch["n"].to_pylist())
            ]
            ends = np.cumsum([0, *map(len, keys)])
            yield pa.RecordBatch.from_arrays(
                [
                    batch["node"],
                    batch["n"],
                    pa.array([n - len(s) for s, n in zip(batch["shingles"], batch["n"].to_pylist())], pa.int64()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(keys))),
                ],
                ["node", "n", "own", "keys"],
            )

    entries = sets.mapInArrow(keys_of, "node long, n long, own long, keys array<long>").select(
        "node", "n", "own", F.explode("keys").alias("key")
    )
    entries = stored(entries, "prefix-index")

    # First each set against the anchor of its entries.
    anchors = entries.groupBy("key").agg(F.min(F.struct("own", "node", "n")).alias("anchor"), F.count("*").alias("size"))
    anchored = stored(
        entries.join(anchors.where("size > 1"), "key")
        .where(F.col("node") != F.col("anchor.node"))
        .select("key", "node", "n", "own", F.col("anchor.node").alias("anchor")),
        "anchored-index",
    )
    pairs = anchored.select(F.col("anchor").alias("a"), F.col("node").alias("b")).distinct()
    first = stored(_overlaps(pairs, sets), "anchor-overlaps")
    links = _similar(first, percent)
    groups = connected_components(links)

    # Then members of different groups, leaving out the pairs within an entry's largest group.
    lacking = first.select(
        F.col("a").alias("anchor"), F.col("b").alias("node"), "common", (F.col("n_a") - F.col("common")).alias("lacks")
    )
    placed = (
        anchored.join(lacking, ["anchor", "node"])
        .join(groups, "node", "left")
        .select(
            "key",
            "node",
            "n",
            "own",
            (F.col("n") - F.col("common") - F.col("own")).alias("shares"),
            "lacks",
            F.coalesce("component", "node").alias("group"),
        )
    )
    placed = _open_entries(stored(placed, "grouped-index"), percent)
    placed = stored(placed.join(_parities(sets), "node"), "open-index")
    sizes = placed.groupBy("key", "group").count()
    largest = sizes.groupBy("key").agg(F.max(F.struct("count", "group")).alias("top"), F.count("*").alias("groups"))
    largest = largest.where("groups > 1").select("key", F.col("top.group").alias("largest"))
    others = placed.join(largest, "key").where(F.col("group") != F.col("largest"))
    least_difference = (
        F.col("x.own")
        + F.col("y.own")
        + F.abs(F.col("x.shares") - F.col("y.shares"))
        + F.abs(F.col("x.lacks") - F.col("y.lacks"))
    )
    unlike_bins = sum(F.bit_count(F.col("x.parity")[i].bitwiseXOR(F.col("y.parity")[i])) for i in range(PARITY_WORDS))
    rest = (
        others.alias("x")
        .join(placed.alias("y"), "key")
        .where(
            (F.col("x.group") != F.col("y.group"))
            & ((F.col("y.group") == F.col("x.largest")) | (F.col("x.node") < F.col("y.node")))
            & _sizes_allow("x.n", "y.n", percent)
            & _difference_allows(least_difference, F.col("x.n") + F.col("y.n"), percent)
            & _difference_allows(F.col("x.own") + F.col("y.own") + unlike_bins, F.col("x.n") + F.col("y.n"), percent)
        )
        .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))
        .distinct()
        .join(first.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), ["a", "b"], "left_anti")
    )
    links = links.union(_similar(_overlaps(rest, sets), percent))
    groups = connected_components(links)

    member = outlines.join(groups, "node", "left").select(
        "doc_id", "n", F.when(F.col("n") > 0, F.coalesce("component", "node")).alias("class")
    )
    smallest = member.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("smallest"), F.count("*").alias("size"))
    return member.join(smallest.where("size > 1"), "class", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("smallest", "doc_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with the smallest id of their class, with their columns unchanged."""
    dropped = near_duplicate_classes(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(small(stored(dropped, "near-duplicates")), "doc_id", "left_anti").select(*docs.columns)
