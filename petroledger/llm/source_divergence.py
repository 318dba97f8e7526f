"""How much the sources of a language differ in the words they use.

Each source's term shares are smoothed, so a term that a source lacks has that
source's small baseline share.  The distance of two sources is summed row by
row, as in sparse matrix products: a source looks up its terms in a term-major
index and adds into one dense row of peers.  Only differences from the
baselines are added, so terms that neither source has cost nothing, and no pair
of postings is ever written out.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petroledger.llm.common import stored

_TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
MIN_DOCUMENTS = 30
TOP_TERMS = 50
SMOOTHING = 5
SHARE_UNIT = 1_000_000_000
_TERMS_BUFFERED = 700_000
_POSTINGS_PER_BLOCK = 500_000
_GROUP = ["lang", "source"]


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences and documents of each term by language and source.

    A group without any term has one row whose term is null.  Each task adds up
    what it reads before anything is shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        seen = set()

        def emit() -> Iterator[pa.RecordBatch]:
            for (lang, source), (found, docs_with) in groups.items():
                n = len(found)
                columns = [[lang] * n, [source] * n, list(found), list(found.values()), [docs_with[t] for t in found]]
                types = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)
            groups.clear()

        buffered = 0
        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
                found, docs_with = groups.setdefault((lang, source), (Counter(), Counter()))
                seen.add((lang, source))
                buffered -= len(found)
                terms = _TERM.findall(text.encode().lower().decode())  # lower-cases A to Z only
                found.update(terms)
                docs_with.update(set(terms))
                buffered += len(found)
                if buffered > _TERMS_BUFFERED:
                    yield from emit()
                    buffered = 0
        yield from emit()
        if seen:
            langs, sources = zip(*seen)
            nothing = [None] * len(seen)
            yield pa.RecordBatch.from_arrays(
                [pa.array(langs), pa.array(sources), pa.array(nothing, pa.string()), *[pa.array([0] * len(seen), pa.int64())] * 2],
                names,
            )

    names = ["lang", "source", "term", "n", "documents"]
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    partial = texts.mapInArrow(count, "lang string, source string, term string, n long, documents long")
    return partial.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def _share(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed share in units of 1 / ``SHARE_UNIT``, rounded down, plus one; exact at any size."""
    whole = F.lit(SHARE_UNIT).cast("decimal(10,0)") * (n + SMOOTHING).cast("decimal(19,0)")
    of = (total + SMOOTHING * terms).cast("decimal(19,0)")
    return F.when(terms > 0, F.call_function("div", whole, of) + 1).cast("long")


def _row_sums(postings: pa.Table, peers: pa.Table) -> Iterator[pa.RecordBatch]:
    """Distances of the sources over one block of terms, less the distances of their baselines.

    ``own`` holds what a source's own terms add against a peer's baseline and
    what shared terms correct; the peer's own terms come from its row.
    """
    if not postings.num_rows or not peers.num_rows:
        return
    sources = peers["source"].to_pylist()
    number = {s: i for i, s in enumerate(sources)}
    base = peers["baseline"].to_numpy()
    lang = peers["lang"][0].as_py()
    who = np.array([number[s] for s in postings["source"].to_pylist()])
    share = postings["share"].to_numpy()
    term = np.unique(postings["term"].to_numpy(zero_copy_only=False), return_inverse=True)[1]

    by_term = np.argsort(term, kind="stable")
    starts = np.searchsorted(term[by_term], np.arange(term.max() + 2))
    index_who, index_share = who[by_term], share[by_term]
    by_row = np.argsort(who, kind="stable")
    rows = np.searchsorted(who[by_row], np.arange(len(sources) + 1))
    for row, source in enumerate(sources):
        mine = by_row[rows[row] : rows[row + 1]]
        if not len(mine):
            continue
        # Own terms against every peer's baseline, from sums over the sorted shares.
        ordered = np.sort(share[mine])
        sums = np.concatenate([[0], np.cumsum(ordered)])
        below = np.searchsorted(ordered, base)
        own = sums[-1] - 2 * sums[below] + base * (2 * below - len(ordered)) - len(ordered) * np.abs(base[row] - base)
        # Terms shared with a peer: the true difference takes the place of both baselines'.
        first, found = starts[term[mine]], np.diff(starts)[term[mine]]
        at = np.repeat(first - np.cumsum(found) + found, found) + np.arange(found.sum())
        p, q, peer = np.repeat(share[mine], found), index_share[at], index_who[at]
        shared = np.zeros(len(sources), dtype=np.int64)
        np.add.at(
            shared, peer,
            np.abs(p - q) - np.abs(p - base[peer]) - np.abs(base[row] - q) + np.abs(base[row] - base[peer]),
        )
        others = np.arange(len(sources)) != row
        columns = [[lang] * len(sources), [source] * len(sources), sources, own + shared, own]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c).filter(pa.array(others)) for c in columns], ["lang", "source", "item", "ahead", "back"]
        )


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Distances between the sources of each language, and each source's typical terms.

    Terms are runs of letters, A to Z lower-cased; a language keeps those found
    in at least ``min_documents`` of its documents.  Returns ``lang, source,
    part, item, value, rank``: part ``pair`` has every other source of the
    language with the summed difference of term shares, part ``term`` the
    ``top_terms`` terms that exceed the language's share most.  Null texts,
    languages and sources count as empty ones; no documents give no rows; a
    source alone in its language has no pairs.
    """
    counts = stored(term_counts(docs), "term-counts")
    kept = stored(
        counts.where(F.col("term").isNotNull())
        .groupBy("lang", "term")
        .agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("documents"))
        .where(F.col("documents") >= min_documents)
        .drop("documents"),
        "kept-terms",
    )
    index = stored(counts.drop("documents").join(kept, ["lang", "term"]), "term-index")

    totals = index.groupBy(*_GROUP).agg(F.sum("n").alias("total"))
    terms = index.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("n").alias("lang_total"))
    groups = (
        counts.where(F.col("term").isNull())
        .select(*_GROUP)
        .join(totals, _GROUP, "left")
        .join(terms, "lang", "left")
        .na.fill(0, ["total", "terms", "lang_total"])
        .withColumn("baseline", F.coalesce(_share(F.lit(0), F.col("total"), F.col("terms")), F.lit(0)))
    )
    groups = stored(groups, "term-groups")
    shares = index.join(groups, _GROUP).select(
        *_GROUP, "term", _share(F.col("n"), F.col("total"), F.col("terms")).alias("share"),
        _share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("lang_share"),
    )

    blocks = index.count() // _POSTINGS_PER_BLOCK + 1
    postings = shares.select(*_GROUP, "term", "share", F.pmod(F.xxhash64("term"), F.lit(blocks).cast("long")).alias("block"))
    peers = groups.select(*_GROUP, "baseline", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))
    sums = (
        postings.groupBy("lang", "block")
        .cogroup(peers.groupBy("lang", "block"))
        .applyInArrow(_block_sums, "lang string, source string, item string, ahead long, back long")
    )
    both_ways = sums.select(*_GROUP, "item", F.col("ahead").alias("value")).unionByName(
        sums.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), F.col("back").alias("value"))
    )
    # Every pair once more with the distance of the baselines over all terms.
    peer = groups.select("lang", F.col("source").alias("item"), F.col("baseline").alias("peer_baseline"))
    baselines = groups.join(peer, "lang").where(F.col("source") != F.col("item")).select(
        *_GROUP, "item", (F.col("terms") * F.abs(F.col("baseline") - F.col("peer_baseline"))).alias("value")
    )
    pairs = both_ways.unionByName(baselines).groupBy(*_GROUP, "item").agg(F.sum("value").alias("value"))
    typical = shares.where(F.col("share") > F.col("lang_share")).select(
        *_GROUP, F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value")
    )

    rank = F.row_number().over(Window.partitionBy(*_GROUP).orderBy(F.desc("value"), "item"))
    ranked = pairs.withColumn("rank", rank).withColumn("part", F.lit("pair")).unionByName(
        typical.withColumn("rank", rank).where(F.col("rank") <= top_terms).withColumn("part", F.lit("term"))
    )
    return ranked.select(*_GROUP, "part", "item", "value", "rank")


def _block_sums(postings: pa.Table, peers: pa.Table) -> pa.Table:
    schema = pa.schema([("lang", pa.string()), ("source", pa.string()), ("item", pa.string()), ("ahead", pa.int64()), ("back", pa.int64())])
    return pa.Table.from_batches(_row_sums(postings, peers), schema)
