"""Benchmark decontamination over a distributed positional inverted index.

The index holds a posting (word, document, position) for every corpus word that
occurs in a benchmark item.  Each 13-word window of an item is looked up by the
word with the fewest postings; shifting a posting by the word's place in the
item gives the alignment at which the whole item would lie in the document.
The other words are then intersected at that alignment only, and runs of
matching words are the phrase hits.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petroledger.llm.common import ascii_lower, small, stored

WINDOW_WORDS = 13
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Lower-cased words: runs of digits, letters and non-ASCII characters."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), NOT_WORD), "")


@dataclass(frozen=True)
class PhraseIndex:
    """``postings`` (doc_id, fp, word, pos) and ``items`` (item, item_id, n, word, ipos)."""

    postings: DataFrame
    items: DataFrame


def build_index(docs: DataFrame, benchmark: DataFrame) -> PhraseIndex:
    """Store the postings of all benchmark words in ``docs``.

    ``fp`` is a fingerprint of the text, so that rows which repeat an id with
    another text stay apart.
    """
    items = stored(
        benchmark.select(F.col("item_id").cast("string").alias("item_id"), words_of(F.col("text")).alias("words"))
        .distinct()
        .select(F.xxhash64("item_id", "words").alias("item"), "item_id", F.size("words").alias("n"), F.posexplode("words"))
        .select("item", "item_id", "n", F.col("col").alias("word"), F.col("pos").alias("ipos")),
        "benchmark-words",
    )
    vocabulary = small(stored(items.select("word").distinct(), "benchmark-vocabulary"))
    postings = (
        docs.select("doc_id", F.xxhash64("text").alias("fp"), F.posexplode(words_of(F.col("text"))).alias("pos", "word"))
        .join(vocabulary, "word", "left_semi")
        .select("doc_id", "fp", "word", "pos")
    )
    return PhraseIndex(stored(postings, "postings"), items)


def alignments(index: PhraseIndex, window: int = WINDOW_WORDS) -> DataFrame:
    """Places (doc_id, fp, item, shift) where the rarest word of some item window occurs."""
    counts = index.postings.groupBy("word").agg(F.count("*").alias("df"))
    ahead = Window.partitionBy("item").orderBy("ipos").rowsBetween(0, window - 1)
    rarest = F.min(F.struct("df", "ipos", "word")).over(ahead).alias("rarest")
    anchors = (
        index.items.join(counts, "word", "left")
        .withColumn("df", F.coalesce("df", F.lit(0)))
        .select("item", "n", "ipos", rarest)
        .where(F.col("ipos") <= F.greatest(F.col("n") - window, F.lit(0)))
        .where("rarest.df > 0")
        .select("item", F.col("rarest.ipos").alias("ipos"), F.col("rarest.word").alias("word"))
        .distinct()
    )
    anchors = small(stored(anchors, "anchors"))
    return (
        index.postings.join(anchors, "word")
        .select("doc_id", "fp", "item", (F.col("pos") - F.col("ipos")).alias("shift"))
        .distinct()
    )


def phrase_hits(index: PhraseIndex, window: int = WINDOW_WORDS, gap: int = 0) -> DataFrame:
    """Matched runs: ``doc_id, fp, item_id, first, last`` (word positions, both included).

    A run has at least ``window`` words in item order, or all words of a
    shorter item.  With ``gap`` above 0 it may skip up to that many differing
    words between two matching ones (proximity match); the skipped words do
    not count towards its length.
    """
    places = stored(alignments(index, window), "alignments")
    near = small(stored(places.select("doc_id", "fp").distinct(), "aligned-documents"))
    same_doc = [F.col("p.doc_id").eqNullSafe(F.col("d.doc_id")), F.col("p.fp") == F.col("d.fp")]
    postings = index.postings.alias("p").join(near.alias("d"), same_doc, "left_semi")
    expected = (
        places.join(small(index.items), "item")
        .withColumn("pos", F.col("shift") + F.col("ipos"))
        .where("pos >= 0")
    )
    matched = (
        expected.alias("d")
        .join(postings.alias("p"), [*same_doc, F.col("p.pos") == F.col("d.pos"), F.col("p.word") == F.col("d.word")])
        .select("d.doc_id", "d.fp", "d.item", "d.item_id", "d.n", "d.shift", "d.pos")
        .distinct()
    )
    place = ["doc_id", "fp", "item", "item_id", "n", "shift"]
    along = Window.partitionBy(*place).orderBy("pos")
    breaks = F.when(F.col("pos") - F.lag("pos").over(along) > gap + 1, 1).otherwise(0)
    return (
        matched.withColumn("break", breaks)
        .withColumn("run", F.sum("break").over(along))
        .groupBy(*place, "run")
        .agg(F.count("*").alias("matching"), F.min("pos").alias("first"), F.max("pos").alias("last"))
        .where(F.col("matching") >= F.least(F.col("n"), F.lit(window)))
        .select("doc_id", "fp", "item_id", "first", "last")
    )


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Per row of ``docs``: ``doc_id, n_words, n_hit, items, contaminated``.

    ``n_hit`` counts the words inside any hit and ``items`` lists the ids of
    the items found, sorted as strings.  A document is contaminated when a
    twentieth of its words or more are hit.  Null and empty texts have no
    words and no hits; items without words match nothing; an item without an
    id counts towards the hit words but is not listed.
    """
    hits = phrase_hits(build_index(docs, benchmark), window)
    found = (
        hits.select("doc_id", "fp", "item_id", F.explode(F.sequence("first", "last")).alias("pos"))
        .groupBy("doc_id", "fp")
        .agg(F.count_distinct("pos").alias("n_hit"), F.array_sort(F.collect_set("item_id")).alias("items"))
    )
    found = small(stored(found, "contaminated")).alias("h")
    sized = docs.select(
        "doc_id", F.xxhash64("text").alias("fp"), F.size(words_of(F.col("text"))).cast("long").alias("n_words")
    ).alias("d")
    same_doc = [F.col("d.doc_id").eqNullSafe(F.col("h.doc_id")), F.col("d.fp") == F.col("h.fp")]
    n_hit = F.coalesce(F.col("h.n_hit"), F.lit(0)).cast("long")
    return sized.join(found, same_doc, "left").select(
        "d.doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce(F.col("h.items"), F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with their columns unchanged."""
    bad = contamination(docs, benchmark).where("contaminated").select("doc_id")
    return docs.join(small(stored(bad, "contaminated-ids")), "doc_id", "left_anti").select(*docs.columns)
