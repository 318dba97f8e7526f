"""Word collocations, counted on a content-defined parse of the corpus.

Texts are cut into chunks wherever the next few words hash to a trigger, so
repeated passages yield the same chunks wherever they stand, and each distinct
chunk is stored once with its frequency.  A chunk repeats the first words of the
next one, so every phrase lies whole in the chunk in which it starts and is
counted there only.  Longer phrases are counted only where all their parts are
frequent; bitmaps of bounded size tell where that may be so, and exact counts
follow.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petroledger.llm.common import stored

MIN_COUNT = 100
MAX_WORDS = 5
TOP_PHRASES = 2000
# A chunk starts at about one word in so many, and after this many at the latest.
CHUNK_WORDS = 24
_LONGEST_CHUNK = 2000
# Bits of a bitmap of frequent phrases: one for so many words, 64 MB at most.
# Beyond that more phrases share a bit, which costs work but no results.
_WORDS_PER_BIT = 16
_LEAST_BITS, _MOST_BITS = 1 << 20, 1 << 29
# Longest phrases that get a bitmap.
MAX_FILTERED = 3
_WORDS_BUFFERED = 300_000
_WORDS_COUNTED = 1_000_000
_BREAKS = re.compile(rb"[.,;:!?\x0a-\x0d]+")
_BREAK = b"\n"


def _tokens(text: str) -> list[bytes]:
    """Words with A to Z lower-cased, and one break for each run of punctuation."""
    spaced = _BREAKS.sub(b" \n ", text.encode().lower().replace(b"\t", b" "))
    return [w for w in spaced.split(b" ") if w]


def _chunks(tokens: list[bytes], hashes: np.ndarray, overlap: int) -> Iterator[bytes]:
    """The parse of one text; the words between two triggers and ``overlap`` words more."""
    mixed = hashes.copy()
    for k in range(1, min(overlap, len(tokens))):
        mixed[:-k] += hashes[k:] * np.uint64(2 * k + 1)
    mixed ^= mixed >> np.uint64(15)
    cuts = [0]
    for at in [*(np.flatnonzero(mixed % np.uint64(CHUNK_WORDS) == 0)).tolist(), len(tokens)]:
        while at - cuts[-1] > _LONGEST_CHUNK:
            cuts.append(cuts[-1] + _LONGEST_CHUNK)
        if at > cuts[-1]:
            cuts.append(at)
    for start, end in zip(cuts, cuts[1:]):
        yield b"%d " % (end - start) + b" ".join(tokens[start : end + overlap])


def parse_dictionary(docs: DataFrame, max_words: int = MAX_WORDS) -> DataFrame:
    """Distinct chunks by language with their frequency over all texts.

    ``chunk`` starts with the number of its own words; the words behind them
    belong to the next chunk.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes: dict[bytes, int] = {}
        found: Counter = Counter()
        words = 0

        def emit() -> pa.RecordBatch:
            langs, chunks = zip(*found)
            columns = [pa.array(langs, pa.string()), pa.array(chunks, pa.binary()), pa.array(found.values(), pa.int64())]
            found.clear()
            return pa.RecordBatch.from_arrays(columns, ["lang", "chunk", "n"])

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                tokens = _tokens(text.as_py())
                if not tokens:
                    continue
                if len(hashes) > _WORDS_BUFFERED:
                    hashes.clear()
                for word in set(tokens).difference(hashes):
                    hashes[word] = crc32(word) * 0x9E3779B1
                for chunk in _chunks(tokens, np.array([hashes[w] for w in tokens], dtype=np.uint64), max_words - 1):
                    found[lang, chunk] += 1
                words += len(tokens)
                if words > _WORDS_BUFFERED:
                    yield emit()
                    words = 0
        if found:
            yield emit()

    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")), F.coalesce(F.col("text"), F.lit("")))
    parsed = texts.mapInArrow(parse, "lang string, chunk binary, n long")
    return parsed.groupBy("lang", "chunk").agg(F.sum("n").alias("n"))


class _Text:
    """Words of one language from many chunks, and where phrases that may be frequent start.

    ``filters`` has, by number of words, the bitmap of phrases that may be frequent.
    """

    def __init__(self, lang: str, tokens: list[bytes], own: np.ndarray, weight: np.ndarray, filters: dict[int, np.ndarray]):
        self.lang, self.tokens, self.own, self.weight = lang, tokens, own, weight
        number = {word: i for i, word in enumerate(dict.fromkeys(tokens))}
        self.ids = np.fromiter(map(number.__getitem__, tokens), dtype=np.int64, count=len(tokens))
        self._hashes = np.fromiter(map(crc32, number), dtype=np.uint64, count=len(number))[self.ids]
        words = np.append(self.ids != number.get(_BREAK, -1), [False] * MAX_FILTERED)
        self._likely = {1: words}
        for size, bits in sorted(filters.items()):
            at = self.starts(size)
            slots = self.slots(at, size, len(bits) * 8)
            self._likely[size] = np.zeros(len(words), dtype=bool)
            self._likely[size][at[(bits[slots >> 3] >> (slots & 7) & 1).astype(bool)]] = True

    def starts(self, size: int) -> np.ndarray:
        """Starts of the phrases of ``size`` words whose parts may all be frequent."""
        at = np.flatnonzero(self._likely[1])
        for part, likely in self._likely.items():
            for k in range(size - part + 1):
                at = at[likely[np.minimum(at + k, len(likely) - 1)]]
        return at

    def slots(self, at: np.ndarray, size: int, bits: int) -> np.ndarray:
        """Filter places of the phrases of ``size`` words that start at ``at``."""
        mixed = np.full(len(at), crc32(self.lang.encode()), dtype=np.uint64)
        for k in range(size):
            mixed = (mixed ^ self._hashes[at + k]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(32)
        return (mixed % np.uint64(bits)).astype(np.int64)

    def counts(self, size: int) -> tuple[list[bytes], np.ndarray]:
        """Distinct phrases of ``size`` words and their weighted counts.

        Equal phrases are found by numbering: a phrase is the number of its
        first words together with the number of its last word.
        """
        at = self.starts(size)
        at = at[self.own[at]]
        rank = self.ids[at]
        for k in range(1, size):
            rank = np.unique(rank << 32 | self.ids[at + k], return_inverse=True)[1]
        _, first, rank = np.unique(rank, return_index=True, return_inverse=True)
        phrases = [b" ".join(self.tokens[i : i + size]) for i in at[first].tolist()]
        return phrases, np.bincount(rank, weights=self.weight[at], minlength=len(first)).astype(np.int64)

    def runs(self) -> Counter:
        """The stretches, as chunks, in which every two neighbours may be a frequent pair."""
        likely = np.concatenate([[False], self._likely[2], [False]])
        edges = np.flatnonzero(likely[1:] != likely[:-1])
        owned = np.concatenate([[0], np.cumsum(self.own)])
        found: Counter = Counter()
        starts, ends = edges[::2], edges[1::2] + 1
        for start, end, own in zip(starts.tolist(), ends.tolist(), (owned[ends] - owned[starts]).tolist()):
            if own:
                found[b"%d " % own + b" ".join(self.tokens[start:end])] += int(self.weight[start])
        return found


def _texts(batches: Iterator[pa.RecordBatch], filters: dict[int, np.ndarray]) -> Iterator[_Text]:
    """Chunks joined into long texts, with a break behind each."""
    held: dict[str, tuple[list[bytes], list[int], list[int], list[int]]] = {}
    buffered = 0

    def join() -> Iterator[_Text]:
        for lang, (tokens, owned, lengths, weights) in held.items():
            ends = np.cumsum(lengths)
            own = np.arange(len(tokens)) < np.repeat(ends - lengths + owned, lengths)
            yield _Text(lang, tokens, own, np.repeat(weights, lengths), filters)
        held.clear()

    for batch in batches:
        for lang, chunk, n in zip(*(c.to_pylist() for c in batch.columns)):
            tokens, owned, lengths, weights = held.setdefault(lang, ([], [], [], []))
            own, *words = chunk.split(b" ")
            tokens += words
            tokens.append(_BREAK)
            owned.append(int(own))
            lengths.append(len(words) + 1)
            weights.append(n)
            buffered += len(words)
            if buffered > _WORDS_COUNTED:
                yield from join()
                buffered = 0
    yield from join()


class _Filters:
    """Bitmaps of the phrases that may be frequent, by number of words, shared with all tasks."""

    def __init__(self, spark: SparkSession, bitmaps: dict[int, np.ndarray]):
        self._spark, self._bitmaps = spark, bitmaps
        self.shared = spark.sparkContext.broadcast(bitmaps)

    def and_of(self, chunks: DataFrame, size: int, min_count: int, bits: int) -> "_Filters":
        """Add the phrases of ``size`` words.

        Counts are kept per place of the bitmap.  Phrases that share a place are
        counted together, so no frequent one is missed.
        """
        shared = self.shared

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for text in _texts(batches, shared.value):
                at = text.starts(size)
                at = at[text.own[at]]
                slots, places = np.unique(text.slots(at, size, bits), return_inverse=True)
                n = np.bincount(places, weights=text.weight[at], minlength=len(slots)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int32)), pa.array(n)], ["slot", "n"])

        counted = chunks.select("lang", "chunk", "n").mapInArrow(count, "slot int, n long")
        place = F.col("slot").cast("long") + 1
        parts = (
            counted.groupBy("slot")
            .agg(F.sum("n").alias("n"))
            .where(F.col("n") >= min_count)
            .groupBy(F.bitmap_bucket_number(place).alias("part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
        )
        bitmap = np.zeros(bits // 8, dtype=np.uint8)
        for row in parts.collect():
            own = np.frombuffer(row["bits"], dtype=np.uint8)
            bitmap[(row["part"] - 1) * len(own) : row["part"] * len(own)] = own
        return _Filters(self._spark, self._bitmaps | {size: bitmap})


def _count_phrases(chunks: DataFrame, sizes: range, filters: _Filters) -> DataFrame:
    """Exact occurrences of the phrases of ``sizes`` words that the filters let through."""
    shared = filters.shared

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text in _texts(batches, shared.value):
            for size in sizes:
                phrases, n = text.counts(size)
                columns = [pa.array([text.lang] * len(n), pa.string()), pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(n)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "n"])

    counted = chunks.select("lang", "chunk", "n").mapInArrow(count, "lang string, phrase string, n long")
    return counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _likely_runs(chunks: DataFrame, filters: _Filters) -> DataFrame:
    """The parts of the chunks in which longer frequent phrases can lie, again as chunks."""
    shared = filters.shared

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text in _texts(batches, shared.value):
            found = text.runs()
            columns = [pa.array([text.lang] * len(found), pa.string()), pa.array(found, pa.binary()), pa.array(found.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "chunk", "n"])

    runs = chunks.select("lang", "chunk", "n").mapInArrow(cut, "lang string, chunk binary, n long")
    return runs.groupBy("lang", "chunk").agg(F.sum("n").alias("n"))


def _wide(count: Column) -> Column:
    return count.cast("decimal(19,0)")


def _scores(candidates: DataFrame, known: DataFrame, totals: DataFrame) -> DataFrame:
    """The lowest-scoring cut of each candidate into two parts."""
    words = F.split("phrase", " ")
    cuts = F.transform(
        F.sequence(F.lit(1), F.col("words") - 1),
        lambda k: F.struct(
            k.alias("k"),
            F.array_join(F.slice(words, 1, k), " ").alias("left"),
            F.array_join(F.slice(words, k + 1, F.col("words") - k), " ").alias("right"),
        ),
    )
    parts = candidates.select("lang", "phrase", F.col("n").alias("a"), F.explode(cuts).alias("cut")).select(
        "lang", "phrase", "a", "cut.*"
    )
    left = known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    score = F.call_function("div", F.lit(1000).cast("decimal(4,0)") * _wide(F.col("a")) * _wide(F.col("n")), _wide(F.col("l")) * _wide(F.col("r")))
    scored = parts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(totals, "lang")
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def _inner_phrases(candidates: DataFrame) -> DataFrame:
    """Highest count of a longer candidate around each phrase."""
    words = F.split("phrase", " ")
    inner = F.flatten(
        F.transform(
            F.sequence(F.lit(2), F.col("words") - 1),
            lambda size: F.transform(
                F.sequence(F.lit(1), F.col("words") - size + 1), lambda at: F.array_join(F.slice(words, at, size), " ")
            ),
        )
    )
    longer = candidates.where(F.col("words") > 2).select("lang", "n", F.explode(inner).alias("phrase"))
    return longer.groupBy("lang", "phrase").agg(F.max("n").alias("around"))


def collocations(
    docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP_PHRASES, max_words: int = MAX_WORDS
) -> DataFrame:
    """The ``top`` phrases of each language whose words occur together most.

    Phrases of 2 to ``max_words`` words (3 at least) lie between punctuation marks or line
    breaks and occur ``min_count`` times or more, overlaps included.  A phrase
    is scored by its weakest cut into two parts, ``1000 * a * n / (l * r)``
    rounded down: ``a, l, r`` are the counts of the phrase and both parts, ``n``
    all words of the language.  Phrases inside a longer one that is as frequent
    are left out.

    Returns ``lang, rank, phrase, a, l, r, n, score``.  Null languages are
    ``und``, null texts have no words, and no frequent phrases give no rows.
    """
    enough = F.col("n") >= min_count
    chunks = stored(parse_dictionary(docs, max_words), "chunks")
    words = stored(_count_phrases(chunks, range(1, 2), _Filters(docs.sparkSession, {})), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    total = totals.agg(F.sum("n")).first()[0] or 0
    bits = min(max(1 << (total // _WORDS_PER_BIT).bit_length(), _LEAST_BITS), _MOST_BITS)

    common = words.where(enough).select("lang", F.concat(F.lit("1 "), "phrase").cast("binary").alias("chunk"), "n")
    filters = _Filters(docs.sparkSession, {}).and_of(common, 1, min_count, bits).and_of(chunks, 2, min_count, bits)
    runs = stored(_likely_runs(chunks, filters), "runs")
    filters = filters.and_of(runs, 3, min_count, bits)
    found = _count_phrases(runs, range(2, max_words + 1), filters).where(enough)
    candidates = stored(found.withColumn("words", F.size(F.split("phrase", " "))), "phrases")

    known = words.where(enough).unionByName(candidates.drop("words"))
    scored = _scores(candidates, known, totals)
    kept = scored.join(_inner_phrases(candidates), ["lang", "phrase"], "left").where(F.coalesce("around", F.lit(0)) < F.col("a"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return kept.withColumn("rank", rank.cast("long")).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )
