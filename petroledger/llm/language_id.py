"""Language identification by cross-parsing entropy.

Labelled text of each language becomes a suffix automaton.  An unseen text is
parsed into the longest phrases that occur in a language's text; the fewer
phrases it takes, each weighted by the bits that a pointer into that text
costs, the closer the language.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petroledger.llm.batches import labelled_sample, text_chunks

ROWS_PER_LANGUAGE = 40
CHARS_PER_LANGUAGE = 60_000
SYMBOLS = 64
PIECE = 512
PAD = SYMBOLS
_LETTERS: list[np.ndarray] = []


def _letters() -> np.ndarray:
    if not _LETTERS:
        _LETTERS.append(np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1))
    return _LETTERS[0]


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the automaton that accepts every substring of ``symbols``."""
    go: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for s in symbols:
        new = len(go)
        go.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at != -1 and s not in go[at]:
            go[at][s] = new
            at = link[at]
        if at != -1:
            to = go[at][s]
            if length[to] == length[at] + 1:
                link[new] = to
            else:
                copy = len(go)
                go.append(dict(go[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                while at != -1 and go[at].get(s) == to:
                    go[at][s] = copy
                    at = link[at]
                link[to] = link[new] = copy
        last = new
    return go


class CrossParser:
    """Phrase counts of texts against the labelled text of several languages."""

    def __init__(self, texts: dict[str, str]):
        self.languages = sorted(texts)
        letters = Counter(c for t in texts.values() for c in t.lower() if c.isalpha())
        # 0: anything but a letter; the most frequent letters; the last: other letters.
        self.symbol_of = {ord(c): i + 1 for i, (c, _) in enumerate(letters.most_common(SYMBOLS - 2))}
        self.edges, self.bits = [], []
        for language in self.languages:
            symbols = self._symbols(_code_points(texts[language]))
            go = suffix_automaton(symbols.tolist())
            flat = [(state, s, to) for state, out in enumerate(go) for s, to in out.items()]
            self.edges.append((len(go), np.array(flat, dtype=np.int32).reshape(-1, 3)))
            self.bits.append(np.log2(max(len(symbols), 2)))
        self._table = None

    def __getstate__(self):
        return self.__dict__ | {"_table": None, "_lookup": None}

    def _symbols(self, points: np.ndarray) -> np.ndarray:
        if getattr(self, "_lookup", None) is None:
            self._lookup = np.where(_letters(), np.uint8(SYMBOLS - 1), np.uint8(0))
            self._lookup[list(self.symbol_of)] = list(self.symbol_of.values())
        return self._lookup[points]

    def _transitions(self) -> tuple[np.ndarray, np.ndarray]:
        """One table for all languages: next state * 2 + (1 where a new phrase begins)."""
        if self._table is None:
            width, tables, roots, base = SYMBOLS + 1, [], [], 0
            for states, edges in self.edges:
                first = np.zeros(width, dtype=np.int32)
                root_edges = edges[edges[:, 0] == 0]
                first[root_edges[:, 1]] = root_edges[:, 2]
                table = np.tile(((base + first) * width * 2 + 1).astype(np.int32), (states, 1))
                table[edges[:, 0], edges[:, 1]] = (base + edges[:, 2]) * width * 2
                table[0] |= 1  # the first phrase of a piece begins here
                table[:, PAD] = base * width * 2
                tables.append(table)
                roots.append(base * width)
                base += states
            self._table = np.concatenate(tables).ravel(), np.array(roots, dtype=np.int32)
        return self._table

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(phrase counts by text and language, number of letters by text).

        White space, digits and marks count as one space.  Texts are parsed in
        pieces of ``PIECE`` symbols, so a phrase ends there at the latest.
        """
        points = _code_points("".join(texts))
        lengths = np.array([len(_code_points(t)) if not t.isascii() else len(t) for t in texts])
        owner = np.repeat(np.arange(len(texts)), lengths)
        symbols = self._symbols(points)
        n_letters = np.bincount(owner, weights=symbols > 0, minlength=len(texts)).astype(np.int64)
        keep = np.ones(len(symbols), dtype=bool)
        keep[1:] = (symbols[1:] > 0) | (symbols[:-1] > 0) | (owner[1:] != owner[:-1])
        symbols, sizes = symbols[keep], np.bincount(owner[keep], minlength=len(texts))
        pieces = -(-sizes // PIECE)
        piece_owner = np.repeat(np.arange(len(texts)), pieces)
        within = np.arange(len(piece_owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts = np.repeat(np.cumsum(sizes) - sizes, pieces) + within * PIECE
        ends = np.minimum(starts + PIECE, np.repeat(np.cumsum(sizes), pieces))
        table, roots = self._transitions()
        padded = np.append(symbols, np.uint8(PAD))
        state = np.repeat(roots[:, None], len(starts), axis=1)
        counts = np.zeros(state.shape, dtype=np.int32)
        for step in range(int((ends - starts).max(initial=0))):
            at = starts + step
            symbol = padded[np.where(at < ends, at, len(symbols))]
            value = table[state + symbol]
            counts += value & 1
            state = value >> 1
        totals = np.zeros((len(texts), len(self.languages)))
        np.add.at(totals, piece_owner, counts.T)
        return totals, n_letters

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """(language, confidence) per text; ``und`` and 0 for texts without letters."""
        if not self.languages:
            return ["und"] * len(texts), np.zeros(len(texts))
        phrases, n_letters = self.phrases(texts)
        cost = phrases * np.array(self.bits)
        best = cost.argmin(axis=1)
        # Pointer bits overstate the evidence, as neighbouring phrases depend on each other.
        share = np.exp2(-(cost - cost.min(axis=1, keepdims=True)) / 8)
        score = np.where(n_letters > 0, 1 / share.sum(axis=1), 0.0)
        return [self.languages[b] if n else "und" for b, n in zip(best, n_letters)], score


def fit_language_parser(
    docs: DataFrame,
    rows_per_language: int = ROWS_PER_LANGUAGE,
    chars_per_language: int = CHARS_PER_LANGUAGE,
) -> CrossParser:
    """Build the automata from a bounded sample of labelled rows.

    ``docs`` has ``doc_id, text, lang``.  Of each language up to
    ``rows_per_language`` rows, picked by a hash of their id, give up to
    ``chars_per_language`` characters.  Rows without text or language are ignored.
    """
    rows = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    rows = rows.select("doc_id", "lang", F.substring("text", 1, chars_per_language // 4).alias("text"))
    texts: dict[str, str] = {}
    for row in labelled_sample(rows, "lang", "doc_id", rows_per_language):
        have = texts.get(row["lang"], "")
        texts[row["lang"]] = (have + "\n" + row["text"])[:chars_per_language]
    return CrossParser(texts)


def identify_languages(docs: DataFrame, parser: CrossParser) -> DataFrame:
    """Per row of ``docs``: ``doc_id, lang_pred, score``, from the whole text alone.

    ``score`` is a confidence from 0 to 1.  Null texts and texts without a
    letter get ``und`` and 0; with nothing to learn from, every row does.
    """
    shared = docs.sparkSession.sparkContext.broadcast(parser)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_chunks(batches):
            languages, score = shared.value.predict(texts)
            yield pa.RecordBatch.from_arrays([ids, pa.array(languages), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {id_type}, lang_pred string, score double")
