"""Fast repeated encoding with a byte-level BPE tokenizer file.

A byte-level BPE tokenizer starts a new pre-token at every single space that
separates two words, so a text's ids are the ids of its space-led pieces one
after the other.  Each distinct piece is encoded once by the ``tokenizers``
library and remembered in a bounded cache; texts that the rule does not cover
(runs of white space) are encoded whole.  The ids are always those of
``Tokenizer.encode(text, add_special_tokens=False)``.
"""

from __future__ import annotations

import re
from array import array

from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from petroledger.llm.batches import kept_in_worker

_WHITE_RUN = re.compile(r"\s\s")
# A Latin-letter word with optional ASCII punctuation behind it, alone or on
# both sides of a line break: its pre-tokens are the words, the runs of
# punctuation and the break.
_SIMPLE = re.compile(
    r"([A-Za-zÀ-ÖØ-öø-ɏ]+)([!-/:-@\[-`{-~]*)(?:(\n)([A-Za-zÀ-ÖØ-öø-ɏ]+)([!-/:-@\[-`{-~]*))?"
)
_CACHE_ENTRIES = 600_000


class PieceEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as bytes."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._model = self._tokenizer.model
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        # How the byte-level alphabet writes accented letters.
        alphabet = ByteLevel(add_prefix_space=False, use_regex=False)
        self._letters = {c: alphabet.pre_tokenize_str(chr(c))[0][0] for c in range(0xC0, 0x250)}
        self._marks: dict[str, bytes] = {"": b""}
        self._cache: dict[str, bytes] = {}

    def encode_whole(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of one text; empty for an empty text."""
        if _WHITE_RUN.search(text) or any(s in text for s in self._special):
            return self.encode_whole(text)
        first, *rest = text.split(" ")
        cache = self._cache
        try:
            tail = b"".join([cache[w] for w in rest])
        except KeyError:
            new = {w: self._piece(w) for w in rest if w not in cache}
            if len(cache) < _CACHE_ENTRIES:
                cache.update(new)
                tail = b"".join([cache[w] for w in rest])
            else:  # the frequent pieces are in by now; the others stay out
                tail = b"".join([cache.get(w) or new[w] for w in rest])
        return (self.encode_whole(first) if first else b"") + tail

    def _piece(self, piece: str) -> bytes:
        """Ids of a space followed by ``piece``."""
        simple = _SIMPLE.fullmatch(piece)
        if not simple:
            return self.encode_whole(" " + piece)
        word, mark, line_break, next_word, next_mark = simple.groups("")
        ids = (mark and self._cache.get(word)) or self._word("Ġ", word)
        if mark:
            ids += self._mark(mark)
        if line_break:
            ids += self._mark(line_break) + self._word("", next_word) + self._mark(next_mark)
        return ids

    def _word(self, lead: str, word: str) -> bytes:
        text = word if word.isascii() else word.translate(self._letters)
        return array("I", [t.id for t in self._model.tokenize(lead + text)]).tobytes()

    def _mark(self, mark: str) -> bytes:
        ids = self._marks.get(mark)
        if ids is None:
            ids = self.encode_whole(mark)
            if len(mark) <= 3:
                self._marks[mark] = ids
        return ids


def worker_encoder(tokenizer_json: str) -> PieceEncoder:
    """The encoder of this Python worker, built once per tokenizer."""
    return kept_in_worker((PieceEncoder, tokenizer_json), lambda: PieceEncoder(tokenizer_json))


def read_tokenizer(path: str) -> str:
    """The tokenizer file's JSON, read where the job is started and shipped to the executors."""
    with open(path, encoding="utf-8") as f:
        return f.read()
