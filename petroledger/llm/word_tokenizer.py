"""Fast repeated encoding with a tokenizer file that drops white space.

Such a tokenizer never joins text across white space, so a text's ids are those
of its space-separated pieces, one after the other.  Each distinct piece is
encoded once and remembered.  Most pieces are one Latin word with punctuation
around it; their ids are put together from the word's and the marks', which far
fewer calls of the ``tokenizers`` library provide.  Texts holding one of the
tokenizer's special strings, or a control character that only Python takes for
white space, are encoded whole.
"""

from __future__ import annotations

import re
from array import array

from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from petroledger.llm.batches import kept_in_worker

# Letters with one lower-case form each; apostrophes start tokens of their own
# and are left to the library.
_SIMPLE = re.compile(r"([!-&(-/:-@\[-`{-~]*)([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
_PIECES_KEPT = 600_000
_WORDS_KEPT = 400_000


class _Remembered(dict):
    """What ``compute`` gives for each key; the first ``limit`` keys are kept,
    among them all frequent ones."""

    def __init__(self, compute, limit: int):
        super().__init__()
        self._compute, self._limit = compute, limit

    def __missing__(self, key: str) -> bytes:
        value = self._compute(key)
        if len(self) < self._limit:
            self[key] = value
        return value


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as bytes."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._model = self._tokenizer.model
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._special += ["\x1c", "\x1d", "\x1e", "\x1f"]
        # How the byte-level alphabet writes accented letters.
        alphabet = ByteLevel(add_prefix_space=False, use_regex=False)
        self._letters = {c: alphabet.pre_tokenize_str(chr(c))[0][0] for c in range(0xC0, 0x100)}
        self._pieces = _Remembered(self._piece, _PIECES_KEPT)
        self._words = _Remembered(self._word, _WORDS_KEPT)
        self._marks = _Remembered(self._by_library, 10_000)

    def _by_library(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _word(self, word: str) -> bytes:
        text = word if word.isascii() else word.translate(self._letters)
        return array("I", [t.id for t in self._model.tokenize(text)]).tobytes()

    def _piece(self, piece: str) -> bytes:
        simple = _SIMPLE.fullmatch(piece)
        if not simple:
            return self._by_library(piece)
        before, word, after = simple.groups()
        ids = self._words[word.lower()]
        return self._marks[before] + ids + self._marks[after] if before or after else ids

    def encode(self, text: str) -> bytes:
        """Ids as ``Tokenizer.encode(text, add_special_tokens=False)`` gives them."""
        if any(s in text for s in self._special):
            return self._by_library(text)
        pieces = self._pieces
        return b"".join([pieces[p] for p in text.split()])


def worker_word_encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of this Python worker, built once per tokenizer."""
    return kept_in_worker((WordEncoder, tokenizer_json), lambda: WordEncoder(tokenizer_json))
