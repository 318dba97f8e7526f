"""Collocations, source divergence and best-fit packing against plain statements of their results."""

import os
import random
import re
from array import array
from collections import Counter, defaultdict
from zlib import crc32

import pytest
from tokenizers import Tokenizer

from petroledger.llm import collocations, jobs, length_packing, source_divergence
from petroledger.llm.word_tokenizer import WordEncoder

SCHEMA = "doc_id long, text string, lang string, source string"
# Made up for the test: nulls, repeated rows, ties and words of one letter.
ODD = [
    (1, "a b a b a b, A B\tc. a b", "x", "s"), (1, "a b a b a b, A B\tc. a b", "x", "s"), (None, "É é b;É", "x", None),
    (3, None, None, "t"), (4, "", "x", "u"), (5, "a b c a b c\na b c", None, None), (6, "b a " * 3000, "x", "t"),
]


@pytest.fixture(params=["odd", "empty", "sf0.01"])
def docs(spark, request):
    if request.param == "sf0.01":
        return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    rows = [(*r, r[0], "extra") for r in ODD] if request.param == "odd" else []
    return spark.createDataFrame(rows, SCHEMA + ", n long, rank string")


def rows(docs):
    return [tuple(r) for r in docs.select("doc_id", "text", "lang", "source").collect()]


def lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def plain_collocations(texts, min_count, top):
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang, _ in texts:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, 6):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        covered = {
            p[i : i + size]
            for p, a in candidates.items() for size in range(2, len(p)) for i in range(len(p) - size + 1)
            if a >= f[p[i : i + size]]
        }
        found = []
        for p, a in candidates.items():
            if p not in covered:
                score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(result)


@pytest.mark.parametrize("min_count, top", [(3, 50), (20, 2000)])
def test_collocations(docs, min_count, top):
    got = sorted(tuple(r) for r in collocations.collocations(docs, min_count, top).collect())
    assert got == plain_collocations(rows(docs), min_count, top)


def plain_divergence(texts, min_documents, top):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in texts:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    result = []
    for lang in documents:
        kept = [t for t, n in documents[lang].items() if n >= min_documents]
        groups = {s: c for (of, s), c in counts.items() if of == lang}

        def shares(found):
            total = sum(found[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 1_000_000_000 * (found[t] + 5) // total for t in kept}

        p, q = {s: shares(c) for s, c in groups.items()}, shares(sum(groups.values(), Counter()))
        for s in groups:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in groups if o != s]
            terms = [(q[t] - p[s][t], t.encode()) for t in kept if groups[s][t] and p[s][t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                result += [(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)]
    return sorted(result)


@pytest.mark.parametrize("min_documents, top", [(2, 3), (30, 50)])
def test_source_divergence(docs, min_documents, top, monkeypatch):
    monkeypatch.setattr(source_divergence, "_POSTINGS_PER_BLOCK", 2000)
    got = sorted(tuple(r) for r in source_divergence.source_divergence(docs, min_documents, top).collect())
    assert got == plain_divergence(rows(docs), min_documents, top)


def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], jobs.WORD_TOKENIZER_FILE)


@pytest.mark.parametrize("capacity", [7, 4096])
def test_best_fit_packing(docs, capacity):
    packed = length_packing.best_fit_pack(docs, jobs.default_tokenizer(jobs.WORD_TOKENIZER_FILE), 1, capacity).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file())
    want, sizes = Counter(), []
    for doc_id, text, *_ in rows(docs):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), capacity)):
            part = ids[start : start + capacity]
            want[doc_id, piece, start, len(part), crc32(array("I", part).tobytes())] += 1
            sizes.append(len(part))
    assert Counter((r.doc_id, r.piece, r.start, r.length, crc32(r.ids)) for r in packed) == want
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= capacity


def test_plan_equals_best_fit_of_single_pieces():
    draw = random.Random(5)
    for _ in range(200):
        capacity = draw.choice([1, 5, 16, 64])
        counts = {draw.randint(1, capacity): draw.randint(1, 30) for _ in range(draw.randint(1, 10))}
        used = {
            s.sequence + i // s.each
            for length, n in counts.items()
            for i, s in _places(sorted(s for s in length_packing.plan_slots(counts, capacity) if s.length == length), n)
        }
        rooms = []
        for size in sorted((length for length, n in counts.items() for _ in range(n)), reverse=True):
            fitting = [i for i, room in enumerate(rooms) if room >= size]
            if fitting:
                rooms[min(fitting, key=rooms.__getitem__)] -= size
            else:
                rooms.append(capacity - size)
        assert len(used) == len(rooms)


def _places(slots, n):
    """Each piece's slots and its number among those that take them."""
    for rank in range(n):
        slot = [s for s in slots if s.rank <= rank][-1]
        yield rank - slot.rank, slot


def test_word_encoder_equals_the_library():
    encoder, tokenizer = WordEncoder(jobs.default_tokenizer(jobs.WORD_TOKENIZER_FILE)), Tokenizer.from_file(tokenizer_file())
    # Made up for the test: texts that could break the rule of one piece per space.
    for text in ["It's 'TWAS (so)!", "É é ́a", "x\x1cy\x85z w", "<|endoftext|> a", "ΣΑΣ İß µ", "!!!word???", "12a b34", "\n a\tb ", ""]:
        assert encoder.encode(text) == array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes(), text
