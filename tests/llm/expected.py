"""Plain-Python statements of what the corpus operators return, for small tables."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from math import log10
from zlib import crc32

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def contamination(docs, items, window=13):
    """{doc_id: (n_words, n_hit, item ids)} by trying every window at every place."""
    windows = defaultdict(set)
    for item_id, text in items:
        words = WORD.findall((text or "").translate(UPPER))
        size = min(window, len(words))
        for at in range(len(words) - size + 1 if words else 0):
            windows[tuple(words[at : at + size])].add(str(item_id))
    sizes = {len(w) for w in windows}
    found = {}
    for doc_id, text in docs:
        words, hit, ids = WORD.findall((text or "").translate(UPPER)), set(), set()
        for size in sizes:
            for at in range(len(words) - size + 1):
                key = tuple(words[at : at + size])
                if key in windows:
                    hit.update(range(at, at + size))
                    ids |= windows[key]
        found[doc_id] = (len(words), len(hit), sorted(ids))
    return found


def exact_groups(docs):
    """{doc_id: (keep_id, group size, digest)}."""
    groups = defaultdict(list)
    for doc_id, text in docs:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id))
    return {
        doc_id: (min(rows)[1], len(rows), hashlib.sha256(norm.encode()).hexdigest())
        for norm, rows in groups.items()
        for _, doc_id in rows
    }


def shingles(text, size=5):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def near_duplicate_classes(docs, percent=75):
    """{doc_id: (set size, smallest linked id)} by comparing all pairs that share a shingle."""
    sets = {doc_id: shingles(text) for doc_id, text in docs}
    holders = defaultdict(list)
    for doc_id, own in sets.items():
        for s in own:
            holders[s].append(doc_id)
    top = {d: d for d in sets}

    def root(d):
        while top[d] != d:
            d = top[d]
        return d

    for a, own in sets.items():
        for b, common in Counter(b for s in own for b in holders[s] if b > a).items():
            if 100 * common >= percent * (len(own) + len(sets[b]) - common):
                x, y = sorted((root(a), root(b)))
                top[y] = x
    return {d: (len(own), root(d)) for d, own in sets.items()}


def unigram_scores(docs, held_out):
    """{doc_id: (n_tokens, n_known, train_tokens, base score)}."""
    tokens = {d: [*(text or "").encode().lower().split(), None] for d, text in docs}
    counts = Counter(t for d, own in tokens.items() if not held_out(d) for t in own)
    total = sum(counts.values())
    base = total + 0.5 * (len(counts) + 1)
    return {
        d: (len(own), sum(counts[t] > 0 for t in own), total, sum(log10((counts[t] + 0.5) / base) for t in own))
        for d, own in tokens.items()
    }


def remainder(doc_id, parts):
    return crc32(str(doc_id).encode()) % parts
