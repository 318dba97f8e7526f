"""Near-duplicate classes of a group whose members differ by ever more words."""

from __future__ import annotations

import random

import numpy as np

from petroledger.llm import jaccard_join
from tests.llm import expected


def _edited(words, edits, rng):
    words = list(words)
    for at in rng.sample(range(len(words)), edits):
        words[at] = rng.choice(["shared1", "shared2", f"own{rng.random()}"])
    return words


def test_group_of_near_copies_around_one_text(spark):
    """Made-up texts: copies with 0 to 12 replaced words, some cut or joined with a common passage."""
    rng = random.Random(5)
    base = [f"w{rng.randrange(4000)}" for _ in range(150)]
    passage = [f"p{i}" for i in range(40)]
    docs = []
    for i in range(420):
        words = _edited(base, i % 13, rng)
        if i % 7 == 0:
            words = words[: 105 + i % 40]
        if i % 11 == 0:
            words += passage[: i % 41]
        docs.append((i, " ".join(words)))
    docs += [(1000 + i, " ".join(_edited(_edited(base, 8, random.Random(3)), i % 4, rng))) for i in range(30)]
    docs += [(2000 + i, " ".join([f"x{i}-{j}" for j in range(15 + i)] + passage)) for i in range(60)]
    got = {
        r.doc_id: (r.n_shingles, r.component_id)
        for r in jaccard_join.near_duplicate_classes(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    }
    want = expected.near_duplicate_classes(docs)
    assert got == want
    assert len({c for _, c in want.values()}) > 50


def test_parities_differ_by_no_more_than_the_sets():
    rng = np.random.default_rng(2)
    base = rng.integers(-(2**62), 2**62, 400)
    sets = [np.unique(np.append(base[k % 5 :: 1 + k % 3], rng.integers(0, 2**62, k))) for k in range(40)]
    found = jaccard_join.bin_parities(np.concatenate(sets), np.cumsum([0, *map(len, sets)]), rows_at_once=7)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            bits = sum(int(x).bit_count() for x in (found[i] ^ found[j]).view(np.uint64))
            apart = len(np.setxor1d(a, b))
            assert bits <= apart
            assert apart > 60 or bits >= 0.7 * apart


def test_unlike_members_of_a_large_group_are_not_compared_pair_by_pair(spark, monkeypatch):
    """Made-up texts: 300 variants of one text, hardly any two of them similar enough."""
    rng = random.Random(8)
    base = [f"w{i}" for i in range(150)]
    docs = [(i, " ".join(_edited(base, 5 if i % 3 else 9, rng))) for i in range(300)]
    compared = []
    overlaps = jaccard_join._overlaps

    def counted(pairs, sets):
        compared.append(pairs.count())
        return overlaps(pairs, sets)

    monkeypatch.setattr(jaccard_join, "_overlaps", counted)
    found = jaccard_join.near_duplicate_classes(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected.near_duplicate_classes(docs)
    _, after_anchors = compared
    assert after_anchors < len(docs)
