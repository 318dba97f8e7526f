"""Corpus queries on the stored tables, ordinary and odd, against plain statements of their results."""

import hashlib
import os
from array import array
from zlib import crc32

import pytest
from tokenizers import Tokenizer

from petroledger.llm import jobs
from tests.llm import expected


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01"])
def tables(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def texts(spark, folder, table="documents", key="doc_id"):
    return [(r[0], r[1]) for r in spark.read.parquet(f"{folder}/{table}.parquet").select(key, "text").collect()]


def token_ids(text):
    file = os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)
    token_ids.tokenizer = getattr(token_ids, "tokenizer", None) or Tokenizer.from_file(file)
    return token_ids.tokenizer.encode(text or "", add_special_tokens=False).ids


def checksum(ids):
    return crc32(array("I", ids).tobytes())


def test_contamination(spark, tables):
    want = expected.contamination(texts(spark, tables), texts(spark, tables, "benchmark", "item_id"))
    for r in jobs.benchmark_contamination(spark, tables).collect():
        n_words, n_hit, items = want.pop(r.doc_id)
        digest = hashlib.sha256(",".join(items).encode()).hexdigest()
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256) == (n_words, n_hit, len(items), digest)
        assert r.contaminated == (n_hit > 0 and 20 * n_hit >= n_words)
    assert not want


def test_exact_duplicates(spark, tables):
    got = {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in jobs.exact_duplicate_documents(spark, tables).collect()}
    assert got == expected.exact_groups(texts(spark, tables))


def test_near_duplicates(spark, tables):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jobs.near_duplicate_documents(spark, tables).collect()}
    assert got == expected.near_duplicate_classes(texts(spark, tables))


def test_token_files(spark, tables):
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in jobs.document_token_files(spark, tables).collect()}
    start = 0
    for doc_id, text in sorted(texts(spark, tables)):
        ids = [*token_ids(text), 2]
        assert got.pop(doc_id) == (start, len(ids), checksum(ids))
        start += len(ids)
    assert not got


def test_packing(spark, tables):
    pieces, sequences = {}, {}
    for r in jobs.packed_documents(spark, tables).collect():
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    for doc_id, text in texts(spark, tables):
        ids, at = [*token_ids(text), 1], 0
        for r in sorted(pieces.pop(doc_id), key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), checksum(ids[at : at + r.length]))
            at += r.length
        assert at == len(ids)
    assert not pieces
    total = 0
    for rows in sequences.values():
        at = 0
        for r in sorted(rows, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 2048
        total += at
    assert len(sequences) * 2048 <= 1.05 * total


def test_shards(spark, tables):
    rows = jobs.document_shards(spark, tables).collect()
    assert len(rows) == len(texts(spark, tables))
    assert all(r.grown_shard in (r.shard, 8) for r in rows)
    for shard in range(8):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
        assert 0.5 < 8 * len(slots) / len(rows) < 1.6


def test_likelihoods(spark, tables):
    want = expected.unigram_scores(texts(spark, tables), lambda d: expected.remainder(d, 5) == 1)
    for r in jobs.document_likelihoods(spark, tables).collect():
        n_tokens, n_known, total, base = want.pop(r.doc_id)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (n_tokens, n_known, total)
        assert r.base_score == pytest.approx(base)
        assert r.score <= 0
    assert not want


def test_languages_of_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    lang = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    held_out = [r for r in jobs.document_languages(spark, folder).collect() if r.held_out]
    assert sum(r.lang_pred == lang[r.doc_id] for r in held_out) >= 0.97 * len(held_out)


def test_toxicity_of_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    toxic = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    held_out = [r for r in jobs.document_toxicity(spark, folder).collect() if r.held_out and r.doc_id in toxic]
    right = [r.predicted == toxic[r.doc_id] for r in held_out]
    caught = [r.predicted == 1 for r in held_out if toxic[r.doc_id] == 1]
    assert sum(right) >= 0.97 * len(right)
    assert sum(caught) >= 0.85 * len(caught)
