"""Operators on empty tables and on rows with nulls, repeats and clashing extra columns."""

import pytest

from petroledger.llm import decontamination, exact_dedup, html_text, jaccard_join, jobs, packing, sharding

SCHEMA = "doc_id long, text string, id long, shard int, node string, count long"
ROWS = [
    (1, None, 5, 1, "a", 1), (2, "", 5, 1, "a", 1), (3, "one two", 5, 1, None, 1), (3, "one two", 5, 1, "a", None),
    (4, " one\ttwo ", None, None, None, None), (None, "three", 1, 1, "a", 1), (5, "é" * 5000, 1, 1, "a", 1),
]


@pytest.fixture(params=["empty", "odd"])
def docs(spark, request):
    return spark.createDataFrame(ROWS if request.param == "odd" else [], SCHEMA)


def test_every_row_is_reported(spark, docs):
    items = spark.createDataFrame([(1, "one two"), (None, None), (2, "")], "item_id long, text string")
    n = docs.count()
    assert exact_dedup.exact_duplicates(docs).count() == n
    found = decontamination.contamination(docs, items).collect()
    assert len(found) == n
    assert all(r.n_hit == (2 if r.doc_id in (3, 4) else 0) for r in found)
    assert jaccard_join.near_duplicate_classes(docs).count() == n
    placed = sharding.assign_shards(docs, sharding.shard_tree(1)).collect()
    assert sorted(r.slot for r in placed) == list(range(n))
    packed = packing.pack_documents(docs, jobs.default_tokenizer(), end_id=1).collect()
    assert sum(r.start == 0 for r in packed) == n


def test_pages(spark):
    pages = spark.createDataFrame([(1, None, None), (2, "u", ""), (3, "u", "<p>a &amp; b<script>x")], "page_id long, url string, html string")
    assert [r.text for r in html_text.extract_main_text(pages).orderBy("page_id").collect()][:2] == ["", ""]
    assert html_text.extract_main_text(pages.limit(0)).count() == 0
