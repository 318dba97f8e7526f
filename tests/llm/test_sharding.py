"""Shard placement: growth moves rows only into the new shard; slots are gapless."""

from __future__ import annotations

from pyspark.sql import functions as F

from petroledger.llm import sharding


def test_every_further_shard_takes_rows_only_into_itself(spark):
    counts = range(8, 21)
    placed = spark.range(20_000).select(
        *[sharding.place(F.col("id"), sharding.shard_tree(n)).alias(f"of_{n}") for n in counts]
    )
    moved_elsewhere = [
        F.count_if((F.col(f"of_{n + 1}") != F.col(f"of_{n}")) & (F.col(f"of_{n + 1}") != n)).alias(f"to_{n + 1}")
        for n in counts[:-1]
    ]
    share = F.count_if(F.col("of_20") == 19).alias("newest")
    row = placed.agg(*moved_elsewhere, share).first().asDict()
    assert 0.8 < row.pop("newest") * 20 / 20_000 < 1.2
    assert set(row.values()) == {0}


def test_columns_with_internal_names_and_odd_keys(spark):
    rows = [(1, 5, "a", 0), (1, 5, "a", 0), (None, 6, None, 1), (None, 7, "", 2), (9, None, "x", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, chunk long, `row` string, nth long")
    got = sharding.assign_shards(docs, sharding.shard_tree(8))
    assert got.columns == ["doc_id", "chunk", "row", "nth", "shard", "slot"]
    found = got.collect()
    assert sorted(map(repr, (tuple(r)[:4] for r in found))) == sorted(map(repr, rows))
    for shard in {r.shard for r in found}:
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.assign_shards(docs.limit(0), sharding.shard_tree(8)).count() == 0
