from collections import Counter

from pyspark.sql import functions as F

from surgeplane.llm import sharding, tables


def test_shards_are_equal_gapless_and_match_the_mixture(documents, monkeypatch):
    monkeypatch.setattr(sharding, "bucket_count", lambda rows: tables.bucket_count(rows, 50))
    docs = documents([(i, f"text {i}", "hot" if i % 3 else f"s{i % 4}") for i in range(1_000)])
    rows = sharding.interleave_shards(docs, 7).collect()
    sizes = Counter(r.shard for r in rows)
    assert len(rows) == 1_000 and set(sizes) == set(range(7))
    assert max(sizes.values()) - min(sizes.values()) <= 1
    for shard in range(7):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sizes[shard]))
    for source, total in Counter(r.source for r in rows).items():
        for shard in range(7):
            own = sum(r.source == source and r.shard == shard for r in rows)
            assert abs(own - total / 7) <= 2
    again = sharding.interleave_shards(docs.repartition(5), 7)
    assert {(r.doc_id, r.shard, r.slot) for r in again.collect()} == {(r.doc_id, r.shard, r.slot) for r in rows}


def test_odd_rows_keep_their_columns(documents, odd_rows):
    docs = documents(odd_rows)
    out = sharding.interleave_shards(docs, 4)
    assert out.columns == [*docs.columns, "shard", "slot"]
    assert out.drop("shard", "slot").exceptAll(docs).isEmpty() and out.count() == len(odd_rows)
    assert out.select("shard", "slot").distinct().count() == len(odd_rows)


def test_an_empty_table_and_existing_shard_columns(documents):
    assert sharding.interleave_shards(documents([])).isEmpty()
    out = sharding.interleave_shards(documents([(1, "a")]).withColumn("shard", F.lit("old")), 3)
    assert [(r.shard, r.slot) for r in out.collect()] == [(0, 0)]
