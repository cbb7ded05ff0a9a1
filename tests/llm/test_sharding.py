import zlib
from collections import Counter

from eventide.llm import sharding


def test_counts_differ_by_one_and_slots_have_no_gaps(spark):
    rows = [(i, "text %d" % i) for i in range(997)] + [(3, "text 3"), (3, None), (None, ""), (None, "ÿ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "*", "'x' as size", "1 as segment", "2 as shard")
    got = sharding.shard_documents(docs, 40).collect()
    counts = Counter(r.shard for r in got)
    assert len(got) == 1001 and set(counts.values()) == {25, 26}
    assert {(r.shard, r.slot) for r in got} == {(s, i) for s, n in counts.items() for i in range(n)}
    assert {(r["size"], r.text_crc32) for r in got if r.doc_id is None} == {
        (16, 0), (18, zlib.crc32("ÿ".encode()))}


def test_one_more_shard_moves_few_rows(spark):
    keys = spark.range(50_000).withColumnRenamed("id", "key")
    before = {r.key: r.shard for r in sharding.shard_rows(keys, 40, "key").collect()}
    after = {r.key: r.shard for r in sharding.shard_rows(keys, 41, "key").collect()}
    moved = sum(before[k] != after[k] for k in before) / len(before)
    assert 1 / 41 - 0.001 <= moved < 0.06


def test_no_rows(spark):
    assert sharding.shard_documents(
        spark.createDataFrame([], "doc_id long, text string"), 40).count() == 0
