import numpy as np

from eventide.llm import mixing


def test_targets_stop_at_three_times_the_source():
    targets = mixing.word_targets([100, 10, 1000, 0], [5, 2, 1, 5])
    assert targets[:2] == [300.0, 30.0] and targets[3] == 0
    assert np.isclose(sum(targets), 1110)


def test_blocks_are_dealt_exactly():
    quotas = np.array([700, 1, 299, 24])
    dealt = mixing.split_blocks(quotas, 0, 7)
    assert dealt.shape == (7, 4) and (dealt.sum(axis=0) == quotas).all()
    assert dealt.sum(axis=1).max() - dealt.sum(axis=1).min() <= 3


def documents(spark):
    rows = [(i, "word " * (i % 9), ["a", "b", None][i % 3] if i % 2 else "hot") for i in range(3000)]
    rows += [(5000, None, "a"), (5001, "x", "lone"), (5001, "x", "lone"), (5002, None, "empty")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr(
        "*", "'x' as size", "1 as part", "2 as shard")


def test_words_taken_meet_the_targets_and_repeat(spark):
    docs = documents(spark)
    got = mixing.mixed_words(docs).collect()
    assert len(got) == 3004
    by_target = {}
    for r in got:
        assert 0 <= r.taken <= 3 * r.size and bool(r.taken) == bool(r.shards)
        by_target.setdefault((r.target, r.source_size), []).append(r.taken)
    for (target, _), taken in by_target.items():
        assert sum(taken) == round(target)
    again = mixing.mixed_words(docs.repartition(5)).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))


def test_mixed_documents_keep_their_columns(spark):
    docs = documents(spark)
    mix = mixing.mixed_documents(docs)
    assert mix.schema == docs.schema
    # Whole documents of up to 8 words: each source misses its target by half of one at most.
    words = dict(mix.groupBy("source").agg({"text": "count"}).select("source", "count(text)").collect())
    assert set(words) == {"a", "b", None, "hot", "lone"}
    words = mix.selectExpr("sum(regexp_count(text, 'word|x'))").first()[0]
    assert abs(words - sum(r.taken for r in mixing.mixed_words(docs).collect())) <= 4 * 5
    assert mixing.mixed_documents(docs.limit(0)).count() == 0
