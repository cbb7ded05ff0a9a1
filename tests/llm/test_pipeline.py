import random

import corpus_pipeline


def test_each_stage_keeps_clean_documents(spark, scratch_dir):
    # Documents made up for the test, with copies, shouting and empty texts.
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdefgh", k=draw.randrange(2, 9))) for _ in range(2000)]
    clean = [(i, " ".join(draw.choices(words, k=draw.randrange(20, 90))), "aa", f"s{i % 3}") for i in range(300)]
    copies = [(1000 + i, clean[i][1], "aa", "s1") for i in range(30)]
    loud = [(2000 + i, " ".join(w.upper() + "!!" for w in draw.choices(words, k=50)), "aa", "s0") for i in range(60)]
    odd = [(3000, None, None, None), (3001, "", "aa", "s0"), (3002, "12 34", "aa", None)]
    documents = spark.createDataFrame(
        clean + copies + loud + odd, "doc_id long, text string, lang string, source string").selectExpr(
        "*", "length(text) as n_chars")
    documents.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(r[0], 1) for r in clean] + [(r[0], 0) for r in loud], "doc_id long, quality int") \
        .write.parquet(f"{scratch_dir}/labels.parquet")
    kept, schema = documents, documents.schema
    left = [{r[0] for r in clean + copies + loud}, {r[0] for r in clean + copies}, {r[0] for r in clean}]
    for (_, stage), ids in zip(corpus_pipeline.STAGES, left):
        kept = stage(spark, kept, scratch_dir)
        assert kept.schema == schema and {r.doc_id for r in kept.select("doc_id").collect()} == ids
    encoded = corpus_pipeline.run(spark, scratch_dir)
    assert {r.doc_id for r in encoded.collect()} <= left[2]
    assert encoded.where("length(ids) > 0").count() == encoded.count() > 250
    texts = {r.doc_id: r.text for r in documents.collect()}
    assert all(r.text == texts[r.doc_id] for r in encoded.collect())
