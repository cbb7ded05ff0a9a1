import random

import numpy as np

from eventide.llm import toxicity


def test_held_out_toxic_texts_score_high_and_clean_ones_low(spark):
    # Neutral stand-ins, made up for the test, take the place of insults.
    draw = random.Random(8)
    plain = ["".join(draw.choices("abcdefghij", k=6)) for _ in range(400)]
    rude = ["xylophon", "zzgrumpf", "wurzelzwerg", "quoxquox"]
    rows, labels = [], []
    for i in range(1500):
        bad = draw.random() < 0.15
        words = draw.choices(plain, k=draw.randrange(5, 80))
        if bad:
            words[1:3] = draw.sample(rude, 3)
        rows.append((i, " ".join(words), bad))
        if draw.random() < 0.5:
            labels.append((i, int(bad)))
    labels += [(3, None), labels[0]]
    docs = spark.createDataFrame(
        rows + [(9001, None, False), (9002, "", False), (9003, "abc " * 100_000, False)],
        "doc_id long, text string, bad boolean")
    got = {r.doc_id: r for r in toxicity.score_toxicity(
        docs.withColumnRenamed("bad", "score"),
        spark.createDataFrame(labels, "doc_id long, toxic int")).collect()}
    held = [(bad, got[i].predicted) for i, _, bad in rows if got[i].held_out]
    assert np.mean([p for b, p in held if b]) > 0.95
    assert np.mean([p for b, p in held if not b]) < 0.01
    assert [got[i].predicted for i in (9001, 9002, 9003)] == [0, 0, 0]
    assert all(0 <= r.score <= 1 for r in got.values())


def test_no_examples(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    assert max(r.score for r in toxicity.score_toxicity(docs, labels).collect()) < 1e-9
    assert toxicity.score_toxicity(docs.limit(0), labels.limit(0)).count() == 0
