import random

import numpy as np

from eventide.llm import quality


def texts(draw, n):
    """Made-up plain texts and shouted ones; host 'bad' has mostly the latter."""
    words = ["".join(draw.choices("abcdefghij", k=draw.randrange(2, 9))) for _ in range(500)]
    for i in range(n):
        host = draw.choice(["fine", "fine", "bad", None])
        good = draw.random() < (0.2 if host == "bad" else 0.95)
        text = " ".join(draw.choices(words, k=draw.randrange(5, 90)))
        yield i, text if good else text.upper().replace(" ", "!! "), host, "en", good


def test_held_out_texts_are_judged_right_and_hosts_differ(spark):
    rows = list(texts(random.Random(6), 1200))
    odd = [(9001, None, None, None, True), (9002, "", "lone", "en", True), (9003, "a b " * 50_000, "fine", "en", True)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, source string, lang string, good boolean")
    labels = spark.createDataFrame(
        [(r[0], int(r[4])) for r in rows if r[0] % 2] + [(2, None), (1, int(rows[1][4]))], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality.judge_quality(docs.withColumnRenamed("good", "score"), labels).collect()}
    assert len(got) == 1203
    assert np.mean([got[i].kept == good for i, _, _, _, good in rows if got[i].held_out]) > 0.98
    share = {h: np.mean([got[i].site_share for i, _, host, _, _ in rows if host == h]) for h in ("fine", "bad", None)}
    assert share["bad"] < 0.4 < 0.8 < min(share["fine"], share[None])
    assert 0.3 < got[9002].site_share < 0.95  # a lone text's site is expected to be like the others


def test_without_labels_all_are_kept(spark):
    docs = spark.createDataFrame([(1, "a", "s", "en"), (2, None, None, None)],
                                 "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    assert [r.kept for r in quality.judge_quality(docs, labels).collect()] == [True, True]
    assert quality.judge_quality(docs.limit(0), labels).count() == 0
