import random
import re
from collections import Counter

import numpy as np

from eventide.llm import outliers

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    times = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if times[run] > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(repeated))


def test_counts_and_verdicts(spark):
    draw = random.Random(12)
    words = ["".join(draw.choices("abcdefgh", k=draw.randrange(2, 9))) for _ in range(300)]
    rows = [(i, " ".join(draw.choices(words, k=draw.randrange(15, 150))), draw.choice(["x", "y", None]))
            for i in range(600)]
    rows += [(1000 + i, " ".join(w + "$$$" for w in draw.choices(words, k=60)), "x") for i in range(20)]
    odd = ["a b c d e a b c d e", "a a a a a a a a", "one\n\none\n \n one", "\x0bé\x1f 日本 x\r\n#", "", None,
           "w " * 60_000, " ".join(map(str, range(40))) + " 1 2 3 4 5 6"]
    rows += [(2000 + i, t, None) for i, t in enumerate(odd)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr(
        "*", "source as lang", "'x' as site", "1 as n_words")
    got = {r.doc_id: r for r in outliers.apply_quality_rules(docs).collect()}
    for doc_id, text, _ in rows:
        r = got[doc_id]
        counts = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert counts == plain_counts(text), text
        assert r.base_failed == (counts[0] < 10 or 100 * counts[4] > 20 * counts[0])
        assert not (r.base_failed and r.kept)
    assert all(got[i].kept for i in range(600))
    assert not any(got[1000 + i].kept for i in range(20))


def test_distance_is_that_of_the_inverse_covariance(spark):
    draw = np.random.default_rng(3)
    x, mean, root = draw.normal(size=4), draw.normal(size=4), draw.normal(size=(4, 4))
    cov = root @ root.T
    row = {f"x_{i}": float(x[i]) for i in range(4)} | {f"m_{i}": float(mean[i]) for i in range(4)} | {
        f"c_{i}{j}": float(cov[i, j]) for i in range(4) for j in range(i + 1)}
    got = outliers.cholesky(spark.createDataFrame([row])).select(outliers.squared_distance()).first()[0]
    assert np.isclose(got, (x - mean) @ np.linalg.solve(cov, x - mean))


def test_no_usual_rows(spark):
    docs = spark.createDataFrame([(1, None, "a", None)], "doc_id long, text string, lang string, source string")
    assert [r.kept for r in outliers.apply_quality_rules(docs).collect()] == [False]
    assert outliers.apply_quality_rules(docs.limit(0)).count() == 0


def made_up_site(draw, clean, junk, junk_words, junk_every):
    """Clean texts, and junk with a symbol at every ``junk_every``-th word, all made up for the test."""
    words = ["".join(draw.choices("abcdefgh", k=draw.randrange(2, 9))) for _ in range(300)]
    rows = [(i, " ".join(draw.choices(words, k=draw.randrange(40, 150)))) for i in range(clean)]
    return rows + [(10_000 + i, " ".join(w + "$" * (k % junk_every == 0) for k, w in enumerate(
        draw.choices(words, k=junk_words)))) for i in range(junk)]


def kept_ids(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as lang", "'x' as source")
    return {r.doc_id for r in outliers.apply_quality_rules(docs).where("kept").collect()}


def test_junk_heavy_site(spark):
    assert kept_ids(spark, made_up_site(random.Random(6), 600, 400, 120, 1)) == set(range(600))


def test_short_junk_texts(spark):
    assert kept_ids(spark, made_up_site(random.Random(7), 600, 10, 60, 3)) == set(range(600))
