import random

import numpy as np

from eventide.llm import language
from eventide.llm.language import LanguageFilters

SYLLABLES = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ung", "ein", "ch"], "cc": ["é", "eau", "ou", "qu"]}


def invented(draw, name, words):
    """Words made up for the test from a language's syllables."""
    return " ".join("".join(draw.choices(SYLLABLES[name], k=draw.randrange(1, 5))) for _ in range(words))


def test_held_out_texts_are_recognised(spark):
    draw = random.Random(2)
    rows = [(i, invented(draw, name, draw.randrange(3, 200)), name)
            for i in range(600) for name in [draw.choice("abc") * 2]]
    odd = [(9001, None, "aa"), (9002, "", "bb"), (9003, "123 !?", None), (9004, "ka to mi " * 40_000, None),
           (None, "ungein", None), (9005, "\0 \0", "zz"), (9006, "x 1", None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string").selectExpr(
        "*", "1 as score", "'x' as found")
    got = {r.doc_id: r for r in language.identify_languages(docs).collect()}
    checked = [got[i].lang_pred == name for i, _, name in rows if got[i].held_out]
    assert len(checked) > 80 and np.mean(checked) > 0.98
    assert [got[i].lang_pred for i in (9001, 9002, 9003, 9004, None)] == ["und", "und", "und", "aa", "bb"]
    assert got[9006].lang_pred in SYLLABLES and got[9006].score == 0
    assert all(0 <= r.score <= 1 for r in got.values())


def test_rare_language_is_learnt_whole(spark):
    draw = random.Random(4)
    rows = [(i, invented(draw, "aa", 20), "aa") for i in range(2000)]
    rows += [(5000 + i, invented(draw, "bb", 200), "bb") for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    filters = language.learn_languages(docs, most_texts=100)
    assert filters.languages == ["aa", "bb"] and filters.usual == 0
    names, scores = filters.decide([r[1] for r in rows[2000:]])
    assert names == ["bb"] * 5 and min(scores) > 0.99


def test_filters_of_many_languages():
    draw = np.random.default_rng(1)
    grams = {f"l{i:03}": draw.integers(0, 1 << 63, 300).astype(np.uint64) for i in range(130)}
    filters = LanguageFilters.of(grams)
    assert filters.masks.shape[0] == 3
    for i, name in enumerate(sorted(grams)):
        held = np.bitwise_and.reduce(
            [filters.masks[i // 64][p] for p in filters.places(grams[name], filters.masks.shape[1])])
        assert ((held >> np.uint64(i % 64)) & np.uint64(1)).all()


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b", None)], "doc_id long, text string, lang string")
    assert language.identify_languages(docs).first().lang_pred == "und"
    assert language.identify_languages(docs.limit(0)).count() == 0
