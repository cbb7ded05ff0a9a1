"""The audit equals one worked out term by term in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from eventide.llm import divergence

WORDS = ["alpha", "Beta", "γάμμα", "x", "É", "zed", "the", "of", "one", "word"]


def terms(text: str | None) -> list[str]:
    found = re.findall(r"[A-Za-z\u0080-\U0010FFFF]+", text or "")
    return ["".join(c.lower() if c.isascii() else c for c in t) for t in found]


def by_value(items: list[tuple[str, int]]) -> list[tuple[str, int, int]]:
    ordered = sorted(items, key=lambda i: (-i[1], i[0].encode()))
    return [(item, value, rank) for rank, (item, value) in enumerate(ordered, 1)]


def expected(rows: list[tuple], least: int) -> set[tuple]:
    texts = [(lang or "", source or "", terms(text)) for text, lang, source in rows]
    found = set()
    for lang in {t[0] for t in texts}:
        mine = [t for t in texts if t[0] == lang]
        documents = Counter(t for _, _, words in mine for t in set(words))
        kept = [t for t, n in documents.items() if n >= least]

        def shares(some: list[tuple]) -> tuple[Counter, dict[str, int]]:
            counts = Counter(t for _, _, words in some for t in words if t in kept)
            total = counts.total() + 2 * len(kept)
            return counts, {t: 1 + 10**9 * (counts[t] + 2) // total for t in kept}

        def value(p: int, q: int) -> int:
            return (p - q) ** 2 // (p + q)

        _, overall = shares(mine)
        groups = {s: shares([t for t in mine if t[1] == s]) for s in {t[1] for t in mine}}
        for source, (counts, p) in groups.items():
            pairs = [(s, sum(value(p[t], q[t]) for t in kept)) for s, (_, q) in groups.items() if s != source]
            found |= {(lang, source, "pair", *r) for r in by_value(pairs)}
            own = [(t, value(p[t], overall[t])) for t in kept if counts[t] and p[t] > overall[t]]
            found |= {(lang, source, "term", *r) for r in by_value(own)[:10]}
    return found


def corpus(size: int) -> list[tuple]:
    draw = random.Random(3)
    rows = [(None, None, None), ("", "en", "silent"), ("12 34 --", "en", "silent"), ("rare", "xx", "a"), ("rare", "xx", "b")]
    for _ in range(size):
        source = draw.choice(["a", "b", "é", None, "a"])
        favoured = WORDS if source != "a" else WORDS[:4] + ["many" + c for c in "abcdefghijklmnop"]
        text = draw.choice([" ", "\n", ", ", "7"]).join(draw.choices(favoured, k=draw.randint(0, 30)))
        rows.append((text, draw.choice(["en", "fr", None]), source))
    return rows + rows[-3:]


def test_audit_matches_plain_python(spark):
    rows = corpus(400)
    table = spark.createDataFrame([(*r, 1, "t") for r in rows], "text string, lang string, source string, n long, term string")
    found = divergence.audit_sources(table).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == expected(rows, 10)


def test_many_documents_name_a_term_once():
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 40, "source": ["a"] * 30 + ["b"] * 10, "text": ["One two two"] * 40})
    used, held = (part.to_pylist() for part in divergence.packed_terms([batch]))
    one, two = "en\0one", "en\0two"
    assert [(r["source"], r["times"], r["used"]) for r in used] == [
        ("a", 30, [one]), ("a", 60, [two]), ("b", 10, [one]), ("b", 20, [two])]
    assert [(r["times"], sorted(r["held"])) for r in held] == [(40, [one, two])]


def test_shares_of_great_counts_are_exact(spark):
    counts = [0, 10**9 - 1, 10**9, 10**10 + 7, 10**15 + 3]
    table = spark.createDataFrame([(n,) for n in counts], "n long")
    found = table.select("n", divergence.share(F.col("n"), F.lit(10**16), F.lit(7)).alias("share")).collect()
    assert {r.n: r.share for r in found} == {n: 1 + 10**9 * (n + 2) // (10**16 + 14) for n in counts}


def test_several_vocabularies_give_the_same_counts(spark):
    table = spark.createDataFrame(corpus(200), "text string, lang string, source string")
    lists = divergence.term_lists(table)
    whole, dealt = (set(map(tuple, divergence.source_counts(lists, 10, most).collect())) for most in (10**6, 20))
    assert whole == dealt and len(whole) > 50


def test_nothing_common_and_empty_table(spark):
    schema = "text string, lang string, source string"
    few = [("one", "en", "a"), ("two", "en", "b"), (None, None, None)]
    assert set(map(tuple, divergence.audit_sources(spark.createDataFrame(few, schema)).collect())) == expected(few, 10)
    assert divergence.audit_sources(spark.createDataFrame([], schema)).count() == 0
