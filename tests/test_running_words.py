"""Running word counts equal a count in plain Python, over several chunks of
documents, one of them without words."""

from __future__ import annotations

import random
from collections import Counter

from eventide.plans import words


def test_running_counts_match_plain_python(spark):
    draw = random.Random(7)
    size = words.DOCS_PER_CHUNK
    docs = [(i, " ".join(draw.choices(["a", "b", "the", "Ω"], k=5))) for i in (0, 3, size - 1, size, 5 * size, -2)]
    docs += [(9 * size, "   "), (10 * size, None), (7, "the\n\nthe  a "), (7, "the\n\nthe  a ")]
    pieces = [(i, p, w) for i, text in docs for p, w in enumerate(
        [w for line in (text or " ").split("\n") if not line or line.strip(" ") for w in line.rstrip(" ").split(" ")], 1)]
    seen, expected = Counter(), []
    for i, p, w in sorted(pieces):
        seen[w] += 1
        expected.append((i, p, w, seen[w]))
    found = words.running_word_counts(spark.createDataFrame(docs, "doc_id long, text string").repartition(3))
    assert sorted(map(tuple, found.collect())) == sorted(expected)
