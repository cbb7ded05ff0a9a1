"""Text quality by hierarchical empirical Bayes.

A classifier judges every text by itself. Its evidence is then combined with
what is known of the text's site: the expected share of good texts on its host
and, below that, on its path. A site with few texts says little, so its share
is drawn towards the level above, the more the less sites differ in the data.
A document's own text never counts towards its site.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.language import SLICE_TEXTS, held_out
from eventide.llm.text import word_hashes
from eventide.session import cut_lineage

SITE = (("source",), ("source", "lang"))
TRAINING_TEXTS = 20_000
SYMBOLS = b"#*$%&|<>{}[]\\^~_=+@"
CLASSES = [bytes(range(65, 91)), SYMBOLS, b"!?", b"0123456789", b".,;:", b"\n"]


def text_traits(texts: pa.Array) -> np.ndarray:
    """Measures of each text (rows) that don't depend on what it is about."""
    words, counts = word_hashes(texts)
    raw = [(t or "").encode() for t in texts.to_pylist()]
    data = np.frombuffer(b"".join(raw), np.uint8)
    ends = np.cumsum([0, *map(len, raw)])
    owner = np.repeat(np.arange(len(raw)), counts)
    again = np.concatenate([[False], (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])])[:len(words)]
    places = np.unique(owner.astype(np.uint64) << np.uint64(44) | words >> np.uint64(20))
    distinct = np.bincount((places >> np.uint64(44)).astype(np.int64), minlength=len(raw))
    some = np.maximum(counts, 1)
    columns = [np.log1p(counts), np.log1p(distinct), distinct / some,
               np.bincount(owner[again], minlength=len(raw)) / some, np.diff(ends) / some]
    for members in CLASSES:
        held = np.zeros(256, dtype=np.int64)
        held[list(members)] = 1
        columns.append(np.log1p(np.diff(np.concatenate([[0], np.cumsum(held[data])])[ends]) / some))
    repeated = []
    for text in raw:
        lines = [line for line in text.split(b"\n") if line.strip()]
        repeated.append(1 - len(set(lines)) / len(lines) if lines else 0)
    return np.column_stack([*columns, repeated])


class TextJudge:
    """Logistic regression on the traits and their squares, by Newton's method."""

    def __init__(self, traits: np.ndarray, good: np.ndarray):
        self.middle, self.spread = traits.mean(axis=0), traits.std(axis=0) + 1e-3
        shape = self.shaped(traits)
        self.weights = np.zeros(shape.shape[1])
        for _ in range(25):
            chance = 1 / (1 + np.exp(-shape @ self.weights))
            bend = (shape.T * (chance * (1 - chance))) @ shape + np.eye(shape.shape[1])
            self.weights += np.linalg.solve(bend, shape.T @ (good - chance) - self.weights)

    def shaped(self, traits: np.ndarray) -> np.ndarray:
        z = ((traits - self.middle) / self.spread).clip(-5, 5)
        return np.column_stack([np.ones(len(z)), z, z ** 2 / 5])

    def __call__(self, traits: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.shaped(traits) @ self.weights))


def by_slices(judge):
    """A column function from text to the judge's values."""
    def run(texts: pa.Array, kind: pa.DataType) -> pa.Array:
        parts = [judge(text_traits(texts.slice(i, SLICE_TEXTS))).tolist()
                 for i in range(0, len(texts), SLICE_TEXTS)]
        return pa.array([value for part in parts for value in part], kind)
    return run


def learn_text_quality(documents: DataFrame, labels: DataFrame) -> TextJudge | None:
    """Fit the text classifier on about TRAINING_TEXTS labelled documents at
    most, drawn by a hash. None without labels of both kinds."""
    labels = labels.where("quality is not null").dropDuplicates(["doc_id"]).select("doc_id", "quality")
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.lit(
        TRAINING_TEXTS / max(1, labels.count()) * 1_000_000)
    run = by_slices(lambda traits: traits)

    @F.arrow_udf("array<double>")
    def traits(texts: pa.Array) -> pa.Array:
        return run(texts, pa.list_(pa.float64()))

    rows = (documents.select("doc_id", "text").join(F.broadcast(labels.where(drawn)), "doc_id")
            .select(traits("text").alias("traits"), "quality").toPandas())
    good = rows["quality"].to_numpy() == 1
    return TextJudge(np.stack(rows["traits"].to_numpy()), good) if 0 < good.sum() < len(good) else None


def site_levels(evidence: DataFrame, levels: Sequence[Sequence[str]]) -> tuple[list[DataFrame], list[float]]:
    """For each level the texts and summed evidence of its groups, and the
    number of texts that the level above counts for.

    That number is the variance within groups over the variance between groups
    of the same parent, both estimated from the groups' sums.
    """
    groups, weights = [], []
    for depth, level in enumerate(levels):
        sums = cut_lineage(evidence.groupBy(F.struct(*level).alias(f"site_{depth}")).agg(
            F.count("*").alias("n"), F.sum("good").alias("s"), F.sum(F.col("good") ** 2).alias("q")))
        parent = [F.col(f"site_{depth}")[c] for c in levels[depth - 1]] if depth else []
        above = sums.groupBy(*parent).agg(
            F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum("q").alias("q"), F.count("*").alias("groups"),
            F.sum(F.col("s") ** 2 / F.col("n")).alias("explained"), F.sum(F.col("n") ** 2).alias("nn")
        ).where("n > 0")
        total = above.agg(
            F.sum("n").alias("n"), F.sum("groups").alias("groups"), F.count("*").alias("parents"),
            F.sum(F.col("q") - F.col("explained")).alias("within"),
            F.sum(F.col("explained") - F.col("s") ** 2 / F.col("n")).alias("between"),
            F.sum(F.col("n") - F.col("nn") / F.col("n")).alias("spread")).first()
        inside = max(total.within or 0, 0) / max(1, total.n - total.groups) if total.n else 0
        outside = (((total.between or 0) - (total.groups - total.parents) * inside)
                   / total.spread if total.spread else 0)
        groups.append(sums.select(f"site_{depth}", F.col("n").alias(f"n_{depth}"), F.col("s").alias(f"s_{depth}")))
        weights.append(float(min(max(inside, 1e-6) / max(outside, 1e-9), 1e9)))
    return groups, weights


def judge_quality(documents: DataFrame, labels: DataFrame,
                  levels: Sequence[Sequence[str]] = SITE) -> DataFrame:
    """Judge every document by its text and its site.

    ``levels`` names the columns that make up a host, a path and so on, each
    level holding the one above. Learns from the quality labels of documents
    that aren't held out. Returns doc_id, held_out, text_score (the text by
    itself), site_share (what its site leads to expect), score and kept (score
    of 0.5 or more). Null site columns are a site of their own. Null texts are
    judged like empty ones. Without labels of both kinds all are kept.
    """
    judge = learn_text_quality(documents.where(~held_out()), labels)
    columns = sorted({c for level in levels for c in level})
    if judge is None:
        good = F.lit(0.5)
    else:
        run = by_slices(judge)

        @F.arrow_udf("double")
        def text_score(texts: pa.Array) -> pa.Array:
            return run(texts, pa.float64())

        good = text_score("text")
    evidence = cut_lineage(documents.select(
        "doc_id", held_out().alias("held_out"), *columns, good.alias("good")))
    overall = evidence.agg(F.avg("good")).first()[0] or 0.5
    groups, weights = site_levels(evidence, levels)
    share = F.lit(overall)
    for depth, (sums, weight) in enumerate(zip(groups, weights)):
        evidence = evidence.withColumn(f"site_{depth}", F.struct(*levels[depth])).join(sums, f"site_{depth}")
        share = ((F.col(f"s_{depth}") - F.col("good") + weight * share)
                 / (F.col(f"n_{depth}") - 1 + weight))

    def log_odds(p):
        p = F.greatest(F.lit(1e-9), F.least(F.lit(1 - 1e-9), p))
        return F.log(p / (1 - p))

    odds = log_odds(F.col("good")) + log_odds(F.col("site_share")) - log_odds(F.lit(overall))
    return (evidence.withColumn("site_share", share)
            .withColumn("score", 1 / (1 + F.exp(-odds)))
            .select("doc_id", "held_out", F.col("good").alias("text_score"), "site_share", "score",
                    (F.col("score") >= 0.5).alias("kept")))
