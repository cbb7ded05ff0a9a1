"""Toxicity scores learnt from toxic examples and unlabelled text.

Only texts known to be toxic are labels; all other text is unlabelled, since
most of it was never looked at. A linear classifier on short runs of letters
minimises the non-negative positive-unlabelled risk: the share of toxic texts
among all (the class prior) corrects the loss of the unlabelled texts for the
toxic ones among them, and the corrected part may not fall below zero, which
keeps the classifier from learning its examples by heart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.language import SLICE_TEXTS, held_out
from eventide.llm.text import letter_codes, letter_runs
from eventide.session import cut_lineage

WIDTHS = (5, 6)
HASH_BITS = 22
MOST_TOXIC = 10_000
MOST_UNLABELLED = 20_000
MOST_RUNS = 20_000
STEPS = 500
RATE = 0.05
DECAY = 1e-5
LEAST_Z = 5


def text_runs(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All letter runs of the texts, as places in a table of 2^HASH_BITS, with
    the texts' numbers."""
    codes, owner = letter_codes(texts)
    found = [letter_runs(codes, owner, width) for width in WIDTHS]
    places = np.concatenate([f[0] for f in found]) >> np.uint64(64 - HASH_BITS)
    return places.astype(np.int64), np.concatenate([f[1] for f in found])


def distinct(runs: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same runs without repeats in a text."""
    both = np.unique(owner << HASH_BITS | runs)
    return both & ((1 << HASH_BITS) - 1), both >> HASH_BITS


def run_counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Task code: in how many toxic and unlabelled texts each run occurs."""
    for frame in frames:
        for start in range(0, len(frame), SLICE_TEXTS):
            part = frame.iloc[start:start + SLICE_TEXTS]
            runs, owner = distinct(*text_runs(part["text"].tolist()))
            names, at = np.unique(runs, return_inverse=True)
            toxic = np.bincount(at, part["toxic"].to_numpy()[owner], len(names)).astype(np.int64)
            yield pd.DataFrame({"run": names, "toxic": toxic, "other": np.bincount(at) - toxic})


def known_runs(runs: np.ndarray):
    """Task code: the places in ``runs`` (sorted) of each text's runs among them."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), SLICE_TEXTS):
                part = frame.iloc[start:start + SLICE_TEXTS]
                found, owner = distinct(*text_runs(part["text"].tolist()))
                at = np.searchsorted(runs, found).clip(max=len(runs) - 1)
                held = runs[at] == found
                ends = np.cumsum(np.bincount(owner[held], minlength=len(part)))
                yield pd.DataFrame({"toxic": part["toxic"], "runs": np.split(at[held], ends[:-1])})
    return run


def fit_risk(rows: np.ndarray, runs: np.ndarray, toxic: np.ndarray, width: int,
             prior: float) -> np.ndarray:
    """Weights of ``width`` runs and, last, the bias, by the non-negative
    positive-unlabelled risk with the sigmoid loss.

    ``rows`` and ``runs`` name the runs in each text, ``toxic`` the examples.
    """
    weights, mean, square = np.zeros(width + 1), np.zeros(width + 1), np.zeros(width + 1)
    positive, unlabelled = toxic / max(1, toxic.sum()), ~toxic / max(1, (~toxic).sum())
    for step in range(1, STEPS + 1):
        margin = np.bincount(rows, weights[runs], len(toxic)) + weights[-1]
        chance = 1 / (1 + np.exp(-margin.clip(-30, 30)))  # also the loss of calling a text clean
        corrected = unlabelled - prior * positive
        # Below zero, the clean texts' risk is fitted too well: step back up.
        pull = corrected - prior * positive if chance @ corrected >= 0 else -corrected
        slope = chance * (1 - chance) * pull
        gradient = np.append(np.bincount(runs, slope[rows], width), slope.sum())
        gradient[:-1] += DECAY * weights[:-1]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        weights -= RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        weights[:-1] = weights[:-1].clip(min=0)  # a telling run never speaks for a text
    return weights


def drawn(column: str) -> F.Column:
    """A repeatable random number from 0 to 1 for each value."""
    return F.pmod(F.xxhash64(column), F.lit(1_000_000)) / 1_000_000


def learn_toxicity(texts: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The telling runs (sorted) and their weights with the bias at the end.

    Learns from about MOST_TOXIC toxic and MOST_UNLABELLED other texts at
    most, drawn by hashes, and from the share of toxic labels.
    """
    texts = texts.select("doc_id", "text").where("text is not null")
    labels = labels.select("doc_id", "toxic").where("toxic is not null").dropDuplicates(["doc_id"])
    seen, bad = labels.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not bad:
        return np.zeros(0, dtype=np.int64), np.array([-np.inf])
    prior = bad / seen
    # The draw bounds the names to look for, so that no text has to be moved.
    picked = labels.where("toxic = 1").where(drawn("doc_id") < MOST_TOXIC / bad).select("doc_id")
    examples = texts.join(F.broadcast(picked), "doc_id", "left_semi")
    # Unlabelled text is a fair draw from all text, the examples included.
    others = texts.where(drawn("text") < MOST_UNLABELLED / max(1, texts.count()))
    sample = cut_lineage(examples.select("text", F.lit(1).alias("toxic")).unionByName(
        others.select("text", F.lit(0).alias("toxic"))))

    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    n_toxic, n_other = sizes.get(1, 0), sizes.get(0, 0)
    in_toxic, in_other = F.col("toxic") / max(1, n_toxic), F.col("other") / max(1, n_other)
    overall = (F.col("toxic") + F.col("other")) / (n_toxic + n_other or 1)
    error = F.sqrt(overall * (1 - overall) * (1 / max(1, n_toxic) + 1 / max(1, n_other)))
    # Runs that toxic texts hold much more often than others, beyond chance.
    telling = (sample.mapInPandas(run_counts, "run long, toxic long, other long")
               .groupBy("run").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
               .where((in_toxic > 3 * in_other) & (in_toxic - in_other > LEAST_Z * error))
               .orderBy(F.desc(in_toxic - in_other), "run").limit(MOST_RUNS))
    runs = np.sort(np.array([r.run for r in telling.select("run").collect()], dtype=np.int64))
    if not len(runs):
        return runs, np.array([np.log(prior / (1 - prior)) if prior < 1 else np.inf])
    held = sample.mapInPandas(known_runs(runs), "toxic int, runs array<long>").toPandas()
    counts = held["runs"].map(len).to_numpy()
    return runs, fit_risk(np.repeat(np.arange(len(held)), counts),
                          np.concatenate(held["runs"].to_numpy()).astype(np.int64),
                          held["toxic"].to_numpy() == 1, len(runs), prior)


def toxicity_udf(runs: np.ndarray, weights: np.ndarray):
    """A column function from text to a score between 0 and 1."""
    table = np.zeros(1 << HASH_BITS, dtype=np.float32)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        table[runs] = weights[:-1]
        found = []
        for start in range(0, len(texts), SLICE_TEXTS):
            part = texts.slice(start, SLICE_TEXTS).to_pylist()
            held, owner = text_runs(part)
            telling = table[held] != 0
            held, owner = distinct(held[telling], owner[telling])
            margin = np.bincount(owner, table[held], len(part)) + weights[-1]
            found.append(1 / (1 + np.exp(-margin.clip(-30, 30))))
        return pa.array(np.concatenate(found) if found else [], pa.float64())
    return score


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every whole text; only its letters count.

    Learns from documents that aren't held out. Needs doc_id and text, and
    doc_id and toxic of the labels. Returns doc_id, held_out, score and
    predicted (1 from a score of 0.5 on). Null and empty texts get the score
    of a text without telling runs; without toxic examples all scores are next to 0.
    """
    score = toxicity_udf(*learn_toxicity(
        documents.where(~held_out()), labels.where(~held_out())))
    return (documents.select("doc_id", held_out().alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
