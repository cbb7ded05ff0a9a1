"""Language identification with bit-sliced Bloom filters of letter n-grams.

One array of bit masks serves as a Bloom filter for every language at once:
bit l of a mask belongs to language l. The masks at an n-gram's places, joined
by AND, name all languages that contain it. For each language the n-grams of a
text that it contains are counted, the count is corrected for the filter's
false positives, and the language that contains most wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.text import letter_codes, letter_runs
from eventide.session import cut_lineage

WIDTH = 4
PLACES = 3
LEAST_SHARE = 2e-5
TRAINING_TEXTS = 20_000  # of each language
SLICE_TEXTS = 500
UNKNOWN = "und"


@dataclass
class LanguageFilters:
    languages: list[str]
    masks: np.ndarray  # one row of masks for each 64 languages
    usual: int = 0  # the language of texts too short for an n-gram

    @classmethod
    def of(cls, grams: dict[str, np.ndarray]) -> LanguageFilters:
        """Filters that hold the given n-gram hashes of each language."""
        languages = sorted(grams)
        most = max([1, *(len(g) for g in grams.values())])
        size = 1 << int(np.ceil(np.log2(16 * most)))
        masks = np.zeros((-(-len(languages) // 64) or 1, size), dtype=np.uint64)
        for i, language in enumerate(languages):
            for place in cls.places(grams[language], size):
                masks[i // 64, place] |= np.uint64(1 << i % 64)
        return cls(languages, masks)

    @staticmethod
    def places(grams: np.ndarray, size: int) -> list[np.ndarray]:
        step = grams >> np.uint64(32)
        return [((grams + np.uint64(k) * step) & np.uint64(size - 1)).astype(np.int64)
                for k in range(PLACES)]

    def shares(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The share of each text's n-grams (rows) that each language contains
        (columns), and whether it has letters at all."""
        codes, places = letter_codes(texts)
        lettered = np.bincount(places[codes > 0], minlength=len(texts)) > 0
        grams, owner = letter_runs(codes, places, WIDTH)
        counts = np.bincount(owner, minlength=len(texts))
        places = self.places(grams, self.masks.shape[1])
        found = np.zeros((len(texts), len(self.languages)))
        for row, masks in enumerate(self.masks):
            held = np.bitwise_and.reduce([masks[p] for p in places])
            for i in range(64 * row, min(64 * row + 64, len(self.languages))):
                bit = np.uint64(1 << i % 64)
                hits = np.bincount(owner[(held & bit) > 0], minlength=len(texts))
                wrong = np.mean((masks & bit) > 0) ** PLACES
                found[:, i] = (hits - wrong * counts) / ((1 - wrong) * np.maximum(counts, 1))
        return found.clip(0, 1), lettered

    def decide(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and score of each text; equal shares go to the first."""
        shares, known = self.shares(texts)
        if not self.languages:
            return [UNKNOWN] * len(texts), [0.0] * len(texts)
        best = np.where(shares.any(axis=1), shares.argmax(axis=1), self.usual)
        return ([self.languages[b] if k else UNKNOWN for b, k in zip(best, known)],
                np.where(known, shares.max(axis=1), 0.0).tolist())


def gram_counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Task code: how often each language's texts hold each n-gram."""
    for frame in frames:
        for start in range(0, len(frame), SLICE_TEXTS):
            for language, part in frame.iloc[start:start + SLICE_TEXTS].groupby("lang"):
                grams, counts = np.unique(
                    letter_runs(*letter_codes(part["text"].tolist()), WIDTH)[0], return_counts=True)
                yield pd.DataFrame({"lang": language, "gram": grams.view(np.int64), "n": counts})


def learn_languages(labelled: DataFrame, most_texts: int = TRAINING_TEXTS) -> LanguageFilters:
    """Build the filters from texts with a non-null lang.

    Needs doc_id, text and lang. Of each language about ``most_texts`` texts
    are used, drawn by a hash, and all if it has no more than that, so a rare
    language is learnt however large the table is. A language contains the
    n-grams that make up at least LEAST_SHARE of its own, so there are at most
    1 / LEAST_SHARE for each.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sizes = cut_lineage(labelled.groupBy("lang").agg(F.count("*").alias("texts")))
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000))
    drawn = labelled.join(F.broadcast(sizes), "lang").where(place * F.col("texts") < most_texts * 1_000_000)
    counts = drawn.select("text", "lang").mapInPandas(gram_counts, "lang string, gram long, n long")
    counts = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    held = counts.join(totals, "lang").where(F.col("n") >= LEAST_SHARE * F.col("total"))
    grams = held.select("lang", "gram").toPandas()
    filters = LanguageFilters.of(
        {name: part["gram"].to_numpy().view(np.uint64) for name, part in grams.groupby("lang")})
    if filters.languages:
        texts = {r.lang: r.texts for r in sizes.collect()}
        filters.usual = int(np.argmax([texts[name] for name in filters.languages]))
    return filters


def language_udf(filters: LanguageFilters):
    """A column function from text to the struct (lang_pred, score)."""
    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def found(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for start in range(0, len(texts), SLICE_TEXTS):
            part = filters.decide(texts.slice(start, SLICE_TEXTS).to_pylist())
            names += part[0]
            scores += part[1]
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])
    return found


def held_out() -> F.Column:
    """Documents that no model learns from: a fifth, by the checksum of doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def identify_languages(documents: DataFrame) -> DataFrame:
    """Predict every text's language from the letters alone.

    Learns from text and lang of the documents that aren't held out. Returns
    doc_id, held_out, lang_pred and score, the share of the text's n-grams
    that the language contains. Null texts and texts without letters are
    ``und`` with score 0, as are all if no language could be learnt.
    """
    found = language_udf(learn_languages(documents.where(~held_out())))
    return (documents.select("doc_id", held_out().alias("held_out"), found("text").alias("found"))
            .select("doc_id", "held_out", "found.*"))
