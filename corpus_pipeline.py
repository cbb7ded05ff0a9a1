"""The corpus pipeline: from raw documents to a mixed, encoded training set.

Every stage takes the session, the documents that its predecessor kept, and
the folder of the tables. All stages but the last return documents.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from eventide.llm import bpe, language, minhash, mixing, quality
from eventide.session import checkpoint_path

# A text whose letters fit no known language to this share is not kept.
LEAST_LANGUAGE_SHARE = 0.5


def without(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    return documents.join(rejected.select("doc_id"), "doc_id", "left_anti").select(documents.columns)


def known_languages(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop texts without letters and texts in no language that was learnt."""
    filters = language.learn_languages(documents.where(~language.held_out()))
    found = language.language_udf(filters)("text")
    return documents.where(found["score"] >= LEAST_LANGUAGE_SHARE)


def good_texts(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop texts that the quality classifier and their site speak against."""
    judged = quality.judge_quality(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    return without(documents, judged.where("not kept"))


def distinct_texts(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without(documents, minhash.near_duplicates(documents).where("not kept"))


def mixed_sources(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Take of every source what the mix asks, shard by shard in random order."""
    return mixing.mixed_documents(documents)


def token_ids(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Encode every text and decode it again; the result has doc_id, the packed
    ids and the text that they give back."""
    return bpe.encode_and_decode(
        documents, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language identification", known_languages),
    ("quality classifier", good_texts),
    ("near-duplicate removal", distinct_texts),
    ("source mixing", mixed_sources),
    ("byte-pair encoding and decoding", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table. Each writes its result below
    the shared checkpoint folder, from where the next one reads it."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    base = checkpoint_path(spark, f"corpus-{uuid.uuid4()}")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, documents, folder).write.parquet(f"{base}/{number}")
        documents = spark.read.parquet(f"{base}/{number}")
    return documents
