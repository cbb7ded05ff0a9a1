"""The corpus operators applied to whole tables, with production settings.

Every function takes the session and the folder that holds the tables.
"""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import (bpe, divergence, embeddings, language, minhash, mixing, outliers, pieces, quality,
                          sharding, toxicity, warc)
from eventide.session import checkpoint_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt into 40 shards whose row counts differ by one at most."""
    return sharding.shard_documents(table(spark, folder, "documents"), 40)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their group of near copies, on runs of four words."""
    return minhash.near_duplicates(table(spark, folder, "documents"), width=4)


def mixed_document_words(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all sources by weight takes of every document."""
    return mixing.mixed_words(table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Length and checksums of every document's token ids and of the text
    decoded from them. The tokenizer's folder defaults to TOKENIZER_DIR."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = bpe.encode_documents(table(spark, folder, "documents"), tokenizer)
    return bpe.decode_documents(encoded, tokenizer).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def document_pieces(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """As document_tokens, with a sentencepiece model; here the checksum is that
    of the ids as decimal numbers with commas between them."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode_and_decode(table(spark, folder, "documents"), model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from the labelled ones."""
    return language.identify_languages(table(spark, folder, "documents"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ, and by which terms."""
    return divergence.audit_sources(table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learnt from the labels table."""
    return toxicity.score_toxicity(
        table(spark, folder, "documents"), table(spark, folder, "labels"))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, base rules and outlier test for every document."""
    return outliers.apply_quality_rules(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document from its text and its site."""
    return quality.judge_quality(
        table(spark, folder, "documents"), table(spark, folder, "labels"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings with their number of links at cosine 0.95 and their group."""
    return embeddings.near_vectors(table(spark, folder, "embeddings"), threshold=0.95)


def full_uri(spark: SparkSession, folder: str) -> str:
    """The folder with the scheme and authority that Spark finds it under."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return re.sub("^file:/+", "file:///", store.makeQualified(path).toString())


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives below the shared checkpoint folder and
    list the records read back from them."""
    target = full_uri(spark, checkpoint_path(spark, f"archives-{uuid.uuid4()}"))
    warc.write_archives(table(spark, folder, "pages"), target)
    return warc.read_archives(spark, target).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
