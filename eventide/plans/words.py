"""Word counts over the document collection: final counts and the per
occurrence running trace.

Words are cut at single spaces per line (lines end at line feeds); see
``eventide.functions.text.line_words``. A word as common as "the" is one
aggregation key holding a large share of all occurrences, so the final
count relies on partial aggregation before the shuffle, and the running
trace counts within chunks of documents and carries only each chunk's word
counts over to later ones, so single occurrences are never shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.text import line_words, text_lines
from eventide.functions.time import floor_div
from eventide.sources.tables import read_table

# Ids per chunk of the running count; a task holds one chunk at a time.
DOCS_PER_CHUNK = 512


def text_words(text: Column) -> Column:
    """Kept words of a text, in order."""
    return F.flatten(F.transform(text_lines(text), line_words))


def document_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per kept word: (doc id, 1-based position in the document, word)."""
    return (docs.where(F.col(text_col).isNotNull())
                .select(id_col, F.posexplode(text_words(F.col(text_col))).alias("_p", "word"))
                .select(id_col, (F.col("_p") + 1).cast("long").alias("pos"), "word"))


def count_words(words: DataFrame) -> DataFrame:
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def word_count_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each distinct word over all documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_words(document_words(docs))


_WORDS_SQL = """
WITH d AS (
  SELECT doc_id,
         flatten(list_transform(string_split(text, chr(10)),
           lambda l: CASE WHEN length(l) > 0 AND length(rtrim(l, ' ')) = 0 THEN []::VARCHAR[]
                     ELSE string_split(rtrim(l, ' '), ' ') END)) AS ws
  FROM documents WHERE text IS NOT NULL),
w AS (SELECT doc_id, unnest(ws) AS word, unnest(generate_series(1, len(ws))) AS pos FROM d)
"""

WORD_COUNT_BATCH_SQL = _WORDS_SQL + "SELECT word, count(*) AS cnt FROM w GROUP BY word"


def number_occurrences(texts: pa.Table, earlier: pa.Table) -> pa.Table:
    """Task code: running counts within one chunk, on top of those that
    ``earlier`` gives for each of its words."""
    sizes = pc.list_value_length(texts["words"]).to_numpy()
    words = pc.list_flatten(texts["words"])
    doc = np.repeat(texts["doc_id"].to_numpy(), sizes)
    pos = np.arange(1, len(words) + 1) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    code = pc.index_in(words, value_set=earlier["word"].combine_chunks()).to_numpy()
    order = np.lexsort((pos, doc, code))
    found = np.bincount(code, minlength=len(earlier))
    cnt = np.empty(len(words), np.int64)
    cnt[order] = np.arange(1, len(words) + 1) + np.repeat(
        earlier["before"].to_numpy() - (np.cumsum(found) - found), found)
    return pa.table({"doc_id": doc, "pos": pos, "word": words, "cnt": cnt})


def running_word_counts(docs: DataFrame) -> DataFrame:
    """Every word occurrence of (doc_id, text) rows with the running count of
    that word, in order of (doc_id, position)."""
    chunk = floor_div(F.col("doc_id"), DOCS_PER_CHUNK).alias("chunk")
    texts = docs.where(F.col("text").isNotNull())
    totals = texts.select(chunk, F.explode(text_words(F.col("text"))).alias("word")).groupBy("chunk", "word").count()
    so_far = Window.partitionBy("word").orderBy("chunk")
    earlier = totals.select("chunk", "word", (F.sum("count").over(so_far) - F.col("count")).alias("before"))
    return (texts.repartition(chunk).select(chunk, "doc_id", text_words(F.col("text")).alias("words")).groupBy("chunk")
                 .cogroup(earlier.groupBy("chunk"))
                 .applyInArrow(number_occurrences, "doc_id long, pos long, word string, cnt long"))


def word_count_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word occurrence over all documents with its running count."""
    return running_word_counts(read_table(spark, data_dir, "documents").select("doc_id", "text"))


WORD_COUNT_RUNNING_SQL = _WORDS_SQL + """
SELECT doc_id, pos, word, row_number() OVER (PARTITION BY word ORDER BY doc_id, pos) AS cnt FROM w
"""


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as one row per line (``value``)."""
    return spark.read.text(path)


def word_count_files(spark: SparkSession, path: str) -> DataFrame:
    """Word count over text files read line by line."""
    lines = read_text_lines(spark, path)
    words = lines.select(F.explode(line_words(F.col("value"))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
