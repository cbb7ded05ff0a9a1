"""How far the sources of a corpus differ in the words they use.

Each language has a vocabulary of its own: the terms in enough of its documents.
``CountVectorizer`` holds it and turns lists of terms into sparse vectors, which are
summed up for each source. It gets many documents at a time, packed into lists that
name a term once and give the same sums. A term's share of a source is smoothed and
held as a whole number of billionths, so all results are exact.

Two sources are compared on all terms of their language, but only terms that
occur are looked at: those of both sources one by one, those of one source by the
number of terms with the same count, and the others all at once.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.text import text_slices
from eventide.session import checkpoint_path, cut_lineage

# Terms are runs of letters. All ASCII characters but A-Z and a-z part them.
# For each byte of UTF-8 text: A-Z lower-cased, a blank for what parts terms.
LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in bytes(range(256)).lower())
PACKED_BYTES = 14 << 20  # of text, packed at a time
LOWER_HALF = 0xFFFFFFFF
BILLION = 1_000_000_000
# Terms that one vocabulary may hold. The driver and every executor keep it.
MOST_TERMS = 5_000_000


def share(count: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share in billionths, rounded down, plus one."""
    part = (count + 2).cast("decimal(20,0)") * F.lit(BILLION).cast("decimal(10,0)")
    return 1 + F.when(  # Decimals are slow, and only great counts need them.
        count < BILLION, F.call_function("div", (count + 2).cast("long") * BILLION, total + 2 * terms)).otherwise(
        F.call_function("div", part, (total + 2 * terms).cast("decimal(20,0)")))


def distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def split_terms(texts: pa.Array) -> pa.Array:
    """The terms of each text in order; some may be empty."""
    texts = texts.cast(pa.large_string())
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    letters = (data.slice(ends[0], ends[-1] - ends[0]).to_pybytes() if data else b"").translate(LETTERS)
    return pc.ascii_split_whitespace(pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(ends - ends[0]), pa.py_buffer(letters)))


def packed_lists(keys: np.ndarray, langs: pa.Array, words: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """A list of terms for each group and number of times that a key occurs, with
    both. A key is a group above and a word below; ``langs`` has each group's
    language, which leads its terms."""
    found, times = np.unique(keys, return_counts=True)
    order = np.argsort(found >> 32 << 32 | times)
    found, times = found[order], times[order]
    groups, codes = found >> 32, found & LOWER_HALF
    starts = np.flatnonzero(np.diff(groups << 32 | times, prepend=-1))
    terms = pc.binary_join_element_wise(langs.take(pa.array(groups)), words.take(pa.array(codes)), "\0")
    ends = pa.array(np.append(starts, len(found)), pa.int32())
    return groups[starts], pa.array(times[starts]), pa.ListArray.from_arrays(ends, terms)


def packed_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task code: pack the terms of many documents into lists without repeats.

    ``used`` lists terms that a source uses ``times`` times each in these documents,
    ``held`` terms that ``times`` of these documents of a language hold. Each term is
    led by its language and a null character.
    """
    columns = ["lang", "source", "times", "used", "held"]
    for batch in text_slices(batches, most=PACKED_BYTES):
        split = split_terms(batch.column("text"))
        owner = np.repeat(np.arange(len(split)), pc.list_value_length(split).to_numpy())
        coded = split.flatten().dictionary_encode()
        words, codes = coded.dictionary.cast(pa.string()), coded.indices.to_numpy()
        del split, coded
        lang, source = (batch.column(c).dictionary_encode() for c in ("lang", "source"))
        langs, sources = lang.indices.to_numpy().astype(np.int64), len(source.dictionary)

        group_langs = lang.dictionary.take(pa.array(np.arange(len(lang.dictionary) * sources) // sources))
        keys = (langs * sources + source.indices.to_numpy() << 32)[owner]
        keys |= codes
        groups, times, used = packed_lists(keys, group_langs, words)
        yield pa.RecordBatch.from_arrays(
            [group_langs.take(pa.array(groups)), source.dictionary.take(pa.array(groups % sources)),
             times, used, pa.nulls(len(used), used.type)], columns)

        keys = owner << 32 | codes
        del owner, codes, used
        keys.sort()
        once = keys[np.diff(keys, prepend=-1) > 0]
        groups, times, held = packed_lists(langs[once >> 32] << 32 | once & LOWER_HALF, lang.dictionary, words)
        yield pa.RecordBatch.from_arrays(
            [lang.dictionary.take(pa.array(groups)), pa.nulls(len(held), pa.string()),
             times, pa.nulls(len(held), held.type), held], columns)


def term_lists(documents: DataFrame) -> DataFrame:
    """The packed terms of all documents, written once and read back."""
    spark = documents.sparkSession
    path = checkpoint_path(spark, f"terms-{uuid.uuid4()}")
    (documents.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
     .mapInArrow(packed_terms, "lang string, source string, times long, used array<string>, held array<string>")
     .write.option("parquet.enable.dictionary", "false").parquet(path))
    return spark.read.parquet(path)


def source_counts(lists: DataFrame, least_documents: int, most_terms: int = MOST_TERMS) -> DataFrame:
    """How often each source uses the terms that at least ``least_documents``
    documents of the language hold: lang, source, term, n, with n > 0.

    A term carries its language, so one vocabulary serves all languages and yet
    counts the documents of each for itself. If there are more terms than a
    vocabulary may hold, they are dealt to several by a hash.
    """
    spark = lists.sparkSession
    used = lists.select("source", "times", "used").where("used IS NOT NULL")
    # What is left of a name without a term ends in the null character.
    # Rows are dealt by name, later by number, before they are added up: the lists name
    # a term once, so there is little to add up before.
    kept = cut_lineage(
        lists.where("held IS NOT NULL").select("times", F.explode("held").alias("name"))
        .repartition("name").groupBy("name").agg(F.sum("times").alias("documents"))
        .where((F.col("documents") >= least_documents) & ~F.col("name").endswith("\0")).select("name"))
    slices = max(1, math.ceil(kept.count() / most_terms))
    counts = []
    for number in range(slices):
        def own(name: str) -> Column:
            return F.pmod(F.xxhash64(name), F.lit(slices)) == number
        # A vocabulary can't be empty.
        filler = spark.range(1).select(F.lit("\0").alias("name"))
        model = CountVectorizer(inputCol="terms", outputCol="vector", vocabSize=2**31 - 1).fit(
            kept.where(own("name")).unionByName(filler).select(F.array("name").alias("terms")))
        # A term's number also tells its language. A list names a term once.
        terms = F.col("used") if slices == 1 else F.filter("used", own)
        sums = (model.transform(used.select("source", "times", terms.alias("terms")))
                .select("source", "times", F.explode(F.unwrap_udt("vector")["indices"]).alias("number"))
                .repartition("number").groupBy("source", "number").agg(F.sum("times").alias("n")))
        names = spark.createDataFrame(
            [(i, *name.rsplit("\0", 1)) for i, name in enumerate(model.vocabulary) if name != "\0"],
            "number int, lang string, term string")
        counts.append(cut_lineage(sums.join(names, "number").select("lang", "source", "term", "n")))
    for more in counts[1:]:
        counts[0] = counts[0].unionByName(more)
    return counts[0]


def source_distances(groups: DataFrame, counts: DataFrame) -> DataFrame:
    """lang, source, item and value for every two sources of a language. Groups and
    words go by their numbers."""
    a = groups.select("lang", F.col("group").alias("a"), F.col("absent").alias("absent_a"), "terms")
    b = groups.select("lang", F.col("group").alias("b"), F.col("absent").alias("absent_b"))
    neither = distance(F.col("absent_a"), F.col("absent_b"))
    # As if no term occurred in either source. What follows corrects that.
    base = a.join(b, "lang").where("a < b").select("a", "b", F.coalesce(
        F.col("terms") * neither, F.lit(0)).alias("value"))

    alike = counts.groupBy("lang", F.col("group").alias("a"), F.col("p"), F.col("absent").alias("absent_a")).count()
    one = alike.join(F.broadcast(b), "lang").where("a != b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"),
        (F.col("count") * (distance(F.col("p"), F.col("absent_b")) - neither)).alias("value"))

    left = counts.select("word", F.col("group").alias("a"), F.col("p").alias("p_a"), F.col("absent").alias("absent_a"))
    right = counts.select("word", F.col("group").alias("b"), F.col("p").alias("p_b"), F.col("absent").alias("absent_b"))
    both = left.join(right, "word").where("a < b").select("a", "b", (
        distance(F.col("p_a"), F.col("p_b")) - distance(F.col("p_a"), F.col("absent_b"))
        - distance(F.col("absent_a"), F.col("p_b")) + neither).alias("value"))

    parts = [part.groupBy("a", "b").agg(F.sum("value").alias("value")) for part in (one, both)]
    pairs = base.unionByName(parts[0]).unionByName(parts[1]).groupBy("a", "b").agg(F.sum("value").alias("value"))
    sides = F.explode(F.array(F.struct(F.col("a").alias("group"), F.col("b").alias("other")),
                              F.struct(F.col("b").alias("group"), F.col("a").alias("other"))))
    names = groups.select("lang", "source", "group")
    others = groups.select(F.col("group").alias("other"), F.col("source").alias("item"))
    return (pairs.select("value", sides.alias("s")).select("s.group", "s.other", "value")
            .join(F.broadcast(names), "group").join(F.broadcast(others), "other")
            .select("lang", "source", "item", "value"))


def audit_sources(documents: DataFrame, least_documents: int = 10, top_terms: int = 10) -> DataFrame:
    """Compare the sources of each language with each other, and list the terms
    that each uses more than its language does.

    Needs text, lang and source; other columns are ignored, and nulls count as
    empty texts. Repeated rows count as often as they occur. Returns lang,
    source, part, item, value and rank: for part ``pair`` the item is another
    source of the language and the value their distance over all terms; for part
    ``term`` it is one of the ``top_terms`` terms that stand out most. Ranks go
    by value, greatest first, then by item. A source without terms is compared
    like any other; in a language without terms all distances are 0. An empty
    table gives an empty result.
    """
    lists = term_lists(documents)
    counts = source_counts(lists, least_documents)
    words = cut_lineage(counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"))
                        .withColumn("word", F.monotonically_increasing_id()))
    languages = words.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    # The result has a row for every two groups of a language, so they are few enough to broadcast.
    groups = cut_lineage(
        lists.where("used IS NOT NULL").select("lang", "source").distinct()
        .join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
        .withColumn("total", F.coalesce("total", F.lit(0)))
        .withColumn("absent", share(F.lit(0), F.col("total"), F.col("terms")))
        .withColumn("group", F.monotonically_increasing_id()))
    q = share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("q")
    counts = cut_lineage(
        counts.join(words.join(F.broadcast(languages), "lang").select("lang", "term", "word", q), ["lang", "term"])
        .join(F.broadcast(groups), ["lang", "source"])
        .select("lang", "source", "group", "term", "word", "absent",
                share(F.col("n"), F.col("total"), F.col("terms")).alias("p"), "q"))
    terms = counts.where("p > q").select(
        "lang", "source", F.col("term").alias("item"), distance(F.col("p"), F.col("q")).alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")

    def ranked(items: DataFrame, part: str) -> DataFrame:
        return items.select("lang", "source", F.lit(part).alias("part"), "item", "value",
                            F.row_number().over(order).alias("rank"))

    return ranked(source_distances(groups, counts), "pair").unionByName(
        ranked(terms, "term").where(F.col("rank") <= top_terms))
