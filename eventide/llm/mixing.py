"""Mixing sources to target weights, dealt to output shards by a splitting tree.

Every source gets a target number of words. Its documents stand in a random
but repeatable order, all of them again as often as the target asks, and this
line is cut into blocks of equal length up to the target. A tree splits the
output shards in halves again and again and draws each half's share of blocks
from a multivariate hypergeometric distribution, so every shard holds the mix
that one large shuffle would give it, without that shuffle. What the mix takes
of a document is what the shards drew of its words; the last one gives only the
words still missing. Each shard then takes its own blocks and is ordered for
itself.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
SHARDS = 64
BLOCKS = 1 << 14
TASK_WORDS = 20_000_000
SEED = 20


def word_targets(sizes: list[int], weights: list[float], most: float = MOST_COPIES) -> list[float]:
    """Share all words by weight. No target exceeds ``most`` times its source;
    what is cut off goes to the other sources by weight."""
    targets, left = [0.0] * len(sizes), float(sum(sizes))
    free = set(range(len(sizes)))
    while free:
        whole = sum(weights[i] for i in free)
        full = {i for i in free if left * weights[i] / whole > most * sizes[i]}
        for i in full or free:
            targets[i] = float(most * sizes[i]) if full else left * weights[i] / whole
        if not full:
            break
        free -= full
        left -= sum(targets[i] for i in full)
    return targets


def split_blocks(quotas: np.ndarray, first: int, last: int, seed: int = SEED) -> np.ndarray:
    """Blocks of each source (columns) for the shards first to last - 1 (rows)."""
    if last - first == 1:
        return quotas[None]
    middle = (first + last) // 2
    draw = np.random.default_rng([seed, first, last])
    taken = int(quotas.sum()) * (middle - first) // (last - first)
    left = draw.multivariate_hypergeometric(quotas, taken)
    return np.vstack([split_blocks(left, first, middle, seed),
                      split_blocks(quotas - left, middle, last, seed)])


def recipe(sizes: list[int], shards: int = SHARDS) -> tuple[list[float], list[list[int]]]:
    """Targets of the sources in their order, and the shard of each of their blocks."""
    targets = word_targets(sizes, [WEIGHTS[i % len(WEIGHTS)] for i in range(len(sizes))])
    whole = sum(targets) or 1.0
    # No block is shorter than a word.
    quotas = np.array([min(max(1, round(BLOCKS * t / whole)), max(1, round(t))) for t in targets], dtype=np.int64)
    counts = split_blocks(quotas, 0, shards)
    return targets, [
        np.random.default_rng([SEED, i, shards]).permutation(
            np.repeat(np.arange(shards), counts[:, i])).tolist() for i in range(len(sizes))]


def with_size(documents: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` as ``document``, beside source, size in words and a
    random but repeatable order."""
    return documents.select(
        F.struct(*keep).alias("document"), F.col("source").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("doc_id", F.lit(SEED)).alias("order"))


def lined_up(rows: DataFrame, sizes: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """The rows with their places on the lines of their sources, the shard of
    each block, and the number of words that the mix takes in all.

    ``start`` is the number of words before a row. ``source_no``, ``part`` and
    ``number`` name it. ``wanted`` is the source's target in whole words.
    """
    spark = rows.sparkSession
    # One row for each source: the length of the mix's own list of ingredients.
    found = sizes.groupBy("source").agg(F.sum("size").alias("size")).collect()
    found.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    targets, shards = recipe([r["size"] for r in found])
    sources = spark.createDataFrame(
        [(r["source"], i, r["size"], t, round(t), len(s)) for i, (r, t, s) in enumerate(zip(found, targets, shards))],
        "name string, source_no int, source_size long, target double, wanted long, blocks int")
    blocks = spark.createDataFrame(
        [(i, block, shard) for i, own in enumerate(shards) for block, shard in enumerate(own)],
        "source_no int, block long, shard int")

    rows = (rows.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name")))
            .drop("source", "name")
            .withColumn("part", F.shiftrightunsigned("order", 52).cast("int")))
    parts = rows.groupBy("source_no", "part").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source_no").orderBy("part")
    parts = parts.select("source_no", "part", (F.sum("words").over(before) - F.col("words")).alias("base"))
    inside = Window.partitionBy("source_no", "part").orderBy("order", "document")
    rows = (rows.join(parts, ["source_no", "part"])
            .withColumn("number", F.row_number().over(inside))
            .withColumn("start", F.col("base") - F.col("size") + F.sum("size").over(
                inside.rowsBetween(Window.unboundedPreceding, 0))))
    return rows, blocks, sum(map(round, targets))


def copies(place: Column) -> Column:
    """How often the word at ``place`` of a source is wanted, as copy numbers."""
    count = F.ceil(F.try_divide(F.col("wanted") - place, F.col("source_size")))
    return F.when(count > 0, F.sequence(F.lit(0).cast("long"), count - 1))


def block_at(word: Column) -> Column:
    return F.call_function("div", word * F.col("blocks"), F.col("wanted"))


def mixed_words(documents: DataFrame) -> DataFrame:
    """What the mix takes of every document.

    Needs doc_id, text and source; other columns are ignored. Sources weigh 5,
    2, 1, 5, ... in code point order, null last; a size is a number of words,
    0 for a null text. Returns for each row doc_id, size, its source's size and
    target, the words taken with repeats, and the shards that they go to. The
    words taken of a source are its target, rounded. A re-run over the same rows
    gives the same result.
    """
    facts = cut_lineage(with_size(documents, ["doc_id"]))
    rows, blocks, _ = lined_up(facts, facts)
    key = ["source_no", "part", "number"]
    # Of each copy, the words that lie in each block.
    first = F.col("copy") * F.col("source_size") + F.col("start")
    pieces = (rows.where("size > 0").withColumn("copy", F.explode(copies(F.col("start"))))
              .withColumn("first", first).withColumn("end", F.least(first + F.col("size"), "wanted"))
              .withColumn("block", F.explode(F.sequence(block_at(F.col("first")), block_at(F.col("end") - 1)))))
    begins, ends = (F.call_function("div", (F.col("block") + i) * F.col("wanted") + F.col("blocks") - 1, F.col("blocks"))
                    for i in (0, 1))
    drawn = pieces.join(F.broadcast(blocks), ["source_no", "block"]).groupBy(*key).agg(
        F.sum(F.least("end", ends) - F.greatest("first", begins)).alias("taken"),
        F.sort_array(F.collect_set("shard")).alias("shards"))
    return rows.join(drawn, key, "left").select(
        "document.doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"),
        F.coalesce("shards", F.array().cast("array<int>")).alias("shards"))


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The documents that the mix takes, each as often as it is taken, with
    all their columns, shard by shard in random order.

    Documents stay whole: a copy is taken if the word in its middle is, and goes
    to the shard that drew that word's block. So a source may miss its target by
    half a document. Documents without words are not taken. A large shard is
    spread over several tasks, so none grows with the corpus.
    """
    rows, blocks, words = lined_up(with_size(documents, documents.columns), with_size(documents, ["doc_id"]))
    slices = 1 + words // (SHARDS * TASK_WORDS)
    middle = F.col("start") + F.call_function("div", F.col("size"), F.lit(2))
    return (rows.where("size > 0").withColumn("copy", F.explode(copies(middle)))
            .withColumn("block", block_at(F.col("copy") * F.col("source_size") + middle))
            .join(F.broadcast(blocks), ["source_no", "block"])
            .withColumn("place", F.xxhash64("order", "copy"))
            .withColumn("slice", F.pmod("place", F.lit(slices)))
            .repartition(SHARDS * slices, "shard", "slice").sortWithinPartitions("shard", "slice", "place")
            .select("document.*"))
