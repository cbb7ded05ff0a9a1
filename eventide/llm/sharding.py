"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

The ring is cut into a fixed number of segments. A row falls into the segment
of its key's hash and belongs to the first virtual node clockwise from there.
Every shard has a capacity, the mean load rounded up or down, so the row
counts of two shards differ by one at most. Rows that a full shard cannot take
continue clockwise to the next shard with room. Since only this overflow
leaves its home, a further shard moves little more than the rows it receives.

The cascade runs on one row per segment, a table whose size is a constant, so
rows are shuffled once: to be numbered within their segment.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.session import cut_lineage

SEGMENT_BITS = 14
VIRTUAL_NODES = 128
OVERHEAD_BYTES = 16


def segment_of(*key) -> F.Column:
    """The ring segment of a key, 0 to 2^SEGMENT_BITS - 1."""
    return F.shiftrightunsigned(F.xxhash64(*key), 64 - SEGMENT_BITS).cast("int")


def ring(spark: SparkSession, shards: int) -> DataFrame:
    """One row per segment: the shard whose virtual node lies in it, or null."""
    node = (spark.range(shards * VIRTUAL_NODES)
            .select((F.col("id") % shards).cast("int").alias("home"),
                    F.xxhash64(F.lit("node"), F.col("id") % shards,
                               F.floor(F.col("id") / shards)).alias("at"))
            .withColumn("segment", F.shiftrightunsigned("at", 64 - SEGMENT_BITS).cast("int")))
    nodes = node.groupBy("segment").agg(F.min_by("home", F.struct("at", "home")).alias("home"))
    return (spark.range(1 << SEGMENT_BITS).select(F.col("id").cast("int").alias("segment"))
            .join(nodes, "segment", "left"))


def place_segments(loads: DataFrame, shards: int) -> DataFrame:
    """Divide the segments' rows among the shards.

    ``loads`` has (segment, load). Returns pieces (segment, shard, first,
    count, base): the rows numbered ``first`` to ``first + count - 1`` of the
    segment take the slots from ``base`` on in the shard.
    """
    spark = loads.sparkSession
    state = cut_lineage(
        ring(spark, shards).join(loads, "segment", "left")
        .select("segment", "home", F.coalesce("load", F.lit(0)).cast("long").alias("load"),
                F.lit(0).cast("long").alias("first")))
    total = state.agg(F.sum("load")).first()[0]
    free = spark.range(shards).select(
        F.col("id").cast("int").alias("home"),
        (F.lit(total // shards) + (F.col("id") < total % shards).cast("long")).alias("free"))
    # Read backwards, the last open home met is the next one clockwise.
    clockwise = Window.orderBy(F.desc("segment")).rowsBetween(Window.unboundedPreceding, 0)
    all_segments = Window.orderBy("segment").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    arrivals = Window.partitionBy("shard").orderBy("segment")
    pieces = []
    # Each turn fills at least one shard or places every row left.
    while total:
        open_home = F.when(F.col("free") > 0, F.col("home"))
        offered = (state.join(F.broadcast(free), "home", "left")
                   .withColumn("shard", F.coalesce(
                       F.last(open_home, ignorenulls=True).over(clockwise),
                       F.first(open_home, ignorenulls=True).over(all_segments)))
                   .drop("free")
                   .join(F.broadcast(free.select(F.col("home").alias("shard"), "free")), "shard"))
        before = F.sum("load").over(arrivals) - F.col("load")
        turn = cut_lineage(offered.withColumn(
            "count", F.greatest(F.lit(0), F.least("load", F.col("free") - before))))
        pieces.append(turn.where("count > 0").select(
            F.lit(len(pieces)).alias("turn"), "segment", "shard", "first", "count"))
        state = turn.select("segment", "home", (F.col("load") - F.col("count")).alias("load"),
                            (F.col("first") + F.col("count")).alias("first"))
        used = turn.groupBy(F.col("shard").alias("home")).agg(F.sum("count").alias("used"))
        free = cut_lineage(free.join(used, "home", "left").select(
            "home", (F.col("free") - F.coalesce("used", F.lit(0))).alias("free")))
        total = free.agg(F.sum("free")).first()[0]
    if not pieces:
        return spark.createDataFrame(
            [], "segment int, shard int, first long, count long, base long")
    filled = Window.partitionBy("shard").orderBy("turn", "segment")
    return reduce(DataFrame.unionByName, pieces).select(
        "segment", "shard", "first", "count",
        (F.sum("count").over(filled) - F.col("count")).alias("base"))


def shard_rows(rows: DataFrame, shards: int, key: str) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in each
    shard) to every row.

    ``key`` should identify rows; equal keys meet in one segment and are told
    apart by their other columns, so a re-run gives the same result. Null keys
    are keys like any other. An empty table gives an empty result.
    """
    others = sorted(c for c in rows.columns if c != key)
    rows = rows.withColumn("segment", segment_of(key))
    pieces = place_segments(rows.groupBy("segment").agg(F.count("*").alias("load")), shards)
    number = F.row_number().over(Window.partitionBy("segment").orderBy(key, *others)) - 1
    # At most one piece for each segment, and one more for each shard that filled up.
    return (rows.withColumn("number", number)
            .join(F.broadcast(pieces), "segment")
            .where((F.col("number") >= F.col("first"))
                   & (F.col("number") < F.col("first") + F.col("count")))
            .withColumn("slot", F.col("base") + F.col("number") - F.col("first"))
            .drop("segment", "number", "first", "count", "base"))


def shard_documents(documents: DataFrame, shards: int) -> DataFrame:
    """Shard of every document, with the text's size and checksum.

    Needs doc_id and text; other columns are ignored. A null text counts as an
    empty one: size is the overhead alone, the checksum 0. Repeated rows are
    placed one by one.
    """
    text = F.coalesce("text", F.lit(""))
    facts = cut_lineage(documents.select(
        "doc_id", (F.octet_length(text) + OVERHEAD_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32")))
    return shard_rows(facts, shards, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
