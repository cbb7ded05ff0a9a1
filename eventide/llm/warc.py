"""Writing pages to WARC archives in parallel, and reading them back.

Pages are dealt to shards by ranges of their id, and pages with the same id or
none by ranges of a hash. The ranges come from a draw by hash and from sums over
the table, so a re-run makes the same shards. Each task writes its shards
in order and begins a new file when the compressed size is reached. Files have
temporary names of their own for every attempt; when all are written, those of
the attempts that count get their final names, and last the manifest is
written. A folder without a manifest is therefore no finished archive. A page
whose payload another page already has becomes a revisit record.

Paths are opened with pyarrow's file systems, so the folder may lie in any
store that all executors share.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from bisect import bisect
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.session import cut_lineage

SHARD_BYTES = 64 << 20
FILE_BYTES = 32 << 20
RANGES = 1 << 14
RECORD_BYTES = 600  # of a record besides its payload, about
BATCH_ROWS = 200
DATE = "1970-01-01T00:00:00Z"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "shard int, number int, temporary string, file string, records long, bytes long, sha256 string"
RECORD = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
          "payload_digest string, payload string")


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_id(*name) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(name))}>"


def fields(pairs: list[tuple[str, object]]) -> bytes:
    return "".join(f"{name}: {value}\r\n" for name, value in pairs if value is not None).encode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None,
                refers_url: str | None, ordinal: int) -> bytes:
    """One record; a page with ``refers_to`` becomes a revisit without payload.
    ``ordinal`` tells equal pages apart."""
    http = b"HTTP/1.1 200 OK\r\n" + fields(
        [("Content-Type", "text/html; charset=utf-8"), ("Content-Length", len(payload))]) + b"\r\n"
    revisit = refers_to is not None
    block = http if revisit else http + payload
    name = digest(payload)
    # Whatever could break a header line is percent-encoded.
    target = quote(url or "about:blank", safe="!#$%&'()*+,/:;=?@[]~")
    header = fields([
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", record_id(page_id, url, name, ordinal)), ("WARC-Date", DATE), ("WARC-Target-URI", target),
        ("WARC-Profile", SAME_PAYLOAD if revisit else None),
        ("WARC-Refers-To", record_id(refers_to, refers_url, name, 0) if revisit else None),
        ("X-Page-ID", page_id), ("X-Refers-To-Page-ID", refers_to),
        ("WARC-Payload-Digest", f"sha1:{name}"), ("WARC-Block-Digest", f"sha1:{digest(block)}"),
        ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))])
    return b"WARC/1.1\r\n" + header + b"\r\n" + block + b"\r\n\r\n"


def archive_writer(folder: str, attempt_folder: str, file_bytes: int):
    """Task code: write sorted pages, one gzip member for each record, and
    tell of every file."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        attempt, sink, held, last = uuid.uuid4().hex, None, {}, (None, 0)

        def closed() -> pa.RecordBatch:
            sink.close()
            return pa.RecordBatch.from_pylist([held | {"sha256": summed.hexdigest()}], schema=pa.schema([
                ("shard", pa.int32()), ("number", pa.int32()), ("temporary", pa.string()), ("file", pa.string()),
                ("records", pa.int64()), ("bytes", pa.int64()), ("sha256", pa.string())]))

        for batch in batches:
            for page in batch.to_pylist():
                if sink and (page["shard"] != held["shard"] or held["bytes"] >= file_bytes):
                    yield closed()
                    sink = None
                if not sink:
                    number = held["number"] + 1 if held and held["shard"] == page["shard"] else 0
                    name = f"pages-{page['shard']:06}-{number:04}.warc.gz"
                    held = {"shard": page["shard"], "number": number, "file": name, "records": 0, "bytes": 0,
                            "temporary": f"{attempt_folder}/{attempt}-{name}"}
                    sink, summed = store.open_output_stream(f"{base}/{held['temporary']}", compression=None), hashlib.sha256()
                same = page["page_id"], page["url"], page["html"] or ""
                last = (same, last[1] + 1 if last[0] == same else 0)
                data = gzip.compress(warc_record(page["page_id"], page["url"], same[2].encode(),
                                                 page["refers_to"], page["refers_url"], last[1]), mtime=0)
                sink.write(data)
                summed.update(data)
                held["records"] += 1
                held["bytes"] += len(data)
        if sink:
            yield closed()
    return run


def file_namer(folder: str):
    """Task code: give finished files their final names; may be repeated."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                if store.get_file_info(f"{base}/{row['temporary']}").type != fs.FileType.NotFound:
                    store.move(f"{base}/{row['temporary']}", f"{base}/{row['file']}")
                elif store.get_file_info(f"{base}/{row['file']}").size != row["bytes"]:
                    raise FileNotFoundError(row["temporary"])
            yield batch
    return run


def range_finder(marks: list[tuple[bool, int, int]]):
    """A column function from page_id and place to the range between ``marks``."""
    @F.arrow_udf("int")
    def found(ids: pa.Array, places: pa.Array) -> pa.Array:
        return pa.array([bisect(marks, (i is not None, i or 0, p))
                         for i, p in zip(ids.to_pylist(), places.to_pylist())], pa.int32())
    return found


def page_shards(pages: DataFrame, shard_bytes: int) -> tuple[DataFrame, int]:
    """Add ``shard``, ranges of page_id with about ``shard_bytes`` of records,
    and tell how many there are. Pages with the same id, or none, are ordered by
    a hash of url and html, so that they may fill several shards."""
    text = F.coalesce("html", F.lit(""))
    place = F.xxhash64("url", text)
    sizes = cut_lineage(pages.select(
        "page_id", place.alias("place"), (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size")))
    total = sizes.agg(F.sum("size")).first()[0] or 1
    # Pages are drawn in proportion to their size, so ranges between them are
    # of similar size wherever the ids lie.
    chance = F.pmod(F.xxhash64("page_id", "place"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    drawn = sizes.where(chance < F.col("size") * F.lit(RANGES / total)).select("page_id", "place").distinct()
    marks = sorted((r.page_id is not None, r.page_id or 0, r.place) for r in drawn.collect())
    part = range_finder(marks)
    # At most one row for each range, however many pages there are.
    sums = sizes.groupBy(part("page_id", "place").alias("part")).agg(F.sum("size").alias("size"))
    before = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    shards = cut_lineage(sums.select("part", F.floor(before / shard_bytes).cast("int").alias("shard")))
    count = (shards.agg(F.max("shard")).first()[0] or 0) + 1
    return (pages.withColumn("place", place).withColumn("part", part("page_id", "place"))
            .join(F.broadcast(shards), "part").drop("part", "place"), count)


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0,
                   shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write every page as a WARC record below ``folder``, a new or empty one,
    and return the manifest.

    Needs page_id (long), url and html; other columns are ignored. Of pages
    with equal payloads of ``least_bytes`` or more the one with the smallest
    page_id is a response and the others revisit it. A null html is an empty
    payload, a null url becomes about:blank. Rows with the same page_id are
    written one by one.
    """
    spark = pages.sparkSession
    text = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", "html", F.sha1(text.cast("binary")).alias("name"))
    first = cut_lineage(pages.where(F.octet_length(text) >= least_bytes).groupBy("name").agg(
        F.min(F.when(F.col("page_id").isNotNull(), F.struct("page_id", "url"))).alias("first"),
        F.count("*").alias("copies")).where("copies > 1"))
    pages, shards = page_shards(pages, shard_bytes)
    again = F.col("first.page_id") < F.col("page_id")
    pages = (pages.join(first, "name", "left")
             .withColumn("refers_to", F.when(again, F.col("first.page_id")))
             .withColumn("refers_url", F.when(again, F.col("first.url"))))
    attempts = f"_temporary-{uuid.uuid4().hex}"
    store, base = fs.FileSystem.from_uri(folder)
    store.create_dir(f"{base}/{attempts}", recursive=True)
    written = cut_lineage(
        pages.select("shard", "page_id", "url", "html", "refers_to", "refers_url")
        .repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "page_id", "url", "html")
        .mapInArrow(archive_writer(folder, attempts, file_bytes), MANIFEST))
    written.mapInArrow(file_namer(folder), MANIFEST).drop("temporary").write.parquet(f"{folder}/manifest")
    store.delete_dir(f"{base}/{attempts}")  # made above; holds what failed attempts left
    return spark.read.parquet(f"{folder}/manifest")


HEADER = re.compile(rb"([^:\r\n]+): ?([^\r\n]*)\r\n")


def read_fields(stream) -> dict[str, str]:
    found = {}
    while (line := stream.readline()) not in (b"\r\n", b""):
        if match := HEADER.fullmatch(line):
            found[match[1].decode().lower()] = match[2].decode()
    return found


def archive_reader(folder: str):
    """Task code: the records of each file of a manifest."""
    def records(stream) -> Iterator[dict]:
        while stream.readline():  # the version line
            head = read_fields(stream)
            block = stream.read(int(head["content-length"]))
            stream.read(4)
            start = block.index(b"\r\n\r\n") + 4
            length = re.search(rb"\r\nContent-Length: (\d+)", block[:start])
            revisit = head["warc-type"] == "revisit"
            found = None if revisit else block[start:]
            name = head["warc-payload-digest"].removeprefix("sha1:")
            if digest(block) != head["warc-block-digest"].removeprefix("sha1:") or not revisit and digest(found) != name:
                raise ValueError(f"record {head['warc-record-id']} does not match its digest")
            page, first = head.get("x-page-id"), head.get("x-refers-to-page-id")
            yield {"page_id": page and int(page), "url": head["warc-target-uri"], "record_type": head["warc-type"],
                   "refers_to": first and int(first), "payload_bytes": int(length[1]), "payload_digest": name,
                   "payload": found and found.decode()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        schema = pa.schema([(n, pa.int64() if k == "long" else pa.string())
                            for n, k in (c.split() for c in RECORD.split(", "))])
        for batch in batches:
            for name in batch.column("file").to_pylist():
                with store.open_input_stream(f"{base}/{name}", compression=None) as raw, gzip.open(raw) as stream:
                    held = []
                    for record in records(stream):
                        held.append(record)
                        if len(held) == BATCH_ROWS:
                            yield pa.RecordBatch.from_pylist(held, schema=schema)
                            held = []
                    yield pa.RecordBatch.from_pylist(held, schema=schema)
    return run


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives in a finished folder. Every digest is
    checked; a revisit has no payload, but its length and digest."""
    files = spark.read.parquet(f"{folder}/manifest").select("file")
    return files.repartition(max(1, files.count())).mapInArrow(archive_reader(folder), RECORD)
