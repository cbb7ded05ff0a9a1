import base64
import glob
import gzip
import hashlib
import random

from eventide.llm import warc


def made_up_pages():
    draw = random.Random(3)
    pages = [(i * 5, f"http://a.example/{i}", f"<p>{draw.choice(['same', 'x' * 3000, i])}</p>é\r\n\r\n") for i in range(300)]
    return pages + [(7001, None, None), (7002, "http://b\r\nX: 1/ü %20", ""), (7002, "again", "twice"),
                    (-4, "", "WARC/1.1\r\n\r\n"), (None, "u", "no id"), (9000, "long", "é" * 2_000_000)]


def expected(pages, least):
    first = {}
    for page_id, _, html in pages:
        html = html or ""
        if page_id is not None and len(html.encode()) >= least:
            first[html] = min(page_id, first.get(html, page_id))
    for page_id, _, html in pages:
        data = (html or "").encode()
        refers = first.get(html or "", page_id)
        refers = refers if page_id is not None and refers < page_id else None
        yield (page_id, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
               "response" if refers is None else "revisit", refers)


def test_pages_come_back(spark, scratch_dir):
    pages = made_up_pages()
    df = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "1 as shard", "'x' as name")
    for least, name in ((0, "a"), (100, "b")):
        folder = f"file://{scratch_dir}/{name}"
        manifest = warc.write_archives(df, folder, least, shard_bytes=200_000, file_bytes=2_000).collect()
        got = warc.read_archives(spark, folder).collect()
        rows = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got]
        assert sorted(map(str, rows)) == sorted(map(str, expected(pages, least)))
        payloads = {(p[0], p[2] or "") for p in pages}
        assert all(r.payload is None or (r.page_id, r.payload) in payloads for r in got)
        assert len({m.shard for m in manifest}) > 1 and max(m.number for m in manifest) > 0
        assert not glob.glob(f"{scratch_dir}/{name}/_temporary*")


def test_same_files_again(spark, scratch_dir):
    df = spark.createDataFrame(made_up_pages(), "page_id long, url string, html string")
    sums = [{(m.file, m.sha256) for m in warc.write_archives(
        df.repartition(n), f"file://{scratch_dir}/{n}", shard_bytes=200_000, file_bytes=5_000).collect()} for n in (1, 7)]
    assert sums[0] == sums[1]


def test_shards_are_even_wherever_ids_lie(spark, scratch_dir):
    draw = random.Random(8)
    pages = [(i, f"u{i}", draw.randbytes(500).hex()) for i in range(400)]
    pages += [(None, f"v{i}", draw.randbytes(500).hex()) for i in range(400)]
    pages += [(500, f"w{i}", draw.randbytes(500).hex()) for i in range(400)] + [(1 << 62, "far", "x"), (1 << 62, "far", "x")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    manifest = warc.write_archives(df, f"file://{scratch_dir}/even", shard_bytes=100_000).collect()
    assert sum(m.records for m in manifest) == len(pages) and max(m.records for m in manifest) < 100
    names = [line for file in glob.glob(f"{scratch_dir}/even/*.warc.gz")
             for line in gzip.open(file).read().split(b"\r\n") if line.startswith(b"WARC-Record-ID")]
    assert len(set(names)) == len(pages)


def test_no_pages(spark, scratch_dir):
    df = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(df, f"file://{scratch_dir}/none")
    assert warc.read_archives(spark, f"file://{scratch_dir}/none").count() == 0
