"""Rolling text-file output and file-backed writers.

``write_lines`` appends UTF-8 lines to a folder with Spark's text source;
each task writes its own files and commits them when the job commits, so a
failed job leaves no partial file visible. ``max_records_per_file`` rolls a
file over at an approximate size (records times average line length). On a
stream, ``stream_lines`` uses the file sink, which commits each
micro-batch's files in its metadata log exactly once; the trigger interval
rolls files on age, and an idle stream writes nothing, closing no file
half-way.

The file-backed writers at the end store each flush or batch under its id
in a folder, replacing an earlier copy. The folder is opened with pyarrow's
file systems; on a cluster it must be a URI of a store that all executors
share.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator

from pyarrow import fs
from pyspark.sql import DataFrame

GIB = 1 << 30
AVERAGE_LINE_BYTES = 100


def records_per_file(avg_line_bytes: int = AVERAGE_LINE_BYTES, target_bytes: int = GIB) -> int:
    """Records that fill about ``target_bytes`` of output."""
    return max(1, target_bytes // max(1, avg_line_bytes))


def write_lines(lines: DataFrame, path: str, line_col: str = "line",
                max_records_per_file: int | None = records_per_file()) -> None:
    """Append the ``line_col`` text of every row as UTF-8 lines below ``path``."""
    writer = lines.select(line_col).write.mode("append")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.text(path)


def stream_lines(lines: DataFrame, path: str, checkpoint: str, line_col: str = "line",
                 roll_interval: str = "1 minute",
                 max_records_per_file: int | None = records_per_file(),
                 available_now: bool = False):
    """Start a stream writing UTF-8 lines to ``path``; returns the query."""
    writer = (lines.select(line_col).writeStream.format("text")
                   .option("path", path).option("checkpointLocation", checkpoint)
                   .outputMode("append"))
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=roll_interval))
    return writer.start()


def _replace_file(folder: str, name: str, text: str) -> None:
    store, base = fs.FileSystem.from_uri(folder)
    store.create_dir(base, recursive=True)
    held = f"{base}/.tmp-{uuid.uuid4().hex}"
    with store.open_output_stream(held) as stream:
        stream.write(text.encode())
    store.move(held, f"{base}/{name}")


def _read_file(folder: str, name: str) -> str | None:
    store, base = fs.FileSystem.from_uri(folder)
    if store.get_file_info(f"{base}/{name}").type == fs.FileType.NotFound:
        return None
    with store.open_input_stream(f"{base}/{name}") as stream:
        return stream.read().decode()


class FolderFlushWriter:
    """Stores each flush as ``<flush_id>.jsonl``; a repeated flush id
    replaces the earlier file, so replays write nothing twice."""

    def __init__(self, folder: str) -> None:
        self.folder = folder

    def __call__(self, flush_id: str, rows: list[dict]) -> None:
        text = "".join(json.dumps(r, default=str) + "\n" for r in rows)
        _replace_file(self.folder, f"{flush_id}.jsonl", text)


class FolderLoader:
    """Stores each labelled batch as ``<label>.jsonl``; a label already
    stored is ignored, as a warehouse ignores a committed load label, unless
    it comes with other rows."""

    def __init__(self, folder: str) -> None:
        self.folder = folder

    def __call__(self, label: str, lines: list[str]) -> None:
        text = "".join(x + "\n" for x in lines)
        held = _read_file(self.folder, f"{label}.jsonl")
        if held is None:
            _replace_file(self.folder, f"{label}.jsonl", text)
        elif sorted(held.split("\n")) != sorted(text.split("\n")):
            raise ValueError(f"batch {label} was loaded before, with other rows")


class LoadLog:
    """What was loaded under each name, as one small file for each load."""

    def __init__(self, folder: str) -> None:
        self.folder = folder

    def enter(self, name: str, fingerprint: str) -> None:
        """Note a load before it starts. The same load may start again, but its
        name can't be given to other rows."""
        held = _read_file(self.folder, name)
        if held is None:
            _replace_file(self.folder, name, fingerprint)
        elif held != fingerprint:
            raise ValueError(f"{name} names an earlier load of other rows; choose a new label for new rows")


class FolderStore:
    """A store of upserts in a folder (see ``upserts``): each task's rows in a
    file of their own, and for each micro-batch a list of the files that count."""

    def __init__(self, folder: str) -> None:
        self.folder = folder

    def stage(self, rows: Iterable[tuple]) -> str:
        name = f"{uuid.uuid4().hex}.jsonl"
        store, base = fs.FileSystem.from_uri(self.folder)
        store.create_dir(f"{base}/staged", recursive=True)
        with store.open_output_stream(f"{base}/staged/{name}") as stream:
            for row in rows:
                stream.write((json.dumps(row) + "\n").encode())
        return name

    def publish(self, batch: int, receipts: list[str]) -> None:
        if _read_file(f"{self.folder}/batches", f"{batch:012d}") is None:
            _replace_file(f"{self.folder}/batches", f"{batch:012d}", "\n".join(receipts))

    def discard(self, receipts: list[str]) -> None:
        """Files that no list names are never read."""

    def rows(self) -> Iterator[list]:
        """All published rows, the earliest micro-batch first."""
        store, base = fs.FileSystem.from_uri(self.folder)
        batches = store.get_file_info(fs.FileSelector(f"{base}/batches", allow_not_found=True))
        for batch in sorted(b.base_name for b in batches):
            for name in filter(None, _read_file(f"{self.folder}/batches", batch).split("\n")):
                yield from map(json.loads, _read_file(f"{self.folder}/staged", name).splitlines())
