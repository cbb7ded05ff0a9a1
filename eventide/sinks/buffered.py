"""Buffered delivery to an external writer, in flushes of a fixed size.

Rows are dealt to writers and cut into flushes of ``size`` rows by their
content (see ``numbering``); the last flush of a writer carries the remainder.
A replayed micro-batch, a retried task or a run with other splits sends the
same flushes under the same ids, so a writer that stores a flush under its id
(replacing an earlier copy) never stores a row twice. Nothing is buffered
across batches, so no state needs a snapshot: an unfinished batch is simply
replayed from the stream's checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame

from eventide.sinks.numbering import number_groups

# A writer receives (flush_id, rows) and must store them idempotently.
FlushWriter = Callable[[str, list[dict]], None]


def flush_layout(df: DataFrame, size: int = 10, batch_id: int | str = 0,
                 key: str = "event_id") -> DataFrame:
    """Add ``flush_id``: the flush that carries each row to its writer."""
    others = sorted(c for c in df.columns if c != key)
    return number_groups(df, key, others, size, str(batch_id), "flush_id")


def deliver(layout: DataFrame, writer_factory: Callable[[], FlushWriter],
            columns: Sequence[str]) -> None:
    """Send the rows of ``flush_layout`` flush by flush."""
    cols = list(columns)

    def per_task(rows: Iterable) -> None:
        write = writer_factory()
        current, buffer = None, []
        for row in rows:
            fid = row["flush_id"]
            if fid != current and buffer:
                write(current, buffer)
                buffer = []
            current = fid
            buffer.append({c: row[c] for c in cols})
        if buffer:
            write(current, buffer)

    layout.foreachPartition(per_task)


def deliver_stream_batch(size: int, writer_factory: Callable[[], FlushWriter],
                         columns: Sequence[str], batch_name: Callable[[int], str] = str):
    """A ``foreachBatch`` function delivering each micro-batch in flushes.
    ``batch_name`` makes a batch's number unique among all streams that
    deliver to the writer."""
    def run(batch: DataFrame, batch_id: int) -> None:
        deliver(flush_layout(batch, size, batch_name(batch_id)), writer_factory, columns)
    return run
