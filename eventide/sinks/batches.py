"""Loading JSON rows into a warehouse in small labelled batches.

Rows are grouped into batches of at most ``batch_size`` by their content (see
``numbering``), each under a label that is the same whenever the same rows are
loaded again, on however many cores. The loader receives (label, json lines) and is
expected to ignore a label it has already committed, the way warehouse
stream-load APIs deduplicate by label, so a re-delivered batch is loaded
once. A failing batch is retried up to ``retries`` times, with a short
back-off, before the task fails (and Spark retries the task).

Batches are sent as soon as they fill, so no row waits for later input; a
stream that must flush on time rather than on size uses a processing-time
trigger, and every micro-batch ends with a flush of its last partial batch.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.sinks.numbering import number_groups

Loader = Callable[[str, list[str]], None]


def with_retries(action: Callable[[], object], retries: int, backoff_s: float = 0.001) -> None:
    attempt = 0
    while True:
        try:
            action()
            return
        except Exception:
            attempt += 1
            if attempt > retries:
                raise
            time.sleep(backoff_s * attempt)


def _send(loader: Loader, label: str, lines: list[str], retries: int,
          backoff_s: float) -> None:
    with_retries(lambda: loader(label, lines), retries, backoff_s)


def load_json_batches(df: DataFrame, json_col: str, loader_factory: Callable[[], Loader],
                      label_prefix: str, batch_size: int = 3, retries: int = 3,
                      backoff_s: float = 0.001) -> None:
    """Load the ``json_col`` text of every row, batch by batch."""
    named = number_groups(df.select(json_col), json_col, [], batch_size, str(label_prefix), "_label")

    def per_task(rows: Iterable) -> None:
        loader = loader_factory()
        label, batch = None, []
        for row in rows:
            if row["_label"] != label and batch:
                _send(loader, label, batch, retries, backoff_s)
                batch = []
            label = row["_label"]
            batch.append(row[json_col])
        if batch:
            _send(loader, label, batch, retries, backoff_s)

    named.foreachPartition(per_task)


def fingerprint(df: DataFrame, json_col: str) -> str:
    """Number and checksum of the rows, whatever their order."""
    rows, checksum = df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(json_col).cast("decimal(38,0)"))).first()
    return f"{rows}-{checksum or 0}"
