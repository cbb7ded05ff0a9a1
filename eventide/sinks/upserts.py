"""Streams into key-value hashes and wide-column tables, a micro-batch at a time.

Spark calls ``stage`` in each task and then, once, ``publish`` for the whole
micro-batch, or ``discard`` if a task failed. So a store shows all of a
micro-batch or nothing, and one that is delivered again is recognised by its
number. The store is the caller's: a function named as ``module:function`` gets
the target and returns an object with these three methods.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from importlib import import_module
from typing import Protocol

from pyspark.sql import DataFrame, Row
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage
from pyspark.sql.types import StructType


class Store(Protocol):
    def stage(self, rows: Iterable[tuple]) -> str:
        """Put rows aside where readers don't see them; return a receipt."""

    def publish(self, batch: int, receipts: list[str]) -> None:
        """Make the staged rows visible. A batch published before stays as it is."""

    def discard(self, receipts: list[str]) -> None:
        """Forget staged rows."""


def open_store(factory: str, target: str) -> Store:
    module, function = factory.split(":")
    return getattr(import_module(module), function)(target)


@dataclass
class Receipt(WriterCommitMessage):
    staged: str


class UpsertWriter(DataSourceWriter):
    def __init__(self, factory: str, target: str, batch: int) -> None:
        self.factory, self.target, self.batch = factory, target, batch

    def write(self, rows: Iterator[Row]) -> Receipt:
        return Receipt(open_store(self.factory, self.target).stage(map(tuple, rows)))

    def commit(self, messages: list[Receipt | None]) -> None:
        open_store(self.factory, self.target).publish(self.batch, [m.staged for m in messages if m])

    def abort(self, messages: list[Receipt | None]) -> None:
        open_store(self.factory, self.target).discard([m.staged for m in messages if m])


class UpsertSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "upserts"

    def writer(self, schema: StructType, overwrite: bool) -> UpsertWriter:
        return UpsertWriter(self.options["store"], self.options["target"], int(self.options["batch"]))


def send_batch(store: str, target: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function. The rows of a micro-batch may be changes of
    earlier ones, which Spark's own stream writers for Python don't take."""
    def run(batch: DataFrame, batch_id: int) -> None:
        batch.sparkSession.dataSource.register(UpsertSource)
        (batch.write.format(UpsertSource.name()).mode("append").option("store", store)
         .option("target", target).option("batch", str(batch_id)).save())
    return run
