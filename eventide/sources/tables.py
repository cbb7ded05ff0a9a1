"""Declared schemas of the shop's tables and readers for batch and stream.

Schemas are declared, never inferred, so a stream can start on an empty
folder and a batch read does not scan file footers for types. Readers take
the folder that holds the tables as an argument; the stream reader is
``eventide.streaming.jobs.stream_table``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_TS = T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    # Typed click stream; arrival order is (arrival_ts, event_id).
    "page_events": _schema(
        ("event_id", _L), ("user_id", _S), ("url", _S), ("ts", _TS), ("arrival_ts", _TS)
    ),
    # Raw delimited click log 'user, url, epoch_ms'; arrival order (received, line_id).
    "click_lines": _schema(("line_id", _L), ("value", _S), ("received", _TS)),
    "purchases": _schema(("order_id", _S), ("user_id", _S), ("ts", _TS)),
    "app_payments": _schema(("order_id", _S), ("channel", _S), ("ts", _TS)),
    "provider_payments": _schema(
        ("order_id", _S), ("channel", _S), ("status", _S), ("ts", _TS)
    ),
    "user_actions": _schema(("action_id", _L), ("user_id", _S), ("action", _S), ("ts", _TS)),
    "action_rules": _schema(
        ("rule_id", _L), ("action1", _S), ("action2", _S), ("valid_from", _TS)
    ),
    "site_visits": _schema(("siteid", _I), ("citycode", _I), ("username", _S), ("pv", _L)),
    "visit_messages": _schema(("msg_id", _L), ("payload", _S), ("received", _TS)),
    "documents": _schema(
        ("doc_id", _L), ("text", _S), ("lang", _S), ("source", _S), ("n_chars", _L)
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of one table below a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
