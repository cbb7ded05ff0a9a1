"""Compare a Spark result with a SQL statement run by DuckDB on the same
tables, as multisets of rows with times in epoch microseconds."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = [
    "page_events", "click_lines", "purchases", "app_payments", "provider_payments",
    "user_actions", "action_rules", "site_visits", "visit_messages", "documents",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def _norm_spark_col(name: str, dtype: T.DataType):
    c = F.col(f"`{name}`")
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(c).alias(name)
    if isinstance(dtype, T.DateType):
        return F.unix_date(c).alias(name)
    if isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.TimestampType):
        return F.transform(c, lambda x: F.unix_micros(x)).alias(name)
    return c


def _norm_value(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, list):
        return tuple(_norm_value(x) for x in v)
    return v


def spark_rows(df: DataFrame) -> Counter:
    norm = df.select(*[_norm_spark_col(f.name, f.dataType) for f in df.schema.fields])
    return Counter(tuple(_norm_value(v) for v in row) for row in norm.collect())


def _norm_arrow(col: pa.ChunkedArray):
    t = col.type
    if pa.types.is_timestamp(t):
        factor = {"s": 1_000_000, "ms": 1_000, "us": 1, "ns": 0.001}[t.unit]
        vals = pc.cast(col, pa.int64()).to_pylist()
        return [None if v is None else int(v * factor) for v in vals]
    if pa.types.is_date32(t):
        return pc.cast(col, pa.int32()).to_pylist()
    if pa.types.is_decimal(t):
        return [None if v is None else int(v) for v in col.to_pylist()]
    return col.to_pylist()


def duck_connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(sql: str, data_dir: str) -> Counter:
    con = duck_connect(data_dir)
    table = con.execute(sql).to_arrow_table()
    cols = [_norm_arrow(table.column(i)) for i in range(table.num_columns)]
    return Counter(tuple(_norm_value(v) for v in row) for row in zip(*cols))


def assert_same(df: DataFrame, sql: str, data_dir: str) -> None:
    got = spark_rows(df)
    want = duck_rows(sql, data_dir)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"rows differ: spark {sum(got.values())} vs sql {sum(want.values())}; "
            f"only in spark {extra}; only in sql {missing}")
