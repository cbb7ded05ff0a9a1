"""Parse site-visit JSON messages into typed rows.

A payload must be a JSON object (surrounding white space is ignored).
Fields are looked up by name in any order; extra fields are ignored; a
missing field or JSON null gives null, and of a repeated field the last counts. ``siteid``, ``citycode`` and ``pv``
may be JSON integers or JSON strings of an optional '-' and ASCII digits;
they must fit INT (siteid, citycode) or BIGINT (pv). ``username`` must be a
JSON string. Anything else rejects the message.

Parsing uses Spark's VARIANT type: ``try_parse_json`` validates the text
and keeps the JSON type of every value, so a quoted number and a bare
number are told apart without a Python UDF. The parser stops after the first value, so the
payload is parsed as the only item of a list and again as the only field of an
object: text that follows the value breaks one of the two.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.transforms import evaluated_once

REPEATED_FIELDS = "spark.sql.variant.allowDuplicateKeys"
_DIGITS = r"^-?[0-9]+\z"
_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _number(name: str, sql_type: str) -> tuple[Column, Column]:
    """(value, ok) of a numeric field given as integer or digit string."""
    kind = F.expr(f"schema_of_variant(variant_get(_v, '$.{name}'))")
    as_text = F.expr(f"try_variant_get(_v, '$.{name}', 'string')")
    as_num = F.expr(f"try_variant_get(_v, '$.{name}', '{sql_type}')")
    from_text = F.when(F.regexp_like(as_text, F.lit(_DIGITS)), as_text.try_cast(sql_type))
    value = (F.when(kind.isin(*_INTEGER_TYPES), as_num)
              .when(kind == "STRING", from_text))
    ok = kind.isNull() | (kind == "VOID") | value.isNotNull()
    return value, ok


def parse_visit_messages(messages: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Add ``_p`` = struct(ok, siteid, citycode, username, pv)."""
    with _repeated_fields_allowed(messages.sparkSession):
        return _parsed(messages, payload_col)


@contextmanager
def _repeated_fields_allowed(spark: SparkSession) -> Iterator[None]:
    """Let columns made meanwhile parse objects that repeat a field."""
    before = spark.conf.get(REPEATED_FIELDS)
    spark.conf.set(REPEATED_FIELDS, "true")
    try:
        yield
    finally:
        spark.conf.set(REPEATED_FIELDS, before)


def _parsed(messages: DataFrame, payload_col: str) -> DataFrame:
    with_v = messages.withColumn("_v", F.expr(
        f"variant_get(try_parse_json(concat('[', `{payload_col}`, ']')), '$[0]')"))
    alone = F.expr(f"""try_parse_json(concat('{{"_":', `{payload_col}`, '}}')) IS NOT NULL""")
    is_object = alone & F.coalesce(
        F.expr("schema_of_variant(_v)").startswith("OBJECT"), F.lit(False))
    siteid, ok_site = _number("siteid", "int")
    citycode, ok_city = _number("citycode", "int")
    pv, ok_pv = _number("pv", "bigint")
    name_kind = F.expr("schema_of_variant(variant_get(_v, '$.username'))")
    username = F.when(name_kind == "STRING",
                      F.expr("try_variant_get(_v, '$.username', 'string')"))
    ok_name = name_kind.isNull() | name_kind.isin("VOID", "STRING")
    ok = is_object & ok_site & ok_city & ok_pv & ok_name
    return evaluated_once(with_v, "_p", F.struct(
        F.coalesce(ok, F.lit(False)).alias("ok"), siteid.alias("siteid"),
        citycode.alias("citycode"), username.alias("username"), pv.alias("pv"))
    ).drop("_v")


def accepted_visits(parsed: DataFrame, id_col: str = "msg_id") -> DataFrame:
    return parsed.where(F.col("_p.ok")).select(
        id_col, F.col("_p.siteid").alias("siteid"), F.col("_p.citycode").alias("citycode"),
        F.col("_p.username").alias("username"), F.col("_p.pv").alias("pv"))


def rejected_messages(parsed: DataFrame, id_col: str = "msg_id",
                      payload_col: str = "payload") -> DataFrame:
    return parsed.where(~F.col("_p.ok")).select(id_col, payload_col)


def enrich_visit(df: DataFrame) -> DataFrame:
    """Append the city code to the user name (null when either is null) and
    add the JSON text of the row: numbers as JSON numbers, nulls omitted."""
    name = F.concat(F.col("username"), F.col("citycode").cast("string"))
    out = df.withColumn("username", name)
    return out.withColumn("json", F.to_json(F.struct("siteid", "citycode", "username", "pv")))
