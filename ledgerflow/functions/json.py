"""JSON decoding and encoding on columns, through Spark's VARIANT type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.dates import NUMBER_PATTERN


def key_path(key: str) -> str:
    """A variant path selecting one top-level key (keys may hold spaces or dots)."""
    return '$["' + key.replace("\\", "\\\\").replace('"', '\\"') + '"]'


def parse(text: Column) -> Column:
    """Parsed JSON as a variant; SQL null for null, empty or invalid text.

    The parser stops after the first value. Text after it can't be valid both as
    part of a list and as part of an object, so the value must parse in both.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(listed.isNotNull(), F.try_variant_get(member, "$.v", "variant"))


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def has_key(v: Column, key: str) -> Column:
    """True when the key is present, even with a JSON null value."""
    return F.try_variant_get(v, key_path(key), "variant").isNotNull()


def field_text(v: Column, key: str) -> Column:
    """A string field as decoded; other JSON values as their JSON text; null if absent or null."""
    return F.try_variant_get(v, key_path(key), "string")


def object_texts(text: Column, keys: list[str]) -> Column:
    """Struct of the keys' values in a JSON object text: strings as decoded, other values as written."""
    fields = T.StructType([T.StructField(k, T.StringType()) for k in keys])
    return F.from_json(text, fields, {"allowSingleQuotes": "false"})


def is_number(v: Column, key: str) -> Column:
    """True when the key holds a JSON number, is null or is absent."""
    kind = F.schema_of_variant(F.try_variant_get(v, key_path(key), "variant"))
    return F.coalesce(kind.rlike("^(BIGINT|DECIMAL|DOUBLE|VOID)"), F.lit(True))


def is_number_text(text: Column) -> Column:
    return F.coalesce(F.trim(text).rlike(NUMBER_PATTERN), F.lit(False))


def field_double(v: Column, key: str) -> Column:
    """A JSON number, or a string holding one, as a double; null otherwise."""
    t = field_text(v, key)
    return F.when(is_number_text(t), F.trim(t).try_cast("double"))


def to_json_object(struct_col: Column) -> Column:
    """A row as one JSON object text with every key present, nulls written as null."""
    return F.to_json(struct_col, {
        "ignoreNullFields": "false",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
    })
