"""Turning JSON record files into transaction-topic messages.

Each file is parsed once; its array is exploded with positions, so one file
yields its elements in parallel with other files. Files that are not arrays
and elements that are not objects are kept as reject rows with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import dates, json
from ledgerflow.schemas import RECORD_TO_WIRE

# Strict JSON: no single quotes and no NaN/Infinity tokens.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

NOT_JSON = "not_json"
NOT_ARRAY = "not_array"
NOT_OBJECT = "not_object"

# Record keys by the kind of value the wire carries, with the stand-in for an absent key.
TEXT_KEYS = ["account_no", "transaction_details", "chq_no"]
DATE_KEYS = ["transaction_date", "value_date"]
AMOUNT_KEYS = ["withdrawal_amt", "deposit_amt", "balance_amt"]


def explode_record_files(files: DataFrame) -> DataFrame:
    """(file_path, element_index, element, reason) for every file and element.

    A file that is not a JSON array gives one row with a null index and reason
    'not_json' or 'not_array'; '[]' gives no row; every element of an array gives
    one row, with reason 'not_object' unless it is a JSON object. Each element
    is parsed into its own value, so a file's size is bounded only by what one
    task can hold as text.
    """
    valid = json.parse(F.col("content")).isNotNull()
    parsed = files.select("file_path", "content", valid.alias("_valid")).select(
        "*", F.when(F.col("_valid"), F.from_json(F.col("content"), "array<variant>", STRICT_JSON)).alias("_arr"))
    arr = F.col("_arr")
    file_reason = F.when(F.col("_valid"), F.lit(NOT_ARRAY)).otherwise(F.lit(NOT_JSON))
    items = F.when(arr.isNull(), F.array(F.struct(
        F.lit(None).cast("int").alias("i"), F.lit(None).cast("variant").alias("e"),
        file_reason.alias("reason"))))
    items = items.otherwise(F.transform(arr, lambda e, i: F.struct(
        i.alias("i"), e.alias("e"),
        F.when(~json.is_object(e), F.lit(NOT_OBJECT)).alias("reason"))))
    return (parsed.select("file_path", F.explode(items).alias("_it"))
            .select("file_path", F.col("_it.i").alias("element_index"),
                    F.col("_it.e").alias("element"), F.col("_it.reason").alias("reason")))


def _record_value(e: Column, key: str) -> Column:
    text = json.field_text(e, key)
    if key in TEXT_KEYS:
        converted, absent = text, F.lit("")
    elif key in DATE_KEYS:
        converted, absent = dates.number_text_to_millis(text), F.lit(0).cast("bigint")
    else:
        converted, absent = json.field_double(e, key), F.lit(0.0)
    return F.when(json.has_key(e, key), converted).otherwise(absent)


def record_to_wire(e: Column) -> Column:
    """The wire message (JSON text) for one record object.

    Absent keys become '' (text), 0 (dates) or 0.0 (amounts); explicit nulls
    stay null; present values are converted to the wire type or become null.
    """
    payload = F.struct(*[_record_value(e, k).alias(w) for k, w in RECORD_TO_WIRE.items()])
    return json.to_json_object(payload)


def record_messages(elements: DataFrame) -> DataFrame:
    """(file_path, element_index, value) for every object element."""
    return (elements.where(F.col("reason").isNull())
            .select("file_path", "element_index", record_to_wire(F.col("element")).alias("value")))


def record_rejects(elements: DataFrame) -> DataFrame:
    """(file_path, element_index, reason) for every rejected file or element."""
    return elements.where(F.col("reason").isNotNull()).select("file_path", "element_index", "reason")
