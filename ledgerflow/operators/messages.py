"""Decoding topic messages into table rows.

The transaction decoder is lenient: messages that are not JSON objects are
skipped and bad fields become null (amounts 0.0). The event decoder and the
wide decoder are strict: a malformed message fails the query. All of them
are plain projections, identical for batch and streaming frames.

Decoding runs in three steps that the optimizer keeps apart: parse each
message once, pull the wanted keys out as text (one row per JSON object, via
a generator, so no filter is pushed below the parse and repeats it), then
convert the texts. Each conversion is computed once and reused, and the
whole chain stays in one generated-code stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import accounts, dates, json
from ledgerflow.schemas import WIDE_WIRE_KEYS, WIRE_KEYS

NOT_JSON = "not_json"
NOT_OBJECT = "not_object"

_PARSED = "_json"
_OBJECT = "_is_object"
# A JSON text whose first non-blank character opens an object.
_OBJECT_START = r"^\s*\{"


def _col(name: str) -> Column:
    return F.col(f"`{name}`")


def message_reason(value: Column, parsed: Column) -> Column:
    """Why a message cannot become a row: 'not_json', 'not_object', or null when it can."""
    return (F.when(parsed.isNull(), F.lit(NOT_JSON))
            .when(~value.rlike(_OBJECT_START), F.lit(NOT_OBJECT)))


def _key_texts(messages: DataFrame, keys: list[str], keep: tuple[str, ...], objects_only: bool,
               verbatim: list[str] | None = None, numbers: tuple[str, ...] = ()) -> DataFrame:
    """Each wanted key's text, of objects only or with a flag that tells objects.

    Values of the keys ``verbatim`` keep their text as written; others, read as
    numbers later, keep all their digits. The flag also asks that the keys
    ``numbers`` hold JSON numbers or nothing.
    """
    parsed = messages.select(*keep, F.col("value"), json.parse(F.col("value")).alias(_PARSED))
    v = F.col(_PARSED)
    is_obj = v.isNotNull() & F.coalesce(F.col("value").rlike(_OBJECT_START), F.lit(False))
    written = json.object_texts(F.col("value"), verbatim) if verbatim else None
    texts = F.struct(*[(written.getField(k) if k in (verbatim or ()) else json.field_text(v, k)).alias(k)
                       for k in keys])
    if objects_only:
        return parsed.select(*keep, F.inline(F.when(is_obj, F.array(texts))))
    for key in numbers:
        is_obj = is_obj & json.is_number(v, key)
    return parsed.select(*keep, is_obj.alias(_OBJECT), texts.alias("_texts")).select(
        *keep, _OBJECT, *[F.col("_texts").getField(k).alias(k) for k in keys])


def _number(text: Column) -> Column:
    return F.when(json.is_number_text(text), F.trim(text).try_cast("double"))


def decode_transactions(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per message whose value is a JSON object; others are skipped.

    ``keep`` names message columns (such as topic_partition, msg_offset,
    publish_ts) to carry in front of the eight decoded columns. Text fields
    are JSON strings as decoded (other JSON values as their JSON text);
    account_no loses its outer spaces; dates are epoch milliseconds (a number
    or numeric string, fraction dropped, years 1-9999); amounts are numbers
    or numeric strings, else 0.0.
    """
    texts = _key_texts(messages, [k for k, _ in WIRE_KEYS], keep, objects_only=True,
                       verbatim=["Account No", "TRANSACTION DETAILS", "CHQ.NO."])
    typed = texts.select(
        *keep, _col("Account No"), _col("TRANSACTION DETAILS"), _col("CHQ.NO."),
        dates.number_text_to_millis(_col("DATE")).alias("_date_ms"),
        dates.number_text_to_millis(_col("VALUE DATE")).alias("_value_date_ms"),
        _number(_col("WITHDRAWAL AMT")).alias("_w"),
        _number(_col("DEPOSIT AMT")).alias("_d"),
        _number(_col("BALANCE AMT")).alias("_b"))
    return typed.select(
        *keep,
        accounts.trim_spaces(_col("Account No")).alias("account_no"),
        dates.millis_to_timestamp(F.col("_date_ms")).alias("transaction_date"),
        _col("TRANSACTION DETAILS").alias("transaction_details"),
        _col("CHQ.NO.").alias("chq_no"),
        dates.millis_to_timestamp(F.col("_value_date_ms")).alias("value_date"),
        F.coalesce(F.col("_w"), F.lit(0.0)).alias("withdrawal_amt"),
        F.coalesce(F.col("_d"), F.lit(0.0)).alias("deposit_amt"),
        F.coalesce(F.col("_b"), F.lit(0.0)).alias("balance_amt"))


def classify_messages(messages: DataFrame) -> DataFrame:
    """Every message with ``reason``: null when it decodes, else why it is skipped."""
    parsed = json.parse(F.col("value"))
    return messages.withColumn("reason", message_reason(F.col("value"), parsed))


def dead_letters(messages: DataFrame) -> DataFrame:
    """The messages lenient decoding skips, with position, time, reason and text."""
    return (classify_messages(messages).where(F.col("reason").isNotNull())
            .select("topic_partition", "msg_offset", "publish_ts", "reason", "value"))


def with_event_time(df: DataFrame, column: str, delay: str = "15 seconds",
                    name: str = "event_watermark") -> DataFrame:
    """Declare event time as a copy of ``column`` with a watermark delay.

    The copy is dropped again before writing; on a stateless projection the
    watermark drops nothing, so late rows are still written.
    """
    return df.withColumn(name, F.col(column)).withWatermark(name, delay)


def _strict(ok: Column, value: Column, message: str) -> Column:
    return F.when(ok, value).otherwise(F.raise_error(F.lit(message)))


def decode_events_strict(messages: DataFrame) -> DataFrame:
    """(test_data, event_timestamp) per message; any malformed message fails the query.

    event_timestamp is a JSON number of epoch milliseconds with any fraction
    dropped. A message without a value (a tombstone) carries no event and is
    skipped; any other value must be a JSON object.
    """
    texts = _key_texts(messages.where(F.col("value").isNotNull()), ["test_data", "event_timestamp"], (),
                       objects_only=False, numbers=("test_data", "event_timestamp"))
    typed = texts.select(
        _col(_OBJECT), _col("test_data"), _col("event_timestamp"),
        dates.number_text_to_millis(_col("event_timestamp")).alias("_ms"))
    td, ts = _col("test_data"), _col("event_timestamp")
    td_ok = td.isNull() | (td.rlike(r"^-?[0-9]{1,10}$") & td.try_cast("int").isNotNull())
    ts_ok = ts.isNull() | F.col("_ms").between(dates.MIN_TIMESTAMP_MILLIS, dates.MAX_TIMESTAMP_MILLIS)
    return typed.select(
        _strict(_col(_OBJECT) & td_ok, td.try_cast("int"), "malformed test event").alias("test_data"),
        _strict(_col(_OBJECT) & ts_ok, dates.millis_to_timestamp(F.col("_ms")),
                "malformed test event timestamp").alias("event_timestamp"))


def decode_wide_strict(messages: DataFrame) -> DataFrame:
    """The nine wire columns, '.' included, typed as on the wire; malformed input fails.

    As for test events, a message without a value (a tombstone) is skipped.
    """
    texts = _key_texts(messages.where(F.col("value").isNotNull()), [k for k, _ in WIDE_WIRE_KEYS], (),
                       objects_only=False, verbatim=[k for k, kind in WIDE_WIRE_KEYS if kind == "string"])
    cols = []
    for key, kind in WIDE_WIRE_KEYS:
        text = _col(key)
        if kind == "string":
            value, ok = text, F.lit(True)
        elif kind == "bigint":
            value = dates.number_text_to_millis(text)
            ok = text.isNull() | value.isNotNull()
        else:
            value = _number(text)
            ok = text.isNull() | value.isNotNull()
        cols.append(_strict(_col(_OBJECT) & ok, value, f"malformed field {key}").alias(key))
    return texts.select(*cols)
