"""Date and time conversions: statement date cells and epoch milliseconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The shapes of statement date cells: yyyy-MM-dd, alone or with HH:mm:ss or HH:mm:ss.SSS, and dd-MMM-yyyy (English month).
ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{3})?)?\z"
MONTH_NAME_SHAPE = r"^[0-9]{2}-[A-Za-z]{3}-[0-9]{4}\z"

# Epoch milliseconds of 0001-01-01 00:00:00.000 and 9999-12-31 23:59:59.999 UTC.
MIN_TIMESTAMP_MILLIS = -62135596800000
MAX_TIMESTAMP_MILLIS = 253402300799999

# A JSON number, or its text inside a string.
NUMBER_PATTERN = r"^-?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"



def epoch() -> Column:
    """1970-01-01 00:00:00 UTC, the stand-in for an unknown date."""
    return F.timestamp_millis(F.lit(0))


def parse_statement_date(cell: Column) -> Column:
    """The timestamp a date cell names (UTC, to the millisecond), else null.

    ISO shapes are cast, which costs far less than reading them by a pattern;
    impossible dates such as 2024-02-30 give null.
    """
    text = F.trim(cell)
    return (F.when(text.rlike(ISO_DATE_SHAPE), text.try_cast("timestamp"))
            .when(text.rlike(MONTH_NAME_SHAPE), F.try_to_timestamp(text, F.lit("dd-MMM-yyyy"))))


def statement_date_or_epoch(cell: Column) -> Column:
    """Whole-second timestamp of a date cell; unreadable or blank gives the epoch."""
    return F.coalesce(F.date_trunc("second", parse_statement_date(cell)), epoch())


def number_text_to_millis(text: Column) -> Column:
    """Whole milliseconds from number text (fraction dropped toward zero), else null."""
    t = F.regexp_replace(F.trim(text), r"^([+-]?[0-9]+)\.[0-9]*$", "$1")
    return F.when(t.rlike(NUMBER_PATTERN),
                  t.try_cast("decimal(38,6)").try_cast("bigint"))


def millis_to_timestamp(millis: Column) -> Column:
    """Epoch milliseconds to a timestamp; null outside years 1 to 9999."""
    return F.when(millis.between(MIN_TIMESTAMP_MILLIS, MAX_TIMESTAMP_MILLIS),
                  F.timestamp_millis(millis))


def timestamp_to_millis(ts: Column) -> Column:
    return F.unix_millis(ts)
