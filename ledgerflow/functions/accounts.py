"""Account-number text rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def digits_only(text: Column) -> Column:
    """Keep ASCII digits only; leading zeros stay, 'none' becomes '', null stays null."""
    return F.regexp_replace(text, r"[^0-9]", "")


def trim_spaces(text: Column) -> Column:
    """Drop spaces (U+0020 only) at both ends; tabs and other blanks stay."""
    return F.trim(text)
