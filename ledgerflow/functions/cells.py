"""Rules for reading one text cell of a statement sheet."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that mean "no value", compared after trimming spaces.
NA_MARKERS = ["N/A", "NA", "n/a", "NULL", "null", "NaN", "nan", "#N/A", "None"]

# A plain decimal number: optional sign, digits with an optional point, optional exponent.
# Thousands separators are not numbers.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def is_missing(cell: Column) -> Column:
    """Null, or nothing but spaces."""
    return cell.isNull() | (F.trim(cell) == F.lit(""))


def is_na_marker(cell: Column) -> Column:
    return F.trim(cell).isin(NA_MARKERS)


def is_blank(cell: Column) -> Column:
    """Missing or an NA marker: the cell stands for no value."""
    return is_missing(cell) | is_na_marker(cell)


def is_decimal_text(cell: Column) -> Column:
    return F.coalesce(F.trim(cell).rlike(DECIMAL_PATTERN), F.lit(False))


def decimal_or_null(cell: Column) -> Column:
    """The number a decimal cell holds; null for anything else."""
    return F.when(is_decimal_text(cell), F.trim(cell).try_cast("double"))


def is_bad_amount(cell: Column) -> Column:
    """A present amount cell that is neither an NA marker nor a decimal number."""
    return ~is_blank(cell) & ~is_decimal_text(cell)


def amount_or_zero(cell: Column) -> Column:
    """Blank cells count as 0.0; decimals as their value; bad cells give null."""
    return F.when(is_blank(cell), F.lit(0.0)).otherwise(decimal_or_null(cell))


def text_or_default(cell: Column, default: str | None) -> Column:
    """The cell text unchanged, or ``default`` when the cell is blank."""
    return F.when(is_blank(cell), F.lit(default).cast("string")).otherwise(cell)
