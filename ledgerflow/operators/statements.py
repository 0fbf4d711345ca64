"""Normalising decoded statement-sheet rows into raw transactions.

One projection does all the work, so it runs inside a single whole-stage
code-generated stage with no shuffle. Rows whose amount cells are not numbers
are flagged, not dropped, so the caller can split kept rows from rejects.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import cells, dates, ids, json
from ledgerflow.schemas import (AMOUNT_CELLS, AMOUNT_COLUMNS, LINEAGE_COLUMNS, SHEET_HEADERS,
                                STATEMENT_CELL_COLUMNS, TRANSACTION_COLUMNS)

REJECT_COLUMNS = LINEAGE_COLUMNS + ["bad_columns", "withdrawal_cell", "deposit_cell", "balance_cell"]


def bad_amount_columns(flags: dict[str, Column]) -> Column:
    """Names of the amount cells whose flag is set, in column order.

    Built with array concatenation (no lambda), so it stays in generated code.
    """
    empty = F.array().cast("array<string>")
    return F.when(reduce(or_, flags.values()), F.concat(*[F.when(bad, F.array(F.lit(c))).otherwise(empty)
                                                          for c, bad in flags.items()])).otherwise(empty)


def rename_headers(sheet: DataFrame, headers: dict[str, str] = SHEET_HEADERS) -> DataFrame:
    """Rename a sheet's original headers (such as 'CHQ.NO.') to cell columns.

    Headers the frame lacks are ignored; cell columns still missing afterwards
    are added as null text, so any export with a subset of the headers loads.
    """
    renamed = sheet.withColumnsRenamed({h: c for h, c in headers.items() if h in sheet.columns})
    missing = {c: F.lit(None).cast("string") for c in STATEMENT_CELL_COLUMNS if c not in renamed.columns}
    return renamed.withColumns(missing) if missing else renamed


def normalise_statement_rows(sheet: DataFrame, random_ids: bool = False) -> DataFrame:
    """Every sheet row with its raw-table values, its failing cells and its original cells.

    Columns: lineage, the eight raw-table columns, ``bad_columns`` (empty when
    the row loads) and ``rejected``, the three amount cells, the account cell
    and whether the balance cell held a number.

    Ids are fixed by (source_file, sheet_row) so reloads are recognised;
    ``random_ids`` gives fresh random UUIDs instead (every load is then new).
    """
    c = F.col
    # Each amount cell is read once, in a step of its own; everything else about amounts follows from the numbers.
    numbers = {cell: f"_{cell}_number" for cell in AMOUNT_CELLS}
    bad = {cell: f"_{cell}_bad" for cell in AMOUNT_CELLS}
    sheet = (sheet.withColumns({n: cells.decimal_or_null(c(cell)) for cell, n in numbers.items()})
             .withColumns({b: c(numbers[cell]).isNull() & ~cells.is_blank(c(cell)) for cell, b in bad.items()}))
    flags = {cell: c(b) for cell, b in bad.items()}
    row_id = ids.random_uuid() if random_ids else ids.stable_uuid(c("source_file"), c("sheet_row"))
    return sheet.select(
        c("source_file"), c("sheet_row"),
        row_id.alias("transaction_id"),
        cells.text_or_default(c("account_no"), None).alias("account_number"),
        dates.statement_date_or_epoch(c("txn_date")).alias("transaction_date"),
        cells.text_or_default(c("transaction_details"), "nan").alias("transaction_details"),
        cells.text_or_default(c("chq_no"), "N/A").alias("cheque_number"),
        *[F.when(~flags[cell], F.coalesce(c(numbers[cell]), F.lit(0.0))).alias(col)
          for cell, col in zip(AMOUNT_CELLS, AMOUNT_COLUMNS)],
        bad_amount_columns(flags).alias("bad_columns"),
        reduce(or_, flags.values()).alias("rejected"),
        c("withdrawal_amt").alias("withdrawal_cell"),
        c("deposit_amt").alias("deposit_cell"),
        c("balance_amt").alias("balance_cell"),
        c("account_no").alias("account_cell"),
        c(numbers["balance_amt"]).isNotNull().alias("balance_is_number"),
    )


def loaded_rows(normalised: DataFrame) -> DataFrame:
    """Rows the load keeps: lineage plus the eight raw-table columns."""
    return normalised.where(~F.col("rejected")).select(*LINEAGE_COLUMNS, *TRANSACTION_COLUMNS)


def rejected_rows(normalised: DataFrame) -> DataFrame:
    """Rows the load sets aside, with the names and texts of their amount cells."""
    return normalised.where(F.col("rejected")).select(*REJECT_COLUMNS)


def conform_to_target(rows: DataFrame, target_columns: list[str],
                      keep: list[str] = LINEAGE_COLUMNS) -> DataFrame:
    """Only the columns the target has, in the target's order (plus ``keep``)."""
    return rows.select(*keep, *[c for c in target_columns if c in rows.columns])


def statement_rows_to_wire(sheet: DataFrame) -> DataFrame:
    """One transaction-topic message per sheet row, under the sheet's own headers.

    Dates become epoch milliseconds of the date read from the cell (null when
    unreadable, with no epoch default); amounts become numbers when the cell is
    a decimal, else null; text cells pass unchanged.
    """
    c = F.col
    payload = F.struct(
        c("account_no").alias("Account No"),
        dates.timestamp_to_millis(dates.parse_statement_date(c("txn_date"))).alias("DATE"),
        c("transaction_details").alias("TRANSACTION DETAILS"),
        c("chq_no").alias("CHQ.NO."),
        dates.timestamp_to_millis(dates.parse_statement_date(c("value_date"))).alias("VALUE DATE"),
        cells.decimal_or_null(c("withdrawal_amt")).alias("WITHDRAWAL AMT"),
        cells.decimal_or_null(c("deposit_amt")).alias("DEPOSIT AMT"),
        cells.decimal_or_null(c("balance_amt")).alias("BALANCE AMT"),
        c("trailing_mark").alias("."),
    )
    return sheet.select(*LINEAGE_COLUMNS, json.to_json_object(payload).alias("value"))
