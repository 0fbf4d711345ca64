"""Column functions on small inputs built here, odd values included."""

from __future__ import annotations

import datetime as dt
import math
import re

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions import accounts, cells, dates, ids


def _one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"c {typ}")


def test_amount_cells(spark):
    values = ["  12.5 ", "-2.845660E+04", "1,234.50", "12,5", "bad", "--", "1.2.3", "N/A", "", None, "nan", "+.5"]
    rows = _one_col(spark, values).select(
        cells.is_bad_amount(F.col("c")).alias("bad"), cells.amount_or_zero(F.col("c")).alias("v")).collect()
    got = [(r.bad, r.v) for r in rows]
    assert got == [(False, 12.5), (False, -28456.6), (True, None), (True, None), (True, None), (True, None),
                   (True, None), (False, 0.0), (False, 0.0), (False, 0.0), (False, 0.0), (False, 0.5)]


def test_text_defaults(spark):
    rows = _one_col(spark, [None, "", "  ", "NULL", "873.0", " x "]).select(
        cells.text_or_default(F.col("c"), "N/A").alias("v")).collect()
    assert [r.v for r in rows] == ["N/A", "N/A", "N/A", "N/A", "873.0", " x "]


def test_statement_dates(spark):
    values = ["2024-01-01 00:00:07.999", "2024-01-01 00:00:07", " 2024-01-05 ", "05-Jan-2024", "not a date",
              "2024-02-30", None, "31/31/2023", "", "#####"]
    rows = _one_col(spark, values).select(dates.statement_date_or_epoch(F.col("c")).alias("d")).collect()
    epoch = dt.datetime(1970, 1, 1)
    assert [r.d for r in rows] == [dt.datetime(2024, 1, 1, 0, 0, 7), dt.datetime(2024, 1, 1, 0, 0, 7),
                                   dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 5), epoch, epoch, epoch,
                                   epoch, epoch, epoch]


def test_dates_at_the_edge_of_their_shapes(spark):
    want = {"2024-01-05\n": None, "2024-01-01 24:00:00": None, "2024-01-01 23:59:60": None, "1900-02-29": None,
            "2024-1-5": None, "2024-01-05T10:11:12": None, "29-Feb-2023": None, "05-Jan-2024\n": None,
            "0000-12-31": "0000-12-31 00:00:00", "0001-01-01": "0001-01-01 00:00:00", "05-JAN-2024": "2024-01-05 00:00:00",
            "9999-12-31 23:59:59.999": "9999-12-31 23:59:59.999", " 1582-10-10 ": "1582-10-10 00:00:00"}
    rows = _one_col(spark, list(want)).select("c", dates.parse_statement_date(F.col("c")).cast("string").alias("d")).collect()
    assert {r.c: r.d for r in rows} == want


def test_millis_to_timestamp(spark):
    df = spark.createDataFrame([(0,), (1498694400123,), (-1,), (None,), (9223372036854775807,)], "ms bigint")
    got = [r.t for r in df.select(dates.millis_to_timestamp(F.col("ms")).alias("t")).collect()]
    assert got == [dt.datetime(1970, 1, 1), dt.datetime(2017, 6, 29, 0, 0, 0, 123000),
                   dt.datetime(1969, 12, 31, 23, 59, 59, 999000), None, None]


def test_number_text_to_millis_drops_fraction(spark):
    got = [r.m for r in _one_col(spark, ["1700000000000.75", "-1.5", "1.7E12", "x", None, "true"]).select(
        dates.number_text_to_millis(F.col("c")).alias("m")).collect()]
    assert got == [1700000000000, -1, 1700000000000, None, None, None]


def test_accounts(spark):
    rows = _one_col(spark, [" AC-007 ", "none", None, "\t12 "]).select(
        accounts.digits_only(F.col("c")).alias("d"), accounts.trim_spaces(F.col("c")).alias("t")).collect()
    assert [(r.d, r.t) for r in rows] == [("007", "AC-007"), ("", "none"), (None, None), ("12", "\t12")]


def test_stable_uuid(spark):
    df = spark.createDataFrame([("a.xlsx", 2), ("a.xlsx", 3), ("b.xlsx", 2), ("a.xlsx", 2)], "f string, r bigint")
    got = [r.u for r in df.select(ids.stable_uuid(F.col("f"), F.col("r")).alias("u")).collect()]
    shape = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-3[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")
    assert all(shape.match(u) for u in got)
    assert got[0] == got[3] and len(set(got[:3])) == 3


@pytest.mark.parametrize("text,expected", [("N/A", True), ("#N/A", True), (" None ", True), ("none", False)])
def test_na_markers(spark, text, expected):
    assert _one_col(spark, [text]).select(cells.is_na_marker(F.col("c")).alias("v")).first().v is expected


def test_rename_headers_and_random_ids(spark):
    from ledgerflow.operators import statements
    sheet = spark.createDataFrame([("f", 2, " 1 ", "2024-01-01", "x", "5")],
                                  "source_file string, sheet_row bigint, `Account No` string, DATE string, "
                                  "`CHQ.NO.` string, `DEPOSIT AMT` string")
    renamed = statements.rename_headers(sheet)
    assert {"account_no", "txn_date", "chq_no", "deposit_amt", "balance_amt"} <= set(renamed.columns)
    row = statements.loaded_rows(statements.normalise_statement_rows(renamed)).first()
    assert (row.account_number, row.cheque_number, row.deposit_amount, row.balance_amount) == (" 1 ", "x", 5.0, 0.0)
    a = statements.normalise_statement_rows(renamed, random_ids=True).first().transaction_id
    b = statements.normalise_statement_rows(renamed, random_ids=True).first().transaction_id
    assert len(a) == 36 and a != b
