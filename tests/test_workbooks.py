"""Reading statement workbooks written by the test (made-up statements)."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from ledgerflow.operators import statements
from ledgerflow.plans import jobs
from ledgerflow.sources.tables import read_table
from ledgerflow.sources.workbooks import read_workbooks, workbook_files
from tests.xlsx_files import write_xlsx

HEADER = ["Account No", "DATE", "TRANSACTION DETAILS", "CHQ.NO.", "VALUE DATE",
          "WITHDRAWAL AMT", "DEPOSIT AMT", "BALANCE AMT", ".", "EXTRA"]


def _folder() -> str:
    return tempfile.mkdtemp(prefix="ledgerflow-xlsx-")


def test_reads_every_workbook_with_typed_cells(spark):
    folder = _folder()
    write_xlsx(os.path.join(folder, "a.xlsx"), [
        HEADER,
        ["409000611074'", ("date", 45292.5), "TRF FROM ACME", 873, ("date", 45293), 100.5, None, 1000, ".", "x"],
        [("inline", " 0042 "), "05-Jan-2024", None, None, None, "bad", None, -12.25, None, None],
        [],
        ["1", None, None, None, None, None, 5, "N/A", None, None],
    ])
    write_xlsx(os.path.join(folder, "b.xlsx"), [HEADER[:3], ["7", ("date", 1.25), "A"]], date1904=True)
    os.makedirs(os.path.join(folder, "sub"))
    write_xlsx(os.path.join(folder, "sub", "c.xlsx"), [["DATE", "Account No"], ["2024-02-30", "9"]])
    rows = sorted(read_workbooks(spark, folder).collect(), key=lambda r: (r.source_file, r.sheet_row))
    assert len(rows) == 5
    a2, a3, a5, b2, c2 = rows
    assert a2.source_file.endswith("a.xlsx") and a2.sheet_row == 2
    assert (a2.account_no, a2.txn_date, a2.chq_no, a2.value_date) == ("409000611074'", "2024-01-01 12:00:00", "873", "2024-01-02")
    assert (a2.withdrawal_amt, a2.deposit_amt, a2.balance_amt, a2.trailing_mark) == ("100.5", None, "1000", ".")
    assert (a3.account_no, a3.txn_date, a3.withdrawal_amt, a3.balance_amt) == (" 0042 ", "05-Jan-2024", "bad", "-12.25")
    assert a5.sheet_row == 5 and a5.balance_amt == "N/A"
    assert (b2.account_no, b2.txn_date, b2.chq_no) == ("7", "1904-01-02 06:00:00", None)
    assert (c2.account_no, c2.txn_date) == ("9", "2024-02-30")


def test_workbook_rows_load_like_sheet_rows(spark):
    folder = _folder()
    write_xlsx(os.path.join(folder, "a.xlsx"), [
        HEADER[:9],
        ["1", ("date", 45292.5), None, None, None, 100.5, None, 1000, "."],
        ["2", "not a date", None, None, None, "1,000", None, 1, "."],
    ])
    norm = statements.normalise_statement_rows(read_workbooks(spark, folder))
    kept = statements.loaded_rows(norm).collect()
    rejected = statements.rejected_rows(norm).collect()
    assert len(kept) == 1 and len(rejected) == 1
    assert kept[0].transaction_date == dt.datetime(2024, 1, 1, 12) and kept[0].transaction_details == "nan"
    assert rejected[0].bad_columns == ["withdrawal_amt"]


def test_folder_without_workbooks_is_an_error(spark):
    with pytest.raises(FileNotFoundError):
        read_workbooks(spark, _folder())


def test_workbook_folder_load_and_rerun(spark, sf0001):
    from ledgerflow.plans import jobs
    from ledgerflow.sources.tables import read_table
    folder, root = _folder(), _folder()
    write_xlsx(os.path.join(folder, "a.xlsx"), [HEADER[:9], ["1", "2024-01-01", None, None, None, 1, None, 2, "."]])
    catalog = read_table(spark, sf0001, "target_catalog")
    first = jobs.ingest_workbooks(spark, folder, catalog, f"{root}/raw", f"{root}/rej", f"{root}/s1")
    second = jobs.ingest_workbooks(spark, folder, catalog, f"{root}/raw", f"{root}/rej", f"{root}/s2")
    assert first.counts["rows_written"] == 1 and second.counts["rows_written"] == 0
    assert spark.read.parquet(f"{root}/raw").count() == 1


def test_publish_workbook_rows(spark):
    import json
    from ledgerflow.plans import jobs
    folder, out = _folder(), _folder()
    write_xlsx(os.path.join(folder, "a.xlsx"), [HEADER[:9], ["1", ("date", 45292.5), "x", None, "2024-01-02",
                                                             "1,5", None, " 2 ", "."]])
    report = jobs.publish_workbook_rows(spark, folder, f"{out}/topic")
    value = json.loads(report.rows.first().value)
    assert value == {"Account No": "1", "DATE": 1704110400000, "TRANSACTION DETAILS": "x", "CHQ.NO.": None,
                     "VALUE DATE": 1704153600000, "WITHDRAWAL AMT": None, "DEPOSIT AMT": None, "BALANCE AMT": 2.0,
                     ".": "."}
    assert report.counts == {"messages_published": 1}


def test_large_sheet_comes_back_in_bounded_batches(spark):
    folder = _folder()
    rows = [HEADER[:3]] + [[str(i), "2024-01-01", f"row {i}"] for i in range(1000)]
    write_xlsx(os.path.join(folder, "big.xlsx"), rows)
    df = read_workbooks(spark, folder, batch_rows=64)
    got = df.select("sheet_row", "account_no").collect()
    assert len(got) == 1000
    assert sorted(r.sheet_row for r in got) == list(range(2, 1002))
    assert {r.account_no for r in got} == {str(i) for i in range(1000)}


def test_workbooks_reach_the_clean_table_past_a_damaged_file(spark, sf0001):
    folder, root = _folder(), tempfile.mkdtemp(prefix="ledgerflow-clean-")
    write_xlsx(os.path.join(folder, "good.xlsx"), [
        HEADER,
        ["409000611074'", ("date", 45292.5), "TRF FROM ACME", 873, None, 100.5, None, -1000, ".", None],
        ["12", None, "bad amount", None, None, "ten", None, None, None, None]])
    with open(os.path.join(folder, "damaged.xlsx"), "wb") as f:  # made up: no archive at all
        f.write(b"not a workbook")
    for run in range(2):
        report = jobs.workbooks_to_clean_table(spark, workbook_files(spark, folder),
                                               read_table(spark, sf0001, "target_catalog"), root)
        assert report.counts["unreadable_files_written"] == 1 - run
        assert (report.counts["rows_read"], report.counts["rows_rejected"]) == (2, 1)
        row, = spark.read.parquet(f"{root}/clean").collect()
        assert (row.account_number, row.transaction_date, row.transaction_details, row.cheque_number) == (
            "409000611074", dt.datetime(2024, 1, 1, 12), "TRF FROM ACME", "873")
        assert (row.withdrawal_amount, row.deposit_amount, row.balance_amount) == (100.5, 0.0, -1000.0)
        assert spark.read.parquet(f"{root}/raw").count() == 1
    assert "damaged.xlsx" in spark.read.parquet(f"{root}/unreadable").first().source_file


def test_iso_dates_and_long_numbers(tmp_path):
    from ledgerflow.sources.workbooks import decode_first_sheet
    write_xlsx(f"{tmp_path}/a.xlsx", [[("iso", "2024-05-01T13:14:15.250"), ("iso", "2024-05-02"), ("iso", "2024-05-03T00:00:00Z")],
                                      ["1.2345678901234567E+16", 12345678901234567890, "x"]])
    with open(f"{tmp_path}/a.xlsx", "rb") as file:
        rows = [cells for _, cells in decode_first_sheet(file.read())]
    assert rows[0] == {0: "2024-05-01 13:14:15", 1: "2024-05-02 00:00:00", 2: "2024-05-03 00:00:00"}
    assert rows[1] == {0: "1.2345678901234567E+16", 1: "12345678901234567890", 2: "x"}


def test_numbers_stored_with_an_exponent_are_their_digits():
    from ledgerflow.sources.workbooks import _number_text
    texts = {"1.2345678901234567E+16": "12345678901234567", "8.73E2": "873", "873.0": "873", "1.5": "1.5", "-2e0": "-2", "x": "x",
             "NaN": "NaN"}
    assert {raw: _number_text(raw) for raw in texts} == texts
