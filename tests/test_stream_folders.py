"""Stream queries over tables stored as a folder of several files."""

from __future__ import annotations

import datetime as dt

from ledgerflow.plans import stream_queries
from ledgerflow.schemas import STATEMENT_SHEET_SCHEMA, TOPIC_SCHEMA


def stored(spark, folder, name: str, rows: list[tuple], schema) -> str:
    """A table of one file for each row, beside a table that the stream must not read."""
    for row in rows:
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")
    spark.range(3).write.parquet(f"{folder}/other.parquet")
    return str(folder)


def test_balance_gaps(spark, tmp_path):
    cells = [("a.xlsx", 2, "7'", None, None, None, None, None, None, "100", "."),
             ("a.xlsx", 3, "7'", None, None, None, None, "30", None, "70", "."),
             ("b.xlsx", 2, "7", None, None, None, None, None, "50", "170", ".")]
    folder = stored(spark, tmp_path, "statement_sheet", cells, STATEMENT_SHEET_SCHEMA)
    found = stream_queries.stream_balance_gaps(spark, folder).collect()
    assert [tuple(r) for r in found] == [("b.xlsx", 2, "7", "a.xlsx", 3, 120.0, 170.0)]


EVENTS = [(0, n, dt.datetime(2024, 5, 1), f'{{"test_data": {n}, "event_timestamp": {1_700_000_000_000 + n}}}') for n in (1, 2, 3)]


def test_events(spark, tmp_path):
    folder = stored(spark, tmp_path, "event_messages", EVENTS, TOPIC_SCHEMA)
    found = stream_queries.stream_events(spark, folder).selectExpr("test_data", "unix_millis(event_timestamp)").collect()
    assert sorted(map(tuple, found)) == [(n, 1_700_000_000_000 + n) for n in (1, 2, 3)]


def test_event_counts_per_minute(spark, tmp_path):
    folder = stored(spark, tmp_path, "event_messages", EVENTS, TOPIC_SCHEMA)
    found = stream_queries.stream_event_counts_per_minute(spark, folder).collect()
    assert [(r.n_events, r.n_distinct_test_data) for r in found] == [(3, 3)]


def message(offset: int, minute: int, account: str) -> tuple:
    """A made-up message."""
    return 0, offset, dt.datetime(2024, 5, 1, 12, minute), f'{{"Account No": "{account}", "BALANCE AMT": 5}}'


MESSAGES = [message(2, 20, "a"), message(1, 10, "a"), message(3, 30, "b")]


def test_first_deliveries(spark, tmp_path):
    folder = stored(spark, tmp_path, "transaction_messages", MESSAGES, TOPIC_SCHEMA)
    found = stream_queries.stream_first_deliveries(spark, folder).collect()
    assert sorted((r.msg_offset, r.account_no) for r in found) == [(1, "a"), (3, "b")]


def test_transactions(spark, tmp_path):
    folder = stored(spark, tmp_path, "transaction_messages", MESSAGES, TOPIC_SCHEMA)
    found = stream_queries.stream_transactions(spark, folder).collect()
    assert sorted((r.account_no, r.balance_amt) for r in found) == [("a", 5.0), ("a", 5.0), ("b", 5.0)]


def test_upsert_amounts(spark, tmp_path):
    folder = stored(spark, tmp_path, "amount_upserts", [(2, "a", 5.0), (1, "a", 4.0), (3, "b", 6.0)],
                    "write_seq long, id string, amount double")
    found = stream_queries.stream_upsert_amounts(spark, folder).collect()
    assert sorted(map(tuple, found)) == [("a", 5.0, 2), ("b", 6.0, 3)]


def test_upsert_ledger(spark, tmp_path):
    writes = [(2, "2024-05-01", "7", "later", "N/A", 0.0, 1.0, 5.0), (1, "2024-05-01", "7", "earlier", "N/A", 0.0, 1.0, 4.0)]
    folder = stored(spark, tmp_path, "ledger_upserts", writes,
                    "write_seq long, transaction_date string, account_number string, transaction_details string, "
                    "cheque_number string, withdrawal_amount double, deposit_amount double, balance_amount double")
    found = stream_queries.stream_upsert_ledger(spark, folder).collect()
    assert [tuple(r) for r in found] == [("2024-05-01", "7", "later", "N/A", 0.0, 1.0, 5.0, 2)]
