"""Every query with DuckDB SQL stating its result gives the same rows as that SQL."""

from __future__ import annotations

import pytest

from ledgerflow.plans import batch_queries, keyed_queries, duckdb_sql, stream_queries, topic_queries
from tests.compare import assert_same_rows

QUERIES = {
    "stream_balance_gaps": stream_queries.stream_balance_gaps,
    "stream_first_deliveries": stream_queries.stream_first_deliveries,
    "recurring_payments": topic_queries.recurring_payments,
    "transaction_detail_templates": topic_queries.transaction_detail_templates,
    "account_activity_sessions": topic_queries.account_activity_sessions,
    "ingest_statements": batch_queries.ingest_statements,
    "ingest_statements_legacy_target": batch_queries.ingest_statements_legacy_target,
    "split_rejected_statement_rows": batch_queries.split_rejected_statement_rows,
    "load_row_counts": batch_queries.load_row_counts,
    "statement_batch_run": batch_queries.statement_batch_run,
    "clean_raw_transactions": batch_queries.clean_raw_transactions,
    "preview_clean_rows": batch_queries.preview_clean_rows,
    "account_monthly_summary": batch_queries.account_monthly_summary,
    "top_accounts_by_withdrawals": batch_queries.top_accounts_by_withdrawals,
    "balance_continuity_breaks": batch_queries.balance_continuity_breaks,
    "statement_rows_out_of_order": batch_queries.statement_rows_out_of_order,
    "copied_statement_files": batch_queries.copied_statement_files,
    "account_format_variants": batch_queries.account_format_variants,
    "duplicate_raw_transactions": batch_queries.duplicate_raw_transactions,
    "dedupe_raw_transactions": batch_queries.dedupe_raw_transactions,
    "cheque_number_reuse": batch_queries.cheque_number_reuse,
    "statement_rows_through_topic": batch_queries.statement_rows_through_topic,
    "stream_transactions": stream_queries.stream_transactions,
    "backfill_transactions_from_topic": topic_queries.backfill_transactions_from_topic,
    "dead_letter_messages": topic_queries.dead_letter_messages,
    "message_decode_summary": topic_queries.message_decode_summary,
    "redelivered_messages": topic_queries.redelivered_messages,
    "late_transaction_messages": topic_queries.late_transaction_messages,
    "latest_balance_per_account": topic_queries.latest_balance_per_account,
    "account_daily_totals": topic_queries.account_daily_totals,
    "batch_stream_account_reconciliation": topic_queries.batch_stream_account_reconciliation,
    "stream_events": stream_queries.stream_events,
    "event_delivery_check": topic_queries.event_delivery_check,
    "stream_event_counts_per_minute": stream_queries.stream_event_counts_per_minute,
    "record_file_rejects": topic_queries.record_file_rejects,
    "record_files_to_transactions": topic_queries.record_files_to_transactions,
    "upsert_ledger_by_key": keyed_queries.upsert_ledger_by_key,
    "upsert_amounts_by_id": keyed_queries.upsert_amounts_by_id,
    "stream_upsert_ledger": stream_queries.stream_upsert_ledger,
    "stream_upsert_amounts": stream_queries.stream_upsert_amounts,
    "insert_literal_values": keyed_queries.insert_literal_values,
    "ledger_key_history": keyed_queries.ledger_key_history,
    "ledger_version_history": keyed_queries.ledger_version_history,
    "account_daily_balances": topic_queries.account_daily_balances,
    "data_availability_by_day": topic_queries.data_availability_by_day,
    "rejected_cell_shapes": batch_queries.rejected_cell_shapes,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_duckdb_sql(spark, sf001, name):
    assert_same_rows(QUERIES[name](spark, sf001), duckdb_sql.BY_QUERY[name], sf001)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_odd_tables_match_duckdb_sql(spark, name):
    from tests.conftest import data_dir
    odd = data_dir("odd")
    assert_same_rows(QUERIES[name](spark, odd), duckdb_sql.BY_QUERY[name], odd)


def test_checks_with_small_blocks_match_sql(spark, sf001):
    from ledgerflow.operators import checks, statements
    from ledgerflow.plans.topic_queries import stream_rows
    from ledgerflow.sources.tables import read_table
    norm = statements.normalise_statement_rows(read_table(spark, sf001, "statement_sheet"))
    assert_same_rows(checks.balance_continuity_breaks(norm, block_rows=7),
                     duckdb_sql.BALANCE_CONTINUITY_BREAKS, sf001)
    assert_same_rows(checks.statement_rows_out_of_order(norm, block_rows=5),
                     duckdb_sql.STATEMENT_ROWS_OUT_OF_ORDER, sf001)
    decoded = stream_rows(spark, sf001, ("topic_partition", "msg_offset", "publish_ts"))
    assert_same_rows(checks.late_messages(spark, decoded, bucket_rows=300),
                     duckdb_sql.LATE_TRANSACTION_MESSAGES, sf001)
