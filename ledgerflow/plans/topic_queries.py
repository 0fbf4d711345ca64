"""Batch queries over the retained transaction and test-event topics and record files.

The decoders are the same functions the stream jobs run, so a batch backfill
and the stream agree row for row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.dates import epoch
from ledgerflow.operators import anomalies, calendar, checks, duplicates, patterns, summaries, transfers
from ledgerflow.operators import messages as msg_ops
from ledgerflow.operators import records as record_ops
from ledgerflow.plans import jobs
from ledgerflow.plans.batch_queries import batch_clean_rows, run_transaction_stream
from ledgerflow.session import new_run_dir, apply_session_rules
from ledgerflow.sinks import tables as sink_tables
from ledgerflow.sources.tables import read_table, spread
from ledgerflow.sources.topics import read_topic

POSITION = ("topic_partition", "msg_offset")


def _messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    apply_session_rules(spark)
    return spread(read_topic(spark, sf_dir, glob="transaction_messages.parquet"))


def _events(spark: SparkSession, sf_dir: str) -> DataFrame:
    apply_session_rules(spark)
    return msg_ops.decode_events_strict(spread(read_topic(spark, sf_dir, glob="event_messages.parquet")))


def _record_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    apply_session_rules(spark)
    return spread(read_table(spark, sf_dir, "record_files"))


def stream_rows(spark: SparkSession, sf_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """What the transaction stream writes, decoded from the retained topic (no writes)."""
    return msg_ops.decode_transactions(_messages(spark, sf_dir), keep)


def backfill_transactions_from_topic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild transaction rows from the retained topic, tagged by position.

    Skipped messages go to a dead-letter table and the rows to a new
    transactions table, both under a fresh folder; returns the rows written.
    """
    root = new_run_dir(spark, "backfill_transactions_from_topic")
    messages = _messages(spark, sf_dir)
    sink_tables.write_counted(msg_ops.dead_letters(messages), f"{root}/dead_letters")
    sink_tables.write_counted(msg_ops.decode_transactions(messages, POSITION), f"{root}/transactions_event")
    return spark.read.parquet(f"{root}/transactions_event")


def dead_letter_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the messages lenient decoding skips to a new dead-letter table; returns it."""
    root = new_run_dir(spark, "dead_letter_messages")
    sink_tables.write_counted(msg_ops.dead_letters(_messages(spark, sf_dir)), f"{root}/dead_letters")
    return spark.read.parquet(f"{root}/dead_letters")


def message_decode_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per topic partition: messages, decoded, skipped, and the offset range."""
    return summaries.message_decode_summary(msg_ops.classify_messages(_messages(spark, sf_dir)))


def redelivered_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Message texts delivered more than once, with the first delivery's position and the copy count."""
    return duplicates.redelivered_messages(_messages(spark, sf_dir))


def late_transaction_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Messages whose event time trails the latest earlier-published event time by more than 15 seconds."""
    return checks.late_messages(spark, stream_rows(spark, sf_dir, POSITION + ("publish_ts",)))


def latest_balance_per_account(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each account text's balance on its latest-dated streamed row, with that message's position."""
    return summaries.latest_balance_per_account(stream_rows(spark, sf_dir, POSITION + ("publish_ts",)))


def account_daily_balances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each account text's end-of-day balance for every day between its first and last streamed row."""
    return calendar.account_daily_balances(stream_rows(spark, sf_dir, POSITION + ("publish_ts",)))


def data_availability_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows that the daily batch and the stream hold for every calendar day, days without data included."""
    return calendar.data_availability_by_day(batch_clean_rows(spark, sf_dir), stream_rows(spark, sf_dir))


def account_daily_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per account text and UTC day of the streamed rows: rows, withdrawals, deposits and net flow."""
    return summaries.account_daily_totals(stream_rows(spark, sf_dir))


def approx_distinct_accounts_per_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated distinct account texts per month of the streamed rows, with exact row counts."""
    return summaries.approx_distinct_accounts_per_month(stream_rows(spark, sf_dir))


def batch_stream_account_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per digits-only account: rows and net flow in the daily batch and in the stream, and their difference."""
    return summaries.batch_stream_reconciliation(batch_clean_rows(spark, sf_dir), stream_rows(spark, sf_dir))


def transaction_anomaly_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Robust z-score of each streamed transaction's net amount within its account, with an anomaly flag."""
    return anomalies.anomaly_scores(stream_rows(spark, sf_dir, POSITION))


def event_delivery_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per test value of the event stream: rows, distinct timestamps, first and last event time."""
    return summaries.event_delivery_check(_events(spark, sf_dir))


def publish_record_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish record-file records to a new topic folder; returns the messages."""
    root = new_run_dir(spark, "publish_record_files")
    return jobs.publish_records(spark, _record_files(spark, sf_dir), f"{root}/topic",
                                f"{root}/rejects", f"{root}/staging").rows


def record_file_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Record files and array elements that cannot be published, with the reason."""
    return record_ops.record_rejects(record_ops.explode_record_files(_record_files(spark, sf_dir)))


def record_files_to_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Record files published to a new topic folder, then run through the transaction stream.

    Returns the transactions_event table the stream wrote.
    """
    root = new_run_dir(spark, "record_files_to_transactions")
    jobs.publish_records(spark, _record_files(spark, sf_dir), f"{root}/topic", f"{root}/rejects",
                         f"{root}/staging")
    return run_transaction_stream(spark, f"{root}/topic", root)



def event_time_delay_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per topic partition: quantiles and maximum of publish delay behind event time, and how many exceed 15 s."""
    return summaries.event_time_delay_profile(stream_rows(spark, sf_dir, ("topic_partition", "publish_ts")))


def first_delivery_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What the transaction stream without redelivered messages writes, from the retained topic (no writes)."""
    return msg_ops.decode_transactions(duplicates.first_deliveries(_messages(spark, sf_dir)), POSITION)


def transfer_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Withdrawals of the streamed rows with the equal deposits they became in another account within 72 hours."""
    return transfers.match_transfers(first_delivery_rows(spark, sf_dir).where(F.col("transaction_date") != epoch()))


def circular_transfers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Transfers whose money comes back to the account it left, with the earliest return."""
    return transfers.returning_transfers(transfer_pairs(spark, sf_dir))


def recurring_payments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Equal withdrawals that leave an account at a steady interval, such as rent and instalments."""
    return patterns.recurring_payments(first_delivery_rows(spark, sf_dir))


def transaction_detail_templates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Kinds of transaction details by the words they share, with rows and amounts of each."""
    return patterns.detail_templates(stream_rows(spark, sf_dir))


def account_activity_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bursts of activity of each account, which quiet days separate."""
    return patterns.activity_sessions(stream_rows(spark, sf_dir))


def account_retention_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated accounts active in both and in either of every two months."""
    return patterns.retention_by_month(stream_rows(spark, sf_dir))
