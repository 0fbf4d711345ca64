"""Stream queries: each runs its Structured Streaming job over the retained topic or
feed until everything available is processed, then returns the target table.

The files of the stored table are the stream source, so the job reads exactly
what a consumer starting at the earliest offset would read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import summaries
from ledgerflow.plans.keyed_queries import amount_table, ledger_table
from ledgerflow.schemas import AMOUNT_KEY, AMOUNT_VALUES, LEDGER_KEY, LEDGER_VALUES
from ledgerflow.session import apply_session_rules, new_run_dir
from ledgerflow.sinks.tables import KeyedTable
from ledgerflow.sources.tables import read_table, stream_location
from ledgerflow.sources.topics import read_topic_stream
from ledgerflow.streaming import jobs as stream_jobs


def _table_stream(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """A stream over the files of one stored table."""
    path, glob = stream_location(spark, sf_dir, name)
    reader = spark.readStream.schema(read_table(spark, sf_dir, name).schema)
    return (reader.option("pathGlobFilter", glob) if glob else reader).parquet(path)


def stream_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the transaction stream over the retained topic into a new transactions_event table."""
    apply_session_rules(spark)
    root = new_run_dir(spark, "stream_transactions")
    topic = read_topic_stream(spark, *stream_location(spark, sf_dir, "transaction_messages"))
    stream_jobs.run_to_end(stream_jobs.start_transaction_stream(
        topic, f"{root}/transactions_event", f"{root}/_checkpoint", stream_jobs.AVAILABLE_NOW))
    return spark.read.parquet(f"{root}/transactions_event")


def stream_first_deliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the transaction stream without redelivered messages into a new table; rows keep their position.

    The files of a stored topic don't tell the order of its messages, so one micro-batch takes them all.
    """
    root = new_run_dir(spark, "stream_first_deliveries")
    topic = read_topic_stream(spark, *stream_location(spark, sf_dir, "transaction_messages"), max_files_per_trigger=None)
    stream_jobs.run_to_end(stream_jobs.start_first_delivery_stream(
        topic, f"{root}/transactions_event", f"{root}/_checkpoint", stream_jobs.AVAILABLE_NOW))
    return spark.read.parquet(f"{root}/transactions_event")


def stream_balance_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream all statement rows past their accounts' last balances; returns the rows that don't follow."""
    root = new_run_dir(spark, "stream_balance_gaps")
    stream_jobs.run_to_end(stream_jobs.start_balance_gap_stream(
        _table_stream(spark, sf_dir, "statement_sheet"), f"{root}/gaps", f"{root}/_checkpoint", stream_jobs.AVAILABLE_NOW))
    return spark.read.parquet(f"{root}/gaps")


def stream_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the test-event stream over the retained topic into a new processed_events table."""
    apply_session_rules(spark)
    root = new_run_dir(spark, "stream_events")
    topic = read_topic_stream(spark, *stream_location(spark, sf_dir, "event_messages"))
    stream_jobs.run_to_end(stream_jobs.start_event_stream(
        topic, f"{root}/processed_events", f"{root}/_checkpoint", stream_jobs.AVAILABLE_NOW))
    return spark.read.parquet(f"{root}/processed_events")


def minute_count_table(root: str) -> KeyedTable:
    """Running counts per (minute, test value), added up micro-batch by micro-batch."""
    return KeyedTable(root, ["window_start", "test_data"], None, ["n_events"])


def stream_event_counts_per_minute(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per whole UTC minute of the event stream: events and distinct test values, late events included.

    The stream keeps running counts per (minute, test value); the result sums
    them per minute.
    """
    apply_session_rules(spark)
    root = new_run_dir(spark, "stream_event_counts_per_minute")
    table = minute_count_table(f"{root}/minute_counts")
    topic = read_topic_stream(spark, *stream_location(spark, sf_dir, "event_messages"))
    stream_jobs.run_to_end(stream_jobs.start_minute_count_stream(
        spark, topic, table, f"{root}/_checkpoint", stream_jobs.AVAILABLE_NOW))
    return summaries.minute_totals(table.read(spark))


def stream_upsert_ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the ledger write feed, micro-batch by micro-batch, into a new keyed ledger."""
    apply_session_rules(spark)
    root = new_run_dir(spark, "stream_upsert_ledger")
    table = ledger_table(f"{root}/keyed_transactions")
    stream_jobs.run_to_end(stream_jobs.start_upsert_stream(
        spark, _table_stream(spark, sf_dir, "ledger_upserts"), table, f"{root}/rejects",
        f"{root}/_checkpoint", stream_jobs.AVAILABLE_NOW))
    return table.read(spark).select(*LEDGER_KEY, *LEDGER_VALUES, "write_seq")


def stream_upsert_amounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the amount write feed, micro-batch by micro-batch, into a new keyed amount table."""
    apply_session_rules(spark)
    root = new_run_dir(spark, "stream_upsert_amounts")
    table = amount_table(f"{root}/keyed_amounts")
    stream_jobs.run_to_end(stream_jobs.start_upsert_stream(
        spark, _table_stream(spark, sf_dir, "amount_upserts"), table, f"{root}/rejects",
        f"{root}/_checkpoint", stream_jobs.AVAILABLE_NOW))
    return table.read(spark).select(*AMOUNT_KEY, *AMOUNT_VALUES, "write_seq")
