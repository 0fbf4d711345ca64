"""Batch queries over the statement sheet, the raw table and the clean table.

Each function takes a session and the folder holding the input tables and
returns a DataFrame. Jobs that write tables write them under a fresh folder
of the session's shared root and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import json as json_fns
from ledgerflow.operators import chains, checks, duplicates, summaries
from ledgerflow.operators import clean as clean_ops
from ledgerflow.operators import statements as stmt_ops
from ledgerflow.plans import jobs
from ledgerflow.session import new_run_dir, apply_session_rules
from ledgerflow.sinks import jdbc
from ledgerflow.sinks import tables as sink_tables
from ledgerflow.sources.tables import read_table, spread
from ledgerflow.sources.topics import read_topic_stream
from ledgerflow.streaming import jobs as stream_jobs


def _sheet(spark: SparkSession, sf_dir: str) -> DataFrame:
    apply_session_rules(spark)
    return spread(read_table(spark, sf_dir, "statement_sheet"))


def _raw(spark: SparkSession, sf_dir: str) -> DataFrame:
    apply_session_rules(spark)
    return spread(read_table(spark, sf_dir, "raw_transactions"))


def batch_clean_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The rows the daily batch puts in the clean table, with lineage (no writes)."""
    return clean_ops.clean_transactions(stmt_ops.loaded_rows(
        stmt_ops.normalise_statement_rows(_sheet(spark, sf_dir))))


def ingest_statements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load statement rows into a new raw table; returns the loaded rows with lineage."""
    root = new_run_dir(spark, "ingest_statements")
    report = jobs.ingest_statements(spark, _sheet(spark, sf_dir), read_table(spark, sf_dir, "target_catalog"),
                                    f"{root}/raw", f"{root}/rejects", f"{root}/staging")
    return report.rows


def ingest_statements_legacy_target(spark: SparkSession, sf_dir: str) -> DataFrame:
    """As ingest_statements, into a target without the cheque column (looked up, not assumed)."""
    root = new_run_dir(spark, "ingest_statements_legacy_target")
    report = jobs.ingest_statements(spark, _sheet(spark, sf_dir), read_table(spark, sf_dir, "target_catalog"),
                                    f"{root}/raw", f"{root}/rejects", f"{root}/staging",
                                    target_table="transactions_legacy")
    return report.rows


def split_rejected_statement_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sheet rows the load rejects, with the failing amount columns and their cells."""
    return stmt_ops.rejected_rows(stmt_ops.normalise_statement_rows(_sheet(spark, sf_dir)))


def load_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows read, loaded, rejected and loaded-with-epoch-date per workbook."""
    return summaries.load_row_counts(stmt_ops.normalise_statement_rows(_sheet(spark, sf_dir)))


def statement_batch_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The daily batch into new raw and clean tables; returns the clean rows with lineage."""
    root = new_run_dir(spark, "statement_batch_run")
    report = jobs.statement_batch_run(spark, _sheet(spark, sf_dir),
                                      read_table(spark, sf_dir, "target_catalog"), root)
    return report.rows


def workbooks_to_clean_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored workbook files through new raw and clean tables; returns the clean rows with lineage."""
    root = new_run_dir(spark, "workbooks_to_clean_table")
    files = read_table(spark, sf_dir, "statement_workbooks").withColumnRenamed("file_path", "path")
    return jobs.workbooks_to_clean_table(spark, files, read_table(spark, sf_dir, "target_catalog"), root).rows


def clean_raw_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean the raw table into a new clean table (signed amounts); returns the table."""
    root = new_run_dir(spark, "clean_raw_transactions")
    return jobs.clean_transactions(spark, _raw(spark, sf_dir), f"{root}/clean").rows


def clean_raw_transactions_unsigned(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean the raw table with the original digit-stripping amount rule (no writes)."""
    return clean_ops.clean_transactions(_raw(spark, sf_dir), clean_ops.UNSIGNED)


def preview_clean_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 clean rows with the smallest transaction ids."""
    return jobs.preview(clean_ops.clean_transactions(_raw(spark, sf_dir)))


def target_ddl_from_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Column definitions of the relational target, derived from the clean result's schema."""
    schema = clean_ops.clean_transactions(_raw(spark, sf_dir)).schema
    return spark.createDataFrame(jdbc.column_definitions(schema),
                                 "column_name string, ordinal_position int, sql_type string, is_key boolean")


def export_clean_json_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the clean rows as JSON lines to a new folder; returns (transaction_id, json_line)."""
    root = new_run_dir(spark, "export_clean_json_lines")
    cleaned = clean_ops.clean_transactions(_raw(spark, sf_dir))
    no_nan = [F.when(~F.isnan(c), F.col(c)).alias(c) if t == "double" else F.col(c)
              for c, t in cleaned.dtypes]
    lines = cleaned.select(json_fns.to_json_object(F.struct(*no_nan)).alias("value"))
    sink_tables.write_counted(lines, f"{root}/lines", "append", "text")
    back = spark.read.text(f"{root}/lines")
    return back.select(F.get_json_object("value", "$.transaction_id").alias("transaction_id"),
                       F.col("value").alias("json_line"))


def account_monthly_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per digits-only account and UTC month of the daily batch's clean rows.

    Rows, withdrawal and deposit totals, and the balance range.
    """
    return summaries.account_monthly_summary(batch_clean_rows(spark, sf_dir))


def top_accounts_by_withdrawals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten accounts (digits only, non-empty) with the largest total withdrawals in the daily batch's clean rows."""
    return summaries.top_accounts_by_withdrawals(batch_clean_rows(spark, sf_dir))


def approx_withdrawal_quantiles_per_account(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of each account's positive withdrawals in the daily batch."""
    return summaries.withdrawal_quantiles(batch_clean_rows(spark, sf_dir))


def balance_continuity_breaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Loaded sheet rows whose running balance does not follow from the previous row of the workbook."""
    return checks.balance_continuity_breaks(stmt_ops.normalise_statement_rows(_sheet(spark, sf_dir)))


def statement_rows_out_of_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Loaded sheet rows listed after a later-dated row of the same account cell in the same workbook."""
    return checks.statement_rows_out_of_order(stmt_ops.normalise_statement_rows(_sheet(spark, sf_dir)))


def copied_statement_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pairs of workbooks that repeat each other cell for cell (re-exported copies)."""
    return duplicates.copied_files(_sheet(spark, sf_dir))


def account_format_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every account text in the sheets and the raw table, with its digits, counts per table and variant count."""
    sheet = _sheet(spark, sf_dir).select(F.col("account_no").alias("account_text"))
    raw = _raw(spark, sf_dir).select(F.col("account_number").alias("account_text"))
    return summaries.account_format_variants(sheet, raw)


def duplicate_raw_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of raw rows inserted more than once under different ids by reruns."""
    return duplicates.duplicate_groups(_raw(spark, sf_dir))


def dedupe_raw_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the deduplicated raw table as a new version; returns that version."""
    root = new_run_dir(spark, "dedupe_raw_transactions")
    path = f"{root}/raw_deduped/v=000000000001"
    duplicates.dedupe(_raw(spark, sf_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def cheque_number_reuse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cheque numbers held by two or more distinct transactions of one account, after removing rerun copies."""
    return duplicates.cheque_number_reuse(duplicates.dedupe(_raw(spark, sf_dir)))


def publish_statement_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish every sheet row to a new topic folder; returns (source_file, sheet_row, value)."""
    root = new_run_dir(spark, "publish_statement_rows")
    return jobs.publish_statement_rows(spark, _sheet(spark, sf_dir), f"{root}/topic").rows


def statement_rows_through_topic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sheet rows published to a new topic folder, then run through the transaction stream.

    Returns the transactions_event table the stream wrote.
    """
    root = new_run_dir(spark, "statement_rows_through_topic")
    jobs.publish_statement_rows(spark, _sheet(spark, sf_dir), f"{root}/topic")
    return run_transaction_stream(spark, f"{root}/topic", root)


def run_transaction_stream(spark: SparkSession, topic_dir: str, root: str) -> DataFrame:
    """Run the transaction stream over a topic folder until it is drained; returns its table."""
    topic = read_topic_stream(spark, topic_dir)
    stream_jobs.run_to_end(stream_jobs.start_transaction_stream(
        topic, f"{root}/transactions_event", f"{root}/_checkpoint", stream_jobs.AVAILABLE_NOW))
    return spark.read.parquet(f"{root}/transactions_event")



def balance_chain_reconstruction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each account's order recovered from balances: predecessor, chain head and position per row."""
    return chains.balance_chains(spark, stmt_ops.normalise_statement_rows(_sheet(spark, sf_dir)))


def rejected_cell_shapes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shapes of the amount cells the load rejects, per column, with counts and an example."""
    return summaries.rejected_cell_shapes(
        stmt_ops.rejected_rows(stmt_ops.normalise_statement_rows(_sheet(spark, sf_dir))))
