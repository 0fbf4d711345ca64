"""Keyed tables fed by write logs: latest write per key wins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import calendar, summaries
from ledgerflow.plans import jobs
from ledgerflow.schemas import AMOUNT_KEY, AMOUNT_VALUES, LEDGER_KEY, LEDGER_VALUES
from ledgerflow.session import new_run_dir, apply_session_rules
from ledgerflow.sinks.tables import KeyedTable
from ledgerflow.sources.tables import read_table


def ledger_table(root: str) -> KeyedTable:
    """The keyed ledger: latest write per (transaction_date, account_number)."""
    return KeyedTable(root, LEDGER_KEY, "write_seq", LEDGER_VALUES)


def amount_table(root: str) -> KeyedTable:
    """The keyed amount table: latest write per id."""
    return KeyedTable(root, AMOUNT_KEY, "write_seq", AMOUNT_VALUES)


def upsert_ledger_by_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the ledger write log to a new keyed ledger; returns its rows."""
    apply_session_rules(spark)
    root = new_run_dir(spark, "upsert_ledger_by_key")
    return jobs.upsert(spark, read_table(spark, sf_dir, "ledger_upserts"),
                       ledger_table(f"{root}/keyed_transactions"), f"{root}/rejects").rows


def upsert_amounts_by_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the amount write log to a new keyed amount table; returns its rows."""
    apply_session_rules(spark)
    root = new_run_dir(spark, "upsert_amounts_by_id")
    return jobs.upsert(spark, read_table(spark, sf_dir, "amount_upserts"),
                       amount_table(f"{root}/keyed_amounts"), f"{root}/rejects").rows


def insert_values(spark: SparkSession, table: KeyedTable, rows: list[tuple]) -> DataFrame:
    """Insert literal rows as the newest writes (after every write already applied)."""
    current = table.read(spark)
    start = current.agg(F.max(table.order)).first()[0] if current is not None else None
    start = (start or 0) + 1
    schema = ", ".join([f"{k} string" for k in table.key] + [f"{v} double" for v in table.values])
    literal = spark.createDataFrame(rows, schema).withColumn(
        table.order, F.lit(start) + F.monotonically_increasing_id())
    table.add(literal, f"after-{start - 1}")
    return table.read(spark)


def insert_literal_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The keyed amount table after the write log, with ('id1', 123.45) inserted last."""
    apply_session_rules(spark)
    root = new_run_dir(spark, "insert_literal_values")
    table = amount_table(f"{root}/keyed_amounts")
    jobs.upsert(spark, read_table(spark, sf_dir, "amount_upserts"), table, f"{root}/rejects")
    return insert_values(spark, table, [("id1", 123.45)]).select("id", "amount")


def ledger_key_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per ledger key: write count, first and last write sequence and time, distinct balances."""
    apply_session_rules(spark)
    return summaries.ledger_key_history(read_table(spark, sf_dir, "ledger_upserts"))


def ledger_version_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every value the keyed ledger held, with the writes between which it was current."""
    apply_session_rules(spark)
    return calendar.ledger_version_history(read_table(spark, sf_dir, "ledger_upserts"))
