"""Job properties: reruns add nothing, results ignore partitioning and batching,
streams keep late rows and survive replays and restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from ledgerflow.operators import messages, statements
from ledgerflow.plans import jobs, keyed_queries
from ledgerflow.schemas import STATEMENT_SHEET_SCHEMA, TOPIC_SCHEMA
from ledgerflow.sources.tables import read_table


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="ledgerflow-test-")


def test_kept_plus_rejected_is_input(spark, sf0001):
    sheet = read_table(spark, sf0001, "statement_sheet")
    norm = statements.normalise_statement_rows(sheet)
    kept = statements.loaded_rows(norm).select("source_file", "sheet_row")
    rejected = statements.rejected_rows(norm).select("source_file", "sheet_row")
    assert kept.unionAll(rejected).exceptAll(sheet.select("source_file", "sheet_row")).count() == 0
    assert kept.count() + rejected.count() == sheet.count()


def test_only_rejected_rows_are_staged_with_their_amount_cells(spark, sf0001):
    root = _fresh()
    made_up = [("a.xlsx", 2, "7", "2024-05-01", "made up", None, None, None, "1", "5", "."),
               ("a.xlsx", 3, "7", "2024-05-01", "made up", None, None, "1,000", None, "5", ".")]
    jobs.ingest_statements(spark, spark.createDataFrame(made_up, STATEMENT_SHEET_SCHEMA),
                           read_table(spark, sf0001, "target_catalog"), f"{root}/raw", f"{root}/rejects", f"{root}/staging")
    cells = ["withdrawal_cell", "deposit_cell", "balance_cell"]
    staged = spark.read.parquet(f"{root}/staging")
    assert {r.sheet_row: tuple(r[c] for c in cells) for r in staged.collect()} == {2: (None,) * 3, 3: ("1,000", None, "5")}
    reject = spark.read.parquet(f"{root}/rejects").first()
    assert (reject.bad_columns, *[reject[c] for c in cells]) == (["withdrawal_amt"], "1,000", None, "5")


def test_batch_rerun_adds_nothing(spark, sf0001):
    root = _fresh()
    sheet = read_table(spark, sf0001, "statement_sheet")
    catalog = read_table(spark, sf0001, "target_catalog")
    first = jobs.statement_batch_run(spark, sheet, catalog, root)
    raw_n, clean_n = spark.read.parquet(f"{root}/raw").count(), spark.read.parquet(f"{root}/clean").count()
    second = jobs.statement_batch_run(spark, sheet, catalog, root)
    assert first.counts["rows_written"] == raw_n > 0
    assert first.counts["clean_rows_written"] == clean_n == raw_n
    assert second.counts["rows_written"] == 0 and second.counts["clean_rows_written"] == 0
    assert spark.read.parquet(f"{root}/raw").count() == raw_n
    assert spark.read.parquet(f"{root}/clean").count() == clean_n
    assert spark.read.parquet(f"{root}/rejects").count() == first.counts["rows_rejected"]


def test_legacy_target_gets_its_own_columns(spark, sf0001):
    root = _fresh()
    report = jobs.ingest_statements(spark, read_table(spark, sf0001, "statement_sheet"),
                                    read_table(spark, sf0001, "target_catalog"), f"{root}/raw",
                                    f"{root}/rejects", f"{root}/staging", target_table="transactions_legacy")
    table = spark.read.parquet(f"{root}/raw")
    assert "cheque_number" not in table.columns and len(table.columns) == 7
    assert "cheque_number" not in report.rows.columns


def test_decoding_ignores_partitioning(spark, sf0001):
    topic = read_table(spark, sf0001, "transaction_messages")
    one = messages.decode_transactions(topic.repartition(1))
    many = messages.decode_transactions(topic.repartition(7, "msg_offset"))
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_upserts_ignore_batching(spark, sf0001):
    writes = read_table(spark, sf0001, "ledger_upserts")
    whole = keyed_queries.ledger_table(f"{_fresh()}/t")
    whole.add(writes.where(F.col("transaction_date").isNotNull() & F.col("account_number").isNotNull()), 0)
    parts = keyed_queries.ledger_table(f"{_fresh()}/t")
    valid = writes.where(F.col("transaction_date").isNotNull() & F.col("account_number").isNotNull())
    for lo, hi in [(500, 10**9), (0, 200), (200, 500)]:
        parts.add(valid.where((F.col("write_seq") >= lo) & (F.col("write_seq") < hi)), lo)
    a, b = whole.read(spark), parts.read(spark)
    assert a.count() == b.count() and a.exceptAll(b).count() == 0


def test_literal_insert_is_idempotent(spark, sf0001):
    table = keyed_queries.amount_table(f"{_fresh()}/t")
    jobs.upsert(spark, read_table(spark, sf0001, "amount_upserts"), table, f"{_fresh()}/rejects")
    once = keyed_queries.insert_values(spark, table, [("id1", 123.45)])
    twice = keyed_queries.insert_values(spark, table, [("id1", 123.45)])
    assert once.drop("write_seq").exceptAll(twice.drop("write_seq")).count() == 0
    assert twice.where("id = 'id1'").first().amount == 123.45


def _write_topic(spark, path, rows):
    spark.createDataFrame(rows, TOPIC_SCHEMA).write.mode("append").parquet(path)


def test_first_write_of_no_rows_creates_the_table(spark):
    from ledgerflow.sinks.tables import append_absent
    path = f"{_fresh()}/t"
    empty = spark.createDataFrame([], "k string, v double")
    assert append_absent(spark, empty, path, ["k"]) == 0
    assert spark.read.parquet(path).columns == ["k", "v"]
    rows = spark.createDataFrame([("a", 1.0), ("b", None)], "k string, v double")
    assert append_absent(spark, rows, path, ["k"]) == 2
    assert append_absent(spark, rows, path, ["k"]) == 0


def test_a_batch_written_again_replaces_itself(spark):
    from ledgerflow.sinks.tables import KeyedTable
    schema = "id string, amount double, write_seq bigint"
    table = KeyedTable(f"{_fresh()}/t", ["id"], "write_seq", ["amount"])
    assert table.read(spark) is None
    table.add(spark.createDataFrame([], schema), 0)
    assert table.read(spark).count() == 0
    table.add(spark.createDataFrame([(f"id{i}", float(i), i) for i in range(50)], schema), 1)
    for amount in (9.0, None):
        table.add(spark.createDataFrame([("id7", amount, 100), ("id7", 1.5, 99)], schema), 2)
    rows = {r.id: (r.amount, r.write_seq) for r in table.read(spark).collect()}
    assert len(rows) == 50 and rows["id7"] == (None, 100) and rows["id8"] == (8.0, 8)


def test_target_ddl_text():
    from pyspark.sql import types as T
    from ledgerflow.schemas import TRANSACTIONS_SCHEMA
    from ledgerflow.sinks.jdbc import create_table_sql
    sql = create_table_sql("transactions", T.StructType(TRANSACTIONS_SCHEMA.fields + [
        T.StructField("flag", T.BooleanType()), T.StructField("tags", T.ArrayType(T.StringType()))]))
    assert sql == ("CREATE TABLE IF NOT EXISTS transactions (transaction_id TEXT, account_number TEXT, "
                   "transaction_date TIMESTAMP, transaction_details TEXT, cheque_number TEXT, "
                   "withdrawal_amount DOUBLE PRECISION, deposit_amount DOUBLE PRECISION, "
                   "balance_amount DOUBLE PRECISION, flag BOOLEAN, tags TEXT, PRIMARY KEY (transaction_id))")


def test_ensure_table_creates_once(spark):
    from ledgerflow.schemas import TRANSACTIONS_SCHEMA
    from ledgerflow.sinks.tables import ensure_table
    path = f"{_fresh()}/raw"
    ensure_table(spark, path, TRANSACTIONS_SCHEMA)
    ensure_table(spark, path, TRANSACTIONS_SCHEMA)
    table = spark.read.parquet(path)
    assert table.columns == TRANSACTIONS_SCHEMA.fieldNames() and table.count() == 0


def test_catalog_table_answers_sql(spark, sf0001):
    from ledgerflow.schemas import TRANSACTIONS_SCHEMA
    from ledgerflow.sinks.tables import register_table
    from ledgerflow.sources.tables import register_views
    path = f"{_fresh()}/raw"
    name = register_table(spark, "raw_sql_test", path, TRANSACTIONS_SCHEMA, namespace="bank_test")
    assert register_table(spark, "raw_sql_test", path, TRANSACTIONS_SCHEMA, namespace="bank_test") == name
    spark.sql(f"INSERT INTO {name} VALUES ('id1', '1', TIMESTAMP'2024-01-01 00:00:00', 'x', 'N/A', 1.0, 0.0, 2.0)")
    assert spark.read.parquet(path).count() == 1
    register_views(spark, sf0001, ["amount_upserts"])
    assert spark.sql("SELECT count(*) AS n FROM amount_upserts").first().n > 0


def _forget_last_commit(checkpoint: str) -> None:
    """Drop the newest commit so the restarted query replays that micro-batch."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def test_append_fills_target_columns_the_rows_lack(spark):
    from ledgerflow.sinks.tables import append_absent
    from pyspark.sql import types as T
    path = f"{_fresh()}/t"
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.DoubleType()),
                           T.StructField("loaded_by", T.StringType())])
    rows = spark.createDataFrame([("a", 1.0)], "k string, v double")
    assert append_absent(spark, rows, path, ["k"], schema=schema) == 1
    assert append_absent(spark, spark.createDataFrame([("b", 2.0)], "k string, v double"), path, ["k"]) == 1
    got = sorted(tuple(r) for r in spark.read.parquet(path).collect())
    assert got == [("a", 1.0, None), ("b", 2.0, None)]


def test_load_after_a_stop_between_manifest_and_rows_writes_each_row_once(spark, sf0001):
    root = _fresh()
    sheet = read_table(spark, sf0001, "statement_sheet")
    catalog = read_table(spark, sf0001, "target_catalog")
    files = sheet.select("source_file").distinct()
    # a run that recorded its files and wrote only the rows of the first half of them, then stopped
    files.write.parquet(f"{root}/raw.files")
    first_half = sheet.where(F.xxhash64("source_file") % 2 == 0)
    partial = jobs.ingest_statements(spark, first_half, catalog, f"{root}/raw", f"{root}/rej", f"{root}/s0")
    assert partial.counts["rows_written"] > 0
    report = jobs.ingest_statements(spark, sheet, catalog, f"{root}/raw", f"{root}/rej", f"{root}/s1")
    raw = spark.read.parquet(f"{root}/raw")
    assert raw.count() == report.counts["rows_loaded"]
    assert raw.select("transaction_id").distinct().count() == raw.count()
    assert partial.counts["rows_written"] + report.counts["rows_written"] == raw.count()


def test_new_files_skip_the_id_check_and_old_files_do_not(spark, sf0001):
    root = _fresh()
    sheet = read_table(spark, sf0001, "statement_sheet")
    catalog = read_table(spark, sf0001, "target_catalog")
    day1 = sheet.where(F.xxhash64("source_file") % 2 == 0)
    day2 = sheet.where(F.xxhash64("source_file") % 2 != 0)
    r1 = jobs.ingest_statements(spark, day1, catalog, f"{root}/raw", f"{root}/rej", f"{root}/s1")
    r2 = jobs.ingest_statements(spark, day2, catalog, f"{root}/raw", f"{root}/rej", f"{root}/s2")
    r3 = jobs.ingest_statements(spark, sheet, catalog, f"{root}/raw", f"{root}/rej", f"{root}/s3")
    assert r1.counts["rows_written"] + r2.counts["rows_written"] == r3.counts["rows_loaded"]
    assert r3.counts["rows_written"] == 0
    raw = spark.read.parquet(f"{root}/raw")
    assert raw.count() == raw.select("transaction_id").distinct().count() == r3.counts["rows_loaded"]
    assert spark.read.parquet(f"{root}/raw.files").count() == sheet.select("source_file").distinct().count()


def test_next_batch_cleans_what_a_stopped_run_left(spark, sf0001):
    root = _fresh()
    sheet = read_table(spark, sf0001, "statement_sheet")
    catalog = read_table(spark, sf0001, "target_catalog")
    first = sheet.agg(F.min("source_file")).first()[0]
    # Only the first of the two writes happened.
    jobs.ingest_statements(spark, sheet.where(F.col("source_file") == first), catalog, f"{root}/raw",
                           f"{root}/rejects", f"{root}/staging")
    jobs.statement_batch_run(spark, sheet.where(F.col("source_file") != first), catalog, root)
    raw, clean = spark.read.parquet(f"{root}/raw"), spark.read.parquet(f"{root}/clean")
    assert raw.count() == clean.count() > 0
    assert raw.select("transaction_id").exceptAll(clean.select("transaction_id")).isEmpty()


def test_batches_run_without_a_checkpoint_folder(sf0001, tmp_path):
    """In a Python of its own, as this session has such a folder."""
    import subprocess
    import sys
    run = [sys.executable, "-m", "ledgerflow", "batch", "--tables", sf0001, "--out", f"{tmp_path}/out"]
    for _ in range(2):
        assert subprocess.run(run, capture_output=True, timeout=300).returncode == 0
