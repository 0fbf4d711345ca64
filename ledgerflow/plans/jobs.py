"""End-to-end batch jobs over explicit paths: load statements, clean, publish, upsert.

Each job reads its input once into a written staging table (which also cuts
the plan's lineage), derives every output from that table, and guards each
append with the target's key so that rerunning a job adds nothing.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.operators import clean as clean_ops
from ledgerflow.operators import records as record_ops
from ledgerflow.operators import statements as stmt_ops
from ledgerflow.schemas import LINEAGE_COLUMNS
from ledgerflow.session import apply_session_rules
from ledgerflow.sinks import tables as sink_tables
from ledgerflow.sinks import topics as sink_topics
from ledgerflow.sources.tables import target_schema
from ledgerflow.sources.workbooks import (UNREADABLE_SCHEMA, decode_workbooks, read_workbooks,
                                          unreadable_workbooks)

log = logging.getLogger("ledgerflow")

REJECT_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("sheet_row", T.LongType()),
    T.StructField("bad_columns", T.ArrayType(T.StringType())),
    T.StructField("withdrawal_cell", T.StringType()),
    T.StructField("deposit_cell", T.StringType()),
    T.StructField("balance_cell", T.StringType()),
])


@dataclass
class JobReport:
    """What a job produced: its result rows and its counts per stage."""
    rows: DataFrame
    counts: dict = field(default_factory=dict)
    details: DataFrame | None = None


def ingest_statements(spark: SparkSession, sheet: DataFrame, catalog: DataFrame, raw_path: str,
                      quarantine_path: str, staging_path: str,
                      target_table: str = "transactions") -> JobReport:
    """Load statement rows into the raw table; set aside rows with non-numeric amounts.

    The raw table is created from the target's catalog entry when absent, and
    only the columns that target has are written, in its order. Rows whose id
    is already in the table are skipped, so a rerun adds nothing. The result
    holds the loaded rows with their lineage (source_file, sheet_row).
    """
    apply_session_rules(spark)
    schema = target_schema(catalog, target_table)
    cols = schema.fieldNames()
    obs = Observation()
    rows = stmt_ops.normalise_statement_rows(sheet).drop("account_cell", "balance_is_number")
    # Only rejected rows are reported with their amount cells.
    (rows.withColumns({c: F.when(F.col("rejected"), F.col(c)) for c in rows.columns if c.endswith("_cell")})
     .observe(obs, F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("rejected"), 1)).alias("bad"))
     .write.mode("overwrite").parquet(staging_path))
    staged = spark.read.parquet(staging_path)
    kept = stmt_ops.loaded_rows(staged)
    typed = kept.select(*LINEAGE_COLUMNS, *[F.col(f.name).cast(f.dataType).alias(f.name)
                                            for f in schema.fields if f.name in kept.columns])
    conformed = stmt_ops.conform_to_target(typed, cols)
    n_read = int(obs.get["n"])
    n_kept = n_read - int(obs.get["bad"])
    written = _append_by_file(spark, conformed, raw_path, f"{raw_path}.files", schema, n_kept)
    quarantined = sink_tables.append_absent(spark, stmt_ops.rejected_rows(staged), quarantine_path,
                                            LINEAGE_COLUMNS, schema=REJECT_SCHEMA)
    counts = {"rows_read": n_read, "rows_loaded": n_kept, "rows_rejected": n_read - n_kept,
              "rows_written": written, "rejects_written": quarantined}
    log.info("ingest_statements %s", counts)
    return JobReport(conformed, counts)


def _append_by_file(spark: SparkSession, rows: DataFrame, raw_path: str, manifest_path: str,
                    schema: T.StructType, n_rows: int) -> int:
    """Append loaded rows to the raw table without re-reading its ids for files never seen.

    Ids are fixed by (source_file, sheet_row), so rows of a file this table
    has never been sent cannot be in it. The batch's file names go into a
    manifest beside the table before any row is written; only rows of files
    already in the manifest (reruns, or a run that stopped part way) are
    checked against the table's ids.
    """
    load = uuid.uuid4().hex
    files = rows.select("source_file").distinct()
    seen = None
    if sink_tables.path_exists(spark, manifest_path):
        # What this load itself adds to the manifest does not count as seen.
        seen = (spark.read.schema("source_file string, load_id string").parquet(manifest_path)
                .where(F.col("load_id").isNull() | (F.col("load_id") != load)).select("source_file")
                .join(files, "source_file", "left_semi").distinct())
    fresh_files = files if seen is None else files.join(seen, "source_file", "left_anti")
    sink_tables.write_counted(fresh_files.withColumn("load_id", F.lit(load)), manifest_path, "append")
    cols = [c for c in schema.fieldNames() if c in rows.columns]
    if seen is None:
        # No manifest yet: the table (if any) may hold rows of untracked files, so check ids.
        return sink_tables.append_absent(spark, rows.select(*cols), raw_path, ["transaction_id"],
                                         schema=schema, n_rows=n_rows)
    if seen.limit(1).count() == 0:
        # Every file is new to this table: none of its rows can be there already.
        return sink_tables.write_counted(sink_tables.shaped(rows, schema), raw_path, "append")
    if seen.count() <= sink_tables.BROADCAST_KEY_LIMIT:
        seen = F.broadcast(seen)
    fresh = rows.join(seen, "source_file", "left_anti").select(*cols)
    again = rows.join(seen, "source_file", "left_semi").select(*cols)
    written = sink_tables.write_counted(sink_tables.shaped(fresh, schema), raw_path, "append")
    return written + sink_tables.append_absent(spark, again, raw_path, ["transaction_id"])


def _unfinished_files(spark: SparkSession, loaded: str, done: str) -> bool:
    """Whether a file of the manifest ``loaded`` is missing from the manifest ``done``."""
    if not sink_tables.path_exists(spark, loaded):
        return False
    files = spark.read.parquet(loaded)
    if not sink_tables.path_exists(spark, done):
        return not files.isEmpty()
    return not files.join(spark.read.parquet(done), "source_file", "left_anti").isEmpty()


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """The schema (logged) and ``n`` untruncated rows with the smallest ids, as a repeatable sample."""
    log.info("schema:\n%s", df.schema.treeString())
    return df.orderBy("transaction_id").limit(n)


def clean_transactions(spark: SparkSession, raw: DataFrame, clean_path: str,
                       mode: str = clean_ops.SIGNED, show_preview: bool = True) -> JobReport:
    """Clean raw transactions into the clean table; only ids it lacks are appended."""
    apply_session_rules(spark)
    cleaned = clean_ops.clean_transactions(raw, mode)
    written = sink_tables.append_absent(spark, cleaned, clean_path, ["transaction_id"],
                                        schema=cleaned.schema)
    table = spark.read.parquet(clean_path)
    if show_preview:
        for row in preview(table).collect():
            log.info("%s", row.asDict())
    counts = {"rows_written": written}
    log.info("clean_transactions %s", counts)
    return JobReport(table, counts)


def statement_batch_run(spark: SparkSession, sheet: DataFrame, catalog: DataFrame, root: str) -> JobReport:
    """The daily batch: statements -> raw table -> clean table, safe to rerun.

    ``root`` holds raw/, clean/, rejects/, the two tables' loaded-file
    manifests and a staging folder. The clean step takes this input's loaded
    rows rather than the whole raw history, and appends only ids the clean table
    lacks. Files whose rows reached the clean table are noted in clean.done; if
    an earlier run stopped before that, the raw table is cleaned as a whole.
    """
    apply_session_rules(spark)
    stranded = _unfinished_files(spark, f"{root}/raw.files", f"{root}/clean.done")
    load = ingest_statements(spark, sheet, catalog, f"{root}/raw", f"{root}/rejects",
                             f"{root}/staging/statements")
    cleaned = clean_ops.clean_transactions(load.rows)
    table_schema = cleaned.select(*[c for c in cleaned.columns if c not in LINEAGE_COLUMNS]).schema
    written = _append_by_file(spark, cleaned, f"{root}/clean", f"{root}/clean.files", table_schema,
                              load.counts["rows_loaded"])
    if stranded:
        written += clean_transactions(spark, spark.read.parquet(f"{root}/raw"), f"{root}/clean",
                                      show_preview=False).counts["rows_written"]
    done = spark.read.parquet(f"{root}/raw.files") if stranded else cleaned
    done.select("source_file").distinct().write.mode("append").parquet(f"{root}/clean.done")
    counts = dict(load.counts, clean_rows_written=written)
    log.info("statement_batch_run %s", counts)
    return JobReport(cleaned, counts)


def workbooks_to_clean_table(spark: SparkSession, files: DataFrame, catalog: DataFrame, root: str) -> JobReport:
    """Workbooks given as (path, content) -> raw table -> clean table, safe to rerun.

    See ``statement_batch_run``; files that cannot be read are listed in ``unreadable``.
    """
    unreadable = sink_tables.append_absent(spark, unreadable_workbooks(files), f"{root}/unreadable",
                                           ["source_file"], schema=UNREADABLE_SCHEMA)
    report = statement_batch_run(spark, decode_workbooks(files), catalog, root)
    report.counts["unreadable_files_written"] = unreadable
    return report


def publish_records(spark: SparkSession, files: DataFrame, topic_path: str, quarantine_path: str,
                    staging_path: str, fmt: str = "parquet", mode: str = "append",
                    **options: str) -> JobReport:
    """Publish one message per record object of each JSON array file; quarantine the rest.

    ``mode='overwrite'`` with a per-batch topic folder makes a repeated batch
    replace its own messages instead of adding copies.
    """
    apply_session_rules(spark)
    record_ops.explode_record_files(files).select(
        "file_path", "element_index", "reason",
        F.when(F.col("reason").isNull(), record_ops.record_to_wire(F.col("element"))).alias("value"),
    ).write.mode("overwrite").parquet(staging_path)
    staged = spark.read.parquet(staging_path)
    messages = staged.where(F.col("reason").isNull()).select("file_path", "element_index", "value")
    published = sink_topics.publish(messages, topic_path, fmt, mode=mode, **options)
    rejected = sink_tables.write_counted(
        staged.where(F.col("reason").isNotNull()).select("file_path", "element_index", "reason"),
        quarantine_path, mode)
    per_file = staged.groupBy("file_path").agg(
        F.count(F.when(F.col("reason").isNull(), 1)).alias("messages_published"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejects"))
    counts = {"messages_published": published, "rejects_written": rejected}
    log.info("publish_records %s", counts)
    return JobReport(messages, counts, per_file)


def publish_statement_rows(spark: SparkSession, sheet: DataFrame, topic_path: str,
                           fmt: str = "parquet", **options: str) -> JobReport:
    """Publish every sheet row under its original headers; returns the messages."""
    apply_session_rules(spark)
    messages = stmt_ops.statement_rows_to_wire(sheet)
    published = sink_topics.publish(messages, topic_path, fmt, **options)
    log.info("publish_statement_rows %s", {"messages_published": published})
    if fmt in ("kafka", "text"):
        return JobReport(messages, {"messages_published": published})
    return JobReport(spark.read.format(fmt).load(topic_path), {"messages_published": published})


def upsert(spark: SparkSession, writes: DataFrame, table: sink_tables.KeyedTable,
           quarantine_path: str) -> JobReport:
    """Add a batch of keyed writes to the table; writes with a null key part go to quarantine."""
    apply_session_rules(spark)
    null_key = F.lit(False)
    for k in table.key:
        null_key = null_key | F.col(k).isNull()
    rejected = sink_tables.write_counted(writes.where(null_key), quarantine_path, "append")
    table.add(writes.where(~null_key), uuid.uuid4().hex)
    counts = {"rejects_written": rejected}
    log.info("upsert %s", counts)
    return JobReport(table.read(spark), counts)


def ingest_workbooks(spark: SparkSession, folder: str, catalog: DataFrame, raw_path: str,
                     quarantine_path: str, staging_path: str, target_table: str = "transactions",
                     glob: str = "*.xlsx") -> JobReport:
    """Load every statement workbook under ``folder`` into the raw table (see ingest_statements)."""
    return ingest_statements(spark, read_workbooks(spark, folder, glob), catalog, raw_path,
                             quarantine_path, staging_path, target_table)


def publish_workbook_rows(spark: SparkSession, folder: str, topic_path: str, fmt: str = "parquet",
                          glob: str = "*.xlsx", **options: str) -> JobReport:
    """Publish every row of every workbook under ``folder`` under its original headers."""
    return publish_statement_rows(spark, read_workbooks(spark, folder, glob), topic_path, fmt, **options)
