"""Consistency checks on statement rows and on the transaction topic."""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.dates import epoch
from ledgerflow.session import shared_root

# Sheet rows per block in the two-level window checks.
BLOCK_ROWS = 100_000
# Rows per publish-time bucket in the late-message check.
BUCKET_ROWS = 2_000_000


def balance_continuity_breaks(normalised: DataFrame, tolerance: float = 0.005,
                              block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Loaded rows whose balance does not follow from the previous loaded row of the file.

    The previous row must hold the same account cell text and both balance
    cells must be numbers. Rows are cut into blocks of ``block_rows`` sheet
    rows so that no window holds a whole file: a row takes its predecessor
    from its own block, and the first row of a block takes the last row of
    the nearest earlier block of the file (one row per block, so that step is
    small).
    """
    kept = _blocked(normalised.where(~F.col("rejected")).select(
        "source_file", "sheet_row", "account_number", "account_cell", "balance_is_number",
        "withdrawal_amount", "deposit_amount", "balance_amount"), block_rows)
    state = F.struct("sheet_row", "account_cell", "balance_is_number", "balance_amount")
    in_block = Window.partitionBy("source_file", "_blk").orderBy("sheet_row")
    last_of_block = kept.groupBy("source_file", "_blk").agg(F.max(state).alias("_last"))
    block_before = last_of_block.select(
        "source_file", "_blk",
        F.lag("_last").over(Window.partitionBy("source_file").orderBy("_blk")).alias("_prev_block"))
    prev = (kept.withColumn("_p", F.lag(state).over(in_block))
            .join(block_before, ["source_file", "_blk"])
            .withColumn("_p", F.coalesce(F.col("_p"), F.col("_prev_block"))))
    expected = F.col("_p.balance_amount") + F.col("deposit_amount") - F.col("withdrawal_amount")
    return (prev.where((F.col("_p.account_cell") == F.col("account_cell"))
                       & F.col("_p.balance_is_number") & F.col("balance_is_number"))
            .select("source_file", "sheet_row", "account_number",
                    F.col("_p.balance_amount").alias("previous_balance"),
                    expected.alias("expected_balance"), "balance_amount")
            .where(F.abs(F.col("expected_balance") - F.col("balance_amount")) > tolerance))


def statement_rows_out_of_order(normalised: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Loaded rows listed after a later-dated row of the same account in the same workbook.

    The running maximum of earlier dates is taken in two levels, as in
    :func:`balance_continuity_breaks`: within blocks of sheet rows, and over
    the per-block maxima of earlier blocks, so a busy account never fills one
    window.
    """
    rows = _blocked(normalised.where((~F.col("rejected")) & F.col("account_cell").isNotNull()
                                     & (F.col("transaction_date") != epoch()))
                    .select("source_file", "sheet_row", "account_cell", "account_number", "transaction_date"),
                    block_rows)
    group = ["source_file", "account_cell"]
    in_block = (Window.partitionBy(*group, "_blk").orderBy("sheet_row")
                .rowsBetween(Window.unboundedPreceding, -1))
    per_block = rows.groupBy(*group, "_blk").agg(F.max("transaction_date").alias("_bmax"))
    before = per_block.select(
        *group, "_blk",
        F.max("_bmax").over(Window.partitionBy(*group).orderBy("_blk")
                            .rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    return (rows.withColumn("_within", F.max("transaction_date").over(in_block))
            .join(before, [*group, "_blk"])
            .select("source_file", "sheet_row", "account_number", "transaction_date",
                    F.greatest("_within", "_before").alias("latest_earlier_date"))
            .where(F.col("latest_earlier_date") > F.col("transaction_date")))


def _blocked(rows: DataFrame, block_rows: int) -> DataFrame:
    """Checkpoint the narrow rows (read by two levels) and tag each with its block of sheet rows."""
    shared_root(rows.sparkSession)
    return rows.withColumn("_blk", F.floor(F.col("sheet_row") / F.lit(block_rows))).checkpoint()


def late_messages(spark: SparkSession, decoded: DataFrame, delay_seconds: int = 15,
                  bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Messages whose event time trails the latest earlier-published event time by more than the delay.

    The running maximum over publish time is computed in two levels so no step
    puts the whole topic, or a burst of it, in one task: publish time is cut
    into buckets of about ``bucket_rows`` messages each at quantile cut points
    (so a busy hour is split like a quiet day); a small table of per-bucket
    maxima gives each bucket the maximum of all earlier buckets; a window
    inside each bucket adds the earlier rows of the same bucket. Equal
    publish times always share a bucket, so "strictly earlier" stays exact.
    """
    shared_root(spark)
    # Both levels read these narrow rows; checkpointing them (in the shared checkpoint
    # folder) parses each message once instead of once per level.
    rows = (decoded.where(F.col("transaction_date").isNotNull())
            .select("topic_partition", "msg_offset", "transaction_date",
                    F.unix_micros("publish_ts").alias("_us"))
            .checkpoint())
    n = rows.count()
    parts = max(1, -(-n // bucket_rows))
    cuts: list[float] = []
    if parts > 1:
        qs = [i / parts for i in range(1, parts)]
        found = rows.select(F.percentile_approx("_us", qs, max(10000, 20 * parts)).alias("q")).first().q
        cuts = sorted(set(float(c) for c in (found or [])))
    if cuts:
        bucketed = Bucketizer(splits=[-math.inf] + cuts + [math.inf], inputCol="_usd", outputCol="_bucket").transform(
            rows.withColumn("_usd", F.col("_us").cast("double"))).drop("_usd")
    else:
        bucketed = rows.withColumn("_bucket", F.lit(0.0))
    per_bucket = bucketed.groupBy("_bucket").agg(F.max("transaction_date").alias("_bmax"))
    before = per_bucket.select(
        "_bucket",
        F.max("_bmax").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_before"))
    inside = (Window.partitionBy("_bucket").orderBy("_us")
              .rangeBetween(Window.unboundedPreceding, -1))
    j = bucketed.join(before, "_bucket").withColumn(
        "max_prior", F.greatest(F.col("_before"), F.max("transaction_date").over(inside)))
    late = F.col("transaction_date") < F.col("max_prior") - F.expr(f"INTERVAL {delay_seconds} SECONDS")
    return (j.where(F.col("max_prior").isNotNull() & late)
            .select("topic_partition", "msg_offset", "transaction_date", "max_prior",
                    (F.unix_millis("max_prior") - F.unix_millis("transaction_date")).alias("behind_ms")))
