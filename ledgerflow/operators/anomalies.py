"""Scoring streamed transactions against their account's usual amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import shared_root

# Scale of the median absolute deviation to a normal standard deviation.
MAD_SCALE = 1.4826


#: Keys that an account's rows are spread over when they meet its summary.
SPREAD = 64


def _with_summary(rows: DataFrame, summary: DataFrame) -> DataFrame:
    """Join each account's one summary row to its rows, spread so that a busy account fills no single task."""
    salted = rows.withColumn("_part", F.pmod(F.xxhash64("topic_partition", "msg_offset"), F.lit(SPREAD)))
    copies = summary.withColumn("_part", F.explode(F.expr(f"sequence(0L, {SPREAD - 1}L)")))
    return salted.join(copies, ["account_no", "_part"]).drop("_part")


def anomaly_scores(decoded: DataFrame, threshold: float = 3.5, accuracy: int = 10000) -> DataFrame:
    """Robust z-score of each transaction's net amount within its account.

    net = deposit - withdrawal. Per account, the median and the median absolute
    deviation come from mergeable quantile sketches (two aggregations, each
    partial before its shuffle). score = |net - median| / (1.4826 * MAD); with
    a zero MAD, any amount off the median scores as infinitely unusual only if
    the account has at least 3 rows, else null. Rows without an account are
    not scored.
    """
    shared_root(decoded.sparkSession)
    # Three steps read these narrow rows; a checkpoint decodes each message once.
    rows = (decoded.where(F.col("account_no").isNotNull())
            .select("topic_partition", "msg_offset", "account_no", "transaction_date",
                    (F.col("deposit_amt") - F.col("withdrawal_amt")).alias("net_amount"))
            .checkpoint())
    med = (rows.groupBy("account_no")
           .agg(F.count(F.lit(1)).alias("account_rows"),
                F.percentile_approx("net_amount", 0.5, accuracy).alias("account_median")))
    dev = _with_summary(rows, med).withColumn(
        "_abs_dev", F.abs(F.col("net_amount") - F.col("account_median")))
    mad = dev.groupBy("account_no").agg(
        F.percentile_approx("_abs_dev", 0.5, accuracy).alias("account_mad"))
    scored = _with_summary(dev, mad)
    spread = F.col("account_mad") * F.lit(MAD_SCALE)
    score = (F.when(spread > 0, F.col("_abs_dev") / spread)
             .when(F.col("account_rows") >= 3,
                   F.when(F.col("_abs_dev") > 0, F.lit(float("inf"))).otherwise(F.lit(0.0))))
    return scored.select(
        "topic_partition", "msg_offset", "account_no", "transaction_date", "net_amount",
        "account_rows", "account_median", "account_mad", score.alias("score"),
        F.coalesce(score > threshold, F.lit(False)).alias("is_anomaly"))
