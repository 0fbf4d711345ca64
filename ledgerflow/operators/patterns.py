"""What streamed transactions have in common: steady payments, bursts of activity, months of use, kinds of text.

Every report first brings its rows down to what a calendar bounds (a row for each day, hour
or month), so that an account with most of the activity costs no task more than another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.dates import epoch

#: Distinct accounts that a month's sketch tells apart exactly, as a power of two; beyond it errs by about 1 %.
SKETCH_SIZE = 14


def _dated(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("account_no").isNotNull() & (F.col("transaction_date") != epoch()))


def recurring_payments(rows: DataFrame, least_days: int = 7, tolerance_days: int = 3) -> DataFrame:
    """Withdrawals of one amount from one account at a steady interval of a week or more.

    ``interval_days`` is the median gap between the days of payment, of which there are three
    at least; no gap is further from it than the tolerance.
    """
    days = (_dated(rows).where("account_no <> '' and withdrawal_amt > 0")
            .groupBy("account_no", F.col("withdrawal_amt").alias("amount"))
            .agg(F.array_sort(F.collect_set(F.to_date("transaction_date"))).alias("days")).where(F.size("days") >= 3))
    gaps = F.array_sort(F.transform(F.slice("days", 2, F.size("days")), lambda day, i: F.date_diff(day, F.get("days", i))))
    middle = (F.size("gaps") - 1) / 2
    median = (F.get("gaps", F.floor(middle).cast("int")) + F.get("gaps", F.ceil(middle).cast("int"))) / 2
    interval = F.col("interval_days")
    return (days.withColumn("gaps", gaps).withColumn("interval_days", median)
            .where((interval >= least_days) & (F.array_max("gaps") - interval <= tolerance_days)
                   & (interval - F.array_min("gaps") <= tolerance_days))
            .select("account_no", "amount", F.size("days").cast("long").alias("n_days"), "interval_days",
                    F.array_min("days").alias("first_day"), F.array_max("days").alias("last_day")))


def activity_sessions(rows: DataFrame) -> DataFrame:
    """Each account's transactions in bursts, which end where a day passes without any."""
    totals = [F.sum(c).alias(c) for c in ("n_rows", "total_withdrawal", "total_deposit")]
    span = [F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")]
    hours = (_dated(rows).select("account_no", F.col("transaction_date").alias("first_at"),
                                 F.col("transaction_date").alias("last_at"), F.lit(1).cast("long").alias("n_rows"),
                                 F.col("withdrawal_amt").alias("total_withdrawal"), F.col("deposit_amt").alias("total_deposit"))
             .groupBy("account_no", F.date_trunc("hour", "first_at").alias("hour")).agg(*span, *totals))
    in_order = Window.partitionBy("account_no").orderBy("hour")
    begins = F.coalesce(F.col("first_at") >= F.lag("last_at").over(in_order) + F.expr("INTERVAL 24 HOURS"), F.lit(True))
    return (hours.withColumn("begins", begins.cast("int")).withColumn("session", F.sum("begins").over(in_order))
            .groupBy("account_no", "session").agg(*span, *totals).drop("session"))


def retention_by_month(rows: DataFrame) -> DataFrame:
    """For every two months about how many accounts were active in both, and in either."""
    months = (_dated(rows).groupBy(F.trunc("transaction_date", "month").alias("month"))
              .agg(F.theta_sketch_agg("account_no", F.lit(SKETCH_SIZE)).alias("accounts")))
    later = F.collect_list(F.struct("month", "accounts")).over(
        Window.orderBy(F.desc("month")).rowsBetween(Window.unboundedPreceding, -1))
    pairs = months.withColumn("later", later).withColumn("later", F.explode("later"))
    both = F.theta_intersection("accounts", "later.accounts")
    either = F.theta_union("accounts", "later.accounts", F.lit(SKETCH_SIZE))
    return pairs.select("month", F.col("later.month").alias("later_month"),
                        F.theta_sketch_estimate(both).alias("approx_both"), F.theta_sketch_estimate(either).alias("approx_either"))


def detail_templates(rows: DataFrame, least_share: float = 0.01) -> DataFrame:
    """Transaction details by the words that many of them share, with what each kind moves.

    Words end at white space, '/' and '-', and count in lower case. Those in fewer than
    ``least_share`` of the texts become '*', neighbouring ones a single '*'. The words kept are
    few: no more than those of an average text, divided by ``least_share``.
    """
    texts = rows.where("transaction_details is not null").select(
        F.array_remove(F.split(F.lower("transaction_details"), r"[ \t\r\n/-]+"), "").alias("words"),
        "withdrawal_amt", "deposit_amt")
    least = texts.count() * least_share
    shared = (texts.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").count()
              .where(F.col("count") >= least).select("word").toArrow()["word"].to_pylist())
    known = F.array(*map(F.lit, sorted(shared))).cast("array<string>")
    kept = F.transform("words", lambda word: F.when(F.array_contains(known, word), word).otherwise("*"))
    template = F.regexp_replace(F.array_join(kept, " "), r"(?<![^ ])\*( \*)+(?![^ ])", "*")
    return (texts.groupBy(template.alias("template"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("withdrawal_amt").alias("total_withdrawal"),
                 F.sum("deposit_amt").alias("total_deposit")))
