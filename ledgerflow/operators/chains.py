"""Recovering each account's transaction order from running balances alone.

Row r follows row p when p's balance plus r's deposit minus r's withdrawal
gives r's balance (to the cent). Every row is keyed twice: by its own
balance in cents, and by the balance its predecessor must have had. Rows of
both kinds with the same (account, cents) key meet in one window, ordered by
date, so each row takes the latest earlier-dated row with the balance it
needs, without ever pairing every candidate with every other. A row chosen
by several successors keeps the earliest one. Chains are then walked by
pointer jumping: each round doubles how far every row can see along its
chain, so a chain of length L needs about log2(L) rounds, each a join that
is checkpointed to keep the plan short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions import accounts
from ledgerflow.session import shared_root


def _cents(x):
    return F.round(x * 100).cast("bigint")


def link_predecessors(rows: DataFrame) -> DataFrame:
    """Each loaded row with the position of the row its balance follows from (or null).

    ``rows`` needs source_file, sheet_row, account_cell, transaction_date,
    withdrawal/deposit/balance_amount and balance_is_number. Rows from copied
    workbooks (same account, date, amounts and balance) are taken once.
    """
    usable = (rows.where(F.col("balance_is_number") & F.col("account_cell").isNotNull())
              .select(accounts.digits_only(F.col("account_cell")).alias("account"),
                      "source_file", "sheet_row", "transaction_date",
                      "withdrawal_amount", "deposit_amount", "balance_amount"))
    content = ["account", "transaction_date", "withdrawal_amount", "deposit_amount", "balance_amount"]
    first = F.min(F.struct("source_file", "sheet_row")).alias("_pos")
    shared_root(rows.sparkSession)
    # Read three times below; the checkpoint normalises each sheet row once.
    distinct = (usable.groupBy(*content).agg(first)
                .select(*content, F.col("_pos.source_file").alias("source_file"),
                        F.col("_pos.sheet_row").alias("sheet_row"))
                .checkpoint())
    order = F.struct("transaction_date", "source_file", "sheet_row")
    as_pred = distinct.select(
        "account", _cents(F.col("balance_amount")).alias("_key"), order.alias("_ord"),
        F.lit(1).alias("_side"), F.struct("source_file", "sheet_row").alias("_me"))
    as_succ = distinct.select(
        "account",
        _cents(F.col("balance_amount") - F.col("deposit_amount") + F.col("withdrawal_amount")).alias("_key"),
        order.alias("_ord"), F.lit(0).alias("_side"), F.struct("source_file", "sheet_row").alias("_me"))
    # Within a key, sort by (date, file, row) with successors before predecessors of the same
    # position, so that a row without movement never finds itself, and carry the last
    # predecessor seen: an as-of match. It runs in two levels so
    # that a key with very many rows never fills one window: within each day of the key, and
    # from the latest predecessor of the key's earlier days (one row per key and day).
    both = as_pred.unionByName(as_succ).withColumn("_day", F.to_date(F.col("_ord.transaction_date")))
    key = ["account", "_key"]
    in_day = (Window.partitionBy(*key, "_day").orderBy("_ord", "_side")
              .rowsBetween(Window.unboundedPreceding, -1))
    day_last = (both.groupBy(*key, "_day")
                .agg(F.max(F.when(F.col("_side") == 1, F.struct("_ord", "_me"))).alias("_last")))
    earlier_days = day_last.select(
        *key, "_day",
        F.last(F.col("_last._me"), ignorenulls=True).over(
            Window.partitionBy(*key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_before"))
    seen = (both.withColumn("_within", F.last(F.when(F.col("_side") == 1, F.col("_me")), ignorenulls=True)
                            .over(in_day))
            .join(earlier_days, [*key, "_day"], "left")
            .withColumn("_pred", F.coalesce(F.col("_within"), F.col("_before"))))
    wanted = seen.where((F.col("_side") == 0) & F.col("_pred").isNotNull())
    # A predecessor keeps only its earliest successor.
    by_pred = Window.partitionBy("account", "_pred").orderBy("_ord")
    links = (wanted.withColumn("_rank", F.row_number().over(by_pred)).where(F.col("_rank") == 1)
             .select(F.col("_me.source_file").alias("source_file"), F.col("_me.sheet_row").alias("sheet_row"),
                     F.col("_pred.source_file").alias("predecessor_file"),
                     F.col("_pred.sheet_row").alias("predecessor_row")))
    return distinct.join(links, ["source_file", "sheet_row"], "left")


def chain_positions(spark: SparkSession, linked: DataFrame) -> DataFrame:
    """Add chain_head_file, chain_head_row and chain_position (0 at the head) by pointer jumping.

    Every row keeps a pointer up its chain and the distance it covers. Each
    round replaces the pointer by the pointer of the row it points to and adds
    that row's distance; a row whose pointer reaches a chain's head is finished
    and set aside. Only unfinished rows look for the next pointer, and only they
    are checkpointed in a round (under the session's checkpoint folder).
    """
    shared_root(spark)
    me = F.struct("source_file", "sheet_row")
    pred = F.when(F.col("predecessor_file").isNotNull(), F.struct(
        F.col("predecessor_file").alias("source_file"), F.col("predecessor_row").alias("sheet_row")))
    state = linked.select(me.alias("_id"), pred.alias("_up"),
                          F.when(pred.isNull(), me).alias("_head"),
                          F.when(pred.isNull(), F.lit(0)).otherwise(F.lit(1)).alias("_dist"))
    state = state.checkpoint()
    finished, pending = state.where("_up is null"), state.where("_up is not null")
    while not pending.isEmpty():
        known = finished.union(pending).select(F.col("_id").alias("_u_id"), F.col("_up").alias("_u_up"),
                                               F.col("_head").alias("_u_head"), F.col("_dist").alias("_u_dist"))
        moved = (pending.join(known, F.col("_up") == F.col("_u_id"))
                 .select("_id", F.col("_u_up").alias("_up"), F.col("_u_head").alias("_head"),
                         (F.col("_dist") + F.col("_u_dist")).alias("_dist"))
                 .checkpoint())
        finished, pending = finished.union(moved.where("_up is null")), moved.where("_up is not null")
    positions = finished.select(F.col("_id.source_file").alias("source_file"),
                             F.col("_id.sheet_row").alias("sheet_row"),
                             F.col("_head.source_file").alias("chain_head_file"),
                             F.col("_head.sheet_row").alias("chain_head_row"),
                             F.col("_dist").alias("chain_position"))
    return linked.join(positions, ["source_file", "sheet_row"])


def balance_chains(spark: SparkSession, normalised: DataFrame) -> DataFrame:
    """Per loaded row: its balance predecessor, chain head and position, and whether the
    workbook lists it out of that order (its predecessor sits later in the same file)."""
    rows = normalised.where(~F.col("rejected"))
    chained = chain_positions(spark, link_predecessors(rows))
    out_of_order = ((F.col("predecessor_file") == F.col("source_file"))
                    & (F.col("predecessor_row") > F.col("sheet_row")))
    return chained.select(
        "account", "source_file", "sheet_row", "transaction_date", "withdrawal_amount", "deposit_amount",
        "balance_amount", "predecessor_file", "predecessor_row", "chain_head_file", "chain_head_row",
        "chain_position", F.coalesce(out_of_order, F.lit(False)).alias("listed_out_of_order"))
