"""Money that moves between accounts: withdrawals matched with deposits, and transfers that lead back.

A transfer has no mark of its own in the data. It shows as a withdrawal and an equal
deposit in another account soon after.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import new_run_dir
from ledgerflow.sinks.tables import staged

HOUR = 3_600_000_000
#: The longest time from a withdrawal to its deposit, and from a deposit to the next withdrawal of a route.
REACH = 72 * HOUR

_SIDE = ["amount", "is_withdrawal", "at", "part", "off", "account"]


def _partners(sides: DataFrame, forward: bool) -> DataFrame:
    """Withdrawals with the next deposit of their amount in another account, or deposits with the last withdrawal.

    Time runs backwards for deposits, so both look for what comes next. An amount's rows are
    cut into hours, lest an amount that very many rows share fill one window: a row looks in
    its own hour, and failing that takes the first partner of the hours after it. Each place
    has two candidates to offer, the next one and the next in another account than that
    one's, because only the row's own account is barred.
    """
    row = F.struct("at", "part", "off", "account")
    rows = (sides.withColumn("at", F.col("at") if forward else -F.col("at"))
            .withColumn("hour", F.floor(F.col("at") / HOUR)).withColumn("wanted", F.col("is_withdrawal") != forward))

    def so_far(value: Column, window: Window, end: int) -> Column:
        """The nearest value that isn't null; windows begin with the latest row."""
        return F.last(value, ignorenulls=True).over(window.rowsBetween(Window.unboundedPreceding, end))

    latest_first = [F.desc(c) for c in ("at", "wanted", "part", "off")]
    kin = Window.partitionBy("amount", "hour", "wanted").orderBy(*latest_first)
    rows = rows.withColumn("after", F.lag(row).over(kin))
    rows = rows.withColumn("second", so_far(F.when(F.col("after.account") != F.col("account"), F.col("after")), kin, 0))
    offer = F.when(F.col("wanted"), F.struct(row.alias("first"), "second"))
    rows = rows.withColumn("next", so_far(offer, Window.partitionBy("amount", "hour").orderBy(*latest_first), -1))

    hours = Window.partitionBy("amount").orderBy(F.desc("hour"))
    firsts = rows.groupBy("amount", "hour").agg(F.min(offer).alias("offer")).select("amount", "hour", "offer.*")
    firsts = firsts.withColumn("after", so_far(F.col("first"), hours, -1))
    change = F.coalesce("second", F.when(F.col("after.account") != F.col("first.account"), F.col("after")))
    firsts = firsts.withColumn("second", so_far(change, hours, 0))
    later = firsts.select("amount", "hour", so_far(F.when(F.col("first").isNotNull(), F.struct("first", "second")),
                                                   hours, -1).alias("later"))

    def allowed(offered: str) -> Column:
        first = F.col(f"{offered}.first")
        return F.when(first["account"] != F.col("account"), first).otherwise(F.col(f"{offered}.second"))

    found = (rows.where(~F.col("wanted")).join(later, ["amount", "hour"])
             .withColumn("found", F.coalesce(allowed("next"), allowed("later"))).where("found is not null"))
    withdrawn, deposited = ("", "found.") if forward else ("found.", "")
    pair = F.struct((F.col("found.at") - F.col("at")).alias("delay"),
                    F.col(f"{withdrawn}part").alias("w_part"), F.col(f"{withdrawn}off").alias("w_off"),
                    F.col(f"{deposited}part").alias("d_part"), F.col(f"{deposited}off").alias("d_off"),
                    F.col(f"{withdrawn}account").alias("from_account"), F.col(f"{deposited}account").alias("to_account"),
                    "amount", (F.col(f"{withdrawn}at") * (1 if forward else -1)).alias("withdrawn"))
    return found.select(*[F.col(c) if forward or c != "at" else (-F.col(c)).alias(c) for c in _SIDE], pair.alias("pair"))


def match_transfers(rows: DataFrame) -> DataFrame:
    """Withdrawals paired with the equal deposits that they became in another account within 72 hours.

    ``rows`` needs topic_partition, msg_offset (together unique), account_no,
    transaction_date, withdrawal_amt and deposit_amt; rows without an account, a date or a
    movement match nothing. Of all pairs that fit, the one with the shortest delay is taken
    first, then those of the rows left, until none fits. Equal delays go by the position of
    the withdrawal, then of the deposit.

    A pair is certain to be taken when each of its rows is the other's best partner. All such
    pairs are taken at once, and the next pass covers only rows that still have a partner.
    """
    place = [F.unix_micros("transaction_date").alias("at"), F.col("topic_partition").alias("part"),
             F.col("msg_offset").alias("off"), F.col("account_no").alias("account")]
    dated = rows.where("account_no <> '' and transaction_date is not null")
    left = reduce(DataFrame.unionByName, [
        dated.where(F.col(amount) > 0).select(F.col(amount).alias("amount"), F.lit(withdrawal).alias("is_withdrawal"), *place)
        for amount, withdrawal in (("withdrawal_amt", True), ("deposit_amt", False))])
    left = staged(left, "movements")
    taken = []
    while True:
        fitting = staged(_partners(left, True).unionByName(_partners(left, False))
                         .where(F.col("pair.delay") <= REACH), "partners")
        # A row may both withdraw and deposit, yet belongs to one pair.
        best = fitting.groupBy("part", "off").agg(F.min("pair").alias("pair"))
        taken.append(staged(best.groupBy("pair").count().where("count = 2").select("pair.*"), "pairs"))
        if taken[-1].isEmpty():
            break
        used = reduce(DataFrame.union, [taken[-1].select(f"{side}_part", f"{side}_off") for side in "wd"]).toDF("part", "off")
        left = fitting.select(*_SIDE).join(used, ["part", "off"], "left_anti")
    return reduce(DataFrame.union, taken).select(
        F.col("w_part").alias("withdrawal_partition"), F.col("w_off").alias("withdrawal_offset"),
        F.col("d_part").alias("deposit_partition"), F.col("d_off").alias("deposit_offset"), "from_account", "to_account",
        "amount", F.timestamp_micros("withdrawn").alias("withdrawn_at"),
        F.timestamp_micros(F.col("withdrawn") + F.col("delay")).alias("deposited_at"))


def returning_transfers(transfers: DataFrame) -> DataFrame:
    """Transfers whose money comes back to the account that it left, by two transfers or more.

    Each next transfer leaves the account that the last one reached, within 72 hours.
    ``returned_at`` is the earliest return and ``n_transfers`` the fewest transfers that
    lead to it. Routes grow by one transfer in each pass. A route ends where another of the
    same start came by with fewer transfers, and where the money is known to be back sooner.
    """
    spark = transfers.sparkSession
    steps = staged(transfers.select(
        F.struct("withdrawal_partition", "withdrawal_offset").alias("id"), "from_account", "to_account", "amount",
        "withdrawn_at", F.unix_micros("withdrawn_at").alias("left"), F.unix_micros("deposited_at").alias("reached")), "steps")
    # A transfer that begins in one span of 72 hours follows one that ended in the same or the last span.
    onward = steps.select(F.col("from_account").alias("to_account"), F.floor(F.col("left") / REACH).alias("span"), "left",
                          "id", F.col("to_account").alias("next_account"), F.col("reached").alias("next_reached"))
    routes = steps.select(F.col("id").alias("start"), F.col("from_account").alias("home"), "to_account", "reached")
    seen, returns = new_run_dir(spark, "seen"), new_run_dir(spark, "returns")
    steps.select(F.col("id").alias("start"), "id").write.parquet(seen)
    routes.select("start", "reached", F.lit(1).cast("long").alias("n_transfers")).limit(0).write.parquet(returns)
    for length in count(2):
        span = F.floor(F.col("reached") / REACH)
        further = staged(
            routes.withColumn("span", F.explode(F.array(span, span + 1))).join(onward, ["to_account", "span"])
            .where(F.col("left").between(F.col("reached"), F.col("reached") + REACH))
            .select("start", "home", "id", F.col("next_account").alias("to_account"), F.col("next_reached").alias("reached"))
            .distinct().join(spark.read.parquet(seen), ["start", "id"], "left_anti"), "routes")
        if further.isEmpty():
            break
        further.select("start", "id").write.mode("append").parquet(seen)
        (further.where("to_account = home").groupBy("start").agg(F.min("reached").alias("reached"))
         .withColumn("n_transfers", F.lit(length).cast("long")).write.mode("append").parquet(returns))
        home = spark.read.parquet(returns).groupBy("start").agg(F.min("reached").alias("returned"))
        routes = further.join(home, "start", "left").where("returned is null or reached < returned").drop("returned", "id")
    first = spark.read.parquet(returns).groupBy("start").agg(F.min(F.struct("reached", "n_transfers")).alias("first"))
    return steps.join(first, steps["id"] == first["start"]).select(
        "id.*", F.col("from_account").alias("account_no"), "amount", "withdrawn_at",
        F.timestamp_micros("first.reached").alias("returned_at"), "first.n_transfers")
