"""Tables written between the steps of an operator, and running totals over them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import new_run_dir


#: Rows of one number each that are sent whole to every executor, about 100 MB there.
BROADCAST_ROWS = 4_000_000


def written(df: DataFrame, name: str) -> DataFrame:
    """The frame, written to the shared folder and read back.

    Cuts the plan, so that later steps neither repeat the work nor lose it with
    an executor, and tells Spark the true size of the table for its join choice.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """A written one-column table of numbers, marked for broadcast if it has at most BROADCAST_ROWS rows.

    Spares the other side of the join its shuffle; a longer table is joined by shuffling both.
    """
    return F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids


def running_total(df: DataFrame, group: list[str], coarse: list[str], fine: list[str],
                  amount: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the earlier rows of the group.

    Rows are ordered by ``coarse`` and then ``fine``. Windows run inside one
    coarse slice of a group; the slices' totals, one row each, give every slice
    its start. A group with most of the rows is thus spread over its slices.
    ``coarse`` and ``fine`` together must order the rows of a group fully.
    """
    df = df.withColumn("_amount", amount.cast("long"))
    slices = written(df.groupBy(*group, *coarse).agg(F.sum("_amount").alias("_total")), f"{name}-slices")
    before = Window.partitionBy(*group).orderBy(*coarse).rowsBetween(Window.unboundedPreceding, -1)
    starts = written(slices.withColumn("_start", F.coalesce(F.sum("_total").over(before), F.lit(0)))
                     .drop("_total"), f"{name}-starts")
    inside = (Window.partitionBy(*group, *coarse).orderBy(*fine)
              .rowsBetween(Window.unboundedPreceding, -1))
    ranked = df.withColumn("_within", F.coalesce(F.sum("_amount").over(inside), F.lit(0)))
    same = None
    for c in group + coarse:
        match = F.col(f"r.{c}").eqNullSafe(F.col(f"s.{c}"))
        same = match if same is None else same & match
    return (ranked.alias("r").join(starts.alias("s"), same)
            .select(*[F.col(f"r.{c}") for c in df.columns if c != "_amount"],
                    (F.col("_start") + F.col("_within")).alias(name)))


def some_rows(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows, chosen by a hash of ``key``: a bounded sample to fit a model on.

    The same rows come out on every run; all rows do if there are no more than asked for.
    """
    share = min(1.0, rows / max(1, df.count()))
    return df.where(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1_000_000)) < int(share * 1_000_000))
