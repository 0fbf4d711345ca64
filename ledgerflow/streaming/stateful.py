"""Stream steps that remember earlier rows.

State lives in Spark's state store and is committed with the stream's progress, so a
restart goes on where the last finished micro-batch ended. Rows of a micro-batch may
reach a step in any order; each step puts them in order itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgerflow.functions import accounts
from ledgerflow.operators import statements as stmt_ops

#: Groups that messages are dealt to by their text; a task keeps some groups' memory one after the other.
MESSAGE_GROUPS = 256

_ROW = "source_file string, sheet_row long, account_number string"
GAP_COLUMNS = f"{_ROW}, previous_file string, previous_row long, expected_balance double, balance_amount double"


def balance_gaps(cells: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Statement rows whose balance doesn't follow from the last row of their account.

    Workbooks must arrive in the order of their names; within a micro-batch rows count in
    the order of file name and row. An account is known by its digits. Rows that a load
    rejects, or that lack an account or a balance, are passed over. The memory is one row
    for each account, and a busy account costs a task its rows of one micro-batch.
    """
    rows = (stmt_ops.normalise_statement_rows(cells).where(~F.col("rejected") & F.col("balance_is_number"))
            .select("source_file", "sheet_row", accounts.digits_only(F.col("account_number")).alias("account_number"),
                    "withdrawal_amount", "deposit_amount", "balance_amount").where("account_number <> ''"))

    def compared(key: tuple, parts: Iterator[pd.DataFrame], last: GroupState) -> Iterator[pd.DataFrame]:
        own = pd.concat(list(parts)).sort_values(["source_file", "sheet_row"], ignore_index=True)
        before = last.get if last.exists else (None, None, np.nan)
        own["previous_file"] = own["source_file"].shift(fill_value=before[0])
        own["previous_row"] = own["sheet_row"].astype("Int64").shift(fill_value=before[1] if last.exists else pd.NA)
        previous = own["balance_amount"].shift(fill_value=before[2])
        own["expected_balance"] = previous + own["deposit_amount"] - own["withdrawal_amount"]
        newest = own.iloc[-1]
        last.update((newest["source_file"], int(newest["sheet_row"]), float(newest["balance_amount"])))
        apart = (own["balance_amount"] - own["expected_balance"]).abs() > tolerance
        yield own.loc[apart, [c.split()[0] for c in GAP_COLUMNS.split(", ")]]

    return rows.groupBy("account_number").applyInPandasWithState(
        compared, GAP_COLUMNS, "source_file string, sheet_row long, balance double", "append", GroupStateTimeout.NoTimeout)


def first_deliveries(messages: DataFrame, memory: str = "1 hour") -> DataFrame:
    """The messages that don't repeat the text of one published at most ``memory`` earlier.

    A repeated message renews the memory of its text. The topic must arrive in the order of
    publish time; within a micro-batch messages are put in order of publish time, partition
    and offset. However old the transaction is that a message tells of, it isn't dropped.
    Messages without a text are. What is remembered of a message is a digest and a time,
    for no longer than a later message may need it.
    """
    span = int(pd.Timedelta(memory).total_seconds() * 1_000_000)
    order = ["digest", "published", "topic_partition", "msg_offset"]
    columns = "topic_partition int, msg_offset long, publish_ts timestamp, value string"
    keyed = messages.where("value is not null").select(
        "topic_partition", "msg_offset", "publish_ts", "value", F.unix_micros("publish_ts").alias("published"),
        F.sha2("value", 256).alias("digest"), F.pmod(F.xxhash64("value"), F.lit(MESSAGE_GROUPS)).alias("text_group"))

    def new_ones(key: tuple, parts: Iterator[pd.DataFrame], seen: GroupState) -> Iterator[pd.DataFrame]:
        digests, times = seen.get if seen.exists else ([], [])
        known = pd.DataFrame({"digest": digests, "published": np.array(times, np.int64)}).assign(
            topic_partition=-1, msg_offset=-1)
        every = pd.concat([known, *parts], ignore_index=True).sort_values(order, ignore_index=True)
        since = every["published"] - every.groupby("digest")["published"].shift()
        last = every.groupby("digest", as_index=False)["published"].max()
        last = last[last["published"] >= every["published"].max() - span]
        seen.update((last["digest"].tolist(), last["published"].tolist()))
        yield every.loc[(every["topic_partition"] >= 0) & ~(since <= span),
                        ["topic_partition", "msg_offset", "publish_ts", "value"]]

    return keyed.groupBy("text_group").applyInPandasWithState(
        new_ones, columns, "digests array<string>, times array<long>", "append", GroupStateTimeout.NoTimeout)
