"""Physical plans: projections stay shuffle-free and JVM-side; scans read only needed columns."""

from __future__ import annotations

import contextlib
import io

from ledgerflow.operators import messages
from ledgerflow.plans import batch_queries, topic_queries
from ledgerflow.sources.tables import read_table


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_decoding_has_no_shuffle(spark, sf0001):
    plan = _plan(messages.decode_transactions(read_table(spark, sf0001, "transaction_messages")))
    assert "Exchange" not in plan and "EvalPython" not in plan


def test_top_accounts_is_a_bounded_take(spark, sf0001):
    plan = _plan(batch_queries.top_accounts_by_withdrawals(spark, sf0001))
    assert "TakeOrderedAndProject" in plan


def test_reports_aggregate_before_the_shuffle(spark, sf0001):
    plan = _plan(topic_queries.account_daily_totals(spark, sf0001))
    assert plan.count("HashAggregate") >= 2


def test_spread_leaves_split_inputs_alone(spark, sf0001):
    from ledgerflow.sources.tables import spread
    small = read_table(spark, sf0001, "statement_sheet")
    assert spread(small, 8).rdd.getNumPartitions() == 8
    wide = small.repartition(16)
    assert spread(wide, 8) is wide
