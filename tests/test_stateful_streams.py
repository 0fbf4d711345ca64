"""Streams that remember earlier rows: input in several parts with restarts gives what one run gives."""

from __future__ import annotations

import datetime as dt
import json
from ledgerflow.plans import duckdb_sql, topic_queries
from tests.compare import duckdb_rows


def test_retention_estimates(spark, sf001):
    found = {(r.month, r.later_month): r for r in topic_queries.account_retention_by_month(spark, sf001).collect()}
    exact = {(m, n): (both, either) for m, n, both, either in duckdb_rows(duckdb_sql.ACCOUNTS_BY_TWO_MONTHS, sf001)[1]}
    assert found.keys() == exact.keys() and len(found) > 100
    for months, (both, either) in exact.items():
        r = found[months]
        assert abs(r.approx_both - both) <= 0.05 * either and abs(r.approx_either - either) <= 0.05 * either
