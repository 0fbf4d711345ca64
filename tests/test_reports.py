"""Queries without SQL, checked against brute force or an exact round trip."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import random

from pyspark.sql import functions as F
from ledgerflow.operators import anomalies
from ledgerflow.plans import batch_queries, topic_queries


def test_distinct_account_estimate_within_five_percent(spark, sf001):
    approx = {r.month: (r.approx_accounts, r.n_rows)
              for r in topic_queries.approx_distinct_accounts_per_month(spark, sf001).collect()}
    rows = topic_queries.stream_rows(spark, sf001).where("account_no IS NOT NULL AND transaction_date IS NOT NULL")
    exact = {r.month: (r.n, r.rows) for r in rows.groupBy(F.trunc(F.to_date("transaction_date"), "month").alias("month"))
             .agg(F.count_distinct("account_no").alias("n"), F.count(F.lit(1)).alias("rows")).collect()}
    assert approx.keys() == exact.keys()
    for m, (n, rows_n) in exact.items():
        assert abs(approx[m][0] - n) <= 0.05 * n and approx[m][1] == rows_n


def test_withdrawal_quantiles_within_rank_bounds(spark, sf001):
    got = {r.account_number: r for r in batch_queries.approx_withdrawal_quantiles_per_account(spark, sf001).collect()}
    clean = batch_queries.batch_clean_rows(spark, sf001).where("withdrawal_amount > 0 AND account_number IS NOT NULL")
    per_account: dict[str, list[float]] = {}
    for r in clean.select("account_number", "withdrawal_amount").collect():
        per_account.setdefault(r.account_number, []).append(r.withdrawal_amount)
    assert got.keys() == per_account.keys()
    for acc, values in per_account.items():
        values.sort()
        n = len(values)
        assert got[acc].n_withdrawals == n
        for q, v in ((0.5, got[acc].p50), (0.9, got[acc].p90), (0.99, got[acc].p99)):
            target, slack = math.ceil(q * n), math.ceil(0.01 * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= slack


def test_json_lines_round_trip(spark, sf001):
    lines = {r.transaction_id: json.loads(r.json_line)
             for r in batch_queries.export_clean_json_lines(spark, sf001).collect()}
    clean = batch_queries.clean_raw_transactions(spark, sf001).collect()
    assert len(lines) == len(clean)
    for row in clean:
        obj = lines[row.transaction_id]
        assert list(obj) == list(row.asDict())
        for k, v in row.asDict().items():
            if isinstance(v, float) and math.isnan(v):
                assert obj[k] is None
            elif isinstance(v, dt.datetime):
                assert dt.datetime.fromisoformat(obj[k].replace("Z", "+00:00")).replace(tzinfo=None) == v
            else:
                assert obj[k] == v


def _java_text(x: float) -> str:
    """The text form Java gives a double: plain in [1e-3, 1e7), else mantissa 'E' exponent."""
    if x == 0:
        return "0.0"
    sign, a = ("-" if x < 0 else ""), abs(x)
    shortest = repr(a)
    if 1e-3 <= a < 1e7:
        return sign + shortest
    d = decimal.Decimal(shortest).normalize()
    digits = "".join(map(str, d.as_tuple().digits))
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{d.adjusted()}"


def test_anomaly_scores_match_brute_force(spark):
    t = dt.datetime(2024, 1, 1)
    nets = {"a": [10.0, 12.0, 11.0, 9.0, 500.0, 10.5, 11.5], "b": [5.0, 5.0, 5.0, 7.0], "c": [1.0]}
    rows = []
    for acc, xs in nets.items():
        for i, x in enumerate(xs):
            rows.append((0, len(rows), acc, t, x, 0.0))
    df = spark.createDataFrame(rows, "topic_partition int, msg_offset bigint, account_no string, "
                                     "transaction_date timestamp, deposit_amt double, withdrawal_amt double")
    got = {(r.account_no, r.msg_offset): r for r in anomalies.anomaly_scores(df).collect()}

    def lower_median(xs):
        s = sorted(xs)
        return s[math.ceil(0.5 * len(s)) - 1]

    offset = 0
    for acc, xs in nets.items():
        med = lower_median(xs)
        mad = lower_median([abs(x - med) for x in xs])
        for x in xs:
            r = got[(acc, offset)]
            offset += 1
            assert r.account_median == med and r.account_mad == mad
            if mad > 0:
                assert math.isclose(r.score, abs(x - med) / (1.4826 * mad))
            elif len(xs) >= 3:
                assert r.score == (math.inf if x != med else 0.0)
            else:
                assert r.score is None
    assert got[("a", 4)].is_anomaly and not got[("a", 0)].is_anomaly


def test_delay_profile_matches_brute_force(spark, sf001):
    got = {r.topic_partition: r for r in topic_queries.event_time_delay_profile(spark, sf001).collect()}
    rows = topic_queries.stream_rows(spark, sf001, ("topic_partition", "publish_ts")).where(
        "transaction_date IS NOT NULL").collect()
    delays: dict[int, list[int]] = {}
    for r in rows:
        ms = (r.publish_ts - r.transaction_date) // dt.timedelta(milliseconds=1)
        delays.setdefault(r.topic_partition, []).append(ms)
    assert got.keys() == delays.keys()
    for p, ds in delays.items():
        ds.sort()
        n = len(ds)
        g = got[p]
        assert (g.n_rows, g.max_delay_ms, g.n_over_delay) == (n, ds[-1], sum(d > 15000 for d in ds))
        for q, v in ((0.5, g.p50_delay_ms), (0.9, g.p90_delay_ms), (0.99, g.p99_delay_ms)):
            ranks = [i + 1 for i, x in enumerate(ds) if x == v]
            assert ranks and min(abs(r - math.ceil(q * n)) for r in ranks) <= math.ceil(0.01 * n)
