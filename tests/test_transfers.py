"""Matched and returning transfers against plain Python, on movements made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from ledgerflow.operators import transfers

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
REACH = dt.timedelta(hours=72)
ROWS = ("topic_partition int, msg_offset long, account_no string, transaction_date timestamp, withdrawal_amt double, "
        "deposit_amt double")
PAIRS = ("withdrawal_partition int, withdrawal_offset long, deposit_partition int, deposit_offset long, from_account string, "
         "to_account string, amount double, withdrawn_at timestamp, deposited_at timestamp")


def _pairs(rows: list[tuple]) -> list[tuple]:
    """Every fitting pair, the shortest delay first; each row taken once."""
    fit = sorted((d[3] - w[3], w[:2], d[:2], w[2], d[2], w[4], w[3]) for w in rows for d in rows
                 if w[2] and d[2] and w[3] and d[3] and w[4] > 0 and w[4] == d[5] and w[2] != d[2]
                 and dt.timedelta(0) <= d[3] - w[3] <= REACH)
    taken, out = set(), []
    for delay, w, d, home, away, amount, at in fit:
        if not {w, d} & taken:
            taken |= {w, d}
            out.append((*w, *d, home, away, amount, at, at + delay))
    return out


@pytest.mark.parametrize("accounts, amounts, hours", [(2, 1, 100), (3, 2, 400), (12, 1, 8), (40, 30, 900)])
def test_pairs_match_plain_search(spark, accounts, amounts, hours):
    rng = np.random.default_rng(accounts)
    rows = []
    for i in range(260):
        amount = [float(rng.integers(amounts) + 1) if rng.random() < p else 0.0 for p in (0.55, 0.55)]
        account = None if rng.random() < 0.02 else "" if rng.random() < 0.02 else f"a{rng.integers(accounts)}"
        at = None if rng.random() < 0.02 else START + dt.timedelta(minutes=30 * int(rng.integers(2 * hours)))
        rows.append((int(i % 3), i, account, at, *amount))
    found = transfers.match_transfers(spark.createDataFrame(rows, ROWS)).collect()
    local = [tuple(v.astimezone(dt.timezone.utc) if isinstance(v, dt.datetime) else v for v in r) for r in found]
    assert sorted(local) == sorted(_pairs(rows)) and len(local) > 20


def test_no_movements(spark):
    assert transfers.match_transfers(spark.createDataFrame([], ROWS)).isEmpty()
    assert transfers.returning_transfers(spark.createDataFrame([], PAIRS)).isEmpty()


def _returns(steps: list[tuple]) -> dict:
    """For each transfer the earliest return and the fewest transfers that lead to it, by trying all routes."""
    out = {}
    for start in steps:
        best, seen, reached = None, {start[:2]}, [start]
        length = 1
        while reached:
            length += 1
            reached = [t for t in steps if t[:2] not in seen and any(
                r[5] == t[4] and dt.timedelta(0) <= t[7] - r[8] <= REACH for r in reached)]
            seen |= {t[:2] for t in reached}
            back = [(t[8], length) for t in reached if t[5] == start[4]]
            best = min([*back, *([best] if best else [])], default=None)
        if best:
            out[start[:2]] = best
    return out


@pytest.mark.parametrize("seed, accounts", [(1, 4), (2, 9), (3, 20)])
def test_returns_match_plain_search(spark, seed, accounts):
    rng = np.random.default_rng(seed)
    steps = []
    for i in range(90):
        home, away = rng.choice(accounts, 2, replace=False)
        left = START + dt.timedelta(hours=int(rng.integers(900)))
        steps.append((0, i, 1, i, f"a{home}", f"a{away}", 5.0, left, left + dt.timedelta(hours=int(rng.integers(30)))))
    found = {(r.withdrawal_partition, r.withdrawal_offset): (r.returned_at.astimezone(dt.timezone.utc), r.n_transfers)
             for r in transfers.returning_transfers(spark.createDataFrame(steps, PAIRS)).collect()}
    want = _returns(steps)
    assert found == want and len(want) > 2
