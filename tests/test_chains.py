"""Balance chains on a made-up statement, checked against a brute-force walk."""

from __future__ import annotations

import datetime as dt
import random

from ledgerflow.operators import chains

COLS = ("source_file string, sheet_row bigint, account_cell string, transaction_date timestamp, "
        "withdrawal_amount double, deposit_amount double, balance_amount double, "
        "balance_is_number boolean, rejected boolean")


def _statement(n: int, seed: int):
    rng = random.Random(seed)
    balance, rows, day = 1000.0, [], dt.datetime(2024, 1, 1)
    for i in range(n):
        w, d = (round(rng.uniform(1, 50), 2), 0.0) if rng.random() < 0.5 else (0.0, round(rng.uniform(1, 50), 2))
        balance = round(balance - w + d, 2)
        rows.append([f"AC-{7:03d}'" if i % 2 else " 007 ", day + dt.timedelta(days=i), w, d, balance])
    listed = rows[:]
    rng.shuffle(listed)
    out = [("s.xlsx", i + 2, acc, ts, w, d, b, True, False) for i, (acc, ts, w, d, b) in enumerate(listed)]
    # a re-exported copy of the same workbook, and one rejected row
    out += [("s (1).xlsx",) + r[1:] for r in out]
    out.append(("s.xlsx", 999, "007", dt.datetime(2024, 6, 1), 1.0, 0.0, 5.0, True, True))
    return rows, out


def test_chain_matches_brute_force(spark):
    truth, listed = _statement(40, seed=3)
    df = spark.createDataFrame(listed, COLS)
    got = {(r.source_file, r.sheet_row): r for r in chains.balance_chains(spark, df).collect()}
    assert len(got) == 40 and len({f for f, _ in got}) == 1  # copies taken once, rejects left out
    by_date = {r.transaction_date: r for r in got.values()}
    for pos, (_, ts, _, _, _) in enumerate(truth):
        row = by_date[ts]
        assert row.account == "007"
        assert row.chain_position == pos
        if pos == 0:
            assert row.predecessor_file is None
        else:
            prev = by_date[truth[pos - 1][1]]
            assert (row.predecessor_file, row.predecessor_row) == (prev.source_file, prev.sheet_row)
            assert row.listed_out_of_order == (prev.sheet_row > row.sheet_row)
        head = by_date[truth[0][1]]
        assert (row.chain_head_file, row.chain_head_row) == (head.source_file, head.sheet_row)


def test_broken_balance_starts_a_new_chain(spark):
    rows = [("f", 2, "1", dt.datetime(2024, 1, 1), 0.0, 10.0, 10.0, True, False),
            ("f", 3, "1", dt.datetime(2024, 1, 2), 0.0, 5.0, 15.0, True, False),
            ("f", 4, "1", dt.datetime(2024, 1, 3), 0.0, 5.0, 99.0, True, False),
            ("f", 5, "1", dt.datetime(2024, 1, 4), 1.0, 0.0, 98.0, True, False)]
    got = {r.sheet_row: (r.chain_head_row, r.chain_position)
           for r in chains.balance_chains(spark, spark.createDataFrame(rows, COLS)).collect()}
    assert got == {2: (2, 0), 3: (2, 1), 4: (4, 0), 5: (4, 1)}


def test_rows_without_movement_stay_in_their_chain(spark):
    rows = [("f", 2, "1", dt.datetime(2024, 1, 1), 0.0, 10.0, 10.0, True, False),
            ("f", 3, "1", dt.datetime(2024, 1, 2), 0.0, 0.0, 10.0, True, False),
            ("f", 4, "1", dt.datetime(2024, 1, 2), 0.0, 0.0, 10.0, True, False),
            ("f", 5, "1", dt.datetime(2024, 1, 3), 4.0, 0.0, 6.0, True, False)]
    # The third row repeats the second cell for cell, so it counts as a copy of it.
    got = {r.sheet_row: (r.predecessor_row, r.chain_head_row, r.chain_position)
           for r in chains.balance_chains(spark, spark.createDataFrame(rows, COLS)).collect()}
    assert got == {2: (None, 2, 0), 3: (2, 2, 1), 5: (3, 2, 2)}
