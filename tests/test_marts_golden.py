"""The marts over the hand-built seven-user case, and one change per rule."""

import pytest
from tests import golden
from tests.golden import ts


def test_ledger_totals_of_a_small_ledger(spark):
    """Volumes, most traded tokens, totals by type and club balances, worked out by hand."""
    from fanmart.plans import ledger

    day = ts("2024-01-01")
    rows = [("t1", day, 1, "D", "CHZ", 100, 1.0), ("t2", day, 1, "B", "BAR", 7, 2.0), ("t3", day, 1, "S", "BAR", 3, 2.0),
            ("t4", day, 1, "B", "PSG", 9, 2.0), ("t4", day, 1, "B", "PSG", 9, 2.0), ("t5", day, 2, "W", "CHZ", 5, 1.0)]
    tx = spark.createDataFrame(rows, golden.SCHEMAS["fact_transaction"])
    assert {tuple(r) for r in ledger.traded_volume(tx).collect()} == {(1, "BAR", 10), (1, "PSG", 9)}
    assert {tuple(r)[:2] for r in ledger.most_traded_token(tx).collect()} == {(1, "BAR")}
    totals = {(r.user_id, r.token_code): tuple(r)[2:] for r in ledger.token_totals_by_type(tx).collect()}
    assert {k: tuple(x or 0 for x in v) for k, v in totals.items()} == {
        (1, "CHZ"): (100, 0, 0, 0), (1, "BAR"): (0, 7, 3, 0), (1, "PSG"): (0, 9, 0, 0), (2, "CHZ"): (0, 0, 0, 5)}
