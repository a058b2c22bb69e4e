"""The history of a day's best provinces against a plain replay, on made-up contributions."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest

from salesflow.operators import ranking_history

SCHEMA = "batch_id long, create_date string, province_id string, sum_amt decimal(28,2)"


def replayed(rows: list[tuple], n: int) -> list[tuple]:
    totals, lists, out = {}, {}, []
    for batch in sorted({r[0] for r in rows}):
        for _, day, province, amount in (r for r in rows if r[0] == batch):
            own = totals.setdefault(day, {})
            own[province] = own.get(province, 0) + amount
        for day in sorted({r[1] for r in rows if r[0] == batch}):
            best = sorted(totals[day].items(), key=lambda x: (-x[1], x[0]))[:n]
            if [p for p, _ in best] != lists.get(day):
                out += [(day, batch, i + 1, p, a) for i, (p, a) in enumerate(best)]
            lists[day] = [p for p, _ in best]
    return sorted(out)


@pytest.mark.parametrize("a_run", [4, 1000])
def test_changes_equal_a_plain_replay(spark, monkeypatch, a_run):
    monkeypatch.setattr(ranking_history, "BATCHES_A_RUN", a_run)
    pick = random.Random(4)
    keys = {(pick.randrange(60), pick.choice("DE"), pick.choice(["1", "01", "2", "10", "ü", "7"]))
            for _ in range(250)}
    rows = [(*k, Decimal(pick.randrange(-300, 900)) / 100) for k in keys]
    found = ranking_history.top_history(spark.createDataFrame(rows, SCHEMA).repartition(4), 3)
    assert sorted(tuple(r) for r in found.collect()) == replayed(rows, 3)


def test_new_amounts_in_the_same_order_are_no_change(spark):
    rows = [(1, "D", "1", Decimal(5)), (2, "D", "1", Decimal(5)), (3, "D", "2", Decimal(10)),
            (4, "D", "2", Decimal(1))]
    found = ranking_history.top_history(spark.createDataFrame(rows, SCHEMA))
    assert sorted((r.batch_id, r["rank"], r.province_id, int(r.sum_amt)) for r in found.collect()) == [
        (1, 1, "1", 5), (3, 1, "1", 10), (3, 2, "2", 10), (4, 1, "2", 11), (4, 2, "1", 10)]
    assert ranking_history.top_history(spark.createDataFrame([], SCHEMA)).isEmpty()
