"""Replay-loading rules on a replayed batch (identical, changed, empty)."""

from __future__ import annotations

from decimal import Decimal

import pytest

from salesflow.operators import replay, totals
from salesflow.operators.deliveries import parsed_deliveries
from tests.fixtures import ORDERS, order_msgs, order_rows

KEY = ("2016-10-08", "2")


def deltas_with_replay(spark, replay_orders):
    first = order_rows([o for o in ORDERS if o[0] in (0, 1)])
    again = order_rows(replay_orders, attempt=2, offset0=100) if replay_orders else []
    return totals.batch_deltas(parsed_deliveries(order_msgs(spark, first + again)))


def amount(df):
    rows = {(r.create_date, r.province_id): r.sum_amt for r in df.collect()}
    return rows.get(KEY)


BATCH1 = [o for o in ORDERS if o[0] == 1]
CHANGED = [o if o[1] != "6" else (1, "6", "5.20", "2016-10-08", "2") for o in BATCH1]


@pytest.mark.parametrize("second, skip, restate, add", [
    (BATCH1, "40.20", "40.20", "60.30"),
    (CHANGED, "40.20", "25.30", "45.40"),
])
def test_three_rules(spark, second, skip, restate, add):
    deltas = deltas_with_replay(spark, second)
    assert amount(replay.load_skip_replays(deltas)) == Decimal(skip)
    assert amount(replay.load_restate_batch(deltas)) == Decimal(restate)
    assert amount(replay.load_additive(deltas)) == Decimal(add)


def test_loading_twice_equals_once(spark):
    deltas = deltas_with_replay(spark, BATCH1)
    twice = deltas.unionByName(deltas)
    for rule in (replay.load_skip_replays, replay.load_restate_batch):
        assert sorted(rule(twice).collect()) == sorted(rule(deltas).collect())


def test_opaque_fold_keeps_previous(spark):
    deltas = deltas_with_replay(spark, CHANGED)
    state = {(r.create_date, r.province_id): r for r in replay.fold_opaque(deltas).collect()}
    row = state[KEY]
    assert (row.sum_amt, row.prev_sum_amt, row.txid) == (Decimal("25.30"), Decimal("20.10"), 1)
    single = state[("2016-10-08", "3")]
    assert single.prev_sum_amt is None and single.prev_order_num is None


def test_divergence_lists_only_disagreeing_keys(spark):
    deltas = deltas_with_replay(spark, CHANGED)
    keys = {(r.create_date, r.province_id) for r in replay.load_mode_divergence(deltas).collect()}
    assert keys == {("2016-10-08", p) for p in ("2", "4", "5", "6")}
