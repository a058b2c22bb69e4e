"""Landing audits and request misses on small hand-built rows (all made up)."""

from __future__ import annotations

import datetime as dt

from salesflow.operators import replay, requests, totals
from salesflow.operators.deliveries import record_orders
from salesflow.schemas import ORDER_MSGS
from tests.fixtures import order_msgs, requests_frame

T0 = dt.datetime(2016, 10, 8)


def msg(batch, attempt, part, off, value="1\t1.00\t2016-10-08\t1"):
    return (batch, attempt, part, off, T0 + dt.timedelta(minutes=attempt), "k", value)


def test_replay_audit_counts_missing_and_extra(spark):
    rows = ([msg(1, 1, 0, o) for o in (1, 2, 3)]
            + [msg(1, 2, 0, o) for o in (1, 2)] + [msg(1, 2, 0, 9)]
            + [msg(2, 1, 0, o) for o in (4, 5)]
            + [msg(1, 1, 0, 1)])
    audit = replay.replay_audit(spark.createDataFrame(rows, ORDER_MSGS))
    got = {(r.batch_id, r.attempt): (r.n_records, r.n_missing, r.n_extra, r.same_as_first)
           for r in audit.collect()}
    assert got == {(1, 1): (3, 0, 0, True), (1, 2): (3, 1, 1, False)}


def test_offset_gaps(spark):
    rows = [msg(1, 1, 0, o) for o in (10, 11, 14)] + [msg(1, 2, 0, 11), msg(1, 1, 1, 5)]
    got = {r.kafka_partition: (r.min_offset, r.max_offset, r.n_records, r.n_gaps)
           for r in replay.offset_gaps(spark.createDataFrame(rows, ORDER_MSGS)).collect()}
    assert got == {0: (10, 14, 3, 2), 1: (5, 5, 1, 0)}


def test_key_misses_per_request(spark):
    known = totals.totals_by(record_orders(order_msgs(spark)))
    reqs = requests_frame(spark, [
        (1, "2016-10-08:amt_1 2016-10-08:num_9 2016-10-08 2016-10-08:AMT_1"),
        (2, None), (3, "  ")])
    got = {r.request_id: (r.n_tokens, r.n_rejected, r.n_missing)
           for r in requests.key_misses(reqs, known).collect()}
    assert got == {1: (4, 1, 2), 2: (0, 0, 0), 3: (0, 0, 0)}
