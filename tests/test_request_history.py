"""Answers as they were sent, on hand-worked rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from salesflow.operators import request_history as history
from salesflow.schemas import LOOKUP_REQUESTS, ORDER_MSGS


def at(minute: int) -> dt.datetime:
    return dt.datetime(2026, 3, 1, 10) + dt.timedelta(minutes=minute)


def orders(spark):
    """Batch 1 lands until 10:05 (its last line is rejected), batch 2 at 11:10, batch 3 at 12:30.

    Batch 2 is delivered again at 13:00, with a province that its first attempt did not have.
    """
    rows = [(1, 1, 0, 0, at(0), "a\t5.00\tD\t1"), (1, 1, 0, 1, at(5), "a\tx\tD\t1"),
            (2, 1, 0, 2, at(70), "a\t2.50\tD\t1"), (3, 1, 0, 3, at(150), "a\t1.00\tD\t2"),
            (2, 2, 0, 2, at(180), "a\t2.50\tD\t1"), (2, 2, 0, 4, at(180), "a\t7.00\tD\t3")]
    return spark.createDataFrame([(*r[:5], "k", r[5]) for r in rows], ORDER_MSGS)


def requests(spark, rows):
    return spark.createDataFrame(rows, LOOKUP_REQUESTS)


def test_a_contribution_counts_from_the_moment_its_batch_has_landed(spark):
    applied = history.applied_contributions(orders(spark))
    asked = requests(spark, [(i, "getOrderAmt", "D:amt_1 D:amt_2 D:num_1", at(m), "c")
                             for i, m in enumerate([4, 5, 69, 70, 150, 400])])
    sent = {(r.request_id, r.qualifier): (r["rank"], r.sent_amt, r.final_amt)
            for r in history.answers_as_sent(asked, applied).collect()}
    amounts = [None, "5.00", "5.00", "7.50", "7.50", "7.50"]
    assert [sent[i, "amt_1"] for i in range(6)] == [
        (1, a and Decimal(a), Decimal("7.50")) for a in amounts]
    assert [sent[i, "amt_2"][1] for i in range(6)] == [None] * 4 + [Decimal("1.00")] * 2
    assert sent[5, "num_1"] == (3, None, None)


def test_a_replay_adds_only_keys_that_are_new(spark):
    applied = history.applied_contributions(orders(spark))
    asked = requests(spark, [(i, "getOrderAmt", "D:amt_3", at(m), "c") for i, m in enumerate([179, 180])])
    assert [r.sent_amt for r in history.answers_as_sent(asked, applied).orderBy("request_id").collect()] == [
        None, Decimal("7.00")]


def test_latency_counts_the_newest_batch_of_any_key(spark):
    applied = history.applied_contributions(orders(spark))
    asked = requests(spark, [
        (1, "getOrderAmt", "D:amt_1 D:amt_2", at(151), "c"), (2, "getOrderNum", "D:num_1", at(75), "c"),
        (3, "getOrderNum", "D:amt_1", at(75), "c"), (4, "getOrderAmt", None, at(75), "c"),
        (5, "getOrderNum", "D:num_1", at(80), "c"), (6, "other", "D:amt_1", at(80), "d"),
        (7, "getOrderAmt", "D:amt_9", at(80), "e"), (8, "getOrderNum", "D:num_1", at(140), "c")])
    tags = {"getOrderAmt": "amt", "getOrderNum": "num"}
    found = {r.client: tuple(r)[1:] for r in history.request_latency(asked, applied, tags).collect()}
    lags = [60.0, 300.0, 600.0, 4200.0]
    assert found == {"c": (6, 2, sum(lags) / 4, 300.0, 4200.0), "e": (1, 1, None, None, None)}


def test_middle_of_many_equal_and_distant_values(spark):
    values = [5] * 7 + [1000] * 5 + [70_000, None] + [3]
    rows = spark.createDataFrame([("a", v) for v in values] + [("b", 9), ("b", -9)], "k string, v long")
    assert {tuple(r) for r in history.middle_values(rows, "k", "v", 100).collect()} == {("a", 5), ("b", -9)}
