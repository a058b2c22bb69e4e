"""Totals, lookups and rankings on a small hand-built order stream."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from salesflow.operators import ranking, requests, totals
from salesflow.operators.deliveries import record_orders
from tests.fixtures import TOTALS, order_msgs, requests_frame

D = "2016-10-08"


def f1_totals(spark):
    return totals.totals_by(record_orders(order_msgs(spark)))


def test_totals_per_day_and_province(spark):
    got = {(r.create_date, r.province_id): (r.sum_amt, r.order_num)
           for r in f1_totals(spark).collect()}
    assert got == TOTALS


def test_grand_total(spark):
    row = totals.grand_total(record_orders(order_msgs(spark))).first()
    assert (row.sum_amt, row.order_num) == (Decimal("137.10"), 12)


def top(spark, args):
    reqs = requests_frame(spark, [(1, args)])
    keys = requests.request_keys(requests.request_tokens(reqs))
    answers = requests.attach_metric(keys, f1_totals(spark), "amt", "sum_amt")
    ranked = ranking.top_keys_per_request(answers, "sum_amt").orderBy("rank")
    return [(r.qualifier, r.sum_amt) for r in ranked.collect()]


def test_top5_of_five_keys(spark):
    args = " ".join(f"{D}:amt_{p}" for p in range(1, 6))
    assert top(spark, args) == [("amt_2", Decimal("40.20")), ("amt_1", Decimal("16.10")),
                                ("amt_4", Decimal("8.10")), ("amt_5", Decimal("6.00")),
                                ("amt_3", Decimal("5.20"))]


def test_top5_ties_break_on_qualifier(spark):
    args = " ".join(f"{D}:amt_{p}" for p in range(1, 10))
    assert [q for q, _ in top(spark, args)] == ["amt_2", "amt_7", "amt_1", "amt_4", "amt_5"]


def test_repeats_misses_and_spaces(spark):
    assert top(spark, f"{D}:amt_9  {D}:amt_1 {D}:amt_1") == [
        ("amt_1", Decimal("16.10")), ("amt_1", Decimal("16.10")), ("amt_9", None)]


def test_untagged_key_gives_null(spark):
    assert top(spark, "2016-09-30:1") == [("1", None)]


def test_extra_colons_and_backslash(spark):
    assert top(spark, f"{D}::amt_1:x {D}\\amt_2") == [("amt_2", Decimal("40.20")),
                                                     ("amt_1", Decimal("16.10"))]


def test_empty_and_malformed_requests_give_nothing(spark):
    assert top(spark, "") == []
    assert top(spark, D) == []
    reqs = requests_frame(spark, [(7, D), (8, None)])
    bad = requests.rejected_tokens(requests.request_tokens(reqs)).collect()
    assert [(r.request_id, r.pos, r.token) for r in bad] == [(7, 1, D)]


def test_count_lookup_never_zero(spark):
    args = " ".join(f"{D}:num_{p}" for p in range(1, 10))
    reqs = requests_frame(spark, [(1, args)], func="getOrderNum")
    keys = requests.request_keys(requests.request_tokens(reqs))
    got = requests.attach_metric(keys, f1_totals(spark), "num", "order_num").orderBy("pos")
    assert [r.order_num for r in got.collect()] == [2, 2, 1, 1, 1, 1, 2, None, None]


def test_top_provinces_per_day(spark):
    ranked = ranking.top_provinces_per_day(f1_totals(spark), "order_num").where(
        F.col("create_date") == D).orderBy("rank")
    assert [r.province_id for r in ranked.collect()] == ["1", "2", "7", "3", "4"]
