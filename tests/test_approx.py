"""Sketch estimates stay within their stated error bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from salesflow.operators.approx import approx_amount_quantiles, approx_distinct_ids, hot_request_keys
from salesflow.operators.deliveries import record_orders
from salesflow.plans import orders, requests
from tests.conftest import sf_dir

ROOTS = ["sf0.01", "odd"]


def test_distinct_ids_within_five_percent(spark):
    for folder in ROOTS:
        recs = record_orders(orders.order_msgs(spark, sf_dir(folder)))
        exact = recs.groupBy("create_date").agg(F.countDistinct("order_id").alias("exact"))
        joined = approx_distinct_ids(recs).join(exact, "create_date").collect()
        assert joined and all(abs(r.approx_ids - r.exact) <= 0.05 * r.exact for r in joined)


def test_quantiles_within_rank_bound(spark):
    for folder in ROOTS:
        recs = record_orders(orders.order_msgs(spark, sf_dir(folder)))
        got = {r.province_id: r for r in approx_amount_quantiles(recs).collect()}
        values = {}
        for r in recs.select("province_id", "order_amt").collect():
            values.setdefault(r.province_id, []).append(r.order_amt)
        for prov, amounts in values.items():
            amounts.sort()
            n = len(amounts)
            row = got[prov]
            assert row.n_orders == n
            for q, est in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
                target, slack = math.ceil(q * n), math.ceil(0.01 * n)
                window = amounts[max(target - slack, 1) - 1:min(target + slack, n)]
                assert est in window, (prov, q, est)


def test_hot_keys_threshold(spark):
    keys = requests.request_keys(spark, sf_dir("sf0.01"))
    total = keys.count()
    counts = {(r.create_date, r.qualifier): r["count"]
              for r in keys.groupBy("create_date", "qualifier").count().collect()}
    hot = {(r.create_date, r.qualifier): r.est_count for r in hot_request_keys(keys).collect()}
    for key, n in counts.items():
        if n >= 0.01 * total:
            assert abs(hot[key] - n) <= 0.001 * total
        if n < 0.005 * total:
            assert key not in hot
