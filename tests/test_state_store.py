"""Answers from stored state cells and their comparison with totals, on hand-worked rows."""

from __future__ import annotations

from decimal import Decimal

from salesflow.operators import state_store
from salesflow.plans import requests as jobs
from salesflow.schemas import TOTALS
from tests.conftest import sf_dir
from tests.fixtures import cells_frame, requests_frame


def cell(day, column, version, value):
    return ("state", day, "cf", column, version, value)


def test_answers_read_the_newest_cell_that_a_key_names(spark):
    store = cells_frame(spark, [
        cell("D", "amt_1", 1, '{"txid":1,"val":99}'), cell("D", "amt_1", 2, '{"txid":2,"val":5.5}'),
        cell("D", "amt_2", 1, '{"txid":1,"val":7}'), cell("D", "num_1", 1, '{"txid":1,"val":3}'),
        cell("D", "amt_3", 1, "broken")])
    asked = requests_frame(spark, [(1, "D:amt_3 D:amt_1 D:num_1 D:amt_2 D:amt_2")]).union(
        requests_frame(spark, [(2, "D:num_1 D:amt_2 D:amt_9")], "getOrderNum"))
    found = state_store.stored_answers(asked, store, "getOrderAmt", 4).orderBy("request_id", "rank", "pos")
    assert [(r.request_id, r.pos, r["rank"], r.val and float(r.val)) for r in found.collect()] == [
        (1, 4, 1, 7.0), (1, 5, 2, 7.0), (1, 2, 3, 5.5), (1, 3, 4, 3.0),
        (2, 1, None, 3.0), (2, 2, None, 7.0), (2, 3, None, None)]


def test_answers_do_not_read_orders(spark):
    df = jobs.state_store_answers(spark, sf_dir("sf0.001"))
    assert not any("order_msgs" in f for f in df.inputFiles())
    assert any("wide_cells" in f for f in df.inputFiles())


def test_one_row_for_each_way_to_differ(spark):
    totals = spark.createDataFrame(
        [("D", p, Decimal(a), n) for p, a, n in [("1", 5, 1), ("2", 6, 2), ("07", 8, 1), ("3", 1, 4)]], TOTALS)
    stored = spark.createDataFrame(
        [("D", "amt", "1", "5.00"), ("D", "num", "1", "2"), ("D", "amt", "2", None), ("D", "num", "2", "2"),
         ("D", "amt", "7", "8"), ("D", "num", "07", "1"), ("D", "amt", "3", "1"), ("D", "num", "3", "4"),
         ("E", "num", "3", None)], "create_date string, metric string, province_id string, v string"
    ).selectExpr("*", "cast(v as decimal(28,2)) as val")
    found = {(r.create_date, r.metric, r.province_id): r.status
             for r in state_store.reconcile(stored, totals).collect()}
    assert found == {("D", "num", "1"): "different", ("D", "amt", "2"): "unreadable",
                     ("D", "amt", "7"): "orphan", ("D", "amt", "07"): "missing", ("E", "num", "3"): "unreadable"}


def test_lookups_read_the_persisted_totals(spark):
    for job in (jobs.order_amount_top5, jobs.order_count_lookup, jobs.top_order_counts):
        files = job(spark, sf_dir("sf0.001")).inputFiles()
        assert not any("order_msgs" in f for f in files) and any("/totals/" in f for f in files)
