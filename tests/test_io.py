"""Store writer, topic layout mapping and message export round trips."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesflow.operators import replay, totals
from salesflow.operators.deliveries import parse_lines, parsed_deliveries
from salesflow.plans import orders
from salesflow.sources import history, store, topic
from salesflow.sources.tables import read_table
from salesflow.streaming import ingest
from tests.conftest import assert_same_rows, rows_of, sf_dir
from tests.fixtures import STORE, cells_frame, order_msgs


def test_store_round_trip_and_table_reset(spark, tmp_root):
    path = f"{tmp_root}/store"
    cells = cells_frame(spark, STORE + [("state", "2016-10-08", "cf", "amt_1", 1, "1.00")])
    store.write_store(cells, path)
    assert_same_rows(rows_of(store.read_store(spark, path)), rows_of(cells))
    store.reset_table(spark, path, "state")
    after = store.read_store(spark, path)
    assert after.where("tbl = 'state'").count() == 0
    assert after.count() == len(STORE)


def test_replace_table_keeps_others(spark, tmp_root):
    path = f"{tmp_root}/store"
    store.write_store(cells_frame(spark, STORE), path)
    new_rows = cells_frame(spark, [("person_info", "rk_100", "base_info", "name", 1, "z")])
    store.replace_table(new_rows, path, "person_info")
    assert [r.row_key for r in store.read_store(spark, path).collect()] == ["rk_100"]


def test_a_replaced_table_takes_the_place_of_the_old_one(spark, tmp_root):
    cells = cells_frame(spark, STORE + [("state", "2016-10-08", "cf", "amt_1", 1, "1.00")])
    fresh = cells_frame(spark, [("state", "2016-10-09", "cf", "amt_2", 1, "2.00"), STORE[0]])
    store.replace_table(fresh, tmp_root, "state")
    assert_same_rows(rows_of(store.with_replaced(cells, tmp_root)),
                     rows_of(cells_frame(spark, STORE + [("state", "2016-10-09", "cf", "amt_2", 1, "2.00")])))
    store.reset_table(spark, tmp_root, "state")
    assert store.table_names(spark, tmp_root) == ["state"]
    assert_same_rows(rows_of(store.with_replaced(cells, tmp_root)), rows_of(cells_frame(spark, STORE)))


def test_an_unfinished_version_changes_nothing(spark, tmp_root):
    store.write_store(cells_frame(spark, STORE), tmp_root)
    before = rows_of(store.read_store(spark, tmp_root))
    os.makedirs(f"{tmp_root}/person_info/epoch=1")
    assert rows_of(store.read_store(spark, tmp_root)) == before
    store.reset_table(spark, tmp_root, "person_info")
    assert store.read_store(spark, tmp_root).where("tbl = 'person_info'").isEmpty()


# Made-up deltas: batch 1 comes again with one more province, batch 2 once.
DELTAS = [(1, 1, "D", "1", 5, 1), (1, 2, "D", "1", 6, 1), (1, 2, "D", "2", 7, 1), (2, 1, "D", "1", 1, 1)]


@pytest.mark.parametrize("rule, expected", [
    ("skip", {"1": 6, "2": 7}), ("restate", {"1": 7, "2": 7}), ("additive", {"1": 12, "2": 7})])
def test_history_gives_the_same_totals_however_it_was_loaded(spark, tmp_root, rule, expected):
    rows = [(*d[:4], Decimal(d[4]), d[5]) for d in DELTAS]
    for name, loads in (("once", [rows]), ("one_by_one", [[r] for r in rows[:1]] + [rows[1:3], rows[3:]])):
        path = f"{tmp_root}/{name}"
        for own in loads:
            history.load(spark.createDataFrame(own, history.DELTAS), path, rule)
        assert {r.province_id: r.sum_amt for r in history.totals(spark, path, rule).collect()} == expected
        if rule != "additive":
            history.load(spark.createDataFrame(rows[1:3], history.DELTAS), path, rule)
            assert {r.province_id: r.sum_amt
                    for r in history.totals(spark, path, rule).collect()} == expected


def test_topic_rows_map_to_landed_layout(spark, tmp_root):
    # Made-up rows in the shape the Kafka source produces.
    kafka = spark.createDataFrame(
        [(b"1", b"1\t10.10\t2016-10-08\t1", "orders", 0, 5, dt.datetime(2016, 10, 8), 0),
         (None, b"2\t5.2\t2016-10-08\t2", "orders", 1, 7, dt.datetime(2016, 10, 8), 0)],
        "key binary, value binary, topic string, partition int, offset long, "
        "timestamp timestamp, timestampType int")
    landed = topic.as_landed(kafka)
    assert landed.columns == ["batch_id", "attempt", "kafka_partition", "kafka_offset",
                              "arrival_ts", "msg_key", "value"]
    base = f"{tmp_root}/ingest"
    ingest.TotalsIngest(base)(landed, 0)
    got = {(r.province_id, r.sum_amt) for r in ingest.current_totals(spark, base).collect()}
    assert {(p, str(a)) for p, a in got} == {("1", "10.10"), ("2", "5.20")}


def test_exported_messages_parse_back(spark, tmp_root):
    root = sf_dir("sf0.01")
    msgs = orders.order_message_export(spark, root)
    path = f"{tmp_root}/out"
    topic.write_messages(msgs, path)
    back = spark.read.parquet(path)
    reparsed = parse_lines(back.select(F.lit(0).alias("k"), "value")).where("reason is null")
    assert reparsed.count() == back.count()
    fields = ["order_id", "order_amt", "create_date", "province_id"]
    original = orders.orders_parse(spark, root).dropDuplicates(["kafka_partition", "kafka_offset"])
    assert_same_rows(rows_of(reparsed.select(*fields)), rows_of(original.select(*fields)))


def test_ingest_of_small_stream_matches_rules(spark, tmp_root):
    msgs = order_msgs(spark)
    base = f"{tmp_root}/ingest"
    ingest.TotalsIngest(base)(msgs, 0)
    expected = replay.load_skip_replays(totals.batch_deltas(parsed_deliveries(msgs)))
    assert_same_rows(rows_of(ingest.current_totals(spark, base)), rows_of(expected))
    assert read_table(spark, sf_dir("sf0.001"), "order_msgs").count() > 0
