"""The clean order table and its reports on hand-worked, made-up orders."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesflow.functions.orders import decimal_amount, mended_amount
from salesflow.operators import deliveries, order_table, profiles
from salesflow.schemas import TOTALS
from salesflow.streaming import order_load
from tests.fixtures import cells_frame
from tests.test_streaming import LINES, delivery

ORDERS = "order_day date, province string, order_amt decimal(18,2), arrival_ts timestamp_ntz"


def orders(spark, rows):
    return spark.createDataFrame([(d and dt.date.fromisoformat(d), p, Decimal(a), t or dt.datetime(2026, 3, 1))
                                  for d, p, a, t in rows], ORDERS)


def test_days_are_read_only_where_the_text_names_one(spark):
    days = {"2026-03-05": "2026-03-05", "2026/03/05": "2026-03-05", "2026-03-05 09:30:00": "2026-03-05",
            "2026-03/05": None, "2026-02-30": None, "2026-03-05x": None, "0000-01-01": None, "2026-3-5": None,
            "٢٠٢٦-03-05": None, " 2026-03-05": None, "9999-12-31 ": "9999-12-31", "": None}
    found = spark.createDataFrame([(d,) for d in days], "d string").select(
        "d", order_table.order_day(F.col("d")).cast("string").alias("day"))
    assert {r.d: r.day for r in found.collect()} == days


def test_amounts_are_mended_only_as_far_as_they_are_clear(spark):
    amounts = {"5.2d": "5.20", " 12,50 ": "12.50", "１２.5": "12.50", "-3,5F": "-3.50", "1,234": None,
               "1,2,3": None, "abc": None, "5.2dd": None, "5.2 d": "5.20", "NaN": None, "１,５d": "1.50"}
    found = spark.createDataFrame([(a,) for a in amounts], "a string").select(
        "a", decimal_amount(mended_amount(F.col("a"))).cast("string").alias("amount"))
    assert {r.a: r.amount for r in found.collect()} == amounts


def test_recovered_orders_add_to_the_totals(spark):
    rows = [("o\t1,5\tD\t1", "bad_amount"), ("o\t2d\tD\t1", "bad_amount"), ("o\t3f\tD\t2", "bad_amount"),
            ("o\tx\tD\t1", "bad_amount"), ("o\t1", "too_few_fields"), (None, "null_value")]
    totals = spark.createDataFrame([("D", "1", Decimal(10), 4)], TOTALS)
    found = order_table.recovered(spark.createDataFrame(rows, "value string, reason string"), totals)
    assert sorted((r.province_id, r.old_amt, str(r.add_amt), r.add_num, str(r.new_amt)) for r in found.collect()) == [
        ("1", Decimal(10), "3.50", 2, "13.50"), ("2", None, "3.00", 1, "3.00")]


def test_report_compares_with_the_period_just_before(spark):
    found = order_table.period_report(orders(spark, [
        ("2026-03-02", "1", "10", None), ("2026-03-08", "2", "30", None), ("2026-03-09", "1", "15", None),
        ("2026-03-23", "1", "5", None), ("2026-02-28", "2", "-1", None), (None, "1", "99", None)]))
    rows = {(r.period, str(r.period_start), r.province): (int(r.sum_amt), r["rank"], r.prev_amt and int(r.prev_amt),
                                                          r.prev_rank, r.change) for r in found.collect()}
    assert rows["week", "2026-03-09", "1"] == (15, 1, 10, 2, 0.5)
    assert rows["week", "2026-03-23", "1"] == (5, 1, None, None, None)
    assert rows["week", "2026-03-09", None] == (15, None, 40, None, -0.625)
    assert rows["month", "2026-03-01", "2"] == (30, 2, -1, 1, None)
    assert len(rows) == 4 + 5 + 3 + 2


def test_a_day_settles_when_it_stays_close(spark):
    def at(hour):
        return dt.datetime(2026, 3, 2) + dt.timedelta(hours=hour)

    found = order_table.settling(orders(spark, [
        ("2026-03-01", "1", "99.5", at(-3)), ("2026-03-01", "1", "50", at(-2)), ("2026-03-01", "1", "-50", at(5)),
        ("2026-03-01", "2", "0.5", at(9)), ("2026-03-02", "1", "0", at(-1)), (None, "1", "1", at(0))]))
    assert sorted((str(r.order_day), int(r.final_amt), r.order_num, r.settled_ts, r.settled_h)
                  for r in found.collect()) == [("2026-03-01", 100, 4, at(5), 5.0), ("2026-03-02", 0, 1, at(-1), -25.0)]


def test_records_that_change_later_are_loaded_once(spark, tmp_root):
    load = order_load.OrderLoad(tmp_root)
    parts = [[delivery(2, 1, 0, 7, None), delivery(2, 1, 1, 7, "2.00", "03")],
             [delivery(1, 1, 0, 5, "1.00"), delivery(2, 2, 1, 9, "2.00", "03")], [delivery(3, 1, 2, 9, "x")]]
    for epoch, rows in enumerate(parts):
        load(spark.createDataFrame(rows, LINES), epoch)
        load(spark.createDataFrame(rows, LINES), epoch)
    assert sorted((r.kafka_offset, str(r.order_amt), str(r.order_day), r.province, r.arrival_ts.minute)
                  for r in order_load.loaded_orders(spark, tmp_root).collect()) == [
        (0, "1.00", "2014-08-19", "1", 5), (1, "2.00", "2014-08-19", "3", 7)]
    assert [(r.kafka_offset, r.reason) for r in order_load.quarantined_records(spark, tmp_root).collect()] == [
        (2, "bad_amount")]


def test_orders_and_quarantine_are_written_together(spark, tmp_root):
    order_load.OrderLoad(tmp_root)(spark.createDataFrame(
        [delivery(1, 1, 0, 5, "1.00"), delivery(1, 1, 1, 5, "x")], LINES), 0)
    folders = sorted(f for f in os.listdir(f"{tmp_root}/loaded/epoch=0") if "=" in f)
    assert folders == ["accepted=false", "accepted=true"]
    assert "order_day=2014-08-19" in os.listdir(f"{tmp_root}/loaded/epoch=0/accepted=true")


@pytest.mark.parametrize("single", [deliveries.distinct_deliveries, deliveries.distinct_records,
                                    deliveries.record_orders])
def test_copies_are_sorted_only_after_the_shuffle(spark, single):
    rows = single(spark.createDataFrame([delivery(1, 1, 0, 5, "1.00")] * 2, LINES))
    assert rows.count() == 1
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Sort" not in plan[plan.index("Exchange"):]


def test_profiles_take_current_cells_only(spark):
    def cell(row, family, column, version, value):
        return ("person_info", row, family, column, version, value)

    found = profiles.person_profiles(cells_frame(spark, [
        cell("rk_1", "base_info", "age", 1, "30"), cell("rk_1", "base_info", "age", 2, "unknown"),
        cell("rk_1", "base_info", "name", 1, ""), cell("rk_1", "base_info", "Name", 9, "x"),
        cell("rk_1", "extra", "name", 1, "y"), cell("RK_1", "base_info", "age", 1, " 042 "),
        cell("rk_2", "extra", "other", 3, "z")]))
    assert {r.row_key: (r.name, r.age, r.n_other, r.last_version) for r in found.collect()} == {
        "rk_1": ("", None, 2, 9), "RK_1": (None, 42, 0, 1), "rk_2": (None, None, 1, 3)}
