"""Single cases at the edges of the value rules, worked out by hand."""

from __future__ import annotations

import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesflow.functions.orders import parse_fields
from salesflow.operators.approx import approx_amount_quantiles, approx_distinct_ids
from salesflow.operators.audits import arrival_hour_totals
from salesflow.operators.cells import apply_puts, decode_state_cells, put_writes
from salesflow.schemas import WIDE_CELLS


@pytest.mark.parametrize("amount", ["1e-99999999", "-1e-30000000", "5.2E-7"])
def test_far_negative_exponents_are_zero_at_once(spark, amount):
    def parsed(text: str):
        df = spark.createDataFrame([(f"a\t{text}\t2026-03-01\t1",)], "value string")
        return df.select(*(c.alias(n) for n, c in parse_fields(F.col("value")).items())).first()

    assert parsed("2").order_amt == 2  # starts the session's workers
    began = time.time()
    row = parsed(amount)
    assert row.order_amt == Decimal("0.00") and row.reason is None
    assert time.time() - began < 10


@pytest.mark.parametrize(("value", "expected"), [
    ('{"txid":1,"val":10.004999999999999}', Decimal("10.00")),
    ('{"txid":1,"val":10.005}', Decimal("10.01")),
    ('{"txid":1,"val":"1.5"}', None),
    ('{"txid":1,"val":1.5} x', None)])
def test_state_values_round_once_and_only_from_whole_objects(spark, value, expected):
    cell = spark.createDataFrame([("state", "2026-03-01", "cf", "amt_1", 1, value)], WIDE_CELLS)
    assert decode_state_cells(cell).first().val == expected


def test_last_position_wins_when_an_edit_names_a_column_twice(spark):
    store = spark.createDataFrame([("person_info", "r", "base_info", "name", 1, "old")], WIDE_CELLS)
    edits = spark.createDataFrame(
        [(1, "person_info", "r", "base_info", "put_map", ["name", "name"], ["z", "a"], 2)],
        "edit_id long, tbl string, row_key string, family string, op string, "
        "qualifiers array<string>, vals array<string>, version long")
    out = apply_puts(store, put_writes(edits, store)).where("version = 2").collect()
    assert [r.value for r in out] == ["a"]


def test_small_days_are_counted_exactly(spark):
    orders = spark.range(5000 * 19).selectExpr("id div 19 as create_date",
                                               "cast(id as string) as order_id")
    assert approx_distinct_ids(orders).where("abs(approx_ids - 19) > 0.95").isEmpty()


def test_quantiles_keep_every_digit_of_large_amounts(spark):
    amount = Decimal("9999999999999999.99")
    orders = spark.createDataFrame([("1", amount)], "province_id string, order_amt decimal(18,2)")
    assert approx_amount_quantiles(orders).first()[2:] == (amount,) * 3


def test_arrival_hour_ignores_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        orders = spark.sql("select timestamp_ntz'2026-03-08 02:30:15.5' as arrival_ts, "
                           "'1' as province_id, cast(1 as decimal(18,2)) as order_amt")
        hour = arrival_hour_totals(orders).select(F.col("arrival_hour").cast("string")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert hour == "2026-03-08 02:00:00"
