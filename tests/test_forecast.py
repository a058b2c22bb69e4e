"""Forecasts beat last week's amounts, look only back, and handle gaps (made-up orders)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesflow.operators import forecast
from salesflow.plans import reports
from tests.conftest import sf_dir
from tests.test_order_table import ORDERS


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_errors_are_no_larger_than_with_last_weeks_amounts(spark, folder):
    orders = reports.order_table_load(spark, sf_dir(folder)).cache()
    daily = orders.groupBy("province", "order_day").agg(F.sum("order_amt").alias("a"))
    test = forecast.sales_forecast(orders).where("is_test")
    naive = daily.select("province", F.date_add("order_day", 7).alias("order_day"), "a")
    found = test.join(naive, ["province", "order_day"], "left").agg(
        F.sum(F.abs(F.col("forecast") - F.col("actual").cast("double"))).alias("own"),
        F.sum(F.abs(F.coalesce("a", F.lit(0)) - F.col("actual")).cast("double")).alias("naive")).first()
    assert 0 < found.own <= found.naive


def test_later_arrivals_do_not_change_test_forecasts(spark):
    rows = [(dt.date(2026, 3, 1) + dt.timedelta(d), p, Decimal(10 * (d % 7) + d // 7),
             dt.datetime(2026, 3, 1, 12) + dt.timedelta(d)) for d in range(28) for p in "ab"]
    late = [(dt.date(2026, 3, 8), "a", Decimal(5000), dt.datetime(2026, 3, 28)),
            (dt.date(2026, 3, 27), "new", Decimal(1), dt.datetime(2026, 3, 27))]
    found = [{(r.province, r.order_day): (r.is_test, r.forecast) for r in
              forecast.sales_forecast(spark.createDataFrame(own, ORDERS)).collect()} for own in (rows, rows + late)]
    assert len(found[0]) == 28 and found[0].keys() == found[1].keys()
    assert {k: v for k, v in found[0].items() if v[0]} == {k: v for k, v in found[1].items() if v[0]}
    assert found[0]["a", dt.date(2026, 3, 22)] == (True, 1.0)
    assert found[0]["a", dt.date(2026, 3, 29)] == (False, 1.5)


def test_no_orders_give_no_forecast(spark):
    assert forecast.sales_forecast(spark.createDataFrame([], ORDERS)).isEmpty()
