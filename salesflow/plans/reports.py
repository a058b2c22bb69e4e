"""The clean order table and the reports that read it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesflow.operators import forecast, order_table, profiles
from salesflow.plans.orders import record_totals
from salesflow.sources.tables import read_table
from salesflow.streaming import order_load
from salesflow.streaming.runs import run_folder


def _loaded(spark: SparkSession, root: str) -> str:
    """The folder of the order table, after everything new was taken in."""
    base = run_folder(spark, "loaded-orders", root, "order_msgs")
    order_load.start_order_load(spark, root, base).awaitTermination()
    return base


def order_table_load(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per order, with a real day and a uniform province code."""
    return order_load.loaded_orders(spark, _loaded(spark, root)).select(
        "kafka_partition", "kafka_offset", "arrival_ts", "order_id", "order_amt", "order_day", "province")


def sales_period_report(spark: SparkSession, root: str) -> DataFrame:
    """Weekly and monthly sales of each province, with rank and change."""
    return order_table.period_report(order_table_load(spark, root))


def day_settling(spark: SparkSession, root: str, percent: float = 1) -> DataFrame:
    """When each day's sales total had become final to within ``percent``."""
    return order_table.settling(order_table_load(spark, root), percent)


def sales_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each province's sales for the coming week, with a test forecast of the past one."""
    return forecast.sales_forecast(order_table_load(spark, root))


def rejects_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Totals of days and provinces after quarantined orders with a mended amount are added."""
    return order_table.recovered(order_load.quarantined_records(spark, _loaded(spark, root)),
                                 record_totals(spark, root))


def person_profiles(spark: SparkSession, root: str) -> DataFrame:
    """One row per person from the store's person table."""
    return profiles.person_profiles(read_table(spark, root, "wide_cells"))
