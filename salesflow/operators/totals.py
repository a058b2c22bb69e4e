"""Sales amount and order count aggregates.

All sums are exact decimals (``DECIMAL(28,2)``); counts are ``BIGINT``.  The
aggregates are algebraic, so Spark combines map-side before the shuffle and a
hot day or province never concentrates raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.schemas import SUM_AMOUNT, TOTALS_KEY


def sum_amount(col: str = "order_amt"):
    return F.sum(col).cast(SUM_AMOUNT)


def totals_by(orders: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """``sum_amt`` and ``order_num`` per key (default day and province)."""
    keys = keys or TOTALS_KEY
    return orders.groupBy(*keys).agg(sum_amount().alias("sum_amt"),
                                     F.count(F.lit(1)).alias("order_num"))


def grand_total(orders: DataFrame) -> DataFrame:
    """One row: total amount (null when there are no orders) and count."""
    return orders.agg(sum_amount().alias("sum_amt"),
                      F.count(F.lit(1)).alias("order_num"))


def daily_totals(orders: DataFrame) -> DataFrame:
    """Per day: amount, orders and number of distinct provinces.

    Aggregates per (day, province) first, so the distinct count is a plain
    count of the second level and needs no expand step.
    """
    per_key = totals_by(orders)
    return (per_key.groupBy("create_date")
            .agg(sum_amount("sum_amt").alias("sum_amt"),
                 F.sum("order_num").alias("order_num"),
                 F.count(F.lit(1)).alias("n_provinces")))


def batch_deltas(deliveries: DataFrame) -> DataFrame:
    """Contribution of each batch attempt to each day and province.

    ``deliveries`` holds one row per delivery with the parsed fields (and a
    ``reason`` column when rejected lines are still present).
    """
    ok = deliveries.where(F.col("reason").isNull()) if "reason" in deliveries.columns \
        else deliveries
    return totals_by(ok, ["batch_id", "attempt"] + TOTALS_KEY)


def merge_totals(totals: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Re-aggregate partial totals (``sum_amt``, ``order_num``) per key."""
    keys = keys or TOTALS_KEY
    return totals.groupBy(*keys).agg(sum_amount("sum_amt").alias("sum_amt"),
                                     F.sum("order_num").cast("bigint").alias("order_num"))
