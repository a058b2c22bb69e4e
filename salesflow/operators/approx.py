"""Sketch-based estimates with bounded error."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.schemas import AMOUNT


def approx_distinct_ids(orders: DataFrame, registers_log2: int = 14) -> DataFrame:
    """Per day a HyperLogLog estimate of distinct order ids.

    2**14 registers keep the standard error below 1%; days with few ids are
    counted exactly, because a small sketch lists its values.
    """
    sketch = F.hll_sketch_agg("order_id", F.lit(registers_log2))
    return (orders.groupBy("create_date")
            .agg(F.hll_sketch_estimate(sketch).alias("approx_ids")))


def approx_amount_quantiles(orders: DataFrame, k: int = 1000) -> DataFrame:
    """Per province median, p90 and p99 of the amount, each an amount that occurs.

    The sketch holds whole cents, so amounts beyond the precision of a double
    stay exact; ``k`` 1000 keeps the rank error below 0.5%.
    """
    sketch = F.kll_sketch_agg_bigint((F.col("order_amt") * 100).cast("bigint"), k)
    cents = [F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)) for q in (0.5, 0.9, 0.99)]
    return (orders.groupBy("province_id")
            .agg(F.count(F.lit(1)).alias("n_orders"), sketch.alias("sketch"))
            .select("province_id", "n_orders",
                    *((c.cast("decimal(20,0)") / 100).cast(AMOUNT).alias(name)
                      for c, name in zip(cents, ("p50", "p90", "p99"), strict=True))))


def hot_request_keys(keys: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Keys asked for in at least ``min_share`` of all key rows, with counts.

    Counts are combined map-side (exact, so within any error budget); the
    total is a scalar subquery evaluated once.
    """
    total = keys.select(F.count(F.lit(1))).scalar()
    counts = keys.groupBy("create_date", "qualifier").agg(F.count(F.lit(1)).alias("est_count"))
    return counts.where(F.col("est_count") >= F.lit(min_share) * total)
