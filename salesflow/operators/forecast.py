"""Daily sales forecasts per province from the same weekday of earlier weeks.

The forecast is the median of up to ``WEEKS`` weeks, which a single busy day or a very large
order moves little. The last seven days are forecast too, from what had arrived before
them, so that forecasts can be compared with what was sold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.operators.totals import sum_amount
from salesflow.schemas import SUM_AMOUNT

WEEKS = 8


def sales_forecast(orders: DataFrame) -> DataFrame:
    """One row per province and day, for the last seven days with orders and the next seven.

    ``orders`` is the clean order table. ``is_test`` marks past days, which carry the
    ``actual`` amount. A day without orders counts as zero, but days before the first
    arrival count as unknown. Provinces whose orders all arrived in the last seven days have
    no forecast yet.
    """
    dated = orders.where("order_day is not null")
    first, last = dated.agg(F.to_date(F.min("arrival_ts")), F.to_date(F.max("arrival_ts"))).first()
    start, end = F.lit(first).cast("date"), F.lit(last).cast("date")
    test = F.date_sub(end, 6)
    known = F.col("arrival_ts") < test.cast("timestamp_ntz")
    daily = dated.groupBy("province", "order_day").agg(
        sum_amount().alias("amount"), F.sum(F.when(known, F.col("order_amt"))).cast(SUM_AMOUNT).alias("known"))

    ahead = F.explode(F.sequence(F.lit(1), F.lit(WEEKS))).alias("week")
    past = daily.where(F.col("order_day") >= start).select("province", "amount", "known", "order_day", ahead).select(
        "province", F.expr("date_add(order_day, 7 * week)").alias("order_day"), "amount", "known").where(
        F.col("order_day").between(test, F.date_add(end, 7)))
    seen = past.groupBy("province", "order_day").agg(F.sort_array(F.collect_list(
        F.when(F.col("order_day") <= end, F.col("known")).otherwise(F.col("amount")))).alias("amounts"))
    days = daily.where("known is not null").select("province").distinct().select(
        "province", F.explode(F.sequence(test, F.date_add(end, 7))).alias("order_day"))
    weeks = F.least(F.lit(WEEKS), F.floor(F.date_diff("order_day", start) / 7)).cast("int")
    rows = days.join(seen, ["province", "order_day"], "left").join(
        daily.select("province", "order_day", "amount"), ["province", "order_day"], "left").withColumn(
        "amounts", F.coalesce("amounts", F.array().cast("array<decimal(28,2)>"))).withColumn("weeks", weeks)
    padded = F.array_sort(F.concat("amounts", F.array_repeat(
        F.lit(0).cast(SUM_AMOUNT), F.greatest(F.lit(1), F.col("weeks")) - F.size("amounts"))))
    middle = F.expr("(amounts[(size(amounts) - 1) div 2] + amounts[size(amounts) div 2]) / 2")
    is_test = F.col("order_day") <= end
    return rows.withColumn("amounts", padded).select(
        "province", "order_day", is_test.alias("is_test"),
        F.when(is_test, F.coalesce("amount", F.lit(0).cast(SUM_AMOUNT))).alias("actual"),
        middle.cast("double").alias("forecast"))
