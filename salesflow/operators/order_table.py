"""The clean order table that reports read, and reports over it.

An order gets the real day that its text names and a province code without leading zeros.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.functions.orders import BAD_AMOUNT, decimal_amount, line_tokens, mended_amount
from salesflow.functions.text import strip_leading_zeros
from salesflow.operators.totals import sum_amount
from salesflow.schemas import SUM_AMOUNT, TOTALS_KEY

DAY = r"^[0-9]{4}([-/])[0-9]{2}\1[0-9]{2}( |$)"


def order_day(text: Column) -> Column:
    """The day that a text starts with, as yyyy-MM-dd or yyyy/MM/dd; null if there is none."""
    start = F.substring(text, 1, 10)
    day = F.when(start.contains("/"), F.translate(start, "/", "-")).otherwise(start)
    return F.when(text.rlike(DAY) & ~day.startswith("0000"), day.try_cast("date"))


def clean_orders(orders: DataFrame, *more: Column | str) -> DataFrame:
    """Typed orders of every day, with null for no real day, and the columns in ``more``."""
    return orders.select(
        "kafka_partition", "kafka_offset", "arrival_ts", "order_id", "order_amt",
        order_day(F.col("create_date")).alias("order_day"),
        strip_leading_zeros(F.col("province_id")).alias("province"), *more)


def period_report(orders: DataFrame) -> DataFrame:
    """Sales by week and month: every province with its rank, and a total with no province.

    ``prev_amt`` and ``prev_rank`` are those of the calendar period just before, null if the
    province sold nothing then; ``change`` is null unless ``prev_amt`` is above zero.
    """
    daily = orders.where("order_day is not null").groupBy("order_day", "province").agg(
        sum_amount().alias("sum_amt"), F.count("*").alias("order_num"))
    starts = F.explode(F.create_map(*(x for p in ("week", "month") for x in (
        F.lit(p), F.trunc("order_day", p))))).alias("period", "period_start")
    sums = [sum_amount("sum_amt").alias("sum_amt"), F.sum("order_num").alias("order_num")]
    by_province = daily.select(starts, "province", "sum_amt", "order_num").groupBy(
        "period", "period_start", "province").agg(*sums)
    place = F.row_number().over(Window.partitionBy("period", "period_start").orderBy(
        F.desc("sum_amt"), "province"))
    ranked = by_province.withColumn("rank", place.cast("int")).unionByName(
        by_province.groupBy("period", "period_start").agg(*sums).withColumns(
            {"province": F.lit(None).cast("string"), "rank": F.lit(None).cast("int")}))
    line = Window.partitionBy("period", "province").orderBy("period_start")
    before = F.when(F.col("period") == "week", F.date_sub("period_start", 7)).otherwise(
        F.add_months("period_start", -1))
    adjacent = F.lag("period_start").over(line) == before
    prev = F.when(adjacent, F.lag("sum_amt").over(line))
    return ranked.select(
        "period", "period_start", "province", "sum_amt", "order_num", "rank", prev.alias("prev_amt"),
        F.when(adjacent, F.lag("rank").over(line)).alias("prev_rank")).withColumn(
        "change", F.when(F.col("prev_amt") > 0, (F.col("sum_amt") - F.col("prev_amt")).cast("double")
                         / F.col("prev_amt").cast("double")))


def settling(orders: DataFrame, percent: float = 1) -> DataFrame:
    """When the running total of each order day had come within ``percent`` of its end, for good.

    Orders are added up by arrival time first. ``settled_h`` counts hours from the end of the day.
    """
    at = orders.where("order_day is not null").groupBy("order_day", "arrival_ts").agg(
        sum_amount().alias("amount"), F.count("*").alias("n")).withColumn(
        "hour", F.date_trunc("hour", "arrival_ts"))
    day = Window.partitionBy("order_day")
    hours = at.groupBy("order_day", "hour").agg(F.sum("amount").alias("in_hour"), F.sum("n").alias("n_hour"))
    hours = hours.select("order_day", "hour", (
        F.sum("in_hour").over(day.orderBy("hour")) - F.col("in_hour")).alias("before"),
        F.sum("in_hour").over(day).cast(SUM_AMOUNT).alias("final_amt"),
        F.sum("n_hour").over(day).alias("order_num"))
    so_far = F.col("before") + F.sum("amount").over(
        Window.partitionBy("order_day", "hour").orderBy("arrival_ts"))
    close = F.abs(so_far - F.col("final_amt")) * 100 <= F.abs("final_amt") * F.lit(percent).cast("decimal(9,4)")
    steps = at.join(hours, ["order_day", "hour"]).withColumn("close", close)
    last_off = steps.groupBy("order_day", "final_amt", "order_num").agg(
        F.max(F.when(~F.col("close"), F.col("arrival_ts"))).alias("off"))
    settled = steps.select("order_day", "arrival_ts").join(last_off, "order_day").where(
        "off is null or arrival_ts > off").groupBy("order_day", "final_amt", "order_num").agg(
        F.min("arrival_ts").alias("settled_ts"))
    midnight = F.date_add("order_day", 1).cast("timestamp_ntz")
    return settled.withColumn("settled_h", F.timestamp_diff("MICROSECOND", midnight, "settled_ts") / 3.6e9)


def recovered(rejects: DataFrame, totals: DataFrame) -> DataFrame:
    """What orders with a mended amount add to the totals of their days and provinces.

    ``rejects`` has one row per quarantined record, with ``value`` and ``reason``; ``totals``
    what counts so far. Records that stay unreadable add nothing.
    """
    tokens = line_tokens(F.col("value"))
    amount = decimal_amount(mended_amount(F.get(tokens, 1)))
    added = rejects.where(F.col("reason") == BAD_AMOUNT).select(
        F.get(tokens, 2).alias("create_date"), F.get(tokens, 3).alias("province_id"),
        amount.alias("order_amt")).where("order_amt is not null").groupBy(*TOTALS_KEY).agg(
        sum_amount().alias("add_amt"), F.count("*").alias("add_num"))
    known = totals.select(*TOTALS_KEY, F.col("sum_amt").alias("old_amt"))
    new = F.coalesce("old_amt", F.lit(0)) + F.col("add_amt")
    return added.join(known, TOTALS_KEY, "left").select(
        *TOTALS_KEY, "old_amt", "add_amt", "add_num", new.cast(SUM_AMOUNT).alias("new_amt"))
