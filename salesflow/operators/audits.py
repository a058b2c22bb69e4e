"""Data-quality and lateness reports over accepted orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.functions.text import strip_leading_zeros
from salesflow.operators.totals import sum_amount
from salesflow.schemas import RECORD_KEY

DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# White space that separates words of a message: space, TAB, LF, VT, FF, CR.
WORD_PATTERN = "[^ \\t\\n\\x0B\\f\\r]+"


def order_day(create_date: Column) -> Column:
    """``create_date`` as a DATE when it is exactly a valid ``yyyy-MM-dd``."""
    return F.when(create_date.rlike(DAY_PATTERN),
                  F.try_to_date(create_date, "yyyy-MM-dd"))


def with_lag(orders_with_arrival: DataFrame) -> DataFrame:
    day = order_day(F.col("create_date"))
    return orders_with_arrival.withColumn(
        "lag_days", F.datediff(F.to_date("arrival_ts"), day).cast("int"))


def lag_distribution(orders_with_arrival: DataFrame) -> DataFrame:
    """Orders and amount per lag in days (arrival day minus order day)."""
    return (with_lag(orders_with_arrival).groupBy("lag_days")
            .agg(F.count(F.lit(1)).alias("n_orders"), sum_amount().alias("sum_amt")))


def late_share(orders_with_arrival: DataFrame) -> DataFrame:
    """Per valid order day: amount and count arriving on time versus later."""
    lagged = with_lag(orders_with_arrival).where(F.col("lag_days").isNotNull())
    late = F.col("lag_days") > 0
    zero = F.lit(0).cast("decimal(18,2)")
    agg = lagged.groupBy("create_date").agg(
        sum_amount(F.when(~late, F.col("order_amt")).otherwise(zero)).alias("on_time_amt"),
        F.sum((~late).cast("long")).alias("on_time_num"),
        sum_amount(F.when(late, F.col("order_amt")).otherwise(zero)).alias("late_amt"),
        F.sum(late.cast("long")).alias("late_num"))
    return agg


def duplicate_order_ids(orders: DataFrame) -> DataFrame:
    """Order ids carried by two or more records.

    Two-level aggregation (id and day, then id) keeps the distinct-day count
    combinable map-side even for a very common id.
    """
    per_day = orders.groupBy("order_id", "create_date").agg(
        F.count(F.lit(1)).alias("n"), sum_amount().alias("s"))
    per_id = per_day.groupBy("order_id").agg(
        F.sum("n").alias("n_records"), F.count(F.lit(1)).alias("n_dates"),
        sum_amount("s").alias("sum_amt"))
    return per_id.where(F.col("n_records") >= 2).select(
        "order_id", F.col("n_records").cast("bigint"), "n_dates", "sum_amt")


def province_code_variants(orders: DataFrame) -> DataFrame:
    """Province codes that collapse to the same code without leading zeros."""
    per_code = (orders.groupBy("province_id").agg(F.count(F.lit(1)).alias("n_orders"))
                .withColumn("canonical", strip_leading_zeros(F.col("province_id"))))
    shared = (per_code.groupBy("canonical").agg(F.count(F.lit(1)).alias("n_codes"))
              .where(F.col("n_codes") > 1))
    return (per_code.join(shared, "canonical", "left_semi")
            .select("province_id", "canonical", "n_orders"))


def latest_per_province(orders_with_arrival: DataFrame) -> DataFrame:
    """Per province the order of its latest record by (time, partition, offset)."""
    latest = F.max(F.struct("arrival_ts", *RECORD_KEY, "order_id", "order_amt", "create_date"))
    return (orders_with_arrival.groupBy("province_id").agg(latest.alias("l"))
            .select("province_id", F.col("l.order_id").alias("order_id"),
                    F.col("l.order_amt").alias("order_amt"),
                    F.col("l.create_date").alias("create_date"),
                    F.col("l.arrival_ts").alias("arrival_ts")))


def message_words(msgs: DataFrame) -> DataFrame:
    """One row per white-space separated word of every message value."""
    words = F.regexp_extract_all(F.col("value"), F.lit(WORD_PATTERN), 0)
    return msgs.select(F.explode(words).alias("token"))


def word_counts(msgs: DataFrame) -> DataFrame:
    return message_words(msgs).groupBy("token").agg(F.count(F.lit(1)).alias("n"))


def arrival_hour_totals(orders_with_arrival: DataFrame) -> DataFrame:
    """Amount and orders per hour of arrival and province (intraday view)."""
    # Subtracting works on the zone-less time itself; truncating would pass through the
    # session's time zone and shift hours that a clock change skips there.
    hour = F.expr("arrival_ts - make_dt_interval(0, 0, minute(arrival_ts), "
                  "extract(second from arrival_ts))")
    return (orders_with_arrival.groupBy(hour.alias("arrival_hour"), "province_id")
            .agg(sum_amount().alias("sum_amt"), F.count(F.lit(1)).alias("order_num")))
