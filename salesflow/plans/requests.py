"""Jobs answering lookup requests against the day/province totals.

The two lookup services read the totals that the ingest stream keeps; the stream first takes
in what has arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.functions.keys import AMOUNT_TAG, COUNT_TAG
from salesflow.operators import (
    approx, ranking, ranking_history, replay, request_history, requests, state_store)
from salesflow.plans.orders import batch_deltas, order_msgs, record_totals, replay_totals
from salesflow.plans.streams import order_totals_stream
from salesflow.sources.tables import read_table

# Function names of the two lookup services, matched exactly.
AMOUNT_FUNC = "getOrderAmt"
COUNT_FUNC = "getOrderNum"


def lookup_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "lookup_requests")


def tokens_explode(spark: SparkSession, root: str) -> DataFrame:
    return requests.request_tokens(lookup_requests(spark, root))


def request_keys(spark: SparkSession, root: str) -> DataFrame:
    return requests.request_keys(tokens_explode(spark, root))


def request_key_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Key tokens that do not split into a day and a column."""
    return requests.rejected_tokens(tokens_explode(spark, root))


def amount_lookup(spark: SparkSession, root: str) -> DataFrame:
    return requests.attach_metric(request_keys(spark, root), record_totals(spark, root),
                                  AMOUNT_TAG, "sum_amt")


def count_lookup(spark: SparkSession, root: str) -> DataFrame:
    return requests.attach_metric(request_keys(spark, root), record_totals(spark, root),
                                  COUNT_TAG, "order_num")


def keys_of(spark: SparkSession, root: str, func: str) -> DataFrame:
    reqs = lookup_requests(spark, root).where(F.col("func") == func)
    return requests.request_keys(requests.request_tokens(reqs))


def answer_amount_requests(keys: DataFrame, totals: DataFrame, n: int = 5) -> DataFrame:
    answers = requests.attach_metric(keys, totals, AMOUNT_TAG, "sum_amt")
    return ranking.top_keys_per_request(answers, "sum_amt", n)


def order_amount_top5(spark: SparkSession, root: str) -> DataFrame:
    """``getOrderAmt``: per request the five requested keys with most sales."""
    return answer_amount_requests(keys_of(spark, root, AMOUNT_FUNC), order_totals_stream(spark, root))


def order_count_lookup(spark: SparkSession, root: str) -> DataFrame:
    """``getOrderNum``: every requested key with its order count."""
    return requests.attach_metric(keys_of(spark, root, COUNT_FUNC),
                                  order_totals_stream(spark, root), COUNT_TAG, "order_num")


def top_order_counts(spark: SparkSession, root: str) -> DataFrame:
    answers = order_count_lookup(spark, root)
    return ranking.top_keys_per_request(answers, "order_num", 5)


def answers_as_sent(spark: SparkSession, root: str) -> DataFrame:
    """The top five each amount request was given when it was sent, beside the final amounts."""
    asked = lookup_requests(spark, root).where(F.col("func") == AMOUNT_FUNC)
    return request_history.answers_as_sent(
        asked, request_history.applied_contributions(order_msgs(spark, root)))


def state_store_answers(spark: SparkSession, root: str) -> DataFrame:
    """All lookup requests answered from the stored state table, without reading an order."""
    asked = lookup_requests(spark, root).where(F.col("func").isin(AMOUNT_FUNC, COUNT_FUNC))
    return state_store.stored_answers(asked, read_table(spark, root, "wide_cells"), AMOUNT_FUNC)


def request_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per client, the age of the newest batch that its answers reflected."""
    return request_history.request_latency(
        lookup_requests(spark, root), request_history.applied_contributions(order_msgs(spark, root)),
        {AMOUNT_FUNC: AMOUNT_TAG, COUNT_FUNC: COUNT_TAG})


def request_key_misses(spark: SparkSession, root: str) -> DataFrame:
    return requests.key_misses(lookup_requests(spark, root), record_totals(spark, root))


def approx_hot_request_keys(spark: SparkSession, root: str) -> DataFrame:
    return approx.hot_request_keys(request_keys(spark, root))


def top_sales_by_day(spark: SparkSession, root: str) -> DataFrame:
    return ranking.top_provinces_per_day(record_totals(spark, root), "sum_amt")


def top5_history(spark: SparkSession, root: str) -> DataFrame:
    """Each change of a day's five best-selling provinces, and the batch that caused it."""
    return ranking_history.top_history(replay.skip_replay_deltas(batch_deltas(spark, root)))


def top_counts_by_day(spark: SparkSession, root: str) -> DataFrame:
    return ranking.top_provinces_per_day(record_totals(spark, root), "order_num")


def busiest_day_top5(spark: SparkSession, root: str, day: str = "2026-03-16",
                     provinces: int = 9, n: int = 5) -> DataFrame:
    """Which ``n`` of provinces 1..``provinces`` sold most on ``day``.

    The question is one request of ``provinces`` keys; it is answered like any
    ``getOrderAmt`` request, against the ingest totals.
    """
    keys = (spark.range(1, provinces + 1)
            .select(F.lit(0).cast("bigint").alias("request_id"),
                    F.col("id").cast("int").alias("pos"),
                    F.lit(day).alias("create_date"),
                    F.concat(F.lit(f"{AMOUNT_TAG}_"), F.col("id").cast("string"))
                    .alias("qualifier")))
    totals = replay_totals(spark, root).where(F.col("create_date") == day)
    ranked = answer_amount_requests(keys, totals, n)
    return ranked.select("rank", "qualifier", "sum_amt")
