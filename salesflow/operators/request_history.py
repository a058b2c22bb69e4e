"""What lookup requests were answered when they were sent, and how fresh that was.

Totals grow batch by batch. A batch counts from the moment its last record landed, so a
request saw exactly the contributions that were applied at or before its ``sent_ts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesflow.functions.keys import AMOUNT_TAG, tagged_province
from salesflow.operators.asof import as_of
from salesflow.operators.deliveries import parsed_deliveries
from salesflow.operators.ranking import top_n
from salesflow.operators.replay import skip_replay_deltas
from salesflow.operators.requests import attach_metric, request_keys, request_tokens
from salesflow.operators.totals import batch_deltas, merge_totals
from salesflow.schemas import TOTALS_KEY

HOURS = "date_trunc('hour', at)"


def applied_contributions(msgs: DataFrame) -> DataFrame:
    """What each batch adds to each day and province (skip rule), and when: ``at``.

    A contribution is applied when the last row of its batch attempt has landed,
    rejected lines included.
    """
    landed = msgs.groupBy("batch_id", "attempt").agg(F.max("arrival_ts").alias("at"))
    return skip_replay_deltas(batch_deltas(parsed_deliveries(msgs))).join(
        landed, ["batch_id", "attempt"])


def _asked(requests: DataFrame, province) -> DataFrame:
    """Every key of the ``requests`` with the time it was asked for."""
    keys = request_keys(request_tokens(requests))
    return keys.join(requests.select("request_id", "func", "client", F.col("sent_ts").alias("at")),
                     "request_id").withColumn("province_id", province)


def answers_as_sent(requests: DataFrame, applied: DataFrame, n: int = 5) -> DataFrame:
    """Per request the ``n`` keys with most sales at that time, beside their final sales."""
    asked = _asked(requests, tagged_province(F.col("qualifier"), AMOUNT_TAG))
    sent = as_of(asked, applied, TOTALS_KEY, HOURS, sums=["sum_amt"]).withColumnRenamed(
        "sum_amt", "sent_amt").select("request_id", "pos", "create_date", "qualifier", "sent_amt")
    order = [F.col("sent_amt").desc_nulls_last(), "create_date", "qualifier", "pos"]
    return attach_metric(top_n(sent, ["request_id"], order, n), merge_totals(applied), AMOUNT_TAG,
                         "sum_amt").select("request_id", "rank", "pos", "create_date", "qualifier",
                                           "sent_amt", F.col("sum_amt").alias("final_amt"))


def middle_values(rows: DataFrame, key: str, value: str, width: int) -> DataFrame:
    """The middle of the whole numbers ``value`` of each ``key`` (of two, the lower one).

    Numbers are counted in steps of ``width`` first, and only the step that holds the middle
    is put in order, so no task sorts all rows of a key.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(
        key, value, F.floor(F.col(value) / width).alias("step")).count()
    steps = counts.groupBy(key, "step").agg(F.sum("count").alias("in_step"))
    whole = Window.partitionBy(key)
    before = F.sum("in_step").over(whole.orderBy("step")) - F.col("in_step")
    middle = steps.select(
        key, "step", "in_step", before.alias("before"),
        F.ceil(F.sum("in_step").over(whole) / 2).alias("target")
    ).where("target > before and target <= before + in_step")
    upto = F.sum("count").over(Window.partitionBy(key, "step").orderBy(value))
    return (counts.join(middle, [key, "step"]).withColumn("upto", F.col("before") + upto)
            .where("upto >= target and upto - count < target").select(key, value))


def request_latency(requests: DataFrame, applied: DataFrame, tags: dict[str, str]) -> DataFrame:
    """Per client, how old the newest batch was that its requests reflected.

    ``tags`` names the counted functions with the column tag each of them reads.
    """
    counted = requests.where(F.col("func").isin(*tags))
    province = F.coalesce(*(F.when(F.col("func") == f, tagged_province(F.col("qualifier"), tag))
                            for f, tag in tags.items()))
    events = applied.withColumn("newest", F.col("at"))
    seen = as_of(_asked(counted, province), events, TOTALS_KEY, HOURS, latest=["newest"])
    newest = seen.groupBy("request_id").agg(F.max("newest").alias("newest"))
    lags = counted.join(newest, "request_id", "left").select(
        "client", F.timestamp_diff("MICROSECOND", "newest", "sent_ts").alias("lag"))
    totals = lags.groupBy("client").agg(
        F.count("*").alias("n_requests"), F.count_if(F.col("lag").isNull()).alias("n_without"),
        F.avg("lag").alias("mean"), F.max("lag").alias("most"))
    middles = middle_values(lags, "client", "lag", 60_000_000)
    return totals.join(middles, "client", "left").select(
        "client", "n_requests", "n_without", (F.col("mean") / 1e6).alias("avg_lag_s"),
        (F.col("lag") / 1e6).alias("median_lag_s"), (F.col("most") / 1e6).alias("max_lag_s"))
