"""Answering ``getOrderAmt`` requests that arrive as a stream.

Each micro-batch of requests is answered against a persisted totals table
(read as a static DataFrame, so a newer snapshot is picked up by the next
job) and its top-5 rows land as ``answers/epoch=N``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesflow.operators import ranking, requests
from salesflow.functions.keys import AMOUNT_TAG
from salesflow.schemas import SUM_AMOUNT
from salesflow.sources.tables import read_table_stream
from salesflow.streaming.epochs import read_epochs, write_epoch

AMOUNT_FUNC = "getOrderAmt"

ANSWERS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("create_date", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("sum_amt", SUM_AMOUNT),
])


def start_amount_answers(spark: SparkSession, root: str, base: str,
                         totals: Callable[[], DataFrame], n: int = 5,
                         available_now: bool = True):
    """Stream ``lookup_requests`` and answer amount requests against ``totals()``."""
    source = read_table_stream(spark, root, "lookup_requests")

    def answer(batch: DataFrame, epoch: int) -> None:
        keys = requests.request_keys(requests.request_tokens(
            batch.where(F.col("func") == AMOUNT_FUNC)))
        answers = requests.attach_metric(keys, totals(), AMOUNT_TAG, "sum_amt")
        write_epoch(ranking.top_keys_per_request(answers, "sum_amt", n), base, "answers", epoch)

    writer = (source.writeStream.foreachBatch(answer)
              .option("checkpointLocation", f"{base}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def answered(spark: SparkSession, base: str) -> DataFrame:
    return read_epochs(spark, base, "answers", ANSWERS).drop("epoch")
