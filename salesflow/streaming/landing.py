"""Landing raw topic records once each, and the latest order per province.

A record ``(kafka_partition, kafka_offset)`` may be delivered many times
(replays, landed copies), and not always in order of arrival.  Each epoch
appends to ``landed/epoch=N`` the records that are new, that were delivered
earlier than known so far, or that bring a text where only nulls were known; it
reads the landed table only for the epoch's offset range, so Parquet statistics
prune old files.  Readers resolve each record to its earliest delivery.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesflow.operators.audits import latest_per_province
from salesflow.operators.deliveries import accepted, distinct_records, parse_lines
from salesflow.schemas import RECORD_KEY
from salesflow.sources.tables import read_table_stream
from salesflow.streaming.epochs import read_epochs, write_epoch

LANDED = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("arrival_ts", T.TimestampNTZType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
])

@dataclass
class RecordLanding:
    """``foreachBatch`` handler landing records once, under ``base``."""

    base: str

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        low, high = batch.agg(F.min("kafka_offset"), F.max("kafka_offset")).first()
        if low is None:
            return
        known = distinct_records(
            read_epochs(spark, self.base, "landed", LANDED, before=epoch)
            .where(F.col("kafka_offset").between(low, high))).select(
            *RECORD_KEY, F.struct("arrival_ts", "batch_id", "attempt").alias("known_first"),
            F.col("msg_key").isNull().alias("no_key"), F.col("value").isNull().alias("no_value"))
        adds = (F.col("known_first").isNull()
                | (F.struct("arrival_ts", "batch_id", "attempt") < F.col("known_first"))
                | (F.col("no_key") & F.col("msg_key").isNotNull())
                | (F.col("no_value") & F.col("value").isNotNull()))
        fresh = distinct_records(batch).join(known, RECORD_KEY, "left").where(adds)
        write_epoch(fresh.select(*LANDED.fieldNames()), self.base, "landed", epoch)


def start_landing(spark: SparkSession, root: str, base: str, available_now: bool = True,
                  max_files_per_trigger: int | None = None):
    source = read_table_stream(spark, root, "order_msgs", max_files_per_trigger)
    writer = (source.writeStream.foreachBatch(RecordLanding(base))
              .option("checkpointLocation", f"{base}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def landed_records(spark: SparkSession, base: str) -> DataFrame:
    """Every record once, with batch and time of its earliest delivery."""
    return distinct_records(read_epochs(spark, base, "landed", LANDED)).drop("attempt")


def latest_by_province(spark: SparkSession, base: str) -> DataFrame:
    """Per province the accepted order whose record arrived last."""
    orders = accepted(parse_lines(landed_records(spark, base)), [*RECORD_KEY, "arrival_ts"])
    return latest_per_province(orders)
