"""Loading the topic into the clean order table, each record once.

Every epoch lands its new records and adds them to ``loaded``: orders below ``accepted=true``,
laid out by day, and the quarantine below ``accepted=false``. A record can change later: a delivery that arrived earlier turns
up, or the text where only nulls were known. Its row is then written again and its key listed
in ``renewed``; readers drop the older row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesflow.operators.deliveries import distinct_records, parse_lines
from salesflow.operators.order_table import clean_orders
from salesflow.schemas import AMOUNT, ORDER_MSGS, RECORD_KEY
from salesflow.sources.tables import read_table_stream
from salesflow.streaming.epochs import read_epochs, write_epoch
from salesflow.streaming.landing import LANDED, RecordLanding

_KEY = [ORDER_MSGS[c] for c in RECORD_KEY]
_ORDERS = T.StructType([*_KEY, ORDER_MSGS["arrival_ts"], T.StructField("order_id", T.StringType()),
                       T.StructField("order_amt", AMOUNT), T.StructField("province", T.StringType()),
                       T.StructField("order_day", T.DateType())])
_REJECTS = T.StructType([*_KEY, ORDER_MSGS["value"], T.StructField("reason", T.StringType())])
LOADED = T.StructType([*_ORDERS.fields, *_REJECTS.fields[len(_KEY):],
                       T.StructField("accepted", T.BooleanType())])


@dataclass
class OrderLoad:
    """``foreachBatch`` handler that keeps the order table under ``base``."""

    base: str

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        RecordLanding(self.base)(batch, epoch)
        landed = read_epochs(spark, self.base, "landed", LANDED, only=[epoch])
        low, high = landed.agg(F.min("kafka_offset"), F.max("kafka_offset")).first()
        if low is None:
            return
        near = F.col("kafka_offset").between(low, high)
        earlier = read_epochs(spark, self.base, "landed", LANDED, before=epoch).where(near)
        write_epoch(landed.select(*RECORD_KEY).join(earlier, RECORD_KEY, "left_semi"),
                    self.base, "renewed", epoch)
        renewed = read_epochs(spark, self.base, "renewed", T.StructType(_KEY), only=[epoch]).select(*RECORD_KEY)
        records = landed.select(*LANDED.fieldNames())
        if not renewed.isEmpty():
            # Only these have other deliveries in earlier epochs.
            known = read_epochs(spark, self.base, "landed", LANDED, before=epoch + 1).where(near)
            records = records.join(renewed, RECORD_KEY, "left_anti").select(*records.columns).unionByName(
                distinct_records(known.join(renewed, RECORD_KEY, "left_semi")))
        parsed = parse_lines(records).withColumn("accepted", F.col("reason").isNull())
        rejected = ~F.col("accepted")
        rows = clean_orders(parsed, F.when(rejected, F.col("value")).alias("value"), "reason", "accepted")
        write_epoch(rows.hint("rebalance", "accepted", "order_day"), self.base, "loaded", epoch,
                    "accepted", "order_day")


def start_order_load(spark: SparkSession, root: str, base: str, max_files_per_trigger: int | None = None):
    """Take in what has arrived since the last load."""
    source = read_table_stream(spark, root, "order_msgs", max_files_per_trigger)
    return (source.writeStream.foreachBatch(OrderLoad(base)).trigger(availableNow=True)
            .option("checkpointLocation", f"{base}/_checkpoint").start())


def _newest(spark: SparkSession, base: str, accepted: bool) -> DataFrame:
    renewed = read_epochs(spark, base, "renewed", T.StructType(_KEY)).groupBy(*RECORD_KEY).agg(
        F.max("epoch").alias("last"))
    rows = read_epochs(spark, base, "loaded", LOADED).where(F.col("accepted") == accepted)
    return rows.join(renewed, RECORD_KEY, "left").where("last is null or epoch >= last")


def loaded_orders(spark: SparkSession, base: str) -> DataFrame:
    """The order table: one typed row per accepted record."""
    return _newest(spark, base, True).select(*_ORDERS.fieldNames())


def quarantined_records(spark: SparkSession, base: str) -> DataFrame:
    """Records that are no orders, with their text and the reason."""
    return _newest(spark, base, False).select(*_REJECTS.fieldNames())
