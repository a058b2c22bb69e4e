"""Running word counts over raw messages with Spark's own streaming state.

Every delivered row counts (replays and copies included), so this is a plain
streaming aggregation: the counts live in the state store (RocksDB provider
by default) and each micro-batch emits only the words it changed (update
mode).  The changed rows land as ``counts/epoch=N``; a word's current count is
its row of the newest epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesflow.operators.audits import word_counts
from salesflow.sources.tables import read_table_stream
from salesflow.streaming.epochs import read_epochs, write_epoch

COUNTS = T.StructType([T.StructField("token", T.StringType()),
                       T.StructField("n", T.LongType())])


def start_word_counts(spark: SparkSession, root: str, base: str, available_now: bool = True,
                      max_files_per_trigger: int | None = None):
    source = read_table_stream(spark, root, "order_msgs", max_files_per_trigger)

    def land(changed: DataFrame, epoch: int) -> None:
        write_epoch(changed, base, "counts", epoch)

    writer = (word_counts(source).writeStream.outputMode("update").foreachBatch(land)
              .option("checkpointLocation", f"{base}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_counts(spark: SparkSession, base: str) -> DataFrame:
    rows = read_epochs(spark, base, "counts", COUNTS)
    return (rows.groupBy("token").agg(F.max(F.struct("epoch", "n")).alias("c"))
            .select("token", F.col("c.n").alias("n")))
