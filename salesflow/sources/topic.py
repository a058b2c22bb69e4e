"""Reading the order topic directly and publishing order messages.

``read_topic_stream`` maps a Kafka subscription onto the landed-table layout
(``kafka_partition, kafka_offset, arrival_ts, msg_key, value``).  A live topic
has no delivery attempts of its own: Spark's checkpoint pins each
micro-batch's offsets and a re-run replays exactly them, so ``batch_id`` and
``attempt`` are left null and the ingest fills them with the micro-batch id
and ``1``.  The Kafka source ships as the separate ``spark-sql-kafka``
package; without it on the classpath these functions raise when started.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_topic_stream(spark: SparkSession, servers: str, topic: str,
                      starting_offsets: str = "latest",
                      options: dict[str, str] | None = None) -> DataFrame:
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return as_landed(reader.load())


def as_landed(kafka_rows: DataFrame) -> DataFrame:
    """Kafka source rows in the landed-table layout."""
    return kafka_rows.select(
        F.lit(None).cast("bigint").alias("batch_id"),
        F.lit(None).cast("int").alias("attempt"),
        F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").cast("bigint").alias("kafka_offset"),
        F.col("timestamp").cast("timestamp_ntz").alias("arrival_ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"))


def write_messages(messages: DataFrame, path: str) -> None:
    """Add ``msg_key, value`` messages to a Parquet folder."""
    messages.select("msg_key", "value").write.mode("append").parquet(path)


def publish_messages(messages: DataFrame, servers: str, topic: str) -> None:
    """Send ``msg_key, value`` messages to a Kafka topic, keyed by ``msg_key``.

    Keying by order id spreads the messages over the topic's partitions.
    """
    (messages.select(F.col("msg_key").alias("key"), "value")
     .write.format("kafka")
     .option("kafka.bootstrap.servers", servers)
     .option("topic", topic)
     .save())
