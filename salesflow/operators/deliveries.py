"""From landed topic rows to parsed orders.

Landed rows are deliveries: a record ``(kafka_partition, kafka_offset)`` is
delivered once per attempt of its batch, and a delivery may land twice as an
exact copy.  Jobs either work per delivery (replay handling) or per record
(totals, where every delivery of a record carries the same line).

Aggregates that carry a text sort their input.  Copies are few, so rows are dealt
out by key first and sorted once, in small parts, not file by file before that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.functions.orders import line_tokens, order_amount, parse_fields
from salesflow.schemas import DELIVERY_KEY, RECORD_KEY

ORDER_FIELDS = ["order_id", "order_amt", "create_date", "province_id"]


def distinct_deliveries(msgs: DataFrame) -> DataFrame:
    """One row per delivery ``(batch_id, attempt, partition, offset)``.

    Copies of a delivery are equal rows, so any one of them stands for it.  Rows
    of one batch with near offsets stay together, so its totals combine well later.
    """
    blocks = msgs.withColumn("_block", F.expr("kafka_offset div 1000"))
    return (blocks.repartition("batch_id", "_block")
            .dropDuplicates([*DELIVERY_KEY, "_block"]).drop("_block"))


def distinct_records(msgs: DataFrame) -> DataFrame:
    """One row per record ``(partition, offset)`` with its earliest delivery.

    ``batch_id``, ``attempt`` and ``arrival_ts`` come from the delivery that
    landed first (ties by batch and attempt).  Some deliveries may carry a null
    where others carry the text: ``msg_key`` and ``value`` are, each on its own,
    the first that is not null in that order.
    """
    order = "struct(arrival_ts, batch_id, attempt)"
    return (msgs.repartition(*RECORD_KEY).groupBy(*RECORD_KEY)
            .agg(F.expr(f"min({order})").alias("first"),
                 *[F.expr(f"min_by({c}, {order}) FILTER (WHERE {c} IS NOT NULL)").alias(c)
                   for c in ("msg_key", "value")])
            .select(*RECORD_KEY, "first.batch_id", "first.attempt", "first.arrival_ts",
                    "msg_key", "value"))


def parse_lines(df: DataFrame, amount: str = "decimal") -> DataFrame:
    """Add the parsed order fields and ``reason`` (null when accepted).

    The token array is produced by a one-row generator (``inline`` of a
    one-element array).  Filters on the parsed fields cannot be pushed below
    a generator's output, so the optimizer does not substitute the split back
    into every predicate that tests a field: each line is split once, in the
    stage that reads it.  The amount, which the reason tests too, is held likewise.
    """
    def once(rows: DataFrame, name: str, column: Column) -> DataFrame:
        return rows.select("*", F.inline(F.array(F.struct(column.alias(name)))))

    split = once(df, "_tokens", line_tokens(F.col("value")))
    split = once(split, "_amt", order_amount(F.col("_tokens"), amount))
    fields = parse_fields(F.col("value"), amount, F.col("_tokens"), F.col("_amt"))
    return split.select(*df.columns, *[c.alias(n) for n, c in fields.items()])


def accepted(parsed: DataFrame, keys: list[str]) -> DataFrame:
    """Accepted orders: ``keys`` followed by the four order fields."""
    return parsed.where(F.col("reason").isNull()).select(*keys, *ORDER_FIELDS)


def rejected(parsed: DataFrame, keys: list[str]) -> DataFrame:
    """Rejected lines with the raw value and the reason."""
    return parsed.where(F.col("reason").isNotNull()).select(*keys, "value", "reason")


def parsed_deliveries(msgs: DataFrame, amount: str = "decimal") -> DataFrame:
    """Every distinct delivery with parsed fields and reason."""
    return parse_lines(distinct_deliveries(msgs), amount)


def record_orders(msgs: DataFrame, with_arrival: bool = False) -> DataFrame:
    """Accepted orders, one per record (all deliveries count once).

    Records are collapsed first (one aggregate on the record key), then each
    record's line is parsed once after the shuffle.
    Every delivery of a record carries the same line; a delivery that landed
    with a null value does not shadow the record's line.  With
    ``with_arrival`` each order also carries the ``arrival_ts`` of the
    record's earliest delivery, taken in the same aggregate.
    """
    aggs = [F.any_value("value", True).alias("value")]
    if with_arrival:
        aggs.append(F.min("arrival_ts").alias("arrival_ts"))
    records = msgs.repartition(*RECORD_KEY).groupBy(*RECORD_KEY).agg(*aggs)
    keys = RECORD_KEY + (["arrival_ts"] if with_arrival else [])
    return accepted(parse_lines(records), keys)
