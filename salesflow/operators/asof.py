"""What was known at a moment: sums and latest values of all events up to it.

Each question about a key is answered from the events of that key at or before the
question's time. Time is cut into slots. The events of one key and slot are few and travel
together; what came before the slot is added up once per slot. Questions then find both by
one equality join, so a key or a moment that very many questions ask about can be split
over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _slots(asks: DataFrame, events: DataFrame, keys: list[str], sums: list[str],
           latest: list[str]) -> DataFrame:
    """Per key and slot: its events, and the sums and latest values of all earlier slots."""
    values = [*sums, *latest]
    empty = asks.select(*keys, "slot", F.lit(None).cast(events.schema["at"].dataType).alias("at"), *(
        F.lit(None).cast(events.schema[c].dataType).alias(c) for c in values)).distinct()
    slots = events.select(*keys, "slot", "at", *values).union(empty).groupBy(*keys, "slot").agg(
        F.collect_list(F.when(F.col("at").isNotNull(), F.struct("at", *values))).alias("inside"),
        *(F.sum(c).alias(c) for c in sums), *(F.max(c).alias(c) for c in latest))
    earlier = Window.partitionBy(*keys).orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    return slots.select(
        *keys, "slot", "inside",
        *(F.sum(c).over(earlier).cast(events.schema[c].dataType).alias(f"{c}_before") for c in sums),
        *(F.max(c).over(earlier).alias(f"{c}_before") for c in latest))


def as_of(asks: DataFrame, events: DataFrame, keys: list[str], slot: str,
          sums: list[str] = (), latest: list[str] = ()) -> DataFrame:
    """``asks`` with the ``sums`` and ``latest`` values of all ``events`` of their key so far.

    Both frames have ``keys`` and ``at``, a time or number; an event counts if its ``at`` is
    not later. ``slot`` is an expression of ``at`` that never falls when ``at`` rises. Values
    are null where no event counts; questions with a null in a key know of none.
    """
    asks, events = (df.withColumn("slot", F.expr(slot)) for df in (asks, events))
    known = _slots(asks, events, keys, list(sums), list(latest))

    def upto(column: str, step: str) -> Column:
        kind = events.schema[column].dataType.simpleString()
        return F.expr(f"aggregate(filter(inside, e -> e.at <= at), {column}_before, "
                      f"(so_far, e) -> cast({step} as {kind}))").alias(column)

    return asks.join(known, [*keys, "slot"], "left").select(
        *(c for c in asks.columns if c != "slot"),
        *(upto(c, f"coalesce(so_far, 0) + e.{c}") for c in sums),
        *(upto(c, f"greatest(so_far, e.{c})") for c in latest))
