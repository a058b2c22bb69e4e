"""History of what batches added to the totals, one load after the other.

Every load appends one complete folder or nothing. What a batch delivered again adds depends
on the rule: nothing for keys it had before (``skip``), its new rows in place of all earlier
ones (``restate``), or everything once more (``additive``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesflow.operators.replay import restated_deltas, skip_replay_deltas
from salesflow.operators.totals import merge_totals
from salesflow.schemas import TOTALS, TOTALS_KEY
from salesflow.streaming.epochs import next_epoch, read_epochs, write_epoch

DELTAS = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("attempt", T.IntegerType()),
                       *TOTALS.fields])
NAME = "history"


def read_history(spark: SparkSession, path: str, rule: str) -> DataFrame:
    """The rows that count: under ``restate`` only those of each batch's newest load."""
    rows = read_epochs(spark, path, NAME, DELTAS)
    if rule == "restate":
        newest = rows.groupBy("batch_id").agg(F.max("epoch").alias("epoch"))
        rows = rows.join(newest, ["batch_id", "epoch"], "left_semi")
    return rows.select(*DELTAS.fieldNames())


def load(deltas: DataFrame, path: str, rule: str) -> None:
    """Add the ``deltas`` of some batch attempts to the history at ``path``.

    A load may hold several attempts of a batch; they count in order of ``attempt``. Under
    ``restate`` an attempt older than the one loaded before changes nothing.
    """
    spark = deltas.sparkSession
    if rule == "skip":
        known = read_history(spark, path, rule).select("batch_id", *TOTALS_KEY)
        deltas = skip_replay_deltas(deltas).join(known, ["batch_id", *TOTALS_KEY], "left_anti")
    elif rule == "restate":
        last = read_history(spark, path, rule).groupBy("batch_id").agg(F.max("attempt").alias("last"))
        deltas = restated_deltas(deltas).join(last, "batch_id", "left").where(
            "last is null or attempt >= last")
    elif rule != "additive":
        raise ValueError("rule must be skip, restate or additive")
    write_epoch(deltas.select(*DELTAS.fieldNames()), path, NAME, next_epoch(spark, path, NAME))


def totals(spark: SparkSession, path: str, rule: str) -> DataFrame:
    """Sales and orders per day and province over the whole history."""
    return merge_totals(read_history(spark, path, rule)).where("order_num > 0")
