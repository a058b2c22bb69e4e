"""Main ingest: order messages as a stream into replay-safe running totals.

Per micro-batch (epoch ``N``) the job

1. drops landed copies: deliveries of the epoch that an earlier epoch already
   saw are removed with an anti-join against the ``seen`` history (read only
   for the epoch's batch-id range, which Parquet statistics prune to the
   newest files because batch ids grow with arrival);
2. parses the lines and quarantines rejects with a reason (the ``seen``
   history keeps the raw line and reason of every rejected delivery, and the
   fields of accepted ones, from which the next step reads them);
3. aggregates the accepted orders to per (batch, attempt, day, province)
   deltas and keeps them all; what a batch contributes under the replay rule is
   worked out anew from every delta it has so far, and the change goes to
   ``applied``, so the order in which attempts arrive does not matter;
4. folds these changes into the totals snapshot of the previous epoch
   (``totals``, one row per day and province: small next to the input) and
   writes, to a ``sink`` folder per topic batch, the absolute totals after that
   batch of the keys it changed. A batch that comes late also updates the
   folders of later batches. The running grand total is the sum of the snapshot.

Every other output is an ``epoch=N`` folder written with overwrite, and epoch
``N`` reads only its own and earlier epochs, so re-running an epoch is harmless.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesflow.operators.deliveries import distinct_deliveries, parse_lines
from salesflow.operators.replay import restated_deltas, skip_replay_deltas
from salesflow.operators.totals import batch_deltas, merge_totals, sum_amount
from salesflow.schemas import AMOUNT, DELIVERY_KEY, SUM_AMOUNT, TOTALS, TOTALS_KEY
from salesflow.sources.tables import read_table_stream
from salesflow.streaming.epochs import joint_listing, latest_epoch, merge_epochs, read_epochs, write_epoch

# What a batch contributes, given the deltas of all its attempts.
MODES = {"skip": skip_replay_deltas, "restate": restated_deltas, "additive": lambda d: d}
BATCH_KEY = ["batch_id", *TOTALS_KEY]

SEEN = T.StructType([T.StructField("batch_id", T.LongType()),
                     T.StructField("attempt", T.IntegerType()),
                     T.StructField("kafka_partition", T.IntegerType()),
                     T.StructField("kafka_offset", T.LongType()),
                     T.StructField("value", T.StringType()),
                     T.StructField("reason", T.StringType())])
# What the history holds of an epoch until it is merged.
PARSED = T.StructType([*SEEN.fields, T.StructField("order_amt", AMOUNT),
                       T.StructField("create_date", T.StringType()),
                       T.StructField("province_id", T.StringType())])
DELTAS = T.StructType([T.StructField("batch_id", T.LongType()),
                       T.StructField("attempt", T.IntegerType())] + list(TOTALS.fields))
SINK = T.StructType([T.StructField("batch_id", T.LongType())] + list(TOTALS.fields))
BATCHES = T.StructType([T.StructField("batch_id", T.LongType())])
# A snapshot of the sink stands for all batches below ``below``.
SNAPSHOT = T.StructType(list(SINK.fields) + [T.StructField("below", T.LongType())])


@dataclass
class TotalsIngest:
    """``foreachBatch`` handler keeping replay-safe totals under ``base``.

    Only the skip rule keeps a sink.
    """

    base: str
    mode: str = "skip"

    def __post_init__(self):
        if self.mode not in MODES:
            raise ValueError(f"mode must be one of {list(MODES)}")

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        # A live topic carries no batch ids: the micro-batch is the batch.
        batch = (batch.withColumn("batch_id", F.coalesce("batch_id", F.lit(epoch).cast("bigint")))
                 .withColumn("attempt", F.coalesce("attempt", F.lit(1))))
        seen = read_epochs(spark, self.base, "seen", SEEN, before=epoch)
        in_range = F.lit(True)
        if not seen.isEmpty():  # a backlog without history is not read just for its range
            low, high = batch.agg(F.min("batch_id"), F.max("batch_id")).first()
            if low is None:
                return
            in_range = F.col("batch_id").between(low, high)
        self._ingest(spark, distinct_deliveries(batch), seen.where(in_range), in_range, epoch)

    def _ingest(self, spark: SparkSession, deliveries: DataFrame, seen: DataFrame, in_range: Column,
                epoch: int) -> None:
        fresh = deliveries.join(seen.select(*DELIVERY_KEY), DELIVERY_KEY, "left_anti")
        # Delivery history and quarantine in one table: every new delivery's key, its
        # order, or the raw line and reason when it was rejected.
        rejected = F.col("reason").isNotNull()
        write_epoch(parse_lines(fresh).withColumn("value", F.when(rejected, F.col("value")))
                    .select(*PARSED.fieldNames()), self.base, "seen", epoch)
        parsed = read_epochs(spark, self.base, "seen", PARSED, only=[epoch])
        write_epoch(batch_deltas(parsed), self.base, "deltas", epoch)
        new = read_epochs(spark, self.base, "deltas", DELTAS, only=[epoch])
        prior = (read_epochs(spark, self.base, "deltas", DELTAS, before=epoch).where(in_range)
                 .join(new.select("batch_id").distinct(), "batch_id", "left_semi")
                 .select(*new.columns))
        write_epoch(self._changes(prior, new), self.base, "applied", epoch)
        self._fold(spark, epoch)

    def _contributions(self, deltas: DataFrame) -> DataFrame:
        """What each batch adds to each key, given all its deltas so far."""
        attempts = merge_totals(deltas, ["batch_id", "attempt", *TOTALS_KEY])
        return merge_totals(MODES[self.mode](attempts), BATCH_KEY)

    def _changes(self, prior: DataFrame, new: DataFrame) -> DataFrame:
        """How the ``new`` deltas change the contributions of their batches."""
        before = self._contributions(prior).select(
            *BATCH_KEY, (-F.col("sum_amt")).cast(SUM_AMOUNT).alias("sum_amt"),
            (-F.col("order_num")).alias("order_num"))
        after = self._contributions(prior.union(new))
        return merge_totals(after.unionByName(before), BATCH_KEY).where(
            "order_num != 0 or sum_amt != 0")

    def _fold(self, spark: SparkSession, epoch: int) -> None:
        applied = read_epochs(spark, self.base, "applied", SINK, only=[epoch])
        prev_epoch = latest_epoch(spark, self.base, "totals", before=epoch)
        prev = read_epochs(spark, self.base, "totals", TOTALS,
                           only=[] if prev_epoch is None else [prev_epoch])
        totals = merge_totals(prev.select(*TOTALS.fieldNames()).unionByName(
            applied.select(*TOTALS.fieldNames())))
        write_epoch(totals, self.base, "totals", epoch)

        first = applied.agg(F.min("batch_id")).first()[0] if self.mode == "skip" else None
        if first is None:
            return
        # The totals after a batch are the newest totals without what later batches added.
        added = merge_totals(
            read_epochs(spark, self.base, "applied", SINK, before=epoch + 1)
            .where(F.col("batch_id") >= first), BATCH_KEY).where("order_num > 0")
        later = Window.partitionBy(*TOTALS_KEY).orderBy(F.desc("batch_id")).rowsBetween(
            Window.unboundedPreceding, -1)
        newest = read_epochs(spark, self.base, "totals", TOTALS, only=[epoch]).select(
            *TOTALS_KEY, F.col("sum_amt").alias("all_amt"), F.col("order_num").alias("all_num"))
        rows = added.select(
            *BATCH_KEY, F.coalesce(F.sum("sum_amt").over(later), F.lit(0)).alias("later_amt"),
            F.coalesce(F.sum("order_num").over(later), F.lit(0)).alias("later_num")).join(
            newest, TOTALS_KEY).select(
            *BATCH_KEY, (F.col("all_amt") - F.col("later_amt")).cast(SUM_AMOUNT).alias("sum_amt"),
            (F.col("all_num") - F.col("later_num")).cast("bigint").alias("order_num"))
        (rows.repartition("batch_id").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
         .parquet(f"{self.base}/sink"))
        # Readers use a batch folder only once it is listed here.
        write_epoch(added.select("batch_id").distinct(), self.base, "batches", epoch)


def start_totals_ingest(spark: SparkSession, root: str, base: str, mode: str = "skip",
                        available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start the ingest stream over ``{root}/order_msgs`` with state under ``base``."""
    source = read_table_stream(spark, root, "order_msgs", max_files_per_trigger)
    return run_totals_ingest(source, base, mode, available_now)


def run_totals_ingest(source: DataFrame, base: str, mode: str = "skip",
                      available_now: bool = True):
    """Start the ingest over any stream in the landed layout (file or topic)."""
    writer = (source.writeStream.foreachBatch(TotalsIngest(base, mode))
              .option("checkpointLocation", f"{base}/_checkpoint")
              .queryName(f"order_totals_{mode}_{abs(hash(base)) % 10**8}"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# -- readers of the ingest state ---------------------------------------

def current_totals(spark: SparkSession, base: str) -> DataFrame:
    """Totals after the newest complete epoch (empty before the first)."""
    last = latest_epoch(spark, base, "totals")
    if last is None:
        return spark.createDataFrame([], TOTALS)
    return (read_epochs(spark, base, "totals", TOTALS, only=[last]).drop("epoch")
            .where(F.col("order_num") > 0))


def _complete_batches(spark: SparkSession, base: str) -> DataFrame:
    """Batches whose folders are complete, with the epochs that wrote them."""
    return read_epochs(spark, base, "batches", BATCHES)


def _batch_ids(batches: DataFrame) -> list[int]:
    return sorted(row.batch_id for row in batches.select("batch_id").distinct().collect())


def _batch_folders(spark: SparkSession, base: str, batches: list[int]) -> DataFrame:
    """The rows in the folders of these batches."""
    if not batches:
        return spark.createDataFrame([], SINK).where("false")
    with joint_listing(spark):
        return spark.read.schema(SINK).option("basePath", f"{base}/sink").parquet(
            *(f"{base}/sink/batch_id={b}" for b in batches)).select(*SINK.fieldNames())


def _snapshot_and_batches(spark: SparkSession, base: str) -> tuple[DataFrame, list[int]]:
    """The snapshot's rows that still count, and the batches to read from their folders.

    Of the batches that a snapshot stands for, only folders written after it are read, and
    these replace the snapshot's rows.
    """
    last = latest_epoch(spark, base, "snapshot")
    batches = _complete_batches(spark, base)
    kept = read_epochs(spark, base, "snapshot", SNAPSHOT, only=[] if last is None else [last])
    if last is not None:
        below = kept.agg(F.max("below")).first()[0]
        batches = batches.where((F.col("batch_id") >= below) | (F.col("epoch") > last))
    return kept.join(batches, "batch_id", "left_anti").select(*SINK.fieldNames()), _batch_ids(batches)


def sink_parts(spark: SparkSession, base: str) -> DataFrame:
    """All rows of the sink, with ``in_snapshot`` for those that a snapshot holds."""
    kept, live = _snapshot_and_batches(spark, base)
    return (_batch_folders(spark, base, live).withColumn("in_snapshot", F.lit(False))
            .unionByName(kept.withColumn("in_snapshot", F.lit(True))))


def sink_rows(spark: SparkSession, base: str) -> DataFrame:
    """Per topic batch and changed key, the absolute totals after that batch."""
    return sink_parts(spark, base).drop("in_snapshot")


def sink_history(spark: SparkSession, base: str) -> DataFrame:
    """The sink's rows of every batch, from the batch folders, those that were folded included."""
    return _batch_folders(spark, base, _batch_ids(_complete_batches(spark, base)))


def compact(spark: SparkSession, base: str, recent: int = 10) -> None:
    """Fold old batches of the sink, and the delivery history, into one snapshot each.

    The ``recent`` highest batches stay as they are. Of all others the snapshot keeps each
    key's newest row. The history keeps every delivery and contribution in one folder, so a
    folded batch that is delivered again is still recognised. Call it between micro-batches.
    """
    last = latest_epoch(spark, base, "totals")
    if last is None:
        return
    for name, schema in (("seen", SEEN), ("deltas", DELTAS), ("applied", SINK), ("batches", BATCHES)):
        merge_epochs(spark, base, name, schema, last)
    kept, live = _snapshot_and_batches(spark, base)
    folded = kept.select("batch_id").distinct().orderBy(F.desc("batch_id")).limit(recent + 1).collect()
    highest = sorted({*live, *(row.batch_id for row in folded)}, reverse=True)[:recent + 1]
    if len(highest) <= recent:
        return
    below = highest[recent - 1]
    old = [b for b in live if b < below]
    if not old and all(row.batch_id < below for row in folded):
        return
    rows = _batch_folders(spark, base, old).unionByName(
        kept.where(F.col("batch_id") < below))
    newest = F.max_by(F.struct(*SINK.fieldNames()), "batch_id").alias("row")
    write_epoch(rows.groupBy(*TOTALS_KEY).agg(newest).select("row.*", F.lit(below).alias("below")),
                base, "snapshot", last)


def sink_current(spark: SparkSession, base: str) -> DataFrame:
    """What a live reader of the sink sees: each key's row of its newest batch."""
    newest = F.max(F.struct("batch_id", "sum_amt", "order_num"))
    return (sink_rows(spark, base).groupBy(*TOTALS_KEY).agg(newest.alias("r"))
            .select(*TOTALS_KEY, "r.sum_amt", "r.order_num", "r.batch_id"))


def quarantined(spark: SparkSession, base: str) -> DataFrame:
    """Rejected deliveries with their raw line and reason, over all epochs."""
    return (read_epochs(spark, base, "seen", SEEN).where(F.col("reason").isNotNull())
            .drop("epoch"))


def running_grand_total(spark: SparkSession, base: str) -> DataFrame:
    """Overall amount and count after the newest epoch (sum of its snapshot)."""
    return current_totals(spark, base).agg(
        sum_amount("sum_amt").alias("sum_amt"),
        F.coalesce(F.sum("order_num"), F.lit(0)).cast("bigint").alias("order_num"))
