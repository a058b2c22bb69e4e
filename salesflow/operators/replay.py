"""Loading per-batch deltas under the three replay rules, and replay audits.

A micro-batch of the topic can be delivered more than once (``attempt`` 1, 2,
...).  The rules differ in what a second delivery does:

* skip (transactional): each key takes its contribution from the lowest
  attempt of a batch in which it occurs; later attempts add nothing.
* restate (opaque): the highest attempt of a batch replaces the whole earlier
  contribution of that batch.
* additive (non-transactional): every attempt adds again.

Each rule is an aggregation over ``batch_deltas``; none needs a sequential
fold, so all of them partition by key and combine map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.operators.totals import merge_totals, sum_amount
from salesflow.schemas import RECORD_KEY, TOTALS_KEY



def skip_replay_deltas(deltas: DataFrame) -> DataFrame:
    """Applied deltas under the skip rule: lowest attempt per batch and key."""
    first = F.min(F.struct("attempt", "sum_amt", "order_num"))
    return (deltas.groupBy("batch_id", *TOTALS_KEY).agg(first.alias("d"))
            .select("batch_id", F.col("d.attempt").alias("attempt"), *TOTALS_KEY,
                    F.col("d.sum_amt").alias("sum_amt"),
                    F.col("d.order_num").alias("order_num")))


def load_skip_replays(deltas: DataFrame) -> DataFrame:
    return merge_totals(skip_replay_deltas(deltas))


def restated_deltas(deltas: DataFrame) -> DataFrame:
    """Deltas of the highest attempt of every batch (whole-batch replacement).

    A delta loaded twice for the same (batch, attempt, key) counts once.
    """
    last = deltas.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    unique = deltas.dropDuplicates(["batch_id", "attempt", *TOTALS_KEY])
    return unique.join(last, ["batch_id", "attempt"], "left_semi")


def load_restate_batch(deltas: DataFrame) -> DataFrame:
    totals = merge_totals(restated_deltas(deltas))
    return totals.where(F.col("order_num") > 0)


def load_additive(deltas: DataFrame) -> DataFrame:
    return merge_totals(deltas)


def fold_transactional(deltas: DataFrame) -> DataFrame:
    """Final per-key state of a fold that stores the last applied batch id.

    Folding in (batch, attempt) order and skipping a delta whose batch equals
    the stored id applies exactly the lowest attempt per batch; the stored id
    ends as the key's highest batch.
    """
    applied = skip_replay_deltas(deltas)
    return (applied.groupBy(*TOTALS_KEY)
            .agg(sum_amount("sum_amt").alias("sum_amt"),
                 F.sum("order_num").cast("bigint").alias("order_num"),
                 F.max("batch_id").alias("txid")))


def fold_opaque(deltas: DataFrame) -> DataFrame:
    """Final per-key state of a fold keeping current and previous values.

    A replay of the key's current batch sets current = previous + delta, so
    each batch contributes its latest attempt that carries the key; previous is
    the sum before the key's last batch, null when the key saw one batch only.
    """
    latest = F.max(F.struct("attempt", "sum_amt", "order_num"))
    contrib = (deltas.groupBy("batch_id", *TOTALS_KEY).agg(latest.alias("d"))
               .select("batch_id", *TOTALS_KEY, F.col("d.sum_amt").alias("sum_amt"),
                       F.col("d.order_num").alias("order_num")))
    last = F.max(F.struct("batch_id", "sum_amt", "order_num"))
    state = (contrib.groupBy(*TOTALS_KEY)
             .agg(sum_amount("sum_amt").alias("sum_amt"),
                  F.sum("order_num").cast("bigint").alias("order_num"),
                  F.count(F.lit(1)).alias("n_batches"),
                  last.alias("last")))
    several = F.col("n_batches") > 1
    return state.select(
        *TOTALS_KEY, "sum_amt", "order_num",
        F.when(several, (F.col("sum_amt") - F.col("last.sum_amt")).cast("decimal(28,2)"))
        .alias("prev_sum_amt"),
        F.when(several, F.col("order_num") - F.col("last.order_num")).alias("prev_order_num"),
        F.col("last.batch_id").alias("txid"))


def load_mode_divergence(deltas: DataFrame) -> DataFrame:
    """Keys whose totals differ between the skip, restate and additive rules.

    One pass per (batch, key) yields the three contributions; the batch's
    highest attempt comes from a per-batch aggregate joined back.
    """
    per_key = (deltas.groupBy("batch_id", *TOTALS_KEY)
               .agg(F.min(F.struct("attempt", "sum_amt", "order_num")).alias("lo"),
                    F.max(F.struct("attempt", "sum_amt", "order_num")).alias("hi"),
                    sum_amount("sum_amt").alias("add_amt"),
                    F.sum("order_num").alias("add_num")))
    last = deltas.groupBy("batch_id").agg(F.max("attempt").alias("last_attempt"))
    in_last = F.col("hi.attempt") == F.col("last_attempt")
    totals = (per_key.join(last, "batch_id")
              .groupBy(*TOTALS_KEY)
              .agg(sum_amount("lo.sum_amt").alias("skip_amt"),
                   F.sum("lo.order_num").alias("skip_num"),
                   sum_amount(F.when(in_last, F.col("hi.sum_amt"))).alias("restate_amt"),
                   F.sum(F.when(in_last, F.col("hi.order_num")).otherwise(0)).alias("restate_num"),
                   sum_amount("add_amt").alias("additive_amt"),
                   F.sum("add_num").alias("additive_num")))
    restate_present = F.col("restate_num") > 0
    out = totals.select(
        *TOTALS_KEY, "skip_amt",
        F.when(restate_present, F.col("restate_amt")).alias("restate_amt"),
        "additive_amt",
        F.col("skip_num").cast("bigint").alias("skip_num"),
        F.col("restate_num").cast("bigint").alias("restate_num"),
        F.col("additive_num").cast("bigint").alias("additive_num"))
    same = (F.col("skip_amt").eqNullSafe(F.col("restate_amt"))
            & F.col("restate_amt").eqNullSafe(F.col("additive_amt"))
            & (F.col("skip_num") == F.col("restate_num"))
            & (F.col("restate_num") == F.col("additive_num")))
    return out.where(~same)


def replay_audit(msgs: DataFrame) -> DataFrame:
    """Per attempt of every replayed batch: records carried and set differences.

    Records are grouped per (batch, partition, offset) into the small set of
    attempts that carried them, so the comparison with the first attempt needs
    no self-join.
    """
    recs = msgs.select("batch_id", "attempt", *RECORD_KEY).distinct()
    bounds = recs.groupBy("batch_id").agg(F.min("attempt").alias("first"),
                                          F.max("attempt").alias("last"))
    replayed = bounds.where(F.col("first") != F.col("last")).select("batch_id", "first")
    per_record = (recs.join(replayed, "batch_id")
                  .groupBy("batch_id", "first", *RECORD_KEY)
                  .agg(F.collect_set("attempt").alias("attempts")))
    in_first = F.array_contains("attempts", F.col("first"))
    exploded = per_record.select("batch_id", "first", F.explode("attempts").alias("attempt"),
                                 in_first.alias("in_first"))
    per_attempt = (exploded.groupBy("batch_id", "first", "attempt")
                   .agg(F.count(F.lit(1)).alias("n_records"),
                        F.sum(F.col("in_first").cast("long")).alias("n_common")))
    first_size = (per_attempt.where(F.col("attempt") == F.col("first"))
                  .select("batch_id", F.col("n_records").alias("n_first")))
    return (per_attempt.join(first_size, "batch_id")
            .select("batch_id", "attempt", "n_records",
                    (F.col("n_first") - F.col("n_common")).alias("n_missing"),
                    (F.col("n_records") - F.col("n_common")).alias("n_extra"),
                    ((F.col("n_first") == F.col("n_common"))
                     & (F.col("n_records") == F.col("n_common"))).alias("same_as_first")))


def offset_gaps(msgs: DataFrame) -> DataFrame:
    """Per topic partition: offset range, distinct records and missing offsets."""
    recs = msgs.select(*RECORD_KEY).distinct()
    return (recs.groupBy("kafka_partition")
            .agg(F.min("kafka_offset").alias("min_offset"),
                 F.max("kafka_offset").alias("max_offset"),
                 F.count(F.lit(1)).alias("n_records"))
            .withColumn("n_gaps", F.col("max_offset") - F.col("min_offset") + 1
                        - F.col("n_records")))
