"""What each change in an edit log did to the store: written, replaced, removed, or nothing.

A written version lives until the next delete that covers it. So every write is given the
first later delete of its column and of its row, and is then compared with the next write
of the same version; no edit has to wait for the one before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesflow.operators.asof import as_of
from salesflow.operators.cells import VERSION_KEY, deletes, put_writes, valid_family
from salesflow.schemas import CELL_KEY

ROW = ["tbl", "row_key"]
EDITS_A_SLOT = 1000


def _next_delete(writes: DataFrame, removed: DataFrame, keys: list[str], name: str) -> DataFrame:
    """``writes`` with the first edit of ``removed`` after each, for the same ``keys``."""
    events = removed.select(*keys, (-F.col("edit_id")).alias("at"), (-F.col("edit_id")).alias(name))
    asks = writes.withColumn("at", -F.col("edit_id") - 1)
    return as_of(asks, events, keys, f"floor(at / {EDITS_A_SLOT})", latest=[name]).drop("at").withColumn(
        name, -F.col(name))


def edit_log_audit(store: DataFrame, edits: DataFrame) -> DataFrame:
    """One row per edit: ``status`` and the versions it made, replaced and removed.

    Edits apply in ``edit_id`` order and no history is trimmed. ``rejected`` edits name a
    family their table lacks, have no version or values, or an unknown operation;
    ``no_effect`` ones changed nothing. A column named twice in one edit counts once.
    """
    known = valid_family(edits, store).select("edit_id", F.lit(True).alias("known"))
    complete = F.col("version").isNotNull() & F.col("vals").isNotNull()
    usable = edits.join(known, "edit_id", "left").withColumn(
        "rejected", F.when(F.col("op").isin("put", "put_map"), F.col("known").isNull() | ~complete)
        .otherwise(F.col("op") != "delete")).drop("known")

    written = put_writes(usable.where("not rejected"), store).select("edit_id", *VERSION_KEY).distinct()
    writes = store.select(F.lit(-1).cast("bigint").alias("edit_id"), *VERSION_KEY).union(written)
    rows, columns = deletes(edits)
    writes = _next_delete(writes, columns, CELL_KEY, "column_gone")
    writes = _next_delete(writes, rows, ROW, "row_gone").withColumn(
        "gone", F.least("column_gone", "row_gone"))

    same = Window.partitionBy(*VERSION_KEY).orderBy("edit_id")
    lives = writes.select(
        "edit_id", "gone", F.lead("edit_id").over(same).alias("next"),
        F.lag("edit_id").over(same).alias("previous"), F.lag("gone").over(same).alias("previous_gone"))
    there = F.col("previous").isNotNull() & (
        F.col("previous_gone").isNull() | (F.col("previous_gone") > F.col("edit_id")))
    made = lives.where("edit_id >= 0").select(
        "edit_id", (~there).cast("long").alias("n_new"), there.cast("long").alias("n_replaced"),
        F.lit(0).cast("long").alias("n_removed"))
    removed = lives.where("gone is not null and (next is null or gone < next)").selectExpr(
        "gone as edit_id", "0L as n_new", "0L as n_replaced", "1L as n_removed")
    names = ["n_new", "n_replaced", "n_removed"]
    counts = made.union(removed).groupBy("edit_id").agg(*(F.sum(c).alias(c) for c in names))
    out = usable.select("edit_id", "rejected").join(counts, "edit_id", "left").fillna(0, names)
    nothing = F.col("n_new") + F.col("n_replaced") + F.col("n_removed") == 0
    return out.select("edit_id", F.when(F.col("rejected"), "rejected").when(nothing, "no_effect")
                      .otherwise("applied").alias("status"), *names)
