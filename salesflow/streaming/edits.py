"""Applying the cell edit log, read as a stream, to the versioned store.

The store starts as a base table.  Each micro-batch of edits touches a set of
rows; the job rebuilds only those rows: it takes their current content (the
base, or the newest epoch that rewrote them), replays the batch's edits in
``edit_id`` order with version trimming, and writes the rows' new content as
``rows/epoch=N`` together with the list of touched rows (``touched``; a row
emptied by a delete is touched but has no cells).  The current store is the
base without touched rows plus each touched row from its newest epoch, so no
micro-batch rewrites the whole store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesflow.operators.cells import MAX_VERSIONS, apply_edits, retain_versions
from salesflow.schemas import CELL_COLUMNS, WIDE_CELLS
from salesflow.sources.tables import read_table_stream
from salesflow.streaming.epochs import read_epochs, write_epoch

ROW = ["tbl", "row_key"]
TOUCHED = T.StructType([T.StructField("tbl", T.StringType()),
                        T.StructField("row_key", T.StringType())])


def _current_rows(spark: SparkSession, base_store: DataFrame, base: str,
                  before: int | None, rows: DataFrame | None = None) -> DataFrame:
    """Store content (optionally only of ``rows``) after the epochs ``< before``."""
    touched = read_epochs(spark, base, "touched", TOUCHED, before=before)
    rewritten = read_epochs(spark, base, "rows", WIDE_CELLS, before=before)
    if rows is not None:
        touched = touched.join(rows, ROW, "left_semi")
        rewritten = rewritten.join(rows, ROW, "left_semi")
        base_store = base_store.join(rows, ROW, "left_semi")
    newest = touched.groupBy(*ROW).agg(F.max("epoch").alias("epoch"))
    latest = rewritten.join(newest, ROW + ["epoch"], "left_semi").select(*CELL_COLUMNS)
    untouched = base_store.join(newest.select(*ROW), ROW, "left_anti")
    return untouched.unionByName(latest)


def start_edit_stream(spark: SparkSession, root: str, base: str, base_store: DataFrame,
                      n: int = MAX_VERSIONS, available_now: bool = True,
                      max_files_per_trigger: int | None = None):
    source = read_table_stream(spark, root, "cell_edits", max_files_per_trigger)

    def apply(batch: DataFrame, epoch: int) -> None:
        edits = batch.dropDuplicates(["edit_id"]).persist()
        try:
            rows = edits.select(*ROW).distinct()
            current = _current_rows(batch.sparkSession, base_store, base, epoch, rows)
            # Readers look for rows that "touched" lists, so these must be there first.
            write_epoch(apply_edits(current, edits, n), base, "rows", epoch)
            write_epoch(rows, base, "touched", epoch)
        finally:
            edits.unpersist()

    writer = (source.writeStream.foreachBatch(apply)
              .option("checkpointLocation", f"{base}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_store(spark: SparkSession, base_store: DataFrame, base: str,
                  n: int = MAX_VERSIONS) -> DataFrame:
    """The store after all edits so far, with ``n`` versions of every cell."""
    return retain_versions(_current_rows(spark, base_store, base, None), n)
