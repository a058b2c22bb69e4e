"""Streaming jobs run to completion over a folder of tables.

Each job starts its stream with an ``availableNow`` trigger under a run folder
below ``spark.checkpoint.dir``, waits until everything available is processed,
and returns the job's persisted result as a batch DataFrame.

Jobs that read the same stream share one run folder per input folder: the first
call ingests everything, later calls, from other applications too, restart the
stream from its checkpoint, which picks up only files that arrived since, and
read the shared outputs (as the readers of one long-running ingest would). A
rewritten input file starts a new run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesflow.session import new_run_dir
from salesflow.sources.tables import read_table
from salesflow.streaming import answers, edits, ingest, landing, words
from salesflow.streaming.runs import run_folder


def _ingest(spark: SparkSession, root: str, mode: str) -> str:
    base = run_folder(spark, f"order-totals-{mode}", root, "order_msgs")
    ingest.start_totals_ingest(spark, root, base, mode).awaitTermination()
    return base


def order_totals_stream(spark: SparkSession, root: str) -> DataFrame:
    """Replay-safe totals per day and province (skip rule), from the stream."""
    return ingest.current_totals(spark, _ingest(spark, root, "skip"))


def order_totals_stream_additive(spark: SparkSession, root: str) -> DataFrame:
    return ingest.current_totals(spark, _ingest(spark, root, "additive"))


def order_totals_stream_opaque(spark: SparkSession, root: str) -> DataFrame:
    return ingest.current_totals(spark, _ingest(spark, root, "restate"))


def totals_sink(spark: SparkSession, root: str) -> DataFrame:
    return ingest.sink_history(spark, _ingest(spark, root, "skip"))


def totals_sink_current(spark: SparkSession, root: str) -> DataFrame:
    return ingest.sink_current(spark, _ingest(spark, root, "skip"))


def sink_compaction(spark: SparkSession, root: str, recent: int = 10) -> DataFrame:
    """The totals sink after all but its ``recent`` newest batches were folded together."""
    base = _ingest(spark, root, "skip")
    ingest.compact(spark, base, recent)
    return ingest.sink_parts(spark, base)


def grand_total_stream(spark: SparkSession, root: str) -> DataFrame:
    return ingest.running_grand_total(spark, _ingest(spark, root, "skip"))


def order_rejects_stream(spark: SparkSession, root: str) -> DataFrame:
    return ingest.quarantined(spark, _ingest(spark, root, "skip"))


def _landing(spark: SparkSession, root: str) -> str:
    base = run_folder(spark, "landing", root, "order_msgs")
    landing.start_landing(spark, root, base).awaitTermination()
    return base


def order_stream_source(spark: SparkSession, root: str) -> DataFrame:
    return landing.landed_records(spark, _landing(spark, root))


def latest_amount_stream(spark: SparkSession, root: str) -> DataFrame:
    return landing.latest_by_province(spark, _landing(spark, root))


def message_word_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    base = new_run_dir(spark, "word-counts")
    words.start_word_counts(spark, root, base).awaitTermination()
    return words.current_counts(spark, base)


def amount_requests_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream requests and answer them against the ingest job's totals."""
    totals_base = _ingest(spark, root, "skip")
    base = new_run_dir(spark, "amount-answers")
    answers.start_amount_answers(
        spark, root, base, lambda: ingest.current_totals(spark, totals_base)).awaitTermination()
    return answers.answered(spark, base)


def cell_edits_stream(spark: SparkSession, root: str) -> DataFrame:
    base = new_run_dir(spark, "cell-edits")
    store = read_table(spark, root, "wide_cells")
    edits.start_edit_stream(spark, root, base, store).awaitTermination()
    return edits.current_store(spark, store, base)
