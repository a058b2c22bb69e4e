"""Streaming jobs equal their batch form across micro-batches and restarts.

The landed table is cut into several files in arrival order, so topic
batches span micro-batches, replays arrive in later micro-batches, and the
stream is stopped and resumed from its checkpoint between files.
"""

from __future__ import annotations

import os
import time
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from salesflow.operators import replay, totals
from salesflow.operators.cells import apply_edits
from salesflow.operators.deliveries import parsed_deliveries
from salesflow.plans import cells as cell_jobs
from salesflow.plans import orders as order_jobs
from salesflow.plans import requests as request_jobs
from salesflow.sources.tables import read_table
from salesflow.streaming import answers, edits, ingest, landing, words
from tests.conftest import assert_same_rows, rows_of, sf_dir

SF = "sf0.01"
PARTS = 4


def write_parts(src: str, dst_dir: str, sort_by: str, parts: int, start: int = 0,
                stop: int | None = None) -> None:
    table = pq.read_table(src).sort_by(sort_by)
    step = -(-table.num_rows // parts)
    os.makedirs(dst_dir, exist_ok=True)
    for i in range(start, stop if stop is not None else parts):
        pq.write_table(table.slice(i * step, step), f"{dst_dir}/part-{i:03d}.parquet")
        time.sleep(0.05)


@pytest.fixture(scope="module")
def split_root(tmp_path_factory):
    root = str(tmp_path_factory.mktemp("split"))
    src = sf_dir(SF)
    write_parts(f"{src}/order_msgs.parquet", f"{root}/order_msgs.parquet", "arrival_ts", PARTS)
    write_parts(f"{src}/cell_edits.parquet", f"{root}/cell_edits.parquet", "edit_id", 3)
    write_parts(f"{src}/lookup_requests.parquet", f"{root}/lookup_requests.parquet",
                "request_id", 2)
    return root


def batch_deltas(spark):
    return totals.batch_deltas(parsed_deliveries(order_jobs.order_msgs(spark, sf_dir(SF))))


@pytest.mark.parametrize("mode, rule", [("skip", replay.load_skip_replays),
                                        ("restate", replay.load_restate_batch),
                                        ("additive", replay.load_additive)])
def test_totals_stream_equals_batch(spark, split_root, tmp_root, mode, rule):
    base = f"{tmp_root}/ingest"
    ingest.start_totals_ingest(spark, split_root, base, mode,
                               max_files_per_trigger=1).awaitTermination()
    assert_same_rows(rows_of(ingest.current_totals(spark, base)),
                     rows_of(rule(batch_deltas(spark))))


def test_resume_after_stop(spark, tmp_root):
    src = sf_dir(SF)
    root, base = f"{tmp_root}/in", f"{tmp_root}/ingest"
    write_parts(f"{src}/order_msgs.parquet", f"{root}/order_msgs.parquet", "arrival_ts", PARTS,
                0, 2)
    ingest.start_totals_ingest(spark, root, base, max_files_per_trigger=1).awaitTermination()
    write_parts(f"{src}/order_msgs.parquet", f"{root}/order_msgs.parquet", "arrival_ts", PARTS,
                2, PARTS)
    ingest.start_totals_ingest(spark, root, base, max_files_per_trigger=1).awaitTermination()
    expected = replay.load_skip_replays(batch_deltas(spark))
    assert_same_rows(rows_of(ingest.current_totals(spark, base)), rows_of(expected))
    sink_now = ingest.sink_current(spark, base).drop("batch_id")
    assert_same_rows(rows_of(sink_now), rows_of(expected))
    grand = ingest.running_grand_total(spark, base).first()
    exp = totals.grand_total(expected.withColumnRenamed("sum_amt", "order_amt")).first()
    assert grand.sum_amt == exp.sum_amt
    assert_same_rows(rows_of(ingest.quarantined(spark, base)),
                     rows_of(order_jobs.order_rejects(spark, src)))


def test_rerun_of_an_epoch_is_harmless(spark, tmp_root):
    msgs = read_table(spark, sf_dir(SF), "order_msgs")
    base = f"{tmp_root}/ingest"
    handler = ingest.TotalsIngest(base)
    handler(msgs, 0)
    handler(msgs, 0)
    handler(msgs, 1)
    assert_same_rows(rows_of(ingest.current_totals(spark, base)),
                     rows_of(replay.load_skip_replays(batch_deltas(spark))))


def test_landing_and_latest(spark, split_root, tmp_root):
    base = f"{tmp_root}/landing"
    landing.start_landing(spark, split_root, base, max_files_per_trigger=1).awaitTermination()
    landed = landing.landed_records(spark, base)
    assert landed.count() == landed.select("kafka_partition", "kafka_offset").distinct().count()
    assert_same_rows(rows_of(landing.latest_by_province(spark, base)),
                     rows_of(order_jobs.latest_amount_by_province(spark, sf_dir(SF))))


def test_word_counts_stream(spark, split_root, tmp_root):
    base = f"{tmp_root}/words"
    words.start_word_counts(spark, split_root, base, max_files_per_trigger=1).awaitTermination()
    assert_same_rows(rows_of(words.current_counts(spark, base)),
                     rows_of(order_jobs.token_groups(spark, sf_dir(SF))))


def test_edit_stream_equals_batch_replay(spark, split_root, tmp_root):
    base = f"{tmp_root}/edits"
    store = read_table(spark, sf_dir(SF), "wide_cells")
    edits.start_edit_stream(spark, split_root, base, store,
                            max_files_per_trigger=1).awaitTermination()
    expected = apply_edits(store, read_table(spark, sf_dir(SF), "cell_edits"))
    assert_same_rows(rows_of(edits.current_store(spark, store, base)), rows_of(expected))
    assert_same_rows(rows_of(expected), rows_of(cell_jobs.cells_apply_edits(spark, sf_dir(SF))))


def test_request_stream_answers(spark, split_root, tmp_root):
    totals_frame = order_jobs.replay_totals(spark, sf_dir(SF))
    base = f"{tmp_root}/answers"
    answers.start_amount_answers(spark, split_root, base, lambda: totals_frame).awaitTermination()
    assert_same_rows(rows_of(answers.answered(spark, base)),
                     rows_of(request_jobs.order_amount_top5(spark, sf_dir(SF))))


@pytest.mark.parametrize("stream_job, batch_job", [
    ("order_totals_stream", order_jobs.load_skip_replays),
    ("order_totals_stream_opaque", order_jobs.load_restate_batch),
    ("order_totals_stream_additive", order_jobs.load_additive),
    ("order_rejects_stream", order_jobs.order_rejects),
    ("latest_amount_stream", order_jobs.latest_amount_by_province),
    ("message_word_counts_stream", order_jobs.token_groups),
    ("cell_edits_stream", cell_jobs.cells_apply_edits),
])
def test_stream_jobs_on_odd_tables(spark, stream_job, batch_job):
    from salesflow.plans import streams
    root = sf_dir("odd")
    assert_same_rows(rows_of(getattr(streams, stream_job)(spark, root)),
                     rows_of(batch_job(spark, root)))


class CrashAfterWrites(ingest.TotalsIngest):
    """Ingest handler that fails once, after epoch 1 wrote its outputs (a made-up crash)."""

    def __call__(self, batch, epoch):
        super().__call__(batch, epoch)
        if epoch == 1:
            raise RuntimeError("simulated failure after the sink write")


def test_recovery_after_crash_following_the_sink_write(spark, split_root, tmp_root):
    from pyspark.errors import StreamingQueryException

    from salesflow.sources.tables import read_table_stream

    base = f"{tmp_root}/ingest"
    source = read_table_stream(spark, split_root, "order_msgs", max_files_per_trigger=1)
    crashing = (source.writeStream.foreachBatch(CrashAfterWrites(base))
                .option("checkpointLocation", f"{base}/_checkpoint")
                .trigger(availableNow=True).start())
    with pytest.raises(StreamingQueryException):
        crashing.awaitTermination()
    ingest.start_totals_ingest(spark, split_root, base, max_files_per_trigger=1).awaitTermination()
    expected = replay.load_skip_replays(batch_deltas(spark))
    assert_same_rows(rows_of(ingest.current_totals(spark, base)), rows_of(expected))
    assert_same_rows(rows_of(ingest.sink_current(spark, base).drop("batch_id")), rows_of(expected))


# Made-up deliveries: two attempts of batch 1, a replayed record of batch 2 and a later batch.
LINES = "batch_id long, attempt int, kafka_partition int, kafka_offset long, arrival_ts " \
        "timestamp_ntz, msg_key string, value string"


def delivery(batch_id, attempt, offset, minute, amount, province="1"):
    line = None if amount is None else f"o{offset}\t{amount}\t2014-08-19\t{province}"
    return (batch_id, attempt, 0, offset, datetime(2014, 8, 19, 10, minute), "k", line)


MADE_UP = [[delivery(1, 1, 0, 0, "5.00"), delivery(1, 1, 1, 0, "10.00")],
           [delivery(1, 2, 0, 5, "5.00"), delivery(1, 2, 2, 5, "7.00", "2")],
           [delivery(2, 1, 3, 7, None), delivery(2, 1, 4, 7, "2.00")],
           [delivery(3, 1, 3, 9, "1.00")]]


@pytest.mark.parametrize("order", [(0, 1, 2, 3), (3, 2, 1, 0), (1, 3, 0, 2), (2, 0, 3, 1)])
def test_results_do_not_depend_on_landing_order(spark, tmp_root, order):
    handlers = {mode: ingest.TotalsIngest(f"{tmp_root}/{mode}", mode) for mode in ("skip", "restate")}
    land = landing.RecordLanding(f"{tmp_root}/landing")
    for epoch, part in enumerate(order):
        batch = spark.createDataFrame(MADE_UP[part], LINES)
        for handler in (*handlers.values(), land):
            handler(batch, epoch)

    def found(df, *columns):
        return sorted(tuple(str(r[c]) for c in columns) for r in df.collect())

    total = ("province_id", "sum_amt", "order_num")
    base = handlers["skip"].base
    assert found(ingest.current_totals(spark, base), *total) == [("1", "18.00", "4"), ("2", "7.00", "1")]
    assert found(ingest.sink_rows(spark, base), "batch_id", *total) == [
        ("1", "1", "15.00", "2"), ("1", "2", "7.00", "1"),
        ("2", "1", "17.00", "3"), ("3", "1", "18.00", "4")]
    assert found(ingest.sink_current(spark, base), "batch_id", *total) == [
        ("1", "2", "7.00", "1"), ("3", "1", "18.00", "4")]
    assert found(ingest.current_totals(spark, handlers["restate"].base), *total) == [
        ("1", "8.00", "3"), ("2", "7.00", "1")]
    assert found(landing.landed_records(spark, land.base),
                 "kafka_offset", "batch_id", "arrival_ts", "value") == [
        ("0", "1", "2014-08-19 10:00:00", "o0\t5.00\t2014-08-19\t1"),
        ("1", "1", "2014-08-19 10:00:00", "o1\t10.00\t2014-08-19\t1"),
        ("2", "1", "2014-08-19 10:05:00", "o2\t7.00\t2014-08-19\t2"),
        ("3", "2", "2014-08-19 10:07:00", "o3\t1.00\t2014-08-19\t1"),
        ("4", "2", "2014-08-19 10:07:00", "o4\t2.00\t2014-08-19\t1")]
    assert found(landing.latest_by_province(spark, land.base), "province_id", "order_id") == [
        ("1", "o4"), ("2", "o2")]
