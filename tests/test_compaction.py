"""Folding the totals sink, and runs that a later application goes on with; made-up deliveries."""

from __future__ import annotations

import os
import shutil

import pytest

from salesflow.plans import streams
from salesflow.streaming import ingest
from salesflow.streaming.runs import run_folder
from tests.conftest import rows_of, sf_dir
from tests.test_streaming import LINES, PARTS, delivery, write_parts


def taken(spark, handler, rows, epoch):
    handler(spark.createDataFrame(rows, LINES), epoch)


@pytest.fixture
def handler(spark, tmp_root):
    """Six batches, one per epoch; odd ones also change province 2."""
    own = ingest.TotalsIngest(f"{tmp_root}/ingest")
    for b in range(6):
        taken(spark, own, [delivery(b, 1, 10 * b, b, "1.00")]
              + [delivery(b, 1, 10 * b + 1, b, "5.00", "2")] * (b % 2), b)
    return own


def keys(df):
    return sorted((r.batch_id, r.province_id, str(r.sum_amt), r.in_snapshot) for r in df.collect())


def test_old_batches_leave_one_row_a_key(spark, handler):
    before = rows_of(ingest.sink_current(spark, handler.base))
    ingest.compact(spark, handler.base, 2)
    folded = keys(ingest.sink_parts(spark, handler.base))
    assert folded == [(3, "1", "4.00", True), (3, "2", "10.00", True), (4, "1", "5.00", False),
                      (5, "1", "6.00", False), (5, "2", "15.00", False)]
    assert rows_of(ingest.sink_current(spark, handler.base)) == before
    ingest.compact(spark, handler.base, 2)
    assert keys(ingest.sink_parts(spark, handler.base)) == folded


def test_many_batches_are_listed_by_few_tasks(spark, tmp_root):
    own, context, n = ingest.TotalsIngest(f"{tmp_root}/ingest"), spark.sparkContext, 50
    taken(spark, own, [delivery(b, 1, b, 0, "1.00") for b in range(n)], 0)
    context.setJobGroup(tmp_root, "listing")
    rows = ingest.sink_rows(spark, own.base)
    tracker = context.statusTracker()
    stages = [s for j in tracker.getJobIdsForGroup(tmp_root) for s in tracker.getJobInfo(j).stageIds]
    context.setLocalProperty("spark.jobGroup.id", None)
    assert all(info.numTasks < n for s in stages if (info := tracker.getStageInfo(s)))
    assert rows.count() == n


def test_compaction_folds_the_sink_that_other_jobs_read(spark, tmp_root):
    """One ingest serves all, and the history of every batch stays readable."""
    write_parts(f"{sf_dir('sf0.01')}/order_msgs.parquet", f"{tmp_root}/in/order_msgs.parquet", "arrival_ts", 1)
    before = rows_of(streams.totals_sink(spark, f"{tmp_root}/in"))
    current = rows_of(streams.totals_sink_current(spark, f"{tmp_root}/in"))
    base = run_folder(spark, "order-totals-skip", f"{tmp_root}/in", "order_msgs")
    folded = streams.sink_compaction(spark, f"{tmp_root}/in")
    assert all(base in path for path in folded.inputFiles())
    assert 0 < folded.where("in_snapshot").count() < folded.count() < sum(before.values())
    assert rows_of(streams.totals_sink(spark, f"{tmp_root}/in")) == before
    assert rows_of(streams.totals_sink_current(spark, f"{tmp_root}/in")) == current


def test_fewer_recent_batches_fold_more(spark, tmp_root):
    own = ingest.TotalsIngest(f"{tmp_root}/ingest")
    taken(spark, own, [delivery(b, 1, b, b, "1.00", "2" if b == 0 else "1") for b in range(6)], 0)
    ingest.compact(spark, own.base, 4)
    ingest.compact(spark, own.base, 2)
    assert keys(ingest.sink_parts(spark, own.base)) == [
        (0, "2", "1.00", True), (3, "1", "3.00", True), (4, "1", "4.00", False), (5, "1", "5.00", False)]


def test_few_batches_are_not_folded(spark, handler):
    before = rows_of(ingest.sink_parts(spark, handler.base))
    ingest.compact(spark, handler.base, 6)
    assert rows_of(ingest.sink_parts(spark, handler.base)) == before


def test_a_folded_batch_that_comes_again_adds_only_what_is_new(spark, handler):
    ingest.compact(spark, handler.base, 2)
    before = rows_of(ingest.current_totals(spark, handler.base))
    taken(spark, handler, [delivery(1, 1, 10, 1, "1.00"), delivery(1, 2, 10, 9, "1.00"),
                           delivery(1, 2, 11, 9, "5.00", "2")], 6)
    assert rows_of(ingest.current_totals(spark, handler.base)) == before
    taken(spark, handler, [delivery(1, 3, 12, 9, "7.00", "3")], 7)
    sink = {(r.batch_id, r.province_id): str(r.sum_amt)
            for r in ingest.sink_current(spark, handler.base).collect()}
    assert sink == {(5, "1"): "6.00", (5, "2"): "15.00", (1, "3"): "7.00"}
    ingest.compact(spark, handler.base, 2)
    assert {(r.batch_id, r.province_id): str(r.sum_amt)
            for r in ingest.sink_current(spark, handler.base).collect()} == sink


def test_a_later_application_reads_only_new_files(spark, tmp_root):
    source, root = f"{sf_dir('sf0.01')}/order_msgs.parquet", f"{tmp_root}/in"
    table = f"{root}/order_msgs.parquet"
    write_parts(source, table, "arrival_ts", PARTS, 0, 2)
    first = run_folder(spark, "run-test", root, "order_msgs")
    ingest.start_totals_ingest(spark, root, first).awaitTermination()
    write_parts(source, table, "arrival_ts", PARTS, 2, PARTS)
    assert run_folder(spark.newSession(), "run-test", root, "order_msgs") == first
    epochs = len(os.listdir(f"{first}/seen"))
    ingest.start_totals_ingest(spark, root, first).awaitTermination()
    assert len(os.listdir(f"{first}/seen")) == epochs + 1
    assert run_folder(spark, "run-test", root, "order_msgs") == first


def test_a_rewritten_file_gives_the_new_result(spark, tmp_root):
    os.makedirs(f"{tmp_root}/in")
    table = f"{tmp_root}/in/order_msgs.parquet"
    shutil.copyfile(f"{sf_dir('sf0.001')}/order_msgs.parquet", table)
    small = streams.grand_total_stream(spark, f"{tmp_root}/in").first().order_num
    write_parts(f"{sf_dir('sf0.01')}/order_msgs.parquet", f"{tmp_root}/new", "arrival_ts", 1)
    shutil.copy(f"{tmp_root}/new/part-000.parquet", table)
    assert streams.grand_total_stream(spark, f"{tmp_root}/in").first().order_num > small
