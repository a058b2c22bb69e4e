"""Plan shape: no Python UDF in any job, filters reach the scan, top-N is partial."""

from __future__ import annotations

import pytest

from salesflow.plans import cells, orders, requests
from tests.conftest import sf_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def batch_jobs():
    for module in (orders, requests, cells):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ \
                    and fn.__code__.co_varnames[:2] == ("spark", "root") \
                    and fn.__code__.co_argcount - len(fn.__defaults__ or ()) == 2:
                yield name, fn


PAIR_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name, fn", list(batch_jobs()))
def test_no_python_and_no_pairwise_joins(spark, name, fn):
    df = fn(spark, sf_dir("sf0.001"))
    df.write.format("noop").mode("overwrite").save()
    text = plan_text(df)
    assert not any(node in text for node in PYTHON_NODES), name
    assert not any(node in text for node in PAIR_JOINS), name


def test_state_reset_filter_is_pushed(spark):
    df = cells.state_table_reset(spark, sf_dir("sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(tbl), Not(EqualTo(tbl,state))]" in text


def test_scan_reads_only_needed_columns(spark):
    text = plan_text(orders.sales_by_day_province(spark, sf_dir("sf0.001")))
    assert "ReadSchema: struct<kafka_partition:int,kafka_offset:bigint,value:string>" in text


@pytest.mark.parametrize("job", [requests.order_amount_top5, requests.top_sales_by_day,
                                 cells.cells_retain_versions])
def test_top_n_uses_partial_group_limit(spark, job):
    df = job(spark, sf_dir("sf0.001"))
    text = df._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in text
