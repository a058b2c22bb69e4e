"""Every job with reference SQL returns exactly the rows the SQL states."""

from __future__ import annotations

import pytest

from salesflow.plans import cells, orders, reports, requests, streams
from salesflow.plans.sql import available, reference_sql
from tests.conftest import assert_same_rows, duck_rows, rows_of, sf_dir

MODULES = [orders, requests, cells, streams, reports]


def job(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, name, folder):
    root = sf_dir(folder)
    assert_same_rows(rows_of(job(name)(spark, root)), duck_rows(reference_sql(name), root))
