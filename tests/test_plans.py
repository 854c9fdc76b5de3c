"""Physical plans of the loads: no cartesian products, no nested-loop joins, no Python
evaluation, and feed filters pushed into the Parquet scans."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from dimforge.plans import loads
from dimforge.plans.queries import warehouse
from dimforge.plans.warehouse import HISTORICAL, INCREMENTAL

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def wh(spark, small_dir):
    loads.ensure_registered()
    return warehouse(spark, small_dir)


def test_historical_plans_are_clean(wh):
    for name, build in HISTORICAL.items():
        plan = plan_of(build(wh))
        assert not [f for f in FORBIDDEN if f in plan], name


def test_incremental_plans_are_clean(wh):
    for name, build in INCREMENTAL.items():
        plan = plan_of(build(wh, 2))
        assert not [f for f in FORBIDDEN if f in plan], name


def test_batch_filter_reaches_the_scan(wh):
    plan = plan_of(wh.source("cash_transaction").where(F.col("batch_id") == 2).groupBy("ct_ca_id").count())
    assert "PushedFilters: [IsNotNull(batch_id), EqualTo(batch_id,2)]" in plan
    assert "ReadSchema: struct<ct_ca_id:bigint,batch_id:int>" in plan
