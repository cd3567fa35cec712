"""Plan shape of the daily table: no cartesian product and no Python evaluation."""

from __future__ import annotations


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_table_plan(spark, sf001):
    from hourglass.plans.models import Models

    m = Models.from_folder(spark, sf001)
    plan = _plan(m.mart)
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan
