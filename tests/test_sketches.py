"""Approximate reports stay within their stated error against exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from hourglass.operators import sketches
from hourglass.plans import jobs


def test_distinct_students_close_to_exact(spark, shared_models, sf01):
    mart = jobs.breakage_mart(spark, sf01)
    approx = sketches.approx_distinct_students_by_segment(mart)
    exact = (
        mart.groupBy(F.trunc("cycle_end_date", "month").alias("month_start"), "country_code")
        .agg(F.count_distinct("student_id").alias("exact"))
    )
    a, e = approx.alias("a"), exact.alias("e")
    on = F.col("a.month_start").eqNullSafe(F.col("e.month_start")) & F.col("a.country_code").eqNullSafe(
        F.col("e.country_code")
    )
    rows = a.join(e, on, "full").select("a.approx_students", "e.exact").collect()
    assert rows
    for r in rows:
        assert r.exact is not None and r.approx_students is not None
        limit = 0.05 * r.exact if r.exact >= 1000 else 50
        assert abs(r.approx_students - r.exact) <= limit


def test_quantiles_within_rank_error(spark, shared_models, sf01):
    mart = jobs.breakage_mart(spark, sf01)
    out = sketches.approx_breakage_quantiles(mart).collect()
    cycles = (
        mart.where("is_cycle_closed and actual_breakage_usd is not null and persona is not null")
        .groupBy("student_id", "payment_rk")
        .agg(F.max("persona").alias("persona"), F.max("actual_breakage_usd").alias("v"))
    )
    values = {}
    for r in cycles.collect():
        values.setdefault(r.persona, []).append(r.v)
    for r in out:
        vs = values[r.persona]
        n = len(vs)
        assert r.n_cycles == n
        below = sum(v < r.actual_breakage_usd_at_q for v in vs)
        at_or_below = sum(v <= r.actual_breakage_usd_at_q for v in vs)
        assert below <= (r.q + 0.01) * n and at_or_below >= (r.q - 0.01) * n


def test_top_students(spark, sf01):
    from hourglass.sources.raw import read_table

    top = sketches.top_students_by_hours(read_table(spark, sf01, "raw_lessons")).collect()
    assert [r.rank for r in top] == list(range(1, 21))
    assert top[0].student_id == 6000017
