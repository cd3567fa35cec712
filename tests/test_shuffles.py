"""What building the cycle facts shuffles and stores."""

from decimal import Decimal
from pathlib import Path

from pyspark.sql import functions as F

from hourglass.operators import daily
from hourglass.plans import jobs
from tests.conftest import make_models, student, ts


def _models(spark, work_dir):
    payments = [(i, 1 + i % 3, ts(f"2026-0{1 + i % 3}-02 09:00:00"), 8, Decimal(9)) for i in range(9)]
    lessons = [(i, 1 + i % 3, ts(f"2026-02-{1 + i:02d} 10:00:00"), Decimal(1)) for i in range(20)]
    return make_models(spark, work_dir, [student(s) for s in (1, 2, 3)], payments, lessons)


def _n_shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_history_and_averages_need_no_shuffle_of_their_own(spark, work_dir):
    models = _models(spark, work_dir)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        usage = daily.cycle_usage(models.cycles, models.ledger, models.cfg)
        assert _n_shuffles(daily.with_cycle_outcomes(usage, models.cfg)) == _n_shuffles(usage)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_days_with_lessons_are_gathered_once_for_each_student(spark, work_dir):
    payments = [(1, 1, ts("2026-01-02 09:00:00"), 8, Decimal(9)), (2, 1, ts("2026-02-02 09:00:00"), 8, Decimal(9)), (3, 2, ts("2026-02-02 09:00:00"), 8, Decimal(9))]
    lessons = [(i, 1 + i % 2, ts(f"2026-0{1 + i % 4 // 2}-{10 + i} 10:00:00"), Decimal(1)) for i in range(12)]
    models = make_models(spark, work_dir, [student(1), student(2)], payments, lessons)
    usage = daily.cycle_usage(models.cycles, models.ledger, models.cfg)
    plan = usage._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("collect_list(") == 1
    hours = {(r.student_id, r.payment_rk): sum((r._usage_map or {}).values()) for r in usage.collect()}
    used = models.ledger.groupBy("student_id", "payment_rk").agg(F.sum("hours_allocated").alias("hours")).collect()
    assert used and {k: v for k, v in hours.items() if v} == {(r.student_id, r.payment_rk): r.hours for r in used}


def test_reports_on_cycles_do_not_store_the_ledger(spark, work_dir):
    models = _models(spark, work_dir)
    assert models.latest.count() == 9
    assert (Path(models.work_dir) / "known_cycle_facts").exists()
    assert not (Path(models.work_dir) / "fct_lessons").exists()


def test_jobs_that_read_the_days_once_do_not_store_them(spark, work_dir, monkeypatch):
    models = _models(spark, work_dir)
    monkeypatch.setattr(jobs, "_models", lambda *_: models)
    for job in (jobs.forecast_error_by_day, jobs.segment_filter, jobs.mart_properties):
        assert job(spark, "").count()
    assert not (Path(models.work_dir) / "student_breakage_daily").exists()
