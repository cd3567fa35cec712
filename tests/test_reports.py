"""Reports over two hand-made students: one closed cycle in January, a closed and an open one in March/April."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hourglass.operators import reports
from tests.conftest import make_models, student, ts

D = Decimal


@pytest.fixture(scope="module")
def mart(spark, tmp_path_factory):
    payments = [
        (101, 1, ts("2026-01-01 10:00:00"), 8, D("10.00")),
        (201, 2, ts("2026-03-01 09:00:00"), 8, D("20.00")),
        (202, 2, ts("2026-03-29 09:00:00"), 8, D("25.00")),
    ]
    lessons = [
        (1001, 1, ts("2026-01-02 12:00:00"), D("2")),
        (1002, 1, ts("2026-01-10 12:00:00"), D("2")),
        (1003, 1, ts("2026-01-20 12:00:00"), D("2")),
        (2001, 2, ts("2026-03-03 12:00:00"), D("2")),
        (2002, 2, ts("2026-03-10 12:00:00"), D("2")),
        (2003, 2, ts("2026-03-30 12:00:00"), D("1")),
        (2004, 2, ts("2026-04-08 12:00:00"), D("2")),
    ]
    students = [student(1, persona="relocator"), student(2, persona="exam_prepper")]
    m = make_models(spark, str(tmp_path_factory.mktemp("reports")), students, payments, lessons)
    return m.mart


APRIL = dt.date(2026, 4, 1)
MARCH = dt.date(2026, 3, 1)


def test_open_cycle_with_history(mart):
    rows = {r.days_elapsed_in_cycle: r for r in mart.where("student_id = 2 and payment_rk = 2").collect()}
    assert len(rows) == 20
    assert rows[1].predicted_breakage == pytest.approx(4)
    assert rows[15].predicted_breakage == pytest.approx(2.4)
    assert rows[20].predicted_breakage == pytest.approx(3.8)
    assert rows[20].predicted_breakage_usd == pytest.approx(95)
    assert rows[20].predicted_commission_usd == pytest.approx(21)
    assert rows[20].predicted_total_revenue_usd == pytest.approx(116)
    assert rows[20].avg_actual_breakage_last_1_cycle == 4
    assert rows[20].avg_actual_breakage_usd_last_1_cycle == pytest.approx(80)
    assert rows[20].avg_actual_breakage_last_3_cycles is None


def test_as_of_and_months(mart):
    assert reports.as_of_date(mart).first().as_of_date == dt.date(2026, 4, 17)
    months = {r.month_start: r.is_default for r in reports.available_months(mart).collect()}
    assert months == {dt.date(2026, 1, 1): False, MARCH: False, APRIL: True}
    trend = {r.breakage_month: r.total_breakage_usd for r in reports.monthly_trend(mart).collect()}
    assert trend == pytest.approx({dt.date(2026, 1, 1): 20, MARCH: 80, APRIL: 95})


def test_cohorts(mart):
    weeks = {r.cohort_week: r.is_default for r in reports.cohort_weeks(mart).collect()}
    assert weeks == {dt.date(2025, 12, 29): True, dt.date(2026, 2, 23): False, dt.date(2026, 3, 23): False}
    evo = {r.days_elapsed_in_cycle: r for r in reports.cohort_evolution(mart, dt.date(2026, 3, 23)).collect()}
    assert len(evo) == 20
    assert evo[1].avg_predicted_breakage_usd == pytest.approx(100)
    assert evo[1].avg_actual_breakage_usd is None and evo[1].n_cycles == 1 and evo[1].cohort_size == 1


def test_kpis(mart):
    april = reports.overview_kpis(reports.cycle_snapshot(mart, APRIL)).first()
    assert (april.actual_breakage_usd, april.estimated_breakage_usd) == pytest.approx((0, 95))
    assert (april.total_commission_usd, april.total_revenue_usd) == pytest.approx((21, 116))
    assert (april.n_closed_cycles, april.n_open_cycles) == (0, 1)
    march = reports.overview_kpis(reports.cycle_snapshot(mart, MARCH)).first()
    assert (march.actual_breakage_usd, march.estimated_breakage_usd) == pytest.approx((80, 0))
    assert (march.total_commission_usd, march.total_revenue_usd) == pytest.approx((16, 96))
    assert (march.n_closed_cycles, march.n_open_cycles) == (1, 0)
    empty = reports.overview_kpis(reports.cycle_snapshot(mart, dt.date(2026, 2, 1))).first()
    assert empty.n_cycles == 0 and empty.total_breakage_usd == 0
    every = {r.month_start: r.total_breakage_usd for r in reports.monthly_kpis_all_months(mart).collect()}
    assert every[APRIL] == pytest.approx(95) and every[MARCH] == pytest.approx(80)


def test_benchmark_and_segments(mart):
    bench = reports.history_benchmark(reports.cycle_snapshot(mart, APRIL), mart, APRIL).first()
    assert bench.est_breakage_per_open_cycle_usd == pytest.approx(95)
    assert bench.avg_breakage_usd_last_1_cycle == pytest.approx(80)
    assert bench.avg_breakage_usd_last_3_cycles is None and bench.avg_breakage_usd_last_6_cycles is None
    segs = reports.segment_breakdown(reports.cycle_snapshot(mart, MARCH))
    row = segs.where(F.col("dimension") == "is_new_student").first()
    assert (row.segment, row.n_cycles, row.segment_rank) == ("New", 1, 1)
    assert (row.avg_breakage_usd, row.avg_breakage_pct) == pytest.approx((80, 0.5))
    hours = segs.where(F.col("dimension") == "hours_purchased").first()
    assert hours.segment == "8 hrs"


def test_filters(mart):
    opts = reports.filter_options(mart).where("dimension = 'hours_purchased'").collect()
    assert [(r.value, r.rank) for r in opts] == [("8.00", 1)]
    kept = reports.segment_filter(mart, reports.SegmentFilter(personas=("relocator",), plan_sizes=(8,)))
    assert {r.student_id for r in kept.select("student_id").distinct().collect()} == {1}
    none = reports.segment_filter(mart, reports.SegmentFilter(countries=("es",)))
    assert none.count() == 0


def test_report_set_of_one_view(mart):
    import json

    view = reports.report_set(mart, APRIL, reports.SegmentFilter(personas=("exam_prepper",)))
    bundle = reports.report_bundle(view).collect()
    by_report: dict[str, list[dict]] = {}
    for r in bundle:
        by_report.setdefault(r.report, []).append(json.loads(r.row))
    # April has no closed cycle, and in the whole table's default week only the
    # other persona started one, so two reports are empty.
    assert set(by_report) == set(view) - {"segment_breakdown", "cohort_evolution"}
    assert by_report["as_of_date"] == [{"as_of_date": "2026-04-17"}]
    kpis = by_report["overview_kpis"][0]
    assert kpis["estimated_breakage_usd"] == pytest.approx(95) and kpis["n_open_cycles"] == 1
    # The filter keeps only student 2, so January (student 1) leaves the trend.
    assert {t["breakage_month"] for t in by_report["monthly_trend"]} == {"2026-03-01", "2026-04-01"}
    # Options describe the whole table, filters or not.
    personas = {o["value"] for o in by_report["filter_options"] if o["dimension"] == "persona"}
    assert personas == {"relocator", "exam_prepper"}


def test_report_set_takes_today_months_and_weeks_from_the_whole_table(mart):
    # Student 1's only cycle ended in January, long before the reporting date.
    only_relocators = reports.SegmentFilter(personas=("relocator",))
    found = reports.report_set(mart, APRIL, only_relocators)
    assert {r.breakage_month: r.is_current_month for r in found["monthly_trend"].collect()} == {dt.date(2026, 1, 1): False}
    months = {r.month_start: r.is_default for r in found["available_months"].collect()}
    assert months == {dt.date(2026, 1, 1): False, MARCH: False, APRIL: True}
    assert found["cohort_weeks"].exceptAll(reports.cohort_weeks(mart)).count() == 0
    assert found["cohort_weeks"].count() == 3
