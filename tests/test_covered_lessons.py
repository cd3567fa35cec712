"""Lessons with one or two covering cycles, found without comparing lessons with each other."""

from decimal import Decimal
from pathlib import Path

from pyspark.sql import functions as F

from hourglass.operators import allocation
from tests.conftest import make_models, student, ts


def _models(spark, work_dir):
    # Student 1: three overlapping cycles, two of them bought at the same instant; student 2: back to back.
    starts = ["2026-01-05 09:00:00", "2026-01-20 09:00:00", "2026-01-20 09:00:00", "2026-02-14 10:00:00"]
    payments = [(i, 1, ts(at), 8, Decimal(9)) for i, at in enumerate(starts)]
    payments += [(10, 2, ts("2026-01-05 09:00:00"), 8, Decimal(9)), (11, 2, ts("2026-02-02 09:00:00"), 8, Decimal(9)), (12, None, ts("2026-01-05 09:00:00"), 8, Decimal(9))]
    days = [f"2026-{m:02d}-{d:02d} 09:00:00" for m in (1, 2, 3) for d in range(1, 29)]
    lessons = [(100 * s + i, s, ts(at), Decimal("1.50")) for s in (1, 2, 3) for i, at in enumerate(days)]
    lessons += [lessons[10], (900, None, ts(days[6]), Decimal(1)), (901, 1, None, Decimal(1))]
    return make_models(spark, work_dir, [student(1), student(2)], payments, lessons)


def test_covers_are_those_of_all_matches(spark, work_dir):
    models = _models(spark, work_dir)
    covers = models.matches.groupBy("lesson_id", "student_id").agg(F.sort_array(F.collect_list("payment_rk")).alias("ranks"))
    expected = {(r.lesson_id, r.student_id): r.ranks for r in covers.collect()}
    assert {len(ranks) for ranks in expected.values()} == {0, 1, 2, 3}
    for share in (allocation.HEAVY_SHARE, 2.0):
        rows = allocation.covered_lessons(models.raw.lessons, models.cycles, share).collect()
        found = {(r.lesson_id, r.student_id): [rk for rk in (r.cycle_a_payment_rk, r.cycle_b_payment_rk) if rk] for r in rows}
        assert len(rows) == len(found)
        assert found == {lesson: ranks for lesson, ranks in expected.items() if len(ranks) in (1, 2)}


def test_hours_by_day_need_no_stored_matches(spark, work_dir):
    models = _models(spark, work_dir)

    def hours():
        return sorted((r.student_id or 0, r.payment_rk, sorted((r._usage_map or {}).items()), r._max_cum) for r in models.usage.collect())

    without_ledger = hours()
    stored = {path.name for path in Path(models.work_dir).iterdir()}
    assert stored == {"fct_student_paid_hours", "covered_hours"}
    del models.usage
    assert models.ledger.count() and hours() == without_ledger
