"""Lessons of a student who holds most of a week, split over tasks."""

from decimal import Decimal

from hourglass.operators import allocation
from tests.conftest import make_models, student, ts


def test_heavy_weeks_are_split(spark, work_dir):
    lessons = [(i, 1, ts(f"2026-03-03 {i % 24:02d}:{i % 60:02d}:00"), Decimal(1)) for i in range(400)]
    lessons += [(1000 + i, 2 + i % 50, ts(f"2026-03-{1 + i % 28:02d} 10:00:00"), Decimal(1)) for i in range(400)]
    lessons += [(5000, None, ts("2026-03-03 10:00:00"), None), (5001, 1, None, Decimal(1)), lessons[0]]
    payments = [(s, s, ts("2026-03-01 00:00:00"), 8, Decimal(9)) for s in range(1, 40)] + [(99, 1, ts("2026-03-03 12:00:00"), 8, Decimal(9))]
    models = make_models(spark, work_dir, [student(1)], payments, lessons)

    staged = models.stg_lessons.withColumn(allocation._BUCKET, allocation._week_bucket("booked_at"))
    heavy = allocation.heavy_weeks(staged, 0.1).collect()
    assert [(r.student_id, r._parts) for r in heavy] == [(1, 5)]

    def rows(share):
        return sorted(map(str, allocation.match_lessons(models.raw.lessons, models.cycles, share).collect()))

    # Without a limit no week is split.
    assert rows(0.1) == rows(0.01) == rows(2.0)
    assert len(rows(0.1)) == 802 + sum(ts("2026-03-03 12:00:00") <= at for _, s, at, _ in lessons[:400] if s == 1)
