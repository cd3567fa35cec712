"""The ledger without overdrawn cycles, against an hour-by-hour count."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal
from pathlib import Path

import pytest

from hourglass.operators.strict_ledger import STRICT_COLUMNS
from hourglass.plans import jobs
from tests.conftest import make_models, student, ts

START = dt.datetime(2025, 6, 1)


def test_strict_ledger_of_one_lesson(spark, work_dir):
    payments = [(1, 1, ts("2025-06-01 00:00:00"), 2, Decimal(10)), (2, 1, ts("2025-06-10 00:00:00"), 8, Decimal(12))]
    lessons = [(1, 1, ts("2025-06-05 00:00:00"), Decimal(1)), (2, 1, ts("2025-06-11 00:00:00"), Decimal(2))]
    rows = make_models(spark, work_dir, [student(1)], payments, lessons).strict_ledger.select(STRICT_COLUMNS).orderBy("lesson_id", "payment_rk").collect()
    assert [tuple(r)[3:] for r in rows] == [(1, 1, 10, 1), (1, 1, 10, 0), (2, 1, 12, 7)]


def test_strict_ledger_by_brute_force(spark, work_dir):
    rng = random.Random(11)
    payments, lessons = [], []
    for sid in (*range(1, 40), None):
        for _ in range(rng.randrange(9)):
            at = START + dt.timedelta(days=rng.randrange(70), hours=rng.choice([0, 0, 9]))
            payments.append((len(payments), sid, at, rng.choice([None, -2, 0, 1, 3, 5, 9]), rng.choice([None, Decimal(10)])))
        for _ in range(rng.randrange(60)):
            at = rng.choice([None, *[START + dt.timedelta(days=rng.randrange(110), hours=rng.choice([0, 9])) for _ in range(30)]])
            lessons.append((len(lessons), sid, at, rng.choice([None, Decimal(-1), Decimal(0), Decimal("0.25"), Decimal("1.5"), Decimal(4)])))

    expected = {}
    cycles = defaultdict(list)
    for pid, sid, at, hours, _ in sorted(payments, key=lambda p: (p[2], p[0])):
        cycles[sid].append([at, Decimal(max(hours or 0, 0))])
    for lid, sid, at, hours in sorted(lessons, key=lambda row: (row[2] or START, row[0])):
        lacking = max(hours or 0, 0)
        for rank, cycle in enumerate(cycles[sid] if sid and at else [], 1):
            given = min(lacking, cycle[1]) if cycle[0] <= at < cycle[0] + dt.timedelta(days=28) else 0
            if given:
                cycle[1] -= given
                lacking -= given
                expected[lid, rank] = (given, cycle[1])
        if lacking:
            expected[lid, None] = (lacking, None)

    models = make_models(spark, work_dir, [student(1)], payments, [*lessons, *lessons[:20]])
    rows = models.strict_ledger.collect()
    assert {(r.lesson_id, r.payment_rk): (r.hours_allocated, r.remaining_cycle_hours) for r in rows} == expected
    assert len(rows) == len(expected)


def test_cycle_length_scenarios(spark, sf001):
    rows = jobs.cycle_length_scenarios(spark, sf001).orderBy("cycle_days").collect()
    assert [r.cycle_days for r in rows] == list(jobs.VALIDITY_DAYS)
    assert len({(r.n_cycles, r.hours_purchased) for r in rows}) == 1 and rows[0].n_cycles > 0
    unused = [r.breakage_hours for r in rows]
    assert unused == sorted(unused, reverse=True) and unused[0] > unused[-1]
    for r in rows:
        assert r.hours_used + r.breakage_hours == pytest.approx(r.hours_purchased)
        assert r.total_revenue_usd == pytest.approx(r.breakage_usd + r.commission_usd)


def test_a_job_that_reads_the_ledger_once_stores_only_its_lessons(spark, work_dir, monkeypatch):
    payments = [(1, 1, ts("2025-06-01 00:00:00"), 2, Decimal(10))]
    models = make_models(spark, work_dir, [student(1)], payments, [(1, 1, ts("2025-06-05 00:00:00"), Decimal(1))])
    monkeypatch.setattr(jobs, "_models", lambda *_: models)
    assert jobs.strict_fifo_ledger(spark, "").count() == 1
    assert {path.name for path in Path(models.work_dir).iterdir()} == {"fct_student_paid_hours", "lessons_with_cycles"}
