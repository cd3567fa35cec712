"""Forecasts replayed with the history known on each day, against plain Python."""

import collections
import datetime as dt
from decimal import Decimal

import pytest

from hourglass.operators import backtest
from tests.conftest import make_models, student, ts


def replayed(facts, switch_day):
    """(day of cycle, forecast error) of every day row of the closed cycles."""
    by_student = collections.defaultdict(list)
    for row in facts:
        by_student[row.student_id].append(row)
    errors = []
    for cycles in by_student.values():
        for cycle in cycles:
            if not cycle.is_cycle_closed:
                continue
            for day, used in zip(cycle._days, cycle._cum, strict=True):
                midnight = dt.datetime.combine(day, dt.time())
                paces = [c.final_avg_hours_per_day for c in cycles if c.payment_rk < cycle.payment_rk and c.valid_to <= midnight]
                elapsed = (day - cycle.cycle_start_date).days + 1
                own = float(used) / elapsed
                pace = sum(paces) / len(paces) if paces and elapsed < switch_day else own
                if cycle.hours_purchased is None:
                    errors.append((elapsed, None))
                    continue
                hours = float(cycle.hours_purchased)
                errors.append((elapsed, hours - min(hours, max(pace * cycle.total_cycle_days, float(used))) - cycle.actual_breakage))
    return errors


@pytest.fixture(scope="module")
def facts(shared_models, spark, sf001):
    return shared_models(spark, sf001).known_cycle_facts


def test_pace_switch_tuning(shared_models, spark, sf001, facts):
    cfg = shared_models(spark, sf001).cfg
    found = {r.switch_day: r for r in backtest.pace_switch_tuning(facts, cfg).collect()}
    assert sorted(found) == list(range(1, 30))
    assert len({r.n_forecasts for r in found.values()}) == 1
    cycles = facts.collect()
    for switch_day in (1, 9, 15, 29):
        errors = [e for _, e in replayed(cycles, switch_day) if e is not None]
        row = found[switch_day]
        assert row.n_forecasts == len(errors)
        assert row.mean_abs_error_hours == pytest.approx(sum(map(abs, errors)) / len(errors))
        assert row.mean_error_hours == pytest.approx(sum(errors) / len(errors))


def test_payments_before_the_calendar(spark, work_dir):
    # The first payment has no day rows; the later ones have each other as history.
    payments = [(i, 1, ts(f"{day} 10:00:00"), 8, Decimal(10)) for i, day in enumerate(["2023-10-01", "2023-12-20", "2024-02-01", "2024-03-01"])]
    lessons = [(i, 1, ts(f"2024-01-{day:02d} 12:00:00"), Decimal(1)) for i, day in enumerate(range(3, 9))]
    models = make_models(spark, work_dir, [student(1)], payments, lessons)
    facts = models.known_cycle_facts
    found = {r.days_elapsed_in_cycle: r.mean_error_hours for r in backtest.point_in_time_backtest(facts, models.cfg).collect()}
    errors = collections.defaultdict(list)
    for day, error in replayed(facts.collect(), 15):
        errors[day].append(error)
    assert found == pytest.approx({day: sum(each) / len(each) for day, each in errors.items()})


def test_without_closed_cycles(spark, work_dir):
    models = make_models(spark, work_dir, [student(1)])
    rows = backtest.pace_switch_tuning(models.known_cycle_facts, models.cfg).collect()
    assert sorted(tuple(r) for r in rows) == [(day, 0, None, None) for day in range(1, 30)]
    dates = [dt.date(2025, 3, 31), dt.date(2026, 4, 17)]
    replay = backtest.as_of_replay(models.profile, dates, models.cfg).orderBy("as_of").collect()
    assert [tuple(r) for r in replay] == [(day, 0, 0, 0, 0.0, 0.0) for day in dates]
