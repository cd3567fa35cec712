"""Reports added up from monthly totals, against the same reports over the daily table."""

import datetime as dt

import pytest

from hourglass.operators import cohorts, daily, reports

MONTH = dt.date(2026, 4, 1)


@pytest.fixture(scope="module")
def models(shared_models, spark, sf001):
    return shared_models(spark, sf001)


def rows(df, *keys):
    return {tuple(r[k] for k in keys): {c: r[c] for c in df.columns if c not in keys} for r in df.collect()}


def assert_same(found, expected, *keys):
    found, expected = rows(found.select(expected.columns), *keys), rows(expected, *keys)
    assert found.keys() == expected.keys() and found
    for key, row in expected.items():
        for name, value in row.items():
            assert found[key][name] == (pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value)


def test_latest_rows_are_those_of_the_daily_table(models):
    columns = daily.MART_COLUMNS
    from_days = reports.latest_rows(models.mart, columns).select(columns)
    assert models.latest.exceptAll(from_days).count() == 0
    assert from_days.exceptAll(models.latest).count() == 0


def test_cohorts_from_arrays(models):
    found = cohorts.cohort_matrix(models.known_cycle_facts, models.cfg)
    assert_same(found, reports.cohort_matrix(models.mart), "cohort_week", "days_elapsed_in_cycle")
    assert "posexplode" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_month_report_reads_one_partition(models, spark):
    snapshot = reports.cycle_snapshot(models.mart_by_month, MONTH)
    assert "PartitionFilters: [isnotnull(cycle_end_month" in snapshot._jdf.queryExecution().executedPlan().toString()
    assert_same(snapshot, reports.cycle_snapshot(models.mart, MONTH), "student_id", "payment_rk")
