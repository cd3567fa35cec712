"""Days from a cycle's end to the next payment, and exact medians of large groups."""

import datetime as dt
import random
import statistics
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hourglass.functions.medians import exact_medians
from hourglass.operators import renewals
from tests.conftest import make_models, student, ts


def test_exact_medians(spark):
    rng = random.Random(2)
    rows = [(rng.choice(["a", "b", None]), rng.choice([None, rng.random() * 9, float(rng.randrange(5))])) for _ in range(3000)]
    rows += [("one", 2.5), ("two", 1.0), ("two", 4.0), ("none", None), *[("same", 3.0)] * 50]
    groups = {}
    for key, value in rows:
        if value is not None:
            groups.setdefault(key, []).append(value)
    df = spark.createDataFrame(rows, "key string, value double")
    for bucket in (F.floor("value"), F.lit(0), F.col("value")):
        found = {r.key: r.median for r in exact_medians(df, ["key"], "value", bucket).collect()}
        assert found == pytest.approx({key: statistics.median(values) for key, values in groups.items()})


def test_renewal_gaps(spark, work_dir):
    paid = {
        1: ["2025-06-01 08:00:00", "2025-06-29 08:00:00", "2025-07-28 20:00:00", "2025-08-20 00:00:00"],  # at the end, 1.5 days late, early
        2: ["2025-06-01 00:00:00", "2025-07-04 00:00:00"],  # 5 days late
        3: ["2025-06-01 00:00:00"],  # never again
        4: ["2026-04-10 00:00:00"],  # still running
        9: ["2025-06-01 00:00:00"],  # not a known student
    }
    payments = [(10 * s + i, s, ts(at), 8, Decimal(10)) for s, each in paid.items() for i, at in enumerate(each)]
    models = make_models(spark, work_dir, [student(s) for s in (1, 2, 3, 4)], payments)
    gaps = renewals.renewal_gaps(models.cycles, models.dim_student.select("student_id", "country_code", "acquisition_channel", "persona"), models.cfg)
    found = {(r.dimension, r.segment): tuple(r)[2:] for r in renewals.renewal_gaps_by_segment(gaps).collect()}
    assert found[("country_code", "ES")] == found[("hours_purchased", "8 hrs")] == (7, 1, 1, 2, 3.25, 3.25)
    assert found[("is_new_student", "New")] == (3, 0, 1, 1, 5.0, 5.0)
    assert found[("is_new_student", "Renewing")] == (4, 1, 0, 1, 1.5, 1.5)


def test_subscriber_movement(spark, work_dir):
    dates = [dt.date(2025, 6, 30), dt.date(2025, 7, 31), dt.date(2025, 8, 31), dt.date(2025, 9, 30)]
    paid = {
        1: ["2025-06-10 00:00:00", "2025-08-20 00:00:00"],  # active, lapsed, back, lapsed
        2: ["2025-07-03 00:00:00", "2025-07-20 00:00:00"],  # new in July: the second cycle counts, and so does its last midnight
        3: ["2025-07-01 00:00:00", "2025-09-10 00:00:00"],  # first seen in September, though with an earlier cycle
        9: ["2025-06-10 00:00:00"],  # not a known student
    }
    payments = [(10 * s + i, s, ts(at), 8, Decimal(10)) for s, each in paid.items() for i, at in enumerate(each)]
    models = make_models(spark, work_dir, [student(1), student(1), student(2), student(3), student(4, channel=None)], payments)
    found = renewals.subscriber_movement(models.raw.students, models.cycles, dates).orderBy("acquisition_channel", "as_of").collect()
    assert [tuple(r)[2:] for r in found] == [(0,) * 5] * 4 + [(0, 1, 0, 0, 1), (1, 1, 0, 1, 1), (1, 0, 1, 1, 1), (1, 0, 1, 1, 1)]
