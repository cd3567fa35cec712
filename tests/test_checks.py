"""Each check passes on clean input and reports the offending rows otherwise."""

from __future__ import annotations


def test_quality_report_has_31_assertions(spark, shared_models, sf001):
    from hourglass.plans import jobs

    rows = jobs.quality_report(spark, sf001).collect()
    assert len(rows) == 31
    failures = {(r.model, r.assertion): r.failures for r in rows}
    # Staging keeps repeated raw rows, so its key checks fail on these tables.
    assert failures[("stg_lessons", "unique:lesson_id")] > 0
    assert failures[("fct_student_paid_hours", "unique:payment_id")] == 0
    assert failures[("fct_lessons", "max_occurrences:lesson_id")] == 0
