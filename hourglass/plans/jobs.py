"""Jobs over a folder of raw tables.

Each function takes a session and the folder holding `raw_students`,
`raw_payments` and `raw_lessons` (and `inbound_lines` for the feeds) as
Parquet, runs one model or report with the default parameters, and returns
its DataFrame with the documented columns.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.config import DEFAULT_CONFIG
from hourglass.functions.dates import midnight_lit, monday_week_start
from hourglass.operators import checks, cohorts, daily, diagnostics, renewals, reports, totals
from hourglass.operators.allocation import ALLOCATION_COLUMNS, LEDGER_COLUMNS
from hourglass.operators.strict_ledger import STRICT_COLUMNS, validity_outcome
from hourglass.plans import build
from hourglass.plans.models import Models
from hourglass.session import job_folder, table_location
from hourglass.sources.scratch import Scratch
from hourglass.sources.tables import complete_version, new_version, replace_table


def _published(spark: SparkSession, source_dir: str, name: str, build_into: Callable) -> DataFrame:
    """Build a set of tables into a new version of `name` and make it the current one."""
    folder = new_version(spark, table_location(spark, name))
    result = build_into(spark, source_dir, folder)
    complete_version(spark, folder)
    return result


def _models(spark: SparkSession, source_dir: str) -> Models:
    """The model graph over `source_dir`, writing shared models to a fresh run folder."""
    return Models.from_folder(spark, source_dir, DEFAULT_CONFIG, work_dir=job_folder(spark, "run"))


# staging ---------------------------------------------------------------------


def stage_students(spark: SparkSession, source_dir: str) -> DataFrame:
    return _models(spark, source_dir).stg_students


def stage_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    return _models(spark, source_dir).stg_payments


def stage_lessons(spark: SparkSession, source_dir: str) -> DataFrame:
    return _models(spark, source_dir).stg_lessons


# cycles and students -----------------------------------------------------------


def date_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return _models(spark, source_dir).dim_date


def payment_cycles(spark: SparkSession, source_dir: str) -> DataFrame:
    return _models(spark, source_dir).cycles


def latest_cycle(spark: SparkSession, source_dir: str) -> DataFrame:
    from hourglass.operators.cycles import latest_cycle as latest

    return latest(_models(spark, source_dir).cycles)


def student_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return _models(spark, source_dir).dim_student


# allocation ----------------------------------------------------------------------


def lesson_cycle_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    return _models(spark, source_dir).matches.select(
        "lesson_id",
        "student_id",
        "booked_at",
        "hours_booked",
        "payment_rk",
        "hours_purchased",
        "price_per_hour_usd",
        "cycle_overlap_lessons",
    )


def single_cycle_allocations(spark: SparkSession, source_dir: str) -> DataFrame:
    return _models(spark, source_dir).singles.select(ALLOCATION_COLUMNS)


PAIR_COLUMNS = [
    "lesson_id",
    "student_id",
    "booked_at",
    "hours_booked",
    "cycle_a_payment_rk",
    "cycle_a_hours_purchased",
    "cycle_a_price_per_hour_usd",
    "cycle_b_payment_rk",
    "cycle_b_price_per_hour_usd",
]


def overlap_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return _models(spark, source_dir).pairs.select(PAIR_COLUMNS)


def overlap_capacity(spark: SparkSession, source_dir: str) -> DataFrame:
    return _models(spark, source_dir).capacity.select(
        *PAIR_COLUMNS,
        F.col("_capacity").cast("double").alias("cycle_a_capacity_remaining_static"),
        F.col("_before").cast("double").alias("cum_hours_before_this_lesson"),
    )


def fifo_split(spark: SparkSession, source_dir: str) -> DataFrame:
    return _models(spark, source_dir).split.select(
        "lesson_id",
        "student_id",
        "booked_at",
        "cycle_a_payment_rk",
        "cycle_b_payment_rk",
        "cycle_a_price_per_hour_usd",
        "cycle_b_price_per_hour_usd",
        "hours_from_cycle_a",
        "hours_from_cycle_b",
    )


def lesson_allocations(spark: SparkSession, source_dir: str) -> DataFrame:
    return _models(spark, source_dir).allocations.select(ALLOCATION_COLUMNS)


def lesson_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    return _models(spark, source_dir).ledger.select(LEDGER_COLUMNS)


def strict_fifo_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    return _models(spark, source_dir).strict_rows.select(STRICT_COLUMNS)


# Days for which bought hours might stay valid.
VALIDITY_DAYS = (14, 28, 42, 56, 84)


def cycle_length_scenarios(spark: SparkSession, source_dir: str) -> DataFrame:
    """Breakage and revenue of the same cycles for each number of days that hours might stay valid.

    Only cycles that would be over in every case are compared.
    """
    published = _models(spark, source_dir)
    over = F.col("valid_from") + F.make_dt_interval(F.lit(max(VALIDITY_DAYS))) <= midnight_lit(published.cfg.as_of)
    compared = published.cycles.where((F.col("hours_purchased") > 0) & over).join(published.stg_students, "student_id", "left_semi")
    rows = []
    for days in VALIDITY_DAYS:
        cfg = replace(published.cfg, cycle_days=days)
        models = Models(spark, published.raw, cfg, work_dir=job_folder(spark, f"valid_{days}_days"))
        outcome = validity_outcome(models.strict_rows, compared, cfg.commission_rate)
        rows.append(outcome.select(F.lit(days).alias("cycle_days"), "*"))
    return reduce(DataFrame.union, rows)


# daily table and its parts ---------------------------------------------------------


def cycle_day_spine(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _models(spark, source_dir)
    return daily.cycle_day_spine(m.cycles, m.cfg)


def daily_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily.daily_usage(_models(spark, source_dir).ledger)


def filled_daily_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    days = daily.expand_days(_models(spark, source_dir).profile)
    return days.select(*daily.SPINE_COLUMNS, "hours_used_that_day")


def cumulative_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    days = daily.expand_days(_models(spark, source_dir).profile)
    return days.select(*daily.SPINE_COLUMNS, "hours_used_that_day", "cumulative_hours_used")


def cycle_final_pace(spark: SparkSession, source_dir: str) -> DataFrame:
    return _models(spark, source_dir).all_cycle_facts.select(
        "student_id", "payment_rk", "final_avg_hours_per_day"
    )


def historic_pace(spark: SparkSession, source_dir: str) -> DataFrame:
    return _models(spark, source_dir).all_cycle_facts.select(
        "student_id", "payment_rk", "historic_avg_hours_per_day", "n_historic_completed_cycles"
    )


def effective_pace(spark: SparkSession, source_dir: str) -> DataFrame:
    return _models(spark, source_dir).all_days.select(
        "student_id",
        "payment_rk",
        "date_day",
        "days_elapsed_in_cycle",
        "current_cycle_avg_hours_per_day",
        "historic_avg_hours_per_day",
        "n_historic_completed_cycles",
        "prediction_source",
        "effective_avg_hours_per_day",
    )


def predicted_breakage(spark: SparkSession, source_dir: str) -> DataFrame:
    return _models(spark, source_dir).all_days.select(
        "student_id",
        "payment_rk",
        "date_day",
        "hours_purchased",
        "cumulative_hours_used",
        "predicted_hours_used_by_cycle_end",
        "predicted_breakage",
    )


def actual_breakage_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return _models(spark, source_dir).all_days.select(
        "student_id", "payment_rk", "date_day", "is_cycle_closed", "actual_breakage"
    )


def cycle_actuals(spark: SparkSession, source_dir: str) -> DataFrame:
    return _models(spark, source_dir).all_cycle_facts.select(
        "student_id", "payment_rk", "actual_breakage", "actual_breakage_usd"
    )


def trailing_breakage(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _models(spark, source_dir)
    return m.all_cycle_facts.select("student_id", "payment_rk", *daily.trailing_columns(m.cfg))


def revenue_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    return _models(spark, source_dir).all_days.select(
        "student_id",
        "payment_rk",
        "date_day",
        "commission_usd_that_day",
        "cumulative_commission_usd",
        "predicted_breakage_usd",
        "predicted_commission_usd",
        "predicted_total_revenue_usd",
        "actual_breakage_usd",
        "actual_commission_usd",
        "actual_total_revenue_usd",
    )


def breakage_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily breakage table, computed (not written)."""
    return _models(spark, source_dir).mart


# reports -------------------------------------------------------------------------


# The month the dashboard jobs report on, and the segment choice of the
# filter job.
STUDENT_SEGMENTS = ("country_code", "acquisition_channel", "persona")
REPORT_MONTH = DEFAULT_CONFIG.as_of.replace(day=1)
EXAMPLE_FILTER = reports.SegmentFilter(
    countries=("ES", "US"), personas=(), channels=("Paid", "Direct & Brand"), plan_sizes=(8, 10)
)


def as_of_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.as_of_date(_models(spark, source_dir).latest)


def filter_options(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.filter_options(_models(spark, source_dir).latest)


def segment_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = reports.segment_filter(_models(spark, source_dir).days, EXAMPLE_FILTER)
    return rows.select(
        "student_id", "payment_rk", "date_day", "country_code", "persona", "acquisition_channel", "hours_purchased"
    )


def cycle_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.cycle_snapshot(_models(spark, source_dir).latest, REPORT_MONTH)


def available_months(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.available_months(_models(spark, source_dir).latest)


def monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_trend(_models(spark, source_dir).latest)


def cohort_weeks(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.cohort_weeks(_models(spark, source_dir).latest)


def cohort_evolution(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _models(spark, source_dir)
    week = reports.default_week(m.latest)
    in_week = m.known_cycle_facts.where(monday_week_start(F.col("cycle_start_date")) == F.lit(week).cast("date"))
    return cohorts.cohort_matrix(in_week, m.cfg).drop("cohort_week")


def report_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly sums per segment combination, written as a table."""
    return replace_table(totals.report_totals(_models(spark, source_dir).latest), table_location(spark, "report_totals"))


def overview_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return totals.overview_kpis(report_totals(spark, source_dir).where(F.col("month_start") == REPORT_MONTH))


def history_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    latest = _models(spark, source_dir).latest
    return reports.history_benchmark(reports.cycle_snapshot(latest, REPORT_MONTH), latest, REPORT_MONTH)


def segment_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    month = report_totals(spark, source_dir).where(F.col("month_start") == REPORT_MONTH)
    return totals.monthly_segments(month).drop("month_start")


def monthly_kpis_all_months(spark: SparkSession, source_dir: str) -> DataFrame:
    return totals.monthly_kpis(report_totals(spark, source_dir))


def cohort_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _models(spark, source_dir)
    return cohorts.cohort_matrix(m.known_cycle_facts, m.cfg)


def monthly_segment_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return totals.monthly_segments(report_totals(spark, source_dir))


def cycle_renewal_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Renewals per segment: how many are early, punctual and late, and how late."""
    m = _models(spark, source_dir)
    gaps = renewals.renewal_gaps(m.cycles, m.dim_student.select("student_id", *STUDENT_SEGMENTS), m.cfg)
    return renewals.renewal_gaps_by_segment(Scratch(spark, "renewal_gaps").save(gaps))


# checks --------------------------------------------------------------------------


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_unique(_models(spark, source_dir).stg_lessons, "lesson_id")


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_not_null(_models(spark, source_dir).cycles, "student_id")


def check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _models(spark, source_dir)
    return checks.check_relationships(m.cycles, "student_id", m.dim_student, "student_id").select(
        "payment_id", "student_id", "valid_from"
    )


def check_unique_combination(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_unique_combination(_models(spark, source_dir).ledger, ["lesson_id", "payment_rk"])


def check_expression(spark: SparkSession, source_dir: str) -> DataFrame:
    ledger = _models(spark, source_dir).ledger.select(LEDGER_COLUMNS)
    return checks.check_expression(ledger, F.col("remaining_cycle_hours") >= 0)


def check_max_occurrences(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_max_occurrences(_models(spark, source_dir).ledger, "lesson_id", 2)


def mart_properties(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _models(spark, source_dir)
    return checks.mart_properties(m.days, m.cfg.trailing_cycles)


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return build.quality_report_for(spark, source_dir, job_folder(spark, "quality_report"))


# diagnostics ---------------------------------------------------------------------


def lesson_cover_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return diagnostics.lesson_cover_profile(_models(spark, source_dir).matches)


def uncovered_lessons(spark: SparkSession, source_dir: str) -> DataFrame:
    return diagnostics.uncovered_lessons(_models(spark, source_dir).matches)


def split_lesson_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _models(spark, source_dir)
    return diagnostics.split_lesson_reconciliation(m.ledger, m.matches)


def overdrawn_cycles(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _models(spark, source_dir)
    return diagnostics.overdrawn_cycles(m.ledger, m.cycles)


def end_date_lessons(spark: SparkSession, source_dir: str) -> DataFrame:
    return diagnostics.end_date_lessons(_models(spark, source_dir).ledger)


def forecast_error_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return diagnostics.forecast_error_by_day(_models(spark, source_dir).days)


def daily_revenue_and_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Commission, breakage and the value of unused prepaid hours by calendar day."""
    m = _models(spark, source_dir)
    return totals.daily_balance(daily.breakage_days(m.known_cycle_facts, m.cfg), m.latest)


def student_lifetime_breakage(spark: SparkSession, source_dir: str) -> DataFrame:
    return diagnostics.student_lifetime_breakage(_models(spark, source_dir).latest)


# builds ----------------------------------------------------------------------------


def build_core_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return _published(spark, source_dir, "core_tables", build.build_core_tables)


def dashboard_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """The report set of one page view (the as-of month, example filters) as one table."""
    mart = _models(spark, source_dir).mart_by_month
    return reports.report_bundle(reports.report_set(mart, REPORT_MONTH, EXAMPLE_FILTER))


def build_breakage_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    return _published(spark, source_dir, "breakage_mart", build.build_breakage_mart)


def build_all_models(spark: SparkSession, source_dir: str) -> DataFrame:
    return _published(spark, source_dir, "all_models", build.build_all_models)


def clean_breakage_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Breakage by month as published, and as rebuilt from rows that break no assertion and without overdrawn cycles."""
    from hourglass.plans.clean import build_clean_breakage

    published = _models(spark, source_dir)
    clean = _published(spark, source_dir, "clean_breakage", lambda _, __, folder: build_clean_breakage(spark, published.raw, folder))
    return totals.monthly_changes(published.latest, clean, ("published", "clean"))


def publish_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    return replace_table(_models(spark, source_dir).cycles, table_location(spark, "fct_student_paid_hours"))


# delivered files -------------------------------------------------------------------


def _inbound(spark: SparkSession, source_dir: str) -> DataFrame:
    from hourglass.sources.raw import read_table

    return read_table(spark, source_dir, "inbound_lines")


def _load_files(spark: SparkSession, source_dir: str, kind: str) -> tuple[DataFrame, DataFrame]:
    """Parse delivered lines of one kind; write valid rows and quarantine, return both read back."""
    from hourglass.sources import delivered

    lines = _inbound(spark, source_dir)
    parsed = delivered.parse_lesson_lines(lines) if kind == "lessons" else delivered.parse_payment_lines(lines)
    valid = replace_table(parsed.valid, table_location(spark, f"delivered_{kind}"))
    quarantine = replace_table(parsed.quarantine, table_location(spark, f"quarantined_{kind}"))
    return valid, quarantine


def load_lesson_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load_files(spark, source_dir, "lessons")[0]


def load_payment_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load_files(spark, source_dir, "payments")[0]


def feed_upsert_lessons(spark: SparkSession, source_dir: str) -> DataFrame:
    from hourglass.operators import feeds
    from hourglass.sources.raw import read_table

    valid, _ = _load_files(spark, source_dir, "lessons")
    merged = feeds.upsert_lessons(read_table(spark, source_dir, "raw_lessons"), valid)
    return replace_table(merged, table_location(spark, "raw_lessons"))


def lesson_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each lesson, stored as a table, with the delivered line that brought it."""
    from hourglass.operators import feeds
    from hourglass.sources.raw import read_table

    valid, _ = _load_files(spark, source_dir, "lessons")
    versions = feeds.lesson_versions(read_table(spark, source_dir, "raw_lessons"), valid)
    return replace_table(versions, table_location(spark, "lesson_history"))


def feed_upsert_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    from hourglass.operators import feeds
    from hourglass.sources.raw import read_table

    valid, _ = _load_files(spark, source_dir, "payments")
    merged = feeds.upsert_payments(read_table(spark, source_dir, "raw_payments"), valid)
    return replace_table(merged, table_location(spark, "raw_payments"))


def delivery_refresh(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Bring the daily table up to date with the delivered files; how each month's breakage changed.

    To go on after a stop, pass the `folder` of the run that stopped.
    """
    from hourglass.plans.refresh import refresh_breakage
    from hourglass.sources.raw import read_raw_tables

    lessons, payments = (_load_files(spark, source_dir, kind)[0] for kind in ("lessons", "payments"))
    folder = folder or job_folder(spark, "delivery_refresh")
    done = refresh_breakage(spark, read_raw_tables(spark, source_dir), lessons, payments, folder, table_location(spark, "student_breakage_daily"))
    return totals.monthly_changes(done.latest_before, done.latest_after)


# approximations, replay and backtest -----------------------------------------------


def approx_distinct_students_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    from hourglass.operators import sketches

    return sketches.approx_distinct_students_by_segment(_models(spark, source_dir).latest)


def approx_breakage_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    from hourglass.operators import sketches

    return sketches.approx_breakage_quantiles(_models(spark, source_dir).latest)


def approx_top_students_by_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    from hourglass.operators import sketches
    from hourglass.sources.raw import read_table

    return sketches.top_students_by_hours(read_table(spark, source_dir, "raw_lessons"))


# Reporting dates of the replay: every month end from the first month of
# payments to the month before the reporting date, then the reporting date.
REPLAY_FIRST_MONTH = DEFAULT_CONFIG.as_of.replace(year=DEFAULT_CONFIG.as_of.year - 1, month=3, day=1)


def replay_dates() -> list:
    import datetime as dt

    from hourglass.operators.backtest import month_end_dates

    last_month_end = DEFAULT_CONFIG.as_of.replace(day=1) - dt.timedelta(days=1)
    return month_end_dates(REPLAY_FIRST_MONTH, last_month_end) + [DEFAULT_CONFIG.as_of]


def subscriber_movement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Students who became active, came back or lapsed between month ends, by acquisition channel."""
    m = _models(spark, source_dir)
    return renewals.subscriber_movement(m.raw.students, m.cycles, replay_dates())


def as_of_replay_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    from hourglass.operators import backtest

    m = _models(spark, source_dir)
    known = m.dim_student.select("student_id")
    profile = m.profile.join(known, "student_id", "left_semi")
    return backtest.as_of_replay(profile, replay_dates(), m.cfg)


def point_in_time_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    from hourglass.operators import backtest

    m = _models(spark, source_dir)
    return backtest.point_in_time_backtest(m.known_cycle_facts, m.cfg)


def pace_switch_tuning(spark: SparkSession, source_dir: str) -> DataFrame:
    """The forecast's error for each day of cycle on which the pace rule could switch."""
    from hourglass.operators import backtest

    m = _models(spark, source_dir)
    return backtest.pace_switch_tuning(m.known_cycle_facts, m.cfg)


# database export and learned forecast ----------------------------------------------


def jdbc_mart_roundtrip(spark: SparkSession, source_dir: str, url: str | None = None) -> DataFrame:
    """Export the daily table over JDBC and read it back.

    Without a URL the database is a private in-memory Derby database inside
    this process; pass a real database URL to export elsewhere.
    """
    from hourglass.sources import jdbc

    mart = _models(spark, source_dir).mart
    driver = jdbc.DERBY_DRIVER if url is None else None
    return jdbc.jdbc_roundtrip(
        mart, url or jdbc.embedded_derby_url(), "student_breakage_daily", driver, key="student_id"
    )


def learned_breakage_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    from hourglass.operators import forecast

    return forecast.learned_breakage_forecast(_models(spark, source_dir).mart)
