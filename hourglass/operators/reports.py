"""Reports over the daily breakage table.

All reports read the daily table and reduce it with distributed
aggregations.  "Latest row of a cycle" is a `max_by` aggregation, which
combines map-side, instead of a window that would shuffle every day row.
Scalars taken from the data (the reports' today, the default month) come
from small aggregates joined on a constant key, never from the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourglass.functions.dates import date_lit, monday_week_start
from hourglass.operators.daily import END_MONTH

SNAPSHOT_COLUMNS = [
    "student_id",
    "payment_rk",
    "date_day",
    "is_cycle_closed",
    "hours_purchased",
    "price_per_hour_usd",
    "country_code",
    "persona",
    "acquisition_channel",
    "is_new_student",
    "predicted_breakage_usd",
    "predicted_commission_usd",
    "predicted_total_revenue_usd",
    "actual_breakage_usd",
    "actual_commission_usd",
    "actual_total_revenue_usd",
    "avg_actual_breakage_usd_last_1_cycle",
    "avg_actual_breakage_usd_last_3_cycles",
    "avg_actual_breakage_usd_last_6_cycles",
]

KPI_COLUMNS = [
    "actual_breakage_usd",
    "estimated_breakage_usd",
    "total_breakage_usd",
    "total_commission_usd",
    "total_revenue_usd",
    "n_cycles",
    "n_closed_cycles",
    "n_open_cycles",
]

SEGMENT_DIMENSIONS = ["persona", "country_code", "acquisition_channel", "hours_purchased", "is_new_student"]


@dataclass(frozen=True)
class SegmentFilter:
    """Chosen segment values; an empty list sets no condition."""

    countries: Sequence[str] = field(default_factory=tuple)
    personas: Sequence[str] = field(default_factory=tuple)
    channels: Sequence[str] = field(default_factory=tuple)
    plan_sizes: Sequence[float] = field(default_factory=tuple)


def month_bounds(month: dt.date) -> tuple[dt.date, dt.date]:
    start = month.replace(day=1)
    nxt = (start.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return start, nxt - dt.timedelta(days=1)


def _one(df: DataFrame) -> DataFrame:
    return df.withColumn("_one", F.lit(1))


# ------------------------------------------------------------------------------
# Selectors and filters
# ------------------------------------------------------------------------------


def as_of_date(mart: DataFrame) -> DataFrame:
    """The reports' today: the latest day in the table."""
    return mart.agg(F.max("date_day").alias("as_of_date"))


def filter_options(mart: DataFrame) -> DataFrame:
    """Sorted distinct non-NULL values of the four segment filters."""
    hours = F.col("hours_purchased")
    entries = F.array(
        F.struct(F.lit("country_code").alias("dimension"), F.col("country_code").alias("value"), F.lit(None).cast("decimal(12,2)").alias("num")),
        F.struct(F.lit("persona").alias("dimension"), F.col("persona").alias("value"), F.lit(None).cast("decimal(12,2)").alias("num")),
        F.struct(F.lit("acquisition_channel").alias("dimension"), F.col("acquisition_channel").alias("value"), F.lit(None).cast("decimal(12,2)").alias("num")),
        F.struct(F.lit("hours_purchased").alias("dimension"), hours.cast("string").alias("value"), hours.alias("num")),
    )
    values = (
        mart.select(F.inline(entries))
        .where(F.col("value").isNotNull())
        .distinct()
    )
    w = Window.partitionBy("dimension").orderBy(F.col("num").asc_nulls_last(), F.col("value"))
    return values.select("dimension", "value", F.row_number().over(w).cast("int").alias("rank"))


def segment_filter(df: DataFrame, filters: SegmentFilter) -> DataFrame:
    """Rows matching every non-empty choice; NULL never matches a choice."""
    conds: list[Column] = []
    for col, values in (
        ("country_code", filters.countries),
        ("persona", filters.personas),
        ("acquisition_channel", filters.channels),
        ("hours_purchased", filters.plan_sizes),
    ):
        if values:
            conds.append(F.col(col).isin(list(values)))
    for cond in conds:
        df = df.where(cond)
    return df


def latest_rows(mart: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each cycle's row with the latest day, reduced map-side with `max_by`."""
    row = F.struct(*[c for c in columns if c not in ("student_id", "payment_rk")])
    return (
        mart.groupBy("student_id", "payment_rk")
        .agg(F.max_by(row, "date_day").alias("_r"))
        .select("student_id", "payment_rk", "_r.*")
    )


def _snapshot_source(mart: DataFrame) -> DataFrame:
    return mart.withColumn("is_new_student", F.col("payment_rk") == 1)


def cycle_snapshot(
    mart: DataFrame, month: dt.date, filters: SegmentFilter = SegmentFilter()
) -> DataFrame:
    """Latest row of every cycle whose (exclusive) end date is in `month`.

    Of a table that is stored by month of cycle end, only that month is read.
    """
    start, end = month_bounds(month)
    if END_MONTH in mart.columns:
        mart = mart.where(F.col(END_MONTH) == date_lit(start))
    rows = segment_filter(mart, filters).where(
        F.col("cycle_end_date").between(date_lit(start), date_lit(end))
    )
    return latest_rows(_snapshot_source(rows), SNAPSHOT_COLUMNS).select(SNAPSHOT_COLUMNS)


def all_month_snapshots(mart: DataFrame, filters: SegmentFilter = SegmentFilter()) -> DataFrame:
    """Latest row of every cycle, tagged with the month of its end date."""
    cols = SNAPSHOT_COLUMNS + ["cycle_end_date", "cycle_start_date"]
    snap = latest_rows(_snapshot_source(segment_filter(mart, filters)), cols)
    return snap.withColumn("month_start", F.trunc("cycle_end_date", "month"))


def available_months(mart: DataFrame) -> DataFrame:
    """Months holding some cycle end; the as-of month is the default, else the latest."""
    months = mart.groupBy(F.trunc("cycle_end_date", "month").alias("month_start")).agg(
        F.max("date_day").alias("_max_day")
    )
    everything = Window.partitionBy()
    as_of_month = F.trunc(F.max("_max_day").over(everything), "month")
    has_as_of = F.max((F.col("month_start") == as_of_month).cast("int")).over(everything) == 1
    latest = F.max("month_start").over(everything)
    default = F.when(has_as_of, F.col("month_start") == as_of_month).otherwise(F.col("month_start") == latest)
    return months.select(
        "month_start", F.last_day("month_start").alias("month_end"), default.alias("is_default")
    )


def default_month(mart: DataFrame) -> DataFrame:
    return available_months(mart).where("is_default").select("month_start")


def cohort_weeks(mart: DataFrame) -> DataFrame:
    """Monday weeks of cycle starts; the fifth from last is the default, else the first."""
    weeks = mart.select(monday_week_start(F.col("cycle_start_date")).alias("cohort_week")).distinct()
    everything = Window.partitionBy()
    from_last = F.row_number().over(Window.partitionBy().orderBy(F.col("cohort_week").desc()))
    n = F.count("*").over(everything)
    first = F.min("cohort_week").over(everything)
    ranked = weeks.select("cohort_week", from_last.alias("_from_last"), n.alias("_n"), first.alias("_first"))
    default = F.when(F.col("_n") >= 5, F.col("_from_last") == 5).otherwise(F.col("cohort_week") == F.col("_first"))
    return ranked.select("cohort_week", default.alias("is_default"))


# ------------------------------------------------------------------------------
# Month reports
# ------------------------------------------------------------------------------


def _kpi_aggs() -> list[Column]:
    closed = F.col("is_cycle_closed")
    open_ = ~closed

    def total(expr: Column) -> Column:
        return F.coalesce(F.sum(expr), F.lit(0.0))

    actual = total(F.when(closed, F.col("actual_breakage_usd")))
    estimated = total(F.when(open_, F.col("predicted_breakage_usd")))
    commission = total(
        F.when(closed, F.col("actual_commission_usd")).otherwise(F.col("predicted_commission_usd"))
    )
    revenue = total(
        F.when(closed, F.col("actual_total_revenue_usd")).otherwise(F.col("predicted_total_revenue_usd"))
    )
    return [
        actual.alias("actual_breakage_usd"),
        estimated.alias("estimated_breakage_usd"),
        (actual + estimated).alias("total_breakage_usd"),
        commission.alias("total_commission_usd"),
        revenue.alias("total_revenue_usd"),
        F.count("*").alias("n_cycles"),
        F.count_if(closed).alias("n_closed_cycles"),
        F.count_if(open_).alias("n_open_cycles"),
    ]


def overview_kpis(snapshot: DataFrame) -> DataFrame:
    """Headline figures of a snapshot; an empty snapshot gives zeros."""
    return snapshot.agg(*_kpi_aggs())


def monthly_kpis_all_months(mart: DataFrame) -> DataFrame:
    """The headline figures of every month's snapshot in one aggregation."""
    return all_month_snapshots(mart).groupBy("month_start").agg(*_kpi_aggs())


def history_benchmark(snapshot: DataFrame, mart: DataFrame, month: dt.date) -> DataFrame:
    """Estimate per open cycle (only for the as-of month) against trailing averages."""
    month_start_lit = date_lit(month.replace(day=1))
    figures = _one(
        snapshot.agg(
            F.avg(F.when(~F.col("is_cycle_closed"), F.col("predicted_breakage_usd"))).alias("_est"),
            F.avg("avg_actual_breakage_usd_last_1_cycle").alias("avg_breakage_usd_last_1_cycle"),
            F.avg("avg_actual_breakage_usd_last_3_cycles").alias("avg_breakage_usd_last_3_cycles"),
            F.avg("avg_actual_breakage_usd_last_6_cycles").alias("avg_breakage_usd_last_6_cycles"),
        )
    )
    today = _one(as_of_date(mart))
    is_current = F.trunc("as_of_date", "month") == month_start_lit
    return figures.join(today, "_one").select(
        F.when(is_current, F.col("_est")).alias("est_breakage_per_open_cycle_usd"),
        "avg_breakage_usd_last_1_cycle",
        "avg_breakage_usd_last_3_cycles",
        "avg_breakage_usd_last_6_cycles",
    )


def monthly_trend(mart: DataFrame, today: dt.date | None = None) -> DataFrame:
    """Breakage dollars per month of cycle end, actual where known, up to the month of `today`.

    Without `today` it is the latest day of `mart`; pass it where `mart` has
    only some segments, which may have no row on that day.
    """
    snap = all_month_snapshots(mart)
    per_month = snap.groupBy("month_start").agg(
        F.sum(F.coalesce(F.col("actual_breakage_usd"), F.col("predicted_breakage_usd"))).alias(
            "total_breakage_usd"
        ),
        F.count("*").alias("n_cycles"),
        F.max("date_day").alias("_max_day"),
    )
    latest = F.max("_max_day").over(Window.partitionBy()) if today is None else F.lit(today)
    as_of_month = F.trunc(latest, "month")
    with_month = per_month.withColumn("_as_of_month", as_of_month)
    return with_month.where(F.col("month_start") <= F.col("_as_of_month")).select(
        F.col("month_start").alias("breakage_month"),
        "total_breakage_usd",
        "n_cycles",
        (F.col("month_start") == F.col("_as_of_month")).alias("is_current_month"),
    )


def segment_labels(rows: DataFrame) -> DataFrame:
    """Each row once per dimension it has a value for, with `dimension` and the value's label as `segment`."""
    hours_text = F.regexp_replace(
        F.regexp_replace(F.col("hours_purchased").cast("string"), r"(\.\d*?)0+$", "$1"), r"\.$", ""
    )
    entries = F.array(
        F.struct(F.lit("persona").alias("dimension"), F.col("persona").alias("segment")),
        F.struct(F.lit("country_code").alias("dimension"), F.col("country_code").alias("segment")),
        F.struct(F.lit("acquisition_channel").alias("dimension"), F.col("acquisition_channel").alias("segment")),
        F.struct(F.lit("hours_purchased").alias("dimension"), F.concat(hours_text, F.lit(" hrs")).alias("segment")),
        F.struct(
            F.lit("is_new_student").alias("dimension"),
            F.when(F.col("is_new_student"), F.lit("New"))
            .when(~F.col("is_new_student"), F.lit("Renewing"))
            .alias("segment"),
        ),
    )
    return rows.select("*", F.inline(entries)).where(F.col("segment").isNotNull())


def _segment_aggs() -> list[Column]:
    purchased = (F.col("hours_purchased") * F.col("price_per_hour_usd")).cast("double")
    return [
        F.avg("actual_breakage_usd").alias("avg_breakage_usd"),
        F.try_divide(F.sum("actual_breakage_usd"), F.sum(purchased)).alias("avg_breakage_pct"),
        F.count("*").alias("n_cycles"),
    ]


def with_segment_rank(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `segment_rank`, 1 for the highest average breakage among rows with equal `keys`."""
    w = Window.partitionBy(*keys).orderBy(F.col("avg_breakage_usd").desc_nulls_last())
    rank = F.when(F.col("avg_breakage_usd").isNull(), F.lit(1)).otherwise(F.rank().over(w))
    return df.withColumn("segment_rank", rank.cast("int"))


def segment_breakdown(snapshot: DataFrame) -> DataFrame:
    """Closed-cycle breakage by persona, country, channel, plan size and new/renewing."""
    grouped = segment_labels(snapshot.where("is_cycle_closed")).groupBy("dimension", "segment").agg(*_segment_aggs())
    return with_segment_rank(grouped, ["dimension"]).select(
        "dimension", "segment", "avg_breakage_usd", "avg_breakage_pct", "n_cycles", "segment_rank"
    )


def monthly_segment_trend(mart: DataFrame) -> DataFrame:
    """Segment breakdown of every month's snapshot."""
    entries = segment_labels(all_month_snapshots(mart).where("is_cycle_closed"))
    grouped = entries.groupBy("month_start", "dimension", "segment").agg(*_segment_aggs())
    return with_segment_rank(grouped, ["month_start", "dimension"]).select(
        "month_start", "dimension", "segment", "avg_breakage_usd", "avg_breakage_pct", "n_cycles", "segment_rank"
    )


# ------------------------------------------------------------------------------
# Cohorts
# ------------------------------------------------------------------------------


def _cohort_aggs() -> list[Column]:
    # The daily table has one row per cycle and day, so within one cohort week
    # and day the row count is the number of distinct cycles.
    return [
        F.avg("predicted_breakage_usd").alias("avg_predicted_breakage_usd"),
        F.avg(F.when(F.col("is_cycle_closed"), F.col("actual_breakage_usd"))).alias("avg_actual_breakage_usd"),
        F.count("*").alias("n_cycles"),
    ]


def cohort_matrix(mart: DataFrame) -> DataFrame:
    """Mean predicted and actual breakage dollars by start week and day of cycle."""
    grouped = mart.groupBy(
        monday_week_start(F.col("cycle_start_date")).alias("cohort_week"), "days_elapsed_in_cycle"
    ).agg(*_cohort_aggs())
    size = F.max("n_cycles").over(Window.partitionBy("cohort_week"))
    return grouped.select(
        "cohort_week",
        "days_elapsed_in_cycle",
        "avg_predicted_breakage_usd",
        "avg_actual_breakage_usd",
        "n_cycles",
        size.alias("cohort_size"),
    )


def default_week(mart: DataFrame) -> dt.date | None:
    """The week marked in `cohort_weeks`; None for an empty table."""
    row = cohort_weeks(mart).where("is_default").first()
    return row and row.cohort_week


def cohort_evolution(mart: DataFrame, week: dt.date | None = None) -> DataFrame:
    """One cohort week's evolution; by default the week marked in `cohort_weeks`."""
    chosen = F.lit(week or default_week(mart)).cast("date")
    rows = mart.where(monday_week_start(F.col("cycle_start_date")) == chosen)
    grouped = rows.groupBy("days_elapsed_in_cycle").agg(*_cohort_aggs())
    size = F.max("n_cycles").over(Window.partitionBy())
    return grouped.select(
        "days_elapsed_in_cycle",
        "avg_predicted_breakage_usd",
        "avg_actual_breakage_usd",
        "n_cycles",
        size.alias("cohort_size"),
    )


# ------------------------------------------------------------------------------
# The report set of one page view
# ------------------------------------------------------------------------------


def report_set(
    mart: DataFrame, month: dt.date, filters: SegmentFilter = SegmentFilter()
) -> dict[str, DataFrame]:
    """Every report of one page view: a month and segment choices.

    The as-of date, the filter options and the choice of months and weeks
    describe the whole table; every other report reads only the rows that match
    the filters.  The month's
    snapshot is shared by the KPIs, the benchmark and the segments.
    """
    rows = segment_filter(mart, filters)
    snapshot = cycle_snapshot(rows, month)
    return {
        "as_of_date": as_of_date(mart),
        "filter_options": filter_options(mart),
        "available_months": available_months(mart),
        "cycle_snapshot": snapshot,
        "overview_kpis": overview_kpis(snapshot),
        "history_benchmark": history_benchmark(snapshot, mart, month),
        "monthly_trend": monthly_trend(rows, as_of_date(mart).first().as_of_date),
        "cohort_weeks": cohort_weeks(mart),
        "cohort_evolution": cohort_evolution(rows, default_week(mart)),
        "segment_breakdown": segment_breakdown(snapshot),
    }


def report_bundle(reports_by_name: dict[str, DataFrame]) -> DataFrame:
    """All reports as one table of (report, row as JSON).

    Each report keeps its own columns inside the JSON text, so one result
    carries a whole page view.  No report is numbered or sorted here: the
    snapshot grows with the business, and ordering it would gather it into
    one task; a reader sorts what it displays.
    """
    parts = [
        df.select(F.lit(name).alias("report"), F.to_json(F.struct(*df.columns)).alias("row"))
        for name, df in reports_by_name.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
