"""The daily breakage table: one row per cycle and day.

Plan shape.  The day table is about 28 times larger than the cycle table, so
everything that needs a shuffle happens at cycle grain and the fan-out to
days is the last step:

* the ledger is summed per (cycle, booking day) with a map-side partial
  aggregation, then gathered by student into small day -> hours maps (at most
  one entry per day of a cycle);
* from that map follow the cycle's largest running total, final pace and actual
  breakage, before any fan-out;
* history (mean final pace of earlier closed cycles) and trailing averages are
  windows over a student's cycles, one small row per payment, and student
  attributes join in the same partitioning, so one shuffle serves all three;
* only then the day list, the filled daily usage and its running total become
  arrays, one `posexplode` produces the day rows and every day column is plain
  arithmetic on that row.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourglass.config import BreakageConfig
from hourglass.functions.dates import date_lit, midnight_lit, month_end, month_start, sunday_week_start

DAY_HOURS = "decimal(18,2)"

SPINE_COLUMNS = [
    "student_id",
    "payment_rk",
    "hours_purchased",
    "price_per_hour_usd",
    "cycle_start_date",
    "cycle_end_date",
    "is_cycle_closed",
    "date_day",
    "week_start_date",
    "week_end_date",
    "month_start_date",
    "month_end_date",
    "days_elapsed_in_cycle",
    "total_cycle_days",
]

MART_COLUMNS = [
    "student_id",
    "payment_rk",
    "date_day",
    "week_start_date",
    "week_end_date",
    "month_start_date",
    "month_end_date",
    "days_elapsed_in_cycle",
    "total_cycle_days",
    "cycle_start_date",
    "cycle_end_date",
    "is_cycle_closed",
    "hours_purchased",
    "price_per_hour_usd",
    "hours_used_that_day",
    "cumulative_hours_used",
    "current_cycle_avg_hours_per_day",
    "historic_avg_hours_per_day",
    "n_historic_completed_cycles",
    "prediction_source",
    "predicted_hours_used_by_cycle_end",
    "predicted_breakage",
    "actual_breakage",
    "country_code",
    "acquisition_channel",
    "persona",
    "first_subject",
    "commission_usd_that_day",
    "cumulative_commission_usd",
    "predicted_breakage_usd",
    "predicted_commission_usd",
    "predicted_total_revenue_usd",
    "actual_breakage_usd",
    "actual_commission_usd",
    "actual_total_revenue_usd",
    "avg_actual_breakage_last_1_cycle",
    "avg_actual_breakage_usd_last_1_cycle",
    "avg_actual_breakage_last_3_cycles",
    "avg_actual_breakage_usd_last_3_cycles",
    "avg_actual_breakage_last_6_cycles",
    "avg_actual_breakage_usd_last_6_cycles",
]

# The month in which a cycle ends; the stored daily table is partitioned by it.
END_MONTH = "cycle_end_month"

STUDENT_ATTRIBUTES = ["country_code", "acquisition_channel", "persona", "first_subject"]


def trailing_columns(cfg: BreakageConfig) -> list[str]:
    out = []
    for n in cfg.trailing_cycles:
        unit = "cycle" if n == 1 else "cycles"
        out += [f"avg_actual_breakage_last_{n}_{unit}", f"avg_actual_breakage_usd_last_{n}_{unit}"]
    return out


def _rate(cfg: BreakageConfig) -> Column:
    return F.lit(Decimal(str(cfg.commission_rate)))


# --------------------------------------------------------------------------
# Cycle grain
# --------------------------------------------------------------------------


def with_spine_bounds(cycles: DataFrame, cfg: BreakageConfig) -> DataFrame:
    """Add the cycle's calendar dates, day range and closure; keep cycles with days.

    Days run from the start date to the day before the end date, capped at
    `as_of` and kept within the calendar.  A cycle is closed when `valid_to`
    is at or before `as_of` at midnight.
    """
    start = F.to_date("valid_from")
    end = F.to_date("valid_to")
    out = cycles.withColumns(
        {
            "cycle_start_date": start,
            "cycle_end_date": end,
            "_first_day": F.greatest(start, date_lit(cfg.calendar_start)),
            "_last_day": F.least(F.date_sub(end, 1), date_lit(cfg.as_of), date_lit(cfg.calendar_end)),
            "is_cycle_closed": F.col("valid_to") <= midnight_lit(cfg.as_of),
            "total_cycle_days": F.greatest(F.datediff(end, start), F.lit(1)).cast("int"),
        }
    )
    return out.where(F.col("_first_day") <= F.col("_last_day"))


def daily_usage(ledger: DataFrame) -> DataFrame:
    """Allocated hours per cycle and booking date (all dates, spine or not)."""
    return (
        ledger.groupBy("student_id", "payment_rk", F.to_date("booked_at").alias("date_day"))
        .agg(F.sum("hours_allocated").alias("_hours"))
        .select(
            "student_id",
            "payment_rk",
            "date_day",
            F.col("_hours").cast("double").alias("hours_used_that_day"),
        )
    )


def _student_usage(ledger: DataFrame, cfg: BreakageConfig) -> DataFrame:
    """Per student, `_usage`: the payment rank, spine day and allocated hours of all days with lessons.

    Only days with ledger rows are in it.  Lessons are first summed by day, so
    what a student's row holds is bounded by cycles and days, not by lessons.
    """
    bounded = with_spine_bounds(ledger, cfg).where(
        F.to_date("booked_at").between(F.col("_first_day"), F.col("_last_day"))
    )
    per_day = bounded.groupBy("student_id", "payment_rk", F.to_date("booked_at").alias("_day")).agg(
        F.sum("hours_allocated").cast(DAY_HOURS).alias("_hours")
    )
    return per_day.repartition("student_id").groupBy("student_id").agg(F.collect_list(F.struct("payment_rk", "_day", "_hours")).alias("_usage"))


def cycle_usage(cycles: DataFrame, ledger: DataFrame, cfg: BreakageConfig) -> DataFrame:
    """Cycles that have day rows, with their hours by day and `_max_cum`, the largest running total.

    `_usage_map` holds only days with lessons, so these rows stay small while they
    are shuffled; `with_day_arrays` adds the quiet days.
    """
    joined = with_spine_bounds(cycles, cfg).join(_student_usage(ledger, cfg), "student_id", "left")
    own_days = F.filter("_usage", lambda day: day["payment_rk"] == F.col("payment_rk"))
    usage_map = F.map_from_entries(F.transform(own_days, lambda day: F.struct(day["_day"], day["_hours"])))
    joined = joined.withColumn("_usage_map", usage_map).drop("_usage")
    zero = f"cast(0 as {DAY_HOURS})"
    # Before the first lesson the running total is 0, unless that lesson is on the first day.
    start = f"named_struct('cum', {zero}, 'most', if(map_contains_key(_usage_map, _first_day), null, {zero}))"
    grown = f"cast(acc.cum + coalesce(x.value, {zero}) as {DAY_HOURS})"
    most = f"aggregate(array_sort(map_entries(_usage_map)), {start}, (acc, x) -> named_struct('cum', {grown}, 'most', greatest(acc.most, {grown})), acc -> acc.most)"
    return joined.withColumn("_max_cum", F.coalesce(F.expr(most), F.expr(zero)))


def with_day_arrays(facts: DataFrame) -> DataFrame:
    """Add per-day usage arrays and their running totals.

    `_days`, `_use` and `_cum` are aligned arrays over the cycle's days;
    quiet days hold 0.
    """
    zero = f"cast(0 as {DAY_HOURS})"
    return (
        facts.withColumn("_days", F.sequence("_first_day", "_last_day"))
        .withColumn("_use", F.expr(f"transform(_days, d -> coalesce(try_element_at(_usage_map, d), {zero}))"))
        .withColumn(
            "_cum",
            F.expr(
                f"aggregate(_use, cast(array() as array<{DAY_HOURS}>), "
                f"(acc, x) -> array_append(acc, cast(coalesce(try_element_at(acc, -1), {zero}) + x as {DAY_HOURS})))"
            ),
        )
    )


def cycle_usage_profile(cycles: DataFrame, ledger: DataFrame, cfg: BreakageConfig) -> DataFrame:
    """Cycles that have day rows, with the arrays of `with_day_arrays`."""
    return with_day_arrays(cycle_usage(cycles, ledger, cfg))


def with_cycle_outcomes(usage: DataFrame, cfg: BreakageConfig) -> DataFrame:
    """Add final pace, actual breakage, history and trailing averages per cycle."""
    closed = F.col("is_cycle_closed")
    hours = F.col("hours_purchased")
    actual_dec = F.when(closed, F.greatest(F.lit(0), hours - F.col("_max_cum")))
    out = usage.withColumns(
        {
            "final_avg_hours_per_day": F.when(
                closed, F.col("_max_cum").cast("double") / F.col("total_cycle_days")
            ),
            "_actual_dec": actual_dec,
        }
    ).withColumns(
        {
            "actual_breakage": F.col("_actual_dec").cast("double"),
            "actual_breakage_usd": (F.col("_actual_dec") * F.col("price_per_hour_usd")).cast("double"),
        }
    )
    return with_trailing_breakage(with_historic_pace(out), cfg)


def with_historic_pace(facts: DataFrame) -> DataFrame:
    """Mean final pace of the student's earlier cycles that are closed, and their count.

    Cycles without a student form one group.
    """
    earlier = Window.partitionBy("student_id").orderBy("payment_rk").rowsBetween(Window.unboundedPreceding, -1)
    pace = F.col("final_avg_hours_per_day")
    return facts.withColumns(
        {
            "historic_avg_hours_per_day": F.avg(pace).over(earlier),
            "n_historic_completed_cycles": F.count(pace).over(earlier),
        }
    )


def with_trailing_breakage(facts: DataFrame, cfg: BreakageConfig) -> DataFrame:
    """Mean actual breakage of each cycle's previous 1, 3 and 6 cycles; never partial.

    Averages are set only when all N predecessors exist and have an actual
    breakage.  The cycles with day rows are a contiguous run of a student's
    ranks, so "the previous N" is the N rows before.
    """
    averages = {}
    for n in cfg.trailing_cycles:
        previous = Window.partitionBy("student_id").orderBy("payment_rk").rowsBetween(-n, -1)
        complete = F.count("actual_breakage").over(previous) == n
        unit = "cycle" if n == 1 else "cycles"
        for measure in ("actual_breakage", "actual_breakage_usd"):
            averages[f"avg_{measure}_last_{n}_{unit}"] = F.when(complete, F.avg(measure).over(previous))
    return facts.withColumns(averages)


def cycle_facts(
    cycles: DataFrame,
    ledger: DataFrame,
    cfg: BreakageConfig,
    students: DataFrame | None = None,
) -> DataFrame:
    """All cycle-grain inputs of the daily table; with `students`, only their cycles."""
    facts = with_cycle_outcomes(cycle_usage(cycles, ledger, cfg), cfg)
    if students is not None:
        facts = attach_students(facts, students)
    return with_day_arrays(facts)


def attach_students(facts: DataFrame, students: DataFrame) -> DataFrame:
    """Keep cycles of known students and add their attributes, at cycle grain.

    The student table grows with the business, so the join is left to the
    planner: adaptive execution broadcasts it only when its measured size is
    under the broadcast threshold, and shuffles both sides otherwise.
    """
    return facts.join(students.select("student_id", *STUDENT_ATTRIBUTES), "student_id")


# --------------------------------------------------------------------------
# Day grain
# --------------------------------------------------------------------------


def expand_days(facts: DataFrame) -> DataFrame:
    """Fan each cycle out to its day rows with usage and running totals."""
    exploded = facts.select("*", F.posexplode(F.arrays_zip("_days", "_use", "_cum")).alias("_pos", "_z"))
    return _day_columns(exploded, F.col("_z._days"), F.col("_z._use"), F.col("_z._cum"))


def latest_day(facts: DataFrame) -> DataFrame:
    """Each cycle at its latest day, from its hours by day without making its day rows."""
    zero = f"cast(0 as {DAY_HOURS})"
    use = F.expr(f"coalesce(try_element_at(_usage_map, _last_day), {zero})")
    cum = F.expr(f"coalesce(aggregate(map_values(_usage_map), {zero}, (acc, x) -> cast(acc + coalesce(x, {zero}) as {DAY_HOURS})), {zero})")
    return _day_columns(facts, F.col("_last_day"), use, cum)


def _day_columns(rows: DataFrame, day: Column, use: Column, cum: Column) -> DataFrame:
    d = F.col("date_day")
    return rows.withColumns({"date_day": day, "_use_dec": use, "_cum_dec": cum}).withColumns(
        {
            "week_start_date": sunday_week_start(d),
            "week_end_date": F.date_add(sunday_week_start(d), 6),
            "month_start_date": month_start(d),
            "month_end_date": month_end(d),
            "days_elapsed_in_cycle": (F.datediff(d, F.col("cycle_start_date")) + 1).cast("int"),
            "hours_used_that_day": F.col("_use_dec").cast("double"),
            "cumulative_hours_used": F.col("_cum_dec").cast("double"),
        }
    )


def forecast_breakage(cum: Column, elapsed: Column, total: Column, history: Column, hours: Column, cfg: BreakageConfig) -> Column:
    """Predicted breakage hours from the hours used so far, the day of cycle and the historic pace."""
    current = cum / elapsed
    pace = F.when(elapsed < cfg.own_pace_from_day, F.coalesce(history, current)).otherwise(current)
    return hours - F.least(hours, F.greatest(pace * total, cum))


def with_forecast(days: DataFrame, cfg: BreakageConfig) -> DataFrame:
    """Pace choice and predicted use and breakage on every day row."""
    elapsed = F.col("days_elapsed_in_cycle")
    cum = F.col("cumulative_hours_used")
    hours = F.col("hours_purchased").cast("double")
    early = elapsed < cfg.own_pace_from_day
    current = cum / elapsed
    out = days.withColumns(
        {
            "current_cycle_avg_hours_per_day": current,
            "prediction_source": F.when(early, F.lit("historic_cycle_average")).otherwise(
                F.lit("current_cycle_pace")
            ),
            "effective_avg_hours_per_day": F.when(
                early, F.coalesce(F.col("historic_avg_hours_per_day"), current)
            ).otherwise(current),
        }
    )
    predicted_use = F.least(
        hours, F.greatest(F.col("effective_avg_hours_per_day") * F.col("total_cycle_days"), cum)
    )
    out = out.withColumn("predicted_hours_used_by_cycle_end", predicted_use)
    return out.withColumn("predicted_breakage", hours - F.col("predicted_hours_used_by_cycle_end"))


def with_revenue(days: DataFrame, cfg: BreakageConfig) -> DataFrame:
    """The eight dollar measures; actual ones stay NULL while a cycle is open."""
    price = F.col("price_per_hour_usd")
    price_d = price.cast("double")
    rate = _rate(cfg)
    rate_d = F.lit(cfg.commission_rate)
    hours = F.col("hours_purchased")
    out = days.withColumns(
        {
            "commission_usd_that_day": (F.col("_use_dec") * price * rate).cast("double"),
            "cumulative_commission_usd": (F.col("_cum_dec") * price * rate).cast("double"),
            "predicted_breakage_usd": F.col("predicted_breakage") * price_d,
            "predicted_commission_usd": (hours.cast("double") - F.col("predicted_breakage")) * price_d * rate_d,
            "actual_commission_usd": ((hours - F.col("_actual_dec")) * price * rate).cast("double"),
        }
    )
    return out.withColumns(
        {
            "predicted_total_revenue_usd": F.col("predicted_breakage_usd") + F.col("predicted_commission_usd"),
            "actual_total_revenue_usd": F.col("actual_breakage_usd") + F.col("actual_commission_usd"),
        }
    )


def breakage_days(facts: DataFrame, cfg: BreakageConfig) -> DataFrame:
    """Every day column of the daily table, from cycle facts."""
    return with_revenue(with_forecast(expand_days(facts), cfg), cfg)


def latest_breakage(facts: DataFrame, cfg: BreakageConfig) -> DataFrame:
    """The daily table's row of each cycle's latest day, from cycle facts."""
    return with_revenue(with_forecast(latest_day(facts), cfg), cfg)


def breakage_daily(
    cycles: DataFrame,
    ledger: DataFrame,
    students: DataFrame,
    cfg: BreakageConfig,
) -> DataFrame:
    """The daily breakage table for the cycles of known students."""
    facts = cycle_facts(cycles, ledger, cfg, students)
    return breakage_days(facts, cfg).select(MART_COLUMNS)


def cycle_day_spine(cycles: DataFrame, cfg: BreakageConfig) -> DataFrame:
    """One row per cycle and spine day, without usage."""
    bounded = with_spine_bounds(cycles, cfg).withColumn("_d", F.explode(F.sequence("_first_day", "_last_day")))
    d = F.col("_d")
    return bounded.select(
        "student_id",
        "payment_rk",
        "hours_purchased",
        "price_per_hour_usd",
        "cycle_start_date",
        "cycle_end_date",
        "is_cycle_closed",
        d.alias("date_day"),
        sunday_week_start(d).alias("week_start_date"),
        F.date_add(sunday_week_start(d), 6).alias("week_end_date"),
        month_start(d).alias("month_start_date"),
        month_end(d).alias("month_end_date"),
        (F.datediff(d, F.col("cycle_start_date")) + 1).cast("int").alias("days_elapsed_in_cycle"),
        "total_cycle_days",
    )
