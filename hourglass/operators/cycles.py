"""Calendar, payment cycles and the student dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourglass.config import BreakageConfig
from hourglass.functions.dates import date_lit, midnight_lit, sunday_week_start
from hourglass.operators.staging import stage_payments, stage_students

CYCLE_COLUMNS = [
    "payment_id",
    "student_id",
    "valid_from",
    "valid_to",
    "hours_purchased",
    "price_per_hour_usd",
    "payment_amount_usd",
    "payment_rk",
]


def date_dimension(spark: SparkSession, cfg: BreakageConfig) -> DataFrame:
    """One row per day from `calendar_start` to `calendar_end`, both included."""
    n_days = (cfg.calendar_end - cfg.calendar_start).days + 1
    d = F.col("date_day")
    y = F.col("_yoy")
    py = F.col("_prior_year")
    days = spark.range(n_days).select(
        F.date_add(date_lit(cfg.calendar_start), F.col("id").cast("int")).alias("date_day")
    )
    days = days.withColumns({"_yoy": F.date_sub(d, 364), "_prior_year": F.add_months(d, -12)})

    def week_of_year(c):
        return (F.floor((F.dayofyear(c) - 1) / 7) + 1).cast("int")

    return days.select(
        d,
        F.date_sub(d, 1).alias("prior_date_day"),
        F.date_add(d, 1).alias("next_date_day"),
        py.alias("prior_year_date_day"),
        y.alias("prior_year_over_year_date_day"),
        (F.weekday(d) + 1).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_of_week_name"),
        F.date_format(d, "EEE").alias("day_of_week_name_short"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        sunday_week_start(d).alias("week_start_date"),
        F.date_add(sunday_week_start(d), 6).alias("week_end_date"),
        sunday_week_start(y).alias("prior_year_week_start_date"),
        F.date_add(sunday_week_start(y), 6).alias("prior_year_week_end_date"),
        week_of_year(d).alias("week_of_year"),
        F.trunc(d, "week").alias("iso_week_start_date"),
        F.date_add(F.trunc(d, "week"), 6).alias("iso_week_end_date"),
        F.trunc(y, "week").alias("prior_year_iso_week_start_date"),
        F.date_add(F.trunc(y, "week"), 6).alias("prior_year_iso_week_end_date"),
        F.weekofyear(d).alias("iso_week_of_year"),
        week_of_year(y).alias("prior_year_week_of_year"),
        F.weekofyear(y).alias("prior_year_iso_week_of_year"),
        F.month(d).alias("month_of_year"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "MMM").alias("month_name_short"),
        F.trunc(d, "month").alias("month_start_date"),
        F.last_day(d).alias("month_end_date"),
        F.trunc(py, "month").alias("prior_year_month_start_date"),
        F.last_day(py).alias("prior_year_month_end_date"),
        F.quarter(d).alias("quarter_of_year"),
        F.trunc(d, "quarter").alias("quarter_start_date"),
        F.last_day(F.add_months(F.trunc(d, "quarter"), 2)).alias("quarter_end_date"),
        F.year(d).alias("year_number"),
        F.trunc(d, "year").alias("year_start_date"),
        F.make_date(F.year(d), F.lit(12), F.lit(31)).alias("year_end_date"),
    )


def payment_cycles(raw_payments: DataFrame, cfg: BreakageConfig) -> DataFrame:
    """Each payment as a cycle valid for `cycle_days` from the payment instant.

    Exact repeated rows count once.  `payment_rk` numbers a student's
    payments 1, 2, ... by time, then payment id; payments without a student
    are numbered together as one group.  Repeated rows are found in the same
    partitioning by student, so payments are shuffled once.  Nothing is filtered: odd hours, prices, unknown students
    and future payments all give cycles.
    """
    staged = stage_payments(raw_payments.repartition("student_id").dropDuplicates())
    cycles = staged.select(
        "payment_id",
        "student_id",
        F.col("paid_at").alias("valid_from"),
        (F.col("paid_at") + F.make_dt_interval(F.lit(cfg.cycle_days))).alias("valid_to"),
        "hours_purchased",
        "price_per_hour_usd",
        (F.col("hours_purchased") * F.col("price_per_hour_usd")).cast("double").alias("payment_amount_usd"),
    )
    in_time = Window.partitionBy("student_id").orderBy(F.col("valid_from").asc_nulls_last(), F.col("payment_id").asc_nulls_last())
    ranked = cycles.withColumn("payment_rk", F.row_number().over(in_time).cast("bigint"))
    return ranked.select(CYCLE_COLUMNS)


def latest_cycle(cycles: DataFrame) -> DataFrame:
    """Per student, `valid_to` of the cycle with the highest rank."""
    return (
        cycles.where(F.col("student_id").isNotNull())
        .groupBy("student_id")
        .agg(F.max_by("valid_to", "payment_rk").alias("latest_cycle_end_date"))
    )


def student_dimension(raw_students: DataFrame, cycles: DataFrame, cfg: BreakageConfig) -> DataFrame:
    """Every student once, with the latest cycle end and a status at `as_of`.

    `Inactive` without any cycle; `Active` while `as_of` at midnight is at or
    before the latest cycle end; `Expired` after it.
    """
    students = stage_students(raw_students.dropDuplicates())
    latest = latest_cycle(cycles)
    end = F.col("latest_cycle_end_date")
    status = (
        F.when(end.isNull(), "Inactive")
        .when(midnight_lit(cfg.as_of) <= end, "Active")
        .otherwise("Expired")
    )
    return students.join(latest, "student_id", "left").select(
        "student_id",
        "joined_at",
        "country_code",
        "acquisition_channel",
        "persona",
        "first_subject",
        status.alias("student_status"),
        end,
    )
