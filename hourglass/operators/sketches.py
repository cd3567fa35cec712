"""Approximate aggregates over the daily table and the lessons.

Distinct counts use HyperLogLog++ and quantiles the Greenwald-Khanna
summary behind `percentile_approx`; both merge per partition, so they never
gather a group.  The heavy-hitter report sums hours per student with a
map-side partial aggregation and keeps the top of the result with a
per-partition top-k; that is exact, which is within any error bound.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUANTILES = (0.5, 0.9, 0.99)


def _one_row_per_cycle(mart: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cycle-level columns (constant over a cycle's days), one row per cycle."""
    return mart.groupBy("student_id", "payment_rk").agg(*[F.max(c).alias(c) for c in columns])


def approx_distinct_students_by_segment(mart: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per end month and country: exact cycle count, approximate distinct students."""
    cycles = _one_row_per_cycle(mart, ["cycle_end_date", "country_code"])
    return cycles.groupBy(F.trunc("cycle_end_date", "month").alias("month_start"), "country_code").agg(
        F.count("*").alias("n_cycles"),
        F.approx_count_distinct("student_id", rsd).alias("approx_students"),
    )


def approx_breakage_quantiles(
    mart: DataFrame, quantiles: Sequence[float] = QUANTILES, accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of closed cycles' actual breakage dollars, by persona."""
    cycles = _one_row_per_cycle(mart, ["is_cycle_closed", "actual_breakage_usd", "persona"]).where(
        F.col("is_cycle_closed") & F.col("actual_breakage_usd").isNotNull() & F.col("persona").isNotNull()
    )
    grouped = cycles.groupBy("persona").agg(
        F.count("*").alias("n_cycles"),
        F.percentile_approx("actual_breakage_usd", list(quantiles), accuracy).alias("_values"),
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return grouped.select(
        "persona",
        F.posexplode(qs).alias("_i", "q"),
        "_values",
        "n_cycles",
    ).select("persona", "q", F.element_at("_values", F.col("_i") + 1).alias("actual_breakage_usd_at_q"), "n_cycles")


def top_students_by_hours(raw_lessons: DataFrame, k: int = 20) -> DataFrame:
    """The k students booking the most hours (repeats counted once), ranked."""
    hours = (
        raw_lessons.dropDuplicates()
        .where(F.col("student_id").isNotNull() & F.col("hours_booked").isNotNull())
        .groupBy("student_id")
        .agg(F.sum("hours_booked").cast("double").alias("approx_hours"))
    )
    top = hours.orderBy(F.col("approx_hours").desc(), F.col("student_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("approx_hours").desc(), F.col("student_id")))
    return top.select("student_id", "approx_hours", rank.cast("int").alias("rank"))
