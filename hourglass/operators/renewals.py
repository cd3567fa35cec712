"""How quickly students pay again once their hours have expired, and how many come and go."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass.config import BreakageConfig
from hourglass.functions.dates import date_lit, midnight_lit
from hourglass.functions.medians import exact_medians
from hourglass.operators.reports import segment_labels

SECONDS_PER_DAY = 86_400


def renewal_gaps(cycles: DataFrame, students: DataFrame, cfg: BreakageConfig) -> DataFrame:
    """Ended cycles of known students with `gap_days` from their end to the student's next payment.

    The gap is negative when the student paid early and NULL without a next
    payment.  Each cycle meets its successor by student and rank, so a student
    with very many payments is spread over all tasks.
    """
    following = cycles.where("student_id is not null").select(
        "student_id", (F.col("payment_rk") - 1).alias("payment_rk"), F.col("valid_from").alias("next_from")
    )
    ended = cycles.where(F.col("valid_to") <= midnight_lit(cfg.as_of)).join(following, ["student_id", "payment_rk"], "left")
    gap = F.timestamp_diff("MICROSECOND", F.col("valid_to"), F.col("next_from")) / (SECONDS_PER_DAY * 1_000_000)
    return ended.join(students, "student_id").select(
        "student_id",
        "payment_rk",
        "hours_purchased",
        (F.col("payment_rk") == 1).alias("is_new_student"),
        "country_code",
        "acquisition_channel",
        "persona",
        gap.alias("gap_days"),
    )


def renewal_gaps_by_segment(gaps: DataFrame) -> DataFrame:
    """Early, punctual and late renewals per segment, with mean and median gap of the late ones.

    `gaps` is read twice; pass a stored table.
    """
    gap = F.col("gap_days")
    late = F.when(gap > 0, gap)
    segments = segment_labels(gaps)
    counts = segments.groupBy("dimension", "segment").agg(
        F.count("*").alias("n_cycles"),
        F.count_if(gap < 0).alias("n_renewed_early"),
        F.count_if(gap == 0).alias("n_renewed_at_end"),
        F.count_if(gap > 0).alias("n_renewed_late"),
        F.avg(late).alias("mean_late_gap_days"),
    )
    medians = exact_medians(segments.where(gap > 0), ["dimension", "segment"], "gap_days", F.floor(gap * 24))
    return counts.join(medians.withColumnRenamed("median", "median_late_gap_days"), ["dimension", "segment"], "left")


def subscriber_movement(raw_students: DataFrame, cycles: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """Per reporting date and channel: students active before, new, returned, lapsed and active now.

    A student is active on a date whose midnight lies in one of their cycles, both
    ends included.  Cycles are first reduced to one row per student, so a student's
    number of payments does not matter afterwards.
    """
    midnights = [midnight_lit(date) for date in dates]
    within = F.array_compact(F.array(*[F.when((F.col("valid_from") <= at) & (at <= F.col("valid_to")), n) for n, at in enumerate(midnights)]))
    first = cycles.groupBy("student_id").agg(F.min("valid_from").alias("first_from"))
    active = cycles.select("student_id", F.explode(within).alias("date")).groupBy("student_id").agg(F.collect_set("date").alias("active"))
    students = raw_students.select("student_id", "acquisition_channel").distinct().join(first, "student_id", "left").join(active, "student_id", "left")

    def is_active(n: int) -> Column:
        return F.coalesce(F.array_contains("active", n), F.lit(False)) if n >= 0 else F.lit(False)

    def flags(n: int) -> Column:
        before, now = is_active(n - 1), is_active(n)
        known = F.coalesce(F.col("first_from") <= midnights[n - 1], F.lit(False)) if n else F.lit(False)
        return F.struct(
            date_lit(dates[n]).alias("as_of"), before.alias("before"), (now & ~known).alias("new"), (now & ~before & known).alias("returned"), (before & ~now).alias("lapsed"), now.alias("now")
        )

    rows = students.select("acquisition_channel", F.inline(F.array(*[flags(n) for n in range(len(dates))])))
    return rows.groupBy("as_of", "acquisition_channel").agg(
        F.count_if("before").alias("n_active_before"),
        *[F.count_if(name).alias(f"n_{name}") for name in ("new", "returned", "lapsed")],
        F.count_if("now").alias("n_active"),
    )
