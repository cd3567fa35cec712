"""Allocate lesson bookings to the payment cycles that cover them.

A cycle covers a lesson of the same student when
`valid_from <= booked_at < valid_to`.  A lesson covered by one cycle goes to
it in full; a lesson covered by two is split first-in-first-out between the
older cycle `a` and the newer cycle `b`; lessons covered by none or by three
or more cycles get no allocation.

Partitioning: the interval join is an equi-join on (student, four-week bucket)
with the interval as a residual.  Each cycle is repeated once per bucket it
touches (two for most), each lesson sits in exactly one bucket, so a student
with a huge share of all lessons is spread over one task group per bucket
instead of one task, and the join never compares a lesson with cycles of other
times.  A bucket of one student that still holds more than a small share of
all lessons is split further by lesson, and its few cycles are repeated for each
part.  Everything after the join that works per lesson stays in that partitioning,
so the de-duplication, the join and the cover count share one shuffle of the lesson
table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from hourglass.functions.running import running_totals
from hourglass.operators.staging import HOURS, stage_lessons

MATCH_BUCKET_DAYS = 28
_BUCKET = "_week_bucket"
_PART = "_week_part"
WEEK = ["student_id", _BUCKET, _PART]

# Share of all lessons above which one student's bucket is split.
HEAVY_SHARE = 0.001

SUM_HOURS = T.DecimalType(22, 2)

CYCLE_SIDE = ["payment_rk", "valid_from", "valid_to", "hours_purchased", "price_per_hour_usd"]

LEDGER_COLUMNS = [
    "lesson_id",
    "student_id",
    "booked_at",
    "hours_allocated",
    "payment_rk",
    "valid_from",
    "valid_to",
    "total_cycle_hours",
    "price_per_hour_usd",
    "remaining_cycle_hours",
]

ALLOCATION_COLUMNS = [
    "lesson_id",
    "student_id",
    "booked_at",
    "payment_rk",
    "hours_allocated",
    "price_per_hour_usd",
]


def _week_bucket(ts):
    return F.floor(F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")) / MATCH_BUCKET_DAYS)


def heavy_weeks(lessons: DataFrame, most_share: float = HEAVY_SHARE) -> DataFrame:
    """Four-week buckets of students with more than `most_share` of all lessons, and into how many parts to split each.

    There are at most 1 / `most_share` of them, however many lessons there are.
    """
    weeks = lessons.where("student_id is not null").groupBy("student_id", _BUCKET).agg(F.count("*").alias("_n"))
    n_lessons = lessons.where("student_id is not null").agg(F.count("*")).scalar()
    limit = F.greatest(n_lessons * most_share, F.lit(1))
    heavy = weeks.withColumn("_parts", F.ceil(F.col("_n") / limit).cast("int"))
    return heavy.where("_parts > 1").select("student_id", _BUCKET, "_parts")


def _by_week(raw_lessons: DataFrame, cycles: DataFrame, most_share: float, cycle_columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Lessons, each once, and cycles, once for each bucket they touch, to be joined on `WEEK`."""
    lessons = stage_lessons(raw_lessons).withColumn(_BUCKET, _week_bucket("booked_at"))
    # Few rows by construction, so both sides can look them up in place.
    heavy = F.broadcast(heavy_weeks(lessons, most_share))
    n_parts = F.coalesce("_parts", F.lit(1)).cast("long")
    # Lessons without student or time match nothing, so they may lie anywhere.
    lesson_parts = F.when(F.col("student_id").isNull() | F.col(_BUCKET).isNull(), int(1 / HEAVY_SHARE)).otherwise(n_parts)
    lessons = lessons.join(heavy, ["student_id", _BUCKET], "left").withColumn(_PART, F.pmod(F.xxhash64("lesson_id"), lesson_parts)).drop("_parts")
    in_week = (
        cycles.where(F.col("student_id").isNotNull())
        .withColumn(_BUCKET, F.explode(F.sequence(_week_bucket("valid_from"), _week_bucket("valid_to"))))
        .join(heavy, ["student_id", _BUCKET], "left")
        .select("student_id", _BUCKET, F.explode(F.sequence(F.lit(0).cast("long"), n_parts - 1)).alias(_PART), *cycle_columns)
    )
    return lessons.repartition(*WEEK).dropDuplicates(), in_week


def matches_by_week(
    raw_lessons: DataFrame, cycles: DataFrame, most_share: float = HEAVY_SHARE, cycle_columns: Sequence[str] = CYCLE_SIDE
) -> DataFrame:
    """`match_lessons` with the `WEEK` columns, by which its rows are dealt: groups that include them need no shuffle."""
    lessons, in_week = _by_week(raw_lessons, cycles, most_share, cycle_columns)
    in_week = in_week.withColumnsRenamed({key: f"_c{key}" for key in WEEK})
    same_week = [F.col(key) == F.col(f"_c{key}") for key in WEEK]
    covers = (F.col("valid_from") <= F.col("booked_at")) & (F.col("booked_at") < F.col("valid_to"))
    matched = lessons.join(in_week, [*same_week, covers], "left").drop(*(f"_c{key}" for key in WEEK))
    per_lesson = Window.partitionBy(*WEEK, "lesson_id")
    return matched.withColumn("cycle_overlap_lessons", F.count("payment_rk").over(per_lesson).cast("bigint"))


def match_lessons(raw_lessons: DataFrame, cycles: DataFrame, most_share: float = HEAVY_SHARE) -> DataFrame:
    """Each lesson with every covering cycle, and the number of covers.

    Exact repeated lessons count once.  A lesson without cover, including
    one without student or booking time, keeps one row with NULL cycle
    columns and `cycle_overlap_lessons` 0.  The result also carries the
    covering cycle's bounds and hours and an internal bucket column.
    """
    return matches_by_week(raw_lessons, cycles, most_share).drop(_PART)


def covered_lessons(raw_lessons: DataFrame, cycles: DataFrame, most_share: float = HEAVY_SHARE) -> DataFrame:
    """Lessons with one or two covers, in one row: the older cycle `a`, and the newer `b` or NULL.

    All cycles last equally long, so those that cover a lesson are the cycle that
    began last before it and those just before that one.  A lesson therefore meets
    one cycle, which knows the two before it, and lessons need no sort.
    """
    lessons, in_week = _by_week(raw_lessons, cycles, most_share, CYCLE_SIDE)
    in_order = Window.partitionBy(*WEEK).orderBy("payment_rk")
    newest = in_week.select(
        "*",
        *(F.lag(name).over(in_order).alias(f"_before_{name}") for name in CYCLE_SIDE),
        F.lag("valid_to", 2).over(in_order).alias("_third_ends"),
        F.least("valid_to", F.lead("valid_from").over(in_order)).alias("_until"),
    )
    newest = newest.withColumnsRenamed({key: f"_c{key}" for key in WEEK})
    at = F.col("booked_at")
    meets = [F.col(key) == F.col(f"_c{key}") for key in WEEK] + [F.col("valid_from") <= at, at < F.col("_until")]
    # A week's cycles are far fewer than its lessons, so they are the side to hold in memory.
    met = lessons.join(newest.hint("shuffle_hash"), meets).where(F.col("_third_ends").isNull() | (F.col("_third_ends") <= at))
    two = F.coalesce(at < F.col("_before_valid_to"), F.lit(False))
    older = [F.when(two, F.col(f"_before_{name}")).otherwise(F.col(name)).alias(f"cycle_a_{name}") for name in CYCLE_SIDE]
    newer = [F.when(two, F.col(name)).alias(f"cycle_b_{name}") for name in CYCLE_SIDE]
    return met.select("lesson_id", "student_id", "booked_at", "hours_booked", *older, *newer)


def for_hours_by_day(covered: DataFrame) -> DataFrame:
    """`covered` without what hours by day do not depend on, so that stored rows are small.

    Prices are NULL and cycles are bounded by days.  A lesson with one cover has no
    id and no time of day.
    """
    alone = F.col("cycle_b_payment_rk").isNull()
    bounds = [f"cycle_{side}_{name}" for side in "ab" for name in ("valid_from", "valid_to")]
    return covered.withColumns(
        {
            **{name: F.to_date(name).cast("timestamp_ntz") for name in bounds},
            **{f"cycle_{side}_price_per_hour_usd": F.lit(None).cast(HOURS) for side in "ab"},
            "lesson_id": F.when(~alone, F.col("lesson_id")),
            "booked_at": F.when(alone, F.to_date("booked_at").cast("timestamp_ntz")).otherwise(F.col("booked_at")),
        }
    )


def single_cycle_allocations(covered: DataFrame) -> DataFrame:
    """Lessons with exactly one cover, wholly given to that cycle (never capped)."""
    return covered.where("cycle_b_payment_rk is null").select(
        "lesson_id",
        "student_id",
        "booked_at",
        F.col("cycle_a_payment_rk").alias("payment_rk"),
        F.col("hours_booked").alias("hours_allocated"),
        *(F.col(f"cycle_a_{name}").alias(name) for name in ("price_per_hour_usd", "valid_from", "valid_to", "hours_purchased")),
    )


def overlap_pairs(covered: DataFrame) -> DataFrame:
    """Lessons with exactly two covers: older `a`, newer `b`."""
    return covered.where("cycle_b_payment_rk is not null")


def overlap_capacity(pairs: DataFrame, singles: DataFrame) -> DataFrame:
    """Static spare hours of cycle `a`, and hours of earlier lessons of the same pair.

    The spare hours subtract only single-cover lessons of `a`; hours that
    `a` gave as the newer side of an earlier overlap are not counted.
    """
    single_use = singles.groupBy("student_id", "payment_rk").agg(
        F.sum("hours_allocated").alias("_single_hours")
    )
    with_cap = pairs.join(
        single_use.withColumnRenamed("payment_rk", "cycle_a_payment_rk"),
        ["student_id", "cycle_a_payment_rk"],
        "left",
    ).withColumn(
        "_capacity",
        F.col("cycle_a_hours_purchased") - F.coalesce(F.col("_single_hours"), F.lit(0)),
    )
    with_before = running_totals(
        with_cap,
        keys=["student_id", "cycle_a_payment_rk", "cycle_b_payment_rk"],
        order=["booked_at", "lesson_id"],
        bucket=F.to_date("booked_at"),
        values={"_before": (F.col("hours_booked"), SUM_HOURS)},
        inclusive=False,
    )
    return with_before.withColumn("_before", F.coalesce(F.col("_before"), F.lit(0).cast(SUM_HOURS))).drop(
        "_single_hours"
    )


def fifo_split(capacity: DataFrame) -> DataFrame:
    """Split each two-cover lesson: `a`'s spare hours first, the rest to `b`."""
    hours = F.col("hours_booked")
    from_a = F.greatest(F.lit(0), F.least(hours, F.col("_capacity") - F.col("_before")))
    from_a = F.when(hours.isNull(), F.lit(None)).otherwise(from_a).cast(HOURS)
    return capacity.withColumn("hours_from_cycle_a", from_a).withColumn(
        "hours_from_cycle_b", (hours - F.col("hours_from_cycle_a")).cast(HOURS)
    )


def lesson_allocations(singles: DataFrame, split: DataFrame) -> DataFrame:
    """One row per lesson and contributing cycle.

    Every single-cover row is kept whatever its hours; a split lesson gives
    a row to each side with positive hours.
    """
    cols = ALLOCATION_COLUMNS + ["valid_from", "valid_to", "hours_purchased"]

    def side(tag: str) -> Column:
        return F.struct(
            F.col(f"cycle_{tag}_payment_rk").alias("payment_rk"),
            F.col(f"hours_from_cycle_{tag}").alias("hours_allocated"),
            F.col(f"cycle_{tag}_price_per_hour_usd").alias("price_per_hour_usd"),
            F.col(f"cycle_{tag}_valid_from").alias("valid_from"),
            F.col(f"cycle_{tag}_valid_to").alias("valid_to"),
            F.col(f"cycle_{tag}_hours_purchased").alias("hours_purchased"),
        )

    sides = split.select("lesson_id", "student_id", "booked_at", F.inline(F.array(side("a"), side("b"))))
    return singles.select(cols).unionByName(sides.where("hours_allocated > 0").select(cols))


def lesson_ledger(allocations: DataFrame) -> DataFrame:
    """Allocations with cycle bounds and the cycle's balance after each one.

    The balance subtracts the running allocated hours of the cycle, ordered
    by booking time then lesson id; it may go negative when a cycle is
    overdrawn.  The running sum is split by booking day (see
    `hourglass.functions.running`), so a heavily used cycle is not summed in
    one task.
    """
    run = running_totals(
        allocations,
        keys=["student_id", "payment_rk"],
        order=["booked_at", "lesson_id"],
        bucket=F.to_date("booked_at"),
        values={"_used": (F.col("hours_allocated"), SUM_HOURS)},
        inclusive=True,
    )
    return run.select(
        "lesson_id",
        "student_id",
        "booked_at",
        "hours_allocated",
        "payment_rk",
        "valid_from",
        "valid_to",
        F.col("hours_purchased").alias("total_cycle_hours"),
        "price_per_hour_usd",
        (F.col("hours_purchased") - F.coalesce(F.col("_used"), F.lit(0)))
        .cast("double")
        .alias("remaining_cycle_hours"),
    )


def allocate(covered: DataFrame) -> DataFrame:
    """The allocations of `covered_lessons`, which are read several times."""
    singles = single_cycle_allocations(covered)
    return lesson_allocations(singles, fifo_split(overlap_capacity(overlap_pairs(covered), singles)))


def build_ledger(raw_lessons: DataFrame, cycles: DataFrame) -> DataFrame:
    """The whole allocation chain from raw lessons and cycles to the ledger."""
    return lesson_ledger(allocate(covered_lessons(raw_lessons, cycles)))
