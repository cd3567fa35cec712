"""Allocate lessons to cycles oldest first, and never beyond the hours bought.

Unlike the published ledger, this one splits a lesson over any number of
overlapping cycles and leaves no cycle overdrawn: what the covering cycles cannot
give stays visible as hours without a cycle.

All cycles last equally long, so a student's cycles end in the order in which they
begin.  Laid end to end in that order, the bought hours form one line, and lessons
use it up from its start: a lesson goes on where the last one stopped, skips what
has expired, and stops at the end of what has begun.  While no cycle begins or
ends, a *spell*, both bounds stand still, so a lesson's place follows from a plain
running total of the hours booked before it.  Only the place at which each spell
starts depends on earlier spells, and a spell is one small row.

Partitioning: lessons are summed by student, spell and day, so neither a student
nor a cycle with very many lessons is one task.  Spells are folded by day first;
each day acts on the place like one step between two bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourglass.functions.running import running_totals
from hourglass.operators.allocation import CYCLE_SIDE, WEEK, matches_by_week
from hourglass.operators.staging import HOURS

SPELL = ["student_id", "oldest_rk", "newest_rk"]

STRICT_COLUMNS = [
    "lesson_id",
    "student_id",
    "booked_at",
    "payment_rk",
    "hours_allocated",
    "price_per_hour_usd",
    "remaining_cycle_hours",
]


def _hundredths(hours: Column) -> Column:
    """Hours as a whole number, so that sums over the line are exact and cheap."""
    return (hours * 100).cast("long")


def _hours(hundredths: Column) -> Column:
    return (hundredths.cast("decimal(18,0)") / 100).cast(HOURS)


def lined_up(cycles: DataFrame) -> DataFrame:
    """Cycles with `line_start` and `line_end`, their place on the student's line of bought hours."""
    bought = _hundredths(F.greatest(F.coalesce("hours_purchased", F.lit(0)), F.lit(0)))
    placed = running_totals(
        cycles.where("student_id is not null"),
        keys=["student_id"],
        order=["payment_rk"],
        bucket=F.to_date("valid_from"),
        values={"line_end": (bought, T.LongType())},
    )
    return placed.withColumn("line_start", F.col("line_end") - bought)


def covered_lessons(raw_lessons: DataFrame, cycles: DataFrame) -> DataFrame:
    """Each lesson of more than 0 hours with the cycles that cover it, oldest first; none for some."""
    places = ["line_start", "line_end"]
    matches = matches_by_week(raw_lessons, lined_up(cycles), cycle_columns=[*CYCLE_SIDE, *places]).where("hours_booked > 0")
    cycle = F.when(F.col("payment_rk").isNotNull(), F.struct("payment_rk", *places, *CYCLE_SIDE[1:]))
    lessons = matches.groupBy(*WEEK, "lesson_id", "booked_at", "hours_booked").agg(F.array_sort(F.collect_list(cycle)).alias("cover"))
    first, last = F.get("cover", F.lit(0)), F.get("cover", F.size("cover") - 1)
    return lessons.select(
        *("student_id", "lesson_id", "booked_at", "hours_booked", "cover"),
        _hundredths(F.col("hours_booked")).alias("asked"),
        first["payment_rk"].alias("oldest_rk"),
        last["payment_rk"].alias("newest_rk"),
        first["line_start"].alias("expired"),
        last["line_end"].alias("begun"),
    )


def _between(low: Column, value: Column, high: Column) -> Column:
    return F.least(high, F.greatest(value, low))


def spell_starts(covered: DataFrame) -> DataFrame:
    """Where on the line each spell's first lesson begins: SPELL columns and `start`."""
    spells = covered.groupBy(*SPELL).agg(
        F.min(F.to_date("booked_at")).alias("day"), F.first("expired").alias("expired"), F.first("begun").alias("begun"), F.sum("asked").alias("asked")
    )
    days = spells.groupBy("student_id", "day").agg(
        F.array_sort(F.collect_list(F.struct("oldest_rk", "newest_rk", "expired", "begun", "asked"))).alias("spells")
    )

    def after(place: Column, spell: Column) -> Column:
        return F.least(spell["begun"], F.greatest(place, spell["expired"]) + spell["asked"])

    # What a day does to any place: move it by `by`, then keep it between two bounds.
    def then(day: Column, spell: Column) -> Column:
        low = F.least(spell["begun"], spell["expired"] + spell["asked"])
        bounds = (_between(low, day[name] + spell["asked"], spell["begun"]).alias(name) for name in ("low", "high"))
        return F.struct((day["by"] + spell["asked"]).alias("by"), *bounds)

    unmoved = F.struct(F.lit(0).cast("long").alias("by"), F.lit(0).cast("long").alias("low"), F.lit(1 << 60).alias("high"))
    earlier = Window.partitionBy("student_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    moves = days.withColumn("move", F.aggregate("spells", unmoved, then)).withColumn("earlier", F.collect_list("move").over(earlier))
    place = F.aggregate("earlier", F.lit(0).cast("long"), lambda at, move: _between(move["low"], at + move["by"], move["high"]))

    none_yet = F.array().cast("array<struct<oldest_rk:bigint,newest_rk:bigint,start:bigint>>")

    def note_start(done: Column, spell: Column) -> Column:
        start = F.struct(spell["oldest_rk"].alias("oldest_rk"), spell["newest_rk"].alias("newest_rk"), F.greatest(done["at"], spell["expired"]).alias("start"))
        return F.struct(after(done["at"], spell).alias("at"), F.array_append(done["starts"], start).alias("starts"))

    starts = F.aggregate("spells", F.struct(F.col("place").alias("at"), none_yet.alias("starts")), note_start)["starts"]
    return moves.withColumn("place", place).select("student_id", F.inline(starts))


def strict_ledger(lessons: DataFrame) -> DataFrame:
    """One row per lesson and cycle that gives it hours, and one for hours that no cycle can give.

    `lessons` are those of `covered_lessons`; they are read several times, so pass
    a stored table.  Beside STRICT_COLUMNS, rows have the bounds and hours of their
    cycle.
    """
    covered = lessons.where(F.size("cover") > 0)
    summed = running_totals(
        covered,
        keys=SPELL,
        order=["booked_at", "lesson_id"],
        bucket=F.to_date("booked_at"),
        values={"asked_before": (F.col("asked"), T.LongType())},
        inclusive=False,
    )
    begins = F.col("start") + F.coalesce("asked_before", F.lit(0))
    placed = summed.join(spell_starts(covered), SPELL).select(
        "*", F.least("begun", begins).alias("from"), F.least("begun", begins + F.col("asked")).alias("to")
    )

    def share(cycle: Column) -> Column:
        upto = F.least(F.col("to"), cycle["line_end"])
        return F.struct(
            cycle["payment_rk"].alias("payment_rk"),
            (upto - F.greatest(F.col("from"), cycle["line_start"])).alias("given"),
            (cycle["line_end"] - upto).alias("left"),
            *(cycle[name].alias(name) for name in CYCLE_SIDE[1:]),
        )

    shares = F.filter(F.transform("cover", share), lambda s: s["given"] > 0)
    lesson = ["lesson_id", "student_id", "booked_at"]
    given = placed.select(*lesson, F.inline(shares))
    lacking = placed.select(*lesson, (F.col("asked") - F.col("to") + F.col("from")).alias("given")).where("given > 0")
    uncovered = lessons.where(F.size("cover") == 0).select(*lesson, F.col("asked").alias("given"))
    rows = given.unionByName(lacking.union(uncovered), allowMissingColumns=True)
    return rows.withColumns({"hours_allocated": _hours(F.col("given")), "remaining_cycle_hours": _hours(F.col("left"))}).drop("given", "left")


def validity_outcome(ledger: DataFrame, cycles: DataFrame, commission_rate: float) -> DataFrame:
    """One row: what `cycles` brought when lessons draw on them as in a strict `ledger`."""
    used = ledger.where("payment_rk is not null").groupBy("student_id", "payment_rk").agg(F.sum("hours_allocated").alias("used"))
    outcome = cycles.join(used, ["student_id", "payment_rk"], "left").withColumn("used", F.coalesce("used", F.lit(0)))
    unused, price = F.col("hours_purchased") - F.col("used"), F.col("price_per_hour_usd")

    def total(values: Column) -> Column:
        return F.coalesce(F.sum(values), F.lit(0)).cast("double")

    sums = outcome.agg(
        F.count("*").alias("n_cycles"),
        total(F.col("hours_purchased")).alias("hours_purchased"),
        total(F.col("used")).alias("hours_used"),
        total(unused).alias("breakage_hours"),
        total(unused * price).alias("breakage_usd"),
        (total(F.col("used") * price) * commission_rate).alias("commission_usd"),
    )
    return sums.withColumn("total_revenue_usd", F.col("breakage_usd") + F.col("commission_usd"))
