"""The model graph of one build, assembled lazily from the raw tables.

With a `work_dir`, the models that many later steps read (cycles, lesson
matches, ledger, cycle facts, daily table) are written there as Parquet
once and read back.  That cuts the lineage at model boundaries: later plans
start from files instead of re-deriving, and a lost executor costs a stage,
not the whole chain.  `work_dir` must be storage every executor can reach
(see `hourglass.session.job_folder`).  With `resume`, tables that an earlier
run finished there are read instead of built.  `watch` gets each model that is
written, by its name, and may attach measurements to it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.config import DEFAULT_CONFIG, BreakageConfig
from hourglass.operators import allocation, cycles, daily, staging, strict_ledger
from hourglass.sources.raw import RawTables, read_raw_tables
from hourglass.sources.tables import finished_table, publish_table


class Models:
    """Named models of one build.  Each property is a DataFrame."""

    def __init__(
        self,
        spark: SparkSession,
        raw: RawTables,
        cfg: BreakageConfig = DEFAULT_CONFIG,
        work_dir: str | None = None,
        resume: bool = False,
        watch: Callable[[str, DataFrame], DataFrame] = lambda name, df: df,
    ):
        self.spark = spark
        self.raw = raw
        self.cfg = cfg
        self.work_dir = work_dir.rstrip("/") if work_dir else None
        self.resume = resume
        self.watch = watch

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        source_dir: str,
        cfg: BreakageConfig = DEFAULT_CONFIG,
        work_dir: str | None = None,
    ) -> "Models":
        return cls(spark, read_raw_tables(spark, source_dir), cfg, work_dir)

    def _keep(self, df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
        if self.work_dir is None:
            return df
        path = f"{self.work_dir}/{name}"
        if self.resume:
            return finished_table(lambda: df, self.spark, path, partition_by).select(df.columns)
        return publish_table(self.watch(name, df), path, partition_by)

    # staging -------------------------------------------------------------
    @cached_property
    def stg_students(self) -> DataFrame:
        return staging.stage_students(self.raw.students)

    @cached_property
    def stg_payments(self) -> DataFrame:
        return staging.stage_payments(self.raw.payments)

    @cached_property
    def stg_lessons(self) -> DataFrame:
        return staging.stage_lessons(self.raw.lessons)

    # core ----------------------------------------------------------------
    @cached_property
    def dim_date(self) -> DataFrame:
        return self._keep(cycles.date_dimension(self.spark, self.cfg), "dim_date")

    @cached_property
    def cycles(self) -> DataFrame:
        return self._keep(cycles.payment_cycles(self.raw.payments, self.cfg), "fct_student_paid_hours")

    @cached_property
    def dim_student(self) -> DataFrame:
        return self._keep(cycles.student_dimension(self.raw.students, self.cycles, self.cfg), "dim_student")

    @cached_property
    def matches(self) -> DataFrame:
        return self._keep(allocation.match_lessons(self.raw.lessons, self.cycles), "lesson_cycle_matches")

    @cached_property
    def covered_lessons(self) -> DataFrame:
        """The lessons that one or two cycles cover, with these cycles."""
        return self._keep(allocation.covered_lessons(self.raw.lessons, self.cycles), "covered_lessons")

    @cached_property
    def singles(self) -> DataFrame:
        return allocation.single_cycle_allocations(self.covered_lessons)

    @cached_property
    def pairs(self) -> DataFrame:
        return allocation.overlap_pairs(self.covered_lessons)

    @cached_property
    def capacity(self) -> DataFrame:
        return allocation.overlap_capacity(self.pairs, self.singles)

    @cached_property
    def split(self) -> DataFrame:
        return allocation.fifo_split(self.capacity)

    @cached_property
    def allocations(self) -> DataFrame:
        return allocation.lesson_allocations(self.singles, self.split)

    @cached_property
    def ledger_rows(self) -> DataFrame:
        return allocation.lesson_ledger(self.allocations)

    @cached_property
    def allocated_hours(self) -> DataFrame:
        """The allocations with what hours by day need of them, for jobs that do not store the ledger."""
        covered = allocation.covered_lessons(self.raw.lessons, self.cycles)
        return allocation.allocate(self._keep(allocation.for_hours_by_day(covered), "covered_hours"))

    @cached_property
    def ledger(self) -> DataFrame:
        return self._keep(self.ledger_rows.select(allocation.LEDGER_COLUMNS), "fct_lessons")

    @cached_property
    def strict_rows(self) -> DataFrame:
        """The strict ledger as a plan, for a job that goes through it once."""
        covered = self._keep(strict_ledger.covered_lessons(self.raw.lessons, self.cycles), "lessons_with_cycles")
        return strict_ledger.strict_ledger(covered)

    @cached_property
    def strict_ledger(self) -> DataFrame:
        """The ledger in which no cycle gives more than its hours."""
        return self._keep(self.strict_rows, "strict_ledger")

    # daily ---------------------------------------------------------------
    @cached_property
    def usage(self) -> DataFrame:
        """Hours by day of every cycle with day rows; from the stored ledger if there is one."""
        ledger = self.ledger if "ledger" in self.__dict__ else self.allocated_hours
        return daily.cycle_usage(self.cycles, ledger, self.cfg)

    @cached_property
    def profile(self) -> DataFrame:
        return daily.with_day_arrays(self.usage)

    @cached_property
    def all_cycle_facts(self) -> DataFrame:
        """Cycle facts of every cycle with day rows, students known or not."""
        return daily.with_day_arrays(self._keep(daily.with_cycle_outcomes(self.usage, self.cfg), "cycle_facts"))

    @cached_property
    def all_days(self) -> DataFrame:
        return daily.breakage_days(self.all_cycle_facts, self.cfg)

    @cached_property
    def known_cycles(self) -> DataFrame:
        """Facts of the cycles of known students, with the students' attributes."""
        outcomes = daily.with_cycle_outcomes(self.usage, self.cfg)
        return self._keep(daily.attach_students(outcomes, self.dim_student), "known_cycle_facts")

    @cached_property
    def known_cycle_facts(self) -> DataFrame:
        """`known_cycles` with their per-day arrays."""
        return daily.with_day_arrays(self.known_cycles)

    @cached_property
    def days(self) -> DataFrame:
        """The rows of the daily table as a plan, for a job that goes through them once."""
        return daily.breakage_days(self.known_cycle_facts, self.cfg).select(daily.MART_COLUMNS)

    @cached_property
    def latest(self) -> DataFrame:
        """The daily table's latest row of each cycle, without building the daily table."""
        return daily.latest_breakage(self.known_cycles, self.cfg).select(daily.MART_COLUMNS)

    @cached_property
    def mart_by_month(self) -> DataFrame:
        """The daily table with `cycle_end_month`, stored in one partition per month of cycle end.

        Cycles are brought together by month before they fan out to days, so a
        month has few files; a large month is split.
        """
        cycles = self.known_cycles.withColumn(daily.END_MONTH, F.trunc("cycle_end_date", "month"))
        facts = daily.with_day_arrays(cycles.hint("rebalance", F.col(daily.END_MONTH)))
        days = daily.breakage_days(facts, self.cfg)
        return self._keep(days.select(*daily.MART_COLUMNS, daily.END_MONTH), "student_breakage_daily", (daily.END_MONTH,))

    @cached_property
    def mart(self) -> DataFrame:
        return self.mart_by_month.select(daily.MART_COLUMNS)
