"""Breakage of cycles that started in the same week, by day of cycle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.config import BreakageConfig
from hourglass.functions.dates import monday_week_start
from hourglass.operators.daily import forecast_breakage


def cohort_matrix(facts: DataFrame, cfg: BreakageConfig) -> DataFrame:
    """Mean predicted and actual breakage dollars by start week and day of cycle.

    `facts` are the cycle facts of known students.  All days of a cycle are
    summed side by side from its arrays, so no day rows are made.
    """
    price, hours = F.col("price_per_hour_usd").cast("double"), F.col("hours_purchased").cast("double")
    history, total = F.col("historic_avg_hours_per_day"), F.col("total_cycle_days")
    # Cycles that began before the calendar have no entries for their first days.
    skipped = F.datediff("_first_day", "cycle_start_date")
    predicted = F.transform(
        "_cum", lambda cum, i: forecast_breakage(cum.cast("double"), i + 1 + F.col("_skipped"), total, history, hours, cfg) * price
    )
    cycles = facts.withColumn("_skipped", skipped).select(
        monday_week_start(F.col("cycle_start_date")).alias("cohort_week"),
        "_skipped",
        F.size("_cum").alias("_n_days"),
        predicted.alias("_predicted"),
        F.when(F.col("is_cycle_closed"), F.col("actual_breakage_usd")).alias("_actual"),
    )
    sums, days = [], []
    for day in range(1, cfg.cycle_days + 1):
        at = F.lit(day - 1) - F.col("_skipped")
        has_day = at.between(F.lit(0), F.col("_n_days") - 1)
        sums += [
            F.avg(F.get("_predicted", at)).alias(f"_predicted_{day}"),
            F.avg(F.when(has_day, F.col("_actual"))).alias(f"_actual_{day}"),
            F.count_if(has_day).alias(f"_n_{day}"),
        ]
        days.append(
            F.struct(
                F.lit(day).alias("days_elapsed_in_cycle"),
                F.col(f"_predicted_{day}").alias("avg_predicted_breakage_usd"),
                F.col(f"_actual_{day}").alias("avg_actual_breakage_usd"),
                F.col(f"_n_{day}").alias("n_cycles"),
            )
        )
    weeks = cycles.groupBy("cohort_week").agg(*sums)
    size = F.greatest(*[f"_n_{day}" for day in range(1, cfg.cycle_days + 1)])
    rows = weeks.select("cohort_week", size.alias("cohort_size"), F.inline(F.array(*days))).where("n_cycles > 0")
    measures = ["avg_predicted_breakage_usd", "avg_actual_breakage_usd", "n_cycles", "cohort_size"]
    return rows.select("cohort_week", "days_elapsed_in_cycle", *measures)
