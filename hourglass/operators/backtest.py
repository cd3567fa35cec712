"""What the breakage table would have shown at earlier reporting dates.

Both jobs work at cycle grain on the per-cycle usage arrays of the daily
table, so no day table is rebuilt per date:

* `as_of_replay` tags each cycle with every reporting date on or after its
  start (a generator, not a join), takes the prefix of its running usage up
  to that date, and recomputes closure, history and the latest forecast
  with the date as "today".
* `point_in_time_backtest` and `pace_switch_tuning` recompute the forecasts of
  closed cycles from only the cycles already closed on each day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass.config import BreakageConfig
from hourglass.functions.dates import date_lit
from hourglass.functions.running import running_totals
from hourglass.operators.daily import forecast_breakage


def month_end_dates(first: dt.date, last: dt.date) -> list[dt.date]:
    """Last day of every month from `first`'s month to `last`'s month."""
    out = []
    y, m = first.year, first.month
    while (y, m) <= (last.year, last.month):
        ny, nm = (y + 1, 1) if m == 12 else (y, m + 1)
        out.append(dt.date(ny, nm, 1) - dt.timedelta(days=1))
        y, m = ny, nm
    return out


def as_of_replay(profile: DataFrame, dates: Sequence[dt.date], cfg: BreakageConfig) -> DataFrame:
    """Per reporting date: cycle counts, settled and estimated breakage dollars.

    `profile` is `daily.cycle_usage_profile` built with an `as_of` at or
    after every date, restricted to the cycles of known students.
    """
    r = F.col("as_of")
    tagged = profile.withColumn("as_of", F.explode(F.array(*[date_lit(d) for d in dates])))
    last_day = F.least(F.date_sub(F.col("cycle_end_date"), 1), r, date_lit(cfg.calendar_end))
    tagged = tagged.withColumn("_last_r", last_day).where(F.col("_first_day") <= F.col("_last_r"))
    n = F.datediff("_last_r", "_first_day") + 1
    midnight = r.cast("timestamp_ntz")
    tagged = tagged.withColumns(
        {
            "_closed_r": F.col("valid_to") <= midnight,
            "_cum_r": F.element_at("_cum", n).cast("double"),
            "_max_cum_r": F.array_max(F.slice("_cum", 1, n)),
            "_elapsed_r": F.datediff("_last_r", "cycle_start_date") + 1,
        }
    )
    pace = F.when(F.col("_closed_r"), F.col("_max_cum_r").cast("double") / F.col("total_cycle_days"))
    with_hist = running_totals(
        tagged.withColumn("_pace_r", pace),
        keys=["student_id", "as_of"],
        order=["payment_rk"],
        bucket=F.trunc(F.to_date("valid_from"), "month"),
        values={
            "_hs": (F.col("_pace_r"), "double"),
            "_hn": (F.when(F.col("_pace_r").isNotNull(), F.lit(1)), "bigint"),
        },
        inclusive=False,
    )
    hist = F.when(F.col("_hn") > 0, F.col("_hs") / F.col("_hn"))
    price = F.col("price_per_hour_usd")
    hours = F.col("hours_purchased").cast("double")
    predicted = forecast_breakage(F.col("_cum_r"), F.col("_elapsed_r"), F.col("total_cycle_days"), hist, hours, cfg)
    actual_usd = (F.greatest(F.lit(0), F.col("hours_purchased") - F.col("_max_cum_r")) * price).cast("double")
    closed = F.col("_closed_r")
    # A date without cycles has a row of zeros.
    every_date = profile.sparkSession.createDataFrame([(d,) for d in dates], "as_of date")
    return with_hist.unionByName(every_date, allowMissingColumns=True).groupBy("as_of").agg(
        F.count("_last_r").alias("n_cycles"),
        F.count_if(closed).alias("n_closed"),
        F.count_if(~closed).alias("n_open"),
        F.coalesce(F.sum(F.when(closed, actual_usd)), F.lit(0.0)).alias("actual_breakage_usd"),
        F.coalesce(F.sum(F.when(~closed, predicted * price.cast("double"))), F.lit(0.0)).alias(
            "predicted_breakage_usd"
        ),
    )


def _pace_errors(facts: DataFrame) -> DataFrame:
    """Forecast errors of closed cycles by day of cycle, by the known history and by the cycle's own pace.

    The history on a day is the mean final pace of the student's cycles that
    have ended by then.  Cycles end in the order of their rank, so these are
    all earlier than a cycle that still runs, and a running total over ends and
    day rows in order of time gives the history of every day row.
    """
    end_day = F.to_date("valid_to")
    # A cycle's pace is known from the first midnight at or after its end.
    known_from = F.when(F.col("valid_to") == end_day.cast("timestamp_ntz"), end_day).otherwise(F.date_add(end_day, 1))
    pace = F.col("final_avg_hours_per_day")
    ends = facts.where(pace.isNotNull()).select("student_id", known_from.alias("_day"), F.lit(0).alias("_kind"), pace.alias("_pace"))
    days = (
        facts.where("is_cycle_closed")
        .select(
            "student_id",
            "cycle_start_date",
            "total_cycle_days",
            F.col("hours_purchased").cast("double").alias("_hours"),
            "actual_breakage",
            F.inline(F.arrays_zip("_days", "_cum")),
        )
        .select(
            "student_id",
            F.col("_days").alias("_day"),
            F.lit(1).alias("_kind"),
            (F.datediff("_days", "cycle_start_date") + 1).cast("int").alias("days_elapsed_in_cycle"),
            F.col("_cum").cast("double").alias("_cum"),
            "total_cycle_days",
            "_hours",
            "actual_breakage",
        )
    )
    rows = running_totals(
        days.unionByName(ends, allowMissingColumns=True),
        keys=["student_id"],
        order=["_day", "_kind"],
        bucket=F.trunc("_day", "month"),
        values={"_sum": (F.col("_pace"), "double"), "_n": (F.when(F.col("_pace").isNotNull(), F.lit(1)), "bigint")},
    ).where("_kind = 1")

    def error(pace: Column) -> Column:
        used = F.least("_hours", F.greatest(pace * F.col("total_cycle_days"), F.col("_cum")))
        return F.col("_hours") - used - F.col("actual_breakage")

    own = F.col("_cum") / F.col("days_elapsed_in_cycle")
    errors = rows.select(
        "days_elapsed_in_cycle",
        error(F.coalesce(F.col("_sum") / F.col("_n"), own)).alias("history_error"),
        error(own).alias("own_error"),
    )
    sums = {}
    for name in ("history_error", "own_error"):
        sums |= {name: F.sum(name), f"abs_{name}": F.sum(F.abs(name))}
    return errors.groupBy("days_elapsed_in_cycle").agg(
        F.count("*").alias("n_cycles"), F.count("own_error").alias("n_forecasts"), *[total.alias(name) for name, total in sums.items()]
    )


def point_in_time_backtest(facts: DataFrame, cfg: BreakageConfig) -> DataFrame:
    """Forecast error by day of cycle with the history known on each day.

    `facts` are the cycle facts (usage arrays, final pace, actuals) of the daily
    table's cycles.
    """
    early = F.col("days_elapsed_in_cycle") < cfg.own_pace_from_day

    def mean(name: str) -> Column:
        return F.try_divide(F.when(early, F.col(name.format("history"))).otherwise(F.col(name.format("own"))), F.col("n_forecasts"))

    return _pace_errors(facts).select(
        "days_elapsed_in_cycle",
        "n_cycles",
        mean("abs_{}_error").alias("mean_abs_error_hours"),
        mean("{}_error").alias("mean_error_hours"),
    )


def pace_switch_tuning(facts: DataFrame, cfg: BreakageConfig) -> DataFrame:
    """Forecast error over all closed cycles for every day on which the pace rule could switch.

    Before the switch day the forecast uses the history, from it on the cycle's
    own pace.  The errors of both paces are summed by day of cycle in one pass;
    each switch day then adds up one of them per day.
    """
    names = ["n_forecasts", "history_error", "own_error", "abs_history_error", "abs_own_error"]
    # One row of at most `cycle_days` entries, also when no cycle is closed.
    days = _pace_errors(facts).agg(F.collect_list(F.struct("days_elapsed_in_cycle", *names)).alias("days"))
    switches = days.select(F.explode(F.sequence(F.lit(1), F.lit(cfg.cycle_days + 1))).alias("switch_day"), "days")
    per_day = switches.select("switch_day", F.inline_outer("days"))
    early = F.col("days_elapsed_in_cycle") < F.col("switch_day")
    n = F.coalesce(F.sum("n_forecasts"), F.lit(0))

    def mean(history: str, own: str) -> Column:
        return F.try_divide(F.sum(F.when(early, F.col(history)).otherwise(F.col(own))), n)

    return per_day.groupBy("switch_day").agg(
        n.alias("n_forecasts"),
        mean("abs_history_error", "abs_own_error").alias("mean_abs_error_hours"),
        mean("history_error", "own_error").alias("mean_error_hours"),
    )
