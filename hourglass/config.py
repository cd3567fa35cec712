"""Run parameters shared by every model."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class BreakageConfig:
    """Parameters of one build.

    as_of            reporting date; compared as midnight at its start
    cycle_days       validity of a payment, counted from the payment instant
    own_pace_from_day  first day of a cycle whose forecast uses the cycle's own pace
    commission_rate  share of used hours' value kept as commission
    trailing_cycles  window sizes of the trailing actual-breakage averages
    calendar_start, calendar_end  inclusive bounds of the date dimension
    """

    as_of: dt.date = dt.date(2026, 4, 17)
    cycle_days: int = 28
    own_pace_from_day: int = 15
    commission_rate: float = 0.20
    trailing_cycles: tuple[int, ...] = (1, 3, 6)
    calendar_start: dt.date = dt.date(2024, 1, 1)
    calendar_end: dt.date = dt.date(2027, 12, 31)

    def with_as_of(self, as_of: dt.date) -> "BreakageConfig":
        return replace(self, as_of=as_of)

    @property
    def as_of_midnight(self) -> dt.datetime:
        return dt.datetime.combine(self.as_of, dt.time())

    @property
    def max_trailing(self) -> int:
        return max(self.trailing_cycles)


DEFAULT_CONFIG = BreakageConfig()
