"""Breakage analytics on Spark.

Breakage is the part of a prepaid block of lesson hours that expires unused.
This package turns raw tables of students, payments and lesson bookings into
payment cycles, a lesson ledger that allocates every booking to the cycles
covering it, and a daily breakage table that forecasts unused hours while a
cycle is open and settles the actual figure once it closes.  Reports, data
checks, file feeds and streaming maintenance sit on top.

Every step is a DataFrame-to-DataFrame function; nothing is collected to the
driver.
"""

from hourglass.config import BreakageConfig

__all__ = ["BreakageConfig"]
