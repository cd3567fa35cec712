"""Two-level running totals equal a plain window, hot and NULL groups included."""

from __future__ import annotations

import random

from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from hourglass.functions.running import row_numbers, running_totals


def _rows(n=3000, seed=3):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        # One key holds about a third of the rows; some keys are NULL.
        key = 1 if rnd.random() < 0.33 else (None if rnd.random() < 0.05 else rnd.randint(2, 60))
        value = None if rnd.random() < 0.05 else rnd.randint(-5, 20)
        out.append((key, rnd.randint(0, 400), i, value))
    return out


def test_matches_plain_window(spark):
    df = spark.createDataFrame(_rows(), "k int, day int, id int, v int")
    for inclusive in (True, False):
        got = running_totals(
            df, ["k"], ["day", "id"], F.floor(F.col("day") / 7), {"s": (F.col("v"), "bigint")}, inclusive
        )
        frame = (Window.unboundedPreceding, 0 if inclusive else -1)
        w = Window.partitionBy("k").orderBy("day", "id").rowsBetween(*frame)
        want = df.withColumn("s", F.sum("v").over(w).cast("bigint"))
        assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))


def test_row_numbers(spark):
    df = spark.createDataFrame(_rows(1000, seed=5), "k int, day int, id int, v int")
    got = row_numbers(df, ["k"], ["day", "id"], F.col("day"), "rn")
    w = Window.partitionBy("k").orderBy("day", "id")
    want = df.withColumn("rn", F.row_number().over(w).cast("bigint"))
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))
