"""Running totals that stay parallel when one group is huge.

A plain `sum(...).over(Window.partitionBy(k).orderBy(o))` sends every row of a
group to one task.  One student can hold a large share of all lessons, so the
ledger's running balances and the payment ranks are computed in two levels
instead:

1. rows are split into buckets by a column that never decreases along the
   order (a booking day, a payment month), and each (group, bucket) is summed
   with a map-side partial aggregation;
2. a small window over the bucket sums gives each bucket the total of all
   earlier buckets of its group;
3. those offsets are unioned into the rows as one leading row per bucket,
   and a window partitioned by (group, bucket) adds the running part.

Only step 2 sees a whole group, and it holds one row per bucket.  The union
keeps NULL group keys together without null-safe joins, so NULL forms one
group as it does in a plain window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_IS_OFFSET = "_rt_is_offset"
_BUCKET = "_rt_bucket"


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    bucket: Column,
    values: dict[str, tuple[Column, T.DataType]],
    inclusive: bool = True,
) -> DataFrame:
    """Add running sums of `values` within `keys`, ordered by `order`.

    `values` maps an output column name to (expression, type).  The sum skips
    NULLs and is NULL while no non-NULL value has been seen.  With
    `inclusive=False` the current row is left out.  `bucket` must not
    decrease along `order` within a group, and `order` must be a total order
    (end it with a unique column) for results to be deterministic.
    """
    keys = list(keys)
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    base = df.withColumn(_BUCKET, bucket)
    tmp = {name: f"_rt_v_{i}" for i, name in enumerate(values)}
    present = {name: f"_rt_n_{i}" for i, name in enumerate(values)}
    for name, (expr, dtype) in values.items():
        base = base.withColumn(tmp[name], expr.cast(dtype))

    part = keys + [_BUCKET]
    bucket_sums = base.groupBy(*part).agg(
        *[F.sum(tmp[n]).alias(tmp[n]) for n in values],
        *[F.count(tmp[n]).alias(present[n]) for n in values],
    )
    before = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = bucket_sums.select(
        *part,
        *[
            F.when(F.sum(present[n]).over(before) > 0, F.sum(tmp[n]).over(before))
            .cast(values[n][1])
            .alias(tmp[n])
            for n in values
        ],
    ).withColumn(_IS_OFFSET, F.lit(True))

    rows = base.withColumn(_IS_OFFSET, F.lit(False))
    combined = rows.unionByName(offsets, allowMissingColumns=True)
    frame_end = 0 if inclusive else -1
    w = (
        Window.partitionBy(*part)
        .orderBy(F.col(_IS_OFFSET).desc(), *order_cols)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    out = combined.select(
        "*", *[F.sum(tmp[n]).over(w).cast(values[n][1]).alias(n) for n in values]
    ).where(~F.col(_IS_OFFSET))
    return out.drop(_IS_OFFSET, _BUCKET, *tmp.values())


def row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    bucket: Column,
    name: str,
) -> DataFrame:
    """`row_number()` within `keys` by `order`, computed as a running count."""
    return running_totals(df, keys, order, bucket, {name: (F.lit(1), T.LongType())})
