"""Exact medians of large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_medians(df: DataFrame, keys: Sequence[str], value: str, bucket: Column) -> DataFrame:
    """One row (*keys, median) per group with a non-NULL `value`.

    A plain median holds all values of a group at once.  Here the values are
    first counted per `bucket`, which must not decrease as `value` rises, so
    that only the buckets of the two middle ranks are looked at value by value.
    `df` is read twice; pass stored rows.  NULL keys form groups of their own.
    """
    values = df.where(F.col(value).isNotNull()).select(*keys, value, bucket.alias("_bucket"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = (
        values.groupBy(*keys, "_bucket")
        .agg(F.count("*").alias("_n"))
        .withColumns(
            {
                "_before": F.coalesce(F.sum("_n").over(before), F.lit(0)),
                "_size": F.sum("_n").over(Window.partitionBy(*keys)),
            }
        )
    )
    # Ranks count from 1; an odd group has one middle, taken twice.
    low, high = F.floor((F.col("_size") + 1) / 2), F.floor(F.col("_size") / 2) + 1
    middle = counts.withColumns({"_low": low, "_high": high}).where("_before < _high and _before + _n >= _low")
    middle = middle.select(*[F.col(k).alias(f"_of_{k}") for k in keys], F.col("_bucket").alias("_of_bucket"), "_before", "_low", "_high")
    same = F.col("_bucket") == F.col("_of_bucket")
    for key in keys:
        same = same & F.col(key).eqNullSafe(F.col(f"_of_{key}"))
    near = values.join(middle, same).groupBy(*keys, "_bucket", "_before", "_low", "_high", value).agg(F.count("*").alias("_n"))
    upto = F.col("_before") + F.sum("_n").over(Window.partitionBy(*keys, "_bucket").orderBy(value))
    ranked = near.withColumn("_upto", upto).withColumn("_first", F.col("_upto") - F.col("_n") + 1)

    def at(rank: str) -> Column:
        return F.max(F.when(F.col(rank).between(F.col("_first"), F.col("_upto")), F.col(value)))

    return ranked.groupBy(*keys).agg(((at("_low") + at("_high")) / 2).alias("median"))
