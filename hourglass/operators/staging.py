"""Staging projections: rename and type the raw columns, one row per raw row.

Nothing is filtered or de-duplicated here, so repeated raw rows stay
repeated and the uniqueness checks on staged tables can see them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOURS = "decimal(12,2)"


def stage_students(raw_students: DataFrame) -> DataFrame:
    return raw_students.select(
        F.col("student_id").cast("bigint"),
        F.col("join_ts").cast("timestamp_ntz").alias("joined_at"),
        "country_code",
        "acquisition_channel",
        "persona",
        "first_subject",
    )


def stage_payments(raw_payments: DataFrame) -> DataFrame:
    return raw_payments.select(
        F.col("payment_id").cast("bigint"),
        F.col("student_id").cast("bigint"),
        F.col("payment_ts").cast("timestamp_ntz").alias("paid_at"),
        F.col("hours").cast(HOURS).alias("hours_purchased"),
        F.col("price_per_hour_usd").cast(HOURS),
    )


def stage_lessons(raw_lessons: DataFrame) -> DataFrame:
    return raw_lessons.select(
        F.col("lesson_id").cast("bigint"),
        F.col("student_id").cast("bigint"),
        F.col("booking_ts").cast("timestamp_ntz").alias("booked_at"),
        F.col("hours_booked").cast(HOURS),
    )
