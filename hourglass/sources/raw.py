"""The three raw input tables and their declared schemas.

Schemas are explicit so a CSV load never infers types: ids are 64-bit,
times are wall-clock timestamps without a zone, hours and prices are exact
decimals with two fraction digits.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourglass.sources.tables import replace_table

RAW_STUDENTS_SCHEMA = T.StructType(
    [
        T.StructField("student_id", T.LongType()),
        T.StructField("join_ts", T.TimestampNTZType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("acquisition_channel", T.StringType()),
        T.StructField("persona", T.StringType()),
        T.StructField("first_subject", T.StringType()),
    ]
)

RAW_PAYMENTS_SCHEMA = T.StructType(
    [
        T.StructField("payment_id", T.LongType()),
        T.StructField("student_id", T.LongType()),
        T.StructField("payment_ts", T.TimestampNTZType()),
        T.StructField("hours", T.IntegerType()),
        T.StructField("price_per_hour_usd", T.DecimalType(12, 2)),
    ]
)

RAW_LESSONS_SCHEMA = T.StructType(
    [
        T.StructField("lesson_id", T.LongType()),
        T.StructField("student_id", T.LongType()),
        T.StructField("booking_ts", T.TimestampNTZType()),
        T.StructField("hours_booked", T.DecimalType(12, 2)),
    ]
)

INBOUND_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

RAW_SCHEMAS = {
    "raw_students": RAW_STUDENTS_SCHEMA,
    "raw_payments": RAW_PAYMENTS_SCHEMA,
    "raw_lessons": RAW_LESSONS_SCHEMA,
    "inbound_lines": INBOUND_LINES_SCHEMA,
}


@dataclass(frozen=True)
class RawTables:
    students: DataFrame
    payments: DataFrame
    lessons: DataFrame


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project a loaded table onto the declared schema, in declared order."""
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan one Parquet table `<source_dir>/<name>.parquet`.

    Known raw tables are projected onto their declared schema, so a file
    written with a wider type still yields the documented one.
    """
    df = spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
    schema = RAW_SCHEMAS.get(name)
    return _conform(df, schema) if schema is not None else df


def read_raw_tables(spark: SparkSession, source_dir: str) -> RawTables:
    return RawTables(
        students=read_table(spark, source_dir, "raw_students"),
        payments=read_table(spark, source_dir, "raw_payments"),
        lessons=read_table(spark, source_dir, "raw_lessons"),
    )


def load_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Load headered CSV files with a fixed schema; a malformed row fails the load.

    An empty field is NULL, a quoted empty field is empty text; quotes are
    doubled inside quoted fields, which may hold line breaks.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("multiLine", True)
        .option("escape", '"')
        # What an unquoted empty field reads as; any text that no field has keeps it apart from "".
        .option("nullValue", "\0")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
        .csv(path)
    )


def load_raw_tables(spark: SparkSession, folder: str, location: Callable[[str], str]) -> dict[str, DataFrame]:
    """First load: `<folder>/<table>` as CSV into the tables at `location(table)`, in place of earlier ones."""
    return {
        name: replace_table(load_csv(spark, f"{folder}/{name}", RAW_SCHEMAS[name]), location(name))
        for name in ("raw_students", "raw_payments", "raw_lessons")
    }


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column: row_count, null_count, distinct_count."""
    parts = []
    for name, df in tables.items():
        counts = df.agg(
            F.count("*").alias("row_count"),
            *[F.count_if(F.col(c).isNull()).alias(f"{c}_nulls") for c in df.columns],
            *[F.count_distinct(F.col(c)).alias(f"{c}_values") for c in df.columns],
        )
        columns = [
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}_nulls").alias("null_count"),
                F.col(f"{c}_values").alias("distinct_count"),
            )
            for c in df.columns
        ]
        profiled = counts.select(F.lit(name).alias("table_name"), "row_count", F.inline(F.array(*columns)))
        parts.append(profiled.select("table_name", "column_name", "row_count", "null_count", "distinct_count"))
    return reduce(DataFrame.union, parts)
