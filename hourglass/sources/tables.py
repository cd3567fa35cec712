"""Publishing models as tables and views, and reading them back.

Tables that readers share live at a fixed location, which holds one folder per
version.  A run writes its tables into a new folder and marks it when all are
complete; readers take the newest marked one.  So a reader, or a feed that reads
the table it replaces, never sees a half-written table, and a run that stops
half-way leaves the current version in place.  Versions of earlier runs are left
to the storage's own retention rules.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

COMPLETE = "_COMPLETE"


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a model as a temporary view (staging models are views)."""
    df.createOrReplaceTempView(name)
    return df


def publish_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Replace the Parquet table at `path` with `df` in full and return it as read back.

    Overwriting the whole table makes a rerun after a failure give the same
    table.  Reading back cuts the lineage: later steps start from the
    written files, not from a recomputation of the plan.
    """
    df.write.mode("overwrite").option("compression", "zstd").partitionBy(*partition_by).parquet(path)
    # With its schema, a partitioned table can be read even if it is empty.
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def finished_table(build: Callable[[], DataFrame], spark: SparkSession, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """The Parquet table at `path` if an earlier run has finished it, else `build()` written there."""
    mark, files = _file_system(spark, f"{path}/_SUCCESS")
    if not files.exists(mark):
        return publish_table(build(), path, partition_by)
    return spark.read.parquet(path)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def _file_system(spark: SparkSession, path: str):
    """Hadoop's path and file system for `path`, whatever storage it names."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at, at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _version_names(spark: SparkSession, location: str) -> list[str]:
    at, files = _file_system(spark, location)
    return sorted(status.getPath().getName() for status in files.listStatus(at)) if files.exists(at) else []


def new_version(spark: SparkSession, location: str) -> str:
    """A folder for the next version of the tables at `location`."""
    names = _version_names(spark, location)
    number = int(names[-1].split("-")[0]) + 1 if names else 1
    return f"{location}/{number:010d}-{uuid.uuid4().hex}"


def complete_version(spark: SparkSession, folder: str) -> None:
    """Make a version the current one; call it when all its tables are written."""
    mark, files = _file_system(spark, f"{folder}/{COMPLETE}")
    files.create(mark, True).close()


def current_version(spark: SparkSession, location: str) -> str | None:
    """The folder of the newest complete version, or None before the first."""
    for name in reversed(_version_names(spark, location)):
        mark, files = _file_system(spark, f"{location}/{name}/{COMPLETE}")
        if files.exists(mark):
            return f"{location}/{name}"
    return None


def replace_table(df: DataFrame, location: str) -> DataFrame:
    """Write `df` as the new version of the table at `location` and return it as read back."""
    folder = new_version(df.sparkSession, location)
    back = publish_table(df, f"{folder}/table")
    complete_version(df.sparkSession, folder)
    return back


def read_current(spark: SparkSession, location: str) -> DataFrame:
    """The table that `replace_table` last completed at `location`."""
    folder = current_version(spark, location)
    if folder is None:
        raise FileNotFoundError(f"no complete version at {location}")
    return spark.read.parquet(f"{folder}/table")
