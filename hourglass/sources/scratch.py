"""Working tables of one run, in the shared folder of the session."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from hourglass.session import job_folder


class Scratch:
    """Tables that one run of a job writes for its own later steps.

    Writing a step's result and reading it back cuts the lineage: a lost
    executor repeats tasks of one step, not the whole job.  `drop` removes
    only tables that this object wrote, once no later step reads them.
    """

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self._folder = job_folder(spark, name)
        self._count = 0
        self._paths: dict[int, str] = {}
        self._names: dict[int, str] = {}

    def _next_path(self) -> str:
        self._count += 1
        return f"{self._folder}/{self._count - 1}"

    def save(self, df: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Write `df` as Parquet and return it as read back."""
        path = self._next_path()
        df.write.option("compression", "zstd").partitionBy(*partition_by).parquet(path)
        back = self._spark.read.schema(df.schema).parquet(path)
        self._paths[id(back)] = path
        return back

    def save_sorted(self, df: DataFrame, key: str, n_buckets: int) -> DataFrame:
        """Write `df` bucketed and sorted by `key`; tables of equal bucket number join on it without a shuffle."""
        path, name = self._next_path(), f"sorted_{uuid.uuid4().hex}"
        writer = df.repartition(n_buckets, key).write.bucketBy(n_buckets, key).sortBy(key)
        writer.option("compression", "zstd").option("path", path).saveAsTable(name)
        back = self._spark.table(name)
        self._paths[id(back)], self._names[id(back)] = path, name
        return back

    def drop(self, *tables: DataFrame) -> None:
        """Remove tables that `save` or `save_sorted` returned."""
        jvm = self._spark.sparkContext._jvm
        conf = self._spark.sparkContext._jsc.hadoopConfiguration()
        for table in tables:
            if id(table) in self._names:
                self._spark.sql(f"DROP TABLE {self._names.pop(id(table))}")
            path = jvm.org.apache.hadoop.fs.Path(self._paths.pop(id(table)))
            path.getFileSystem(conf).delete(path, True)
