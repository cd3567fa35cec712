"""Drop lines that many documents share, such as menus, license lines and signatures.

Documents come in batches.  `LineRuns` keeps how many documents hold each line
as sorted runs of line hashes: a new batch is counted by line, leaves out the
lines that an earlier run already shows to be common, and becomes a run of its
own.  Two runs of one level are merged into one of the next, so a batch is
written again only once per level and a lookup meets few runs.  All runs have the
same buckets, so lookups and merges go bucket by bucket without a shuffle.

Two lines are equal when they have the same key: the line without white space at
both ends, with A to Z in lower case.  A line that a third of all documents share
is counted before it is shuffled, and its places are split over tasks when the
common lines are looked up.

Defined results: a null or empty text is one empty line; a repeated document id
counts once, and rows without id count as one document; rows with equal id and
text get equal results; an empty table gives an empty one.  Everything is built
from DataFrame functions.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.sources.scratch import Scratch

WHITE_SPACE = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """What lines are compared by."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), string.ascii_uppercase, string.ascii_lowercase)


def lines_of(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


class LineRuns:
    """How many documents hold each line, as levelled sorted runs of (line, n_docs)."""

    def __init__(self, spark: SparkSession, min_docs: int):
        self._scratch = Scratch(spark, "line_runs")
        self._min_docs = min_docs
        self._n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        # At most one run per level; each level holds twice the batches of the one before.
        self._levels: list[DataFrame | None] = []

    def _runs(self) -> list[DataFrame]:
        return [run for run in self._levels if run is not None]

    def _save(self, counts: DataFrame) -> DataFrame:
        return self._scratch.save_sorted(counts, "line", self._n_buckets)

    def add(self, lines: DataFrame) -> None:
        """Add a batch of (line, doc_id) whose documents are in no other batch."""
        fresh = lines.select("line", "doc_id").distinct().groupBy("line").agg(F.count("*").alias("n_docs"))
        for run in self._runs():
            fresh = fresh.join(run.where(F.col("n_docs") >= self._min_docs), "line", "left_anti")
        new = self._save(fresh)
        for level, old in enumerate(self._levels):
            if old is None:
                self._levels[level] = new
                return
            merged = self._save(_merged(old, new))
            self._scratch.drop(old, new)
            self._levels[level], new = None, merged
        self._levels.append(new)

    def common(self) -> DataFrame:
        """The lines (line) that at least `min_docs` documents hold."""
        return reduce(_merged, self._runs()).where(F.col("n_docs") >= self._min_docs).select("line")

    def drop(self) -> None:
        """Remove all runs."""
        self._scratch.drop(*self._runs())
        self._levels = []


def _merged(one: DataFrame, other: DataFrame) -> DataFrame:
    """Two runs as one, line by line."""
    both = one.join(other.select("line", F.col("n_docs").alias("more")), "line", "full")
    return both.select("line", (F.coalesce("n_docs", F.lit(0)) + F.coalesce("more", F.lit(0))).alias("n_docs"))


def without_common_lines(docs: DataFrame, min_docs: int = 10, min_length: int = 1, n_batches: int = 4) -> DataFrame:
    """One row (doc_id, n_lines, n_dropped, kept) per row of `docs` (doc_id, text).

    Lines whose key has at least `min_length` characters and occurs in at least
    `min_docs` documents are dropped; `kept` holds the others.
    """
    scratch = Scratch(docs.sparkSession, "line_dedup")
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("version"))
    places = (
        texts.select("doc_id", "version", F.posexplode(lines_of(F.col("text"))).alias("place", "content"))
        .withColumn("key", line_key(F.col("content")))
        .where(F.char_length("key") >= min_length)
        .select(
            "doc_id",
            "version",
            "place",
            F.unhex(F.md5("key")).alias("line"),
            F.pmod(F.xxhash64("doc_id"), F.lit(n_batches)).cast("int").alias("batch"),
        )
    )
    places = scratch.save(places, partition_by=("batch",))
    runs = LineRuns(docs.sparkSession, min_docs)
    for batch in range(n_batches):
        runs.add(places.where(F.col("batch") == batch))
    common = scratch.save(runs.common())
    runs.drop()

    dropped = (
        places.join(common, "line", "left_semi")
        .groupBy(F.col("doc_id").alias("of"), F.col("version").alias("of_version"))
        .agg(F.sort_array(F.collect_set("place")).alias("dropped"))
    )
    same_text = F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("version") == F.col("of_version"))
    # The places grow with the documents, so both sides are sorted at any size.
    judged = texts.join(scratch.save(dropped).hint("merge"), same_text, "left").select(
        "doc_id", lines_of(F.col("text")).alias("lines"), F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped")
    )
    return judged.select(
        "doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        F.size("dropped").cast("long").alias("n_dropped"),
        F.array_join(_between("lines", "dropped"), "\n").alias("kept"),
    )


def _between(lines: str, dropped: str) -> Column:
    """The lines before, between and after the dropped places, in one pass over them."""
    upto = f"coalesce(get({dropped}, i), size({lines}))"
    return F.expr(f"flatten(transform(concat(array(-1), {dropped}), (last, i) -> slice({lines}, last + 2, {upto} - last - 1)))")
