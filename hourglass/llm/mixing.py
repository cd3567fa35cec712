"""Mix sources to target weights by Pareto order sampling.

Each source gets a target number of words.  All its documents enter the mix
the same certain number of whole copies; the rest of the target is filled by
a Pareto order sample with unequal chances: documents are ranked by the odds of
a random number divided by their odds of being included, and taken in that order
until the words of the rest are reached.  The odds of inclusion grow with the
square root of a document's size, so that long documents are likelier and short
ones still come in.  A source thus ends within one document of its target, and a
rerun takes the same documents.

The sample is described by one row per source (whole copies, and the rank up
to which one more copy is taken), so applying it needs no join between
documents.  Everything is built from DataFrame functions.

Defined results: a null text has size 0; a null source is a source of its own
and comes last; equal rows share one rank and are taken together; an empty
table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A word is a run of anything but blank and the controls tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"

# Ranks are grouped so finely that one group of the largest source fits a task.
RANK_GROUPS = 1 << 14


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most_copies: float) -> DataFrame:
    """One row per source: source, source_size, mean_size, target.

    `sizes` has source and size.  The sources, in code point order, take the
    `weights` in turn and share `share` times all words; none gets more than
    `most_copies` times its own words, and what it cannot take goes to the
    others by weight.
    """
    mean_size = F.avg(F.when(F.col("size") > 0, F.col("size")))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), mean_size.alias("mean_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(place - 1, F.lit(len(weights))) + 1)
    limits = sources.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(most_copies))

    # Fill all sources to one level of words per weight; those whose limit lies
    # below the level are full, and the level rises for the rest.
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    full = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * float(share) - full) / open_weight
    leveled = limits.withColumn("level", level)
    final = F.max(F.when(F.col("level") <= F.col("limit") / F.col("weight"), F.col("level"))).over(everything)
    target = F.coalesce(F.least(F.col("limit"), final * F.col("weight")), F.col("limit"))
    return leveled.select("source", "source_size", "mean_size", target.alias("target"))


def inclusion_odds(size: Column, mean_size: Column, chance: Column) -> Column:
    """Odds that a document is taken once more: those of its source's `chance`, scaled by the root of its size."""
    return chance / (1 - chance) * F.sqrt(F.greatest(size, F.lit(1)) / mean_size)


def pareto_rank(key: Column, odds: Column, seed: int) -> Column:
    """Random odds divided by the odds of inclusion; the same for the same key and seed."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11).cast("double") + 0.5) / float(1 << 53)
    return (uniform / (1 - uniform)) / odds


def mix_plan(
    sizes: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most_copies: int = 2,
    seed: int = 17,
) -> DataFrame:
    """One row per source: source, source_size, mean_size, target, copies, chance, last_rank.

    `sizes` has doc_id, source and size.  Each document is taken `copies`
    times, and once more if its rank is at most `last_rank`.
    """
    targets = source_targets(sizes, weights, share, most_copies)
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - F.col("copies") * F.col("source_size")
    plan = (
        targets.withColumn("copies", copies.cast("int"))
        .withColumn("rest", rest)
        .withColumn("chance", F.when(F.col("rest") > 0, F.col("rest") / F.col("source_size")))
    )

    open_sources = plan.where("chance is not null").select(F.col("source").alias("of"), "rest", "chance", "mean_size")
    ranked = (
        sizes.where("size > 0")
        .join(open_sources, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("rank", pareto_rank(F.col("doc_id"), inclusion_odds(F.col("size"), F.col("mean_size"), F.col("chance")), seed))
        # rank / (1 + rank) lies between 0 and 1 and keeps the order.
        .withColumn("group", F.floor(F.col("rank") / (1 + F.col("rank")) * RANK_GROUPS))
        .select("of", "rest", "rank", "group", "size")
    )
    # The rank at which the rest is reached lies in one group per source;
    # only that group is looked at document by document.
    upto = Window.partitionBy("of").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    groups = ranked.groupBy("of", "rest", "group").agg(F.sum("size").alias("words"))
    reached = (
        groups.withColumn("before", F.coalesce(F.sum("words").over(upto), F.lit(0)))
        .where("before < rest and before + words >= rest")
        .select(F.col("of").alias("in_source"), F.col("group").alias("in_group"), "before")
    )
    in_order = Window.partitionBy("of").orderBy("rank")
    last = (
        ranked.join(reached, F.col("of").eqNullSafe(F.col("in_source")) & (F.col("group") == F.col("in_group")))
        .withColumn("upto", F.col("before") + F.sum("size").over(in_order))
        # Take a document if that brings the words nearer to the rest.
        .withColumn("near", F.col("upto") - F.col("size") / 2 <= F.col("rest"))
        .groupBy("of")
        .agg(F.max(F.when(F.col("near"), F.col("rank"))).alias("taken_rank"), F.min("rank").alias("first_rank"))
        # With none taken from the group, the sample ends just before it.
        .select("of", F.coalesce("taken_rank", F.col("first_rank") * (1 - 1e-12)).alias("last_rank"))
    )
    return plan.join(last, F.col("source").eqNullSafe(F.col("of")), "left").select(
        "source", "source_size", "mean_size", "target", "copies", "chance", "last_rank"
    )


def with_copies(docs: DataFrame, plan: DataFrame, seed: int = 17) -> DataFrame:
    """`docs`, which have doc_id, source and size, with source_size, target and n_copies, the times the mix takes each row."""
    by_source = plan.withColumnRenamed("source", "plan_source")
    odds = inclusion_odds(F.col("size"), F.col("mean_size"), F.col("chance"))
    joined = docs.join(by_source, F.col("source").eqNullSafe(F.col("plan_source")))
    once_more = F.coalesce(pareto_rank(F.col("doc_id"), odds, seed) <= F.col("last_rank"), F.lit(False))
    return joined.withColumn("n_copies", F.col("copies") + once_more.cast("int")).select(
        *[docs[c] for c in docs.columns], "source_size", "target", "n_copies"
    )


def mixed_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """The rows of `docs`, with all their columns, each as often as the mix takes it."""
    packed = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct(*docs.columns).alias("document"))
    repeated = with_copies(packed, plan).where("n_copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), "n_copies")))
    return repeated.select("document.*")
