"""The tree of shared beginnings of conversations.

Conversations that start with the same turns share work: a model can read a
common beginning once for all of them.  Each distinct sequence of first turns is
a node; its children are one turn longer.  `prefix_tree` gives every node's size,
children, leaves below it and the words that reading it and everything below it
only once would save.

Once in order, turns travel as 128-bit digests, not as texts.  A prefix is known by the sum of
its turns' digests, each mixed with its place, so the digests of all prefixes are
running sums, and a conversation with very many turns is summed in several tasks.

What a node has below it is added up in shards of whole conversations.  Each node
counts once, in the conversation with the smallest id among its members.  A shard
gives every distinct prefix of its conversations a slot by a minimal perfect hash,
scatters the counts into flat arrays and adds them up through an array of parent
slots, from the deepest level to the first.  The shards' sums of one node are then
added.  So a first turn that a third of all conversations share is one row per
shard.  Long conversations are cut into segments that go to different shards; the
counts below a segment enter it at its last turn.

Defined results: null roles and texts are empty; rows without conv_id belong to no
conversation and are left out; turns with equal numbers are ordered by role and
text, and repeated rows are repeated turns; an empty table gives no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourglass.functions.running import row_numbers, running_totals
from hourglass.llm.perfect_hash import PerfectHash
from hourglass.sources.scratch import Scratch

WORD = r"[^\x20\x09-\x0D]+"

# Turns of one conversation that stay together in a shard.
SEGMENT = 4096

# Turns that fill one shard; about 100 bytes each in memory.
SHARD_TURNS = 1 << 18

# Conversation ids that are joined into one piece of text before hashing.
IDS_PER_PIECE = 4096

_EXACT = T.DecimalType(38, 0)
_NODE = ["node_high", "node_low"]
_PARENT = ["parent_high", "parent_low"]
_SUMS = "node_high long, node_low long, n_children long, n_leaves long, saved_tokens long"


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """The turns of `conversations` (conv_id, turn, role, text) in order, without their texts.

    One row (conv_id, place, key_high, key_low, n_words) per turn, with places 1,
    2, ..., and one for the start of each conversation, at place 0 and without key.
    Turns without number come first.
    """
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        *[F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")],
        # Tells copies of a row apart, so that very many of them can be split.
        F.monotonically_increasing_id().alias("copy"),
    )
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text"), F.col("copy")]
    in_order = turns.repartitionByRange(*order).sortWithinPartitions(*order)
    # Row numbers that rise in this order, with the partition in the upper bits.
    numbered = in_order.select(
        "conv_id",
        F.monotonically_increasing_id().alias("row"),
        F.xxhash64(F.lit(1), "role", "text").alias("key_high"),
        F.xxhash64(F.lit(2), "text", "role").alias("key_low"),
        F.regexp_count("text", F.lit(WORD)).cast("long").alias("n_words"),
    )
    numbered = Scratch(conversations.sparkSession, "ordered_turns").save(numbered)
    placed = row_numbers(numbered, ["conv_id"], ["row"], F.shiftright("row", 33), "place")
    none = F.lit(None).cast("long")
    starts = numbered.groupBy("conv_id").agg(F.lit(0).cast("long"), none, none, F.lit(0).cast("long"))
    return placed.select("conv_id", "place", "key_high", "key_low", "n_words").union(starts)


def _digest(*sums: str) -> list[Column]:
    return [F.xxhash64(F.lit(seed), *sums) for seed in (1, 2)]


def _prefixes(turns: DataFrame) -> DataFrame:
    """Each prefix of each conversation, and once more, with `ends`, the one that is all of it."""
    ends = turns.groupBy("conv_id").agg(F.max("place").alias("place")).withColumn("ends", F.lit(True))
    rows = turns.withColumn("ends", F.lit(False)).unionByName(ends, allowMissingColumns=True)
    terms = {part: F.coalesce(F.xxhash64("place", f"key_{part}").cast(_EXACT), F.lit(0)) for part in ("high", "low")}
    for part, term in terms.items():
        rows = rows.withColumn(f"term_{part}", F.when(F.col(f"key_{part}").isNotNull(), term).otherwise(F.lit(0).cast(_EXACT)))
    summed = running_totals(
        rows,
        keys=["conv_id"],
        order=["place", "ends"],
        bucket=F.floor(F.col("place") / SEGMENT),
        values={f"sum_{part}": (F.col(f"term_{part}"), _EXACT) for part in terms},
    )
    for part in terms:
        summed = summed.withColumn(f"before_{part}", F.col(f"sum_{part}") - F.col(f"term_{part}"))
    has_parent = (F.col("place") > 0) & ~F.col("ends")
    node = [c.alias(name) for c, name in zip(_digest("sum_high", "sum_low"), _NODE, strict=True)]
    parent = [F.when(has_parent, c).alias(name) for c, name in zip(_digest("before_high", "before_low"), _PARENT, strict=True)]
    return summed.select("conv_id", "place", "ends", "n_words", *node, *parent)


def prefix_tree(turns: DataFrame, segment: int = SEGMENT) -> DataFrame:
    """One row per node of the tree over `turns`, as `ordered_turns` returns them.

    conv_id (the smallest member) and depth name the node's turns; parent_conv_id
    names its parent, one turn shorter.  n_convs are the conversations that start
    with it, n_children the nodes one turn longer, n_leaves the childless nodes
    from it on, saved_tokens the words from it on that only repeat, ends_sha256 the
    digest of the ids, in order, of the conversations that end with it.
    """
    scratch = Scratch(turns.sparkSession, "prefix_tree")
    prefixes = scratch.save(_prefixes(turns))
    whole = F.col("ends")
    nodes = scratch.save(
        prefixes.groupBy(*_NODE).agg(
            F.min("conv_id").alias("conv_id"),
            F.max("place").alias("depth"),
            F.count_if(~whole).alias("n_convs"),
            F.count_if(whole).alias("n_ends"),
            F.max("n_words").alias("n_words"),
            *[F.max(name).alias(name) for name in _PARENT],
        )
    )
    sums = _sums_below(prefixes.where(~whole), nodes, segment)
    ends = _digests_of_ids(prefixes.where(whole).select(*_NODE, "conv_id"))
    parents = nodes.select(*[F.col(n).alias(p) for n, p in zip(_NODE, _PARENT, strict=True)], F.col("conv_id").alias("parent_conv_id"))
    joined = nodes.join(sums, _NODE).join(ends, _NODE, "left").join(parents, _PARENT, "left")
    return joined.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )


def _sums_below(prefixes: DataFrame, nodes: DataFrame, segment: int) -> DataFrame:
    """Children, leaves and saved words of each node, itself included."""
    part = F.floor(F.col("place") / segment)
    none = [F.lit(0).cast("long").alias(name) for name in ("own", "leaves", "saved")]
    along = ["conv_id", "place", *_NODE, *_PARENT]
    own = nodes.withColumnRenamed("depth", "place").select(
        *along,
        F.lit(1).cast("long").alias("own"),
        (F.col("n_convs") == F.col("n_ends")).cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("n_words")).alias("saved"),
    )
    # What lies below a segment of a long conversation, at the segment's last turn.
    last = prefixes.where(F.col("place") % segment == segment - 1).select(*along, *none)
    later = own.where(F.col("place") >= segment).groupBy("conv_id", part.alias("part")).agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    below = Window.partitionBy("conv_id").orderBy(F.col("part").desc(), F.col("place").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    carried = last.withColumn("part", part).unionByName(later, allowMissingColumns=True).select(
        *along, "own", *[F.coalesce(F.sum(name).over(below), F.lit(0)).alias(name) for name in ("leaves", "saved")]
    )
    rows = prefixes.select(*along, *none).union(own).union(carried.where("place is not null"))

    n_shards = 1 + prefixes.count() // SHARD_TURNS
    shard = F.pmod(F.xxhash64("conv_id", part), F.lit(n_shards))
    inner = F.col("place") % segment != 0
    # Without nulls, pandas keeps all 64 bits of a key.
    parent = [F.coalesce(name, F.lit(0)).alias(name) for name in _PARENT]
    columns = [shard.alias("shard"), "place", inner.alias("inner"), *_NODE, *parent, "own", "leaves", "saved"]
    sums = rows.select(columns).groupBy("shard").applyInPandas(_shard_sums, _SUMS)
    return sums.groupBy(*_NODE).agg(*[F.sum(name).alias(name) for name in ("n_children", "n_leaves", "saved_tokens")])


def _shard_sums(rows: pd.DataFrame) -> pd.DataFrame:
    """The sums of a shard's prefixes from their own counts."""
    keys = rows[_NODE].to_numpy(np.int64).view(np.uint64)
    distinct = rows[_NODE].drop_duplicates().to_numpy(np.int64).view(np.uint64)
    table = PerfectHash(distinct[:, 0].copy(), distinct[:, 1].copy())
    slot = table.slots(keys[:, 0], keys[:, 1])
    inner = rows["inner"].to_numpy(bool)
    place = rows["place"].to_numpy(np.int64)
    own = rows["own"].to_numpy(np.int64)

    depth = np.zeros(table.size, np.int64)
    depth[slot] = place
    parent_keys = rows.loc[inner, _PARENT].to_numpy(np.int64).view(np.uint64)
    parent = np.full(table.size, -1, np.int64)
    parent[slot[inner]] = table.slots(parent_keys[:, 0], parent_keys[:, 1])

    leaves, saved, children = (np.zeros(table.size, np.int64) for _ in range(3))
    np.add.at(leaves, slot, rows["leaves"].to_numpy(np.int64))
    np.add.at(saved, slot, rows["saved"].to_numpy(np.int64))
    np.add.at(children, parent[slot[inner]], own[inner])
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        level = level[parent[level] >= 0]
        np.add.at(leaves, parent[level], leaves[level])
        np.add.at(saved, parent[level], saved[level])

    sums = pd.DataFrame(
        {
            "node_high": table.high.view(np.int64),
            "node_low": table.low.view(np.int64),
            "n_children": children,
            "n_leaves": leaves,
            "saved_tokens": saved,
        }
    )
    # The parents of a segment's first turns are in other shards.
    outer = rows.loc[~inner & (place > 0) & (own > 0), _PARENT].set_axis(_NODE, axis=1)
    return pd.concat([sums, outer.assign(n_children=1, n_leaves=0, saved_tokens=0)])


def _digests_of_ids(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's conversation ids in ascending order, joined by commas.

    The ids of a node are hashed one after another; they come in order and in
    pieces, so the task never holds all of them.
    """
    pieces = ends.groupBy(*_NODE, F.floor(F.col("conv_id") / IDS_PER_PIECE).alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")
    )
    in_order = pieces.repartition(*_NODE).sortWithinPartitions(*_NODE, "piece").select(*_NODE, "ids")
    return in_order.mapInArrow(_hash_pieces, "node_high long, node_low long, ends_sha256 string")


def _hash_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def finished(found: list[tuple]) -> pa.RecordBatch:
        high, low, digest = zip(*found, strict=True) if found else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(high, pa.int64()), pa.array(low, pa.int64()), pa.array(digest, pa.string())], [*_NODE, "ends_sha256"])

    node, digest = None, None
    for batch in batches:
        found = []
        for high, low, ids in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if (high, low) == node:
                digest.update(b"," + ids.encode())
                continue
            if node is not None:
                found.append((*node, digest.hexdigest()))
            node, digest = (high, low), hashlib.sha256(ids.encode())
        yield finished(found)
    if node is not None:
        yield finished([(*node, digest.hexdigest())])
