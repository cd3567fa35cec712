"""Join documents whose word shingles are nearly the same, by PartEnum signatures.

A document's set holds the fingerprints of its distinct runs of five words.
Two sets with a Jaccard similarity of 0.8 or more have sizes in the same or in
adjacent size bands, and differ in at most k members, where k follows from the
band.  The domain of members is partitioned into groups of cells.  Some group
holds at most its share of the k differences, so the two sets agree on all but
that many of its cells.  Each set therefore has a signature for every way to
leave out that many cells of a group, and similar sets share a signature.

Documents with equal sets are one class and enter once.  Signatures that no
other class has are sorted out in packed form (see `recurrence`).  Classes that
share one are compared exactly, and only links that connect something new are
written, so a large group of near copies costs a few comparisons per member.  It
is compared in parts that all hold a few common members.  These connect nearly
everything, so that in a second round only what is still apart meets the rest.

Defined results: null texts and texts without words have an empty set and link
with nothing; texts with fewer than five words have one member, the whole
sequence; repeated rows are one class; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourglass.llm.components import connected_components
from hourglass.llm.recurrence import Corpus, ask_recurring, each_block, recurring
from hourglass.llm.words import LOWER_CASE, mix, slices, split_words
from hourglass.sources.scratch import Scratch

SHINGLE_WORDS = 5

# Similarity from which documents link, in percent.
LEAST_PERCENT = 80

# Members that a task compares with each other; larger families are split.
GROUP_MEMBERS = 2000

# Members of a split family that are in all its parts.
COMMON_MEMBERS = 50

# Groups beyond those needed for one common signature, for sets that differ in
# more than FEW members, and one more for every SEGMENT_GROUPS / 2.  With d
# differences and n groups, similar sets agree in 2n - d signatures or more: a group
# with one difference keeps one of its three, a group without any keeps all.
# A signature without members says little, and many sets have it, so only two of
# them within a segment of groups make a signature.  That costs similar sets one
# common signature a segment at most, which leaves LEAST_SHARED.
FEW = 5
SPARE_GROUPS = 4
SEGMENT_GROUPS = 128
LEAST_SHARED = 2 * SPARE_GROUPS

# Signatures shared with their first holder from which a set, or one of up to
# FEW_SIZE members, joins its family.  Any numbers give the same links.  With small
# ones, families grow and hold much that is not similar; with large ones, more
# pairs remain between families.
FAMILY_SHARED = 12
FEW_FAMILY_SHARED = 3

# Sets that may meet in one signature to be paired up; more of them become one family.
CROWD = 64

# Sets of up to this size may differ in FEW members at most.
FEW_SIZE = 28


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle fingerprints of each text."""
    words = split_words(texts, fold=LOWER_CASE)
    first, keys = words.runs(SHINGLE_WORDS)
    bounds = words.first_of_text()
    in_text = np.searchsorted(words.text[first], np.arange(len(texts) + 1))
    sets = [np.unique(keys[a:b]) for a, b in zip(in_text[:-1], in_text[1:], strict=True)]
    lengths = np.diff(bounds)
    short = np.flatnonzero((lengths > 0) & (lengths < SHINGLE_WORDS))
    for text, key in zip(short.tolist(), words.spans(bounds[short], bounds[short + 1]), strict=True):
        sets[text] = np.array([key])
    return sets


@lru_cache(maxsize=4096)
def size_band(size: int) -> tuple[int, int, int]:
    """Number, smallest and largest size of the band that holds `size`."""
    number, low = 0, 1
    while (high := low * 100 // LEAST_PERCENT) < size:
        number, low = number + 1, high + 1
    return number, low, high


@lru_cache(maxsize=256)
def partition(differences: int) -> tuple[int, int, int]:
    """Groups, cells in a group and cells left out, for sets that differ in at most so many members."""
    if differences <= 3:
        return 1, 2 * differences + (differences < 3), differences
    if differences <= FEW:
        return 2, 5, 2
    needed = -(-(differences + 1) // 2)
    return needed + SPARE_GROUPS + 2 * needed // SEGMENT_GROUPS, 3, 1


@lru_cache(maxsize=1024)
def _plan(band: int, high: int) -> tuple[int, int, int, int, np.ndarray] | None:
    """Of the sets up to size `high` of a band: most differences, groups, cells, cells left out, names of signatures."""
    differences = 2 * high * (100 - LEAST_PERCENT) // (100 + LEAST_PERCENT)
    if not differences:
        return None
    n_groups, n_cells, left_out = partition(differences)
    n_ways = comb(n_cells, left_out)
    names = np.arange(1, n_groups * n_ways + 1, dtype=np.uint64) + np.uint64(band << 32)
    return differences, n_groups, n_cells, left_out, mix(names).reshape(n_groups, n_ways)


def signatures(members: np.ndarray) -> np.ndarray:
    """A set's signatures for its own size band and for the next one."""
    if not len(members):
        return members
    band, _, high = size_band(len(members))
    found = []
    for number, most in ((band, high), (band + 1, size_band(high + 1)[2])):
        if not (plan := _plan(number, most)):
            continue
        differences, n_groups, n_cells, left_out, names = plan
        mixed = mix(members + np.uint64(number))
        cells = np.zeros(n_groups * n_cells, np.uint64)
        np.add.at(cells, ((mixed >> np.uint64(32)) % np.uint64(len(cells))).astype(np.int64), mixed)
        cells = cells.reshape(n_groups, n_cells)
        gone = cells if left_out == 1 else np.stack([cells[:, c].sum(axis=1) for c in map(list, combinations(range(n_cells), left_out))], axis=1)
        kept = cells.sum(axis=1)[:, None] - gone
        own = mix(kept + names)
        if differences > FEW:
            empty = kept == 0
            found += [own[~empty], *_paired(names, empty)]
        else:
            found.append(own.reshape(-1))
    return np.concatenate(found) if found else members[:0]


def _paired(names: np.ndarray, empty: np.ndarray) -> Iterator[np.ndarray]:
    """A signature for every two of a set's empty ones in the same segment of groups."""
    for at in range(0, len(names), SEGMENT_GROUPS):
        segment = slice(at, at + SEGMENT_GROUPS)
        own = names[segment][empty[segment]]
        one, other = np.triu_indices(len(own), 1)
        yield mix(own[one] + mix(own[other]))


def are_similar(a: np.ndarray, b: np.ndarray) -> bool:
    if min(len(a), len(b)) * 100 < LEAST_PERCENT * max(len(a), len(b)):
        return False
    both = np.concatenate([a, b])
    both.sort()
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * shared >= LEAST_PERCENT * (len(both) - shared)


def spanning_links(ids: list[int], sets: list[np.ndarray], connected: list[int]) -> list[tuple[int, int]]:
    """Links between similar sets that connect all that is connected, without those that add nothing.

    Sets with equal numbers in `connected` are known to be connected.  Each set is
    first reduced to the sums of its members in a number of cells.  One different
    member changes one cell at most, so sets with more different cells than
    similar sets have different members are not compared.
    """
    if len(sets) < 2:
        return []
    sizes = np.array([len(s) for s in sets])
    n_cells = 1 << min(14, int(2 * sizes.mean()).bit_length())
    cells = np.zeros((len(sets), n_cells), np.uint8)
    links = []
    cluster = np.unique(connected, return_inverse=True)[1]
    for new, own in enumerate(sets):
        np.add.at(cells[new], (mix(own) % np.uint64(n_cells)).astype(np.int64), (own >> np.uint64(50)).astype(np.uint8) | np.uint8(1))
        apart = np.flatnonzero(cluster[:new] != cluster[new])
        different = np.count_nonzero(cells[apart] != cells[new], axis=1)
        near = different * (100 + LEAST_PERCENT) <= (sizes[apart] + len(own)) * (100 - LEAST_PERCENT)
        for old in apart[near][np.argsort(different[near], kind="stable")].tolist():
            # One similar member is enough to join a cluster.
            if cluster[old] != cluster[new] and are_similar(sets[old], own):
                links.append((ids[old], ids[new]))
                cluster[cluster == cluster[old]] = cluster[new]
    return links


def near_duplicates(docs: DataFrame, group_members: int = GROUP_MEMBERS) -> DataFrame:
    """One row per document (doc_id, text): doc_id, n_shingles, component_id.

    `component_id` is the smallest doc_id that links reach, itself included.
    """
    corpus = Corpus(docs)
    n_parts = corpus.n_parts
    scratch = Scratch(docs.sparkSession, "set_join")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, doc_ids, texts, _ in each_block(batches):
            sets = shingle_sets(texts)
            sums = [[int(v.sum(dtype=np.uint64)) for v in (s, mix(s + np.uint64(1)))] for s in sets]
            signed = np.array(sums, np.uint64).reshape(-1, 2).view(np.int64)
            sizes = pa.array([len(s) for s in sets], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(sets), block)), doc_ids, sizes, pa.array(signed[:, 0]), pa.array(signed[:, 1])],
                names=["block", "doc_id", "n_shingles", "sum_1", "sum_2"],
            )

    described = scratch.save(
        corpus.blocks.mapInArrow(describe, "block long, doc_id long, n_shingles long, sum_1 long, sum_2 long")
    )
    same_set = ["n_shingles", "sum_1", "sum_2"]
    classes = described.where("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("class_id"))
    members = scratch.save(described.join(classes, same_set, "left").select("block", "doc_id", "n_shingles", "class_id"))
    scratch.drop(described)
    # The documents of each block that stand for their class.
    standing = members.where("doc_id = class_id").groupBy("block").agg(F.array_sort(F.collect_set("doc_id")).alias("standing"))

    def own_signatures(doc_ids: pa.Array, texts: pa.Array, standing: list[int]) -> tuple[list, list]:
        sets = shingle_sets(texts.take(pa.array(_places(doc_ids, standing))))
        return sets, [signatures(s) for s in sets]

    def asked(doc_ids: pa.Array, texts: pa.Array, answers: list) -> np.ndarray:
        return np.concatenate(own_signatures(doc_ids, texts, answers[0])[1])

    answers = scratch.save(ask_recurring(corpus.blocks.join(standing.hint("shuffle_hash"), "block"), asked, n_parts))

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, doc_ids, texts, (bits, standing) in each_block(batches):
            sets, own = own_signatures(doc_ids, texts, standing)
            keys = np.concatenate(own)
            recurs = recurring(keys, bits, n_parts)
            ids, few = (np.repeat(v, [len(s) for s in own])[recurs] for v in (standing, [len(s) <= FEW_SIZE for s in sets]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), block)), pa.array(ids), pa.array(keys[recurs].view(np.int64)), pa.array(few)],
                names=["block", "id", "signature", "few"],
            )

    with_standing = corpus.with_answers(answers).join(standing.hint("shuffle_hash"), "block")
    by_signature = scratch.save(with_standing.mapInArrow(held, "block long, id long, signature long, few boolean"))
    scratch.drop(answers)
    families, pairs = _candidates(by_signature, scratch)
    # What the first round connects need not be compared in the second.
    best = scratch.save(_best_pairs(pairs))
    links = scratch.save(_compared(corpus, _first_groups(families, group_members).union(_pair_groups(best))))
    components = scratch.save(connected_components(links, scratch))
    apart = _remaining_groups(_still_apart(pairs, best, components), components, scratch, group_members)
    links = links.union(scratch.save(_compared(corpus, _second_groups(families, components, scratch, group_members).union(apart))))
    components = connected_components(links, scratch).withColumnRenamed("id", "class_id")
    return members.join(components, "class_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "class_id", "doc_id").alias("component_id")
    )


def _places(doc_ids: pa.Array, wanted: list[int]) -> np.ndarray:
    known, place = np.unique(doc_ids.to_numpy(), return_index=True)
    return place[np.searchsorted(known, wanted)]


def _candidates(by_signature: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """Families (family, size, block, id), and pairs between them, such that any two similar sets are in one.

    Near copies share many signatures, and comparing them once for each would
    send every text many times.  Sets that share several signatures with the
    first holder of those make up families, and so do those that meet in a crowded
    signature.  Pairs are from different families and share as many signatures as
    similar sets must.
    """
    first = by_signature.groupBy("signature").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    held = scratch.save(by_signature.join(first.select("signature", "first"), "signature"))
    scratch.drop(by_signature)
    enough = F.when(F.max("few"), FEW_FAMILY_SHARED).otherwise(FAMILY_SHARED)
    close = held.where("id > first").groupBy("first", "id").agg((F.count("*") >= enough).alias("close")).where("close")
    families = connected_components(close.select(F.col("first").alias("a"), F.col("id").alias("b")), scratch)
    placed = scratch.save(held.join(families, "id", "left").withColumn("family", F.coalesce("component_id", "id")))
    scratch.drop(held)

    sets = scratch.save(_sets_across(placed))
    meetings = scratch.save(_meetings(sets))
    crowds = connected_components(meetings.where("crowded").select(F.col("first_family").alias("a"), F.col("family").alias("b")), scratch)
    crowds = crowds.toDF("family", "crowd")

    def with_crowds(rows: DataFrame) -> DataFrame:
        return rows.join(crowds, "family", "left").withColumn("family", F.coalesce("crowd", "family")).drop("crowd")

    pairs = scratch.save(_pairs_between(with_crowds(sets), meetings.where("not crowded")))
    scratch.drop(sets, meetings)

    members = with_crowds(placed.select("family", "block", "id").distinct())
    sizes = members.groupBy("family").agg(F.count("*").alias("size")).where("size > 1")
    families = scratch.save(members.join(sizes, "family").select("family", "size", "block", "id"))
    return families, pairs


def _sets_across(placed: DataFrame) -> DataFrame:
    """Sets with the signatures they share with other families, those with most holders first."""
    several = placed.groupBy("signature").agg(F.min("family").alias("low"), F.max("family").alias("high"), F.count("*").alias("holders"))
    across = placed.join(several.where("low < high").select("signature", "holders"), "signature")
    most_first = F.array_sort(F.collect_set(F.struct((-F.col("holders")).alias("order"), "signature")))
    return across.groupBy("id").agg(
        F.min("block").alias("block"), F.min("family").alias("family"), F.max("few").alias("few"), most_first["signature"].alias("signatures")
    )


def _meetings(sets: DataFrame) -> DataFrame:
    """Signatures by which sets of different families are found, with their holders (signature, id, family).

    Large similar sets share LEAST_SHARED signatures or more.  The one of these with
    fewest holders is never among the LEAST_SHARED - 1 most common of either set, so
    these are left out unless a small set has them too.  If more than CROWD sets still
    meet in a signature, it is `crowded`: pairing them up would take rows that grow
    with the square of their number, so their families are to become one.
    """
    held = sets.select("id", "family", "few", F.posexplode("signatures").alias("place", "signature"))
    held = held.withColumn("rare", F.col("few") | (F.col("place") >= LEAST_SHARED - 1))
    signatures = held.groupBy("signature").agg(
        F.max("few").alias("any_few"), F.count("*").alias("n"), F.count_if("rare").alias("n_rare"), F.min("family").alias("first"), F.min(F.when(F.col("rare"), F.col("family"))).alias("first_rare")
    )
    few = F.col("any_few")
    signatures = signatures.select(
        "signature",
        "any_few",
        (F.when(few, F.col("n")).otherwise(F.col("n_rare")) > CROWD).alias("crowded"),
        F.when(few, F.col("first")).otherwise(F.col("first_rare")).alias("first_family"),
    )
    return held.join(signatures, "signature").where("rare or any_few").select("signature", "id", "family", "crowded", "first_family")


def _pairs_between(sets: DataFrame, meetings: DataFrame) -> DataFrame:
    """Pairs of sets that meet, are in different families and share as many signatures as similar sets must."""
    one, other = (meetings.select("signature", F.col("id").alias(f"id_{n}"), F.col("family").alias(f"family_{n}")) for n in (1, 2))
    pairs = one.join(other, "signature").where("id_1 < id_2 and family_1 <> family_2").select("id_1", "id_2").distinct()
    for n in (1, 2):
        pairs = pairs.join(sets.select(*(F.col(c).alias(f"{c}_{n}") for c in sets.columns)), f"id_{n}")
    shared = F.size(F.array_intersect("signatures_1", "signatures_2"))
    pairs = pairs.where("family_1 <> family_2").withColumns({"n": shared, "few": F.col("few_1") | F.col("few_2")})
    pairs = pairs.where((F.col("n") >= LEAST_SHARED) | F.col("few"))
    return pairs.select("id_1", "id_2", "block_1", "block_2", "family_1", "family_2", "n", "few")


def _best_pairs(pairs: DataFrame) -> DataFrame:
    """Of all pairs between two families, the one with most common signatures."""
    pair = F.struct("id_1", "id_2", "block_1", "block_2")
    between = pairs.groupBy(F.least("family_1", "family_2"), F.greatest("family_1", "family_2"))
    return between.agg(F.max_by(pair, F.struct("n", "id_1", "id_2")).alias("pair")).select("pair.*")


def _still_apart(pairs: DataFrame, compared: DataFrame, components: DataFrame) -> DataFrame:
    """Pairs that were not compared yet and whose ends are in different components."""
    left = pairs.join(compared.select("id_1", "id_2"), ["id_1", "id_2"], "left_anti")
    for n in (1, 2):
        left = left.join(components.toDF(f"id_{n}", f"component_{n}"), f"id_{n}", "left")
    return left.where(F.coalesce("component_1", "id_1") != F.coalesce("component_2", "id_2"))


def _pair_groups(pairs: DataFrame) -> DataFrame:
    sides = F.array(*(F.struct(F.col(f"block_{n}").alias("block"), F.col(f"id_{n}").alias("id")) for n in (1, 2)))
    rows = pairs.select(F.xxhash64("id_1", "id_2").alias("group"), F.lit(0).alias("low"), F.lit(0).alias("high"), F.inline(sides))
    return rows.withColumn("connected", F.col("id"))


def _remaining_groups(pairs: DataFrame, components: DataFrame, scratch: Scratch, group_members: int) -> DataFrame:
    """Groups in which the ends of all `pairs` meet.

    Sets that pairs connect are one group, split into parts of which every two
    meet, if that sends fewer texts than a group for each pair.
    """
    pairs = scratch.save(pairs.select("id_1", "id_2", "block_1", "block_2"))
    webs = scratch.save(connected_components(pairs.select(F.col("id_1").alias("a"), F.col("id_2").alias("b")), scratch).toDF("id", "web"))
    placed = pairs.join(webs.withColumnRenamed("id", "id_1"), "id_1")
    sizes = webs.groupBy("web").agg(F.count("*").alias("size")).join(placed.groupBy("web").agg(F.count("*").alias("n_pairs")), "web")
    n_parts = _n_parts(F.col("size"), group_members)
    sizes = scratch.save(sizes.select("web", n_parts.alias("n_parts"), (F.col("size") * n_parts < 2 * F.col("n_pairs")).alias("whole")))
    single = _pair_groups(placed.join(sizes.where("not whole"), "web"))

    in_block = pairs.select("id_1", "block_1").union(pairs.select("id_2", "block_2")).distinct().toDF("id", "block")
    members = webs.join(sizes.where("whole"), "web").join(in_block, "id").join(components, "id", "left")
    split = members.withColumn("own", _part(F.col("n_parts"))).withColumn("other", F.explode(_parts(F.col("n_parts"))))
    low, high = F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")
    return single.union(split.select(F.col("web").alias("group"), low, high, "block", "id", F.coalesce("component_id", "id").alias("connected")))


def _n_parts(size: Column, group_members: int) -> Column:
    return F.ceil(size / group_members).cast("int")


def _part(n_parts: Column) -> Column:
    return F.pmod(F.xxhash64("id"), n_parts).cast("int")


def _parts(n_parts: Column) -> Column:
    return F.sequence(F.lit(0), n_parts - 1)


def _first_groups(families: DataFrame, group_members: int) -> DataFrame:
    """Families as groups; of large ones each part, with the same few members in all parts."""
    n_parts = _n_parts(F.col("size"), group_members)
    first = F.row_number().over(Window.partitionBy("family").orderBy("id"))
    common = families.where(n_parts > 1).withColumn("place", first).where(F.col("place") <= COMMON_MEMBERS)
    rows = families.withColumn("part", _part(n_parts)).select("family", "part", "block", "id")
    in_all = common.withColumn("part", F.explode(_parts(n_parts))).select("family", "part", "block", "id")
    part = F.col("part")
    return rows.union(in_all).distinct().select(F.col("family").alias("group"), part.alias("low"), part.alias("high"), "block", "id", F.col("id").alias("connected"))


def _second_groups(families: DataFrame, components: DataFrame, scratch: Scratch, group_members: int) -> DataFrame:
    """Groups in which the members of large families that are still apart meet all others.

    The largest component of a family is its core.  Each part of the core meets
    each part of the rest, and so do the parts of the rest among themselves.
    """
    large = families.where(_n_parts(F.col("size"), group_members) > 1).join(components, "id", "left")
    large = scratch.save(large.select("family", "block", "id", F.coalesce("component_id", "id").alias("connected")))
    clusters = large.groupBy("family", "connected").count()
    cores = clusters.groupBy("family").agg(
        F.max_by("connected", F.struct("count", "connected")).alias("core"), F.max("count").alias("in_core"), F.sum("count").alias("size")
    )
    split = large.join(cores.where("in_core < size"), "family")
    core_parts, rest_parts = (_n_parts(F.col(size), group_members) for size in ("in_core", "n_rest"))
    split = split.withColumn("n_rest", F.col("size") - F.col("in_core"))
    # Named by a hash, so that no other groups of the same round have their names.
    columns = [F.xxhash64("family").alias("group"), "low", "high", "block", "id", "connected"]
    core = split.where("connected = core").withColumns({"low": F.explode(_parts(rest_parts)), "high": _part(core_parts)})
    rest = split.where("connected <> core").withColumn("own", _part(rest_parts))
    with_core = rest.withColumns({"low": F.col("own"), "high": F.explode(_parts(core_parts))})
    # Parts of the rest are told from those of the core by negative numbers.
    among = rest.withColumn("other", F.explode(_parts(rest_parts))).where("own <> other")
    among = among.withColumns({"low": F.least("own", "other"), "high": -1 - F.greatest("own", "other")})
    return core.select(columns).union(with_core.select(columns)).union(among.select(columns))


def _compared(corpus: Corpus, groups: DataFrame) -> DataFrame:
    """Links (a, b) among the members of each group."""
    wanted = groups.groupBy("block").agg(F.collect_list(F.struct("id", "group", "low", "high", "connected")).alias("wanted"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, doc_ids, texts, (wanted,) in each_block(batches):
            ids = [w["id"] for w in wanted]
            for at in range(0, len(ids), 1000):
                part = wanted[at : at + 1000]
                columns = [pa.array([w[name] for w in part], kind) for name, kind in _GROUP]
                yield pa.RecordBatch.from_arrays(
                    [*columns, texts.take(pa.array(_places(doc_ids, ids[at : at + 1000])))], names=[n for n, _ in _GROUP] + ["text"]
                )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, ids, sets, connected = None, [], [], []
        for batch in slices(batches, "text"):
            own = shingle_sets(batch.column("text"))
            keys = zip(*(batch.column(name).to_pylist() for name in ("group", "low", "high")), strict=True)
            known = (batch.column(name).to_pylist() for name in ("id", "connected"))
            for key, doc_id, component, members in zip(keys, *known, own, strict=True):
                if key != now:
                    yield _as_links(spanning_links(ids, sets, connected))
                    now, ids, sets, connected = key, [], [], []
                ids.append(doc_id)
                sets.append(members)
                connected.append(component)
        yield _as_links(spanning_links(ids, sets, connected))

    group = ["group", "low", "high"]
    sent = corpus.blocks.join(wanted.hint("shuffle_hash"), "block").mapInArrow(
        send, "id long, group long, low int, high int, connected long, text string"
    )
    gathered = sent.repartition(*group).sortWithinPartitions(*group, "id")
    return gathered.mapInArrow(compare, "a long, b long").distinct()


_GROUP = (("id", pa.int64()), ("group", pa.int64()), ("low", pa.int32()), ("high", pa.int32()), ("connected", pa.int64()))


def _as_links(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([link[i] for link in links], pa.int64()) for i in (0, 1)], names=["a", "b"])
