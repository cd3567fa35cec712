"""The tree of shared beginnings, against one built from whole texts."""

import collections
import hashlib
import random

import numpy as np
import pytest

from hourglass.llm.perfect_hash import PerfectHash
from hourglass.llm.prefix_tree import ordered_turns, prefix_tree


def expected(rows):
    turns = collections.defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {conv: [t[2:] for t in sorted(each)] for conv, each in turns.items()}
    members = collections.defaultdict(list)
    for conv, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(conv)
    children = collections.Counter(node[:-1] for node in members if node)
    leaves, saved = collections.Counter(), collections.Counter()
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].split()) if node else 0
    out = []
    for node, convs in members.items():
        ended = ",".join(str(c) for c in convs if len(paths[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.append((min(convs), len(node), parent, len(convs), children[node], leaves[node], saved[node], hashlib.sha256(ended.encode()).hexdigest()))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Made-up conversations: common openings, copies, a long one, missing and repeated turns."""
    rng = random.Random(9)
    rows = []
    for conv in range(80):
        for turn in range(rng.randrange(1, 9)):
            rows.append((conv * 1000, turn, rng.choice(["user", "assistant"]), rng.choice(["hi there", "bye", "so  what now?"])))
    for conv in (5, 6, 7):
        rows += [(conv, turn, "user", f"turn {turn % 7}") for turn in range(40 + conv)]
    rows += [(8, None, "user", "b"), (8, None, "user", "a"), (8, 0, None, None), (8, 0, "", ""), (9, 0, "", ""), (None, 1, "user", "x")]
    return rows


@pytest.mark.parametrize("segment", [4096, 5])
def test_prefix_tree(spark, rows, segment):
    conversations = spark.createDataFrame([(*row, 1) for row in rows], "conv_id long, turn long, role string, text string, depth int")
    found = prefix_tree(ordered_turns(conversations), segment)
    assert sorted(tuple(r) for r in found.collect()) == expected(rows)


def test_no_conversations(spark):
    assert prefix_tree(ordered_turns(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))).count() == 0


def test_perfect_hash():
    rng = np.random.default_rng(1)
    high, low = rng.integers(0, 1 << 63, (2, 50_000), dtype=np.uint64)
    low[:100] = low[0]
    table = PerfectHash(high[:40_000], low[:40_000])
    slots = table.slots(high, low)
    assert sorted(slots[:40_000]) == list(range(40_000))
    assert (slots[40_000:] == -1).all()
    assert len(PerfectHash(high[:0], low[:0]).slots(high[:3], low[:3])) == 3
