"""Lines that many documents share, against a count in plain Python."""

import collections
import random
import string

from hourglass.llm import line_dedup

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def expected(texts, min_docs):
    lines = {i: (t or "").split("\n") for i, t in texts.items()}

    def key(line):
        return line.strip(line_dedup.WHITE_SPACE).translate(LOWER)

    held = collections.Counter(k for each in lines.values() for k in {key(line) for line in each} if k)
    out = {}
    for i, each in lines.items():
        kept = [line for line in each if held[key(line)] < min_docs]
        out[i] = (len(each), len(each) - len(kept), "\n".join(kept))
    return out


def test_common_lines(spark):
    rng = random.Random(1)
    # Made-up lines; some are equal but for case and white space.
    choices = ["  Common A\t", "common a", "x", "", " É", "é", "\x0b", "Once more\r"]
    texts = {i: "\n".join([*rng.choices(choices, k=rng.randrange(20)), f"rare {rng.randrange(12)}"]) for i in range(60)}
    texts |= {60: None, 61: "", 62: "\n\n", 63: "common a", 64: "long line " * 50_000, 65: "\n".join(["common a", "y"] * 20_000)}
    docs = spark.createDataFrame([(i, t, 3) for i, t in texts.items()], "doc_id long, text string, n_dropped int")
    for min_docs in (1, 5, 10):
        found = {r[0]: tuple(r[1:]) for r in line_dedup.without_common_lines(docs, min_docs).collect()}
        assert found == expected(texts, min_docs)
    assert line_dedup.without_common_lines(docs.where("doc_id < 0")).count() == 0


def test_repeated_and_missing_ids(spark):
    rows = [(1, "a\nb"), (1, "a\nb"), (1, "a"), (None, "a"), (None, "c"), (2, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [tuple(r) for r in line_dedup.without_common_lines(docs, min_docs=2).collect()]
    assert sorted(found, key=str) == sorted([(1, 2, 1, "b"), (1, 2, 1, "b"), (1, 1, 1, ""), (None, 1, 1, ""), (None, 1, 1, ""), (2, 1, 1, "")], key=str)


def test_runs_are_merged_by_level(spark):
    runs = line_dedup.LineRuns(spark, min_docs=3)
    for batch in range(7):
        runs.add(spark.createDataFrame([("a", batch), ("b", batch // 3), (f"only {batch}", batch)], "line string, doc_id long"))
    assert len(runs._runs()) == 3
    assert sorted(r.line for r in runs.common().collect()) == ["a", "b"]
    # A line that is known to be common is not stored again.
    assert runs._levels[0].where("line = 'a'").count() == 0
    runs.drop()
