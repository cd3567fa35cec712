"""Each operator on small tables with odd rows, against brute force."""

import collections
import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hourglass.llm import (
    decontamination,
    language,
    mixing,
    phrase_dedup,
    set_join,
    suffix_dedup,
    token_table,
    toxicity,
    url_filter,
    vector_join,
)
from hourglass.sources.scratch import Scratch


def made_up_words(rng, n):
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: near copies, shared passages, repeats within a text, odd and repeated rows."""
    rng = random.Random(5)
    base = made_up_words(rng, 300)
    rows = {}
    for i in range(12):
        words = list(base)
        for _ in range(i * 3):
            words[rng.randrange(300)] = f"x{rng.randrange(10**6)}"
        rows[i] = " ".join(words)
    for i in range(12, 30):
        rows[i] = " ".join(made_up_words(rng, 40) + base[100 : 130 + i] + made_up_words(rng, 20))
    rows |= {30: None, 31: "", 32: " \n ", 33: "a b", 34: "A  b", 35: "x " * 120, 36: rows[0], 37: "é " + rows[1]}
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "clash") for i, t in texts.items()], "doc_id long, text string, score string")


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("doc_id < 0")


def recurring_words(texts, length):
    words = {i: (t or "").split() for i, t in texts.items()}
    windows = collections.Counter(tuple(w[k : k + length]) for w in words.values() for k in range(len(w) - length + 1))
    found = {}
    for i, w in words.items():
        starts = [k for k in range(len(w) - length + 1) if windows[tuple(w[k : k + length])] > 1]
        found[i] = {k + j for k in starts for j in range(length)}
    return words, found


def test_phrase_dedup(docs, texts, nothing):
    words, removed = recurring_words(texts, 35)
    for row in phrase_dedup.remove_recurring(docs).collect():
        kept = " ".join(w for k, w in enumerate(words[row.doc_id]) if k not in removed[row.doc_id])
        assert (row.n_words, row.n_removed, row.kept) == (len(words[row.doc_id]), len(removed[row.doc_id]), kept)
        assert row.kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()
    assert phrase_dedup.remove_recurring(nothing).count() == 0


def test_suffix_dedup(docs, texts, nothing):
    _, expected = recurring_words(texts, 50)
    found = collections.defaultdict(set)
    for row in suffix_dedup.recurring_passages(docs).collect():
        found[row.doc_id] |= set(range(row.first_word, row.last_word))
        passage = texts[row.doc_id].encode()[row.start : row.end].decode()
        assert passage.split() == texts[row.doc_id].split()[row.first_word : row.last_word]
    assert found == {i: w for i, w in expected.items() if w}
    assert suffix_dedup.recurring_passages(nothing).count() == 0


@pytest.mark.parametrize("group_members", [2000, 3])
def test_set_join(docs, texts, nothing, group_members):
    sets = {}
    for i, text in texts.items():
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in set_join.near_duplicates(docs, group_members).collect()}
    assert found == {i: (len(sets[i]), component[i]) for i in sets}
    if group_members == 3:
        assert set_join.near_duplicates(nothing).count() == 0


def test_similar_sets_share_signatures():
    rng = random.Random(2)
    for size in [*range(4, 60), 150, 400, 1500]:
        a = {rng.getrandbits(63) for _ in range(size)}
        b = set(a)
        while True:
            changed = set(b)
            changed.pop() if rng.random() < 0.5 else changed.add(rng.getrandbits(63))
            if 100 * len(a & changed) < 80 * len(a | changed):
                break
            b = changed
        if a != b:
            one, other = (set_join.signatures(np.array(sorted(s), np.uint64)) for s in (a, b))
            least = 1 if min(len(a), len(b)) <= set_join.FEW_SIZE else set_join.LEAST_SHARED
            assert len(np.intersect1d(one, other)) >= least


def test_a_crowd_of_sets_is_a_family_and_not_pairs(spark):
    # Made-up signatures: 200 sets share the same ten, and two others share just enough.
    crowd = [(0, i, s, False) for i in range(200) for s in range(10)]
    two = [(0, i, s, False) for i in (1000, 1001) for s in range(100, 100 + set_join.LEAST_SHARED)]
    scratch = Scratch(spark, "crowd")
    rows = scratch.save(spark.createDataFrame(crowd + two, "block long, id long, signature long, few boolean"))
    families, pairs = set_join._candidates(rows, scratch)
    assert [(r.id_1, r.id_2) for r in pairs.collect()] == [(1000, 1001)]
    assert {(r.family, r.size) for r in families.collect()} == {(0, 200)}
    assert families.count() == 200


def test_decontamination(spark, docs, texts, nothing):
    item = texts[0].upper().split()
    benchmark = spark.createDataFrame(
        [(1, " ".join(item[20:35])), (2, "a, B!"), (3, None), (4, "?!"), (5, " ".join(item[20:35]))], "item_id long, text string"
    )
    for group_bytes in (1 << 20, 40):
        hits = decontamination.benchmark_hits(docs, benchmark, group_bytes=group_bytes)
        found = {r.doc_id: (r.n, r.items) for r in hits.select("doc_id", "items", decontamination.n_hit_words(F.col("spans")).alias("n")).collect()}
        assert len(found) == len(texts)
        assert found[0] == found[36] == (15, ["1", "5"])
        assert found[33] == found[34] == (2, ["2"])
        assert found[30] == found[31] == (0, [])
    assert decontamination.benchmark_hits(nothing, benchmark).count() == 0
    assert decontamination.benchmark_hits(docs, benchmark.where("item_id < 0")).where(F.size("spans") > 0).count() == 0


@pytest.mark.parametrize("group_bytes", [1 << 20, 900])
def test_decontamination_by_brute_force(spark, group_bytes):
    rng = random.Random(9)
    # Made-up items, and documents that hold parts of them; few words, so that much recurs.
    items = {f"i{n}": [f"w{rng.randrange(30)}" for _ in range(rng.choice([3, 9, 10, 25]))] for n in range(30)}
    texts = {}
    for n in range(60):
        item = rng.choice(list(items.values()))
        at = rng.randrange(len(item))
        texts[n] = [*made_up_words(rng, rng.randrange(9)), *item[at : at + 14], *made_up_words(rng, 3), *item]
    rows = [(n, " ".join(w).upper()) for n, w in texts.items()]
    # Repeated rows stay repeated, and one id may have two texts.
    docs = spark.createDataFrame([*rows, *rows[:7], rows[0], (1, None), (1, "other")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, ",".join(w)) for i, w in items.items()], "item_id string, text string")
    expected = collections.Counter({(1, 0, 0, ()): 1, (1, 1, 0, ()): 1})
    for n, text in [*texts.items(), *list(texts.items())[:7], (0, texts[0])]:
        hit, found = set(), set()
        for item, words in items.items():
            size = min(10, len(words))
            windows = {tuple(words[k : k + size]) for k in range(len(words) - size + 1)}
            for k in range(len(text) - size + 1):
                if tuple(text[k : k + size]) in windows:
                    hit |= set(range(k, k + size))
                    found.add(item)
        expected[(n, len(text), len(hit), tuple(sorted(found)))] += 1
    hits = decontamination.benchmark_hits(docs, benchmark, group_bytes=group_bytes).withColumn("n_hit", decontamination.n_hit_words(F.col("spans")))
    assert collections.Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in hits.collect()) == expected


def test_token_table_round_trip(docs, texts, nothing):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    # Made-up texts around the name of an added token.
    named = ["see <|endoftext|> here", "a  <|endoftext|>  b.", "x<|endoftext|>", "<|endoftext|><|endoftext|>y z", "<|endo", "ftext|> a b"]
    texts = texts | dict(enumerate(named, 100))
    docs = docs.select("doc_id", "text").union(docs.sparkSession.createDataFrame(list(enumerate(named, 100)), "doc_id long, text string"))
    start = 0
    rows = token_table.read_token_table(token_table.token_table(docs, path)).orderBy("doc_id").collect()
    for row in rows:
        ids = [*tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 0]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert len(rows) == len(texts)
    assert token_table.read_token_table(token_table.token_table(nothing, path)).count() == 0


def test_token_ids_with_little_memory_for_pieces(monkeypatch):
    """Pieces that take each other's places, given to the tokenizer a few at a time, keep their ids."""
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_table, "SLOTS", 4)
    monkeypatch.setattr(token_table, "PIECES_AT_ONCE", 3)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder = token_table._PieceEncoder(path)
    texts = ["one two three, four five six seven", "seven six two two one", "", "eight (nine) one two"]
    expected = [[*Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, 0] for text in texts]
    for _ in range(2):
        ids, n_ids = encoder.encode(pa.array(texts), 0)
        assert [part.tolist() for part in np.split(ids, np.cumsum(n_ids)[:-1])] == expected


def test_language(spark, nothing):
    made_up = {"xx": "the cat and the dog sat", "yy": "der hund und die katze sass"}
    known = spark.createDataFrame([(text, lang) for lang, text in made_up.items()] + [(None, "xx"), ("abc", None)], "text string, lang string")
    profiles = language.learn_profiles(known)
    docs = spark.createDataFrame([(1, "the dog and a cat"), (2, "die katze und der hund"), (3, None), (4, "12 !")], "doc_id long, text string")
    assert [r.lang_pred for r in language.predict_language(docs, profiles).orderBy("doc_id").collect()] == ["xx", "yy", "und", "und"]
    assert language.predict_language(nothing, profiles).count() == 0
    assert {r.lang_pred for r in language.predict_language(docs, {}).collect()} == {"und"}


def test_toxicity(spark, nothing):
    rng = random.Random(3)
    # Made-up documents; "grumblefoo" stands for an abusive word.
    rows = [(i, " ".join([*made_up_words(rng, 30), *(["grumblefoo", "bad"] if i % 4 == 0 else []), *made_up_words(rng, 9)]), int(i % 4 == 0)) for i in range(200)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    tests = ["you grumblefoo you", "you grumblefo you grumblefooo", "plain words", None, ""]
    docs = spark.createDataFrame(list(enumerate(tests)), "doc_id long, text string")
    scores = [r.score for r in toxicity.score_toxicity(docs, model).orderBy("doc_id").collect()]
    assert scores[0] >= 0.7 and scores[1] >= 0.7
    assert max(scores[2:]) < 0.1 and len(set(scores[2:])) == 1
    assert toxicity.without_toxic(docs.withColumn("score", F.lit("clash")), model).count() == 3
    assert toxicity.score_toxicity(nothing, model).count() == 0


def toxic_among(spark, toxic, clean, tests):
    """Those of `tests` that a model calls toxic which has learned from made-up texts, each around one of the words."""
    rng = random.Random(7)
    words = [(word, 1) for word in toxic for _ in range(8)] + [(word, 0) for word in clean for _ in range(8)]
    rows = [(" ".join([*made_up_words(rng, 9), word, *made_up_words(rng, 9)]), label) for word, label in words]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    docs = spark.createDataFrame([(i, f"you {word} there") for i, word in enumerate(tests)], "doc_id long, text string")
    return [tests[r.doc_id] for r in toxicity.score_toxicity(docs, model).where("score >= 0.7").orderBy("doc_id").collect()]


def test_toxicity_of_misspellings_beside_clean_words(spark):
    clean = ["crown", "crash", "plain", "words", "idiom"]
    misspelled = ["clowm", "trassh", "idiit", "iduots"]
    assert toxic_among(spark, ["clown", "trash", "idiot", "idiots"], clean, misspelled + clean) == misspelled


def test_toxicity_of_misspellings_beyond_ascii(spark):
    # A letter left out, doubled, and changed; two changes are too many.
    misspelled = ["идот", "идиотт", "идирт"]
    assert toxic_among(spark, ["идиот"], ["слово"], [*misspelled, "ИДирр", "слово", "идея"]) == misspelled


def test_toxicity_of_a_word_that_begins_clean_ones(spark):
    assert toxic_among(spark, ["hell"], ["hello", "helloes"], ["hell", "hello", "helloes"]) == ["hell"]


def test_toxicity_of_many_terms(spark):
    rng = random.Random(8)
    terms = sorted({"".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(400)})
    assert toxic_among(spark, terms, ["plain"] * 400, terms) == terms


def test_url_filter(spark):
    rules = [("allow", "org/"), ("block", "a.org/x/")]
    urls = ["http://B.a.org/x/1?q", "http://ba.org/x/1", "https://casino.example.net/p#f", "no scheme", None, "http://a.org"]
    urls += [f"http://casino{i % 2}.net/casino/{i}" for i in range(4)] + [f"http://h{i}.net/" for i in range(20)]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules, min_support=0.01).collect()}
    assert found[0] == ("b.a.org", "/x/1", "a.org/x/", "block")
    assert found[1] == ("ba.org", "/x/1", "org/", "allow")
    assert found[2] == ("casino.example.net", "/p", None, "block")
    assert found[3] == found[4] == ("", "", None, "allow")
    assert found[5] == ("a.org", "", None, "allow")
    assert len(found) == len(urls)
    assert url_filter.judge_urls(pages.where("page_id < 0"), rules).count() == 0


def test_url_filter_finds_rare_spam(spark):
    # Made-up hosts: one casino, ten spam farms and a farm without the word, among 6000 others.
    urls = ["http://casino.net/", "http://farm.net/", *[f"http://spam-farm.net/{i}" for i in range(10)], *[f"http://h{i % 50}.net/" for i in range(6000)]]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    blocked = url_filter.judge_urls(pages, []).where("verdict = 'block'")
    assert sorted(r.page_id for r in blocked.collect()) == list(range(12))


def test_source_mix(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice(["b", "a", "B", None]), rng.randrange(0, 90)) for i in range(4000)] + [(5000, "z", 10), (5000, "z", 10)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long")
    plan = mixing.mix_plan(sizes)
    mixed = mixing.with_copies(sizes, plan)
    taken = mixed.groupBy("source").agg(F.sum(F.col("n_copies") * F.col("size")).alias("taken"), F.first("target").alias("target"), F.max("n_copies").alias("most"))
    by_source = {r.source: r for r in taken.collect()}
    total = sum(size for _, _, size in rows)
    assert sum(r.target for r in by_source.values()) == pytest.approx(1.5 * total)
    assert all(abs(r.taken - r.target) <= 90 and r.most <= 2 for r in by_source.values())
    assert mixed.exceptAll(mixing.with_copies(sizes, mixing.mix_plan(sizes))).count() == 0
    assert mixing.with_copies(sizes.where("size < 0"), mixing.mix_plan(sizes.where("size < 0"))).count() == 0


def test_source_mix_takes_long_documents_more_often(spark):
    sizes = spark.createDataFrame([(i, "a", 10 if i % 2 else 90) for i in range(20_000)], "doc_id long, source string, size long")
    plan = mixing.mix_plan(sizes, share=0.5)
    taken = dict(mixing.with_copies(sizes, plan).groupBy("size").agg(F.avg("n_copies")).collect())
    odds = {size: share / (1 - share) for size, share in taken.items()}
    # Nine times the size gives three times the odds.
    assert odds[90] / odds[10] == pytest.approx(3, rel=0.15)
    docs = sizes.select("*", F.repeat(F.lit("w "), F.col("size").cast("int")).alias("text"))
    mixed = mixing.mixed_documents(docs, plan)
    assert mixed.columns == docs.columns
    assert mixed.agg(F.sum("size")).first()[0] == pytest.approx(0.5 * 1_000_000, abs=90)


def test_vector_join(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(8, 16))
    values = [(centres[i % 8] + rng.normal(size=16) * 0.25).tolist() for i in range(120)]
    values += [values[0], [0.0] * 16, [float("nan")] * 16, [None] * 16, None, [], [1.0, 2.0]]
    vectors = spark.createDataFrame(list(enumerate(values)), "vec_id long, embedding array<double>")
    units = np.array(values[:121])
    units /= np.linalg.norm(units, axis=1)[:, None]
    links = units @ units.T >= 0.9
    component = np.arange(121)
    for _ in range(121):
        component = np.minimum(component, np.where(links, component, 10**6).min(axis=1))
    for block_vectors in (4096, 30):
        found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_join.near_vectors(vectors, block_vectors=block_vectors).collect()}
        assert len(found) == len(values)
        for i in range(len(values)):
            n, c = (int(links[i].sum()) - 1, int(component[i])) if i < 121 else (0, i)
            assert found[i] == (n, c, c == i)
    assert vector_join.near_vectors(vectors.where("vec_id < 0")).count() == 0
