"""Score texts for toxicity by a learned lexicon that also catches misspellings.

The lexicon holds words, and stems that stand for all their endings, which
labelled toxic documents use and clean ones do not.  It is kept as a trie and
intersected with Levenshtein automata: the product is one finite automaton
that accepts every word within one edit of a long enough term.  Words that clean
texts use, such as crown beside clown, are no misspellings.  An edit changes one
letter of any alphabet, however many bytes it takes.  All words of a batch run
through it side by side as array steps, and nearly all leave it after a few
letters.

Each hit is read in its context.  Terms inside quotation marks count as
quotation, others as abuse, and terms close together weigh more than the same
number spread over a long text.  A logistic model over these counts, fitted to
the labelled documents, gives the score.

Defined results: null and empty texts have no hits and get the score of a text
without any; repeated texts get equal scores; without toxic examples the
lexicon is empty and all texts get one low score.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.llm.words import ALPHANUMERIC, LOWER_CASE, Words, slices, split_words, text_bytes

# Labelled rows that lexicon and model are fitted to, at most.
MOST_EXAMPLES = 20_000

TOXIC_FROM = 0.7

# Words with fewer letters must match exactly.
LETTERS_FOR_AN_EDIT = 5

STEM_LETTERS = 4

# Hits within this many words of each other make up one context window.
WINDOW_WORDS = 50

# Marks that count like the plain quotation mark.
QUOTATION_MARK = "[“”„«»]"

FEATURES = ("abuse", "misspelled", "quoted", "densest")


class LexiconAutomaton:
    """Accepts the words of a trie of terms.

    A term that ends in * is a stem and accepts all its endings; one that ends
    in ~ also accepts every word within one edit, unless its fingerprint is in
    `correct`.
    """

    EXACT, EDITED = 1, 2

    def __init__(self, terms: list[str]):
        children: list[dict[int, int]] = [{}]
        ends: dict[int, tuple[bool, bool]] = {}
        self.correct = np.zeros(0, np.uint64)
        for term in terms:
            node = 0
            for letter in map(ord, term.rstrip("*~")):
                if letter not in children[node]:
                    children[node][letter] = len(children)
                    children.append({})
                node = children[node][letter]
            is_stem, allows_edit = ends.get(node, (False, False))
            ends[node] = (is_stem or term.endswith("*"), allows_edit or term.endswith("~"))
        # Nodes from which a term that allows an edit can still be reached.
        tolerant = [node in ends and ends[node][1] for node in range(len(children))]
        for node in reversed(range(len(children))):
            tolerant[node] |= any(tolerant[child] for child in children[node].values())

        letters = sorted({letter for node in children for letter in node})
        # The last place stands for all letters beyond those of the terms.
        self.symbol = np.zeros(max([255, *letters]) + 2, np.int64)
        self.symbol[letters] = np.arange(1, len(letters) + 1)
        self.symbol[:128] = self.symbol[LOWER_CASE[:128]]

        def closed(positions: set[tuple[int, int]]) -> frozenset:
            """With those that are reached by leaving out a letter of the term."""
            skipped = {(child, 1) for node, edits in positions if not edits for child in children[node].values() if tolerant[child]}
            return frozenset(positions | skipped)

        def accepted(state: frozenset) -> int:
            kinds = [self.EDITED if edits else self.EXACT for node, edits in state if node in ends and (not edits or ends[node][1])]
            return min(kinds, default=0)

        start = closed({(0, 0)})
        states, rows, self.accept = {frozenset(): 0, start: 1}, [[0] * (len(letters) + 1)], [0]
        waiting = [start]
        stem_found = len(letters) + 1  # marks a row to be filled with its own state
        for state in waiting:
            own = states[state]
            self.accept.append(accepted(state))
            if any(not edits and ends.get(node, (False, False))[0] for node, edits in state):
                rows.append([own] * stem_found)
                continue
            row = []
            for letter in [None, *letters]:
                after = set()
                for node, edits in state:
                    if letter in children[node]:
                        after.add((children[node][letter], edits))
                    if not edits and tolerant[node]:
                        after.add((node, 1))
                        after |= {(child, 1) for child in children[node].values() if tolerant[child]}
                after = closed(after)
                if after not in states:
                    states[after] = len(states)
                    waiting.append(after)
                row.append(states[after])
            rows.append(row)
        self.next = np.array(rows, np.int32)
        self.accept = np.array(self.accept, np.int8)

    def match(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Indexes of the accepted words in order, and EXACT or EDITED for each."""
        begins = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
        letters = np.frombuffer(words.data.tobytes().decode().encode("utf-32-le"), np.uint32)
        symbols = self.symbol[np.minimum(letters, len(self.symbol) - 1)]
        at, end = begins[words.start], begins[words.end]
        word = np.arange(len(at))
        state = np.ones(len(at), np.int32)
        found, kinds = [], []
        while len(word):
            state = self.next[state, symbols[at]]
            at += 1
            ended = at == end[word]
            kind = self.accept[state]
            hit = ended & (kind > 0)
            found.append(word[hit])
            kinds.append(kind[hit])
            alive = np.flatnonzero(~ended & (state > 0))
            at, word, state = at[alive], word[alive], state[alive]
        found, kinds = np.concatenate(found or [word]), np.concatenate(kinds or [word])
        meant = (kinds == self.EXACT) | ~np.isin(words.key[found], self.correct)
        found, kinds = found[meant], kinds[meant]
        order = np.argsort(found)
        return found[order], kinds[order]


@dataclass
class ToxicityModel:
    automaton: LexiconAutomaton
    terms: list[str]
    weights: np.ndarray


def hit_features(automaton: LexiconAutomaton, texts: pa.Array) -> np.ndarray:
    """Counts per text as in FEATURES."""
    texts = pc.replace_substring_regex(texts, QUOTATION_MARK, '"')
    words = split_words(texts, ALPHANUMERIC, LOWER_CASE)
    features = np.zeros((len(texts), len(FEATURES)), np.int64)
    found, kinds = automaton.match(words)
    if len(found):
        text = words.text[found]
        # A term is quoted if an odd number of quotation marks precedes it in its line.
        marks = np.concatenate([[0], np.cumsum(words.data == ord('"'))])
        line_starts = np.concatenate([[0], np.flatnonzero(words.data == ord("\n")) + 1])
        line_start = line_starts[np.searchsorted(line_starts, words.start[found], side="right") - 1]
        text_start = text_bytes(texts)[1][text]
        quoted = (marks[words.start[found]] - marks[np.maximum(line_start, text_start)]) % 2 == 1
        plain = ~quoted
        np.add.at(features[:, 0], text[plain & (kinds == automaton.EXACT)], 1)
        np.add.at(features[:, 1], text[plain & (kinds == automaton.EDITED)], 1)
        np.add.at(features[:, 2], text[quoted], 1)
        # Plain hits from each one on up to the end of its window; windows end with the text.
        own, of = found[plain], text[plain]
        last = np.searchsorted(own, np.minimum(own + WINDOW_WORDS, np.searchsorted(words.text, of, side="right")))
        np.maximum.at(features[:, 3], of, last - np.arange(len(own)))
    return features


def _design(features: np.ndarray) -> np.ndarray:
    """Columns: one, then the logarithms of all plain hits, misspelled ones, quoted ones, the densest window."""
    abuse, misspelled, quoted, densest = features.T
    return np.column_stack([np.ones(len(features)), *(np.log2(n + 1.0) for n in (abuse + misspelled, misspelled, quoted, densest))])


def sampled(examples: DataFrame, most: int = MOST_EXAMPLES) -> DataFrame:
    """About `most` of the rows at most, chosen by their doc_id."""
    share = most / max(1, examples.count())
    if share >= 1:
        return examples
    return examples.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))


def _candidate_terms(toxic: DataFrame, min_contexts: int) -> list[str]:
    """Words and stems that toxic texts use after at least `min_contexts` different words.

    Copies of one text repeat its words in the same context, so they do not
    make a term of every word they have.
    """

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, set[int]] = defaultdict(set)
        for part in slices(batches, "text"):
            words = split_words(part.column("text"), ALPHANUMERIC, LOWER_CASE)
            content = LOWER_CASE[words.data].tobytes()
            previous = [0, *(words.key >> np.uint64(40)).tolist()][: len(words.key)]
            for start, end, before in zip(words.start.tolist(), words.end.tolist(), previous, strict=True):
                for term in _terms_of(content[start:end].decode()):
                    if len(seen[term]) < min_contexts:
                        seen[term].add(before)
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen.keys(), pa.string()), pa.array([list(v) for v in seen.values()], pa.list_(pa.int64()))],
            names=["term", "contexts"],
        )

    found = toxic.select("text").mapInArrow(contexts, "term string, contexts array<long>")
    counted = found.select("term", F.explode("contexts").alias("context")).groupBy("term").agg(F.countDistinct("context").alias("n"))
    return [row.term for row in counted.where(F.col("n") >= min_contexts).select("term").toLocalIterator()]


def _terms_of(word: str) -> list[str]:
    if not word.isalpha():
        return []
    return [word, *(word[:n] + "*" for n in range(STEM_LETTERS, min(len(word), 12) + 1))]


def _learn_terms(examples: DataFrame, min_contexts: int, min_precision: float) -> list[str]:
    candidates = set(_candidate_terms(examples.where("toxic = 1"), min_contexts))
    shared = examples.sparkSession.sparkContext.broadcast(candidates)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, list[int]] = defaultdict(lambda: [0, 0])
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
                lowered = LOWER_CASE[np.frombuffer((text or "").encode(), np.uint8)]
                tokens = np.where(ALPHANUMERIC[lowered], lowered, 32).astype(np.uint8).tobytes().decode().split()
                for term in {term for word in set(tokens) for term in _terms_of(word)} & shared.value:
                    counts[term][toxic] += 1
        clean, toxic = zip(*counts.values(), strict=True) if counts else ((), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(counts.keys(), pa.string()), pa.array(clean, pa.int64()), pa.array(toxic, pa.int64())],
            names=["term", "n_clean", "n_toxic"],
        )

    counted = examples.select("text", F.col("toxic").cast("int").alias("toxic")).mapInArrow(count, "term string, n_clean long, n_toxic long")
    totals = counted.groupBy("term").agg(F.sum("n_clean").alias("n_clean"), F.sum("n_toxic").alias("n_toxic"))
    precise = totals.where(F.col("n_toxic") >= min_precision * (F.col("n_toxic") + F.col("n_clean")))
    # The examples are bounded in number, and so are their terms.
    return _closed_terms({r.term: r.n_toxic for r in precise.collect()})


def _closed_terms(support: dict[str, int]) -> list[str]:
    """All whole words, and the fewest stems for the same hits: long ones before short ones, none that only repeats a word."""
    stems = sorted((t[:-1] for t in support if t.endswith("*")), key=lambda t: (len(t), t))
    longer = defaultdict(list)
    for stem in stems:
        longer[stem[:-1]].append(stem)
    kept: dict[str, int] = {}
    for own in stems:
        if any(own[:n] in kept for n in range(STEM_LETTERS, len(own) + 1)):
            continue
        # Go on to longer stems while one of them has nearly all the hits.
        while True:
            best = max(longer[own], key=lambda t: (support[t + "*"], t), default=None)
            if best is None or support[best + "*"] < 0.95 * support[own + "*"]:
                break
            own = best
        kept[own] = support[own + "*"]
    terms = {own if support.get(own, 0) >= 0.95 * n else own + "*" for own, n in kept.items()}
    # A word can be precise where its stem is not, and tells what a misspelling is near to.
    terms |= {t for t in support if not t.endswith("*")}
    return sorted(t + "~" if len(t) >= LETTERS_FOR_AN_EDIT and not t.endswith("*") else t for t in terms)


def _correct_words(automaton: LexiconAutomaton, examples: DataFrame, min_precision: float) -> np.ndarray:
    """Fingerprints of the words within one edit of a term that are no sign of toxic texts themselves."""
    shared = examples.sparkSession.sparkContext.broadcast(automaton)

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words = split_words(part.column("text"), ALPHANUMERIC, LOWER_CASE)
            found, kinds = shared.value.match(words)
            found = found[kinds == LexiconAutomaton.EDITED]
            toxic = part.column("toxic").to_numpy(zero_copy_only=False)[words.text[found]]
            in_text = np.unique(np.rec.fromarrays([words.text[found], words.key[found].view(np.int64), toxic], names="text,word,toxic"))
            yield pa.RecordBatch.from_arrays([pa.array(in_text["word"].copy()), pa.array(in_text["toxic"].copy())], names=["word", "toxic"])

    words = examples.select("text", F.col("toxic").cast("int").alias("toxic")).mapInArrow(near, "word long, toxic int")
    counted = words.groupBy("word").agg(F.avg("toxic").alias("precision"))
    # Only words within one edit of a term can occur, so their number is bounded.
    found = counted.where(F.col("precision") < min_precision).select("word").collect()
    return np.array([row.word for row in found], np.int64).view(np.uint64)


def fit_toxicity(examples: DataFrame, min_contexts: int = 4, min_precision: float = 0.9) -> ToxicityModel:
    """Learn lexicon and weights from `examples` (text, toxic as 0 or 1).

    The rows are read several times, so pass a stored table of a bounded number
    of them, as `sampled` chooses.
    """
    known = examples.where("toxic is not null")
    terms = _learn_terms(known, min_contexts, min_precision)
    automaton = LexiconAutomaton(terms)
    automaton.correct = _correct_words(automaton, known, min_precision)
    shared = known.sparkSession.sparkContext.broadcast(automaton)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            features = hit_features(shared.value, part.column("text"))
            columns = [pa.array(column) for column in features.T]
            yield pa.RecordBatch.from_arrays([*columns, part.column("toxic")], names=[*FEATURES, "toxic"])

    schema = ", ".join(f"{name} long" for name in FEATURES) + ", toxic int"
    counted = known.select("text", F.col("toxic").cast("int").alias("toxic")).mapInArrow(count, schema)
    # Texts with the same counts are one cell, and the examples are bounded in number.
    cells = counted.groupBy(*FEATURES, "toxic").count().collect()
    return ToxicityModel(automaton, terms, _fit_weights(cells))


def _fit_weights(cells: list, ridge: float = 0.1) -> np.ndarray:
    """Logistic regression over weighted cells by Newton steps."""
    weights = np.zeros(len(FEATURES) + 1)
    weights[0] = -3.0
    if not cells:
        return weights
    design = _design(np.array([[row[name] for name in FEATURES] for row in cells]))
    toxic = np.array([row["toxic"] for row in cells], float)
    count = np.array([row["count"] for row in cells], float)
    # What the weights are without examples that tell: hits speak for a toxic
    # text, misspelled ones a little less, quotations hardly.
    prior = np.array([-3.0, 2.0, -0.5, 0.0, 0.5])
    penalty = np.diag([0.01] + [ridge] * len(FEATURES))
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (count * (toxic - chance)) - penalty @ (weights - prior)
        curve = (design * (count * chance * (1 - chance))[:, None]).T @ design + penalty
        step = np.linalg.solve(curve, slope)
        weights = weights + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return weights


def _chances(model: ToxicityModel, features: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(_design(features) @ model.weights, -30, 30)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row per document (doc_id, text): doc_id, score, and the counts of FEATURES."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            features = hit_features(shared.value.automaton, part.column("text"))
            columns = [pa.array(_chances(shared.value, features)), *(pa.array(column) for column in features.T)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], names=["doc_id", "score", *FEATURES])

    counts = "".join(f", {name} long" for name in FEATURES)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, f"doc_id long, score double{counts}")


def without_toxic(docs: DataFrame, model: ToxicityModel, toxic_from: float = TOXIC_FROM) -> DataFrame:
    """The rows of `docs`, with all their columns, whose text scores below `toxic_from`."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            chances = _chances(shared.value, hit_features(shared.value.automaton, part.column("text")))
            yield part.filter(pa.array(chances < toxic_from))

    return docs.mapInArrow(keep, docs.schema)
