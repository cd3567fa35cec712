"""Find benchmark passages in training documents.

A phrase is a run of consecutive words of a benchmark item: ten words, or the
whole item where it has fewer.  Each task indexes the parts of its documents
that consist of benchmark words only (no other part can hold a phrase) in an
FM-index, searches all phrases backwards at once, locates their occurrences,
and merges those that touch into spans.

The phrases go to every task.  Their number is checked: a large benchmark is
split into groups that are searched one after another, so what a task holds is
bounded for any size.

Words are compared in ASCII lower case and consist of digits, letters and all
characters beyond ASCII.

Defined results: null and empty texts have no words and no hits; an item
without words is never found; repeated items count by their item_id; repeated
documents have a row each; empty tables give no hits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.llm.fm_index import FMIndex
from hourglass.llm.words import ALPHANUMERIC, LOWER_CASE, slices, split_words

PHRASE_WORDS = 10

# Bytes of benchmark text that are searched for at once.
GROUP_BYTES = 8 << 20

# Bytes of document text that one index covers, unless one document is longer.
INDEX_BYTES = 4 << 20


class Phrases:
    """The distinct phrases of some benchmark items, over the numbers of their words."""

    def __init__(self, items: pd.DataFrame, length: int):
        self.length = length
        words = split_words(pa.array(items["text"], pa.string()), ALPHANUMERIC, LOWER_CASE)
        self.vocabulary, numbers = np.unique(words.key, return_inverse=True)
        numbers = numbers + 2  # 0 ends an index, 1 stands between parts
        bounds = words.first_of_text()
        rows, owners = [], []
        for item, (first, last) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            own = numbers[first:last]
            if len(own) >= length:
                rows.append(np.lib.stride_tricks.sliding_window_view(own, length))
                owners.append(np.full(len(own) - length + 1, item))
            elif len(own):
                rows.append(np.concatenate([np.full(length - len(own), -1), own])[None])
                owners.append(np.array([item]))
        every = np.concatenate(rows) if rows else np.zeros((0, length), np.int64)
        self.phrases, phrase = np.unique(every, axis=0, return_inverse=True)
        self.sizes = (self.phrases >= 0).sum(axis=1)
        self.shortest = int(self.sizes.min()) if len(self.sizes) else 0
        # Items of each phrase: items[first_item[p]:first_item[p + 1]].
        pairs = np.unique(np.stack([phrase.reshape(-1), np.concatenate(owners or [[]])], axis=1).astype(np.int64), axis=0)
        self.first_item = np.searchsorted(pairs[:, 0], np.arange(len(self.phrases) + 1))
        self.items = items["item_id"].astype(str).to_numpy()[pairs[:, 1]]
        # Most words of a document are in no item; 16 bits of the key tell so for nearly all.
        self._maybe = np.zeros(1 << 16, bool)
        self._maybe[self.vocabulary & np.uint64(0xFFFF)] = True

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The phrases' number of each word, 1 for words that no item has."""
        numbers = np.ones(len(keys), np.int64)
        maybe = np.flatnonzero(self._maybe[keys & np.uint64(0xFFFF)])
        place = np.minimum(np.searchsorted(self.vocabulary, keys[maybe]), len(self.vocabulary) - 1)
        known = self.vocabulary[place] == keys[maybe]
        numbers[maybe[known]] = place[known] + 2
        return numbers

    def occurrences(self, numbers: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All (phrase, first word) in the words given by number and text."""
        known = np.flatnonzero(numbers > 1)
        if not len(known) or not self.shortest:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        part_starts = np.concatenate([[True], (np.diff(known) > 1) | (np.diff(text[known]) > 0)])
        part = np.cumsum(part_starts) - 1
        known, part = (a[np.bincount(part)[part] >= self.shortest] for a in (known, part))
        if not len(known):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        # One symbol 1 between parts keeps phrases from running over.
        places = np.arange(len(known)) + np.unique(part, return_inverse=True)[1]
        sequence = np.ones(places[-1] + 1, np.int64)
        sequence[places] = numbers[known]
        word_at = np.zeros(len(sequence), np.int64)
        word_at[places] = known
        index = FMIndex(sequence, len(self.vocabulary) + 2)
        low, high = index.search(self.phrases)
        counts = np.maximum(high - low, 0)
        phrase = np.repeat(np.arange(len(counts)), counts)
        suffixes = np.repeat(low - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        return phrase, word_at[index.locate(suffixes)]


def _search_group(docs: DataFrame, phrases: Phrases) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(phrases)
    schema = "doc_id long, text_key long, n_words long, spans array<struct<first:long,last:long,start:long,end:long>>, items array<string>"
    as_arrow = pa.schema(
        [
            ("doc_id", pa.int64()),
            ("text_key", pa.int64()),
            ("n_words", pa.int64()),
            ("spans", pa.list_(pa.struct([(n, pa.int64()) for n in ("first", "last", "start", "end")]))),
            ("items", pa.list_(pa.string())),
        ]
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value
        for part in slices(batches, "text", INDEX_BYTES):
            words = split_words(part.column("text"), ALPHANUMERIC, LOWER_CASE)
            bounds = words.first_of_text()
            phrase, first = wanted.occurrences(wanted.numbers(words.key), words.text)
            hit = np.zeros(len(words.key) + 1, np.int64)
            np.add.at(hit, first, 1)
            np.add.at(hit, first + wanted.sizes[phrase], -1)
            covered = np.cumsum(hit)[:-1] > 0
            same_text = np.concatenate([[False], words.text[1:] == words.text[:-1]])
            opens = covered & ~(np.concatenate([[False], covered[:-1]]) & same_text)
            firsts = np.flatnonzero(opens)
            span_of = np.cumsum(opens) - 1
            lasts = np.zeros(len(firsts), np.int64)
            lasts[span_of[covered]] = np.flatnonzero(covered)
            spans: list[list] = [[] for _ in range(len(part))]
            text_start = np.searchsorted(words.text, words.text[firsts]) if len(firsts) else firsts
            origin = _text_origins(part)
            for text, a, b, base in zip(words.text[firsts].tolist(), firsts.tolist(), lasts.tolist(), text_start.tolist(), strict=True):
                spans[text].append(
                    {
                        "first": a - base,
                        "last": b - base + 1,
                        "start": int(words.start[a] - origin[text]),
                        "end": int(words.end[b] - origin[text]),
                    }
                )
            items: list[set] = [set() for _ in range(len(part))]
            for p, text in np.unique(np.stack([phrase, words.text[first]], axis=1), axis=0).tolist():
                items[text].update(wanted.items[wanted.first_item[p] : wanted.first_item[p + 1]])
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    part.column("text_key"),
                    pa.array(np.diff(bounds)),
                    pa.array(spans, as_arrow.field("spans").type),
                    pa.array([sorted(i) for i in items], as_arrow.field("items").type),
                ],
                schema=as_arrow,
            )

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text").mapInArrow(search, schema)


def _text_origins(part: pa.RecordBatch) -> np.ndarray:
    from hourglass.llm.words import text_bytes

    return text_bytes(part.column("text"))[1]


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, phrase_words: int = PHRASE_WORDS, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """One row per document: doc_id, n_words, spans, items.

    `spans` are the merged runs of words that phrases cover: first word, last
    word plus one, and the same in bytes of the text.  `items` are the sorted
    ids of the items found.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_groups = -(-size // group_bytes) or 1
    group = F.pmod(F.xxhash64("text"), F.lit(n_groups))
    found = None
    for number in range(n_groups):
        items = benchmark.where(group == number).select("item_id", "text").toPandas()
        hits = _search_group(docs, Phrases(items, phrase_words))
        found = hits if found is None else found.union(hits)
    if n_groups == 1:
        return found.drop("text_key")
    # Copies of a row have the same hits; each comes once from every group.
    gathered = found.groupBy("doc_id", "text_key").agg(
        (F.count("*") / n_groups).cast("int").alias("n_rows"),
        F.first("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_set("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    merged = gathered.select("doc_id", "n_words", _merged(F.col("spans")).alias("spans"), "items", "n_rows")
    return merged.withColumn("copy", F.explode(F.sequence(F.lit(1), "n_rows"))).drop("n_rows", "copy")


def _merged(spans):
    """Sorted spans with those that touch or overlap joined."""

    def add(done, span):
        end = F.element_at(done, -1)
        joined = F.struct(
            end["first"].alias("first"),
            F.greatest(end["last"], span["last"]).alias("last"),
            end["start"].alias("start"),
            F.greatest(end["end"], span["end"]).alias("end"),
        )
        apart = (F.size(done) == 0) | (F.try_element_at(done, F.lit(-1))["last"] < span["first"])
        return F.when(apart, F.array_append(done, span)).otherwise(
            F.array_append(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), joined)
        )

    return F.aggregate(spans, F.filter(spans, lambda s: F.lit(False)), add)


def n_hit_words(spans):
    return F.aggregate(spans, F.lit(0).cast("long"), lambda total, span: total + span["last"] - span["first"])
