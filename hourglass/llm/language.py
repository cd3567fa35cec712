"""Tell a text's language by rank-order n-gram profiles.

A profile lists the most frequent n-grams of one to three bytes, most frequent
first.  A text's own profile is compared with each language's by the
out-of-place distance: the sum, over the text's n-grams, of how many places
their ranks differ, or the length of a profile where the language's lacks the
n-gram.  The nearest language wins.

ASCII letters are compared in lower case; every other ASCII character is a
blank.  Profiles are learned from all given texts: tasks count n-grams, Spark
adds the counts up, and only each language's list reaches the driver.

Defined results: a null text, or one without a letter, is `und` with score 0;
equal distances go to the language that sorts first; without any learned
language all texts are `und`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourglass.llm.words import slices, text_bytes

PROFILE_LENGTH = 400
UNKNOWN = "und"


def has_letter(text: str | None) -> bool:
    """Whether any character is a letter; numbers such as ½ or Ⅷ are none."""
    return any(map(str.isalpha, text or ""))


_FOLD = np.full(256, 32, np.uint8)
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


def ngram_counts(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of all n-grams of one to three bytes in one text's bytes.

    A code holds the n-gram's bytes from the top and zeros where it is shorter.
    """
    folded = np.full(len(text) + 4, 32, np.uint32)
    folded[1:-3] = _FOLD[text]
    # One blank stands for any number of them.
    kept = np.flatnonzero((folded[1:] != 32) | (folded[:-1] != 32))
    folded = np.concatenate([folded[:1], folded[1:][kept], np.full(2, 32, np.uint32)])
    threes = np.sort((folded[:-2] << 16 | folded[1:-1] << 8 | folded[2:]).astype(np.int32))
    codes, counts = [], []
    weights = None
    for keep in (0xFFFFFF, 0xFFFF00, 0xFF0000):
        # Shorter n-grams are sums of the longer ones that they begin.
        threes = threes & keep
        first = np.flatnonzero(np.concatenate([[True], threes[1:] != threes[:-1]]))
        weights = np.diff(np.append(first, len(threes))) if weights is None else np.add.reduceat(weights, first)
        threes = threes[first]
        codes.append(threes)
        counts.append(weights)
    code, count = np.concatenate(codes), np.concatenate(counts)
    worded = (code >> 16 != 32) | ((code >> 8) & 0xFF > 32)
    return code[worded], count[worded]


def top_codes(codes: np.ndarray, counts: np.ndarray, length: int) -> np.ndarray:
    """The most frequent codes in order; of equally frequent ones the smaller code first."""
    keys = (counts.astype(np.uint64) << np.uint64(24)) | (0xFFFFFF - codes).astype(np.uint64)
    if len(keys) > length:
        keys = np.partition(keys, len(keys) - length)[-length:]
    return 0xFFFFFF - (np.sort(keys)[::-1] & np.uint64(0xFFFFFF)).astype(np.int64)


def _added_up(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    codes, place = np.unique(np.concatenate([codes for codes, _ in parts]), return_inverse=True)
    totals = np.bincount(place, np.concatenate([counts for _, counts in parts]))
    return codes.astype(np.int64), totals.astype(np.int64)


def learn_profiles(examples: DataFrame, length: int = PROFILE_LENGTH) -> dict[str, list[int]]:
    """Each language's most frequent n-grams over all `examples` (text, lang) with both given."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[str, list] = {}
        for part in slices(batches, "text"):
            data, offsets = text_bytes(part.column("text"))
            langs = part.column("lang").to_pylist()
            for lang in set(langs):
                own = [data[offsets[i] : offsets[i + 1]] for i, other in enumerate(langs) if other == lang]
                # A blank between texts keeps their n-grams apart.
                joined = np.concatenate([piece for text in own for piece in (text, np.array([32], np.uint8))])
                parts.setdefault(lang, []).append(ngram_counts(joined))
                if len(parts[lang]) == 64:
                    parts[lang] = [_added_up(parts[lang])]
        for lang, counted in parts.items():
            codes, counts = _added_up(counted)
            names = pa.array([lang] * len(codes), pa.string())
            yield pa.RecordBatch.from_arrays([names, pa.array(codes), pa.array(counts)], names=["lang", "code", "n"])

    counted = examples.where("text is not null and lang is not null").select("text", "lang").mapInArrow(
        count, "lang string, code long, n long"
    )
    by_rank = Window.partitionBy("lang").orderBy(F.desc("n"), "code")
    totals = counted.groupBy("lang", "code").agg(F.sum("n").alias("n"))
    listed = totals.withColumn("rank", F.row_number().over(by_rank)).where(F.col("rank") <= length)
    profiles: dict[str, list[int]] = {}
    for row in sorted(listed.select("lang", "rank", "code").collect()):
        profiles.setdefault(row.lang, []).append(row.code)
    return profiles


def predict_language(docs: DataFrame, profiles: dict[str, list[int]], length: int = PROFILE_LENGTH) -> DataFrame:
    """One row per document: doc_id, lang_pred, score.

    The score is the share of the nearest language in the nearness to all,
    where nearness is what a distance lacks to the largest possible one.
    """
    langs = sorted(profiles)
    known = np.unique([code for lang in langs for code in profiles[lang]]).astype(np.int64)
    ranks = np.full((len(langs), len(known) + 1), -1, np.int64)
    for row, lang in enumerate(langs):
        ranks[row, np.searchsorted(known, profiles[lang])] = np.arange(len(profiles[lang]))

    def nearest(text: np.ndarray) -> tuple[str, float]:
        own = top_codes(*ngram_counts(text), length)
        place = np.searchsorted(known, own)
        place[known[np.minimum(place, len(known) - 1)] != own] = len(known)
        theirs = ranks[:, place]
        apart = np.where(theirs < 0, length, np.abs(theirs - np.arange(len(own))))
        near = length * len(own) - apart.sum(axis=1)
        best = int(near.argmax())
        return langs[best], float(near[best] / max(1, near.sum()))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            data, offsets = text_bytes(part.column("text"))
            found = [
                nearest(data[offsets[i] : offsets[i + 1]]) if langs and has_letter(part.column("text")[i].as_py()) else (UNKNOWN, 0.0)
                for i in range(len(part))
            ]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([f[0] for f in found]), pa.array([f[1] for f in found])],
                names=["doc_id", "lang_pred", "score"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")
