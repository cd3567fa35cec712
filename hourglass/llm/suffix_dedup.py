"""Find passages that recur across a corpus with sparse suffix arrays.

Of all suffixes of the documents' word sequences, only those at minimiser
positions are kept: the position whose next 34 words have the smallest
fingerprint among 17 positions in a row.  The choice depends on content alone,
so two copies of a passage of 50 words keep suffixes at the same places in it.
The kept suffixes are sorted by what they begin with and neighbours compared
(see `recurrence`); where two agree, the match is extended to the left and to
the right as long as 50 words in a row recur.

The result is exact: a word is in a reported passage if and only if it lies in
a run of 50 words that also starts anywhere else in the corpus.

Words are runs of anything but blank and the controls tab to carriage return,
compared unchanged.

Defined results: null, empty and short texts have no passages; repeated rows
and repeats within one document count; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hourglass.llm.recurrence import Corpus, ask_recurring, each_block, recurring
from hourglass.llm.words import Words, split_words
from hourglass.sources.scratch import Scratch

PASSAGE_WORDS = 50

# Words at a suffix's start that are compared first.
SUFFIX_WORDS = 34


def _sliding(step: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """`step` (minimum or maximum) over each run of `size` values."""
    width = 1
    while width < size:
        move = min(width, size - width)
        values = step(values[:-move], values[move:])
        width += move
    return values


def minimisers(keys: np.ndarray, text: np.ndarray, size: int) -> np.ndarray:
    """Positions that have the smallest key of some `size` positions in a row of one text."""
    if len(keys) < size:
        return np.zeros(0, np.int64)
    lowest = _sliding(np.minimum, keys, size)
    lowest[text[: len(lowest)] != text[size - 1 :]] = 0
    none = np.zeros(size - 1, np.uint64)
    return np.flatnonzero((_sliding(np.maximum, np.concatenate([none, lowest, none]), size) == keys) & (keys > 0))


def _kept_suffixes(words: Words, suffix_words: int, passage_words: int) -> tuple[np.ndarray, np.ndarray]:
    first, keys = words.runs(suffix_words)
    kept = minimisers(keys, words.text[first], passage_words - suffix_words + 1)
    return first[kept], keys[kept]


def _extended(words: Words, suffixes: np.ndarray, suffix_words: int, passage_words: int) -> tuple[np.ndarray, np.ndarray]:
    """All passages that could hold one of the suffixes' beginnings: first words and fingerprints."""
    first, keys = words.runs(passage_words)
    reach = passage_words - suffix_words
    near = np.zeros(len(words.key) + 1, np.int64)
    np.add.at(near, np.maximum(suffixes - reach, 0), 1)
    np.add.at(near, suffixes + 1, -1)
    chosen = np.cumsum(near)[first] > 0
    return first[chosen], keys[chosen]


def recurring_passages(docs: DataFrame, passage_words: int = PASSAGE_WORDS, suffix_words: int = SUFFIX_WORDS) -> DataFrame:
    """One row per passage: doc_id, first_word, last_word, start, end.

    `last_word` is the place after the last word; `start` and `end` are the
    same bounds in bytes of the text.  Overlapping and touching runs of
    recurring words are one passage.
    """
    corpus = Corpus(docs)
    n_parts = corpus.n_parts
    scratch = Scratch(docs.sparkSession, "suffix_dedup")

    def suffixes(doc_ids: pa.Array, texts: pa.Array, answers: list) -> np.ndarray:
        return _kept_suffixes(split_words(texts), suffix_words, passage_words)[1]

    def matches(words: Words, bits: list[bytes] | None) -> tuple[np.ndarray, np.ndarray]:
        kept, keys = _kept_suffixes(words, suffix_words, passage_words)
        return _extended(words, kept[recurring(keys, bits, n_parts)], suffix_words, passage_words)

    def passages(doc_ids: pa.Array, texts: pa.Array, answers: list) -> np.ndarray:
        return matches(split_words(texts), answers[0])[1]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, doc_ids, texts, (suffix_bits, passage_bits) in each_block(batches):
            words = split_words(texts)
            first, keys = matches(words, suffix_bits)
            first = first[recurring(keys, passage_bits, n_parts)]
            text = words.text[first]
            opens = np.flatnonzero(np.concatenate([[True], (np.diff(first) > passage_words) | (np.diff(text) > 0)])[: len(first)])
            closes = np.append(opens[1:], len(first))[: len(opens)] - 1
            start, end, text = first[opens], first[closes] + passage_words, text[opens]
            text_word = words.first_of_text()[text]
            origin = np.concatenate([[0], np.cumsum([len(t.as_buffer()) if t.is_valid else 0 for t in texts])])[text]
            yield pa.RecordBatch.from_arrays(
                [
                    doc_ids.take(pa.array(text)),
                    pa.array(start - text_word),
                    pa.array(end - text_word),
                    pa.array(words.start[start] - origin),
                    pa.array(words.end[end - 1] - origin),
                ],
                names=["doc_id", "first_word", "last_word", "start", "end"],
            )

    about_suffixes = scratch.save(ask_recurring(corpus.blocks, suffixes, n_parts))
    about_passages = scratch.save(ask_recurring(corpus.with_answers(about_suffixes), passages, n_parts))
    schema = "doc_id long, first_word long, last_word long, start long, end long"
    return corpus.with_answers(about_suffixes, about_passages).mapInArrow(report, schema)
