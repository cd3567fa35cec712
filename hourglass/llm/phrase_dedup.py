"""Remove passages that recur, word by word, with repeated-phrase automata.

A window is a run of 35 consecutive words of one document.  First all windows
that occur more than once in the corpus are confirmed (see `recurrence`).
Runs of them make up passages.  The passages of each block of documents are
compiled into one Aho-Corasick automaton, and every document of the block is
streamed through it to locate all occurrences; the words they cover go.

Words are runs of anything but blank and the controls tab to carriage return,
compared unchanged.

Defined results: null and empty texts have no words; texts with fewer words
than a window keep them all; every occurrence of a recurring window goes, the
first one included, also within one document and in repeated rows; an empty
table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hourglass.llm.recurrence import Corpus, ask_recurring, each_block, recurring
from hourglass.llm.words import Words, split_words
from hourglass.sources.scratch import Scratch

WINDOW_WORDS = 35


def locate_passages(words: Words, first: np.ndarray, length: int) -> np.ndarray:
    """Which words the passages made up of the windows at `first` cover, wherever they occur."""
    covered = np.zeros(len(words.key) + 1, np.int64)
    if not len(first):
        return covered[:-1] > 0
    numbers = np.unique(words.key, return_inverse=True)[1] + 1
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
    # Windows at consecutive words of one text make up one passage.
    opens = np.flatnonzero(np.concatenate([[True], (np.diff(first) > 1) | (np.diff(words.text[first]) > 0)]))
    closes = np.append(opens[1:], len(first)) - 1
    for start, end in zip(first[opens], first[closes] + length, strict=True):
        automaton.add_word(tuple(numbers[start:end].tolist()), int(end - start))
    automaton.make_automaton()
    # Number 0 stands between texts, so no passage runs over their bounds.
    bounds = words.first_of_text()
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if end - start >= length:
            for last, size in automaton.iter(tuple(numbers[start:end].tolist())):
                covered[start + last + 1 - size] += 1
                covered[start + last + 1] -= 1
    return np.cumsum(covered)[:-1] > 0


def remove_recurring(docs: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """One row per document (doc_id, text): doc_id, n_words, n_removed, kept_sha256, kept.

    `kept` has the words that stay, joined by one blank, and `kept_sha256` the
    hash of its UTF-8 bytes.
    """
    corpus = Corpus(docs)
    n_parts = corpus.n_parts

    def windows(doc_ids: pa.Array, texts: pa.Array, answers: list) -> np.ndarray:
        return split_words(texts).runs(window_words)[1]

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, doc_ids, texts, (bits,) in each_block(batches):
            words = split_words(texts)
            first, keys = words.runs(window_words)
            removed = locate_passages(words, first[recurring(keys, bits, n_parts)], window_words)
            bounds = words.first_of_text()
            content = words.data.tobytes()
            kept = []
            for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                stay = start + np.flatnonzero(~removed[start:end])
                spans = zip(words.start[stay].tolist(), words.end[stay].tolist(), strict=True)
                kept.append(b" ".join([content[a:b] for a, b in spans]))
            n_removed = np.add.reduceat(np.append(removed, False).astype(np.int64), bounds[:-1]) * (np.diff(bounds) > 0)
            yield pa.RecordBatch.from_arrays(
                [
                    doc_ids,
                    pa.array(np.diff(bounds)),
                    pa.array(n_removed),
                    pa.array([hashlib.sha256(k).hexdigest() for k in kept]),
                    pa.array([k.decode() for k in kept]),
                ],
                names=["doc_id", "n_words", "n_removed", "kept_sha256", "kept"],
            )

    answers = Scratch(docs.sparkSession, "phrase_dedup").save(ask_recurring(corpus.blocks, windows, n_parts))
    schema = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string"
    return corpus.with_answers(answers).mapInArrow(remove, schema)
