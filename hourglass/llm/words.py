"""Words of whole texts as arrays, without a Python object per word.

Several operators compare texts word by word.  This module cuts the UTF-8
bytes of many texts into words at once and gives each word, or each run of
consecutive words, a 64-bit fingerprint.  Both the byte scan and the
fingerprints are numpy array steps over slices of a bounded number of
bytes, so memory follows the longest single text and not the batch.

Null texts count as texts without words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

# White space is blank and the control characters tab to carriage return;
# every other byte belongs to a word.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False

# Digits, ASCII letters and everything beyond ASCII belong to a word.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

AS_IS = np.arange(256, dtype=np.uint8)
LOWER_CASE = AS_IS.copy()
LOWER_CASE[65:91] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class _Powers:
    """Powers of an odd number modulo 2**64 and of its inverse, as far as asked for."""

    def __init__(self, base: int):
        self._bases = (base, pow(base, -1, 1 << 64))
        self._known = [np.ones(1, np.uint64) for _ in self._bases]

    def upto(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self._known[0]) < count:
            size = 1 << count.bit_length()
            for which, base in enumerate(self._bases):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                self._known[which] = np.multiply.accumulate(steps)
        return self._known[0][:count], self._known[1][:count]


_BYTE_POWERS = _Powers(0x9E3779B97F4A7C15)
_WORD_POWERS = _Powers(0xD6E8FEB86659FD93)
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _run_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: _Powers) -> np.ndarray:
    """Fingerprint of values[start:end] for each start and end, the same wherever the run stands."""
    up, down = powers.upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def fingerprints(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprint of the bytes data[start:end] for each start and end."""
    return _run_sums(_BYTE_VALUES[data], starts, ends, _BYTE_POWERS)


@dataclass
class Words:
    """Words of some texts in order: which text, byte range in `data`, fingerprint."""

    data: np.ndarray
    n_texts: int
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray

    def first_of_text(self) -> np.ndarray:
        """Index of each text's first word, with the number of words at the end."""
        return np.searchsorted(self.text, np.arange(self.n_texts + 1))

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First words of all runs of `length` words within one text, and the runs' fingerprints."""
        if len(self.key) < length:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        first = np.flatnonzero(self.text[: len(self.text) - length + 1] == self.text[length - 1 :])
        return first, _run_sums(self.key, first, first + length, _WORD_POWERS)

    def spans(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Fingerprints of the words from `first` up to, without, `last`."""
        return _run_sums(self.key, first, last, _WORD_POWERS)


def split_words(texts: pa.Array, is_word: np.ndarray = NOT_SPACE, fold: np.ndarray = AS_IS) -> Words:
    """Cut texts into maximal runs of word bytes; `fold` maps each byte before it is compared."""
    data, offsets = text_bytes(texts)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = is_word[data]
    opens = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    opens[edges] = inside[1:-1][edges]
    closes[edges - 1] = inside[1:-1][edges - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    text = np.searchsorted(offsets, start, side="right") - 1
    key = fingerprints(data if fold is AS_IS else fold[data], start, end)
    return Words(data, len(texts), text, start, end, key)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of the texts and the offsets between them; null is an empty text."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, bounds, content = texts.buffers()
    offsets = np.frombuffer(bounds, np.int64, len(texts) + 1, texts.offset * 8) if bounds else np.zeros(1, np.int64)
    data = np.frombuffer(content, np.uint8)[offsets[0] : offsets[-1]] if content else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most `most_bytes` of text, or of one text that is longer."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        upto = np.cumsum(lengths.astype(np.int64))
        at = 0
        while at < batch.num_rows:
            before = upto[at - 1] if at else 0
            after = max(at + 1, int(np.searchsorted(upto, before + most_bytes, side="right")))
            yield batch.slice(at, after - at)
            at = after
