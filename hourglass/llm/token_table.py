"""Tokenise documents and store their token ids in packed binary form.

The documents are dealt by ranges of doc_id, so the table's shards hold them
in ascending order.  A shard's rows each hold the ids of some whole
consecutive documents as one packed stream (see `packed_ids`), with the
documents' ids and lengths beside it.

Words repeat far more than texts do.  Each task therefore cuts texts where the
tokenizer would cut them anyway (before a blank that leads a word, and between
a word and punctuation), encodes each distinct piece once, and puts the
documents together from the pieces' ids.  The tokenizer looks for the names of
its added tokens, such as <|endoftext|>, before it cuts, so a text that holds
one is a single piece.

Defined results: a null or empty text has only the end id; repeated rows are
stored once each, side by side; an empty table gives an empty token table.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourglass.llm.packed_ids import pack, unpack
from hourglass.llm.words import fingerprints, slices, text_bytes

# Bytes of text that one stored row holds at most, unless one document is longer.
ROW_BYTES = 1 << 20

# Pieces, and ids of theirs, that a task remembers before it starts anew.
MOST_PIECES = 1_000_000
MOST_IDS = 16_000_000

# Places for remembered pieces; a later piece takes the place of an earlier one.
SLOTS = 1 << 22

# Pieces given to the tokenizer at once; what it returns is far larger than the ids.
PIECES_AT_ONCE = 20_000

_TABLE = "shard int, start_in_shard long, doc_ids array<long>, lengths array<long>, ids binary"

# A blank is no cut if white space may follow: ASCII white space and controls,
# or a byte that can begin white space beyond ASCII.
_MAY_BE_SPACE = np.zeros(256, bool)
_MAY_BE_SPACE[:33] = _MAY_BE_SPACE[[0xC2, 0xE1, 0xE2, 0xE3]] = True

# The other cut: between an ASCII letter or digit and ASCII punctuation.
_LETTER_OR_DIGIT = np.zeros(256, bool)
_LETTER_OR_DIGIT[48:58] = _LETTER_OR_DIGIT[65:91] = _LETTER_OR_DIGIT[97:123] = True
_PUNCTUATION = ~_LETTER_OR_DIGIT
_PUNCTUATION[:33] = _PUNCTUATION[127:] = False


class _PieceEncoder:
    """Encodes texts by way of their distinct pieces."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        names = [token.content.encode() for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._added_token = re.compile(b"|".join(map(re.escape, names))) if names else None
        self._forget()

    def _forget(self) -> None:
        self._key = np.zeros(SLOTS, np.uint64)
        self._place = np.full(SLOTS, -1, np.int32)
        self._known = 0
        self._ids = np.zeros(1 << 16, np.uint32)
        self._ends = np.zeros(1 << 16, np.int64)
        self._used = 0

    def _learn(self, pieces: list[str]) -> None:
        for at in range(0, len(pieces), PIECES_AT_ONCE):
            encoded = [e.ids for e in self._tokenizer.encode_batch_fast(pieces[at : at + PIECES_AT_ONCE], add_special_tokens=False)]
            ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
            ends = self._used + np.cumsum(np.fromiter(map(len, encoded), np.int64, len(encoded)))
            self._ids = _with_room(self._ids, self._used + len(ids))
            self._ends = _with_room(self._ends, self._known + len(encoded) + 1)
            self._ids[self._used : self._used + len(ids)] = ids
            self._ends[self._known + 1 : self._known + 1 + len(encoded)] = ends
            self._known += len(encoded)
            self._used += len(ids)

    def _places(self, content: bytes, start: np.ndarray, end: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Where the ids of each piece are kept; pieces not remembered are encoded, each once."""
        slot = (keys % np.uint64(SLOTS)).astype(np.int64)
        place = self._place[slot]
        place[self._key[slot] != keys] = -1
        if (new := np.flatnonzero(place < 0)).size:
            _, example, piece = np.unique(keys[new], return_index=True, return_inverse=True)
            known, example = self._known, new[example]
            bounds = zip(start[example].tolist(), end[example].tolist(), strict=True)
            self._learn([content[a:b].decode() for a, b in bounds])
            place[new] = known + piece
            self._key[slot[new]] = keys[new]
            self._place[slot[new]] = place[new]
        return place

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by the end id, and the number of ids of each text."""
        data, offsets = text_bytes(texts)
        if self._known > MOST_PIECES or self._used > MOST_IDS:
            self._forget()
        cuts = np.zeros(len(data) + 1, bool)
        cuts[offsets] = True
        if len(data):
            cuts[: len(data) - 1] |= (data[:-1] == 32) & ~_MAY_BE_SPACE[data[1:]]
            cuts[1 : len(data)] |= _LETTER_OR_DIGIT[data[:-1]] & _PUNCTUATION[data[1:]]
        content = data.tobytes()
        if self._added_token:
            named = [found.start() for found in self._added_token.finditer(content)]
            for text in np.unique(np.searchsorted(offsets, named, side="right") - 1).tolist():
                cuts[offsets[text] + 1 : offsets[text + 1]] = False
        cuts[-1] = False
        start = np.flatnonzero(cuts)
        end = np.append(start[1:], len(data))
        place = self._places(content, start, end, fingerprints(data, start, end))
        first = self._ends[place]
        lengths = self._ends[place + 1] - first
        # One end id follows each text, so later texts move on by one each.
        text = np.searchsorted(offsets, start, side="right") - 1
        n_ids = np.bincount(text, lengths, len(texts)).astype(np.int64) + 1
        ends = np.cumsum(n_ids)
        ids = np.empty(int(ends[-1]), np.uint32)
        keep = np.ones(len(ids), bool)
        keep[ends - 1] = False
        step = np.repeat(first - (np.cumsum(lengths) - lengths), lengths)
        ids[keep] = self._ids[step + np.arange(len(step))]
        ids[ends - 1] = end_id
        return ids, n_ids


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> _PieceEncoder:
    """One encoder per worker process; later tasks go on with the pieces it knows."""
    return _PieceEncoder(tokenizer_file)


def _with_room(array: np.ndarray, size: int) -> np.ndarray:
    if size <= len(array):
        return array
    larger = np.zeros(max(size, 2 * len(array)), array.dtype)
    larger[: len(array)] = array
    return larger


def token_table(docs: DataFrame, tokenizer_file: str, end_id: int = 0) -> DataFrame:
    """Packed token ids of `docs` (doc_id, text) in ascending doc_id order, ready to be written."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)
        shard = TaskContext.get().partitionId()
        start = 0
        for part in slices(batches, "text", ROW_BYTES):
            ids, n_ids = encoder.encode(part.column("text"), end_id)
            yield pa.RecordBatch.from_pydict(
                {
                    "shard": pa.array([shard], pa.int32()),
                    "start_in_shard": pa.array([start], pa.int64()),
                    "doc_ids": pa.array([part.column("doc_id").to_numpy(zero_copy_only=False)], pa.list_(pa.int64())),
                    "lengths": pa.array([n_ids], pa.list_(pa.int64())),
                    "ids": pa.array([pack(ids)], pa.binary()),
                }
            )
            start += len(ids)

    in_order = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return in_order.mapInArrow(encode, _TABLE)


def read_token_table(table: DataFrame) -> DataFrame:
    """One row per stored document: doc_id, start, n_tokens, ids_crc32.

    `start` is the number of ids of all documents before it, `ids_crc32` the
    checksum of its ids as little-endian 32-bit integers.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                lengths = batch.column("lengths")[at].values.to_numpy()
                ends = np.cumsum(lengths)
                ids = unpack(batch.column("ids")[at].as_py()).astype("<u4").view(np.uint8)
                sums = [zlib.crc32(ids[4 * (b - n) : 4 * b]) for b, n in zip(ends.tolist(), lengths.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_ids")[at].values,
                        pa.array(batch.column("start")[at].as_py() + ends - lengths),
                        pa.array(lengths),
                        pa.array(sums, pa.int64()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    # There is one row for each shard, so the sums are few and go to every task.
    sizes = table.groupBy("shard").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0).cast("long")).alias("shard_start"))
    start = (F.col("shard_start") + F.col("start_in_shard")).alias("start")
    placed = table.join(F.broadcast(starts), "shard").select("doc_ids", "lengths", "ids", start)
    return placed.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long")
