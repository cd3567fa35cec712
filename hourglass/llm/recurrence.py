"""Find out which fingerprints occur more than once in a corpus, in packed form.

A corpus is stored as blocks of whole documents.  To ask which of a block's
fingerprints (of phrases, say) occur elsewhere, the block sends each distinct
one once, packed and dealt by its leading byte into 256 parts.  Whoever gets a
part sorts it, compares neighbours, and answers each block with one bit per
fingerprint, in the order sent.  So a phrase that a third of all documents
share costs one entry per block, not one per document, and no document ids
travel at all.

The blocks are bucketed by number, so answers come to the blocks and the texts
stay where they are.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.llm.words import slices

BLOCK_BYTES = 2 << 20

# Blocks whose fingerprints fill one part, so that a part fits a task at any size.
BLOCKS_PER_PART = 16

LEAST_PARTS = 256

_BLOCK = "block long, doc_ids array<long>, texts array<string>"


class Corpus:
    """Documents as stored blocks, in a bucketed table of their own.

    The table stays as long as results are read from it; `drop` removes it.
    """

    def __init__(self, docs: DataFrame, n_buckets: int | None = None):
        spark = docs.sparkSession
        self.name = f"corpus_{uuid.uuid4().hex}"
        self.n_buckets = n_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        packed = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_pack_blocks, _BLOCK)
        packed.write.bucketBy(self.n_buckets, "block").option("compression", "zstd").saveAsTable(self.name)
        self.blocks = spark.table(self.name)
        self.n_parts = max(LEAST_PARTS, 1 << (self.blocks.count() // BLOCKS_PER_PART).bit_length())

    def drop(self) -> None:
        self.blocks.sparkSession.sql(f"DROP TABLE {self.name}")

    def with_answers(self, *answers: DataFrame) -> DataFrame:
        """The blocks with one column of answers (answer_0, answer_1, ...) for each question asked."""
        joined = self.blocks
        for place, answer in enumerate(answers):
            gathered = answer.groupBy("block").agg(
                F.transform(F.array_sort(F.collect_list(F.struct("part", "bits"))), lambda a: a["bits"]).alias(f"answer_{place}")
            )
            joined = joined.join(gathered.hint("shuffle_hash"), "block", "left")
        return joined


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    partition = TaskContext.get().partitionId()
    for number, part in enumerate(slices(batches, "text", BLOCK_BYTES)):
        yield pa.RecordBatch.from_pydict(
            {
                "block": pa.array([(partition << 32) + number]),
                "doc_ids": pa.array([part.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                "texts": pa.array([part.column("text").to_pylist()], pa.list_(pa.string())),
            }
        )


def each_block(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Array, pa.Array, list]]:
    """Block number, doc_ids, texts and the columns of answers of each block."""
    for batch in batches:
        for at in range(batch.num_rows):
            answers = [batch.column(i)[at].as_py() for i in range(3, batch.num_columns)]
            yield batch.column("block")[at].as_py(), batch.column("doc_ids")[at].values, batch.column("texts")[at].values, answers


def ask_recurring(blocks: DataFrame, keys_of: Callable[[pa.Array, pa.Array, list], np.ndarray], n_parts: int) -> DataFrame:
    """Answers (block, part, bits) on the fingerprints that `keys_of` draws from a block's doc_ids, texts and earlier answers."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, doc_ids, texts, answers in each_block(batches):
            keys, counts = np.unique(keys_of(doc_ids, texts, answers), return_counts=True)
            # A part's keys share at least the leading byte, so seven are sent.
            packed = keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :7].copy()
            twice = counts > 1
            bounds = _part_bounds(keys, n_parts)
            filled = np.flatnonzero(np.diff(bounds))
            yield pa.RecordBatch.from_pydict(
                {
                    "part": pa.array(filled, pa.int32()),
                    "block": pa.array(np.full(len(filled), block, np.int64)),
                    "keys": pa.array([packed[bounds[p] : bounds[p + 1]].tobytes() for p in filled], pa.binary()),
                    "twice": pa.array([np.packbits(twice[bounds[p] : bounds[p + 1]]).tobytes() for p in filled], pa.binary()),
                }
            )

    def answer(part: pd.DataFrame) -> pd.DataFrame:
        keys = [np.frombuffer(k, np.uint8).reshape(-1, 7) for k in part["keys"]]
        ends = np.cumsum([len(k) for k in keys])
        wide = np.zeros((ends[-1], 8), np.uint8)
        wide[:, :7] = np.concatenate(keys)
        values = wide.view("<u8").reshape(-1)
        order = np.argsort(values)
        in_order = values[order]
        same = in_order[1:] == in_order[:-1]
        recurs = np.zeros(len(values), bool)
        recurs[order[1:][same]] = recurs[order[:-1][same]] = True
        bits = []
        for twice, own in zip(part["twice"], np.split(recurs, ends[:-1]), strict=True):
            bits.append((np.packbits(own) | np.frombuffer(twice, np.uint8)).tobytes())
        return pd.DataFrame({"block": part["block"], "part": part["part"], "bits": bits})

    sent = blocks.mapInArrow(send, "part int, block long, keys binary, twice binary")
    return sent.groupBy("part").applyInPandas(answer, "block long, part int, bits binary")


def _part_bounds(keys: np.ndarray, n_parts: int) -> np.ndarray:
    """Where each part begins in sorted keys."""
    return np.searchsorted(keys >> np.uint64(65 - n_parts.bit_length()), np.arange(n_parts + 1, dtype=np.uint64))


def recurring(keys: np.ndarray, bits: list[bytes] | None, n_parts: int) -> np.ndarray:
    """For each fingerprint, as `keys_of` drew them, whether it occurs more than once."""
    distinct, place = np.unique(keys, return_inverse=True)
    if not len(distinct):
        return np.zeros(0, bool)
    sizes = np.diff(_part_bounds(distinct, n_parts))
    answers = [np.unpackbits(np.frombuffer(b, np.uint8), count=n) for b, n in zip(bits, sizes[sizes > 0], strict=True)]
    return np.concatenate(answers).astype(bool)[place]
