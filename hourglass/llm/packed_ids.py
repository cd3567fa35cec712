"""Packed integer streams: patched frame-of-reference blocks.

A stream of unsigned 32-bit integers is cut into blocks of 128.  A block
stores its minimum and, for each value, the difference to it in a fixed number
of bits.  That number fits a chosen percentile of the differences; the larger
ones are kept in an exception list of positions and full differences.  The
stream begins with an index of its blocks, so a range of values is read
without unpacking what stands before it.

Layout, little-endian:

    number of values                      uint32
    per block: minimum                    uint32
               bits per difference        uint8
               number of exceptions       uint8
    per exception: position in its block  uint8
    per exception: difference             uint32
    packed differences, block after block (the widths give each block's start)
"""

from __future__ import annotations

import numpy as np

BLOCK = 128
_EIGHTS = BLOCK // 8


def pack(values: np.ndarray, percentile: float = 98.0) -> bytes:
    values = np.ascontiguousarray(values, dtype=np.uint32)
    n_blocks = -(-len(values) // BLOCK)
    if not n_blocks:
        return np.uint32(0).tobytes()
    padded = np.full(n_blocks * BLOCK, values[-1], np.uint32)
    padded[: len(values)] = values
    blocks = padded.reshape(n_blocks, BLOCK)
    lowest = blocks.min(axis=1)
    differences = blocks - lowest[:, None]
    place = min(BLOCK - 1, int(BLOCK * percentile / 100))
    widths = _bit_lengths(np.partition(differences, place, axis=1)[:, place])
    outliers = differences >> widths[:, None].astype(np.uint64) != 0
    in_block, position = np.nonzero(outliers)
    packed = np.zeros(int(widths.sum()) * _EIGHTS, np.uint8)
    starts = _starts(widths)
    for width in np.unique(widths[widths > 0]):
        of_width = np.flatnonzero(widths == width)
        low_bits = differences[of_width] & np.uint32((1 << int(width)) - 1)
        rows = _pack_eights(low_bits.reshape(-1, 8), int(width)).reshape(len(of_width), -1)
        packed[starts[of_width][:, None] + np.arange(rows.shape[1])] = rows
    return b"".join(
        part.tobytes()
        for part in (
            np.uint32(len(values)),
            lowest,
            widths.astype(np.uint8),
            outliers.sum(axis=1).astype(np.uint8),
            position.astype(np.uint8),
            differences[in_block, position],
            packed,
        )
    )


def unpack(stream: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """The values from `first` up to, without, `last` (all by default) as uint32."""
    count = int(np.frombuffer(stream, np.uint32, 1)[0])
    last = count if last is None else min(last, count)
    if first >= last:
        return np.zeros(0, np.uint32)
    n_blocks = -(-count // BLOCK)
    lowest = np.frombuffer(stream, np.uint32, n_blocks, 4)
    widths = np.frombuffer(stream, np.uint8, n_blocks, 4 + 4 * n_blocks).astype(np.int64)
    n_outliers = np.frombuffer(stream, np.uint8, n_blocks, 4 + 5 * n_blocks).astype(np.int64)
    at = 4 + 6 * n_blocks
    total = int(n_outliers.sum())
    position = np.frombuffer(stream, np.uint8, total, at)
    outlier = np.frombuffer(stream, np.uint32, total, at + total)
    packed = np.frombuffer(stream, np.uint8, offset=at + 5 * total)

    low, high = first // BLOCK, -(-last // BLOCK)
    starts = _starts(widths)
    differences = np.zeros((high - low, BLOCK), np.uint32)
    for width in np.unique(widths[low:high]):
        if width:
            of_width = np.flatnonzero(widths[low:high] == width)
            rows = packed[starts[low + of_width][:, None] + np.arange(width * _EIGHTS)]
            differences[of_width] = _unpack_eights(rows.reshape(-1, width), int(width)).reshape(-1, BLOCK)
    in_block = np.repeat(np.arange(n_blocks), n_outliers)
    wanted = (in_block >= low) & (in_block < high)
    differences[in_block[wanted] - low, position[wanted]] = outlier[wanted]
    values = (differences + lowest[low:high, None]).reshape(-1)
    return values[first - low * BLOCK : last - low * BLOCK]


def _starts(widths: np.ndarray) -> np.ndarray:
    """First packed byte of each block; a block of w bits a value takes 16 w bytes."""
    return (np.cumsum(widths) - widths).astype(np.int64) * _EIGHTS


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    # Doubles hold 32-bit integers exactly; the exponent is the bit length.
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)


def _pack_eights(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of 8 values of `width` bits as rows of `width` bytes."""
    packed = np.zeros((len(values), width), np.uint8)
    columns = values.T.astype(np.uint64)
    for k in range(8):
        for byte in range(k * width // 8, (k * width + width - 1) // 8 + 1):
            shift = k * width - byte * 8
            moved = columns[k] << np.uint64(shift) if shift >= 0 else columns[k] >> np.uint64(-shift)
            packed[:, byte] |= moved.astype(np.uint8)
    return packed


def _unpack_eights(packed: np.ndarray, width: int) -> np.ndarray:
    values = np.zeros((8, len(packed)), np.uint64)
    columns = packed.T.astype(np.uint64)
    for k in range(8):
        for byte in range(k * width // 8, (k * width + width - 1) // 8 + 1):
            shift = k * width - byte * 8
            values[k] |= columns[byte] >> np.uint64(shift) if shift >= 0 else columns[byte] << np.uint64(-shift)
    return (values & np.uint64((1 << width) - 1)).T.astype(np.uint32)
