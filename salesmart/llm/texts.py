"""Byte-level helpers shared by the text operators: Arrow columns, words and windows as arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Bytes of text handled at a time inside a task, so that working arrays stay small.
BLOCK_BYTES = 1 << 21

#: The bytes between words: space and 0x09 to 0x0D, as ``bytes.split()`` takes them.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def id_remainder(id_column: str, divisor: int) -> Column:
    """crc32 of the id as text, modulo ``divisor``: a fixed split of rows; null for a null id."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % divisor


def extended(schema: StructType, fields: str) -> StructType:
    """The schema followed by ``fields``, given as in a table definition."""
    return StructType(schema.fields + StructType.fromDDL(fields).fields)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """A text column as UTF-8 byte strings; null counts as empty."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def blocks(texts: list[bytes], limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` bytes each; a longer text gets a range of its own."""
    start = size = 0
    for row, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield start, row
            start, size = row, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def joined(texts: list[bytes], gap: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts as one array with ``gap`` before, between and after them; starts and ends."""
    data = np.frombuffer(gap + gap.join(texts) + gap, np.uint8)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(lengths + len(gap))
    return data, ends - lengths, ends


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    if count:
        out[0] = 1
    return np.cumprod(out, out=out)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class RangeHashes:
    """64-bit hashes of any byte ranges of an array, from one running sum."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * _powers(_MULTIPLIER, len(data)), out=self.sums[1:])
        self.inverse = _powers(_INVERSE, len(data) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def windows(self, width: int) -> np.ndarray:
        """The hash of the ``width`` bytes from each position on, unmixed."""
        count = max(len(self.sums) - width, 0)
        return (self.sums[width:] - self.sums[:count]) * self.inverse[:count]


def word_ranges(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words of an array that begins and ends with white space."""
    space = IS_SPACE[data]
    return np.flatnonzero(space[:-1] & ~space[1:]) + 1, np.flatnonzero(~space[:-1] & space[1:]) + 1
