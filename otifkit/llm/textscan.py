"""Vectorised scans over Arrow text columns.

An Arrow string column is one byte buffer plus offsets, so words, hashes and
windows of many documents are found with a few numpy passes over that buffer
instead of a loop over words.  Batches are cut into slices of about a megabyte
of text, which bounds memory whatever the batch or the document size; a longer
document is a slice of its own.

Hashes are 64-bit polynomials (arithmetic modulo 2**64) with a pseudo-random
value per byte, finished by a mixing step.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20

#: Space and the five ASCII controls from tab to carriage return end a word.
SEPARATORS = np.zeros(256, dtype=bool)
SEPARATORS[[0x20, *range(0x09, 0x0E)]] = True

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1342543DE82EF95


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=8)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i below size."""
    forward = np.full(size, base, dtype=np.uint64)
    backward = np.full(size, pow(base, -1, 1 << 64), dtype=np.uint64)
    forward[0] = backward[0] = 1
    return np.multiply.accumulate(forward), np.multiply.accumulate(backward)


def powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    rounded = 1 << max(16, int(size).bit_length())
    forward, backward = _powers(base, rounded)
    return forward[:size], backward[:size]


@lru_cache(maxsize=8)
def byte_values(seed: int = 0) -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) + np.uint64(seed * 1000 + 7))


def windows(values: np.ndarray, width: int, base: int = _WORD_BASE) -> np.ndarray:
    """Hash of every run of ``width`` neighbouring values; empty when there are fewer."""
    n = len(values) - width + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    forward, backward = powers(base, len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * forward[:-1], out=sums[1:])
    return mix((sums[width:] - sums[:n]) * backward[:n])


class Texts:
    """Some documents of a batch as one byte buffer.

    ``data`` holds their UTF-8 bytes back to back; document i spans
    ``data[bounds[i]:bounds[i + 1]]``.  Null texts are empty.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, first_row: int):
        self.data, self.bounds, self.first_row = data, bounds, first_row

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def words(self, separators: np.ndarray = SEPARATORS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Byte start and end of every word, and where each document's words begin (one more entry than documents)."""
        inside = np.zeros(len(self.data) + 2, dtype=bool)
        np.logical_not(separators[self.data], out=inside[1:-1])
        starts = inside[1:] & ~inside[:-1]
        ends = inside[:-1] & ~inside[1:]
        edges = self.bounds[1:-1]
        edges = edges[(edges > 0) & (edges < len(self.data))]
        cut = edges[inside[edges] & inside[edges + 1]]
        starts[cut] = True
        ends[cut] = True
        first = np.flatnonzero(starts[:-1])
        return first, np.flatnonzero(ends), np.searchsorted(first, self.bounds)

    def word_hashes(self, starts: np.ndarray, ends: np.ndarray, seed: int = 0, fold: np.ndarray | None = None) -> np.ndarray:
        """A 64-bit hash of each word's bytes; ``fold`` maps bytes first, such as upper to lower case."""
        values = byte_values(seed)
        if fold is not None:
            values = values[fold]
        forward, backward = powers(_BYTE_BASE, len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(values[self.data] * forward[:-1], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * backward[starts] + (ends - starts).astype(np.uint64))


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a text column into :class:`Texts` of about ``limit`` bytes, at document borders."""
    if pa.types.is_string(column.type):
        column = column.cast(pa.large_string())
    elif pa.types.is_binary(column.type):
        column = column.cast(pa.large_binary())
    if len(column) == 0:
        return
    if column.null_count:
        column = column.fill_null("" if pa.types.is_large_string(column.type) else b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        last = int(np.searchsorted(bounds, bounds[row] + limit, side="right")) - 1
        last = min(max(last, row + 1), len(column))
        yield Texts(raw[bounds[row] : bounds[last]], bounds[row : last + 1] - bounds[row], row)
        row = last


def spread(counts: np.ndarray) -> np.ndarray:
    """For each item, the number of its group: 0 repeated counts[0] times, then 1, ..."""
    return np.repeat(np.arange(len(counts)), counts)


def list_column(values: np.ndarray, lengths: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow list column whose row i holds the next lengths[i] values."""
    offsets = np.zeros(len(lengths) + 1, dtype=np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, type=kind))


def as_long(values: np.ndarray) -> pa.Array:
    """Unsigned 64-bit hashes as the signed longs that Spark stores."""
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def carried(docs: DataFrame, replaced: tuple[str, ...], added: str) -> tuple[list[str], StructType]:
    """The columns a scan hands on as they are, and the schema of those and the ``added`` ones.

    A column of ``docs`` that has the name of an added one gives way to it.
    """
    new = StructType.fromDDL(added)
    kept = [f for f in docs.schema.fields if f.name not in (*replaced, *new.names)]
    return [f.name for f in kept], StructType([*kept, *new.fields])
