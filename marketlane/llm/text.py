"""Words of whole text batches as NumPy arrays.

Texts arrive as Arrow batches and are handled in blocks of about a megabyte:
one byte array per block, word edges found by comparing neighbouring bytes, and
64-bit word hashes from prefix sums. A text longer than a block is a block of
its own, so no text is ever cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Texts that Spark hands to a Python worker at once, on either side of the pipe.
BATCH_ROWS = 2000
BLOCK_BYTES = 1 << 20
_EMPTY, _LINE_FEED = pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string())

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=_U) * _U(_BASE))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    up = down = np.ones(1, _U)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, BLOCK_BYTES + (1 << 16))
            steps = np.full(size, _BASE, _U), np.full(size, _INVERSE, _U)
            for s in steps:
                s[0] = 1
            cls.up, cls.down = (np.cumprod(s, dtype=_U) for s in steps)
        return cls.up, cls.down


def byte_class(members: bytes) -> np.ndarray:
    """A lookup table that is true for the given bytes."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


SPACE = byte_class(b" \t\n\v\f\r")
#: ASCII letters and every byte of a multi-byte character.
LETTER = byte_class(bytes([*range(65, 91), *range(97, 123), *range(128, 256)]))
DIGIT = byte_class(b"0123456789")
#: Lower-cases A-Z and leaves other bytes alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, with the session set to send at most ``BATCH_ROWS`` rows to Python at once.

    Spark's own limit suits numbers; ten thousand whole texts would fill an executor's spare memory.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    rows = int(docs.sparkSession.conf.get(name))
    if rows <= 0 or rows > BATCH_ROWS:
        docs.sparkSession.conf.set(name, str(BATCH_ROWS))
    return docs


def text_blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Cut an array of texts into blocks of ``(bytes, bounds)``, in order.

    ``bytes`` holds the block's texts one after another, each followed by a
    line feed; text ``i`` lies at ``bounds[i]:bounds[i + 1]``. A null text counts
    as empty.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), _EMPTY)
    total = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = total[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(total, before + BLOCK_BYTES, "right")))
        part = pc.binary_join_element_wise(texts.slice(start, stop - start), _EMPTY, _LINE_FEED)
        bounds = np.frombuffer(part.buffers()[1], np.int64)[part.offset:part.offset + len(part) + 1]
        yield np.frombuffer(part.buffers()[2], np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]
        start = stop


def runs(data: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs of bytes in the class ``members``.

    The line feed after each text must not be in the class, so no run spans two texts.
    """
    inside = members[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if len(inside) and inside[0]:
        edges = np.concatenate([[0], edges])
    return edges[::2], edges[1::2]


class Hasher:
    """64-bit hashes of any ranges of one block's bytes, or of an array of hashes, each in constant time."""

    def __init__(self, data: np.ndarray):
        up, self._down = _Powers.upto(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, _U)
        values = _BYTE_VALUES[data] if data.dtype == np.uint8 else data
        np.cumsum(values * up[:len(data)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts] + (ends - starts).astype(_U))


def owners(bounds: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """First run of each text, with the number of runs at the end: runs ``o[i]:o[i + 1]`` lie in text ``i``."""
    return np.searchsorted(starts, bounds)


def lists_of(arrays: list[np.ndarray]) -> pa.ListArray:
    """One list of 64-bit integers for each array."""
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, arrays)]), pa.int32()),
                                    pa.array(np.concatenate([np.empty(0, np.int64), *arrays])))
