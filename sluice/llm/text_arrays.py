"""Vectorised text primitives over Arrow string arrays.

The functions work on the UTF-8 bytes of a whole column slice at once, so a
task spends its time in numpy instead of in a loop over words.  Words are
runs of bytes other than space and ``\\t\\n\\v\\f\\r``.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

# Bytes of text handled at once; temporaries take some 60 times as much.
SLICE_BYTES = 1 << 20
# Texts handled at once, for work that takes a fixed amount of memory for each.
SLICE_ROWS = 1024

SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE = np.random.Generator(np.random.PCG64(20240229)).integers(1, 2**63, 256, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


class _Powers:
    """Powers of an odd base modulo 2**64 and their inverses, grown on demand."""

    def __init__(self, base: np.uint64):
        self.base, self.inverse = int(base), pow(int(base), -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def __reduce__(self):
        return _Powers, (np.uint64(self.base),)  # tasks grow their own tables

    def to(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, SLICE_BYTES + 1)
            steps = np.full(size, self.base, np.uint64), np.full(size, self.inverse, np.uint64)
            steps[0][0] = steps[1][0] = 1
            self.up, self.down = np.cumprod(steps[0]), np.cumprod(steps[1])
        return self.up[:n], self.down[:n]


_POWERS = _Powers(_BASE)


def _range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A polynomial hash of ``values[start:end]`` for each pair, by prefix sums."""
    up, down = _POWERS.to(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=total[1:])
    length = (ends - starts).astype(np.uint64)
    return mix((total[ends] - total[starts]) * down[starts] + length * _BASE)


def text_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings and the offsets of each; nulls are empty."""
    strings = pc.fill_null(strings.cast(pa.large_string()), "")
    offsets = np.frombuffer(strings.buffers()[1], np.int64)[strings.offset: strings.offset + len(strings) + 1]
    if not len(strings) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(strings) + 1, np.int64)
    data = np.frombuffer(strings.buffers()[2], np.uint8)[offsets[0]: offsets[-1]]
    return data, offsets - offsets[0]


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of True that stay within one text."""
    edge = np.zeros(len(inside) + 1, bool)
    edge[offsets] = True
    before, after = np.zeros(len(inside), bool), np.zeros(len(inside), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    return np.flatnonzero(inside & (~before | edge[:-1])), np.flatnonzero(inside & (~after | edge[1:])) + 1


class Words:
    """All words of a slice: byte ranges, 64-bit hashes and each text's range of words."""

    def __init__(self, strings: pa.Array, lower: bool = False):
        self.data, self.offsets = text_bytes(strings)
        if lower:
            self.data = LOWER[self.data]
        self.starts, self.ends = runs(~SPACE[self.data], self.offsets)
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)
        self.hashes = _range_hashes(_BYTE[self.data], self.starts, self.ends)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the windows of ``size`` words and each text's range of them."""
        n = np.maximum(self.counts - size + 1, 0)
        bounds = np.concatenate([[0], np.cumsum(n)])
        at = np.arange(bounds[-1]) + np.repeat(self.bounds[:-1] - bounds[:-1], n)
        return _range_hashes(self.hashes, at, at + size), bounds


def slices(strings: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Zero-copy slices of at most ``most`` bytes and ``SLICE_ROWS`` texts, or of one longer text, with their first row."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(strings), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(strings):
        done = sizes[start - 1] if start else 0
        end = min(start + SLICE_ROWS, max(start + 1, int(np.searchsorted(sizes, done + most, side="right"))))
        yield start, strings.slice(start, end - start)
        start = end


def release_memory() -> None:
    """Give memory that is no longer used back to the system.

    Workers serve one task after another; what each leaves in the allocators'
    reserves would add up over the stages of a long job.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def text_column(compute: Callable[[pa.Array], pa.Array], kind: DataType):
    """A column function that calls ``compute`` on slices of a string column.

    Only the text travels to Python and only the result comes back; the other
    columns of the row stay on the JVM side.
    """

    def over(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [compute(part) for _, part in slices(batch)]
            yield pa.concat_arrays(parts) if parts else compute(batch)
            del batch, parts
        release_memory()

    over.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(over, kind)


def add_fields(df: DataFrame, column, kind: StructType) -> DataFrame:
    """Append the fields of a struct column; input columns of the same names are replaced."""
    new = {f.name.lower() for f in kind.fields}
    kept = [df[f"`{c.replace('`', '``')}`"] for c in df.columns if c.lower() not in new]
    return df.select(*kept, column.alias("__added")).select(
        *[F.col(f"`{c.replace('`', '``')}`") for c in df.columns if c.lower() not in new], "__added.*")
