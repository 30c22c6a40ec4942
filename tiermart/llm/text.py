"""Vectorised work on the UTF-8 bytes of a text column, one Arrow slice at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that separate words: tab to carriage return, and the space.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Each byte, with A to Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_random = np.random.Generator(np.random.PCG64(7))
BYTE_VALUES = _random.integers(1, 2**64, 256, dtype=np.uint64, endpoint=False) | np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
_powers: dict[int, np.ndarray] = {}


class Spans(NamedTuple):
    """Byte spans of a slice: where each starts and ends, and the row it lies in."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray


def slices(batches: Iterable[pa.RecordBatch], column: str, size: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """The rows of `batches` in slices of about `size` bytes of text; a longer text is a slice of its own."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(lengths.astype(np.int64))
        at = 0
        while at < batch.num_rows:
            before = total[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(total, before + size, "right")))
            yield batch.slice(at, stop - at)
            at = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts end to end, and the offset of each; a null text is empty."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def runs(inside: np.ndarray, offsets: np.ndarray) -> Spans:
    """Maximal runs of true bytes that do not cross from one text into the next."""
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = np.diff(offsets) > 0
    starts, ends = offsets[:-1][filled], offsets[1:][filled] - 1
    first[starts], last[ends] = inside[starts], inside[ends]
    start = np.flatnonzero(first)
    return Spans(start, np.flatnonzero(last) + 1, np.searchsorted(offsets, start, "right") - 1)


def words(data: np.ndarray, offsets: np.ndarray) -> Spans:
    """The words of every text: runs of bytes other than white space."""
    return runs(~SPACE[data], offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that near values get unrelated names."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: np.uint64, n: int) -> np.ndarray:
    known = _powers.get(int(base))
    if known is None or len(known) < n:
        known = np.full(max(n, 1 << 16), base, np.uint64)
        known[0] = 1
        known = np.cumprod(known, dtype=np.uint64)
        if n <= 1 << 23:
            _powers[int(base)] = known
    return known[:n]


def span_names(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit name for each byte span: equal spans get equal names."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * _power(BASE, len(data)), out=total[1:])
    length = (end - start).astype(np.uint64)
    return mix((total[end] - total[start]) * _power(INVERSE, len(data) + 1)[start] + length * np.uint64(0xD6E8FEB86659FD93))


def sequence_names(names: np.ndarray, n: int) -> np.ndarray:
    """A name for every `n` names in a row, by position of the first."""
    count = max(0, len(names) - n + 1)
    out = np.zeros(count, np.uint64)
    for i in range(n):
        out = out * BASE + names[i : i + count]
    return mix(out + np.uint64(n))


def per_row(values: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """Sum of `values` for each row, as whole numbers."""
    return np.bincount(row, values, rows).astype(np.int64) if len(row) else np.zeros(rows, np.int64)
