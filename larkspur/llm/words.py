"""Word hashes of text columns, computed on whole Arrow buffers.

A word is a run of bytes between separators with A-Z lower-cased. Its hash comes from a running
sum over the bytes, so that no text is ever cut into Python strings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = b"\x09\x0a\x0b\x0c\x0d\x20"
#: Everything in ASCII but letters and digits.
PUNCTUATION = bytes(code for code in range(128) if not chr(code).isalnum())
BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Words:
    """The words of some texts in reading order: hash, text row, first byte and length of each."""

    hashes: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    sums: np.ndarray

    def heads(self, size: int) -> np.ndarray:
        """Hashes of the first ``size`` bytes of each word."""
        return _finish(self.sums, self.starts, np.minimum(self.sizes, size))


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of each piece hold about ``max_bytes``; a longer text stands alone."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield batch.slice(start, end - start)
        start = end


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit of the result depends on every bit given."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


@lru_cache(maxsize=4)
def _powers(base: int, bits: int) -> np.ndarray:
    steps = np.full(1 << bits, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def _finish(sums: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    back = _powers(pow(BASE, -1, 1 << 64), max(len(sums) - 1, 1).bit_length())
    return mix((sums[starts + sizes] - sums[starts]) * back[starts] + sizes.astype(np.uint64))


@lru_cache(maxsize=4)
def _codes(separators: bytes) -> np.ndarray:
    """For each byte its value in the hash, lower-cased; 0 for a separator."""
    codes = np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.uint64) + np.uint64(1)
    codes[list(separators)] = 0
    return codes


def read(texts: pa.Array, separators: bytes = PUNCTUATION) -> Words:
    """All words of the texts; null and empty texts have none."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    cuts = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    length = int(cuts[-1] - cuts[0])
    if not length:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, none, np.zeros(1, np.uint64))
    values = _codes(separators)[np.frombuffer(texts.buffers()[2], np.uint8, length, int(cuts[0]))]
    cuts = cuts - cuts[0]
    edge = np.zeros(length + 1, bool)
    edge[cuts] = True
    inside = np.concatenate([[False], values > 0, [False]])
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    sizes = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1 - starts
    sums = np.zeros(length + 1, np.uint64)
    np.cumsum(values * _powers(BASE, length.bit_length())[:length], out=sums[1:])
    return Words(_finish(sums, starts, sizes), np.searchsorted(cuts, starts, side="right") - 1, starts, sizes, sums)


def per_slice(column: str, make: Callable[[pa.RecordBatch], pa.RecordBatch]):
    """A ``mapInArrow`` function that hands ``make`` one bounded piece of a batch at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, column):
                yield make(piece)
    return run
