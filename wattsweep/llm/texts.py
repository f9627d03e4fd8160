"""Vectorised scans of UTF-8 text: words, hashes of words and hashes of any run of units.

All functions work on the byte buffer of an Arrow string column.  A word is a run of bytes other
than the space and the control characters tab to carriage return.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WORD_BYTE = np.ones(256, bool)
WORD_BYTE[[0x20, *range(0x09, 0x0E)]] = False

_RANDOM = np.random.default_rng(20240229)
BYTE_CODES = _RANDOM.integers(1, 2**63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15
LONG_WORD = 32  # Bytes up to which sums tell words apart.


_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def pieces(text: bytes, piece_bytes: int = 1 << 20) -> Iterator[bytes]:
    """A text cut at white space into parts of about ``piece_bytes``, so that a very long one needs little memory."""
    at = 0
    while at < len(text):
        space = _SPACE.search(text, at + piece_bytes)
        end = space.start() if space else len(text)
        yield text[at:end]
        at = end


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 1 << 21):
    """Cut a batch into runs of rows with about ``max_bytes`` of text, so that scans stay small."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    block = np.cumsum(sizes) // max_bytes
    cuts = np.flatnonzero(np.diff(block)) + 1
    for lo, hi in zip([0, *cuts], [*cuts, len(sizes)]):
        if hi > lo:
            yield batch.slice(lo, hi - lo)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text begins and ends; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of the first word of each text (one more at the end)."""
    word = WORD_BYTE[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    begin = word.copy()
    begin[1:] &= ~word[:-1] | first[1:-1]
    end = word.copy()
    end[:-1] &= ~word[1:] | first[1:-1]
    starts = np.flatnonzero(begin)
    return starts, np.flatnonzero(end) + 1, np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Rolling:
    """Hash of any run of units in constant time, from running sums of the units' codes.

    Equal runs have equal hashes wherever they stand.  Use it for runs of a few units, or where different runs may
    clash: some long runs of two alternating units always do.  :func:`digests` tells all runs apart.
    """

    def __init__(self, codes: np.ndarray, base: int = BASE) -> None:
        n = len(codes) + 1
        powers = np.full(n, base, np.uint64)
        inverse = np.full(n, pow(base, -1, 2**64), np.uint64)
        powers[0] = inverse[0] = 1
        self.up = np.cumprod(powers)
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(codes * np.cumprod(inverse)[:-1], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.up[starts])


def digests(units: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Two 64-bit hashes of every run of units, as rows of an array, by one digest over the run's memory."""
    width = units.itemsize
    memory = memoryview(np.ascontiguousarray(units)).cast("B")
    found = b"".join([xxhash.xxh3_128_digest(memory[s:e])
                      for s, e in zip((starts * width).tolist(), (ends * width).tolist())])
    return np.frombuffer(found, np.uint64).reshape(-1, 2)


def word_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word."""
    if not len(starts):
        return np.empty(0, np.uint64)
    codes = Rolling(BYTE_CODES[data])(starts, ends)
    long = np.flatnonzero(ends - starts > LONG_WORD)
    codes[long] = digests(data, starts[long], ends[long])[:, 0]
    return codes


def signed(x: np.ndarray) -> np.ndarray:
    """Hashes as Spark's long."""
    return x.view(np.int64)
