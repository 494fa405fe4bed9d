"""Words and word hashes of a whole batch of texts at once, as numpy arrays.

Used inside tasks, on Arrow batches. All hashes are 64-bit numbers that depend on the words alone, so they
agree between tasks and runs.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
MOST_TEXTS = 1 << 15
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
BASE = 0xD6E8FEB86659FD93


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that each bit of the result depends on all of the input."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@functools.lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, BASE, np.uint64), np.full(size, pow(BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    up, down = _powers(1 << max(20, int(size - 1).bit_length()))
    return up[:size], down[:size]


def span_hashes(values: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Hashes of ``values[start:stop]`` for many spans, through one running sum."""
    up, down = powers(len(values) + 1)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * up[:-1], dtype=np.uint64)])
    return mix((total[stop] - total[start]) * down[start])


@dataclass
class Words:
    """Words of some texts, in order: ``start`` and ``stop`` (bytes in ``data``), ``hash``, and ``first[i]:first[i + 1]`` for text ``i``."""

    data: np.ndarray
    text_start: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    @property
    def text(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


SEPARATOR = np.zeros(256, bool)
SEPARATOR[[32, *range(9, 14)]] = True
BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * GOLDEN)


def split_words(texts: pa.Array) -> Words:
    """Words are what white space (space, tab to carriage return) separates. Null texts have none."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~SEPARATOR[data]
    begins, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    # A word also ends where its text does.
    edge = offsets[(offsets > 0) & (offsets < len(data))]
    edge = edge[inside[edge] & inside[edge + 1]]
    begins[edge] = ends[edge] = True
    start, stop = np.flatnonzero(begins), np.flatnonzero(ends)
    return Words(data, offsets, start, stop, span_hashes(BYTE_VALUE[data], start, stop), np.searchsorted(start, offsets))


def chunks(batches: Iterator[pa.RecordBatch], text: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text, or one longer document."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            done = sizes[at - 1] if at else 0
            stop = min(at + MOST_TEXTS, max(at + 1, int(np.searchsorted(sizes, done + limit, "right"))))
            yield batch.slice(at, stop - at)
            at = stop


def lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """An Arrow list column whose row ``i`` is ``values[first[i]:first[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values))
