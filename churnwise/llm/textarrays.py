"""Whole Arrow columns of texts as flat byte arrays, with hashes of any span.

Tasks that look at every word or every byte work on many texts at once: the
texts of a slice lie end to end in one ``uint8`` array with their boundaries
beside it. A prefix sum of position-weighted byte values gives the 64-bit hash
of any span in constant time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Bytes of text worked on at once; one longer text still forms a slice of its own.
SLICE_BYTES = 2 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = np.array(x, dtype=np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        base = 0xD1342543DE82EF95
        self.steps = (base, pow(base, -1, 1 << 64))
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up), SLICE_BYTES + 1)
            self.up, self.down = (
                np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, s, np.uint64)]))
                for s in self.steps
            )
        return self.up, self.down


_POWERS = _Powers()


class Spans:
    """Hashes of spans ``[start, end)`` of one array of bytes or of 64-bit hashes; equal spans hash alike anywhere."""

    def __init__(self, data: np.ndarray) -> None:
        up, self._down = _POWERS.upto(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        values = data if data.dtype == np.uint64 else _BYTE_VALUES[data]
        np.cumsum(values * up[: len(data)], out=self._sums[1:])

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        x = self._sums[end]
        x -= self._sums[start]
        x *= self._down[start]
        return mix(x)


def slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows, the bytes of their texts end to end, and the texts' boundaries; null is empty."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(batch.schema.get_field_index(column))
        texts = texts.cast(pa.large_string()).fill_null("")
        buffers = texts.buffers()
        ends = np.frombuffer(buffers[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(buffers[2] or b"", np.uint8)
        at = 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + size, side="right")) - 1)
            to = min(to, len(texts))
            yield batch.slice(at, to - at), data[ends[at] : ends[to]], ends[at : to + 1] - ends[at]
            at = to


def byte_class(*spans: tuple[int, int]) -> np.ndarray:
    """Table of 256 booleans, true inside the given inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in spans:
        table[low : high + 1] = True
    return table


SPACE = byte_class((0x09, 0x0D), (0x20, 0x20))


def words(
    data: np.ndarray, bounds: np.ndarray, inside: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every maximal run of ``inside`` bytes, and the text it lies in."""
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    held = np.zeros(len(data) + 2, bool)
    held[1:-1] = inside[data]
    first = held[1:] & (~held[:-1] | edge)
    last = held[:-1] & (~held[1:] | edge)
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    return starts, ends, np.searchsorted(bounds, starts, side="right") - 1


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of per-byte values over each text."""
    running = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=running[1:])
    return running[bounds[1:]] - running[bounds[:-1]]


def shingles(
    data: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` white-space separated words, and their texts.

    A text of fewer words has one shingle of all its words, one without words none.
    """
    starts, ends, text = words(data, bounds, ~SPACE)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    word = Spans(data).hash(starts, ends)
    per_text = np.bincount(text, minlength=len(bounds) - 1)
    first = np.concatenate([[0], np.cumsum(per_text)])[text]
    place = np.arange(len(text)) - first
    begins = np.flatnonzero((place == 0) | (place + width <= per_text[text]))
    total = np.zeros(len(begins), np.uint64)
    for i in range(width):
        here = place[begins] + i < per_text[text[begins]]
        at = np.minimum(begins + i, len(word) - 1)
        total = np.where(here, mix(total ^ word[at]), total)
    return total, text[begins]
