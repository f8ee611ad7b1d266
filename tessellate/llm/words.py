"""Words of many texts at once, as numpy arrays.

A word is a run of bytes other than the ASCII white space characters
(space, tab, line feed, vertical tab, form feed, carriage return). UTF-8
never uses those bytes inside a longer character, so the bytes of a text can
be cut without decoding it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
SECOND_MULTIPLIER = np.uint64(0xC2B2AE3D27D4EB4F)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_KEEP_BYTES = np.array([(1 << 8 * n) - 1 for n in range(8)] + [0xFFFFFFFFFFFFFFFF], np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits; a bijection."""
    values = values ^ (values >> np.uint64(32))
    values = values * MULTIPLIER
    values ^= values >> np.uint64(29)
    values *= SECOND_MULTIPLIER
    values ^= values >> np.uint64(32)
    return values


@dataclass
class Words:
    """Words of consecutive texts: byte ranges in ``data``, and where each text's words begin."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # text i has the words first[i] to first[i + 1]

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eight = np.ndarray((len(self.data) + 1,), "<u8", padded, strides=(1,))
        length = self.ends - self.starts
        out = mix((eight[self.starts] & _KEEP_BYTES[np.minimum(length, 8)]) + length.astype(np.uint64) * SECOND_MULTIPLIER)
        rest = np.flatnonzero(length > 8)
        at = 8
        while len(rest):
            out[rest] = mix(out[rest] * MULTIPLIER + (eight[self.starts[rest] + at] & _KEEP_BYTES[np.minimum(length[rest] - at, 8)]))
            at += 8
            rest = rest[length[rest] > at]
        return out

    def text(self, word: int) -> bytes:
        return self.data[self.starts[word] : self.ends[word]].tobytes()


def words_of(texts: pa.Array | pa.ChunkedArray, lower: bool = False) -> Words:
    """The words of a string column; a null has none. ``lower`` maps A-Z to a-z."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw is not None and offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    if lower:
        data = _LOWER[data]
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    starts = np.flatnonzero(starts)
    return Words(data, starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive values, by doubling; texts must be told apart by the caller."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    power, done, total, span = hashes, 0, None, 1
    while True:
        if width & span:
            piece = power[done : done + n]
            total = piece.copy() if total is None else mix(total * MULTIPLIER + piece)
            done += span
        if done == width:
            return mix(total + np.uint64(width))
        power = mix(power[:-span] * SECOND_MULTIPLIER + power[span:])
        span *= 2


def slices(texts: pa.Array, most_bytes: int = 4_000_000) -> Iterator[tuple[int, pa.Array]]:
    """Cut a string column into runs of texts of about ``most_bytes``; each run has one text at least."""
    if not len(texts):
        return
    sizes = np.cumsum(np.asarray(pc.binary_length(texts).fill_null(0)).astype(np.int64))
    at = 0
    while at < len(texts):
        before = sizes[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(sizes, before + most_bytes, "right")))
        yield at, texts.slice(at, to - at)
        at = to
