"""Vectorised word, line and window hashing over Arrow string columns.

Words are runs of bytes other than ASCII white space; UTF-8 never uses those
bytes inside a character, so all work happens on raw bytes. Hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are worked on in slices of about this many bytes, which bounds memory.
SLICE_BYTES = 2 << 20

ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[ord("A"):ord("Z") + 1] += 32

#: Odd, so it has an inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_MIX_1 = np.uint64(0xFF51AFD7ED558CCD)
_MIX_2 = np.uint64(0xC4CEB9FE1A85EC53)
_SHIFT = np.uint64(32)
_tables: dict[int, np.ndarray] = {}

#: Spans are hashed in stretches of about this many bytes.
_STRETCH = 1 << 18


def powers(count: int, base: int = _BASE) -> np.ndarray:
    """The first ``count`` powers of ``base``, modulo 2**64."""
    if len(_tables.get(base, ())) < count:
        steps = np.full(max(count, _STRETCH), base, dtype=np.uint64)
        steps[0] = 1
        _tables[base] = np.cumprod(steps, dtype=np.uint64)
    return _tables[base][:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = (values ^ (values >> _SHIFT)) * _MIX_1
    values = (values ^ (values >> _SHIFT)) * _MIX_2
    return values ^ (values >> _SHIFT)


@dataclass
class Texts:
    """Consecutive texts as one byte array; text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


@dataclass
class Spans:
    """Byte spans in ascending order and how many of them each text has."""

    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @property
    def firsts(self) -> np.ndarray:
        """Index of each text's first span, with the total at the end."""
        return np.concatenate(([0], np.cumsum(self.counts)))

    @property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)


def slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a string column into runs of whole texts; a null counts as empty."""
    column = column.fill_null("") if column.null_count else column
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return
    bounds = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    bounds = bounds[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(bounds, bounds[first] + slice_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Texts(first, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first])
        first = last


def not_space(data: np.ndarray) -> np.ndarray:
    """True at every byte that is not a space, tab, line feed, vertical tab, form feed or carriage return."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def word_spans(texts: Texts) -> Spans:
    """Maximal runs of bytes that are not white space, text by text."""
    inside = not_space(texts.data)
    edge = np.zeros(len(inside) + 1, dtype=bool)
    edge[texts.bounds] = True
    before = np.concatenate(([False], inside[:-1]))
    after = np.concatenate((inside[1:], [False]))
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return Spans(starts, ends, np.diff(np.searchsorted(starts, texts.bounds)))


def line_spans(texts: Texts) -> Spans:
    """The pieces of each text between line feeds; an empty text has one empty line."""
    feeds = np.flatnonzero(texts.data == 0x0A)
    inner = np.diff(np.searchsorted(feeds, texts.bounds))
    counts = inner + 1
    first = np.cumsum(counts) - counts
    starts = np.zeros(int(counts.sum()), dtype=np.int64)
    ends = np.zeros_like(starts)
    opening = np.zeros(len(starts), dtype=bool)
    opening[first] = True
    closing = np.zeros(len(starts), dtype=bool)
    closing[first + inner] = True
    starts[opening], starts[~opening] = texts.bounds[:-1], feeds + 1
    ends[closing], ends[~closing] = texts.bounds[1:], feeds
    return Spans(starts, ends, counts)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes of each span (in ascending order); equal bytes have equal hashes.

    The hash is a polynomial in the bytes, taken from running sums over a
    stretch of text and shifted back to the start of the span.
    """
    out = np.zeros(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        base = starts[first]
        last = max(int(np.searchsorted(ends, base + _STRETCH, side="right")), first + 1)
        values = data[base:ends[last - 1]].astype(np.uint64)
        values += np.uint64(1)
        values *= powers(len(values))
        sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(values)))
        opens, closes = starts[first:last] - base, ends[first:last] - base
        back = powers(int(opens[-1]) + 1, pow(_BASE, -1, 1 << 64))
        out[first:last] = (sums[closes] - sums[opens]) * back[opens]
        first = last
    return mix(out + (ends - starts).astype(np.uint64))


def window_hashes(hashes: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` consecutive words inside one text, and the
    index of each run's first word."""
    total = len(hashes) - size + 1
    if total <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(hashes))
    starts = np.flatnonzero(left[:total] >= size)
    sums = np.zeros(total, dtype=np.uint64)
    for step, power in enumerate(powers(size + 1)[1:]):
        sums += hashes[step:step + total] * power
    return mix(sums[starts]), starts


def spans_of(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[str]:
    """The spans as strings."""
    raw = data.tobytes()
    return [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts.tolist(), ends.tolist())]


def span_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of the ``values`` from each start up to its end."""
    sums = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return sums[ends] - sums[starts]


def text_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the ``values`` between each two consecutive ``bounds``."""
    return span_sums(values, bounds[:-1], bounds[1:])


def code_points(data: np.ndarray) -> np.ndarray:
    """True at the first byte of every UTF-8 character."""
    return (data & 0xC0) != 0x80
