"""Words of many texts at once, as positions and 64-bit hashes in one byte buffer.

A word is a run of UTF-8 bytes without ASCII white space (U+0020, U+0009 to U+000D), with
A-Z lower-cased. Everything here works on whole Arrow arrays with NumPy, so a task handles
a batch of texts in a few array operations instead of a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in slices of about this many bytes; one longer text forms its own slice.
SLICE_BYTES = 1 << 21

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
_EXACT_CODES = np.random.default_rng(20_000).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_CODES = _EXACT_CODES[LOWER]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64, at least ``n`` of them; kept for later batches."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, SLICE_BYTES), base, np.uint64)
        steps[0] = 1
        _powers[base] = known = np.cumprod(steps, dtype=np.uint64)
    return known[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts (one more entry for the end).

    A null text counts as empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    body = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return body[ends[0] : ends[-1]], ends - ends[0]


def slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose texts have about ``SLICE_BYTES`` together."""
    _, offsets = utf8(texts)
    start = 0
    while start < len(texts):
        end = int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, start + 1), len(texts))
        yield start, end
        start = end


def spans(data: np.ndarray, offsets: np.ndarray, cut: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the row of its text. ``cut`` marks bytes that also begin a new word."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, none
    solid = ~_SPACE[data]
    fresh = np.ones(len(data) + 1, bool)
    fresh[1:-1] = ~solid[:-1]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    fresh[inner] = True
    if cut is not None:
        fresh[:-1] |= cut
    last = np.ones(len(data), bool)
    last[:-1] = ~solid[1:] | fresh[1:-1]
    starts = np.flatnonzero(solid & fresh[:-1])
    ends = np.flatnonzero(solid & last) + 1
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def running_hash(data: np.ndarray, fold: bool = True) -> np.ndarray:
    """Sums over the bytes before each position, from which ``span_hashes`` takes any span. With ``fold``, A-Z count as a-z."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_BYTE_CODES if fold else _EXACT_CODES)[data] * _powers_of(_BASE, len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes: equal for equal words wherever they stand."""
    return mix((sums[ends] - sums[starts]) * _powers_of(_INVERSE, len(sums))[starts] + (ends - starts).astype(np.uint64))


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = True) -> np.ndarray:
    """The hashes of spans of ``data``; with ``fold``, A-Z count as a-z."""
    return span_hashes(running_hash(data, fold), starts, ends)


def group_ranges(rows: np.ndarray, n: int) -> np.ndarray:
    """Where each of ``n`` rows begins in the sorted array ``rows`` (one more entry for the end)."""
    return np.searchsorted(rows, np.arange(n + 1))


def take_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions starts[0], starts[0] + 1, ..., then those of the next range, and so on."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.arange(total) + np.repeat(starts - before, lengths)
