"""Words of whole texts as 64-bit hashes, computed over Arrow buffers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
PIECE = 1 << 18
SLICE = 4 << 20

_rng = np.random.default_rng(20240210)
_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _VALUES.copy()
_FOLDED[65:91] = _VALUES[97:123]
_BASE = 0x9E3779B97F4A7C15
_places: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = max(PIECE * 2, 1 << (n - 1).bit_length())
    if size not in _places:
        forward = np.full(size, _BASE, np.uint64)
        back = np.full(size, pow(_BASE, -1, 2**64), np.uint64)
        forward[0] = back[0] = 1
        _places[size] = np.cumprod(forward), np.cumprod(back)
    return _places[size]


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the bounds of each row; nulls are empty."""
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    kind = np.int64 if wide else np.int32
    bounds = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), bounds


def slices(column: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges of about 4 MB of text; a longer text stands alone, whole."""
    _, bounds = text_buffer(column)
    start = 0
    while start < len(column):
        end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + SLICE, "right")) - 1)
        yield start, min(end, len(column))
        start = end


def word_hashes(
    column: pa.Array, breaks: np.ndarray = SPACES, head: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, with A-Z lower-cased, and the bounds of each row's words.

    Words are runs of bytes not in ``breaks``: ASCII white space, if not given.
    With ``head``, only that many bytes of each word are hashed.
    """
    data, bounds = text_buffer(column)
    first, last = int(bounds[0]), int(bounds[-1])
    opens = np.zeros(PIECE * 2, bool)
    hashes, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    while first < last:
        end = _cut(data, bounds, breaks, first, last)
        b = data[first:end]
        word = ~breaks[b]
        if len(opens) < len(b) + 1:
            opens = np.zeros(len(b) + 1, bool)
        opens[: len(b) + 1] = False
        inside = bounds[np.searchsorted(bounds, first) : np.searchsorted(bounds, end, "right")] - first
        opens[inside] = True
        opens[0] = opens[len(b)] = True
        starts = word.copy()
        starts[1:] &= ~word[:-1] | opens[1 : len(b)]
        ends = word.copy()
        ends[:-1] &= ~word[1:] | opens[1 : len(b)]
        s, e = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        if head:
            e = np.minimum(e, s + head)
        forward, back = _powers(len(b) + 1)
        sums = np.zeros(len(b) + 1, np.uint64)
        np.cumsum(_FOLDED[b] * forward[: len(b)], out=sums[1:])
        hashes.append(mix((sums[e] - sums[s]) * back[s] + (e - s).astype(np.uint64)))
        places.append(s + first)
        first = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), bounds)


def _cut(data: np.ndarray, bounds: np.ndarray, breaks: np.ndarray, first: int, last: int) -> int:
    """The end of the piece that begins at ``first``: never inside a word."""
    at = first + PIECE
    if at >= last:
        return last
    row = int(bounds[np.searchsorted(bounds, at)])
    while at < row:
        space = breaks[data[at : min(at + 4096, row)]]
        if space.any():
            return at + int(space.argmax())
        at += 4096
    return row


_STEPS = mix(np.arange(1, 65, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)


def shingle_hashes(hashes: np.ndarray, bounds: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Each row's distinct runs of ``width`` words, as sorted hashes.

    A row with fewer words has its whole sequence as the one shingle; a row
    without words has none.
    """
    n = max(0, len(hashes) - width + 1)
    runs = np.zeros(n, np.uint64)
    for k in range(width):
        runs += hashes[k : k + n] * _STEPS[k]
    runs = mix(runs)
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - start >= width:
            yield np.unique(runs[start : end - width + 1])
        elif end > start:
            own = hashes[start:end] * _STEPS[: end - start]
            yield mix(own.sum(keepdims=True, dtype=np.uint64) + np.uint64(end - start))
        else:
            yield np.zeros(0, np.uint64)
