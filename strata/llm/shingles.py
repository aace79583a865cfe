"""Word shingles of whole Arrow columns, hashed in numpy without making Python strings.

A text is lower-cased in A-Z and cut into words at the ASCII white space characters. Its shingles are
its runs of ``width`` consecutive words; a shorter text has one shingle, all of its words; a text
without words has none. Shingles are 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are hashed in slices of about this many bytes, so that the working arrays stay small.
SLICE_BYTES = 1 << 18

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def _codes() -> np.ndarray:
    """A random 64-bit value per byte: upper-case letters share their lower-case one, white space has 0."""
    codes = np.random.default_rng(20_011).integers(1, 2**64, 256, dtype=np.uint64)
    codes[0x41:0x5B] = codes[0x61:0x7B]
    codes[_SPACE] = 0
    return codes


_CODES = _codes()
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_UP, _DOWN = _powers(_BASE, 2 * SLICE_BYTES), _powers(_INVERSE, 2 * SLICE_BYTES)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its rows; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
    return raw, offsets


def _word_hashes(raw: np.ndarray) -> np.ndarray:
    """Hashes of the words of one text, in order."""
    found = []
    at = 0
    while at < len(raw):
        end = min(at + SLICE_BYTES, len(raw))
        if end < len(raw):  # cut at white space; a word longer than a slice is taken whole
            gaps = np.flatnonzero(_SPACE[raw[at:end]])
            if len(gaps):
                end = at + int(gaps[-1]) + 1
            else:
                rest = np.flatnonzero(_SPACE[raw[end:]])
                end += int(rest[0]) + 1 if len(rest) else len(raw) - end
        found.append(_slice_words(raw[at:end])[0])
        at = end
    return np.concatenate(found) if found else np.empty(0, dtype=np.uint64)


def _slice_words(piece: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and start positions of the words of a slice."""
    space = _SPACE[piece]
    starts = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    if not len(starts):
        return np.empty(0, dtype=np.uint64), starts
    if len(piece) <= len(_UP):
        up, down = _UP[:len(piece)], _DOWN[starts]
    else:
        up, down = _powers(_BASE, len(piece)), _powers(_INVERSE, len(piece))[starts]
    return mix(np.add.reduceat(_CODES[piece] * up, starts) * down), starts


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all rows, end to end, and the number of words of each row."""
    raw, offsets = text_bytes(column)
    hashes, counts = [], np.zeros(len(offsets) - 1, dtype=np.int64)
    row = 0
    while row < len(counts):
        last = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1
        if last <= row:
            words = _word_hashes(raw[offsets[row]:offsets[row + 1]])
            counts[row] = len(words)
            last = row + 1
        else:  # several short rows at once; a row boundary ends a word like white space does
            last = min(last, len(counts))
            words, counts[row:last] = _rows_words(raw, offsets[row:last + 1])
        hashes.append(words)
        row = last
    return (np.concatenate(hashes) if hashes else np.empty(0, dtype=np.uint64)), counts


def _rows_words(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.diff(offsets)
    rows = np.repeat(np.arange(len(lengths)), lengths)
    spread = np.full(int(lengths.sum()) + len(lengths), 0x20, dtype=np.uint8)
    spread[np.arange(len(rows)) + rows] = raw[offsets[0]:offsets[-1]]
    words, starts = _slice_words(spread)
    bounds = offsets - offsets[0] + np.arange(len(offsets))
    return words, np.diff(np.searchsorted(starts, bounds))


def shingle_hashes(column: pa.Array, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of all rows, end to end with repeats, and the number of shingles of each row."""
    words, counts = word_hashes(column)
    ends = np.cumsum(counts)
    starts = ends - counts
    if not len(words):
        return words, counts
    full = words.copy()
    scale = np.uint64(_BASE)
    padded = np.concatenate((words, np.zeros(width, dtype=np.uint64)))
    for k in range(1, width):
        full = full * scale + padded[k:k + len(words)]
    # A window is a shingle where it ends inside its row.
    rows = np.repeat(np.arange(len(counts)), counts)
    inside = np.arange(len(words)) + width <= ends[rows]
    for row in np.flatnonzero((counts > 0) & (counts < width)):
        whole = 0
        for word in words[starts[row]:ends[row]].tolist():
            whole = (whole * _BASE + word) % 2**64
        full[starts[row]] = (whole + int(counts[row])) % 2**64
        inside[starts[row]] = True
    return mix(full[inside]), np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))


def shingle_sets(column: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each row."""
    hashes, counts = shingle_hashes(column, width)
    end = 0
    for count in counts.tolist():
        yield np.unique(hashes[end:end + count])
        end += count


def set_hashes(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Size of the set of distinct hashes in each run of ``counts``, and two sums over it that tell sets apart."""
    sizes, sums = np.zeros(len(counts), dtype=np.int64), np.zeros((2, len(counts)), dtype=np.uint64)
    end = 0
    for row, count in enumerate(counts.tolist()):
        distinct = np.unique(hashes[end:end + count])
        end += count
        sizes[row] = len(distinct)
        sums[0, row], sums[1, row] = distinct.sum(), mix(distinct ^ np.uint64(0x5BD1E995)).sum()
    return sizes, sums.view(np.int64)


def band_keys(minima: np.ndarray, bands: int, band_rows: int) -> pa.Array:
    """A list per row of ``minima`` with one key for each run of ``band_rows`` of its first minima."""
    keys = np.repeat(mix(np.arange(1, bands + 1, dtype=np.uint64))[None], len(minima), axis=0)
    for k in range(band_rows):
        keys = mix(keys ^ minima[:, k:bands * band_rows:band_rows].astype(np.uint64))
    return pa.ListArray.from_arrays(np.arange(0, keys.size + 1, bands, dtype=np.int32), keys.view(np.int64).ravel())


class Permutations:
    """Minima of a set of hashes under ``count`` multiply-add functions drawn from a universal family."""

    def __init__(self, count: int, seed: int = 1):
        draw = np.random.default_rng(seed)
        self.factors = draw.integers(0, 2**63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.shifts = draw.integers(0, 2**64, count, dtype=np.uint64)

    def minima(self, hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """A row of 32-bit minima for each run of ``counts`` hashes; a run of none has the largest value."""
        out = np.full((len(counts), len(self.factors)), 0xFFFFFFFF, dtype=np.uint32)
        full = np.flatnonzero(counts)
        ends = np.cumsum(counts[full])
        at = 0
        while at < len(full):  # runs are taken in blocks that fit the processor's cache
            begin = int(ends[at] - counts[full[at]])
            last = max(at + 1, int(np.searchsorted(ends, begin + 16_384, side="right")))
            block = hashes[begin:int(ends[last - 1])]
            starts = ends[at:last] - counts[full[at:last]] - begin
            lowest = np.empty((len(self.factors), last - at), dtype=np.uint64)
            for k, (factor, shift) in enumerate(zip(self.factors, self.shifts, strict=True)):
                np.minimum.reduceat(block * factor + shift, starts, out=lowest[k])
            out[full[at:last]] = (lowest >> np.uint64(32)).T
            at = last
        return out
