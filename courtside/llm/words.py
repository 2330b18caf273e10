"""Word hashes of whole Arrow text columns, computed with numpy.

A word is a maximal run of bytes other than space and 0x09 to 0x0D, with A-Z
lower-cased. All words of a block of documents are hashed at once; blocks hold
about ``BLOCK_BYTES`` of text, so memory does not depend on the batch size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18

_BYTES = np.arange(256)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
_BYTE_CODE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def text_blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, offsets)`` of consecutive documents; null is empty text."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and where each document's words begin and end in that array."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    at = np.flatnonzero(inside)
    firsts = np.flatnonzero(begins[at])
    lengths = np.diff(np.append(firsts, len(at)))
    within = np.arange(len(at)) - np.repeat(firsts, lengths)
    powers = np.multiply.accumulate(np.full(int(lengths.max()), _STEP))
    sums = np.add.reduceat(_BYTE_CODE[_LOWER[data[at]]] * powers[within], firsts)
    return mix(sums + lengths.astype(np.uint64)), np.searchsorted(starts, offsets)


def shingle_sets(hashes: np.ndarray, bounds: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Per document, the sorted distinct hashes of its runs of ``width`` words.

    A document with fewer words has one shingle, its whole word sequence; one
    without words has none.
    """
    runs = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
    for k in range(width):
        runs = (runs ^ hashes[k : k + len(runs)]) * _STEP + np.uint64(k + 1)
        runs ^= runs >> np.uint64(29)
    runs = mix(runs).view(np.int64)
    for lo, hi in zip(bounds[:-1], bounds[1:], strict=True):
        if hi - lo >= width:
            yield np.unique(runs[lo : hi - width + 1])
        elif hi > lo:
            whole = np.uint64(0)
            with np.errstate(over="ignore"):
                for k, h in enumerate(hashes[lo:hi]):
                    whole = (whole ^ h) * _STEP + np.uint64(k + 1)
                    whole ^= whole >> np.uint64(29)
            yield mix(np.array([whole + np.uint64(hi - lo)])).view(np.int64)
        else:
            yield np.zeros(0, np.int64)


def list_column(parts: list[np.ndarray]) -> pa.Array:
    """An Arrow list column from one int64 array per row."""
    ends = np.cumsum([0, *map(len, parts)], dtype=np.int32)
    values = np.concatenate(parts) if parts else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values, pa.int64()))
